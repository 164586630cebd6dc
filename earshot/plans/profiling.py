"""Profile logs and splits before model training."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.columns import LISTENED_AT, PAIR
from earshot.defaults import BETA, MIN_SUPPORT
from earshot.operators import counts, profiling, sketches, support
from earshot.session import run_concurrently
from earshot.sources import files
from earshot.sources.logs import LOG_TABLES, SIZES, read_interactions, read_log
from earshot.sources.scratch import materialize, output_folder
from earshot.sources.splits import read_split, read_splits
from earshot.sources.tables import write_table


def dataset_shapes(
    spark: SparkSession,
    folder: str,
    min_users: int = MIN_SUPPORT,
    min_tracks: int = MIN_SUPPORT,
) -> DataFrame:
    """Count users, tracks and listens in each raw log and each support-filtered training log."""

    def load_counts(dataset: str) -> dict[str, DataFrame]:
        raw_counts = counts.tally_listens(read_log(spark, folder, dataset))
        if dataset not in SIZES:
            return {dataset: raw_counts}
        raw_counts = materialize(raw_counts)
        pairs = raw_counts.filter(counts.has_ids())
        filtered_pairs = support.filter_by_support(pairs, pairs, min_users, min_tracks)
        return {dataset: raw_counts, f"{dataset}_filtered": filtered_pairs}

    per_log = run_concurrently(
        spark, [partial(load_counts, dataset) for dataset in LOG_TABLES]
    )
    return profiling.summarize_datasets(
        {name: df for datasets in per_log for name, df in datasets.items()}
    )


def support_threshold_sweep(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    thresholds: Sequence[int] = (1, 3, 6, 10, 20),
) -> DataFrame:
    """Count the users, tracks and listens retained for each combination of support thresholds."""
    pairs = materialize(counts.count_plays(read_interactions(spark, folder, size)))
    return support.count_retained_by_threshold(pairs, thresholds)


def stack_splits(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Union the three splits into one DataFrame with a ``split`` column."""
    return counts.union_with_label(read_splits(spark, folder, size))


def split_sizes(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Count the rows in each split."""
    return profiling.split_sizes(read_splits(spark, folder, size))


def distinct_users(
    spark: SparkSession, folder: str, size: str = "all", split: str = "train"
) -> DataFrame:
    """Return the distinct users in a split."""
    return counts.distinct_users(read_split(spark, folder, split, size))


def tracks_per_user(
    spark: SparkSession, folder: str, size: str = "all", split: str = "train"
) -> DataFrame:
    """Count each user's distinct tracks in a split."""
    return counts.tracks_per_user(
        read_split(spark, folder, split, size).filter(counts.has_ids())
    )


def audit_splits(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Report each split's size and leakage (user-track pairs that also appear in train)."""
    return profiling.audit(read_splits(spark, folder, size))


def split_balance(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Count train and validation tracks for each user present in both splits."""
    return profiling.split_balance(
        *read_splits(spark, folder, size, ("train", "val")).values()
    )


def most_active_users(
    spark: SparkSession, folder: str, size: str = "all", n: int = 20
) -> DataFrame:
    """Return the top ``n`` users by track count across train and validation."""
    return profiling.most_active_users(split_balance(spark, folder, size), n)


def cold_start_report(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Measure how much validation and test data involves users or tracks unseen in training."""
    train, val, test = read_splits(spark, folder, size).values()
    return profiling.summarize_cold_start(train, {"val": val, "test": test})


def approx_monthly_shapes(
    spark: SparkSession, folder: str, size: str = "all", output: str | None = None
) -> DataFrame:
    """Estimate distinct users and tracks per month and overall across the training and test logs.

    Writes one compact sketch summary per month. Estimates for any range of months, including the
    total, can be computed by merging the sketches without rereading the logs.
    """
    train_log = read_interactions(spark, folder, size).select(*PAIR, LISTENED_AT)
    listens = train_log.unionByName(
        read_log(spark, folder, "test").select(*train_log.columns)
    )
    output = output_folder(spark, output, "approx_monthly_shapes")
    path = files.join(output, "monthly_summaries.parquet")
    return sketches.estimate_cardinalities(
        write_table(sketches.monthly_summaries(listens), path)
    )


def approx_damped_popularity(
    spark: SparkSession, folder: str, size: str = "all", beta: float = BETA
) -> DataFrame:
    """Estimate each track's damped popularity directly from the raw log with a single shuffle."""
    return sketches.estimate_popularity(read_interactions(spark, folder, size), beta)


def approx_heavy_keys(
    spark: SparkSession, folder: str, size: str = "all", share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: tracks and users that account for at least ``share`` of the log."""
    return sketches.find_heavy_hitters(read_interactions(spark, folder, size), share)


def approx_activity_quantiles(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of user activity, track support and play counts."""
    pairs = materialize(counts.count_plays(read_interactions(spark, folder, size)))
    quantiles = profiling.activity_quantiles(pairs, percentiles)
    return quantiles.withColumnRenamed("value", "approx_value")
