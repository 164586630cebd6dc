"""Evaluate recommendation lists from external recommenders against held-out play counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.columns import RECOMMENDER, SPLIT, USER
from earshot.defaults import SEED, K
from earshot.operators import comparison, lists, metrics
from earshot.operators.counts import union_with_label
from earshot.session import run_concurrently
from earshot.sources.lists import read_submitted_lists
from earshot.sources.scratch import materialize
from earshot.sources.splits import read_split, read_splits


def flatten_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the lists to one row per track; dropped nulls and duplicates leave rank gaps."""
    return lists.flatten_distinct(read_submitted_lists(spark, folder))


def recommended_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the track IDs from each list in rank order."""
    predictions = lists.recommended_ids().alias("predictions")
    return read_submitted_lists(spark, folder).select(RECOMMENDER, USER, predictions)


def ground_truth(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Collect each user's distinct tracks in the validation and test splits."""
    return metrics.ground_truth(
        union_with_label(read_splits(spark, folder, size, ("val", "test"))), [SPLIT]
    )


def ranked_truth(spark: SparkSession, folder: str, size: str = "all") -> DataFrame:
    """Rank each user's tracks by play count within the validation and test splits."""
    return metrics.ranked_truth(
        union_with_label(read_splits(spark, folder, size, ("val", "test"))), [SPLIT]
    )


def pair_with_truth(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Return the ranks of ground-truth hits for each recommender and test user."""
    submitted, test = _read_lists_and_test(spark, folder)
    return metrics.match_lists(submitted, test, k, [RECOMMENDER])


def user_ranking_metrics(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Compute average precision, precision and NDCG for each test user's non-empty lists."""
    return metrics.user_metrics(pair_with_truth(spark, folder, k), k)


def mean_ranking_metrics(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Compute each recommender's MAP, precision and NDCG under two cold-start strategies.

    Test users without a list are excluded where ``cold`` is 'drop' and score 0 where it is 'zero'.
    """
    submitted, test = _read_lists_and_test(spark, folder)
    matches = metrics.match_lists(submitted, test, k, [RECOMMENDER])
    served_metrics = materialize(
        metrics.mean_metrics(matches, k, submitted.select(RECOMMENDER))
    )
    by_strategy = union_with_label(
        {
            "drop": served_metrics,
            "zero": metrics.count_unserved_as_zero(served_metrics, test),
        },
        "cold",
    )
    return by_strategy.select(RECOMMENDER, "cold", *served_metrics.columns[1:])


def metrics_by_cutoff(
    spark: SparkSession, folder: str, cutoffs: Sequence[int] = (1, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Compute each recommender's ranking metrics at each cutoff."""
    submitted, test = _read_lists_and_test(spark, folder)
    matches = metrics.match_lists(submitted, test, max(cutoffs), [RECOMMENDER])
    return metrics.mean_metrics_by_cutoff(
        matches, cutoffs, submitted.select(RECOMMENDER)
    )


def metrics_by_user_activity(
    spark: SparkSession, folder: str, size: str = "all", k: int = K
) -> DataFrame:
    """Compute each recommender's ranking metrics by user activity band."""
    train = read_split(spark, folder, "train", size)
    banded_metrics = comparison.with_activity_band(
        user_ranking_metrics(spark, folder, k), train
    )
    return banded_metrics.groupBy(RECOMMENDER, "band").agg(*metrics.means())


def paired_list_comparison(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Compare recommenders pairwise on shared users: wins, mean AP difference, standard error."""
    per_user = user_ranking_metrics(spark, folder, k).select(
        RECOMMENDER, USER, "ap_at_k"
    )
    return comparison.paired_differences(materialize(per_user))


def bootstrap_map_interval(
    spark: SparkSession,
    folder: str,
    k: int = K,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each recommender's MAP by resampling users."""
    per_user = user_ranking_metrics(spark, folder, k)
    intervals = comparison.bootstrap_interval(
        per_user, "ap_at_k", resamples, confidence, seed
    )
    return intervals.withColumnsRenamed(
        {"mean": "map_at_k", "low": "map_low", "high": "map_high"}
    )


def list_coverage(
    spark: SparkSession, folder: str, size: str = "all", k: int = K
) -> DataFrame:
    """Measure each recommender's catalogue coverage, popularity bias and already-played share."""
    train = read_split(spark, folder, "train", size)
    return lists.coverage(read_submitted_lists(spark, folder), train, k)


def _read_lists_and_test(spark: SparkSession, folder: str) -> list[DataFrame]:
    read_test = partial(read_split, spark, folder, "test")
    return run_concurrently(
        spark, [partial(read_submitted_lists, spark, folder), read_test]
    )
