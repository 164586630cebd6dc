"""Fit the popularity baseline, tune its damping and generate recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from earshot.columns import RANK, SCORE, TRACK, USER
from earshot.defaults import BETA, BETAS, MIN_SUPPORT, K
from earshot.operators import counts, lists, metrics, popularity, support
from earshot.session import create_local_table
from earshot.sources.lists import write_lists
from earshot.sources.logs import read_interactions, read_log
from earshot.sources.reports import as_records, write_report
from earshot.sources.scratch import materialize, materialize_all, output_folder
from earshot.sources.splits import read_split, read_splits


def damped_popularity(
    spark: SparkSession, folder: str, size: str = "all", beta: float = BETA
) -> DataFrame:
    """Score every training track as plays / (listeners + beta)."""
    scores = popularity.damped_popularity(
        read_split(spark, folder, "train", size), beta
    )
    return scores.withColumnRenamed(SCORE, "avg_frequency")


def top_tracks(
    spark: SparkSession, folder: str, size: str = "all", beta: float = BETA, k: int = K
) -> DataFrame:
    """Rank the ``k`` most popular training tracks."""
    chart = popularity.fit_popularity_chart(
        read_split(spark, folder, "train", size), beta, k
    )
    return chart.select(RANK, TRACK, col(SCORE).alias("avg_frequency"))


def recommend_popular(
    spark: SparkSession, folder: str, size: str = "all", beta: float = BETA, k: int = K
) -> DataFrame:
    """Recommend the same top-k popular tracks to every validation and test user."""
    train, val, test = read_splits(spark, folder, size).values()
    users = counts.distinct_users(val.unionByName(test))
    recommendations = popularity.recommend_chart(
        popularity.fit_popularity_chart(train, beta, k), users
    )
    return recommendations.select(USER, lists.recommended_ids().alias("predictions"))


def recommend_popular_unheard(
    spark: SparkSession, folder: str, size: str = "all", beta: float = BETA, k: int = K
) -> DataFrame:
    """Recommend the most popular tracks that each training user has not played yet."""
    train = read_split(spark, folder, "train", size)
    return popularity.recommend_unheard(
        popularity.damped_popularity(train, beta), train, k
    )


def evaluate_popularity(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    beta: float = BETA,
    k: int = K,
    split: str = "val",
) -> DataFrame:
    """Evaluate the popularity chart for one damping value on a held-out split."""
    splits = read_splits(spark, folder, size, ("train", split))
    matches = metrics.match_chart(
        popularity.fit_popularity_chart(splits["train"], beta, k), splits[split]
    )
    return metrics.mean_metrics(matches, k).select(lit(beta).alias("beta"), "*")


def sweep_damping(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    betas: Sequence[float] = BETAS,
    k: int = K,
) -> DataFrame:
    """Evaluate every damping value on the validation split in a single query plan."""
    train, val = read_splits(spark, folder, size, ("train", "val")).values()
    return _evaluate_charts(
        popularity.fit_popularity_charts(train, betas, k), val, betas, k
    )


def best_damping(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    betas: Sequence[float] = BETAS,
    k: int = K,
) -> DataFrame:
    """Select the damping value with the highest validation MAP; ties go to the smallest value."""
    return metrics.select_best_setting(
        sweep_damping(spark, folder, size, betas, k), ["beta"]
    )


def evaluate_best_popularity(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    betas: Sequence[float] = BETAS,
    k: int = K,
) -> DataFrame:
    """Tune damping on validation, write the sweep report and evaluate the best chart on test."""
    train, val, test = read_splits(spark, folder, size).values()
    chart, best, sweep = tune_chart(train, val, betas, k)
    output = output_folder(spark, output, "evaluate_best_popularity")
    write_report(
        spark, output, "evaluate_best_popularity", validation=sweep, beta=best["beta"]
    )
    return metrics.mean_metrics(metrics.match_chart(chart, test), k).select(
        lit(best["beta"]).alias("beta"),
        lit(best["map_at_k"]).cast("double").alias("val_map_at_k"),
        "*",
    )


def popularity_from_raw_logs(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    beta: float = BETA,
    k: int = K,
    min_users: int = MIN_SUPPORT,
    min_tracks: int = MIN_SUPPORT,
) -> DataFrame:
    """Fit a chart on the filtered training log, publish it for all users and evaluate on test."""
    logs = [read_interactions(spark, folder, size), read_log(spark, folder, "test")]
    train, test = materialize_all(*map(counts.tally_listens, logs))
    pairs = train.filter(counts.has_ids())
    filtered_pairs = support.filter_by_support(pairs, pairs, min_users, min_tracks)
    chart = materialize(popularity.fit_popularity_chart(filtered_pairs, beta, k))

    users = counts.distinct_users(train.unionByName(test).filter(counts.has_ids()))
    output = output_folder(spark, output, "popularity_from_raw_logs")
    write_lists(popularity.recommend_chart(chart, users), output, "popularity")
    return metrics.mean_metrics(metrics.match_chart(chart, test), k)


def small_log_agreement(
    spark: SparkSession, folder: str, betas: Sequence[float] = BETAS, k: int = K
) -> DataFrame:
    """Compare the popularity charts of the small and full logs for each damping value."""
    full_charts, small_charts = (
        popularity.fit_popularity_charts(
            counts.count_plays(read_interactions(spark, folder, size)), betas, k
        )
        for size in ("all", "small")
    )
    return lists.chart_agreement(full_charts, small_charts, _beta_table(spark, betas))


def tune_chart(
    train: DataFrame, val: DataFrame, betas: Sequence[float] = BETAS, k: int = K
) -> tuple[DataFrame, dict, list[dict]]:
    """Return the chart with the highest validation MAP, its sweep result and all sweep results."""
    charts = materialize(popularity.fit_popularity_charts(train, betas, k))
    sweep = _evaluate_charts(charts, val, betas, k)
    # Safe to collect: there is only one row per damping value.
    sweep = create_local_table(
        train.sparkSession, sorted(sweep.collect()), sweep.schema
    )
    (best,) = as_records(metrics.select_best_setting(sweep, ["beta"]))
    return charts.filter(col("beta") == best["beta"]), best, as_records(sweep)


def _evaluate_charts(
    charts: DataFrame, val: DataFrame, betas: Sequence[float], k: int
) -> DataFrame:
    matches = metrics.match_charts(charts, val, "beta", betas)
    return metrics.mean_metrics(matches, k, _beta_table(val.sparkSession, betas))


def _beta_table(spark: SparkSession, betas: Sequence[float]) -> DataFrame:
    data_type = "int" if all(isinstance(beta, int) for beta in betas) else "double"
    return create_local_table(spark, zip(betas), f"beta {data_type}")
