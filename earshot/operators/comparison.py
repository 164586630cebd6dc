"""Statistical comparison of recommenders based on their per-user metrics."""

from __future__ import annotations

import math
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    percentile,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from earshot.columns import RECOMMENDER, USER
from earshot.defaults import SEED
from earshot.functions.draws import fast_uniform
from earshot.operators.counts import tracks_per_user
from earshot.operators.skew import join_lookup
from earshot.session import parallelism
from earshot.sources.scratch import materialize, materialize_with_count

# Metric values within this tolerance count as a tie.
TIE_TOLERANCE = 1e-12

# The Poisson(1) CDF, truncated once it is within about 1e-14 of 1.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(16)))


def with_activity_band(per_user: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``band``: the user's training track count rounded down to a power of ten (0 if none)."""
    digits = length(col("num_tracks").cast("string"))
    band = coalesce(F.pow(lit(10), digits - 1).cast("bigint"), lit(0))
    joined = per_user.join(tracks_per_user(train), USER, "left")
    return joined.withColumn("band", band).drop("num_tracks")


def paired_differences(per_user: DataFrame, metric: str = "ap_at_k") -> DataFrame:
    """Compute wins, mean difference and standard error per recommender pair over shared users.

    A user has one row per recommender, so they contribute at most one difference to each output
    row. The differences are aggregated map-side and are never shuffled individually.
    """

    def select_join_side(side: str) -> DataFrame:
        recommender = col(RECOMMENDER).alias(f"{RECOMMENDER}_{side}")
        return per_user.select(USER, recommender, col(metric).alias(side))

    difference = col("a") - col("b")
    n_users = F.count("*")
    return (
        select_join_side("a")
        .join(select_join_side("b"), USER)
        .filter(col("recommender_a") < col("recommender_b"))
        .groupBy("recommender_a", "recommender_b")
        .agg(
            n_users.alias("n_users"),
            count_if(difference > TIE_TOLERANCE).alias("wins_a"),
            count_if(difference < -TIE_TOLERANCE).alias("wins_b"),
            avg(difference).alias("mean_difference"),
            (stddev_samp(difference) / sqrt(n_users)).alias("standard_error"),
        )
    )


def bootstrap_interval(
    per_user: DataFrame,
    metric: str = "ap_at_k",
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_users``, ``mean`` and the confidence interval ``low``..``high`` per recommender."""
    is_original = col("resample") == 0
    tail = (1 - confidence) / 2
    resampled_mean = when(~is_original, col("mean"))
    return (
        resample_means(per_user, metric, resamples, seed)
        .groupBy(RECOMMENDER)
        .agg(
            F.max(when(is_original, col("size"))).alias("n_users"),
            F.max(when(is_original, col("mean"))).alias("mean"),
            percentile(resampled_mean, tail).alias("low"),
            percentile(resampled_mean, 1 - tail).alias("high"),
        )
    )


def resample_means(
    per_user: DataFrame, metric: str, resamples: int, seed: int = SEED
) -> DataFrame:
    """Return ``size`` and ``mean`` per recommender and resample; resample 0 is the original data.

    Uses the Poisson bootstrap: each user gets an independent Poisson(1) weight in each resample.
    Every task can therefore compute partial sums for its own users and shuffle just one row per
    resample. Empty resamples are replaced with new ones. Sums are exact, so reruns give identical
    results.
    """
    # Sum in fixed point, using two integers: the first nine decimal places and the next nine.
    scaled = col(metric) * 1e9
    users = per_user.select(
        RECOMMENDER,
        xxhash64(RECOMMENDER, USER).alias("key"),
        floor(scaled).alias("whole"),
        floor(scaled % 1 * 1e9).alias("rest"),
    )
    users = materialize(users)
    means = materialize(_draw_resamples(users, 0, resamples, seed))
    for first in count(resamples + 1, resamples):
        resample_counts = means.groupBy(RECOMMENDER).count()
        incomplete, n_incomplete = materialize_with_count(
            resample_counts.filter(col("count") <= resamples)
        )
        if not n_incomplete:
            break
        retry_users = join_lookup(users, incomplete, RECOMMENDER, "left_semi")
        means = means.union(
            materialize(
                _draw_resamples(retry_users, first, first + resamples - 1, seed)
            )
        )
    resample_index = (
        row_number().over(Window.partitionBy(RECOMMENDER).orderBy("resample")) - 1
    )
    return means.withColumn("resample", resample_index).filter(
        col("resample") <= resamples
    )


def _draw_resamples(users: DataFrame, first: int, last: int, seed: int) -> DataFrame:
    weighted_sum = expr("sum(times * whole) / 1e9 + sum(times * rest) / 1e18")
    return (
        users.repartition(parallelism(users.sparkSession), "key")
        .withColumn("resample", explode(sequence(lit(first), lit(last))))
        .withColumn("draw", fast_uniform(seed, "key", "resample"))
        .withColumn(
            "times",
            when(col("resample") == 0, 1).otherwise(_poisson_inverse_cdf(col("draw"))),
        )
        .groupBy(RECOMMENDER, "resample")
        .agg(
            F.sum("times").alias("size"),
            try_divide(weighted_sum, F.sum("times")).alias("mean"),
        )
        .filter(col("size") > 0)
    )


def _poisson_inverse_cdf(uniform: Column) -> Column:
    outcome = when(uniform < _POISSON_CDF[0], 0)
    for value, threshold in enumerate(_POISSON_CDF[1:], start=1):
        outcome = outcome.when(uniform < threshold, value)
    return outcome.otherwise(len(_POISSON_CDF))
