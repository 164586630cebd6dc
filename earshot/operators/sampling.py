"""Deterministic user sampling and train/validation splits, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from earshot.columns import FREQUENCY, LISTENED_AT, PAIR, SPLIT, TRACK, USER
from earshot.defaults import SEED, TRAIN_SHARE, USER_SHARE
from earshot.functions.draws import keyed_uniform
from earshot.operators.counts import distinct_users, has_ids, restrict_to_users
from earshot.operators.ranking import number_rows, number_rows_per_group
from earshot.operators.skew import join_lookup
from earshot.sources.scratch import materialize, materialize_all
from earshot.sources.splits import Splits


def sample_users(
    df: DataFrame, fraction: float = USER_SHARE, seed: int = SEED, salt: str = "user"
) -> DataFrame:
    """Keep all rows of users sampled independently with probability ``fraction`` (no shuffle)."""
    if _check_fraction(fraction) == 1:
        return df
    return df.filter(keyed_uniform(seed, salt, USER) < fraction)


def sample_exactly(
    users: DataFrame,
    fraction: float = USER_SHARE,
    seed: int = SEED,
    salt: str = "model",
) -> DataFrame:
    """Sample an exact ``fraction`` of a table with one row per user, rounding half to even."""
    _check_fraction(fraction)
    with_random = users.withColumn("_draw", keyed_uniform(seed, salt, USER))
    shuffled, n_users = number_rows(with_random, ["_draw", USER], "_place")
    return shuffled.filter(col("_place") <= round(fraction * n_users)).select(
        *users.columns
    )


def sample_cohort(
    splits: Splits, fraction: float = USER_SHARE, seed: int = SEED, exact: bool = False
) -> Splits:
    """Restrict train and validation to the same sample of training users, leaving test unchanged.

    The sample is independent of the user sample taken when the splits were prepared.
    """
    if exact:
        cohort = sample_exactly(
            distinct_users(splits["train"]), fraction, seed, "model"
        )
        train = restrict_to_users(splits["train"], cohort)
    else:
        train = sample_users(splits["train"], fraction, seed, "model")
        cohort = distinct_users(train)
    return {**splits, "train": train, "val": restrict_to_users(splits["val"], cohort)}


def split_randomly(
    counts: DataFrame, fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Label each pair 'train' with probability ``fraction``, otherwise 'val' (no shuffle).

    The probability is the same for every user, but a user may end up in only one split.
    """
    in_train = keyed_uniform(seed, "split", *PAIR) < _check_fraction(fraction)
    return counts.withColumn(SPLIT, _split_label(in_train))


def split_by_exact_fraction(
    counts: DataFrame, fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Label ``fraction`` of each user's pairs 'train', to the nearest pair, and the rest 'val'.

    Each user's pairs are ordered randomly, and a pair goes to train if the rounded quota increases
    at its position. Every prefix then meets its quota, so per-user totals are not needed.
    """
    decimal_fraction = _as_decimal(fraction)

    def train_quota(n_pairs: Column) -> Column:
        return F.round(n_pairs * decimal_fraction)

    with_random = counts.withColumn("_draw", keyed_uniform(seed, "split", *PAIR))
    shuffled = number_rows_per_group(with_random, [USER], ["_draw", TRACK], "_place")
    in_train = train_quota(col("_place")) > train_quota(col("_place") - 1)
    return shuffled.select(*counts.columns, _split_label(in_train).alias(SPLIT))


def split_by_time(log: DataFrame, fraction: float = TRAIN_SHARE) -> DataFrame:
    """Split each user's listens chronologically and count plays per pair and split.

    A listen is 'val' if at least ``fraction`` of the user's listens came earlier. Listens with
    equal timestamps stay in the same split, and those with a null ID or timestamp are dropped.
    Only the timestamps are sorted, to find each user's training cutoff.
    """
    listens = log.filter(has_ids() & isnotnull(LISTENED_AT))
    # Tie order is irrelevant. The input partition ID lets range partitioning split large ties.
    timestamps = listens.select(USER, LISTENED_AT, spark_partition_id().alias("part"))
    cutoff_rank = ceil(count("*") * _as_decimal(fraction)).alias("cut_place")
    ordered, cutoff_ranks = materialize_all(
        number_rows_per_group(timestamps, [USER], [LISTENED_AT, "part"], "place").drop(
            "part"
        ),
        listens.groupBy(USER).agg(cutoff_rank),
    )
    at_cutoff = join_lookup(ordered, cutoff_ranks, USER).filter(
        col("place") == col("cut_place")
    )
    cutoffs = materialize(at_cutoff.select(USER, col(LISTENED_AT).alias("cut")))
    split = _split_label(col(LISTENED_AT) <= col("cut")).alias(SPLIT)
    with_cutoff = join_lookup(listens.select(*PAIR, LISTENED_AT), cutoffs, USER, "left")
    return with_cutoff.groupBy(*PAIR, split).agg(count("*").alias(FREQUENCY))


def separate_splits(labelled: DataFrame) -> Splits:
    """Separate labelled pairs into train and validation DataFrames."""
    return {
        name: labelled.filter(col(SPLIT) == name).drop(SPLIT)
        for name in ("train", "val")
    }


def _split_label(in_train: Column) -> Column:
    return when(in_train, "train").otherwise("val")


def _as_decimal(fraction: float) -> Column:
    return lit(str(_check_fraction(fraction))).cast("decimal(13,12)")


def _check_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return fraction
