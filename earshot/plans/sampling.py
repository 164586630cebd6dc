"""Sample user cohorts and split user-track pairs into train and validation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.columns import USER
from earshot.defaults import SEED, TRAIN_SHARE, USER_SHARE
from earshot.operators import sampling
from earshot.operators.counts import count_plays, union_with_label
from earshot.operators.profiling import count_user_rows_by_split
from earshot.sources.logs import read_interactions
from earshot.sources.scratch import materialize
from earshot.sources.splits import read_splits


def sample_users(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    share: float = USER_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Sample training users with probability ``share``; return their train and validation rows."""
    splits = read_splits(spark, folder, size, ("train", "val"))
    return union_with_label(sampling.sample_cohort(splits, share, seed))


def sample_users_exact(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    share: float = USER_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Sample an exact ``share`` of training users, with their train and validation row counts."""
    train, val = read_splits(spark, folder, size, ("train", "val")).values()
    user_counts = count_user_rows_by_split(train, val).toDF(
        USER, "train_rows", "val_rows"
    )
    return sampling.sample_exactly(
        user_counts.filter(col("train_rows") > 0), share, seed
    )


def stratified_split(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each user-track pair to train with probability ``train_share``, else to validation."""
    pairs = count_plays(read_interactions(spark, folder, size))
    return sampling.split_randomly(pairs, train_share, seed)


def split_exact_share(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split each user's pairs by an exact fraction, so that every user has training data."""
    pairs = materialize(count_plays(read_interactions(spark, folder, size)))
    return sampling.split_by_exact_fraction(pairs, train_share, seed)
