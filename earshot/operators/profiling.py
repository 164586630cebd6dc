"""Exact profiling statistics for interaction logs and splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from earshot.columns import FREQUENCY, PAIR, SPLIT, TRACK, USER
from earshot.operators.counts import (
    has_ids,
    union_with_label,
    tracks_per_user,
    users_per_track,
)
from earshot.operators.ranking import top_k_rows
from earshot.operators.skew import join_lookups
from earshot.operators.summaries import aggregate_for_groups, sum_or_zero
from earshot.session import create_local_table
from earshot.sources.splits import Splits


def summarize_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct users, distinct tracks and listens in each named play-count table."""
    df = union_with_label(datasets, "dataset")
    names = create_local_table(df.sparkSession, zip(datasets), "dataset string")
    n_listens = sum_or_zero(FREQUENCY).alias("num_interactions")
    return aggregate_for_groups(names, df, *_distinct_id_counts(), n_listens)


def split_sizes(splits: Splits) -> DataFrame:
    """Count the rows in each split."""
    return union_with_label(
        {name: df.agg(count("*").alias("num_rows")) for name, df in splits.items()}
    )


def audit(splits: Splits) -> DataFrame:
    """Report each split's size and how many of its user-track pairs also occur in train."""
    train_pairs = splits["train"].select(*PAIR, lit(True).alias("in_train"))
    flagged = {
        name: df.join(train_pairs, PAIR, "left")
        for name, df in splits.items()
        if name != "train"
    }
    df = union_with_label(
        {"train": splits["train"].withColumn("in_train", has_ids()), **flagged}
    )
    return aggregate_for_groups(
        create_local_table(df.sparkSession, zip(splits), f"{SPLIT} string"),
        df.withColumn("no_track", col(TRACK).isNull()),
        count("no_track").alias("num_rows"),
        sum_or_zero(FREQUENCY).alias("num_plays"),
        *_distinct_id_counts(),
        count_if("no_track").alias("null_track_rows"),
        count_if("in_train").alias("pairs_in_train"),
    )


def count_user_rows_by_split(train: DataFrame, val: DataFrame) -> DataFrame:
    """Count each user's tracks in train and validation. Either count may be 0."""
    splits = {"train": train.select(USER), "val": val.select(USER)}
    counts = [count_if(col(SPLIT) == name).alias(f"{name}_count") for name in splits]
    return union_with_label(splits).groupBy(USER).agg(*counts)


def split_balance(train: DataFrame, val: DataFrame) -> DataFrame:
    """Return train, validation and total track counts for users present in both splits."""
    n_train = col("train_count")
    n_val = col("val_count")
    common_users = count_user_rows_by_split(train, val).filter(
        (n_train > 0) & (n_val > 0)
    )
    return common_users.withColumn("total_count", n_train + n_val)


def most_active_users(balance: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` users in ``balance`` by track count, breaking ties by ascending ID."""
    return top_k_rows(balance, "total_count", USER, n)


def summarize_cold_start(train: DataFrame, heldout: Splits) -> DataFrame:
    """Summarize each held-out split's pairs by whether the user and the track appear in train."""
    flags = {USER: "user_known", TRACK: "track_known"}
    train_ids = {
        key: train.select(key, lit(True).alias(flags[key])).distinct() for key in flags
    }
    df = join_lookups(union_with_label(heldout).filter(has_ids()), train_ids, "left")
    df = df.withColumns({flag: isnotnull(flag) for flag in flags.values()})
    combinations = create_local_table(
        df.sparkSession,
        product(heldout, (True, False), (True, False)),
        f"{SPLIT} string, user_known boolean, track_known boolean",
    )
    totals = [
        count(TRACK).alias("num_pairs"),
        sum_or_zero(FREQUENCY).alias("num_plays"),
    ]
    return aggregate_for_groups(combinations, df, *totals, *_distinct_id_counts())


def activity_quantiles(pairs: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact percentiles of tracks per user, users per track and plays per pair.

    Each measure is a count, and counts that sum to N have fewer than sqrt(2N) distinct values.
    An exact histogram is therefore as compact as a quantile sketch.
    """
    measures = {
        "tracks_per_user": tracks_per_user(pairs).select(
            col("num_tracks").alias("value")
        ),
        "users_per_track": users_per_track(pairs).select(
            col("num_users").alias("value")
        ),
        "plays_per_pair": pairs.select(col(FREQUENCY).alias("value")),
    }
    histogram = (
        union_with_label(measures, "measure").groupBy("measure", "value").count()
    )
    window = Window.partitionBy("measure")
    cumulative = histogram.withColumns(
        {
            "n": F.sum("count").over(window),
            "up_to": F.sum("count").over(window.orderBy("value")),
        }
    )
    reaches_percentile = 100 * col("up_to") >= col("n") * col("percentile")
    combinations = product(measures, percentiles)
    return aggregate_for_groups(
        create_local_table(
            pairs.sparkSession, combinations, "measure string, percentile int"
        ),
        cumulative.withColumn("percentile", explode(lit(list(percentiles)))),
        coalesce(F.max("n"), lit(0)).alias("n"),
        F.min(when(reaches_percentile, col("value"))).alias("value"),
    )


def _distinct_id_counts() -> list[Column]:
    return [
        count_distinct(USER).alias("num_users"),
        count_distinct(TRACK).alias("num_tracks"),
    ]
