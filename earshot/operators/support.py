"""Minimum-support filters that keep users and tracks with enough interactions for training.

Support is the number of distinct tracks per user or distinct users per track. ``pairs`` always has
one row per user-track pair and no null IDs, so support can be computed as a row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, explode, grouping, isnull, lit, when

from earshot.columns import FREQUENCY, PAIR, TRACK, USER
from earshot.defaults import MIN_SUPPORT
from earshot.operators.counts import tracks_per_user, users_per_track
from earshot.operators.skew import join_lookups
from earshot.operators.summaries import sum_for_groups
from earshot.session import create_local_table
from earshot.sources.scratch import (
    RollingCheckpointer,
    materialize_all,
    materialize_with_count,
    scratch_scope,
)


def supported_tracks(pairs: DataFrame, min_users: int = MIN_SUPPORT) -> DataFrame:
    """Return the tracks with at least ``min_users`` listeners and their listener counts."""
    return users_per_track(pairs).filter(col("num_users") >= min_users)


def active_users(pairs: DataFrame, min_tracks: int = MIN_SUPPORT) -> DataFrame:
    """Return the users with at least ``min_tracks`` tracks and their track counts."""
    return tracks_per_user(pairs).filter(col("num_tracks") >= min_tracks)


def filter_by_support(
    df: DataFrame,
    pairs: DataFrame,
    min_users: int = MIN_SUPPORT,
    min_tracks: int = MIN_SUPPORT,
) -> DataFrame:
    """Keep the rows whose track and user both meet their minimum support in ``pairs``.

    Support is computed once, so retained users and tracks may fall below the thresholds after
    filtering.
    """
    tracks, users = materialize_all(
        supported_tracks(pairs, min_users).select(TRACK),
        active_users(pairs, min_tracks).select(USER),
    )
    return _filter_by_keys(df, tracks, users)


def count_retained_by_threshold(
    pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count the users, tracks and listens retained for each combination of support thresholds.

    Each pair is labelled once with the highest thresholds it meets. A user is retained as long as
    their best-supported track is, and vice versa, so one aggregation covers the whole grid.
    """
    levels = sorted(set(thresholds))
    levels_array = lit(levels)

    def levels_met(support_col: str) -> Column:
        return F.filter(levels_array, lambda level: level <= col(support_col))

    tracks = users_per_track(pairs).select(
        TRACK, array_max(levels_met("num_users")).alias("by_track")
    )
    users = tracks_per_user(pairs).select(
        USER, array_max(levels_met("num_tracks")).alias("by_user")
    )
    tracks, users = materialize_all(tracks, users)
    labelled = join_lookups(pairs, {TRACK: tracks, USER: users})

    level_cols = ["by_track", "by_user"]
    is_user = grouping(USER) == 0
    is_track = grouping(TRACK) == 0
    max_levels = labelled.groupingSets(
        [[USER], [TRACK], level_cols], USER, TRACK, *level_cols
    ).agg(
        F.max("by_track").alias("best_by_track"),
        F.max("by_user").alias("best_by_user"),
        is_user.cast("bigint").alias("num_users"),
        is_track.cast("bigint").alias("num_tracks"),
        when(is_user | is_track, 0)
        .otherwise(F.sum(FREQUENCY))
        .alias("num_interactions"),
    )
    count_cols = ["num_users", "num_tracks", "num_interactions"]
    exploded = (
        max_levels.groupBy("best_by_track", "best_by_user")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("min_users", explode(levels_met("best_by_track")))
        .withColumn("min_tracks", explode(levels_met("best_by_user")))
    )
    schema = "min_users int, min_tracks int"
    grid = create_local_table(pairs.sparkSession, product(levels, levels), schema)
    return sum_for_groups(grid, exploded, *count_cols)


def compute_k_core(
    pairs: DataFrame, min_users: int = MIN_SUPPORT, min_tracks: int = MIN_SUPPORT
) -> DataFrame:
    """Return the largest subset of pairs in which every user and track meets its threshold.

    Each iteration finds the users and tracks below their threshold in one scan, prunes their pairs
    and checkpoints the rest as input for the next iteration. Stops when nothing is pruned.
    """
    min_support = when(isnull(USER), min_users).otherwise(min_tracks)
    with scratch_scope(pairs.sparkSession) as retain:
        checkpointer = RollingCheckpointer()
        while True:
            pairs = checkpointer.checkpoint(pairs)
            support = pairs.groupingSets([[USER], [TRACK]], *PAIR).count()
            pruned, n_pruned = materialize_with_count(
                support.filter(col("count") < min_support)
            )
            if not n_pruned:
                return retain(pairs)[0]
            pruned_ids = {key: pruned.select(key).dropna() for key in PAIR}
            pairs = join_lookups(pairs, pruned_ids, "left_anti").select(*pairs.columns)


def _filter_by_keys(df: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    return join_lookups(df, {TRACK: tracks, USER: users}, "left_semi").select(
        *df.columns
    )
