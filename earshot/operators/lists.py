"""Operations on recommendation lists, which are stored as arrays of entries in rank order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from earshot.columns import PAIR, RANK, RECOMMENDATIONS, RECOMMENDER, TRACK, USER
from earshot.defaults import K
from earshot.functions.vectors import total
from earshot.operators.counts import users_per_track
from earshot.operators.ranking import check_list_length
from earshot.operators.summaries import aggregate_for_groups, sum_or_zero


def recommended_ids(k: int | None = None) -> Column:
    """Return a list's track ids in rank order, truncated to the first ``k`` if given."""
    ids = col(RECOMMENDATIONS)[TRACK]
    return ids if k is None else F.slice(ids, 1, check_list_length(k))


def filter_non_empty(lists: DataFrame) -> DataFrame:
    """Keep the lists that have at least one entry."""
    return lists.filter(size(recommended_ids()) > 0)


def flatten(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per entry, with its ``rank``."""
    keys = [name for name in lists.columns if name != RECOMMENDATIONS]
    entries = lists.select(*keys, posexplode(RECOMMENDATIONS).alias("above", "entry"))
    return entries.select(*keys, (col("above") + 1).alias(RANK), "entry.*")


def flatten_distinct(lists: DataFrame) -> DataFrame:
    """Like ``flatten``, but keep only each non-null track's first occurrence, at its original rank.

    Lists with duplicates are deduplicated by sorting the array by track, which avoids a shuffle.
    """
    keys = [name for name in lists.columns if name != RECOMMENDATIONS]
    ids = recommended_ids()
    length = size(RECOMMENDATIONS)
    ranks = sequence(lit(1), length).alias(RANK)
    entries = arrays_zip(ids.alias("id"), ranks, col(RECOMMENDATIONS).alias("entry"))
    has_duplicates = size(array_distinct(ids)) < length

    def is_first_occurrence(entry: Column, position: Column) -> Column:
        return ~entry["id"].eqNullSafe(get("by_track", position - 1)["id"])

    deduplicated = coalesce(F.filter("by_track", is_first_occurrence), entries)
    return (
        filter_non_empty(lists)
        .withColumn("by_track", when(has_duplicates, sort_array(entries)))
        .select(*keys, inline(deduplicated))
        .select(*keys, RANK, "entry.*")
        .filter(isnotnull(TRACK))
    )


def coverage(lists: DataFrame, train: DataFrame, k: int = K) -> DataFrame:
    """Compute catalogue coverage, popularity bias and the already-played share per recommender.

    A slot is a distinct track among a list's first ``k`` entries. Slots are aggregated per track
    before the join with listener counts, so a track that is in every list cannot skew that join.
    """
    tracks = explode(array_distinct(recommended_ids(k))).alias(TRACK)
    slots = lists.select(RECOMMENDER, USER, tracks).filter(isnotnull(TRACK))
    per_track = (
        slots.join(train.select(*PAIR, lit(True).alias("heard")), PAIR, "left")
        .groupBy(RECOMMENDER, TRACK)
        .agg(count("*").alias("slots"), count("heard").alias("heard"))
        .join(users_per_track(train), TRACK, "left")
    )
    n_slots = sum_or_zero("slots")
    total_listeners = sum_or_zero(col("slots").cast("double") * col("num_users"))
    report = aggregate_for_groups(
        lists.select(RECOMMENDER),
        per_track,
        n_slots.alias("slots"),
        count(TRACK).alias("num_tracks"),
        count("num_users").alias("coverage"),
        try_divide(total_listeners, n_slots).alias("mean_listeners"),
        try_divide(F.sum("heard"), n_slots).alias("heard_share"),
    )
    catalogue_size = train.agg(count_distinct(TRACK)).scalar()
    return report.withColumn("coverage", try_divide("coverage", catalogue_size))


def list_overlap(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report which tables contain each user, with their shared track count and mean rank shift.

    A user's two lists are joined into one row, so entries are not shuffled individually.
    """
    sides = {"old": old, "new": new}
    old, new = (
        df.select(USER, recommended_ids().alias(name)) for name, df in sides.items()
    )
    status = (
        when(isnull("new"), "old_only")
        .when(isnull("old"), "new_only")
        .otherwise("both")
    )
    rank_shifts = transform(
        array_intersect("old", "new"),
        lambda track: F.abs(
            array_position("old", track) - array_position("new", track)
        ),
    )
    joined = old.join(new, USER, "full").withColumn(
        "shifts", coalesce(rank_shifts, array())
    )
    return joined.select(
        USER,
        status.alias("status"),
        size("shifts").cast("bigint").alias("shared_tracks"),
        try_divide(total(col("shifts")), size("shifts")).alias("mean_rank_shift"),
    )


def chart_agreement(
    first: DataFrame, second: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute two charts' shared track count and mean rank shift for each row of ``settings``."""
    join_keys = [*settings.columns, TRACK]
    shared = first.join(
        second.select(*join_keys, col(RANK).alias("other_rank")), join_keys
    )
    return aggregate_for_groups(
        settings,
        shared,
        count(TRACK).alias("shared_tracks"),
        avg(F.abs(col(RANK) - col("other_rank"))).alias("mean_rank_shift"),
    )
