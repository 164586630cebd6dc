"""From listens to play counts, and plain operations on play-count tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when, xxhash64

from earshot.columns import FREQUENCY, PAIR, SPLIT, TRACK, USER
from earshot.operators.skew import join_lookup, join_stored

ID_STATUSES = ("ok", "no_user", "no_track", "no_ids")


def has_ids() -> Column:
    """Whether a row names a user and a track. Any string is a track, even an empty one."""
    return col(USER).isNotNull() & col(TRACK).isNotNull()


def id_status() -> Column:
    """Which of ``STATUSES`` describes a row's ids."""
    return (
        when(has_ids(), "ok")
        .when(col(TRACK).isNotNull(), "no_user")
        .when(col(USER).isNotNull(), "no_track")
        .otherwise("no_ids")
    )


def tally_listens(log: DataFrame) -> DataFrame:
    """Listens per user and track, keeping null ids so that the log can be profiled from it."""
    return log.groupBy(*PAIR).agg(count("*").alias(FREQUENCY))


def count_plays(log: DataFrame) -> DataFrame:
    """Plays per user and track: the implicit rating. Listens that lack an id are dropped."""
    return tally_listens(log.filter(has_ids()))


def distinct_users(table: DataFrame) -> DataFrame:
    """The non-null users of a table, each once."""
    return table.select(USER).filter(col(USER).isNotNull()).distinct()


def restrict_to_users(table: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of a table that belong to a set of distinct users."""
    return join_lookup(table, users.select(USER), USER, "left_semi").select(
        *table.columns
    )


def tracks_per_user(pairs: DataFrame) -> DataFrame:
    """``num_tracks`` of each user, from a table with one row per pair."""
    return pairs.groupBy(USER).agg(count("*").alias("num_tracks"))


def users_per_track(pairs: DataFrame) -> DataFrame:
    """``num_users`` of each track, from a table with one row per pair."""
    return pairs.groupBy(TRACK).agg(count("*").alias("num_users"))


def union_with_label(tables: Mapping[str, DataFrame], label: str = SPLIT) -> DataFrame:
    """All rows of several tables, with each table's name in a first column."""
    named = (
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, named)


def subtract_counts(counts: DataFrame, others: DataFrame) -> DataFrame:
    """The play-count rows for which ``others`` has no row with the same pair and frequency.

    Joining on the pair alone reuses the partitioning under which both sides were counted.
    """
    matched = counts.join(others.withColumnRenamed(FREQUENCY, "_other"), PAIR, "left")
    return matched.filter(~col(FREQUENCY).eqNullSafe(col("_other"))).drop("_other")


def merge_counts(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The new totals of the delivered pairs, with ``action`` 'inserted' or 'updated'."""
    earlier = col("_earlier")
    matched = join_stored(
        delivered, stored.select(*PAIR, col(FREQUENCY).alias("_earlier")), PAIR
    )
    return matched.select(
        *PAIR,
        (col(FREQUENCY) + coalesce(earlier, lit(0))).alias(FREQUENCY),
        when(earlier.isNull(), "inserted").otherwise("updated").alias("action"),
    )


def fingerprint(table: DataFrame) -> str:
    """A name for a table's content that does not depend on row order or file layout."""
    # Hashes skip nulls, so each column's nullness is hashed as well.
    cells = [
        cell for name in sorted(table.columns) for cell in (isnull(name), col(name))
    ]
    digest = F.sum(xxhash64(*cells).cast("decimal(20,0)"))
    rows, total = table.agg(count("*"), digest).first()
    return f"{rows}x{int(total or 0) % 2**64:016x}"
