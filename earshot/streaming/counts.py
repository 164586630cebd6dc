"""Streaming jobs that maintain play-count tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from earshot.columns import FREQUENCY, LISTENED_AT, PAIR, TRACK, USER
from earshot.defaults import MIN_SUPPORT
from earshot.operators.ranking import top_k_per_group
from earshot.operators.skew import join_lookups, join_stored
from earshot.session import run_concurrently
from earshot.sources.logs import check_size
from earshot.sources.scratch import materialize, materialize_with_count
from earshot.sources.upserts import UpsertTable
from earshot.streaming.runner import (
    COUNTS_SCHEMA,
    TriggerConfig,
    StreamJob,
    aggregate_play_counts,
)


def stream_play_counts(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the play count and latest listen timestamp for each user-track pair."""
    job = StreamJob(spark, "stream_play_counts", output, pace)
    table = job.table(
        "play_counts", f"{COUNTS_SCHEMA}, last_listened_at timestamp", PAIR
    )
    last_listened_at = F.max(LISTENED_AT).alias("last_listened_at")
    job.run(
        aggregate_play_counts(job.read(folder, check_size(size)), last_listened_at),
        table.upsert,
    )
    return table.read()


def stream_supported_counts(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    min_users: int = MIN_SUPPORT,
    min_tracks: int = MIN_SUPPORT,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain play counts filtered by minimum support.

    A pair is pending until its user and track both meet their support thresholds, and is then
    emitted with its full play count. A key below the threshold has few pairs, so they are buffered
    in that key's row. Each batch reads only the buckets of the affected keys, and writes only
    changed and newly released pairs.
    """
    job = StreamJob(spark, "stream_supported_counts", output, pace)
    supported_table = job.table("supported_counts", COUNTS_SCHEMA, PAIR)
    pairs_field = (
        f"pairs array<struct<{USER}: bigint, {TRACK}: string, {FREQUENCY}: bigint>>"
    )
    state_tables = {
        USER: job.table(
            "first_pairs_of_users", f"{USER} bigint, {pairs_field}", [USER]
        ),
        TRACK: job.table(
            "first_pairs_of_tracks", f"{TRACK} string, {pairs_field}", [TRACK]
        ),
    }
    min_support = {USER: max(1, min_tracks), TRACK: max(1, min_users)}

    def process_batch(changed: DataFrame, batch: int) -> None:
        update_tasks = [
            partial(
                _update_pending_pairs,
                state_tables[key],
                min_support[key],
                changed,
                batch,
            )
            for key in PAIR
        ]
        pending_df, unblocked_df = map(
            DataFrame.unionByName, *run_concurrently(spark, update_tasks)
        )

        # Only pairs from earlier batches can have a key that this batch has not checked for support.
        candidates_df, n_candidates = materialize_with_count(
            unblocked_df.groupBy(*PAIR).agg(F.max(FREQUENCY).alias("noted"))
        )
        supported_keys = {
            key: table.read(near=candidates_df)
            .filter(F.size("pairs") >= min_support[key])
            .select(key)
            for key, table in state_tables.items()
        }
        # With no candidates, limit(0) lets Spark skip scanning the stored keys.
        released_df = join_lookups(
            candidates_df if n_candidates else candidates_df.limit(0),
            supported_keys,
            "left_semi",
        )
        supported_table.upsert(
            _get_releasable_pairs(changed, pending_df, released_df),
            batch,
            n_rows=job.n_changed + n_candidates,
        )

    job.run(aggregate_play_counts(job.read(folder, check_size(size))), process_batch)
    return supported_table.read()


def _update_pending_pairs(
    table: UpsertTable, least: int, changed: DataFrame, batch: int
) -> tuple[DataFrame, DataFrame]:
    """Update the buffered pairs of keys that had fewer than ``least`` pairs before this batch.

    Return all pairs of keys still below the threshold, and the buffered pairs of previously
    pending keys that now meet it.
    """
    (key,) = table.keys
    other_key = TRACK if key == USER else USER
    capped_groups = top_k_per_group(changed, [key], [other_key], least).groupBy(key)
    incoming_df = capped_groups.agg(
        collect_list(struct(*PAIR, FREQUENCY)).alias("fresh")
    )
    if batch:
        # Materialize for reuse in the stored-key lookup. The first batch has no stored keys.
        incoming_df = materialize(incoming_df)
    joined_df = join_stored(
        incoming_df, table.read(before=batch, near=incoming_df), [key]
    )
    previous_pairs = coalesce("pairs", array())
    unchanged_pairs = F.filter(
        previous_pairs,
        lambda pair: ~array_contains(f"fresh.{other_key}", pair[other_key]),
    )
    updated_df, n_updated = materialize_with_count(
        joined_df.filter(F.size(previous_pairs) < least).select(
            key,
            concat("fresh", unchanged_pairs).alias("pairs"),
            isnotnull("pairs").alias("waited"),
        )
    )
    table.upsert(updated_df.drop("waited"), batch, n_rows=n_updated)
    has_support = F.size("pairs") >= least
    pending_df = updated_df.filter(~has_support)
    unblocked_df = updated_df.filter(has_support & col("waited"))
    return pending_df.select(inline("pairs")), unblocked_df.select(inline("pairs"))


def _get_releasable_pairs(
    changed: DataFrame, pending_df: DataFrame, released_df: DataFrame
) -> DataFrame:
    """Return the latest counts for changed pairs that are not pending, and for released pairs.

    Joining on the full pair avoids skew from hot users or tracks. Track is the first join key
    because rows in that order compress much better.
    """
    flagged_df = pending_df.select(*PAIR, lit(True).alias("is_held"))
    adjustments_df = released_df.unionByName(flagged_df, allowMissingColumns=True)
    releasable_df = changed.join(adjustments_df, [TRACK, USER], "full").filter(
        isnull("is_held")
    )
    return releasable_df.select(*PAIR, coalesce(FREQUENCY, "noted").alias(FREQUENCY))
