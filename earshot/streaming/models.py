"""Streaming model updates for the popularity ranking and ALS user vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from earshot.columns import FEATURES, PAIR, RANK, SCORE, TRACK, USER
from earshot.defaults import BETA, K
from earshot.models.als import AlsSettings, equations_against
from earshot.models.least_squares import ADDRESSES, Side
from earshot.operators import popularity
from earshot.operators.counts import distinct_users, has_ids, restrict_to_users
from earshot.sources.logs import check_size
from earshot.sources.models import load_track_vectors
from earshot.sources.scratch import materialize_with_count
from earshot.streaming.runner import (
    COUNTS_SCHEMA,
    TriggerConfig,
    StreamJob,
    upsert_increments,
    is_new_in_batch,
    aggregate_play_counts,
    add_batch_time,
)


def stream_top_tracks(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    beta: float = BETA,
    k: int = K,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a ranking of the ``k`` most popular tracks.

    A new listener can lower a score, so each batch recomputes the ranking from all track totals.
    """
    job = StreamJob(spark, "stream_top_tracks", output, pace)
    totals_schema = f"{TRACK} string, plays bigint, listeners bigint"
    totals_table = job.table("track_totals", totals_schema, [TRACK])
    top_tracks_table = job.table(
        "top_tracks", f"{RANK} int, {totals_schema}, avg_frequency double"
    )

    listens_df = add_batch_time(job.read(folder, check_size(size)).filter(has_ids()))
    aggregated_df = listens_df.groupingSets([[TRACK], PAIR], *PAIR).agg(
        count("*").alias("plays"), is_new_in_batch()
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        # The maximum count for a track comes from its track-level grouping set row.
        track_updates_df = changes_df.groupBy(TRACK).agg(
            F.max("plays").alias("plays"),
            count_if(col("is_new") & isnotnull(USER)).alias("listeners"),
        )
        upsert_increments(totals_table, track_updates_df, batch_id, "listeners")
        top_tracks_df = popularity.top_tracks(
            popularity.with_score(totals_table.read(), beta), k
        )
        top_tracks_table.replace(
            top_tracks_df.withColumnRenamed(SCORE, "avg_frequency"), batch_id
        )

    job.run(aggregated_df, process_batch)
    return top_tracks_table.read()


def stream_user_vectors(
    spark: SparkSession,
    folder: str,
    model: str | None = None,
    output: str | None = None,
    reg: float = AlsSettings.reg,
    alpha: float = AlsSettings.alpha,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain an ALS vector for each user in the test log, holding saved track vectors fixed.

    Only users with new listens are recomputed, each from their full play history. The first run
    copies the track vectors into a bucketed table, so each batch reads only the buckets it needs.
    """
    job = StreamJob(spark, "stream_user_vectors", output, pace)
    play_counts_table = job.table("play_counts", COUNTS_SCHEMA, PAIR)
    user_vectors_schema = (
        f"{USER} bigint, num_plays bigint, num_tracks bigint, {FEATURES} array<double>"
    )
    user_vectors_table = job.table("user_vectors", user_vectors_schema, [USER])
    track_vectors_table = job.table(
        "track_vectors", f"{TRACK} string, {FEATURES} array<double>", [TRACK]
    )
    saved_vectors_df, rank = load_track_vectors(spark, model or folder)
    job.fill_once(
        track_vectors_table,
        saved_vectors_df.select(TRACK, col(FEATURES).cast("array<double>")),
    )
    equations = equations_against(
        track_vectors_table.read(), [AlsSettings(rank, reg, alpha)]
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        play_counts_table.upsert(changes_df, batch_id)
        histories_df, n_pairs = materialize_with_count(
            restrict_to_users(
                play_counts_table.read(near=changes_df), distinct_users(changes_df)
            )
        )
        track_vectors_df = track_vectors_table.read(near=histories_df)
        solved_df = Side.of(histories_df, USER, n_pairs, rank).solve(
            track_vectors_df, equations
        )
        user_vectors_df = solved_df.withColumnsRenamed(
            {"plays": "num_plays", "n_pairs": "num_tracks"}
        )
        user_vectors_table.upsert(user_vectors_df.drop(ADDRESSES), batch_id)

    job.run(aggregate_play_counts(job.read(folder, "test")), process_batch)
    return user_vectors_table.read()
