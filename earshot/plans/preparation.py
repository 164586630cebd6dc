"""Transform raw listening logs into play-count tables for model training and evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from earshot.columns import FREQUENCY, LISTENED_AT, PAIR, SPLIT, TRACK, USER
from earshot.defaults import MIN_SUPPORT, SEED, TRAIN_SHARE, USER_SHARE
from earshot.operators import counts, profiling, sampling, support
from earshot.session import run_concurrently, create_local_table
from earshot.sources import files
from earshot.sources.logs import (
    LOG_COLUMNS,
    LOG_TABLES,
    log_path,
    read_interactions,
    read_log,
)
from earshot.sources.reports import as_records, write_report
from earshot.sources.scratch import frees_scratch, materialize, output_folder
from earshot.sources.splits import write_splits
from earshot.sources.tables import check_columns, read_table, write_table
from earshot.sources.upserts import UpsertTable


@frees_scratch
def prepare_splits(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    min_users: int = MIN_SUPPORT,
    min_tracks: int = MIN_SUPPORT,
    user_share: float = USER_SHARE,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build train and validation play counts from the training log.

    Filters by minimum support, samples users, splits their user-track pairs, then writes and
    returns both splits. The log is read once; later steps use the much smaller aggregated counts.
    """
    log = read_interactions(spark, folder, size, columns)
    output = output_folder(spark, output, "prepare_splits")
    raw_counts = materialize(counts.tally_listens(log))
    pairs = raw_counts.filter(counts.has_ids())
    filtered_pairs = materialize(
        support.filter_by_support(pairs, pairs, min_users, min_tracks)
    )
    cohort = sampling.sample_users(filtered_pairs, user_share, seed)
    splits = sampling.separate_splits(
        sampling.split_randomly(cohort, train_share, seed)
    )

    saved_splits, shapes = run_concurrently(
        spark,
        [
            partial(write_splits, splits, output, size),
            lambda: as_records(
                profiling.summarize_datasets(
                    {"raw": raw_counts, "filtered": filtered_pairs}
                )
            ),
        ],
    )
    top_users = profiling.most_active_users(
        profiling.split_balance(saved_splits["train"], saved_splits["val"])
    )
    sizes, top_users = run_concurrently(
        spark,
        [
            partial(as_records, profiling.split_sizes(saved_splits)),
            partial(as_records, top_users),
        ],
    )
    stats = {"shapes": shapes, "split_sizes": sizes, "most_active_users": top_users}
    write_report(spark, output, f"prepare_splits_{size}", **stats)
    return counts.union_with_label(saved_splits).select(*PAIR, FREQUENCY, SPLIT)


@frees_scratch
def split_by_time(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    train_share: float = TRAIN_SHARE,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Hold out each user's latest listens to prevent per-user temporal leakage into training.

    Writes unfiltered, unsampled train and validation play counts for the model jobs. A user-track
    pair played both before and after the user's cutoff appears in both splits.
    """
    log = read_interactions(spark, folder, size, columns)
    check_columns(
        log, {LISTENED_AT: ("timestamp", "timestamp_ntz")}, log_path(folder, size)
    )
    output = output_folder(spark, output, "split_by_time")
    labelled_pairs = materialize(sampling.split_by_time(log, train_share))
    saved_splits = write_splits(sampling.separate_splits(labelled_pairs), output, size)
    sizes = as_records(profiling.split_sizes(saved_splits))
    write_report(spark, output, f"split_by_time_{size}", split_sizes=sizes)
    return counts.union_with_label(saved_splits).select(*PAIR, FREQUENCY, SPLIT)


@frees_scratch
def prepare_test(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute and write play counts for the test log, without support filtering or sampling."""
    log = read_log(spark, folder, "test", columns)
    output = output_folder(spark, output, "prepare_test")
    raw_counts = materialize(counts.tally_listens(log))
    saved_splits, shapes = run_concurrently(
        spark,
        [
            partial(
                write_splits, {"test": raw_counts.filter(counts.has_ids())}, output
            ),
            lambda: as_records(profiling.summarize_datasets({"raw": raw_counts})),
        ],
    )
    write_report(spark, output, "prepare_test", shapes=shapes)
    return saved_splits["test"]


def validate_logs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate the three logs, quarantine rows with missing IDs and count rows by status.

    Valid rows are written to ``accepted/`` under the original log names, so other jobs can use
    that folder as input. Invalid rows are written to ``quarantine/`` with their status.
    """
    logs = run_concurrently(
        spark, [partial(read_log, spark, folder, name, columns) for name in LOG_TABLES]
    )
    output = output_folder(spark, output, "validate_logs")
    status = counts.id_status()

    def write_and_count(
        dataset: str, df: DataFrame, subfolder: str, statuses: tuple[str, ...]
    ) -> list[tuple]:
        observation = Observation()
        count_exprs = [count_if(status == name).alias(name) for name in statuses]
        path = files.join(output, subfolder, f"{LOG_TABLES[dataset]}.parquet")
        write_table(df.observe(observation, *count_exprs), path)
        return [(dataset, *status_count) for status_count in observation.get.items()]

    write_tasks = []
    for dataset, log in zip(LOG_TABLES, logs):
        accepted = log.filter(counts.has_ids())
        rejected = log.filter(~counts.has_ids()).withColumn("status", status)
        write_tasks.append(
            partial(
                write_and_count, dataset, accepted, "accepted", counts.ID_STATUSES[:1]
            )
        )
        write_tasks.append(
            partial(
                write_and_count, dataset, rejected, "quarantine", counts.ID_STATUSES[1:]
            )
        )
    status_counts = [
        row for rows in run_concurrently(spark, write_tasks) for row in rows
    ]
    return create_local_table(
        spark, status_counts, "dataset string, status string, num_rows bigint"
    )


def interaction_counts(
    spark: SparkSession, folder: str, size: str = "all"
) -> DataFrame:
    """Count plays per user-track pair in the training log."""
    return counts.count_plays(read_interactions(spark, folder, size))


def supported_tracks(
    spark: SparkSession, folder: str, size: str = "all", min_users: int = MIN_SUPPORT
) -> DataFrame:
    """Return tracks with at least ``min_users`` distinct listeners."""
    return support.supported_tracks(interaction_counts(spark, folder, size), min_users)


def active_users(
    spark: SparkSession, folder: str, size: str = "all", min_tracks: int = MIN_SUPPORT
) -> DataFrame:
    """Return users with at least ``min_tracks`` distinct tracks."""
    return support.active_users(interaction_counts(spark, folder, size), min_tracks)


def filter_min_support(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    min_users: int = MIN_SUPPORT,
    min_tracks: int = MIN_SUPPORT,
) -> DataFrame:
    """Filter listens by minimum user and track support, preserving all columns and duplicates."""
    log = read_interactions(spark, folder, size)
    return support.filter_by_support(
        log, materialize(counts.count_plays(log)), min_users, min_tracks
    )


def filter_k_core(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    min_users: int = MIN_SUPPORT,
    min_tracks: int = MIN_SUPPORT,
) -> DataFrame:
    """Repeat the support filter until every remaining user and track meets its threshold."""
    return support.compute_k_core(
        interaction_counts(spark, folder, size), min_users, min_tracks
    )


def holdout_complement(spark: SparkSession, folder: str) -> DataFrame:
    """Return play counts from the full log that are missing or different in the small log."""
    full_counts, small_counts = (
        interaction_counts(spark, folder, size) for size in ("all", "small")
    )
    return counts.subtract_counts(full_counts, small_counts)


@frees_scratch
def merge_play_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Idempotently merge a batch of listens into a stored play-count table.

    The table is initialised from the training log if it does not exist in ``output``. ``delivery``
    is the batch's path and defaults to the test log. Batches are deduplicated by content
    fingerprint, so replaying one is a no-op, even under another name. ``action`` records how the
    latest batch affected each user-track pair.
    """
    path = files.join(output_folder(spark, output, "merge_play_counts"), "play_counts")
    schema = f"{USER} bigint, {TRACK} string, {FREQUENCY} bigint, action string, delivery bigint"
    table = UpsertTable(spark, path, schema, PAIR)
    listens = read_table(spark, delivery or log_path(folder, "test"), LOG_COLUMNS)

    def commit(changes: DataFrame, label: str) -> None:
        version = table.next_version()
        table.upsert(
            changes.withColumn("delivery", lit(version).cast("bigint")), version, label
        )

    def init_table() -> None:
        if not table.commits:
            commit(
                interaction_counts(spark, folder).withColumn("action", lit("kept")),
                "start",
            )

    _, fingerprint = run_concurrently(
        spark, [init_table, partial(counts.fingerprint, listens)]
    )
    if fingerprint not in {entry.label for entry in table.commits}:
        commit(
            counts.merge_counts(table.read(), counts.count_plays(listens)), fingerprint
        )

    is_latest = col("delivery") == table.next_version() - 1
    action = when(is_latest, col("action")).otherwise("kept")
    return table.read().select(*PAIR, FREQUENCY, action.alias("action"))
