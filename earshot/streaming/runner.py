"""Utilities for reading log streams, building stateful aggregations and running queries."""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.columns import FREQUENCY, LISTENED_AT, PAIR, TRACK, USER
from earshot.operators.counts import has_ids
from earshot.operators.skew import join_stored
from earshot.sources import files
from earshot.sources.logs import log_path, read_log
from earshot.sources.scratch import materialize, output_folder, scratch_scope
from earshot.sources.upserts import UpsertTable

LOG_SCHEMA = f"{USER} bigint, {TRACK} string, {LISTENED_AT} timestamp, player string"
COUNTS_SCHEMA = f"{USER} bigint, {TRACK} string, {FREQUENCY} bigint"

BATCH_TIME = "batch_time"

# Use RocksDB because per-pair state is too large for the heap. Session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a file stream.

    With an ``interval``, such as '5 minutes', the query keeps running; otherwise it stops after
    the available files. Each batch is limited by ``max_files`` if set, or else by ``max_bytes``.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 << 30


def read_log_stream(
    spark: SparkSession, folder: str, dataset: str, pace: TriggerConfig
) -> DataFrame:
    """Read a listening log as a stream, from a folder of Parquet files or a single file.

    An explicit schema would read missing columns as nulls, so existing files are validated first.
    """
    path = log_path(folder, dataset)
    is_file = files.is_file(spark, path)
    if is_file or files.count_glob_matches(spark, files.join(path, "[^_.]*")):
        read_log(spark, folder, dataset)
    if is_file:
        # The file source requires a directory or a glob, so match the single file with a glob.
        path = files.join(folder, f"{{{posixpath.basename(path)}}}")
    # The default maxFileAge would skip files over a week older than the newest, such as backfills.
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", "36500d")
    if pace.max_files:
        return reader.option("maxFilesPerTrigger", pace.max_files).parquet(path)
    return reader.option("maxBytesPerTrigger", pace.max_bytes).parquet(path)


def add_batch_time(listens_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp. Spark checkpoints it, so it is the same on replay."""
    return listens_df.withColumn(BATCH_TIME, current_timestamp())


def is_new_in_batch() -> Column:
    """Return an aggregate flagging groups first seen in this batch. Requires ``add_batch_time``."""
    return (F.min(BATCH_TIME) == F.max(BATCH_TIME)).alias("is_new")


def aggregate_play_counts(listens_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count plays per user-track pair in a stream, along with any extra aggregations."""
    return (
        listens_df.filter(has_ids())
        .groupBy(*PAIR)
        .agg(count("*").alias(FREQUENCY), *extra_aggs)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query with the state store defaults.

    The query copies the session config on start, so the session is restored afterwards.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _query_start_lock:
        unset_keys = [
            name for name in STATE_STORE_CONFIG if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, STATE_STORE_CONFIG[name])
        try:
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


class StreamJob:
    """A streaming aggregation and its output tables, all stored under ``output/<name>``.

    ``n_changed`` is the row count of the micro-batch being processed.
    """

    def __init__(
        self, spark: SparkSession, name: str, output: str | None, pace: TriggerConfig
    ):
        self._spark = spark
        self._folder = files.join(output_folder(spark, output, name), name)
        self._pace = pace
        self.n_changed = 0

    def read(self, folder: str, dataset: str) -> DataFrame:
        """Read a listening log as a stream, using this job's trigger config."""
        return read_log_stream(self._spark, folder, dataset, self._pace)

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> UpsertTable:
        """Return a table in this job's output folder, versioned by batch ID."""
        return UpsertTable(self._spark, files.join(self._folder, name), schema, keys)

    def fill_once(self, table: UpsertTable, df: DataFrame) -> None:
        """Initialize a table from a static input, unless a previous run already did."""
        if not table.commits:
            with scratch_scope(self._spark):
                table.replace(df, version=0)

    def run(
        self, aggregated_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the aggregation, calling ``process_batch`` with each batch's changed rows and ID.

        An interrupted batch is replayed with the same rows and ID, so ``process_batch`` must be
        idempotent. The rows are materialized first so it can read them more than once, and in the
        caller's session, which unlike the stream's has adaptive query execution enabled.
        """

        def materialize_and_process(changes_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                observation = Observation()
                observed_df = changes_df.observe(observation, count("*").alias("rows"))
                materialized_df = materialize(observed_df, reader=self._spark)
                self.n_changed = observation.get["rows"]
                process_batch(materialized_df, batch_id)

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            materialize_and_process
        )
        await_all(
            start(
                self._spark, writer, files.join(self._folder, "checkpoint"), self._pace
            )
        )


def upsert_increments(
    table: UpsertTable, df: DataFrame, batch_id: int, *increment_cols: str
) -> None:
    """Upsert rows, adding ``increment_cols`` to their stored values from before this batch."""
    stored_df = table.read(before=batch_id, near=df)
    previous_df = stored_df.select(
        *table.keys, struct(*increment_cols).alias("earlier")
    )
    sum_exprs = {
        name: col(name) + coalesce(f"earlier.{name}", lit(0)) for name in increment_cols
    }
    joined_df = join_stored(df, previous_df, table.keys)
    table.upsert(joined_df.withColumns(sum_exprs).drop("earlier"), batch_id)
