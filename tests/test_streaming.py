"""Tests that streaming results match batch results across micro-batches, crashes and restarts."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from earshot.sources import upserts
from earshot.sources.logs import read_interactions
from earshot.sources.tables import SchemaError
from earshot.streaming import counts, ingest, models, monitoring, results_sql
from earshot.streaming.runner import STATE_STORE_CONFIG, TriggerConfig
from tests import brute_force, made_up
from tests.helpers import (
    assert_close_vectors,
    assert_matches_sql,
    counting_writes,
    fetch,
    rows,
    setting,
    stopping_before,
)

# Each entry is (job, reference SQL, last table written in a micro-batch).
AGGREGATING_JOBS = [
    (counts.stream_play_counts, results_sql.PLAY_COUNTS_WITH_LAST_TIME, "play_counts"),
    (
        counts.stream_supported_counts,
        results_sql.SUPPORTED_PLAY_COUNTS,
        "supported_counts",
    ),
    (monitoring.stream_daily_shapes, results_sql.DAILY_CARDINALITIES, "daily_shapes"),
    (monitoring.stream_list_metrics, results_sql.LIST_METRICS_ON_LOG, "list_metrics"),
    (models.stream_top_tracks, results_sql.TOP_TRACKS_FROM_LOG, "top_tracks"),
]
parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql", "table"),
    AGGREGATING_JOBS,
    ids=[table for *_, table in AGGREGATING_JOBS],
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes edge-case log shards (0-2) and returns the input directory.

    The directory initially contains every table except the logs.
    """
    tables = made_up.make_edge_case_tables()
    logs = {
        name: tables.pop(name) for name in ("interactions_train", "interactions_test")
    }
    input_dir = made_up.write_tables(tmp_path / "input", tables)

    def write_shards(*shards):
        for name, listens in logs.items():
            for shard in shards:
                path = f"{input_dir}/{name}.parquet/part-{shard}.parquet"
                made_up.write_file(path, listens[shard::3], made_up.LOG_SCHEMA)
        return input_dir

    return write_shards


@pytest.fixture
def with_a_crash(spark, deliver, tmp_path, monkeypatch):
    """Return a function that runs a job in three micro-batches.

    The job crashes just before the second batch's final commit and is then restarted.
    """
    monkeypatch.setattr(upserts, "VERSIONS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(upserts, "BUCKET_ROWS", 40)

    def run(job, last_table):
        options = {"output": tmp_path / "output", "pace": TriggerConfig(max_files=1)}
        with stopping_before(
            f"/{last_table}/_commits/000000000001", StreamingQueryException
        ):
            job(spark, deliver(2, 0), **options)
        return job(spark, deliver(1), **options)

    return run


@parametrize_jobs
def test_matches_batch_result_after_crash_recovery(
    awkward, with_a_crash, job, sql, table
):
    assert_matches_sql(with_a_crash(job, table), awkward, sql)


@parametrize_jobs
def test_handles_single_file_log(spark, sample, job, sql, table):
    assert_matches_sql(job(spark, sample), sample, sql)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


@parametrize_jobs
def test_handles_empty_log(spark, empty, job, sql, table):
    assert_matches_sql(job(spark, empty), empty, sql)


def test_rejects_log_with_missing_id_column(spark, tmp_path):
    schema = made_up.LOG_SCHEMA.set(0, made_up.LOG_SCHEMA.field(0).with_name("account"))
    made_up.write_file(
        tmp_path / "interactions_train.parquet" / "a.parquet", [(1, "a")], schema
    )
    with pytest.raises(SchemaError, match="user_id is missing"):
        counts.stream_play_counts(spark, tmp_path)


def test_small_batch_writes_only_changed_and_newly_supported_pairs(spark, tmp_path):
    pending_pairs = [(user, f"t{track}") for user in range(5) for track in range(400)]
    input_dir = made_up.write_tables(
        tmp_path / "input", {"interactions_train": pending_pairs}
    )
    assert (
        counts.stream_supported_counts(spark, input_dir, output=tmp_path).count() == 0
    )
    new_pairs = [(5, f"t{track}") for track in range(10)]
    made_up.write_file(
        f"{input_dir}/interactions_train.parquet/later.parquet",
        new_pairs,
        made_up.LOG_SCHEMA,
    )
    assert (
        counts.stream_supported_counts(spark, input_dir, output=tmp_path).count() == 60
    )

    version_dirs = tmp_path.glob("stream_supported_counts/*/version=1")
    row_counts = {
        path.parent.name: spark.read.parquet(str(path)).count() for path in version_dirs
    }
    assert row_counts == dict(
        supported_counts=60, first_pairs_of_tracks=10, first_pairs_of_users=1
    )


def test_avoids_intermediate_writes_between_batch_and_target_table(spark, tmp_path):
    input_dir = tmp_path / "input"
    for batch_id in range(2):
        listens = [
            (user, f"t{track}")
            for user in range(batch_id, 60, 2)
            for track in range(30)
        ]
        path = input_dir / "interactions_train.parquet" / f"{batch_id}.parquet"
        made_up.write_file(path, listens, made_up.LOG_SCHEMA)
        with counting_writes(spark) as row_counts:
            counts.stream_supported_counts(spark, input_dir, output=tmp_path)
        assert row_counts.count(len(listens)) == 2


def test_pending_pairs_are_emitted_once_with_latest_counts(spark, tmp_path):
    null_id_pairs = [(None, "z"), (1, None), (None, None)] * 2
    batches = [
        [(1, "z"), (1, "z"), (2, "y"), (3, "y"), (4, "x"), *null_id_pairs],
        null_id_pairs,
        # User 1 and "z" both reach minimum support here; "z" is not in the user's first two tracks.
        [(1, "a"), (1, "b"), (1, "z"), (5, "z"), (2, "a"), (4, "c")],
        [],
        [(6, "x"), (2, "y")],
    ]
    input_dir, listens = tmp_path / "input", []
    for batch_id, batch in enumerate(batches):
        path = input_dir / "interactions_train.parquet" / f"{batch_id}.parquet"
        made_up.write_file(path, batch, made_up.LOG_SCHEMA)
        options = dict(output=tmp_path, min_users=2, min_tracks=2)
        actual = rows(counts.stream_supported_counts(spark, input_dir, **options))

        listens += [pair for pair in batch if None not in pair]
        play_counts = Counter(listens)
        support = Counter(key for pair in play_counts for key in pair)
        supported_pairs = [
            pair for pair in play_counts if all(support[key] >= 2 for key in pair)
        ]
        assert actual == sorted((*pair, play_counts[pair]) for pair in supported_pairs)
    assert actual == [(1, "a", 1), (1, "z", 3), (2, "a", 1), (2, "y", 2), (4, "x", 1)]


def test_user_vectors_use_full_listen_history(awkward, with_a_crash):
    actual = rows(with_a_crash(models.stream_user_vectors, "user_vectors"))
    track_vectors = brute_force.vectors(awkward, "tracks")
    listens = fetch(awkward, "SELECT user_id, recording_msid FROM interactions_test")
    plays = Counter(
        pair for pair in listens if pair[0] is not None and pair[1] in track_vectors
    )

    user_vectors = {user: vector for user, _, _, vector in actual}
    assert len(actual) == len(user_vectors)
    assert_close_vectors(
        user_vectors, brute_force.solve_als_factors(plays, track_vectors), 1e-9
    )
    for user, n_plays, n_tracks, _ in actual:
        user_counts = [
            count for (user_id, _), count in plays.items() if user_id == user
        ]
        assert (n_plays, n_tracks) == (sum(user_counts), len(user_counts))


def test_listens_are_partitioned_by_date_or_quarantined_exactly_once(
    spark, awkward, deliver, tmp_path
):
    output_dir = tmp_path / "output"
    for shards in ((2, 0), (1,), ()):
        ingested_df = ingest.stream_ingest_listens(
            spark, deliver(*shards), output=output_dir
        )
    assert_matches_sql(ingested_df, awkward, results_sql.INGESTED_LISTENS)
    assert (output_dir / "listens" / "listen_date=1970-01-01").is_dir()

    quarantined_df = spark.read.parquet(str(output_dir / "quarantine")).drop("status")
    combined_df = ingested_df.drop("listen_date").unionByName(quarantined_df)
    assert rows(combined_df) == rows(read_interactions(spark, awkward))


def test_processes_backfilled_file_regardless_of_age(spark, awkward, deliver, tmp_path):
    counts.stream_play_counts(spark, deliver(0, 1), output=tmp_path / "output")
    input_dir = deliver(2)
    old_mtime = time.time() - timedelta(days=365).total_seconds()
    os.utime(
        f"{input_dir}/interactions_train.parquet/part-2.parquet", (old_mtime, old_mtime)
    )
    counts_df = counts.stream_play_counts(spark, input_dir, output=tmp_path / "output")
    assert_matches_sql(counts_df, awkward, results_sql.PLAY_COUNTS_WITH_LAST_TIME)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    unix_epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    listens = [(user, f"t{user}", unix_epoch) for user in range(30_000)]
    listens += [
        (user, "a", unix_epoch + timedelta(days=1 + user % 20)) for user in range(60)
    ]
    input_dir = made_up.write_tables(
        tmp_path / "input", {"interactions_train": listens}
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
        ingested_df = ingest.stream_ingest_listens(
            spark, input_dir, output=tmp_path / "output"
        )
    assert ingested_df.count() == len(listens)
    assert sum("1970-01-01" in path for path in ingested_df.inputFiles()) == 3


def test_processing_time_trigger_picks_up_new_files(spark, awkward, deliver, tmp_path):
    def await_batch(batch_id):
        commits_dir = (
            tmp_path / "output" / "stream_play_counts" / "play_counts" / "_commits"
        )
        deadline = time.monotonic() + 120
        while not any(commits_dir.glob(f"{batch_id:012d}-*")):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    options = {
        "output": tmp_path / "output",
        "pace": TriggerConfig(interval="1 second", max_files=1),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(counts.stream_play_counts, spark, deliver(0), **options)
        try:
            await_batch(0)
            deliver(1, 2)
            await_batch(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(future.result(), awkward, results_sql.PLAY_COUNTS_WITH_LAST_TIME)


def test_ingest_handles_empty_log(spark, empty):
    ingested_df = ingest.stream_ingest_listens(spark, empty)
    assert_matches_sql(ingested_df, empty, results_sql.INGESTED_LISTENS)
