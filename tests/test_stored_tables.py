"""Tests for upsert tables, stage markers, model persistence and the scratch directory."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from earshot.models.factors import FactorModel, ModelError
from earshot.plans import encoding, encoding_sql, preparation, preparation_sql
from earshot.sources import models, upserts
from earshot.sources.progress import StageTracker
from earshot.sources.scratch import materialize, scratch_scope, shared_folder
from earshot.sources.upserts import UpsertTable
from tests import made_up
from tests.helpers import SimulatedCrash, assert_matches_sql, rows, stopping_before


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "VERSIONS_PER_SNAPSHOT", 4)
    table = UpsertTable(spark, str(tmp_path), "key int, value string", ["key"])
    expected = {}
    for version in range(6):
        changes = {
            version: f"new in {version}",
            version // 2: None if version == 3 else "changed",
        }
        table.upsert(
            spark.createDataFrame(changes.items(), table.schema).coalesce(1), version
        )
        assert dict(rows(table.read(before=version))) == expected
        expected.update(changes)
        assert rows(table.read()) == sorted(expected.items())
    assert [commit.version for commit in table.commits if commit.is_snapshot] == [0, 4]

    reopened_table = replace(table)
    stale_df = spark.createDataFrame([(9, "ignored")], table.schema)
    reopened_table.upsert(stale_df, version=5)
    assert rows(reopened_table.read()) == sorted(expected.items())
    with pytest.raises(ValueError, match="already past"):
        reopened_table.upsert(stale_df, version=0)


def test_key_lookup_prunes_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "BUCKET_ROWS", 100)
    table = UpsertTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.upsert(spark.range(1500).selectExpr("id", "id AS value"), version=0)
    with stopping_before("_commits/000000000001"):
        table.upsert(spark.range(700).selectExpr("id", "0L AS value"), version=1)
    table.upsert(spark.range(300).selectExpr("id", "-id AS value"), version=1)

    keys_df = spark.createDataFrame([(7,), (1234,)], "id bigint")
    pruned_df = replace(table).read(near=keys_df)
    assert rows(pruned_df.join(keys_df, "id")) == [(7, -7), (1234, 1234)]
    assert len(pruned_df.inputFiles()) <= 4 and len(table.read().inputFiles()) == 16 + 4
    assert (
        rows(table.read(near=keys_df.limit(0))) == [] and table.read().count() == 1500
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (preparation.merge_play_counts, preparation_sql.MERGED_PLAY_COUNTS),
        (encoding.extend_track_dictionary, encoding_sql.EXTENDED_TRACK_DICTIONARY),
    ],
    ids=["play counts", "dictionary"],
)
def test_incremental_load_is_idempotent_across_crashes_and_reruns(
    spark, awkward, tmp_path, job, sql
):
    output_dir = tmp_path / "stored"
    with stopping_before("_commits/000000000001"):
        job(spark, awkward, output_dir)

    # Replay the same listens with a different row order and file layout, without the original log.
    reordered = {
        "interactions_test": made_up.make_edge_case_tables()["interactions_test"][::-1]
    }
    replay_dir = made_up.write_tables(tmp_path / "again", reordered, n_files=2)
    for input_dir in (awkward, replay_dir):
        assert_matches_sql(job(spark, input_dir, output_dir), awkward, sql)


def test_incremental_loads_accumulate(spark, tmp_path):
    logs = {"interactions_train": [(1, "m")], "interactions_test": [(1, "m"), (1, "z")]}
    input_dir = made_up.write_tables(tmp_path, logs)
    batch_path = tmp_path / "later.parquet"
    made_up.write_file(
        batch_path, [(1, "z"), (2, "a"), (None, "b")], made_up.LOG_SCHEMA
    )
    for job in (preparation.merge_play_counts, encoding.extend_track_dictionary):
        job(spark, input_dir, tmp_path)

    merged_df = preparation.merge_play_counts(spark, input_dir, tmp_path, batch_path)
    assert rows(merged_df) == [
        (1, "m", 2, "kept"),
        (1, "z", 2, "updated"),
        (2, "a", 1, "inserted"),
    ]
    extended_df = encoding.extend_track_dictionary(
        spark, input_dir, tmp_path, batch_path
    )
    assert rows(extended_df) == [
        ("a", 3, True),
        ("b", 4, True),
        ("m", 1, False),
        ("z", 2, True),
    ]


@pytest.mark.parametrize(
    "name", ["playcounts_test.parquet", "playcounts_test.parquet/notes.txt"]
)
def test_does_not_overwrite_unrelated_files(spark, awkward, tmp_path, name):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(exist_ok=True)
    unrelated_file.write_text("not ours")
    with pytest.raises(FileExistsError):
        preparation.prepare_test(spark, awkward, output=tmp_path)
    assert unrelated_file.read_text() == "not ours"


def test_does_not_overwrite_external_model(spark, awkward):
    with pytest.raises(FileExistsError):
        models.save_model(models.load_model(spark, awkward, handed_over=True), awkward)
    assert models.load_model(spark, awkward, handed_over=True).rank == 6


def test_stage_tracker_skips_only_completed_stages(spark, tmp_path):
    def make_tracker(**settings):
        return StageTracker(spark, tmp_path, "job", settings)

    assert make_tracker(betas=(1, 2)).once("stage", lambda: 1) == 1
    assert make_tracker(betas=(1, 2)).once("stage", lambda: 2) == 1
    # Simulate a marker file truncated by an interrupted write.
    (tmp_path / "progress" / "job" / "other.done.json").write_text('{"figu')
    assert make_tracker(betas=(1, 2)).once("other", lambda: 3) == 3
    with pytest.raises(ValueError, match="other settings"):
        make_tracker(betas=(1, 3))


def test_stage_tracker_rejects_changed_inputs(spark, tmp_path):
    table_path = str(tmp_path / "counts.parquet")
    made_up.write_file(table_path, [(1, "a", 1)], made_up.COUNTS_SCHEMA)
    StageTracker(spark, tmp_path, "job", {}, [table_path])
    made_up.write_file(table_path, [(1, "a", 1), (2, "b", 1)], made_up.COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="or inputs"):
        StageTracker(spark, tmp_path, "job", {}, [table_path])


def test_save_model_overwrites_previous_save(spark, awkward, tmp_path):
    model = models.save_model(
        models.load_model(spark, awkward, handed_over=True), tmp_path
    )
    subset = FactorModel.from_tables(
        model.users.filter("user_id <= 0"), model.tracks, {"note": "cut"}
    )
    expected = rows(subset.as_rows())
    models.save_model(subset, tmp_path)

    loaded = models.load_model(spark, tmp_path)
    assert rows(loaded.as_rows()) == expected
    assert (loaded.n_users, loaded.settings) == (2, {"note": "cut"})
    assert json.loads((tmp_path / "model.json").read_text())["shape"]["rank"] == 6


def test_load_model_rejects_interrupted_save(spark, awkward, tmp_path, monkeypatch):
    model = models.save_model(
        models.load_model(spark, awkward, handed_over=True), tmp_path
    )

    def simulate_crash(*_):
        raise SimulatedCrash

    monkeypatch.setattr(models, "write_table", simulate_crash)
    with pytest.raises(SimulatedCrash):
        models.save_model(model, tmp_path)
    for is_external in (False, True):
        with pytest.raises(ModelError, match="no completely saved model"):
            models.load_model(spark, tmp_path, is_external)


def test_load_model_rejects_row_count_mismatch(spark, awkward, tmp_path):
    model = models.load_model(spark, awkward, handed_over=True)
    models.save_model(replace(model, tracks=model.tracks.filter("bias > 0")), tmp_path)
    with pytest.raises(ModelError, match="was saved"):
        models.load_model(spark, tmp_path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        assert exists_on_disk(scoped_df)
        assert urlparse(shared_folder(spark)).path in scoped_df.inputFiles()[0]
    assert exists_on_disk(unscoped_df) and not exists_on_disk(scoped_df)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=sc
    )
    assert shared_folder(session) == "hdfs:///shared"
