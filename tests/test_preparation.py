"""Tests for data preparation: reading, filtering, sampling, splitting and encoding."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from earshot.functions.draws import keyed_uniform
from earshot.operators import counts, encoding, sampling, support
from earshot.plans import preparation, views
from earshot.plans.encoding import encode_splits, fit_dictionaries
from earshot.sources.logs import read_interactions
from earshot.sources.models import load_dictionaries
from earshot.sources.reports import read_report
from earshot.sources.splits import read_splits
from earshot.sources.tables import SchemaError
from tests import made_up
from tests.helpers import fetch, rows

PAIRS_SCHEMA = "user_id bigint, recording_msid string"


@pytest.fixture
def borderline_log(spark):
    """Track f has exactly 6 users and g has 5. User 7 has exactly 6 tracks and user 8 has one."""
    listens = [(user, track) for user in range(1, 7) for track in "abcdef"]
    listens += [(7, track) for track in "abcdeg"] + [
        (user, "g") for user in range(1, 5)
    ]
    listens += [(8, "a")] * 10 + [(1, "a")] * 2 + [(None, "a"), (1, None)]
    return spark.createDataFrame(listens, PAIRS_SCHEMA)


@pytest.fixture
def many_pairs(spark):
    """Return user-track pairs for 4,000 users, where user u has 1 + u % 10 tracks."""
    track_col = explode(sequence(lit(0), col("id") % 10))
    pairs_df = spark.range(4_000).select(
        col("id").alias("user_id"), track_col.alias("track")
    )
    return pairs_df.select(
        "user_id", col("track").cast("string").alias("recording_msid")
    )


def assert_binomial(successes, trials, probability):
    assert abs(successes - trials * probability) < 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_support_filter_is_single_pass(borderline_log):
    filtered = rows(
        support.filter_by_support(borderline_log, counts.count_plays(borderline_log))
    )
    assert len(filtered) == 43
    assert {user for user, _ in filtered} == set(range(1, 8))
    assert {track for _, track in filtered} == set("abcdef")


def test_k_core_removes_users_that_lose_support_after_pruning(borderline_log):
    k_core = rows(support.compute_k_core(counts.count_plays(borderline_log)))
    assert {user for user, _, _ in k_core} == set(range(1, 7))
    assert sum(plays for _, _, plays in k_core) == 38


def test_k_core_prunes_chain_until_convergence(spark):
    core_pairs = [(user, track) for user in (-1, 0) for track in ("x", "y")]
    chain_pairs = [
        (user + offset, f"link {user}") for user in range(6) for offset in (0, 1)
    ]
    pairs_df = spark.createDataFrame(core_pairs + chain_pairs, PAIRS_SCHEMA)
    assert (
        rows(support.compute_k_core(pairs_df, min_users=2, min_tracks=2)) == core_pairs
    )


def test_keyed_uniform_matches_documented_digests(spark):
    keys_df = spark.createDataFrame([(1, "p7")], PAIRS_SCHEMA)
    uniform_cols = [
        keyed_uniform(42, "user", "user_id"),
        keyed_uniform(42, "split", *keys_df.columns),
    ]
    assert [value * 2**32 for value in keys_df.select(*uniform_cols).first()] == [
        3057325760,
        3891160581,
    ]


def test_user_sampling_is_unbiased_deterministic_and_keeps_full_histories(many_pairs):
    sampled = rows(sampling.sample_users(many_pairs))
    sizes = Counter(user for user, _ in sampled)
    assert all(size == 1 + user % 10 for user, size in sizes.items())
    assert_binomial(sum(user < 2_000 for user in sizes), 2_000, 0.5)
    assert_binomial(sum(size > 5 for size in sizes.values()), 2_000, 0.5)
    assert sampled == rows(sampling.sample_users(many_pairs.repartition(5)))
    assert sampled != rows(sampling.sample_users(many_pairs, seed=1))


@pytest.mark.parametrize("exact", [False, True])
def test_cohort_sampling_is_independent_of_user_sampling(many_pairs, exact):
    train_df = sampling.sample_users(many_pairs)
    cohort = sampling.sample_cohort({"train": train_df, "val": many_pairs}, exact=exact)
    n_before, n_after = (
        counts.distinct_users(df).count() for df in (train_df, cohort["train"])
    )
    assert_binomial(n_after, n_before, 0.5)
    assert not exact or n_after == round(n_before / 2)
    assert rows(cohort["val"]) == rows(cohort["train"])


@pytest.mark.parametrize(("n_users", "n_drawn"), [(1, 0), (5, 2), (7, 4)])
def test_exact_sample_size_rounds_half_to_even(spark, n_users, n_drawn):
    assert (
        sampling.sample_exactly(spark.range(n_users).toDF("user_id")).count() == n_drawn
    )


def test_random_split_is_disjoint_complete_and_unbiased(many_pairs):
    train, val = map(
        rows, sampling.separate_splits(sampling.split_randomly(many_pairs)).values()
    )
    assert sorted(train + val) == rows(many_pairs)
    assert_binomial(len(train), len(train + val), 0.8)


@pytest.mark.parametrize("share", [0.8, 0.5])
def test_exact_fraction_split_is_stratified_by_user(many_pairs, share):
    labelled = rows(sampling.split_by_exact_fraction(many_pairs, share))
    train_counts = Counter(user for user, _, split in labelled if split == "train")
    assert train_counts == {
        user: math.floor(share * (1 + user % 10) + 0.5) for user in range(4_000)
    }
    first_track_splits = [
        split for user, track, split in labelled if user % 10 == 9 and track == "0"
    ]
    assert_binomial(first_track_splits.count("train"), len(first_track_splits), share)


def test_rejects_fraction_outside_unit_interval(many_pairs):
    with pytest.raises(ValueError, match="share"):
        sampling.sample_users(many_pairs, 50)


def test_prepare_splits_overwrites_size_suffixed_tables_and_writes_report(
    spark, awkward, tmp_path
):
    preparation.prepare_splits(spark, awkward, "small", tmp_path, user_share=1.0)
    prepared = rows(preparation.prepare_splits(spark, awkward, "small", tmp_path))
    sizes = Counter(split for *_, split in prepared)

    assert (tmp_path / "playcounts_val_small.parquet").exists()
    saved_splits = read_splits(spark, tmp_path, "small", ("train", "val"))
    assert {name: split_df.count() for name, split_df in saved_splits.items()} == sizes

    report = read_report(spark, tmp_path, "prepare_splits_small")
    assert {row["split"]: row["num_rows"] for row in report["split_sizes"]} == sizes
    interaction_counts = {
        row["dataset"]: row["num_interactions"] for row in report["shapes"]
    }
    assert interaction_counts["raw"] == 701 > interaction_counts["filtered"] > 0
    assert report["most_active_users"][0]["rank"] == 1


@pytest.mark.parametrize("size", ["test", "ALL", ""])
def test_rejects_unknown_size(spark, awkward, size):
    with pytest.raises(ValueError, match="size"):
        preparation.prepare_splits(spark, awkward, size)


def test_rejects_logs_with_missing_or_mistyped_id_columns(spark, tmp_path):
    schema = pa.schema([("user_id", pa.string())])
    made_up.write_file(tmp_path / "interactions_train.parquet", [("7",)], schema)
    with pytest.raises(
        SchemaError, match="user_id is string.*recording_msid is missing"
    ):
        preparation.prepare_splits(spark, tmp_path)


def test_read_interactions_renames_columns_and_upcasts_ids(spark, tmp_path):
    schema = pa.schema([("account", pa.int16()), ("song", pa.string())])
    made_up.write_file(tmp_path / "interactions_train.parquet", [(7, "a")], schema)
    column_mapping = {"account": "user_id", "song": "recording_msid"}
    log_df = read_interactions(spark, tmp_path, columns=column_mapping)
    assert log_df.dtypes == [("user_id", "bigint"), ("recording_msid", "string")]


def test_validation_accepts_or_quarantines_every_row(spark, awkward, tmp_path):
    for _ in range(2):
        status_counts = rows(preparation.validate_logs(spark, awkward, tmp_path))
    accepted_df = read_interactions(spark, tmp_path / "accepted")
    rejected_df = read_interactions(spark, tmp_path / "quarantine")
    assert rows(accepted_df.union(rejected_df.drop("status"))) == rows(
        read_interactions(spark, awkward)
    )
    written_counts = {
        "ok": accepted_df.count(),
        **Counter(status for *_, status in rows(rejected_df)),
    }
    assert written_counts == {
        status: n for dataset, status, n in status_counts if dataset == "all"
    }


def test_track_encoding_is_consistent_across_splits(spark, tmp_path):
    tracks_by_split = {"train": "acd", "val": "cd", "test": "bd"}
    tables = {
        f"playcounts_{name}": [(1, t, 1) for t in tracks]
        for name, tracks in tracks_by_split.items()
    }
    encode_splits(spark, made_up.write_tables(tmp_path, tables), output=tmp_path)
    saved_splits = read_splits(spark, tmp_path, encoded=True)
    encoded_ids = {
        name: [row[-1] for row in rows(split_df)]
        for name, split_df in saved_splits.items()
    }
    assert encoded_ids == {"train": [1, 3, 4], "val": [3, 4], "test": [2, 4]}


def test_saved_dictionaries_round_trip_ids(spark, awkward, tmp_path):
    fit_dictionaries(spark, awkward, output=tmp_path)
    dictionaries = load_dictionaries(spark, tmp_path)
    users, tracks = (
        {encoded_id: key for key, encoded_id in rows(d.entries)} for d in dictionaries
    )
    train_df = read_splits(spark, awkward)["train"]
    encoded = rows(encoding.in_numbers(train_df, dictionaries))
    assert sorted((users[u], tracks[t], plays) for u, t, plays in encoded) == rows(
        train_df
    )


def test_fit_dictionary_raises_on_int32_overflow(many_pairs):
    with pytest.raises(OverflowError):
        encoding.fit_dictionary(many_pairs, "recording_msid", after=2**31 - 5)


def test_custom_sql_runs_against_existing_tables(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"playcounts_val": [(1, "a", 2), (2, "a", 3)]}
    )
    assert views.register_views(spark, data_dir) == ["playcounts_val"]
    sql = "SELECT recording_msid, max(frequency) FROM playcounts_val GROUP BY 1"
    assert (
        rows(views.query_views(spark, data_dir, sql))
        == fetch(data_dir, sql)
        == [("a", 3)]
    )
