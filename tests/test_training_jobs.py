"""Tests for jobs that train, evaluate and publish models, including the end-to-end experiment."""

import pytest
from earshot.plans import experiment, warp
from earshot.plans.common_sql import play_counts, supported_listens
from earshot.sources.lists import read_lists
from earshot.sources.models import load_model
from earshot.sources.splits import read_splits
from tests import brute_force, made_up
from tests.helpers import (
    assert_same_rows,
    fetch,
    rows,
    stopping_before,
)


@pytest.mark.parametrize(("name", "job"), [("warp", warp.recommend_warp)])
def test_recommends_top_ranked_tracks_to_known_test_users(
    spark, awkward, tmp_path, name, job
):
    actual = rows(job(spark, awkward, output=tmp_path))
    rankings = brute_force.rank_all_tracks(tmp_path / f"model_{name}")
    known_users = rankings.keys() & {
        user for user, *_ in fetch(awkward, "FROM playcounts_test")
    }
    expected = [
        (user, rank, *entry)
        for user in sorted(known_users)
        for rank, entry in zip(range(1, 101), rankings[user].items())
    ]
    assert_same_rows(actual, expected)
    assert read_lists(spark, tmp_path, name).count() == len(known_users)


def test_experiment_resumes_and_evaluates_published_recommendations(
    spark, sample, tmp_path
):
    with stopping_before("warp_lists.done"):
        experiment.run_full_experiment(spark, sample, output=tmp_path)
    files_before = set(tmp_path.rglob("part-*"))
    results = rows(experiment.run_full_experiment(spark, sample, output=tmp_path))
    rewritten_tables = {
        path.parent.name for path in files_before ^ set(tmp_path.rglob("part-*"))
    }
    assert rewritten_tables == {"lists_warp.parquet"}

    supported_pairs = fetch(
        sample, f"FROM {play_counts(supported_listens('interactions_train'))}"
    )
    test_pairs = [
        pair[:2] for pair in fetch(sample, f"FROM {play_counts('interactions_test')}")
    ]
    tracks = {track for _, track, _ in supported_pairs}
    users = {user for user, _ in test_pairs}
    random_baseline = (
        sum(track in tracks for _, track in test_pairs) / len(users) / len(tracks)
    )
    assert [model for model, *_ in results] == ["als", "popularity", "warp"]
    for model, n_pairs, *metrics in results:
        rankings = dict.fromkeys(users, ())
        for user, entries in rows(read_lists(spark, tmp_path, model)):
            rankings[user] = [entry["recording_msid"] for entry in entries]
        assert n_pairs == len(supported_pairs)
        assert metrics == pytest.approx(
            brute_force.compute_ranking_metrics(rankings, test_pairs)
        )
        assert metrics[2] > random_baseline

    encoded_splits = read_splits(spark, tmp_path, encoded=True)
    assert encoded_splits["train"].count() + encoded_splits["val"].count() == len(
        supported_pairs
    )


@pytest.mark.parametrize("log", ["interactions_train", "interactions_test"])
def test_experiment_rejects_resume_after_log_append(spark, tmp_path, log):
    input_dir = made_up.write_tables(
        tmp_path / "input", made_up.make_edge_case_tables()
    )
    with stopping_before("splits.done"):
        experiment.run_full_experiment(spark, input_dir, output=tmp_path)
    made_up.write_file(
        f"{input_dir}/{log}.parquet/later.parquet", [(1, "a")], made_up.LOG_SCHEMA
    )
    with pytest.raises(ValueError, match="or inputs"):
        experiment.run_full_experiment(spark, input_dir, output=tmp_path)
