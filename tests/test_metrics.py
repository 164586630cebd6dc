"""Tests for popularity scores, ranking metrics and their confidence intervals."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RankingEvaluator

from earshot.operators import comparison, metrics, popularity
from earshot.plans import evaluation
from earshot.plans.popularity import evaluate_best_popularity
from earshot.session import create_local_table
from earshot.sources.reports import read_report
from tests.helpers import get_physical_plan, rows

COUNTS_SCHEMA = "user_id bigint, recording_msid string, frequency bigint"
RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, recommendations array<struct<recording_msid: string>>"
)


def make_evaluation_tables(spark, cases):
    """Build recommendation and held-out DataFrames from each user's (recommended, relevant) tracks."""
    recs = [
        (user, [(str(t),) for t in recommended])
        for user, (recommended, _) in enumerate(cases)
    ]
    pairs = [
        (user, str(t), 1) for user, (_, relevant) in enumerate(cases) for t in relevant
    ]
    return create_local_table(spark, recs, RECOMMENDATIONS_SCHEMA), create_local_table(
        spark, pairs, COUNTS_SCHEMA
    )


def test_higher_damping_favours_listener_count_over_repeat_plays(spark):
    tracks = {"a": (1, 10), "b": (5, 4), "c": (20, 2)}
    plays = [
        (user, t, frequency)
        for t, (n_users, frequency) in tracks.items()
        for user in range(n_users)
    ]
    charts_df = popularity.fit_popularity_charts(
        create_local_table(spark, plays, COUNTS_SCHEMA), [0, 10, 90]
    )
    ranked = charts_df.orderBy("beta", "rank").collect()
    assert "".join(row.recording_msid for row in ranked) == "abc" + "bca" + "cba"
    assert [row.score for row in ranked[3:6]] == pytest.approx([4 / 3, 4 / 3, 10 / 11])


def test_rejects_negative_damping(spark):
    with pytest.raises(ValueError, match="damping"):
        popularity.damped_popularity(create_local_table(spark, [], COUNTS_SCHEMA), -1)


def test_tuning_reports_every_damping_value(spark, tiny, tmp_path):
    result = evaluate_best_popularity(
        spark, tiny, output=tmp_path, betas=(0, 2.5, 40)
    ).first()
    sweep = read_report(spark, tmp_path, "evaluate_best_popularity")["validation"]
    assert [row["beta"] for row in sweep] == [0, 2.5, 40]
    best = max(sweep, key=lambda row: row["map_at_k"])
    assert (result.beta, result.val_map_at_k) == (best["beta"], best["map_at_k"])


def test_mean_metrics_with_unserved_users_dropped_or_scored_zero(spark):
    cases = [
        ("123", "13"),
        ("456", "1"),
        ("1", "12"),
        ("912", "12345"),
        ("123", ""),
        ("", "1"),
    ]
    recs_df, heldout_df = make_evaluation_tables(spark, cases)
    served_metrics_df = metrics.mean_metrics(
        metrics.match_lists(recs_df, heldout_df, k=3), k=3
    )
    assert served_metrics_df.first() == pytest.approx(
        (4, 0.430556, 0.416667, 0.515897), abs=1e-6
    )
    overall_metrics_df = metrics.count_unserved_as_zero(served_metrics_df, heldout_df)
    assert overall_metrics_df.first() == pytest.approx(
        (5, 0.344444, 0.333333, 0.412718), abs=1e-6
    )


track_list_strategy = st.lists(st.integers(0, 15), min_size=1, max_size=12, unique=True)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    cases=st.lists(st.tuples(track_list_strategy, track_list_strategy), min_size=8),
    k=st.integers(1, 14),
)
def test_mean_metrics_match_spark_ranking_evaluator(spark, cases, k):
    recs_df, heldout_df = make_evaluation_tables(spark, cases)
    _, *actual = metrics.mean_metrics(
        metrics.match_lists(recs_df, heldout_df, k), k
    ).first()
    predictions_df = create_local_table(
        spark, cases, "prediction array<double>, label array<double>"
    )
    metric_names = ("meanAveragePrecisionAtK", "precisionAtK", "ndcgAtK")
    expected = [
        RankingEvaluator(metricName=name, k=k).evaluate(predictions_df)
        for name in metric_names
    ]
    assert actual == pytest.approx(expected)


def test_select_best_setting_ignores_floating_point_noise(spark):
    results = [(30, 0.3 + 1e-15), (20, 0.3), (10, 0.2), (0, None)]
    results_df = create_local_table(spark, results, "beta int, map_at_k double")
    assert metrics.select_best_setting(results_df, ["beta"]).first().beta == 20


def test_bootstrap_matches_numpy_resampling_and_is_deterministic(spark):
    rng = np.random.default_rng(0)
    values = rng.beta(0.3, 4, 150)
    user_scores = [("skewed", user, value) for user, value in enumerate(values)] + [
        ("lonely", 0, 1.0)
    ]
    scores_df = create_local_table(
        spark, user_scores, "recommender string, user_id bigint, ap_at_k double"
    )
    single_user, skewed = intervals = rows(comparison.bootstrap_interval(scores_df))

    means = rng.choice(values, (20_000, len(values))).mean(axis=1)
    assert skewed[:3] == ("skewed", 150, pytest.approx(values.mean(), rel=1e-14))
    assert np.quantile(means, 0.005) < skewed[3] < np.quantile(means, 0.05)
    assert np.quantile(means, 0.95) < skewed[4] < np.quantile(means, 0.995)
    assert single_user == ("lonely", 1, 1.0, 1.0, 1.0)
    assert intervals == rows(comparison.bootstrap_interval(scores_df.repartition(3)))


def test_two_user_group_gets_requested_number_of_resamples(spark):
    user_scores = [
        ("pair", 0, 0.0),
        ("pair", 1, 1.0),
        *(("many", user, 0.5) for user in range(40)),
    ]
    scores_df = create_local_table(
        spark, user_scores, "recommender string, user_id bigint, ap_at_k double"
    )
    resamples_df = comparison.resample_means(scores_df, "ap_at_k", 1000).filter(
        "resample > 0 AND size > 0"
    )
    assert rows(resamples_df.groupBy("recommender").count()) == [
        ("many", 1000),
        ("pair", 1000),
    ]


@pytest.mark.parametrize(
    "job", [evaluation.pair_with_truth, evaluation.metrics_by_cutoff]
)
def test_recommendations_are_not_broadcast_even_when_files_are_small(spark, tiny, job):
    result_df = job(spark, tiny)
    assert result_df.collect() and "Broadcast" not in get_physical_plan(result_df)


def test_confidence_intervals_contain_exact_means(spark, awkward):
    served_metrics_df = evaluation.mean_ranking_metrics(spark, awkward).filter(
        "cold = 'drop' AND n_users > 0"
    )
    exact = {
        row.recommender: (row.n_users, row.map_at_k)
        for row in served_metrics_df.collect()
    }
    intervals = evaluation.bootstrap_map_interval(spark, awkward).collect()
    assert {row.recommender for row in intervals} == exact.keys()
    for row in intervals:
        assert (row.n_users, row.map_at_k) == pytest.approx(exact[row.recommender])
        assert 0 <= row.map_low <= row.map_at_k + 1e-12 <= row.map_high + 2e-12 <= 1
