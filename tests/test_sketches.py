"""Tests that sketch-based profiling estimates stay within their error bounds."""

import pytest
from pyspark.sql.functions import col, floor, timestamp_seconds, when

from earshot.operators import sketches
from earshot.plans import profiling
from tests.helpers import fetch, rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def wide_log(spark):
    """Return a two-month log of 60,000 users. One track has a third of the listens; the rest appear once."""
    track_col = when(col("id") % 3 == 0, "hit").otherwise(col("id").cast("string"))
    return spark.range(120_000).select(
        floor(col("id") / 2).alias("user_id"),
        track_col.alias("recording_msid"),
        timestamp_seconds(col("id") % 2 * 3_000_000).alias("listened_at"),
    )


def test_monthly_cardinalities_are_within_error_bounds(spark, folder):
    exact = fetch(
        folder,
        """
        SELECT coalesce(month, 'total') AS period, count(*),
            count(DISTINCT user_id), count(DISTINCT recording_msid)
        FROM (
            SELECT *, coalesce(strftime(make_timestamp(epoch_us(listened_at)), '%Y-%m'), 'unknown')
                AS month
            FROM (SELECT * FROM interactions_train UNION ALL SELECT * FROM interactions_test)
        )
        GROUP BY ROLLUP (month) ORDER BY period
        """,
    )
    estimated = rows(profiling.approx_monthly_shapes(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_large_sketches_are_accurate_and_ignore_duplicates_and_order(wide_log):
    def estimate_by_period(log_df):
        cardinalities_df = sketches.estimate_cardinalities(
            sketches.monthly_summaries(log_df)
        )
        return {period: tuple(counts) for period, _, *counts in rows(cardinalities_df)}

    baseline = estimate_by_period(wide_log.coalesce(1))
    assert baseline["1970-02"] == pytest.approx((60_000, 40_001), rel=0.03)
    assert baseline["total"] == pytest.approx((60_000, 80_001), rel=0.03)
    assert baseline == estimate_by_period(wide_log.union(wide_log).repartition(5))


def test_damped_popularity_is_within_error_bounds(spark, folder):
    exact = fetch(
        folder,
        """
        SELECT recording_msid, count(*), count(DISTINCT user_id) FROM interactions_train
        WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY 1 ORDER BY 1
        """,
    )
    estimated = rows(profiling.approx_damped_popularity(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, plays, listeners, score), (*_, exact_listeners) in zip(estimated, exact):
        assert 1 <= listeners <= plays
        assert listeners == pytest.approx(exact_listeners, rel=0.05, abs=1)
        assert score == plays / (listeners + 10)


def test_estimates_distinct_listeners_of_popular_track(wide_log):
    top_track_df = sketches.estimate_popularity(wide_log.union(wide_log)).filter(
        "recording_msid = 'hit'"
    )
    assert top_track_df.first()[1:3] == (80_000, pytest.approx(40_000, rel=0.04))


@pytest.mark.parametrize("share", [0.002, 0.05])
def test_heavy_hitters_are_within_error_bounds(spark, folder, share):
    heavy_hitters = profiling.approx_heavy_keys(spark, folder, share=share).collect()
    for side, key in (("track", "recording_msid"), ("user", "user_id")):
        sql = f"SELECT {key}::VARCHAR, count(*) FROM interactions_train WHERE {key} NOT NULL"
        exact = dict(fetch(folder, f"{sql} GROUP BY 1"))
        threshold = share * sum(exact.values())
        estimated = {
            row.entity_id: row.approx_plays for row in heavy_hitters if row.side == side
        }
        assert {
            entity_id for entity_id, plays in exact.items() if plays >= threshold
        } <= estimated.keys()
        for entity_id, plays in estimated.items():
            assert exact[entity_id] >= threshold / 2
            assert abs(plays - exact[entity_id]) <= threshold / 4


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(wide_log):
    heavy_hitters = rows(sketches.find_heavy_hitters(wide_log.coalesce(1)))
    assert heavy_hitters == [("track", "hit", pytest.approx(40_000, abs=60))]
