"""Tests for catalogue ranking: exactness on floating-point edge cases, pruning and approximate search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.models import approximate, blocks, catalogue
from tests import brute_force, made_up
from tests.helpers import rows, setting

values = st.sampled_from([0.0, 1.0, -1.0, 1 + 2**-23]) | st.floats(
    allow_nan=False, allow_infinity=False, width=32
)
vectors = st.lists(
    st.tuples(st.lists(values, min_size=3, max_size=3), values), min_size=1
)


def make_search_test_data(users, tracks):
    """Return a table of user queries, a track block and each user's expected ranking of the block."""
    track_rows = [
        dict(recording_msid=str(i), features=f, bias=b)
        for i, (f, b) in enumerate(tracks)
    ]
    queries = [
        dict(user_id=i, block=0, features=f, bias=b) for i, (f, b) in enumerate(users)
    ]

    def score(user, track):
        products = np.multiply(user["features"], track["features"])
        return products[0] + products[1] + products[2] + user["bias"] + track["bias"]

    rankings = []
    for user in queries:
        ranked = sorted(
            (-score(user, track), track["recording_msid"]) for track in track_rows
        )
        rankings.append(
            [
                {"recording_msid": track_id, "score": -neg_score}
                for neg_score, track_id in ranked
            ]
        )
    return pa.Table.from_pylist(queries), pa.Table.from_pylist(track_rows), rankings


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(users=vectors, tracks=vectors, k=st.integers(1, 4), with_floor=st.booleans())
def test_block_top_k_is_exact_for_any_finite_values(users, tracks, k, with_floor):
    queries, block, rankings = make_search_test_data(users, tracks * 7)
    expected = [
        [e for e in ranking if e["recording_msid"] != "1"][:k] for ranking in rankings
    ]
    min_scores = [top_k[-1]["score"] if with_floor else -np.inf for top_k in expected]
    queries = queries.append_column("floor", [min_scores]).append_column(
        "heard", [[["1"]] * len(users)]
    )
    assert (
        blocks.best_tracks(queries, block, k)["recommendations"].to_pylist() == expected
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(users=vectors, tracks=vectors)
def test_block_ranks_are_exact_for_any_finite_values(users, tracks):
    queries, block, rankings = make_search_test_data(users, tracks * 2)
    ranks = blocks.count_tracks_ahead(
        queries.append_column("targets", [rankings]), block
    )
    assert ranks["ahead"].to_pylist() == list(range(2 * len(tracks))) * len(users)


def test_breaks_many_ties_exactly_with_bounded_memory():
    rng = np.random.default_rng(3)
    distinct_tracks = [(vector, 0.0) for vector in rng.normal(size=(3, 3)).tolist()]
    users = [
        ([0.0] * 3, 0.0),
        *((vector, 1.0) for vector in rng.normal(size=(99, 3)).tolist()),
    ]
    queries, block, rankings = make_search_test_data(
        users, distinct_tracks * 2 * blocks.CANDIDATE_LIMIT
    )

    tracemalloc.start()
    top_k = blocks.best_tracks(
        queries.append_column("floor", [[-np.inf] * len(users)]), block, 5
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert top_k["recommendations"].to_pylist() == [ranking[:5] for ranking in rankings]
    assert peak_bytes < 8 * len(users) * len(block)

    rank_queries = queries.append_column(
        "targets", [[ranking[::1000] for ranking in rankings]]
    )
    ranks = blocks.count_tracks_ahead(rank_queries, block)["ahead"].to_pylist()
    assert ranks == list(range(0, len(block), 1000)) * len(users)


@pytest.fixture
def scored_pairs(monkeypatch):
    """Record the number of user-track pairs scored by each catalogue search."""
    counts = []
    original_serve = catalogue.Catalogue.serve

    def serve_spy(self, visits, n_visits, *args):
        counts.append(sum(n * self.sizes[block] for block, n in n_visits.items()))
        return original_serve(self, visits, n_visits, *args)

    monkeypatch.setattr(catalogue.Catalogue, "serve", serve_spy)
    return counts


@pytest.fixture
def even_blocks(spark):
    """Make Spark sample every track during range partitioning so all blocks are the same size."""
    with setting(
        spark, "spark.sql.execution.rangeExchange.sampleSizePerPartition", "100000"
    ):
        yield


def write_model(data_dir, user_factors, track_factors):
    tables = {
        "model_users": [
            (i, vector, 0.0) for i, vector in enumerate(user_factors.tolist())
        ],
        "model_tracks": [
            (f"t{i}", vector, 0.0) for i, vector in enumerate(track_factors.tolist())
        ],
    }
    return made_up.write_tables(data_dir, tables)


def assert_nearly_exact(actual_df, data_dir, k):
    recalls, recs_by_user = [], {}
    for user, *entry in rows(actual_df):
        recs_by_user.setdefault(user, []).append(entry)
    for user, scores in brute_force.rank_all_tracks(data_dir).items():
        ranks, tracks, actual_scores = zip(*recs_by_user.pop(user))
        assert ranks == tuple(range(1, k + 1)) and len(set(tracks)) == k
        assert actual_scores == pytest.approx([scores[track] for track in tracks])
        sort_keys = [(-score, track) for score, track in zip(actual_scores, tracks)]
        assert sort_keys == sorted(sort_keys)
        kth_best = list(scores.values())[k - 1]
        recalls.append(np.mean([scores[track] >= kth_best for track in tracks]))
    assert not recs_by_user
    assert np.mean(recalls) >= 0.9 and np.quantile(recalls, 0.01) >= 0.5


def test_computes_ranks_without_allocating_sort_key_per_score():
    rng = np.random.default_rng(5)
    users, tracks = (
        [(v, 0.0) for v in rng.normal(size=(n, 3)).tolist()] for n in (60, 2_000)
    )
    queries, block, rankings = make_search_test_data(users, tracks)
    queries = queries.append_column(
        "targets", [[ranking[::500] for ranking in rankings]]
    )

    tracemalloc.start()
    ranks = blocks.count_tracks_ahead(queries, block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ranks["ahead"].to_pylist() == [0, 500, 1_000, 1_500] * len(users)
    assert peak_bytes < 12 * len(users) * len(tracks)


def test_hot_block_processes_queries_in_batches(spark):
    def get_batch_size(queries, block):
        return pa.table({"n_visits": [len(queries)]})

    vector_exprs = "array(1f) AS features", "0f AS bias", "0 AS block"
    tracks_df = spark.range(3).selectExpr("string(id) AS recording_msid", *vector_exprs)
    queries_df = spark.range(4_000).selectExpr("id AS user_id", *vector_exprs)
    result_df = catalogue.Catalogue(tracks_df, [3]).serve(
        queries_df, {0: 4_000}, get_batch_size, "n_visits long"
    )
    batch_sizes = [n_queries for (n_queries,) in result_df.collect()]
    assert sum(batch_sizes) == 4_000 and max(batch_sizes) <= 1_000
