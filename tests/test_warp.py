"""Tests for stratified WARP training."""

import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from earshot.models import cells, search, warp
from earshot.models.warp import WarpSettings
from earshot.models.warp_cell import CellTrainer
from earshot.operators.lists import flatten
from earshot.plans import warp as jobs
from earshot.session import create_local_table
from earshot.sources.models import load_model
from tests import brute_force
from tests.helpers import rows

# Three groups of 20 users each play a disjoint set of 100 tracks. 20% of the pairs are held out.
GROUP_PAIRS = [(u, t) for u in range(60) for t in range(300) if u // 20 == t // 100]
HELD_OUT = {(u, f"t{t}") for u, t in GROUP_PAIRS if (u + t) % 5 == 0}


@pytest.fixture(scope="module")
def train(spark):
    plays = [(u, f"t{t}", 1 + (u + t) % 3) for u, t in GROUP_PAIRS if (u + t) % 5]
    return create_local_table(
        spark, plays, "user_id bigint, recording_msid string, frequency bigint"
    )


def test_single_margin_violation_applies_expected_adagrad_update():
    weights = np.array([[0.5, 1.0], [0.25, 0.0], [-0.5, 0.125]])
    keys = {"is_track": [False, True, True], "id": [1, 1, 2], "cell": [0, 0, 0]}
    vectors = pa.table(
        {**keys, "weights": weights.tolist(), warp.SQUARED_GRADIENTS: [[1.0, 1.0]] * 3}
    )
    pairs = pa.table({"user_id": [1], "recording_msid": [1], "frequency": [3]})
    trainer = CellTrainer(
        learning_rate=0.05, max_sampled=50, n_tracks=101, entropy=(1,)
    )
    updated_state = trainer.new_state(vectors, pairs)

    # Samples of the positive track are not counted, so the first negative sample violates the
    # margin and the estimated rank is 100.
    gradients = 3 * np.log(1 + 100) * np.array([[-0.5 - 0.25, 0], [-0.5, -1], [0.5, 1]])
    expected = weights - 0.05 * gradients / np.sqrt(1 + gradients**2)
    assert np.array(updated_state["weights"].to_pylist()) == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_one_epoch_ranks_positives_above_negatives(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    factors = jobs.fit_warp(spark, input_dir, output=tmp_path).collect()
    train = brute_force.play_counts(input_dir, "train")
    ids = {("user", str(user)) for user, _ in train} | {
        ("track", track) for _, track in train
    }
    assert sorted(row[:2] for row in factors) == sorted(ids)
    assert np.isfinite(
        [[*row.features, row.bias] for row in factors]
    ).sum() == 11 * len(ids)

    rankings = brute_force.rank_all_tracks(tmp_path / "model_warp")
    assert brute_force.compute_mean_auc(rankings, train) > 0.65
    assert len({tuple(ranking) for ranking in rankings.values()}) == len(rankings)


def test_epoch_validation_uses_integer_encoded_ids(spark, awkward, monkeypatch):
    id_dtypes = []
    original_recommend = search.recommend

    def recommend_spy(model, *args, **kwargs):
        id_dtypes.append(dict(model.tracks.dtypes)["recording_msid"])
        return original_recommend(model, *args, **kwargs)

    monkeypatch.setattr(search, "recommend", recommend_spy)
    jobs.tune_warp_epochs(spark, awkward, settings=WarpSettings(blocks=1))
    assert id_dtypes == ["int"]


def test_cell_trainer_returns_vectors_without_extra_copy():
    matrix = (
        np.random.default_rng(0).uniform(0.1, 0.2, (200_000, 11)).astype(np.float32)
    )
    ids = np.arange(len(matrix))
    values = cells.from_matrix(matrix)
    keys = {"is_track": ids > 0, "id": ids, "cell": 0 * ids}
    vectors = pa.table({**keys, "weights": values, warp.SQUARED_GRADIENTS: values})
    pairs = pa.table({"user_id": [0], "recording_msid": [1], "frequency": [3]})

    tracemalloc.start()
    updated_state = CellTrainer(0.05, 10, len(ids), (1,)).new_state(vectors, pairs)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    for column in ("weights", warp.SQUARED_GRADIENTS):
        assert (cells.to_matrix(updated_state[column]) != matrix).any(axis=1).sum() == 3
    assert peak_bytes < 5 * matrix.nbytes
