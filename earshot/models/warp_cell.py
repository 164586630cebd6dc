"""NumPy implementation of one WARP task: a mini-batch gradient pass over the pairs of one cell."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from earshot.columns import FREQUENCY, TRACK, USER
from earshot.models.cells import (
    CELL,
    CHUNK_ROWS,
    from_matrix,
    to_matrix_chunks,
    to_doubles,
)

# Adagrad's sums of squared gradients, saved with the model so that training can resume.
SQUARED_GRADIENTS = "squared_gradients"

# One row per vector. The last weight is the bias for tracks and the constant 1 for users.
STATE_SCHEMA = (
    f"is_track boolean, id int, weights array<float>, {SQUARED_GRADIENTS} array<float>"
)

# Minimum number of mini-batches per cell (given enough pairs) and maximum mini-batch size.
MIN_BATCHES = 64
MAX_BATCH_PAIRS = 1_024


class _TrainedVectors(NamedTuple):
    """A cell's vector keys (users first) with their trained weights and Adagrad accumulators."""

    vectors: pa.Table
    weights: np.ndarray
    squares: np.ndarray


@dataclass(frozen=True)
class CellTrainer:
    """Trainer for one cell, seeded by ``entropy`` and the cell id so retries are deterministic."""

    learning_rate: float
    max_sampled: int
    n_tracks: int
    entropy: tuple[int, ...]

    def new_state(self, vectors: pa.Table, pairs: pa.Table) -> pa.Table:
        """Run one training pass and return all of the cell's vectors."""
        trained = self._train(vectors, pairs)
        return _build_state_table(
            trained.vectors,
            {"weights": trained.weights, SQUARED_GRADIENTS: trained.squares},
        )

    def _train(self, vectors: pa.Table, pairs: pa.Table) -> _TrainedVectors:
        rng = np.random.default_rng([*self.entropy, vectors[CELL][0].as_py()])
        order = np.lexsort((np.asarray(vectors["id"]), np.asarray(vectors["is_track"])))
        keys = vectors.select(["is_track", "id"]).take(order)
        n_users = np.count_nonzero(~np.asarray(keys["is_track"]))
        positive_codes, play_counts = _encode_pairs(
            pairs, np.asarray(keys["id"]), n_users
        )
        weights, squared_grads = (
            _to_ordered_matrix(vectors[name], order)
            for name in ("weights", SQUARED_GRADIENTS)
        )
        state = _TrainedVectors(keys, weights, squared_grads)
        del order
        if not len(pairs):
            return state

        # From here on, users and tracks are row indices into the state.
        n_batches = min(
            len(pairs), max(MIN_BATCHES, math.ceil(len(pairs) / MAX_BATCH_PAIRS))
        )
        for batch in np.array_split(rng.permutation(len(positive_codes)), n_batches):
            users, positives = np.divmod(positive_codes[batch], len(keys))
            samples = rng.integers(n_users, len(keys), (len(batch), self.max_sampled))
            codes = users[:, None] * len(keys) + samples
            is_negative = (
                positive_codes.take(np.searchsorted(positive_codes, codes), mode="clip")
                != codes
            )
            violations, negatives, n_sampled = _find_margin_violations(
                weights, users, positives, samples, is_negative
            )
            loss = play_counts[batch[violations]] * np.log1p(
                (self.n_tracks - 1) // n_sampled
            )
            self._step(
                state,
                users[violations],
                positives[violations],
                negatives,
                loss[:, None],
            )
        return state

    def _step(
        self,
        state: _TrainedVectors,
        users: np.ndarray,
        positives: np.ndarray,
        negatives: np.ndarray,
        loss: np.ndarray,
    ) -> None:
        """Apply one Adagrad step to raise each positive track's score relative to its negative."""
        user_grads = loss * (state.weights[negatives] - state.weights[positives])
        user_grads[:, -1] = 0
        negative_grads = loss * state.weights[users]
        rows = np.concatenate([users, positives, negatives])
        order = np.argsort(rows, kind="stable")
        gradients = np.concatenate([user_grads, -negative_grads, negative_grads])[order]
        unique_rows, starts = np.unique(rows[order], return_index=True)

        state.squares[unique_rows] += np.add.reduceat(gradients**2, starts)
        step = np.add.reduceat(gradients, starts) / np.sqrt(state.squares[unique_rows])
        state.weights[unique_rows] -= self.learning_rate * step


def _encode_pairs(
    pairs: pa.Table, ids: np.ndarray, n_users: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct (user row, track row) pairs as sorted integers, with their play counts."""
    codes = np.searchsorted(ids[:n_users], pairs[USER]) * len(ids) + n_users
    codes += np.searchsorted(ids[n_users:], pairs[TRACK])
    unique_codes, first_indices = np.unique(codes, return_index=True)
    return unique_codes, to_doubles(pairs[FREQUENCY])[first_indices]


def _find_margin_violations(
    weights: np.ndarray,
    users: np.ndarray,
    positives: np.ndarray,
    samples: np.ndarray,
    is_negative: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each violating pair's index, first violating negative and count of negatives tried."""
    user_vectors = weights[users]
    threshold = (user_vectors * weights[positives]).sum(axis=1, keepdims=True) - 1
    violates = is_negative & (
        np.einsum("pf,pdf->pd", user_vectors, weights[samples]) > threshold
    )
    rows = np.flatnonzero(violates.any(axis=1))
    first_violation = violates[rows].argmax(axis=1)
    return (
        rows,
        samples[rows, first_violation],
        is_negative.cumsum(axis=1)[rows, first_violation],
    )


def _to_ordered_matrix(column: pa.ChunkedArray, order: np.ndarray) -> np.ndarray:
    """Convert a vector column to a matrix in the given row order, copying the data only once."""
    # Arrow's memory pools retain freed memory, so release it for NumPy to use.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    chunks = to_matrix_chunks(column)
    positions = np.argsort(order).astype(np.int32)
    matrix = np.empty((len(column), chunks[0][1].shape[1]))
    for rows, values in chunks:
        matrix[positions[rows]] = values
    return matrix


def _downcast_in_place(matrix: np.ndarray) -> np.ndarray:
    """Downcast a matrix to float32, overwriting the first half of its own buffer."""
    result = matrix.ravel().view(np.float32)[: matrix.size].reshape(matrix.shape)
    for start in range(0, len(matrix), CHUNK_ROWS):
        result[start : start + CHUNK_ROWS] = matrix[start : start + CHUNK_ROWS].astype(
            np.float32
        )
    return result


def _build_state_table(keys: pa.Table, matrices: dict[str, np.ndarray]) -> pa.Table:
    columns = {
        name: from_matrix(_downcast_in_place(matrix))
        for name, matrix in matrices.items()
    }
    return pa.table({"is_track": keys["is_track"], "id": keys["id"], **columns})
