"""Per-task NumPy kernels that score a batch of users against one block of tracks.

Candidates are selected with a fast float32 matrix multiplication. Pairs that cannot be resolved
within its error bound are rescored in float64 with a fixed summation order, so results are exact
and identical vectors tie regardless of their position.

Each row of a ``visits`` table is a probe: one user's query against a block or shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.columns import BIAS, FEATURES, RECOMMENDATIONS, SCORE, TRACK, USER
from earshot.models.cells import to_doubles, to_lists, to_matrix

BLOCK = "block"
BLOCKS = "blocks"

# Number of approximate scores computed per tile.
TILE_SCORES = 1 << 21

# Duplicate track vectors tie for every user, and all tracks may tie for an all-zero user vector.
# Above this many unresolved candidates, rescoring runs one user at a time to bound memory usage.
CANDIDATE_LIMIT = 512

# Approximate scores lie within [-1, 1]. Seen tracks are masked with a score below any cutoff.
_MIN_CUTOFF = -2.0
_SEEN_TRACK_SCORE = -3.0

# Number of exact scores computed per batch.
_EXACT_SCORES = 1 << 14

# A shard's buffered results are reduced to the top k once they exceed this many lists per probe.
_GATHERED_LISTS = 2

# Recommendation list entries as parallel arrays of row indices, column indices and scores.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class Block:
    """A block's tracks sorted by id, preprocessed once and reused for every probe."""

    def __init__(self, tracks: pa.Table):
        order = np.asarray(pc.sort_indices(tracks[TRACK]))
        self.ids = tracks[TRACK].combine_chunks().take(order)
        self.features = to_matrix(tracks[FEATURES])[order]
        self.bias = to_doubles(tracks[BIAS])[order]
        self.longest = np.linalg.norm(self.features, axis=1).max()
        self.largest = np.abs(self.bias).max()
        scaled = np.c_[
            self.features / (self.longest or 1), self.bias / (self.largest or 1)
        ]
        self.scaled = np.ascontiguousarray(scaled.T, np.float32)

    @cached_property
    def originals(self) -> np.ndarray:
        """For each track, the index of the first track with identical features."""
        as_bytes = self.features.view(f"V{self.features[0].nbytes}").ravel()
        _, first_indices, inverse = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        return first_indices[inverse]


class BlockShard:
    """A group of blocks keyed by block id.

    ``places`` maps each block to the positions of its tracks among the shard's sorted track ids.
    ``block_at`` and ``column_at`` map a position back to its block and column.
    """

    def __init__(self, tracks: pa.Table):
        batches = defaultdict(list)
        for batch in tracks.to_batches():
            for block_id, rows in _group_rows_by_value(np.asarray(batch[BLOCK])):
                batches[block_id].append(batch.take(rows))
        self.blocks = {
            b: Block(pa.Table.from_batches(batches.pop(b))) for b in sorted(batches)
        }
        ids = pa.concat_arrays([block.ids for block in self.blocks.values()])
        order = np.asarray(pc.sort_indices(ids))
        sizes = [len(block.ids) for block in self.blocks.values()]
        self.places = dict(
            zip(self.blocks, np.split(np.argsort(order), np.cumsum(sizes)))
        )
        self.block_at = np.repeat(list(self.blocks), sizes)[order]
        self.column_at = np.concatenate([np.arange(size) for size in sizes])[order]


class BlockScores:
    """The score matrix for a batch of users (rows) and a block's tracks (columns, sorted by id)."""

    def __init__(self, visits: pa.Table, block: Block | pa.Table):
        self._block = block = block if isinstance(block, Block) else Block(block)
        self.ids = block.ids
        self._tracks = block.features
        self._track_bias = block.bias
        self._users = to_matrix(visits[FEATURES])
        self._user_bias = to_doubles(visits[BIAS])

        # Each user's scores are scaled into [-1, 1], so one error bound holds for all of them.
        max_norm, max_bias = block.longest, block.largest
        self._scale = np.linalg.norm(self._users, axis=1) * max_norm + max_bias
        self._scale[self._scale == 0] = 1
        left = (
            np.c_[self._users * max_norm, np.full(len(visits), max_bias)]
            / self._scale[:, None]
        )
        self._left = left.astype(np.float32)
        self._right = block.scaled
        self.error = (left.shape[1] + 4) * np.finfo(np.float32).eps

    def tiles(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the approximate scores in batches of rows, as ``(row offset, tile)`` pairs."""
        tile_rows = min(len(self._left), max(1, TILE_SCORES // len(self.ids)))
        buffer = np.empty((tile_rows, len(self.ids)), np.float32)
        for offset in range(0, len(self._left), tile_rows):
            left = self._left[offset : offset + tile_rows]
            yield offset, np.matmul(left, self._right, out=buffer[: len(left)])

    def screened(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert the given rows' exact scores to the scale of the approximate scores."""
        scaled = (scores - self._user_bias[rows]) / self._scale[rows]
        return scaled.clip(_MIN_CUTOFF, -_MIN_CUTOFF).astype(np.float32)

    def margins(self) -> np.ndarray:
        """Return each row's bound on the difference between approximate and exact scores.

        The bound includes the rounding error that a very large user bias adds to exact scores.
        """
        bias_error = (
            4 * np.finfo(np.float64).eps * np.abs(self._user_bias) / self._scale
        )
        return (self.error + bias_error.clip(max=4)).astype(np.float32)

    def exact(self, rows: np.ndarray | int, columns: np.ndarray) -> np.ndarray:
        """Compute exact scores, summing left to right to match the column function ``dot``."""
        return (
            self._dots(rows, columns)
            + self._user_bias[rows]
            + self._track_bias[columns]
        )

    def exact_in_row(self, row: int, columns: np.ndarray) -> np.ndarray:
        """Compute one user's exact scores, deduplicating dot products above ``CANDIDATE_LIMIT``."""
        if len(columns) <= CANDIDATE_LIMIT:
            return self.exact(row, columns)
        is_nonzero = self._users[row].any()
        canonical = (
            self._block.originals[columns] if is_nonzero else np.zeros_like(columns)
        )
        unique, inverse = np.unique(canonical, return_inverse=True)
        return (
            self._dots(row, unique)[inverse]
            + self._user_bias[row]
            + self._track_bias[columns]
        )

    def _dots(self, rows: np.ndarray | int, columns: np.ndarray) -> np.ndarray:
        products = self._users.take(rows, axis=0) * self._tracks.take(columns, axis=0)
        return (
            products.cumsum(axis=1)[:, -1] if products.size else np.zeros(len(columns))
        )


def best_tracks(visits: pa.Table, block: Block | pa.Table, k: int) -> pa.Table:
    """Return each probe's top ``k`` block tracks that reach ``floor`` and are not in ``heard``."""
    scores = BlockScores(visits, block)
    return _to_recommendation_table(
        visits, scores.ids, top_k_entries(visits, scores, k)
    )


def top_k_in_shard(visits: pa.Table, shard: BlockShard, k: int) -> _Entries:
    """Return each probe's top ``k`` shard positions that reach ``floor``, across its ``blocks``."""
    block_lists = visits[BLOCKS].combine_chunks()
    probe_rows = np.asarray(pc.list_parent_indices(block_lists))
    vectors, results = visits.select([FEATURES, BIAS, "floor"]), []
    for block_id, indices in _group_rows_by_value(np.asarray(block_lists.flatten())):
        probes = vectors.take(probe_rows[indices])
        rows, columns, exact = top_k_entries(
            probes, BlockScores(probes, shard.blocks[block_id]), k
        )
        results.append(
            (probe_rows[indices[rows]], shard.places[block_id][columns], exact)
        )
        if sum(len(entries[0]) for entries in results) > _GATHERED_LISTS * k * len(
            visits
        ):
            results = [_merge_entries(results, k)]
    return _merge_entries(results, k)


def _group_rows_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    unique, starts = np.unique(values[order], return_index=True)
    return zip(unique.tolist(), np.split(order, starts[1:]))


def _merge_entries(results: list[_Entries], k: int) -> _Entries:
    rows, columns, exact = map(np.concatenate, zip(*results))
    order = np.lexsort((columns, -exact, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], columns[order], exact[order]


def top_k_entries(visits: pa.Table, scores: BlockScores, k: int) -> _Entries:
    """Return the entries for ``best_tracks``, sorted by row, descending score and track id."""
    thresholds = scores.screened(np.arange(len(visits)), to_doubles(visits["floor"]))
    margins = scores.margins()
    seen_rows = seen_columns = np.zeros(0, int)
    if "heard" in visits.column_names:
        seen = visits["heard"].combine_chunks()
        seen_rows = np.asarray(pc.list_parent_indices(seen))
        seen_columns = np.asarray(pc.index_in(seen.flatten(), scores.ids))

    results = []
    for offset, tile in scores.tiles():
        span = slice(offset, offset + len(tile))
        seen_span = slice(*np.searchsorted(seen_rows, [span.start, span.stop]))
        tile[seen_rows[seen_span] - offset, seen_columns[seen_span]] = _SEEN_TRACK_SCORE
        cutoff = (
            np.maximum(thresholds[span], _kth_largest_lower_bound(tile, k))
            - 2 * margins[span]
        )
        is_candidate = tile >= cutoff.clip(min=_MIN_CUTOFF)[:, None]
        if np.count_nonzero(is_candidate) > (k + CANDIDATE_LIMIT) * len(tile):
            _keep_top_k(scores, is_candidate, offset, k)
        rows, columns = np.divmod(np.flatnonzero(is_candidate), tile.shape[1])
        exact = scores.exact(rows + offset, columns)
        rank_in_row = np.arange(len(rows)) - np.searchsorted(rows, rows)
        # The sort is stable, so ties stay ordered by track id.
        order = np.lexsort((-exact, rows))[rank_in_row < k]
        results.append((rows[order] + offset, columns[order], exact[order]))
    return tuple(map(np.concatenate, zip(*results)))


def _to_recommendation_table(
    visits: pa.Table, ids: pa.Array, entries: _Entries
) -> pa.Table:
    rows, columns, exact = entries
    structs = pa.StructArray.from_arrays([ids.take(columns), exact], [TRACK, SCORE])
    lists = to_lists(structs, np.bincount(rows, minlength=len(visits)))
    return pa.table({USER: visits[USER], BLOCK: visits[BLOCK], RECOMMENDATIONS: lists})


def count_tracks_ahead(visits: pa.Table, block: Block | pa.Table) -> pa.Table:
    """Count the block's tracks that rank above each of the probes' ``targets``.

    Each user's approximate scores are sorted once, and their targets are located by binary search.
    Only tracks within the error margin of a target are rescored and sorted exactly.
    """
    scores = BlockScores(visits, block)
    width = len(scores.ids)
    lists = visits["targets"].combine_chunks()
    targets = lists.flatten()
    rows = np.asarray(pc.list_parent_indices(lists))
    target_scores = to_doubles(targets.field(SCORE))
    scaled_scores = scores.screened(rows, target_scores)
    margins = scores.margins()[rows]
    all_ids = pa.concat_arrays([scores.ids, targets.field(TRACK)])
    id_order, target_order = np.split(
        np.asarray(pc.rank(all_ids, tiebreaker="dense")), [width]
    )

    lower = scaled_scores - margins
    upper = scaled_scores + margins
    bounds = np.searchsorted(rows, np.arange(len(visits) + 1)).tolist()

    n_ahead = np.zeros(len(targets), np.int64)
    for offset, tile in scores.tiles():
        near_ties = []
        for row, row_scores in enumerate(tile, offset):
            span = slice(bounds[row], bounds[row + 1])
            n_ahead[span], row_near_ties = _screen_score_row(
                row_scores, lower[span], upper[span]
            )
            near_ties.append(row_near_ties)

        span, columns = slice(
            bounds[offset], bounds[offset + len(tile)]
        ), np.concatenate(near_ties)
        near_tie_rows = offset + np.repeat(
            np.arange(len(tile)), list(map(len, near_ties))
        )
        batches = np.array_split(
            np.arange(len(columns)), len(columns) // _EXACT_SCORES + 1
        )
        exact = np.concatenate(
            [scores.exact(near_tie_rows[idx], columns[idx]) for idx in batches]
        )
        near_ties_before = _count_before(
            (id_order[columns], -exact, near_tie_rows),
            (target_order[span], -target_scores[span], rows[span]),
        )
        n_ahead[span] += near_ties_before - np.searchsorted(near_tie_rows, rows[span])
    return pa.table({"visit": rows, "ahead": n_ahead})


def _screen_score_row(
    row_scores: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of scores above each interval, and the columns of the near ties.

    Near ties are scores inside any interval. They need rescoring and are excluded from the counts.
    """
    columns = np.flatnonzero(row_scores >= lower.min(initial=np.inf))
    candidates = row_scores[columns]
    sorted_scores = np.sort(candidates)
    stops = sorted_scores.searchsorted(upper, "right")
    is_non_empty = sorted_scores.searchsorted(lower) < stops
    is_near_tie = np.zeros(len(candidates), bool)
    for low, high in zip(lower[is_non_empty], upper[is_non_empty]):
        is_near_tie |= (candidates >= low) & (candidates <= high)
    near_ties = columns[is_near_tie]
    near_ties_above = len(near_ties) - np.sort(row_scores[near_ties]).searchsorted(
        upper, "right"
    )
    return len(candidates) - stops - near_ties_above, near_ties


def _count_before(
    items: tuple[np.ndarray, ...], targets: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Count the items that sort strictly before each target, given keys in ``lexsort`` order."""
    order = np.lexsort([np.concatenate(key) for key in zip(targets, items)])
    counts = np.empty(len(order), np.int64)
    counts[order] = np.cumsum(order >= len(targets[0]))
    return counts[: len(targets[0])]


def _keep_top_k(
    scores: BlockScores, is_candidate: np.ndarray, offset: int, k: int
) -> None:
    """Update a tile's candidate mask in place, keeping only the top ``k`` candidates per row."""
    for row, mask in enumerate(is_candidate, offset):
        columns = np.flatnonzero(mask)
        order = np.argsort(-scores.exact_in_row(row, columns), kind="stable")
        mask[columns[order[k:]]] = False


def _kth_largest_lower_bound(tile: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th largest value.

    The columns are split into about 8 * k groups, and the bound is the k-th largest group maximum.
    This is much cheaper than computing the exact value.
    """
    n_rows, n_columns = tile.shape
    if n_columns < k:
        return np.full(n_rows, _MIN_CUTOFF, np.float32)
    per_group = max(1, n_columns // (8 * k))
    maxima = (
        tile[:, : n_columns - n_columns % per_group]
        .reshape(n_rows, per_group, -1)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]
