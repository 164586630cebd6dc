"""Select top-k candidates using integer track indices, since ids would dominate the shuffle size.

Each shard yields up to k candidates per user, and most are discarded. Candidates are therefore
shuffled as packed (index, score) records, and ids are resolved only for the selected ones. The id
lookup is split into shards of bounded size and covers only tracks selected for at least one user.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
)

from earshot.columns import RECOMMENDATIONS, SCORE, TRACK, USER
from earshot.functions.vectors import integer_array
from earshot.models.blocks import (
    BLOCK,
    Block,
    BlockScores,
    BlockShard,
    top_k_entries,
    top_k_in_shard,
)
from earshot.models.catalogue import PROBES_PER_BATCH, ShardedCatalogue
from earshot.models.cells import (
    CELL,
    choose_cell_count,
    apply_batched_per_cell,
    to_lists,
)
from earshot.models.search import best_first, list_type
from earshot.sources.scratch import checkpoint, materialize, materialize_with_count

CANDIDATES = "candidates"

# Bounds on the candidates per task when grouping by user, small enough to sort in memory.
MIN_TASK_CANDIDATES = 1 << 16
MAX_TASK_CANDIDATES = 1 << 23

# Size of one recommendation entry, including its track id, in packed candidates.
CANDIDATES_PER_ENTRY = 8

# Each task holds one id lookup shard in memory.
MAX_LOOKUP_SHARD_IDS = 1 << 19


class CandidateSelector:
    """Executor-side top-``k`` candidate selection. Track indices are ordered by block, then id."""

    def __init__(self, catalogue: ShardedCatalogue, k: int):
        self.k = k
        self.n_shelves = max(catalogue.shelves) + 1
        self.starts = np.r_[0, np.cumsum(catalogue.sizes)]
        self.layout = np.dtype(
            [("number", np.min_scalar_type(self.starts[-1])), (SCORE, "<f8")]
        )

    def from_block(self, probes: pa.Table, block: Block) -> pa.Table:
        """Return each user's ``candidates`` in a block and the score ``floor`` for other blocks."""
        rows, columns, scores = top_k_entries(
            probes, BlockScores(probes, block), self.k
        )
        lengths = np.bincount(rows, minlength=len(probes))
        thresholds = np.full(len(probes), -np.inf)
        is_full = lengths == self.k
        thresholds[is_full] = scores[lengths.cumsum()[is_full] - 1]
        packed = self._pack(
            self.starts[probes[BLOCK][0].as_py()] + columns, scores, lengths
        )
        return pa.table({USER: probes[USER], CANDIDATES: packed, "floor": thresholds})

    def from_shelf(self, probes: pa.Table, shard: BlockShard) -> pa.Table:
        """Return each user's ``candidates`` across the blocks they probe in a shard."""
        rows, positions, scores = top_k_in_shard(probes, shard, self.k)
        indices = self.starts[shard.block_at[positions]] + shard.column_at[positions]
        packed = self._pack(indices, scores, np.bincount(rows, minlength=len(probes)))
        return pa.table({USER: probes[USER], CANDIDATES: packed})

    def choose(self, batch: pa.RecordBatch) -> dict:
        """Select each user's top-k candidates. Ties are kept, as breaking them requires the ids."""
        entries, blob_indices = self.unpack(batch[CANDIDATES].flatten())
        rows = np.repeat(np.arange(len(batch)), batch[CANDIDATES].value_lengths())[
            blob_indices
        ]
        user_scores = np.split(
            entries[SCORE], np.searchsorted(rows, np.arange(1, len(batch)))
        )
        thresholds = np.array(
            [np.sort(scores)[-self.k :].min(initial=np.inf) for scores in user_scores]
        )
        is_top_k = entries[SCORE] >= thresholds[rows]
        top_k = entries[is_top_k]
        lengths = np.bincount(rows[is_top_k], minlength=len(batch))
        return {
            USER: batch[USER],
            CANDIDATES: self._pack(top_k["number"], top_k[SCORE], lengths),
        }

    def divide(self, batch: pa.RecordBatch, n_drawers: int) -> dict:
        """Split each user's candidates into one row per id lookup shard (``drawer``) they need."""
        entries, rows = self.unpack(batch[CANDIDATES])
        groups = rows * n_drawers + entries["number"].astype(np.int64) % n_drawers
        entries = entries[np.argsort(groups, kind="stable")]
        groups, lengths = np.unique(groups, return_counts=True)
        rows, shard_ids = np.divmod(groups, n_drawers)
        packed = self._pack(entries["number"], entries[SCORE], lengths)
        return {USER: batch[USER].take(rows), CANDIDATES: packed, "drawer": shard_ids}

    def name(self, selected: pa.Table, lookup: tuple[np.ndarray, pa.Array]) -> pa.Table:
        """Convert candidates to recommendations, using a lookup of sorted indices and their ids."""
        (indices, ids), (entries, rows) = lookup, self.unpack(selected[CANDIDATES])
        fields = [
            ids.take(np.searchsorted(indices, entries["number"])),
            entries[SCORE].copy(),
        ]
        resolved = pa.StructArray.from_arrays(fields, [TRACK, SCORE])
        lists = to_lists(resolved, np.bincount(rows, minlength=len(selected)))
        return pa.table({USER: selected[USER], RECOMMENDATIONS: lists})

    def _pack(
        self, indices: np.ndarray, scores: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        entries = np.empty(len(indices), self.layout)
        entries["number"], entries[SCORE] = indices, scores
        offsets = np.r_[0, np.cumsum(lengths)] * self.layout.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        )

    def unpack(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a binary column into a flat array of candidates and their row indices."""
        blobs = column.to_pylist()
        lengths = [len(blob) // self.layout.itemsize for blob in blobs]
        return np.frombuffer(b"".join(blobs), self.layout), np.arange(
            len(blobs)
        ).repeat(lengths)


def merge_candidates(
    selector: CandidateSelector, candidates: DataFrame, tracks: DataFrame, n_users: int
) -> DataFrame:
    """Merge each user's ``candidates`` rows into a single top-k recommendation list."""
    user_field = f"{USER} {dict(candidates.dtypes)[USER]}"

    def choose_task_count(entry_weight: int) -> int:
        workload = n_users * selector.k * entry_weight
        return choose_cell_count(
            candidates.sparkSession, workload, MIN_TASK_CANDIDATES, MAX_TASK_CANDIDATES
        )

    def collect_by_user(df: DataFrame, column: str, entry_weight: int) -> DataFrame:
        by_user = df.repartition(choose_task_count(entry_weight), USER).groupBy(USER)
        return by_user.agg(collect_list(column).alias(column))

    grouped = collect_by_user(candidates, CANDIDATES, selector.n_shelves + 1)
    selected = checkpoint(
        _map_arrow_batches(
            grouped, selector.choose, f"{user_field}, {CANDIDATES} binary"
        )
    )
    ids, n_ids = materialize_with_count(_lookup_track_ids(selector, selected, tracks))
    n_shards = max(1, math.ceil(n_ids / MAX_LOOKUP_SHARD_IDS))
    if n_shards == 1:
        requests = selected.withColumn("drawer", lit(0))
    else:
        schema = f"{user_field}, {CANDIDATES} binary, drawer bigint"
        requests = _map_arrow_batches(
            selected, partial(selector.divide, n_drawers=n_shards), schema
        )

    n_replicas = math.ceil(choose_task_count(1) / n_shards)
    cell = col("drawer") * n_replicas + pmod(F.hash(USER), n_replicas)
    first_cell = col("number") % n_shards * n_replicas
    replica_cells = sequence(first_cell, first_cell + n_replicas - 1).cast("array<int>")
    lists = apply_batched_per_cell(
        requests.select(USER, CANDIDATES, cell.cast("int").alias(CELL)),
        ids.withColumn(CELL, explode(replica_cells)),
        n_shards * n_replicas,
        _prepare_id_lookup,
        selector.name,
        f"{user_field}, {RECOMMENDATIONS} {list_type(tracks)}",
        PROBES_PER_BATCH,
    )
    if n_shards > 1:
        lists = collect_by_user(lists, RECOMMENDATIONS, CANDIDATES_PER_ENTRY)
        lists = lists.withColumn(RECOMMENDATIONS, flatten(RECOMMENDATIONS))
    return lists.withColumn(
        RECOMMENDATIONS, best_first(col(RECOMMENDATIONS), selector.k)
    )


def _lookup_track_ids(
    selector: CandidateSelector, selected: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Return the index (``number``) and id of each track selected for at least one user."""

    def extract_indices(batch: pa.RecordBatch) -> dict:
        entries, _ = selector.unpack(batch[CANDIDATES])
        return {"number": np.unique(entries["number"]).astype(np.int64)}

    selected_indices = materialize(
        _map_arrow_batches(selected, extract_indices, "number bigint").distinct()
    )
    offset = (
        row_number().over(Window.partitionBy(BLOCK).orderBy(asc_nulls_last(TRACK))) - 1
    )
    index = integer_array(selector.starts)[col(BLOCK)] + offset
    return tracks.select(index.alias("number"), TRACK).join(
        selected_indices, "number", "left_semi"
    )


def _prepare_id_lookup(ids: pa.Table) -> tuple[np.ndarray, pa.Array]:
    ids = ids.sort_by("number")
    return np.asarray(ids["number"]), ids[TRACK].combine_chunks()


def _map_arrow_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PROBES_PER_BATCH):
                yield pa.record_batch(transform(batch.slice(start, PROBES_PER_BATCH)))

    return df.mapInArrow(map_partition, schema)
