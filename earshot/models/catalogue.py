"""Partition a model's tracks into bounded-size blocks and route user queries (probes) to them."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
)

from earshot.columns import BIAS, FEATURES, TRACK, USER
from earshot.functions.vectors import integer_array, norm
from earshot.models.blocks import BLOCK, BLOCKS, Block, BlockShard
from earshot.models.cells import CELL, choose_cell_count, apply_batched_per_cell
from earshot.models.factors import FactorModel
from earshot.operators.counts import union_with_label
from earshot.session import parallelism, create_local_table
from earshot.sources.scratch import checkpoint

# Target block size. Blocks grow as needed to keep their count within MAX_BLOCKS, which bounds the
# size of every table with one row per block.
TRACKS_PER_BLOCK = 32_768
MAX_BLOCKS = 65_536

# Minimum and maximum scores computed per task, and maximum probes per cell.
MIN_TASK_SCORES = 2e7
MAX_TASK_SCORES = 5e8
MAX_PROBES_PER_CELL = 20_000

# Number of probes whose results a task holds in memory at a time.
PROBES_PER_BATCH = 1_000
SHARD_PROBES_PER_BATCH = 2_500

# Every task needs its own replica of a shard, so keep the task count low.
SHARD_TASKS_PER_CORE = 2

# A block that needs more replicas than this is repartitioned across tasks before replication.
MAX_TASK_COPIES = 16

# Transferring a probe and its result takes about as long as computing this many scores.
SCORES_PER_PROBE = 8_000

# Early termination is checked at block ids that grow geometrically by this factor.
STOP_GROWTH = 1.2

# A UUID track id takes about as much space as this many vector elements.
VALUES_PER_ID = 8

_BOUND_TERMS = ("potential", "length", BIAS)


def count_blocks(n_tracks: int, total_tracks: int) -> int:
    """Return the number of blocks needed for ``n_tracks`` of a catalogue's ``total_tracks``."""
    return math.ceil(n_tracks / max(TRACKS_PER_BLOCK, total_tracks / MAX_BLOCKS))


def encode_track_ids(models: Sequence[FactorModel], k: int) -> list[FactorModel]:
    """Encode the models' track ids as integers if that makes top-``k`` lists cheaper to compare.

    Ids account for most of a list's size. The encoding preserves equality and sort order across
    all models, so tie-breaking is unchanged. Encoding shuffles every track vector once, so it is
    skipped when the lists are smaller than the vectors.
    """
    n_entries = sum(model.n_users * min(k, model.n_tracks) for model in models)
    if n_entries * VALUES_PER_ID <= sum(
        model.n_tracks * model.rank for model in models
    ):
        return list(models)

    tracks = {
        str(i): model.tracks.select(TRACK, FEATURES, BIAS)
        for i, model in enumerate(models)
    }
    n_tracks = sum(model.n_tracks for model in models)
    encoded_id = F.min("position").over(Window.partitionBy(TRACK))
    encoded = checkpoint(
        union_with_label(tracks, "model")
        .repartitionByRange(count_blocks(n_tracks, n_tracks), TRACK)
        .sortWithinPartitions(TRACK)
        .withColumn("position", monotonically_increasing_id())
        .select(
            "model", when(isnotnull(TRACK), encoded_id).alias(TRACK), FEATURES, BIAS
        )
    )
    return [
        replace(model, tracks=encoded.filter(col("model") == label).drop("model"))
        for label, model in zip(tracks, models)
    ]


@dataclass(frozen=True)
class Catalogue:
    """Track vectors with their ``block`` id, and the number of tracks in each block."""

    tracks: DataFrame
    sizes: Sequence[int]

    def serve(
        self,
        probes: DataFrame,
        probe_counts: Mapping[int, int],
        func: Callable[[pa.Table, Any], pa.Table],
        schema: str,
        spread_by: Sequence[str] = (USER,),
    ) -> DataFrame:
        """Route probes to their blocks and call ``func(probes, block)`` on each batch.

        Heavily probed blocks are replicated across cells and their probes are salted, so a block
        that every user needs does not become a hot key. ``probe_counts`` is the number of probes
        per block, or an upper bound on it.
        """
        spark = probes.sparkSession
        costs = {
            b: n * (self.sizes[b] + SCORES_PER_PROBE)
            for b, n in probe_counts.items()
            if n
        }
        if not costs:
            return create_local_table(spark, [], schema)
        replica_counts, n_tasks = self._share_out(costs, probe_counts)
        routing_key = col("place")
        n_replicas = integer_array(replica_counts)[routing_key].cast("int")
        offset = integer_array(accumulate(replica_counts, initial=0))[routing_key].cast(
            "int"
        )

        keyed_tracks = self.tracks.withColumn("place", self._place_of(col(BLOCK)))
        tracks = keyed_tracks.filter(n_replicas > 0).select(
            TRACK, FEATURES, BIAS, BLOCK, "place"
        )
        if max(replica_counts) > MAX_TASK_COPIES:
            tracks = tracks.repartition(
                math.ceil(sum(replica_counts) / MAX_TASK_COPIES), TRACK
            )
        replicas = tracks.withColumn(
            CELL, explode(sequence(offset, offset + n_replicas - 1))
        )
        cell = offset + pmod(F.hash(*spread_by), n_replicas)
        routed = probes.withColumn("place", col(BLOCK)).withColumn(CELL, cell)
        inputs, (prepare, step) = (
            routed.drop("place"),
            replicas.drop("place"),
        ), self._handling()
        return apply_batched_per_cell(*inputs, n_tasks, prepare, func, schema, step)

    def _place_of(self, block: Column) -> Column:
        """Return the routing key that probes use to reach a block."""
        return block

    def _handling(self) -> tuple[type, int]:
        """Return the class that preprocesses a cell's tracks, and the probe batch size."""
        return Block, PROBES_PER_BATCH

    def _share_out(
        self, costs: Mapping[int, int], probe_counts: Mapping[int, int]
    ) -> tuple[list[int], int]:
        """Return the replica count for each routing key, and the number of tasks."""
        total = sum(costs.values())
        n_cells = choose_cell_count(
            self.tracks.sparkSession, total, MIN_TASK_SCORES, MAX_TASK_SCORES
        )
        replica_counts = [0] * len(self.sizes)
        for block in costs:
            needed = max(
                n_cells * costs[block] / total,
                probe_counts[block] / MAX_PROBES_PER_CELL,
            )
            replica_counts[block] = math.ceil(needed)
        return replica_counts, min(sum(replica_counts), 2 * n_cells)


@dataclass(frozen=True)
class ShardedCatalogue(Catalogue):
    """A catalogue with blocks grouped into a few shards; ``shelves`` maps each block to its shard.

    A user probes a shard once and gets one list, regardless of how many of its blocks they need.
    ``serve`` takes the output of ``visits``, but still expects probe counts per block.
    """

    shelves: Sequence[int]

    def visits(self, users: DataFrame) -> DataFrame:
        """Return one probe per user and shard.

        ``block`` holds the shard id, and ``blocks`` holds the user's blocks in that shard.
        """
        shards = array_distinct(transform(BLOCKS, lambda block: self._place_of(block)))
        shard_blocks = F.filter(
            BLOCKS, lambda block: self._place_of(block) == col(BLOCK)
        )
        return users.withColumn(BLOCK, explode(shards)).withColumn(BLOCKS, shard_blocks)

    def _place_of(self, block: Column) -> Column:
        return integer_array(self.shelves)[block].cast("int")

    def _handling(self) -> tuple[type, int]:
        return BlockShard, SHARD_PROBES_PER_BATCH

    def _share_out(
        self, costs: Mapping[int, int], probe_counts: Mapping[int, int]
    ) -> tuple[list[int], int]:
        total = sum(costs.values())
        loads = [0] * (max(self.shelves) + 1)
        for block, cost in costs.items():
            loads[self.shelves[block]] += cost
        max_tasks = SHARD_TASKS_PER_CORE * parallelism(self.tracks.sparkSession)
        n_cells = min(max_tasks, total / MIN_TASK_SCORES)
        replica_counts = [
            max(1, round(n_cells * load / total)) if load else 0 for load in loads
        ]
        return replica_counts, sum(replica_counts)


@dataclass(frozen=True)
class SortedCatalogue(Catalogue):
    """A catalogue with blocks sorted by descending score upper bound, for early termination.

    A track scores at most ``|user| * |track| + bias``. Its ``potential`` is that bound for a user
    with the typical norm ``pivot``. ``maxima`` holds each block's maximum potential, norm and bias.
    """

    rank: int
    pivot: float = 1.0
    maxima: Sequence[Sequence[float]] = ()

    @classmethod
    def of(cls, model: FactorModel) -> SortedCatalogue:
        """Range-partition a model's tracks into blocks, skipping the shuffle if they fit in one."""
        tracks = model.tracks.select(TRACK, FEATURES, BIAS)
        n_blocks = count_blocks(model.n_tracks, model.n_tracks)
        if n_blocks <= 1:
            return cls(
                tracks.withColumn(BLOCK, lit(0)),
                [model.n_tracks] * n_blocks,
                model.rank,
            )

        pivot = model.typical_user_length()
        partitioned = checkpoint(
            tracks.withColumn("length", norm(FEATURES, model.rank))
            .withColumn("potential", pivot * col("length") + col(BIAS))
            .repartitionByRange(n_blocks, desc("potential"), TRACK)
            .withColumn(BLOCK, spark_partition_id())
        )
        sizes = [0] * n_blocks
        maxima = [(-math.inf, 0.0, -math.inf)] * n_blocks
        block_stats = partitioned.groupBy(BLOCK).agg(
            count("*"), *map(F.max, _BOUND_TERMS)
        )
        for block, size, *block_maxima in block_stats.collect():
            sizes[block], maxima[block] = size, block_maxima
        while not sizes[-1]:
            del sizes[-1], maxima[-1]
        return cls(partitioned, sizes, model.rank, pivot, maxima)

    def with_depth(self, users: DataFrame) -> DataFrame:
        """Add ``depth``: the number of leading blocks beyond which no score reaches ``floor``."""
        user_norm = col("length")
        ratio = col("length") / self.pivot

        def can_prune(tail: Column) -> Column:
            # The upper bound over the remaining tracks is convex in the user norm. It is known at
            # 0 and at the pivot, and beyond the pivot its slope is at most the largest track norm.
            below_pivot = ratio * tail["potential"] + (1 - ratio) * tail[BIAS]
            above_pivot = tail["potential"] + (user_norm - self.pivot) * tail["length"]
            scale = (
                (user_norm + self.pivot) * tail["length"]
                + F.abs(tail[BIAS])
                + F.abs(BIAS)
            )
            bound = (
                when(ratio < 1, below_pivot).otherwise(above_pivot)
                + col(BIAS)
                + 1e-9 * scale
            )
            return bound < col("floor")

        max_depth = lit(len(self.sizes))
        if len(self.sizes) <= 1:
            return users.withColumn("depth", max_depth)
        first_pruned = array_min(F.filter(self._stops(), can_prune)[BLOCK])
        with_norms = users.withColumn("length", norm(FEATURES, self.rank))
        return with_norms.select(
            *users.columns, coalesce(first_pruned, max_depth).alias("depth")
        )

    def _stops(self) -> Column:
        """Return up to a few dozen block ids at which to check for early termination.

        Each id is paired with the maxima over that block and all later blocks.
        """
        stops, block = [], 1
        while block < len(self.sizes):
            tail_maxima = map(max, zip(*self.maxima[block:]))
            stops.append(struct(*map(lit, (block, *tail_maxima))))
            block = max(block + 1, math.floor(block * STOP_GROWTH))
        fields = ", ".join(f"{name}: double" for name in _BOUND_TERMS)
        return array(*stops).cast(f"array<struct<{BLOCK}: int, {fields}>>")


def count_probes(users: DataFrame, start: int = 0) -> dict[int, int]:
    """Count the users whose ``depth`` covers each block, in block order from ``start``."""
    depth_counts = dict(users.groupBy("depth").count().collect())
    probe_counts = {}
    n_active = sum(n for depth, n in depth_counts.items() if depth > start)
    for block in range(start, max(depth_counts, default=0)):
        probe_counts[block] = n_active
        n_active -= depth_counts.get(block + 1, 0)
    return probe_counts


def build_user_block_queries(users: DataFrame, start: int, stop: int) -> DataFrame:
    """Return one probe per user and block in the range ``[start, min(stop, depth))``."""
    blocks = sequence(lit(start), least("depth", lit(stop)) - 1)
    return (
        users.filter(col("depth") > start)
        .withColumn(BLOCK, explode(blocks))
        .drop("depth")
    )
