"""Exact verification of inverted index candidates, without materializing a row per pair.

Each set is first compared with one anchor chosen from the posting lists it probes. This links most
of a large near-duplicate cluster with one comparison per member. The remaining candidates are
compared in tiles of bounded size over several rounds, so a dense cluster is connected long before
all its tiles are processed. The final round skips only pairs already known to be connected. Sets
whose group is in no candidate group pair have nothing left to verify and are pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.llm.components import connected_components
from earshot.llm.pigeonhole import TokenSets
from earshot.llm.storage import store, materialize_with_metric
from earshot.operators.skew import join_lookup

# Approximate number of shingles per side of a tile. Each set counts as at least MIN_SHINGLES, which
# also bounds the number of pairs per tile.
TILE_SHINGLES = 60_000
MIN_SHINGLES = 60

# Number of tokens per batch when multiplying incidence matrices.
MATRIX_TOKENS = 2048

# Number of chunks each chunk is compared with in the first round, and the growth factor per round.
WAVE_GROWTH = 8


class _GroupPairs(NamedTuple):
    """Candidate group pairs, their member sets, and the ``reach`` needed to cover all tiles."""

    pairs: DataFrame
    sets: DataFrame
    widest: int


class CandidatePairs:
    """Candidate pairs among rows of ``set_id``, ``shingles``, ``probes`` and ``postings``.

    Sets that probe the same posting list, similar or not, belong to the same block (the ``crowd``
    column). Blocks are split into groups (the ``family`` column), and groups into chunks. A tile
    holds one chunk from each side of a candidate group pair: the probe side (``asking``) and the
    posting side (``asked``).
    """

    def __init__(self, indexed: DataFrame, threshold: Fraction):
        self._indexed = indexed
        self._threshold = threshold
        votes = store(_count_anchor_votes(indexed))
        anchored = store(_verify_anchors(indexed, votes, threshold))
        self._anchor_links = anchored.filter("is_linked").select("set_id", "anchor")
        blocks = with_root(
            anchored, connected_components(votes.select("set_id", "anchor"))
        )
        self._crowds = blocks.select("set_id", "n_shingles", col("root").alias("crowd"))

    def components(self) -> DataFrame:
        """Return the ``connected_components`` of all similar pairs."""
        components = connected_components(self._anchor_links)
        blocks = self._crowds
        for round_number in count(1):
            group_pairs = self._meetings(
                _build_groups(store(with_root(blocks, components)))
            )
            reach = WAVE_GROWTH**round_number
            edges = self._in_tiles(
                group_pairs, _Tile.links, "node long, root long", reach
            )
            components = connected_components(components.union(edges))
            if group_pairs.widest <= reach:
                return components
            blocks = self._crowds.join(group_pairs.sets, "set_id", "left_semi")

    def partners(self, copy_counts: DataFrame) -> DataFrame:
        """Count documents with similar sets (``n_partners``) per ``set_id``, given copies per set.

        This processes every tile, so run time is quadratic in the size of a near-duplicate cluster.
        """
        groups = self._crowds.join(copy_counts, "set_id").withColumn(
            "family", bitwise_not("crowd")
        )
        group_pairs = self._meetings(groups)
        counts = self._in_tiles(
            group_pairs, _Tile.partners, "set_id long, n_partners long"
        )
        return counts.groupBy("set_id").agg(F.sum("n_partners").alias("n_partners"))

    def _meetings(self, groups: DataFrame) -> _GroupPairs:
        groups = store(groups)
        members = self._indexed.join(groups, "set_id")
        pairs, max_width = materialize_with_metric(
            _find_candidate_group_pairs(members, groups), F.max("width")
        )
        group_ids = pairs.select(
            explode(array("asking", "asked")).alias("family")
        ).distinct()
        return _GroupPairs(
            pairs,
            store(join_lookup(groups, group_ids, "family", "left_semi")),
            max_width,
        )

    def _in_tiles(
        self,
        group_pairs: _GroupPairs,
        func: Callable[[_Tile], pa.Table],
        schema: str,
        reach: int | None = None,
    ) -> DataFrame:
        """Apply ``func`` to the tiles within ``reach``, or to all tiles if it is not given."""
        members = self._indexed.join(group_pairs.sets, "set_id")
        threshold = self._threshold
        tiles = _tiles(members, group_pairs.pairs, reach or max(1, group_pairs.widest))
        grouped = tiles.groupBy("asking", "asked", "asking_part", "asked_part")
        return grouped.applyInArrow(lambda table: func(_Tile(table, threshold)), schema)


def with_root(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components.toDF("set_id", "root"), "set_id", "left")
    return joined.withColumn("root", coalesce("root", "set_id"))


def _count_anchor_votes(indexed: DataFrame) -> DataFrame:
    """Count each set's probed lists by ``anchor``, the smallest ``set_id`` that probes the list."""
    probes = indexed.select("set_id", explode("probes").alias("list"))
    list_anchors = store(probes.groupBy("list").agg(F.min("set_id").alias("anchor")))
    return join_lookup(probes, list_anchors, "list").groupBy("set_id", "anchor").count()


def _verify_anchors(
    indexed: DataFrame, votes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each set with its anchor: the set with a smaller id that has the most votes."""
    sort_key = struct(col("anchor") == col("set_id"), -col("count"), "anchor")
    anchors = store(
        votes.groupBy("set_id").agg(F.min(sort_key)["anchor"].alias("anchor"))
    )
    sets = indexed.select("set_id", "shingles").hint("merge")
    pairs = join_lookup(
        anchors.join(sets, "set_id"), sets.toDF("anchor", "others"), "anchor"
    )
    size = F.size("shingles").cast("long")
    overlap = F.size(array_intersect("shingles", "others")).cast("long")
    is_linked = _is_similar(overlap, size + F.size("others"), threshold)
    return pairs.select(
        "set_id", "anchor", size.alias("n_shingles"), is_linked.alias("is_linked")
    )


def _build_groups(sets: DataFrame) -> DataFrame:
    """Split each block into a few groups, to limit the number of candidate group pairs.

    A component that holds most of its block's shingles, or enough for several tiles, becomes its
    own group, identified by its root, and needs no internal verification. The rest of the block
    forms a single group with a negative id.
    """

    def with_weight(df: DataFrame, key: str) -> DataFrame:
        weights = store(
            sets.groupBy(key).agg(F.sum("n_shingles").alias(f"{key}_weight"))
        )
        return join_lookup(df, weights, key)

    weight_cutoff = least(col("crowd_weight") / 2, lit(WAVE_GROWTH * TILE_SHINGLES))
    group_id = when(col("root_weight") > weight_cutoff, col("root")).otherwise(
        bitwise_not("crowd")
    )
    weighted = with_weight(with_weight(sets, "crowd"), "root")
    return weighted.select("set_id", "n_shingles", "root", group_id.alias("family"))


def _find_candidate_group_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the group pairs that probe each other's posting lists, with their chunk counts.

    Similar sets always match in both directions, so one-way matches are discarded.
    """

    def explode_lists(column: str, side: str) -> DataFrame:
        return members.select(explode(column), "family").toDF("list", side).distinct()

    matches = explode_lists("probes", "one").join(
        explode_lists("postings", "other"), "list"
    )
    pair_key = least("one", "other").alias("asking"), greatest("one", "other").alias(
        "asked"
    )
    is_mutual = expr("any(one <= other) AND any(one >= other)").alias("is_mutual")
    pairs = (
        matches.filter("one != other OR one < 0")
        .groupBy(*pair_key)
        .agg(is_mutual)
        .filter("is_mutual")
    )
    weight = F.sum(greatest("n_shingles", lit(MIN_SHINGLES)))
    chunk_counts = groups.groupBy("family").agg(ceil(weight / TILE_SHINGLES))
    for side in ("asking", "asked"):
        pairs = pairs.join(chunk_counts.toDF(side, f"{side}_parts"), side)
    return pairs.withColumn("width", least("asking_parts", "asked_parts"))


def _tiles(members: DataFrame, pairs: DataFrame, reach: int) -> DataFrame:
    """Pair up chunks whose indices differ by less than ``reach``, modulo the group pair's width."""

    def replicate_side(
        side: str, other_side: str, lists_col: str, sign: int
    ) -> DataFrame:
        chunk = pmod(xxhash64("set_id", lit(reach)), f"{side}_parts")
        width = col("width")
        last_chunk = col(f"{other_side}_parts") - 1
        offsets = sequence(lit(0), least(width, lit(reach)) - 1)
        other_chunks = transform(
            offsets,
            lambda x: sequence(pmod(chunk + sign * x, width), last_chunk, width),
        )
        return join_lookup(
            members, pairs.withColumn("family", col(side)), "family"
        ).select(
            "asking",
            "asked",
            chunk.alias(f"{side}_part"),
            explode(flatten(other_chunks)).alias(f"{other_side}_part"),
            lit(side == "asking").alias("is_asking"),
            col(lists_col).alias("lists"),
            *members.drop("probes", "postings").columns,
        )

    return replicate_side("asking", "asked", "probes", 1).unionByName(
        replicate_side("asked", "asking", "postings", -1)
    )


class _Tile:
    """Two chunks of sets to compare: one with its probes, the other with its postings."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        is_probe = table["is_asking"].to_numpy()
        self._sides = table.filter(is_probe), table.filter(~is_probe)
        self._is_across = table["asking"][0] != table["asked"][0]
        self._threshold = threshold

    def links(self) -> pa.Table:
        """Return edges between roots that connect all similar pairs; fewer edges than tile rows."""
        is_similar = self._similar(unless_same="root")
        edges = []
        roots = np.concatenate(self._both("root"))
        for row in np.flatnonzero(is_similar.any(axis=1)):
            for other_root in set(
                roots[len(is_similar) :][is_similar[row]].tolist()
            ) - {roots[row]}:
                edges.append((other_root, roots[row]))
                roots[roots == other_root] = roots[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
        )

    def partners(self) -> pa.Table:
        """Count similar documents per set.

        Pairs within one group appear twice, so they are counted on the probe side only.
        """
        is_similar, (probe_copies, posting_copies) = self._similar(
            unless_same="set_id"
        ), self._both("copies")
        counts = np.concatenate(
            (is_similar @ posting_copies, probe_copies @ is_similar * self._is_across)
        )
        ids = np.concatenate(self._both("set_id"))
        return pa.table({"set_id": ids, "n_partners": counts}).filter(counts > 0)

    def _both(self, column: str) -> list[np.ndarray]:
        return [side[column].to_numpy() for side in self._sides]

    def _similar(self, unless_same: str) -> np.ndarray:
        """Return a mask of the (probe, posting) pairs that share a list and meet the threshold."""
        shares_list = (
            _intersection_sizes(
                *(TokenSets.of_column(side["lists"]) for side in self._sides)
            )
            > 0
        )
        pair_mask = shares_list & np.not_equal.outer(*self._both(unless_same))
        side_masks = pair_mask.any(axis=1), pair_mask.any(axis=0)
        left, right = (
            TokenSets.of_column(s["shingles"].filter(m))
            for s, m in zip(self._sides, side_masks)
        )
        size_sums = np.add.outer(left.sizes, right.sizes)
        pair_mask[np.ix_(*side_masks)] &= _is_similar(
            _intersection_sizes(left, right), size_sums, self._threshold
        )
        return pair_mask


def _intersection_sizes(left: TokenSets, right: TokenSets) -> np.ndarray:
    """Compute the pairwise intersection sizes between the sets in ``left`` and ``right``."""
    common_tokens = np.intersect1d(left.tokens, right.tokens)

    def iter_incidence_matrices(sets: TokenSets) -> Iterator[np.ndarray]:
        is_common = np.isin(sets.tokens, common_tokens)
        rows = sets.owners[is_common]
        cols = np.searchsorted(common_tokens, sets.tokens[is_common])
        for batch_start in range(0, len(common_tokens), MATRIX_TOKENS):
            matrix = np.zeros(
                (len(sets.sizes), min(MATRIX_TOKENS, len(common_tokens))), np.float32
            )
            in_batch = (batch_start <= cols) & (cols < batch_start + MATRIX_TOKENS)
            matrix[rows[in_batch], cols[in_batch] - batch_start] = 1
            yield matrix

    sizes = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _is_similar[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold: Fraction
) -> T:
    """Check the Jaccard threshold in integer arithmetic; ``size_sum`` is |A| + |B|."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
