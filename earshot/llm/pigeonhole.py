"""Per-shard signature generation for the partition-based set similarity join.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(VLDB 2015). Similar sets differ in at most H tokens. Tokens are hash-partitioned into segments, and
each segment is allocated 0, 1 or 2 units from a budget of H + 1. By the pigeonhole principle, a
matching set differs in some segment by fewer tokens than that segment's allocation, so the two
subsets in that segment are either equal or equal after one deletion.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from earshot.llm.shards import Entries, Aggregator
from earshot.llm.words import (
    GOLDEN,
    TokenizedTexts,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_starts,
    window_hashes,
)

_HALF_BITS = np.uint64(32)


def _unpack_list_lengths(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return totals.astype(np.uint32).astype(np.int64), (totals >> _HALF_BITS).astype(
        np.int64
    )


def _can_match(totals: np.ndarray) -> np.ndarray:
    n_exact, n_deletion = _unpack_list_lengths(totals)
    return (n_exact > 0) & (n_exact + n_deletion > 1)


# Counts a signature's occurrences as an exact subset (low 32 bits) and 1-deletion (high 32 bits).
LIST_LENGTH_AGGREGATOR = Aggregator(
    np.uint64, lambda values, starts: np.add.reduceat(values, starts), _can_match
)


@dataclass(frozen=True)
class TokenSets:
    """Sets of 64-bit tokens; set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_shingles(cls, tokenized: TokenizedTexts, shingle_size: int) -> TokenSets:
        """Hash each text's distinct ``shingle_size``-word shingles; a shorter text is one shingle."""
        word_hashes = tokenized.hashes()
        shingle_hashes = window_hashes(word_hashes, shingle_size)
        sets = [word_hashes[:0]]
        for start, end in pairwise(tokenized.bounds.tolist()):
            if end - start >= shingle_size:
                sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
                sets.append(sorted_hashes[run_starts(sorted_hashes)])
            else:
                sets.append(window_hashes(word_hashes[start:end], max(1, end - start)))
        return cls(np.concatenate(sets), np.cumsum([len(tokens) for tokens in sets]))

    @classmethod
    def of_column(cls, column: pa.ChunkedArray) -> TokenSets:
        lists = column.combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        return cls(lists.flatten().to_numpy().view(np.uint64), sizes_to_bounds(sizes))

    @classmethod
    def gathered(
        cls, n_sets: int, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> TokenSets:
        """Build ``n_sets`` sets from tuples of set ids, tokens and a token selection mask."""
        set_ids = np.concatenate(
            [part_set_ids[mask] for part_set_ids, _, mask in parts]
        )
        tokens = np.concatenate([part_tokens[mask] for _, part_tokens, mask in parts])
        sizes = np.bincount(set_ids, minlength=n_sets)
        return cls(tokens[np.argsort(set_ids, kind="stable")], sizes_to_bounds(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def column(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.tokens.view(np.int64)
        )


@dataclass(frozen=True)
class SegmentedSets:
    """Sets partitioned into segments, once for each size band in which they can have a match.

    A pair belongs to the band of its smaller set, and band ``b`` covers sizes with bit length
    ``b``. A placement is one (set, band) combination.
    """

    owner: np.ndarray  # per placement: set id
    units: np.ndarray  # per placement: allocation budget, H + 1
    placement: np.ndarray  # per segment: placement id
    signature: np.ndarray  # per segment: hash of its band, index and token subset
    is_filled: np.ndarray  # per segment: whether it is non-empty
    segment: np.ndarray  # per placed token: segment id
    token: np.ndarray  # per placed token: token value

    @classmethod
    def of(cls, sets: TokenSets, threshold: Fraction) -> SegmentedSets:
        numer, denom = threshold.as_integer_ratio()
        sizes = sets.sizes
        max_band = np.frexp(sizes)[1]
        min_band = np.frexp(-(-sizes * numer // denom))[1]
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), n_bands)
        bands = concat_ranges(min_band, n_bands)
        n_tokens = sizes[set_ids]
        band_max_size = (1 << bands) - 1
        max_match_size = np.where(
            n_tokens > band_max_size, band_max_size, n_tokens * denom // numer
        )
        budgets = (n_tokens + max_match_size) * (denom - numer) // (denom + numer) + 1
        # Use 1.5x the segments any set in the band needs, so allocation can choose the cheapest.
        n_segments = (band_max_size * (denom - numer) // numer + 2) * 3 // 2

        placement_ids = np.repeat(np.arange(len(set_ids)), n_segments)
        tokens = sets.tokens[concat_ranges(sets.bounds[set_ids], n_tokens)]
        buckets = (
            (tokens >> _HALF_BITS) * np.repeat(n_segments.astype(np.uint64), n_tokens)
        ) >> _HALF_BITS
        segment_ids = np.repeat(
            sizes_to_bounds(n_segments)[:-1], n_tokens
        ) + buckets.astype(np.int64)
        signatures = mix64(
            (concat_ranges(0, n_segments) << 8 | bands[placement_ids]).astype(np.uint64)
        )
        np.add.at(signatures, segment_ids, tokens)
        is_nonempty = np.bincount(segment_ids, minlength=len(signatures)) > 0
        return cls(
            set_ids,
            budgets,
            placement_ids,
            signatures,
            is_nonempty,
            segment_ids,
            tokens,
        )

    def needy_sets(self, is_free: np.ndarray) -> np.ndarray:
        """Return the ids of sets whose budget in a band exceeds their number of free segments."""
        n_free = np.bincount(self.placement[is_free], minlength=len(self.units))
        return self.owner[n_free < self.units]

    def entries(self) -> Entries:
        """Return exact signatures, then 1-deletion signatures, for ``LIST_LENGTH_AGGREGATOR``."""
        keys = np.concatenate(
            (self.signature, self.signature[self.segment] - self.token)
        )
        return keys, np.repeat(
            np.uint64([1, 1 << 32]), [len(self.signature), len(self.token)]
        )

    def allot(self, totals: np.ndarray, n_sets: int) -> tuple[TokenSets, TokenSets]:
        """Return the keys of the inverted lists that each set probes and is indexed in.

        ``totals`` holds the aggregated counts for ``entries``. The cost of a unit is the total
        length of the lists it adds, and the cheapest units are allocated. Empty subsets rank last
        because unrelated sets share them. Lists that would yield no candidates are omitted.
        """
        n_segments = len(self.signature)
        n_exact, n_deletion = _unpack_list_lengths(totals)
        n_equal = n_exact[:n_segments] - 1
        n_larger = n_deletion[:n_segments]
        n_smaller = n_exact[n_segments:]
        exact_cost = np.where(
            self.is_filled, np.maximum(n_equal, 0), np.iinfo(np.int64).max
        )
        deletion_cost = n_larger + np.bincount(
            self.segment, n_smaller, n_segments
        ).astype(np.int64)
        costs = np.concatenate((exact_cost, np.maximum(exact_cost, deletion_cost)))
        cost_order = np.lexsort((costs, np.tile(self.placement, 2)))
        selected = cost_order[concat_ranges(2 * run_starts(self.placement), self.units)]
        allocation = np.bincount(selected % n_segments, minlength=n_segments)

        segment_set_ids = self.owner[self.placement]
        token_set_ids = segment_set_ids[self.segment]
        deletion_sigs = self.signature[self.segment] - self.token
        probes = TokenSets.gathered(
            n_sets,
            (segment_set_ids, self.signature, (allocation > 0) & (n_equal > 0)),
            (
                segment_set_ids,
                _to_deletion_keys(self.signature),
                (allocation > 1) & (n_larger > 0),
            ),
            (
                token_set_ids,
                deletion_sigs,
                (allocation > 1)[self.segment] & (n_smaller > 0),
            ),
        )
        postings = TokenSets.gathered(
            n_sets,
            (segment_set_ids, self.signature, (n_equal > 0) | (n_larger > 0)),
            (token_set_ids, _to_deletion_keys(deletion_sigs), n_smaller > 0),
        )
        return probes, postings


def _to_deletion_keys(signatures: np.ndarray) -> np.ndarray:
    """Map signatures to the inverted-list keys for sets that match after deleting one token."""
    return signatures ^ GOLDEN
