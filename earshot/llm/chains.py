"""Greedy document ordering for sequence packing, by each seed's nearest unused neighbour.

A search scans the whole corpus, so many chains of sequences are built together and share each
search. A seed whose cached neighbours are all used is queried again, so the top-k limit never
restricts its choice.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np

from earshot.llm.words import sizes_to_bounds

# Total number of neighbours requested per search, across all seeds.
LISTED_NEIGHBOURS = 2 << 20

MAX_CHAINS = 4096
SEEDS_PER_CHAIN = 16

SearchFn = Callable[[np.ndarray, np.ndarray, int], dict[int, np.ndarray]]


class DocumentChains:
    """Orders documents into chains. ``token_counts`` is indexed by document number."""

    def __init__(self, token_counts: np.ndarray, sequence_length: int):
        self.sizes = token_counts
        self.window = sequence_length
        self.is_unused = np.ones(len(token_counts), bool)
        self.n_unused = len(token_counts)
        self.chain = np.zeros(len(token_counts), np.int32)
        self.position = np.zeros(len(token_counts), np.int64)
        self.lengths: list[int] = []
        self._unused = (doc for doc in range(len(token_counts)) if self.is_unused[doc])
        self._lists: dict[int, np.ndarray] = {}
        self._depth = self._dead_ends = 0

    def grow(self, search: SearchFn) -> None:
        """Assign every document to a chain and a token offset within it."""
        n_seeds = int(np.minimum(self.sizes, self.window).sum()) // self.window
        chain_limit = (
            1
            if self._can_list_all(1)
            else min(MAX_CHAINS, self.n_unused // SEEDS_PER_CHAIN)
        )
        builders: list[Iterator[int]] = []
        while True:
            # A seed without neighbours gains little from a search, so start an extra chain for each.
            n_chains = max(
                1, min(chain_limit, n_seeds // SEEDS_PER_CHAIN + self._dead_ends)
            )
            builders += [self._walk() for _ in range(len(builders), n_chains)]
            seeds = [next(builder, None) for builder in builders]
            self._lists.clear()
            if not self.n_unused:
                return
            if self._can_list_all(len(seeds)):
                seeds += np.flatnonzero(self.is_unused).tolist()
            self._depth = max(1, LISTED_NEIGHBOURS // len(seeds))
            self._lists = search(np.array(seeds), self.is_unused, self._depth)

    def stretches(
        self, texts: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return each document segment's index in ``texts``, start, length and global token offset.

        The full sequences of all chains come first, followed by their trailing partial sequences,
        concatenated. Each document therefore has one or two segments.
        """
        chain = self.chain[texts]
        position = self.position[texts]
        sizes = self.sizes[texts]
        tail_lengths = np.array(self.lengths) % self.window
        full_lengths = np.array(self.lengths) - tail_lengths
        head_lengths = np.clip(full_lengths[chain] - position, 0, sizes)
        head_docs = np.flatnonzero(head_lengths)
        tail_docs = np.flatnonzero(head_lengths < sizes)
        tail_shifts = (
            full_lengths.sum() + sizes_to_bounds(tail_lengths)[:-1] - full_lengths
        )
        doc_indices = np.append(head_docs, tail_docs)
        starts = np.append(np.zeros_like(head_docs), head_lengths[tail_docs])
        lengths = np.append(
            head_lengths[head_docs], sizes[tail_docs] - head_lengths[tail_docs]
        )
        base_offsets = np.append(
            sizes_to_bounds(full_lengths)[chain[head_docs]],
            tail_shifts[chain[tail_docs]],
        )
        return (
            doc_indices,
            starts,
            lengths,
            base_offsets + position[doc_indices] + starts,
        )

    def _can_list_all(self, n_seeds: int) -> bool:
        return (n_seeds + self.n_unused) * self.n_unused <= LISTED_NEIGHBOURS

    def _walk(self) -> Iterator[int]:
        """Build one chain, yielding each seed that needs a search."""
        chain = len(self.lengths)
        seed = None
        last_doc = None
        self.lengths.append(0)
        while self.n_unused:
            doc = (
                next(self._unused)
                if seed is None
                else (yield from self._best_unused(seed))
            )
            if doc is None:
                self._dead_ends += 1
                seed = None if seed == last_doc else last_doc
                continue
            offset = self.lengths[chain] % self.window
            if seed is None or offset == 0 or offset + self.sizes[doc] > self.window:
                seed = doc
            self._take(doc, chain)
            last_doc = doc

    def _best_unused(self, seed: int) -> Generator[int, None, int | None]:
        while self.n_unused:
            # A neighbour list is a view of the whole search result, so do not hold a reference to
            # one across the yield.
            if seed in self._lists:
                if (doc := self._first_unused(self._lists[seed])) is not None:
                    return doc
                if len(self._lists[seed]) < self._depth:
                    break
            yield seed
        return None

    def _first_unused(self, neighbours: np.ndarray) -> int | None:
        unused = neighbours[self.is_unused[neighbours]]
        return int(unused[0]) if len(unused) else None

    def _take(self, text: int, chain: int) -> None:
        self.chain[text], self.position[text] = chain, self.lengths[chain]
        self.lengths[chain] += int(self.sizes[text])
        self.is_unused[text] = False
        self.n_unused -= 1
