"""Texts as bags of terms, and their exact scores for many queries at once, for use inside tasks."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from earshot.llm.words import sizes_to_bounds, concat_ranges, run_starts

# These bound working memory, and change no result.
TEXTS_PER_PRODUCT = 256
MAX_DENSE_TERMS = 1536
PAIRS_PER_STEP = 1 << 15

# A term that links more than this share of all queries and texts is cheaper in a matrix product.
DENSE_SHARE = 1 / 200

# Vocabularies are told apart by the common terms of some queries. That too changes no result.
COMMON_TERMS, SAMPLED_QUERIES = 4096, 512
FIRST_CENTRES = 32
MAX_VOCABULARIES = 8
ALIKE_COSINE = 0.7

NO_DOCUMENT = (1 << 32) - 1


@dataclass(frozen=True)
class TermVectors:
    """The text with each of the ``numbers`` has ``lengths`` entries in ``term`` and ``weight``.

    ``term`` points into the sorted ``terms``.
    """

    terms: np.ndarray
    lengths: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, counts: np.ndarray, numbers: np.ndarray
    ) -> TermVectors:
        """From texts of ``counts`` terms each, laid end to end. Weights are term frequencies."""
        distinct, rank = _factorize_terms(terms)
        pairs = np.repeat(np.arange(len(counts)), counts) << 32 | rank
        pairs, frequency = np.unique(pairs, return_counts=True)
        lengths = np.bincount(pairs >> 32, minlength=len(counts))
        return cls(
            distinct,
            lengths,
            pairs.astype(np.int32),
            frequency.astype(np.int32),
            numbers,
        )

    def only(self, is_kept: np.ndarray) -> TermVectors:
        """The bags of some of the texts."""
        kept = np.repeat(is_kept, self.lengths)
        term, weight = self.term[kept], self.weight[kept]
        return TermVectors(
            self.terms, self.lengths[is_kept], term, weight, self.numbers[is_kept]
        )

    def within(self, terms: np.ndarray) -> TermVectors:
        """The same texts with only these sorted terms, to which they then point."""
        place = np.searchsorted(terms, self.terms).clip(max=len(terms) - 1)
        kept = np.flatnonzero((terms[place] == self.terms).take(self.term))
        lengths = np.diff(np.searchsorted(kept, sizes_to_bounds(self.lengths)))
        return TermVectors(
            terms, lengths, place.take(self.term[kept]), self.weight[kept], self.numbers
        )

    def batches(self, size: int) -> Iterator[TermVectors]:
        """Equal parts of at most ``size`` texts."""
        bounds = sizes_to_bounds(self.lengths)
        n_texts = len(self.numbers)
        for some in np.array_split(np.arange(n_texts), math.ceil(n_texts / size)):
            own = slice(bounds[some[0]], bounds[some[-1] + 1])
            term, weight = self.term[own], self.weight[own]
            yield TermVectors(
                self.terms, self.lengths[some], term, weight, self.numbers[some]
            )

    def texts_per_term(self) -> np.ndarray:
        return np.bincount(self.term, minlength=len(self.terms))


@dataclass(frozen=True)
class Postings:
    """Each of the sorted ``terms`` has ``lengths`` entries in ``query``: those that ask for it."""

    terms: np.ndarray
    lengths: np.ndarray
    query: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, query: np.ndarray) -> Postings:
        """Invert distinct pairs of a term and a query."""
        distinct, rank = _factorize_terms(terms)
        return cls(
            distinct, np.bincount(rank), np.sort(rank << 32 | query).astype(np.int32)
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return sizes_to_bounds(self.lengths)[:-1]

    def matrix(self, places: np.ndarray, n_queries: int, dtype: type) -> np.ndarray:
        """Which queries have the terms at these places."""
        matrix = np.zeros((len(places), n_queries), dtype)
        for row, start, length in zip(
            matrix, self.starts[places], self.lengths[places].tolist()
        ):
            row[self.query[start : start + length]] = 1
        return matrix


class PackedLists:
    """Lists of numbers with these ``lengths``. Arrow copies each one whole, as a run of bytes."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        buffers = [
            None,
            pa.py_buffer(sizes_to_bounds(lengths) * values.itemsize),
            pa.py_buffer(values),
        ]
        self._runs = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)

    def joined(self, places: np.ndarray) -> np.ndarray:
        """The lists at these places, end to end."""
        runs = self._runs.take(pa.array(places))
        count = runs.total_values_length // self.values.itemsize
        return np.frombuffer(runs.buffers()[2], self.values.dtype, count)


class Scorer:
    """For each text and query, the text's summed weights of the terms that both have.

    The terms that link the most pairs with a ``sample`` of texts go through matrix products: many
    for the queries of the texts' own vocabulary, and a few for the rest. All other terms are added
    pair by pair. Texts must point into the terms of the queries.
    """

    def __init__(self, queries: Postings, is_own: np.ndarray, sample: TermVectors):
        self.columns = np.argsort(~is_own, kind="stable")
        n_own = np.count_nonzero(is_own)
        column = (
            np.argsort(self.columns).astype(queries.query.dtype).take(queries.query)
        )
        is_other = column >= n_own
        others = np.add.reduceat(is_other, queries.starts, dtype=queries.lengths.dtype)
        shared = _select_dense_terms(
            others, len(is_own) - n_own, sample, MAX_DENSE_TERMS // MAX_VOCABULARIES
        )
        own = _select_dense_terms(
            queries.lengths - others, n_own, sample, MAX_DENSE_TERMS
        )
        dense = np.append(shared, np.setdiff1d(own, shared))

        has_term = replace(queries, query=column).matrix(dense, len(is_own), bool)
        self._own = has_term[:, :n_own].astype(float)
        self._others = has_term[: len(shared), n_own:].astype(float)
        self._row = np.full(len(queries.terms), len(dense), np.int16)
        self._row[dense] = np.arange(len(dense))

        is_sparse = self._row == len(dense)
        is_unshared = self._row >= len(shared)
        is_left = is_unshared.repeat(queries.lengths) & is_other
        is_left |= is_sparse.repeat(queries.lengths)
        lengths = np.where(is_sparse, queries.lengths, others * is_unshared)
        self._askers = PackedLists(column[is_left], lengths)

    def scores(self, texts: TermVectors, room: np.ndarray) -> np.ndarray:
        """The scores are written into ``room``, with the queries in the order of ``columns``."""
        (n_dense, n_own), n_texts = self._own.shape, len(texts.numbers)
        weights = np.zeros((n_texts, n_dense + 1))
        cells = np.repeat(np.arange(n_texts) * (n_dense + 1), texts.lengths)
        weights.ravel()[cells + self._row.take(texts.term)] = texts.weight
        scores = room[: n_texts * len(self.columns)].reshape(n_texts, -1)
        np.matmul(weights[:, :-1], self._own, out=scores[:, :n_own])
        np.matmul(weights[:, : len(self._others)], self._others, out=scores[:, n_own:])
        self._add_sparse(texts, scores)
        return scores

    def _add_sparse(self, texts: TermVectors, scores: np.ndarray) -> None:
        """One text at a time, so that its row of scores stays in the cache."""
        sizes = self._askers.lengths.take(texts.term)
        sparse = np.flatnonzero(sizes > 0)
        sizes = sizes.take(sparse).astype(np.intp)
        weight = texts.weight.take(sparse).astype(float)
        term = texts.term.take(sparse)
        bounds = sizes_to_bounds(sizes)
        text_ends = bounds[
            np.searchsorted(sparse, sizes_to_bounds(texts.lengths)[1:])
        ].tolist()
        steps = np.searchsorted(
            bounds, [*range(0, bounds[-1], PAIRS_PER_STEP), bounds[-1]]
        )
        for first, last in pairwise(np.unique(steps).tolist()):
            askers = self._askers.joined(term[first:last]).astype(np.intp)
            gains = weight[first:last].repeat(sizes[first:last])
            start = int(bounds[first])
            done = 0
            while done < len(askers):
                text = bisect_right(text_ends, start + done)
                end = text_ends[text] - start
                np.add.at(scores[text], askers[done:end], gains[done:end])
                done = end


class TopKHits:
    """The ``depth`` best texts of each query so far. Only scores that can join them are kept.

    A hit is a score and a text in one negative integer, which is smaller for a better score or
    else a lower number. An empty place holds 0.
    """

    def __init__(self, n_queries: int, depth: int):
        self._depth = depth
        self._width = depth + max(depth // 2, TEXTS_PER_PRODUCT)
        self._hits = np.zeros((n_queries, self._width), np.int64)
        self._filled = np.zeros(n_queries, np.int64)
        self._too_low = np.zeros(n_queries)

    def add(self, queries: np.ndarray, numbers: np.ndarray, scores: np.ndarray) -> None:
        cells = np.flatnonzero(scores > self._too_low[queries])
        text = cells // len(queries)
        query = (cells - text * len(queries)).astype(np.min_scalar_type(len(queries)))
        bits = scores.take(cells).astype(np.float32).view(np.int32).astype(np.int64)
        hits = numbers[text] - (bits << 32)
        counts = np.bincount(query, minlength=len(queries))
        self._prune(queries[self._filled[queries] + counts > self._width])
        places = concat_ranges(queries * self._width + self._filled[queries], counts)
        self._hits.ravel()[places] = hits[np.argsort(query, kind="stable")]
        self._filled[queries] += counts

    def result(self) -> np.ndarray:
        hits = self._hits[:, : max(1, self._filled.max())]
        hits.sort()
        return hits[:, : self._depth]

    def _prune(self, queries: np.ndarray) -> None:
        for query in queries.tolist():
            self._hits[query].partition(self._depth - 1)
        last = (
            (-(self._hits[queries, self._depth - 1] >> 32))
            .astype(np.int32)
            .view(np.float32)
        )
        # A text with the last score can still win by its number.
        self._too_low[queries] = np.nextafter(last, np.float32(0))
        self._filled[queries] = self._depth


def search_top_k(
    queries: Postings, n_queries: int, shards: Iterable[TermVectors], depth: int
) -> np.ndarray:
    """Each query's best hits among all texts of the shards, in order.

    Every text is scored for every query. Both are grouped by vocabulary, such as a language, so
    that a matrix product spans only the terms that its two groups tend to share.
    """
    home, group = _cluster_vocabularies(queries, n_queries)
    best, scorers = TopKHits(n_queries, depth), {}
    room = np.empty(TEXTS_PER_PRODUCT * n_queries)
    for shard in shards:
        for vocabulary, texts in _group_by_vocabulary(
            shard.within(queries.terms), home
        ):
            if vocabulary not in scorers:
                scorers[vocabulary] = Scorer(queries, group == vocabulary, texts)
            scorer = scorers[vocabulary]
            for some in texts.batches(TEXTS_PER_PRODUCT):
                best.add(scorer.columns, some.numbers, scorer.scores(some, room))
    return best.result()


def decode_doc_numbers(hits: np.ndarray) -> np.ndarray:
    """The number of each hit's text, and ``NO_TEXT`` for an empty place."""
    return np.where(hits < 0, hits, NO_DOCUMENT).astype(np.uint32)


def split_by_cost(items: np.ndarray, costs: np.ndarray, limit: int) -> list[np.ndarray]:
    """Consecutive parts of the items that cost about ``limit`` each."""
    return np.split(items, run_starts(sizes_to_bounds(costs)[:-1] // limit))[1:]


def _factorize_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct terms, and the place of each given one among them."""
    coded = pa.array(terms).dictionary_encode()
    distinct, rank = np.unique(coded.dictionary.to_numpy(), return_inverse=True)
    return distinct, rank[coded.indices.to_numpy()]


def _select_dense_terms(
    askers: np.ndarray, n_queries: int, sample: TermVectors, limit: int
) -> np.ndarray:
    """The terms that are worth a matrix product, given how many of the queries ask for each."""
    terms, n_texts = np.unique(sample.term, return_counts=True)
    # That a small sample has a term once says little about the other texts.
    pairs = askers[terms] * (n_texts - 0.5)
    most = np.argsort(-pairs)[:limit]
    return terms[most[pairs[most] > DENSE_SHARE * n_queries * len(sample.numbers)]]


def _cluster_vocabularies(
    queries: Postings, n_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary of each term and query, by k-means; ``MAX_VOCABULARIES`` for a rare term."""
    n_common = min(COMMON_TERMS, len(queries.terms))
    common = np.argsort(queries.lengths, kind="stable")[-n_common:]
    has_term = queries.matrix(common, n_queries, bool)
    sample = _normalize_rows(
        has_term.T[:: math.ceil(n_queries / SAMPLED_QUERIES)].astype(np.float32)
    )
    centres = sample[:: math.ceil(len(sample) / FIRST_CENTRES)]
    for least in (0, 0, len(sample) / FIRST_CENTRES / 2):
        nearest = (sample @ centres.T).argmax(1)
        sizes = np.bincount(nearest)
        largest = np.argsort(-sizes)[: np.count_nonzero(sizes > least)]
        centres = _normalize_rows((largest[:, None] == nearest) @ sample)
        centres = centres[~np.triu(centres @ centres.T > ALIKE_COSINE, 1).any(0)]
    home = np.full(len(queries.terms), MAX_VOCABULARIES, np.int8)
    home[common] = centres[:MAX_VOCABULARIES].argmax(0)
    votes = [
        has_term[home[common] == own].sum(0, np.int32)
        for own in range(MAX_VOCABULARIES)
    ]
    return home, np.argmax(votes, 0)


def _group_by_vocabulary(
    texts: TermVectors, home: np.ndarray
) -> Iterator[tuple[int, TermVectors]]:
    """Group texts by the vocabulary that has most of their common terms."""
    n_texts = len(texts.numbers)
    width = MAX_VOCABULARIES + 1
    cells = np.repeat(np.arange(n_texts) * width, texts.lengths) + home[texts.term]
    group = (
        np.bincount(cells, minlength=n_texts * width)
        .reshape(-1, width)[:, :-1]
        .argmax(1)
    )
    return ((own, texts.only(group == own)) for own in np.unique(group))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1)
