"""Substring deduplication by compacting the corpus's de Bruijn graph.

Every window of k words is an edge between its first and its last k - 1 words, so a text is a walk.

1. A node is a junction unless all its occurrences have the same previous and next word.
2. The junctions are joined back to the walks and split them into non-branching paths. All edges of
   such a path always occur together, so one path represents them all, regardless of its length.
3. Paths are joined across the corpus to their first occurrence, the source. An occurrence is a
   duplicate only if its words and the source's words have the same SHA-256.

The cost is linear in the corpus size, however often a passage is duplicated. Hashes only determine
where paths are split: a collision can add a harmless split or, for one junction in 2^31, hide one
and leave a duplicate in place. It can never remove text that is not duplicated.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from earshot.llm.shards import (
    CONFLICT_AGGREGATOR,
    SHARD,
    Entries,
    Shards,
    hashes_to_tags,
    lookup_totals,
    unpack,
)
from earshot.llm.storage import store
from earshot.llm.words import (
    GOLDEN,
    TokenizedTexts,
    remove_spans,
    encode_utf8,
    merge_spans,
    mix64,
    concat_ranges,
    window_hashes,
)
from earshot.operators.skew import join_lookup

_PATH_SCHEMA = pa.schema(
    {
        SHARD: pa.int32(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "source_id": pa.int64(),
        "source_start": pa.int64(),
        "last_id": pa.int64(),
        "places": pa.binary(),
    }
)
_DUPLICATE_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "length", "source_id", "source_start"), pa.int64())
)
_DEDUPLICATED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_DUPLICATE_SPAN_TYPE),
    }
)


def deduplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove from each text every word window that also occurs in a document with a smaller id.

    Returns, per input row, ``doc_id``, the remaining ``text`` with its whitespace, ``n_words``,
    ``n_removed`` and ``repeats``: the word offset, length and source location of each duplicate
    span. Windows are matched against the original input, and duplicates within a document are kept.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Long texts are
    processed in full. Rows with equal ids are not deduplicated against each other, so duplicate
    rows get the same result. Rows with a null id are neither deduplicated nor used as a source.
    Empty input returns empty output; other columns are ignored.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words, not {window}")
    shards = Shards.of_documents(docs)
    junctions = shards.tally(
        lambda shard: _GraphWalks(shard, window).contexts(), CONFLICT_AGGREGATOR
    )
    paths = store(
        shards.apply_with(
            junctions, partial(_compact_paths, window, shards.count), _PATH_SCHEMA
        )
    )

    first_occurrence = F.min(struct("source_id", "source_start")).alias("source")
    sources = paths.groupBy("digest").agg(
        first_occurrence, F.max("last_id").alias("last_id")
    )
    duplicate_paths = store(
        sources.filter("source.source_id < last_id").select("digest", "source.*")
    )
    copies = join_lookup(
        paths.drop("source_id", "source_start"), duplicate_paths, "digest"
    )
    return shards.apply_with(
        copies.filter("source_id < last_id"),
        _remove_duplicate_spans,
        _DEDUPLICATED_SCHEMA,
    )


class _GraphWalks:
    """The sequence of de Bruijn graph nodes visited by each text in a shard."""

    def __init__(self, shard: pa.Table, window: int):
        self.words = TokenizedTexts.of(encode_utf8(shard["text"]))
        self.width = window - 1
        has_edge = (self.words.counts >= window) & shard["doc_id"].is_valid().to_numpy()
        n_nodes = np.where(has_edge, self.words.counts - self.width + 1, 0)
        self.text = np.repeat(np.arange(len(shard)), n_nodes)
        self.word = concat_ranges(self.words.bounds[:-1], n_nodes)
        self.is_first = self.word == self.words.bounds[self.text]
        self.is_last = self.word + self.width == self.words.bounds[self.text + 1]
        self.hashes = self.words.hashes()
        self.nodes = window_hashes(self.hashes, self.width)[self.word]

    def contexts(self) -> Entries:
        """Return each node with a tag hashed from its previous and next word."""
        prev_hashes = self.hashes[self.word - 1] * ~self.is_first
        next_hashes = (
            self.hashes.take(self.word + self.width, mode="clip") * ~self.is_last
        )
        return self.nodes, hashes_to_tags(
            mix64(prev_hashes * GOLDEN + next_hashes + self.nodes)
        )

    def paths(self, is_junction: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        """Return the row index, word offset, length and digest of each path between junctions."""
        splits = np.flatnonzero(is_junction | self.is_first | self.is_last)
        is_path_start = ~self.is_last[splits[:-1]]
        rows = self.text[splits[:-1][is_path_start]]
        first_words = self.word[splits[:-1][is_path_start]]
        ends = self.word[splits[1:][is_path_start]] + self.width
        byte_spans = zip(
            self.words.starts[first_words].tolist(), self.words.ends[ends - 1].tolist()
        )
        normalized_texts = (
            b" ".join(self.words.data[start:end].split()) for start, end in byte_spans
        )
        digests = (hashlib.sha256(text).digest() for text in normalized_texts)
        word_offsets = first_words - self.words.bounds[rows]
        return zip(
            rows.tolist(), word_offsets.tolist(), (ends - first_words).tolist(), digests
        )


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard so row indices are stable across passes and the smallest ``doc_id`` is first."""
    return shard.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


def _compact_paths(
    window: int, n_shards: int, shard: pa.Table, junctions: pa.Table
) -> pa.Table:
    """Return one row per distinct path in a shard, packing occurrences as (row, word offset)."""
    shard = _sort_shard(shard)
    walks = _GraphWalks(shard, window)
    is_junction = (
        lookup_totals(junctions, walks.nodes, n_shards, CONFLICT_AGGREGATOR) > 0
    )
    occurrences = defaultdict(list)
    for row, start, length, digest in walks.paths(is_junction):
        occurrences[digest, length] += row, start
    doc_ids = shard["doc_id"].to_pylist()
    columns = [
        [shard[SHARD][0].as_py()] * len(occurrences),
        [digest for digest, _ in occurrences],
        [length for _, length in occurrences],
        [doc_ids[positions[0]] for positions in occurrences.values()],
        [positions[1] for positions in occurrences.values()],
        [doc_ids[positions[-2]] for positions in occurrences.values()],
        [np.array(positions, np.int32).tobytes() for positions in occurrences.values()],
    ]
    return pa.table(columns, schema=_PATH_SCHEMA)


def _remove_duplicate_spans(shard: pa.Table, copies: pa.Table) -> pa.Table:
    shard = _sort_shard(shard)
    texts = encode_utf8(shard["text"])
    words = TokenizedTexts.of(texts)
    spans_by_row = _find_duplicate_spans(shard, copies)
    n_removed = np.zeros(len(shard), np.int64)
    for row, spans in enumerate(spans_by_row):
        merged_spans = merge_spans(
            (start, start + length) for start, length, _, _ in spans
        )
        n_removed[row] = sum(end - start for start, end in merged_spans)
        texts[row] = remove_spans(
            texts[row], (words.byte_span(row, *span) for span in merged_spans)
        )
    columns = [shard["doc_id"], texts, words.counts, n_removed, spans_by_row]
    return pa.table(columns, schema=_DEDUPLICATED_SCHEMA)


def _find_duplicate_spans(
    shard: pa.Table, copies: pa.Table
) -> list[list[tuple[int, int, int, int]]]:
    """Return each row's duplicate spans, merging paths contiguous in both the row and the source."""
    positions, path_ids = unpack(copies["places"], np.int32)
    path_columns = [
        copies[name].to_numpy()[path_ids[::2]]
        for name in ("length", "source_id", "source_start")
    ]
    occurrences = np.column_stack((positions.reshape(-1, 2), *path_columns))
    occurrences = occurrences[
        path_columns[1] < shard["doc_id"].fill_null(0).to_numpy()[positions[::2]]
    ]
    spans_by_row: list[list[tuple[int, int, int, int]]] = [
        [] for _ in range(len(shard))
    ]
    for row, start, length, source_id, source_start in occurrences[
        np.lexsort(occurrences.T[1::-1])
    ].tolist():
        spans = spans_by_row[row]
        if spans:
            prev_start, prev_length, prev_source_id, prev_source_start = spans[-1]
            offset = start - prev_start
            if (
                source_id == prev_source_id
                and offset == source_start - prev_source_start
                and offset <= prev_length
            ):
                spans[-1] = prev_start, offset + length, source_id, prev_source_start
                continue
        spans.append((start, length, source_id, source_start))
    return spans_by_row
