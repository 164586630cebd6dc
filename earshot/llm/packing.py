"""Pack related documents into training sequences using BM25 retrieval.

Each sequence starts with a seed document and is filled with the seed's highest-ranked unused BM25
neighbours from the whole corpus. A document that overflows the sequence is split, and its remainder
seeds the next one. When no neighbours remain, the next unused document becomes the seed. Only the
final sequence needs padding.

The packing order is computed on the driver from a few statistics per document. Texts, postings and
token ids stay in their shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from earshot.llm.bm25 import Bm25Index, sort_shard, tokenize_words
from earshot.llm.chains import DocumentChains
from earshot.llm.shards import SHARD, Shards
from earshot.llm.storage import store
from earshot.llm.tokens import Encoder, load_tokenizer
from earshot.llm.words import sizes_to_bounds, encode_utf8

_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_PIECE_INT_COLUMNS, pa.int64()), "ids": pa.binary()}
)
_DOC_STATS_COLUMNS = ("doc_id", "row_key", "row", "doc_tokens", "n_words")
_DOC_STATS_SCHEMA = pa.schema(
    {SHARD: pa.int32(), **dict.fromkeys(_DOC_STATS_COLUMNS, pa.int64())}
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_seq_len: int = 1024,
    eos_id: int = 0,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``max_seq_len`` tokens.

    A document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` tokens in total.
    Each output row is a piece of ``length`` tokens beginning at ``start``, stored in ``ids`` as
    little-endian 32-bit integers and placed at ``offset`` in sequence ``sequence_id``.

    Null or empty text encodes to just the EOS token, and long text spans as many sequences as
    needed. Every row is packed, including duplicates and rows with a null id. Ties between
    neighbours are broken by the smaller id, so the output is deterministic. Empty input produces
    empty output, and extra columns are ignored.
    """
    if max_seq_len < 1:
        raise ValueError(f"a sequence needs room for a token, not {max_seq_len}")
    spark = docs.sparkSession
    packer = _Packer(load_tokenizer(tokenizer_path), max_seq_len, eos_id)
    shards = Shards.of_documents(docs)
    shard_ids, doc_tokens, n_words = _collect_document_sizes(
        store(shards.apply(packer.measure, _DOC_STATS_SCHEMA))
    )
    if not len(shard_ids):
        return spark.createDataFrame(_PIECE_SCHEMA.empty_table())

    shard_order = np.argsort(shard_ids, kind="stable").astype(np.uint32)
    doc_numbers = np.split(shard_order, sizes_to_bounds(np.bincount(shard_ids))[1:-1])
    chains = DocumentChains(doc_tokens, max_seq_len)
    chains.grow(Bm25Index.of(shards, doc_numbers, n_words).neighbours)

    spans_df = store(spark.createDataFrame(_group_spans_by_shard(chains, doc_numbers)))
    return shards.apply_with(spans_df, packer.cut, _PIECE_SCHEMA)


def _collect_document_sizes(stats_df: DataFrame) -> list[np.ndarray]:
    """Collect each document's shard id, token count and word count.

    Sorting in Spark avoids collecting the sort keys to the driver.
    """
    sorted_df = stats_df.orderBy(asc_nulls_last("doc_id"), "row_key", SHARD, "row")
    sizes_df = sorted_df.select(
        *(col(name).cast("int") for name in (SHARD, "doc_tokens", "n_words"))
    )
    return [column.to_numpy() for column in sizes_df.toArrow().columns]


def _group_spans_by_shard(
    chains: DocumentChains, doc_numbers: list[np.ndarray]
) -> pa.Table:
    """Return one row per non-empty shard, with each token span serialized as four int64 values."""
    shard_ids = np.flatnonzero([len(numbers) for numbers in doc_numbers]).astype(
        np.int32
    )
    shard_spans = (
        np.column_stack(chains.stretches(doc_numbers[shard_id]))
        for shard_id in shard_ids
    )
    return pa.table(
        {
            SHARD: shard_ids,
            "stretches": [spans.astype("<i8").tobytes() for spans in shard_spans],
        }
    )


@dataclass
class _Packer:
    tokenizer: str
    window: int
    end_id: int

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, built once per task so its cache is reused across the task's shards."""
        return Encoder(self.tokenizer)

    def measure(self, shard: pa.Table) -> pa.Table:
        shard = sort_shard(shard)
        texts = encode_utf8(shard["text"])
        token_counts = [len(token_ids) + 1 for token_ids in self.encoder.encode(texts)]
        # Arrow's pool would retain the memory freed after encoding, which word counting cannot reuse.
        pa.default_memory_pool().release_unused()
        keys = [shard[SHARD], shard["doc_id"], shard["row_key"], np.arange(len(shard))]
        return pa.table(
            [*keys, token_counts, tokenize_words(texts).counts],
            schema=_DOC_STATS_SCHEMA,
        )

    def cut(self, shard: pa.Table, spans: pa.Table) -> pa.Table:
        """Split the token spans of a shard's documents at sequence boundaries."""
        shard = sort_shard(shard)
        texts = encode_utf8(shard["text"])
        eos_bytes = self.end_id.to_bytes(4, "little")
        encoded = [
            token_ids.astype("<u4").tobytes() + eos_bytes
            for token_ids in self.encoder.encode(texts)
        ]
        pieces = []
        flat_spans = np.frombuffer(spans["stretches"][0].as_buffer(), "<i8")
        for row, start, remaining, position in flat_spans.reshape(-1, 4).tolist():
            while remaining:
                sequence_id, offset = divmod(position, self.window)
                length = min(remaining, self.window - offset)
                piece_bytes = encoded[row][4 * start : 4 * (start + length)]
                pieces.append(
                    (
                        row,
                        start,
                        length,
                        len(encoded[row]) // 4,
                        sequence_id,
                        offset,
                        piece_bytes,
                    )
                )
                start = start + length
                remaining = remaining - length
                position = position + length
        rows, *columns = map(list, zip(*pieces))
        return pa.table([shard["doc_id"].take(rows), *columns], schema=_PIECE_SCHEMA)
