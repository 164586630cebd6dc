"""Exact BM25 search over a corpus, using a sharded index of term frequencies.

Document frequencies and the mean document length are corpus-wide. Each seed document queries every
shard with all of its terms, so searching for all documents takes quadratic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.postings import (
    NO_DOCUMENT,
    TermVectors,
    Postings,
    search_top_k,
    split_by_cost,
    decode_doc_numbers,
)
from earshot.llm.shards import SHARD, Shards
from earshot.llm.storage import store
from earshot.llm.words import ALPHANUMERIC, TokenizedTexts, sizes_to_bounds, encode_utf8
from earshot.session import SHUFFLE_CLEANUP_KEY, configured, parallelism

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# These limits bound memory usage and do not affect results.
QUERY_WORDS_PER_PASS = 8 << 20
QUERIES_PER_PASS = 4096
QUERIES_PER_BLOCK = 1024

# An index with at least this many words is compacted, dropping its used documents, once less than
# this fraction of its words remains.
MIN_REWRITTEN_WORDS = 1 << 20
REWRITTEN_SHARE = 0.4

# Extra hits per seed that each task initially returns, on top of 2 * top_k / n_tasks.
SPARE_HITS = 16

# Each stored row is a whole shard, so tasks read one row at a time. Avoid splitting files: all
# rows of a file would land in one split, leaving the tasks for the other splits idle.
_SEARCH_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4g",
    "spark.sql.files.openCostInBytes": "4g",
    "spark.sql.files.maxRecordsPerFile": "4",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    SHUFFLE_CLEANUP_KEY: "true",
}

# Terms are hashes, so these bounds partition them into four ranges of roughly equal size.
_TERM_RANGE_BOUNDS = np.arange(-1, 2) << 62

_TERM_DTYPES = {"terms": "<i8", "lengths": "<i4", "term": "<i4", "numbers": "<i8"}
_INDEX_DTYPES = _TERM_DTYPES | {"frequency": "<i4", "n_texts": "<u4"}
_QUERY_DTYPE = np.min_scalar_type(QUERIES_PER_PASS).str
_POSTINGS_DTYPES = {"terms": "<i8", "lengths": _QUERY_DTYPE, "query": _QUERY_DTYPE}
_TERM_QUERY_DTYPES = {name: _POSTINGS_DTYPES[name] for name in ("terms", "query")}
_HITS = {"hits": "<i8"}
_LISTS = {"texts": "<u4", "is_sure": "?"}
_VOCABULARY_SCHEMA = pa.schema(
    {SHARD: pa.int32(), "term": pa.int64(), "n_texts": pa.int64()}
)


def sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


def tokenize_words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)


class Bm25Index:
    """A stored row of term frequencies per shard, plus word counts indexed by document number."""

    def __init__(self, index_df: DataFrame, n_words: np.ndarray):
        self.stored, self.n_words = index_df, n_words
        self._rest = index_df
        self._is_in_rest = np.ones(len(n_words), bool)

    @classmethod
    def of(
        cls, shards: Shards, numbers: list[np.ndarray], n_words: np.ndarray
    ) -> Bm25Index:
        """Build the index. ``numbers`` holds each shard's document numbers in ``sort_shard`` order."""
        numbers_broadcast = shards.rows.sparkSession.sparkContext.broadcast(numbers)

        def count_terms(shard: pa.Table) -> TermVectors:
            words = tokenize_words(encode_utf8(sort_shard(shard)["text"]))
            doc_numbers = numbers_broadcast.value[shard[SHARD][0].as_py()]
            return TermVectors.of(
                words.hashes().view(np.int64), words.counts, doc_numbers
            )

        def build_vocabulary(shard: pa.Table) -> pa.Table:
            vectors = count_terms(shard)
            shard_ids = pa.repeat(shard[SHARD][0], len(vectors.terms))
            return pa.table(
                [shard_ids, vectors.terms, vectors.texts_per_term()],
                schema=_VOCABULARY_SCHEMA,
            )

        def index_shard(shard: pa.Table, global_doc_freqs: pa.Table) -> pa.Table:
            vectors = count_terms(shard)
            doc_freqs = vectors.texts_per_term()
            term_indices = np.searchsorted(
                vectors.terms, global_doc_freqs["term"].to_numpy()
            )
            doc_freqs[term_indices] = global_doc_freqs["n_texts"].to_numpy()
            return pa.table(_serialize_shard(vectors, doc_freqs))

        # Even a very common term has at most one row per shard, which limits skew.
        by_term = shards.apply(build_vocabulary, _VOCABULARY_SCHEMA).groupBy("term")
        doc_freqs_df = by_term.agg(
            F.sum("n_texts").alias("n_texts"), collect_list(SHARD).alias(SHARD)
        )
        cross_shard_df = store(doc_freqs_df.where(F.size(SHARD) > 1)).withColumn(
            SHARD, explode(SHARD)
        )
        return cls(
            _store_index(
                shards.apply_with(
                    cross_shard_df, index_shard, _arrow_schema(_INDEX_DTYPES)
                )
            ),
            n_words,
        )

    def neighbours(
        self, seeds: np.ndarray, is_unused: np.ndarray, top_k: int
    ) -> dict[int, np.ndarray]:
        """Return the ``top_k`` unused documents that share a term with each seed.

        Ties are broken by document number.
        """
        results = {seed: np.empty(0, np.int64) for seed in seeds.tolist()}
        nonempty_seeds = np.unique(seeds[self.n_words[seeds] > 0])
        with configured(self.stored.sparkSession, _SEARCH_SETTINGS):
            self._shed_used(nonempty_seeds, is_unused)
            n_tasks = min(
                parallelism(self.stored.sparkSession), len(self._rest.inputFiles())
            )
            hits_per_task = min(top_k, 2 * top_k // n_tasks + SPARE_HITS)
            for batch in _split_batches(nonempty_seeds, QUERIES_PER_PASS):
                for pass_seeds in split_by_cost(
                    batch, self.n_words[batch], QUERY_WORDS_PER_PASS
                ):
                    pass_results = dict(
                        self._search(pass_seeds, is_unused, top_k, hits_per_task)
                    )
                    if len(
                        retry_seeds := pass_seeds[
                            ~np.isin(pass_seeds, list(pass_results))
                        ]
                    ):
                        pass_results.update(
                            self._search(retry_seeds, is_unused, top_k, top_k)
                        )
                    results.update(pass_results)
        return results

    def _shed_used(self, seeds: np.ndarray, is_unused: np.ndarray) -> None:
        """Compact the index when worthwhile, so later searches skip documents no longer needed."""
        keep_mask = is_unused.copy()
        keep_mask[seeds] = True
        keep_mask &= self._is_in_rest
        indexed_words = self.n_words.sum(where=self._is_in_rest)
        retained_words = self.n_words.sum(where=keep_mask)
        if (
            indexed_words < MIN_REWRITTEN_WORDS
            or not 0 < retained_words < REWRITTEN_SHARE * indexed_words
        ):
            return

        def compact_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for vectors, doc_freqs in _deserialize_shards(batches, keep_mask):
                is_present = vectors.texts_per_term() > 0
                term_indices = (np.cumsum(is_present) - 1)[vectors.term]
                yield _serialize_shard(
                    replace(
                        vectors, terms=vectors.terms[is_present], term=term_indices
                    ),
                    doc_freqs[is_present],
                )

        self._rest = _store_index(
            self._rest.mapInArrow(compact_shards, _spark_schema(_INDEX_DTYPES))
        )
        self._is_in_rest = keep_mask

    def _holding(self, texts: np.ndarray) -> DataFrame:
        return self._rest if self._is_in_rest[texts].all() else self.stored

    def _queries(self, seeds: np.ndarray) -> list[list[np.ndarray]]:
        """Build postings for the sorted seeds on the executors and collect them in term order."""

        def read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for terms, lengths, term_indices, doc_numbers in _unpack_arrays(
                batches, _TERM_DTYPES
            ):
                is_seed = np.isin(doc_numbers, seeds)
                query_terms = terms[term_indices[is_seed.repeat(lengths)]]
                query_ids = np.searchsorted(seeds, doc_numbers[is_seed]).repeat(
                    lengths[is_seed]
                )
                range_ids = np.searchsorted(_TERM_RANGE_BOUNDS, query_terms)
                for range_id in np.unique(range_ids).tolist():
                    yield _row(
                        range_id,
                        _TERM_QUERY_DTYPES,
                        terms=query_terms[range_ids == range_id],
                        query=query_ids[range_ids == range_id],
                    )

        def build_postings(group: pa.Table) -> pa.Table:
            postings = Postings.of(
                *_concat_arrays(_unpack_arrays([group], _TERM_QUERY_DTYPES))
            )
            return pa.table(
                _row(group["key"][0].as_py(), _POSTINGS_DTYPES, **vars(postings))
            )

        query_terms_df = (
            self._holding(seeds)
            .select(*_TERM_DTYPES)
            .mapInArrow(read_terms, _spark_schema(_TERM_QUERY_DTYPES))
        )
        return _collect_arrays(
            _group_by_key(query_terms_df).applyInArrow(
                build_postings, _spark_schema(_POSTINGS_DTYPES)
            ),
            _POSTINGS_DTYPES,
        )

    def _search(
        self, seeds: np.ndarray, is_unused: np.ndarray, top_k: int, share: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Merge each task's top ``share`` hits, omitting seeds whose results may be incomplete."""
        query_broadcast = self.stored.sparkSession.sparkContext.broadcast(
            (self._queries(seeds), is_unused)
        )
        n_seeds = len(seeds)
        block_size = QUERIES_PER_BLOCK
        mean_length = self.n_words.mean()
        blocks = _split_batches(seeds, block_size)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            postings_by_range, is_candidate = query_broadcast.value
            shards = _deserialize_shards(batches, is_candidate)
            weighted_shards = (
                _apply_bm25_weights(*shard, len(is_candidate), mean_length)
                for shard in shards
            )
            hits = search_top_k(
                Postings(*_concat_arrays(postings_by_range)),
                n_seeds,
                weighted_shards,
                share,
            )
            for block_id, block in enumerate(_split_batches(hits, block_size)):
                yield _row(block_id, _HITS, hits=block)

        def merge_hits(group: pa.Table) -> pa.Table:
            block_id = group["key"][0].as_py()
            hits_by_task = [
                task_hits.reshape(len(blocks[block_id]), -1)
                for (task_hits,) in _unpack_arrays([group], _HITS)
            ]
            hits = np.sort(np.hstack(hits_by_task))[:, :top_k]
            is_complete = np.ones(len(blocks[block_id]), bool)
            cutoff = hits[:, -1] if hits.shape[1] == top_k else 0
            for task_hits in hits_by_task:
                if task_hits.shape[1] == share:
                    is_complete &= task_hits[:, -1] >= cutoff
            return pa.table(
                _row(
                    block_id,
                    _LISTS,
                    texts=decode_doc_numbers(hits),
                    is_sure=is_complete,
                )
            )

        try:
            partial_hits_df = self._holding(is_unused).mapInArrow(
                score_partition, _spark_schema(_HITS)
            )
            merged = _collect_arrays(
                _group_by_key(partial_hits_df).applyInArrow(
                    merge_hits, _spark_schema(_LISTS)
                ),
                _LISTS,
            )
        finally:
            query_broadcast.destroy()
        for block, (neighbour_lists, is_complete) in zip(blocks, merged, strict=True):
            seed_results = zip(block.tolist(), neighbour_lists.reshape(len(block), -1))
            for seed, doc_numbers in compress(seed_results, is_complete):
                yield seed, doc_numbers[: np.count_nonzero(doc_numbers != NO_DOCUMENT)]


def _apply_bm25_weights(
    vectors: TermVectors, doc_freqs: np.ndarray, n_texts: int, mean_length: float
) -> TermVectors:
    """Convert term frequencies to BM25 weights, given each term's document frequency."""
    term_freqs = vectors.weight
    doc_lengths = np.diff(
        sizes_to_bounds(vectors.weight)[sizes_to_bounds(vectors.lengths)]
    )
    idf = np.log1p((n_texts - doc_freqs + 0.5) / (doc_freqs + 0.5)).take(vectors.term)
    length_norm = np.repeat(
        K1 * (1 - B + B * doc_lengths / mean_length), vectors.lengths
    )
    weight = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    return replace(vectors, weight=weight.astype(np.float32))


def _store_index(df: DataFrame) -> DataFrame:
    """Store the index and coalesce to one task per core, as each task returns a list per seed."""
    return store(df).coalesce(parallelism(df.sparkSession))


def _serialize_shard(vectors: TermVectors, doc_freqs: np.ndarray) -> pa.RecordBatch:
    return _row(
        int(vectors.numbers[0]),
        _INDEX_DTYPES,
        **vars(vectors),
        frequency=vectors.weight,
        n_texts=doc_freqs,
    )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch], is_selected: np.ndarray
) -> Iterator[tuple[TermVectors, np.ndarray]]:
    """Yield each shard's selected term vectors with the corpus-wide document frequencies.

    Shards with no selected documents are skipped.
    """
    for (
        terms,
        lengths,
        term_indices,
        doc_numbers,
        term_freqs,
        doc_freqs,
    ) in _unpack_arrays(batches, _INDEX_DTYPES):
        if (keep_mask := is_selected[doc_numbers]).any():
            yield TermVectors(
                terms, lengths, term_indices, term_freqs, doc_numbers
            ).only(keep_mask), doc_freqs


def _split_batches(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _arrow_schema(dtypes: Mapping[str, str]) -> pa.Schema:
    """Build a schema with an integer key and one binary column per serialized array."""
    return pa.schema({"key": pa.int32(), **dict.fromkeys(dtypes, pa.binary())})


def _spark_schema(dtypes: Mapping[str, str]) -> StructType:
    return from_arrow_schema(_arrow_schema(dtypes))


def _row(key: int, dtypes: Mapping[str, str], **arrays: np.ndarray) -> pa.RecordBatch:
    blobs = [
        [np.asarray(arrays[name], dtype).tobytes()] for name, dtype in dtypes.items()
    ]
    return pa.record_batch([[key], *blobs], schema=_arrow_schema(dtypes))


def _unpack_arrays(
    batches: Iterable[pa.RecordBatch | pa.Table], dtypes: Mapping[str, str]
) -> Iterator[list[np.ndarray]]:
    """Yield each row's arrays as zero-copy views."""
    for batch in batches:
        for row in zip(*(batch[name] for name in dtypes)):
            yield [
                np.frombuffer(blob.as_buffer(), dtype)
                for blob, dtype in zip(row, dtypes.values())
            ]


def _concat_arrays(rows: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(arrays) for arrays in zip(*rows)]


def _group_by_key(df: DataFrame) -> GroupedData:
    """Group by key, with one partition per term range or query block; the pass size bounds both."""
    return df.repartitionById(len(_TERM_RANGE_BOUNDS) + 1, "key").groupBy("key")


def _collect_arrays(df: DataFrame, dtypes: Mapping[str, str]) -> list[list[np.ndarray]]:
    """Collect a small DataFrame's arrays in key order, using Arrow to avoid copies from pickling."""
    table = df.toArrow()
    return list(
        _unpack_arrays(
            (table.slice(i, 1) for i in np.argsort(table["key"].to_numpy())), dtypes
        )
    )
