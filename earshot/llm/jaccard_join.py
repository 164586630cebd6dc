"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Partition each shingle set into segments (see ``pigeonhole``). A set with enough subsets unique
   to it provably has no match and is pruned. Identical sets are deduplicated.
2. Build an inverted index of the remaining sets on their subsets and one-deletion neighbours. Each
   set allocates its probes to the shortest posting lists. Every match is in a probed list.
3. Verify the candidate pairs against their shingles (see ``set_verification``).

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from earshot.columns import unique_column_name
from earshot.llm.pigeonhole import LIST_LENGTH_AGGREGATOR, SegmentedSets, TokenSets
from earshot.llm.set_verification import CandidatePairs, with_root
from earshot.llm.shards import (
    CONFLICT_AGGREGATOR,
    Entries,
    Shards,
    hashes_to_tags,
    lookup_totals,
    row_key,
)
from earshot.llm.storage import store, materialize_with_metric
from earshot.llm.words import TokenizedTexts, encode_utf8, mix64
from earshot.operators.skew import join_lookup

THRESHOLD = Fraction(3, 4)

# Bytes per shingle when sizing shards, allowing for the several index entries each one produces.
SHINGLE_BYTES = 16

_TOKENS_TYPE = pa.list_(pa.int64())
_PREFILTER_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shingles": _TOKENS_TYPE,
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "set_id": pa.int64(),
        "shingles": _TOKENS_TYPE,
        "probes": _TOKENS_TYPE,
        "postings": _TOKENS_TYPE,
    }
)


def group_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``row_key`` and ``is_first`` per row.

    Each text is represented by its distinct shingles after ASCII lowercasing; a text shorter than
    ``shingle_words`` is a single shingle. Texts are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``is_first``
    flags the row with that id.

    Null and empty texts have no shingles and no links. Long texts are not truncated. Duplicate rows
    get the same result, and null ids sort last. Empty input yields empty output, and other columns
    are ignored.
    """
    doc_digests, sets, candidates = _generate_candidates(docs, threshold, shingle_words)
    components = store(
        with_root(sets, candidates.components()).select("digest", "first", "root")
    )
    leaders = store(components.groupBy("root").agg(F.min("first").alias("leader")))
    leader_by_digest = store(
        join_lookup(components, leaders, "root").select("digest", "leader")
    )
    leader = coalesce("leader", _dedup_sort_key())
    return join_lookup(doc_digests, leader_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        "row_key",
        (leader == _dedup_sort_key()).alias("is_first"),
    )


def count_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked to it.

    Edge cases are handled as in ``group_near_duplicates``. Exact duplicates are simply counted, but
    every pair of near duplicates has to be compared, a cost that grouping avoids.
    """
    doc_digests, sets, candidates = _generate_candidates(docs, threshold, shingle_words)
    with_counts = sets.join(
        candidates.partners(sets.select("set_id", "copies")), "set_id", "left"
    )
    n_links = col("copies") - 1 + coalesce("n_partners", lit(0))
    link_counts = store(with_counts.select("digest", n_links.alias("n_links")))
    joined = join_lookup(doc_digests, link_counts, "digest", "left")
    return joined.select("doc_id", coalesce("n_links", lit(0)).alias("n_links"))


def drop_near_duplicates(
    docs: DataFrame, threshold: Fraction = THRESHOLD, shingle_words: int = 5
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each group, with all its columns.

    The lookup table holds only dropped or duplicated rows. If it is small, no text is shuffled.
    """
    key = unique_column_name(docs, "identity")
    groups = group_near_duplicates(docs, threshold, shingle_words)
    decisions = groups.groupBy(concat_ws(":", "doc_id", "row_key").alias(key)).agg(
        F.max("is_first").alias("stays"), count("*").alias("repeats")
    )
    affected, n_retained = materialize_with_metric(
        decisions.filter("repeats > 1 OR !stays"), count_if("stays")
    )
    keyed = docs.withColumn(key, concat_ws(":", col("doc_id").cast("long"), row_key()))
    deduplicated = join_lookup(keyed, affected.select(key), key, "left_anti")
    if n_retained:
        duplicates = join_lookup(
            keyed, affected.filter("stays").select(key), key, "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates([key]))
    return deduplicated.drop(key)


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")


def _generate_candidates(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> tuple[DataFrame, DataFrame, CandidatePairs]:
    """Return the rows with their set digests, the distinct sets, and the candidate pairs."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    threshold = Fraction(threshold).limit_denominator(10_000)
    prefiltered = store(
        _prefilter_sets(Shards.of_documents(docs), threshold, shingle_words)
    )
    by_digest = prefiltered.filter("n_shingles > 0").groupBy("digest")
    distinct = by_digest.agg(
        F.min(_dedup_sort_key()).alias("first"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    sets = store(distinct.withColumn("set_id", monotonically_increasing_id()))
    sets_to_index = sets.filter("size(shingles) > 0").select("set_id", "shingles")
    return (
        prefiltered.drop("shingles"),
        sets,
        CandidatePairs(store(_build_index(sets_to_index, threshold)), threshold),
    )


def _prefilter_sets(
    shards: Shards, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return each row's set size and digest, plus its shingles unless it provably has no match."""
    n_shards = shards.count

    def segment_shard(shard: pa.Table) -> tuple[TokenSets, SegmentedSets, list[bytes]]:
        sets = TokenSets.of_shingles(
            TokenizedTexts.of(encode_utf8(shard["text"]), lower=True), shingle_words
        )
        digests = [
            hashlib.sha256(sets.tokens[a:b]).digest()[:16]
            for a, b in pairwise(sets.bounds)
        ]
        return sets, SegmentedSets.of(sets, threshold), digests

    def build_entries(shard: pa.Table) -> Entries:
        _, segments, digests = segment_shard(shard)
        set_hashes = np.frombuffer(b"".join(digests), np.uint64)[::2]
        tags = hashes_to_tags(
            mix64(segments.signature ^ set_hashes[segments.owner[segments.placement]])
        )
        return segments.signature[segments.is_filled], tags[segments.is_filled]

    def prefilter_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
        sets, segments, digests = segment_shard(shard)
        is_unique = (
            lookup_totals(messages, segments.signature, n_shards, CONFLICT_AGGREGATOR)
            == 0
        )
        needs_indexing = np.isin(
            sets.owners, segments.needy_sets(segments.is_filled & is_unique)
        )
        sets_to_index = TokenSets.gathered(
            len(shard), (sets.owners, sets.tokens, needs_indexing)
        )
        columns = [
            shard["doc_id"],
            shard["row_key"],
            sets.sizes,
            digests,
            sets_to_index.column(),
        ]
        return pa.table(columns, schema=_PREFILTER_SCHEMA)

    return shards.apply_with(
        shards.tally(build_entries, CONFLICT_AGGREGATOR),
        prefilter_shard,
        _PREFILTER_SCHEMA,
    )


def _build_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that still have candidates, with their probe keys and posting keys."""
    shards = Shards.of(
        sets, xxhash64("set_id"), SHINGLE_BYTES * size("shingles").cast("long")
    )
    n_shards = shards.count

    def segment_shard(shard: pa.Table) -> SegmentedSets:
        return SegmentedSets.of(TokenSets.of_column(shard["shingles"]), threshold)

    def allocate_probes(shard: pa.Table, messages: pa.Table) -> pa.Table:
        segments = segment_shard(shard)
        totals = lookup_totals(
            messages, segments.entries()[0], n_shards, LIST_LENGTH_AGGREGATOR
        )
        probes, postings = segments.allot(totals, len(shard))
        columns = [
            shard["set_id"],
            shard["shingles"],
            probes.column(),
            postings.column(),
        ]
        return pa.table(columns, schema=_INDEX_SCHEMA).filter(probes.sizes > 0)

    list_lengths = shards.tally(
        lambda shard: segment_shard(shard).entries(), LIST_LENGTH_AGGREGATOR
    )
    return shards.apply_with(list_lengths, allocate_probes, _INDEX_SCHEMA)
