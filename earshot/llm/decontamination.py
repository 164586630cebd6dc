"""Detect and remove benchmark passages in training texts.

The benchmark is compiled into a suffix automaton that is serialized with the tasks, and each text
is scanned once, with no shuffle. Words are compared exactly, not by hash. A benchmark too large for
one automaton is partitioned according to its byte size, with one pass per partition.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from earshot.columns import unique_column_name
from earshot.llm.expressions import or_empty
from earshot.llm.storage import store
from earshot.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from earshot.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    remove_spans,
    encode_utf8,
    merge_spans,
    iter_slices,
)
from earshot.operators.skew import join_lookup

_MATCH_FIELDS = {
    "items": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
}
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        **_MATCH_FIELDS,
        "clean_text": pa.string(),
    }
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for matching benchmark items and flagging contamination.

    A span matches if it has ``window`` consecutive words of an item, or ``item_share`` of the item.
    A text is contaminated if at least one in ``words_per_hit`` of its words is matched. Each
    automaton is built from about ``part_bytes`` of benchmark text and uses roughly twelve times
    that much memory in a task.
    """

    window: int = 13
    item_share: float = 1.0
    words_per_hit: int = 20
    part_bytes: int = 4 << 20


def find_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
    output_col: str = "overlap",
) -> DataFrame:
    """Add a struct column describing how each row's ``text`` overlaps the benchmark items.

    The fields are ``n_words``, ``n_hit``, the sorted ``items`` (ids as strings), the matched
    ``spans`` as word offsets, ``clean_text`` with those spans removed, and ``contaminated``. Words
    are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased.

    A null or empty text has no words and is left unchanged; as an item it matches nothing. An item
    with a null id matches words but is omitted from ``items``. Long texts are not truncated. An
    empty benchmark matches nothing, and empty input gives empty output. All rows and other columns
    are preserved, including duplicates and nulls, except that an existing ``output_col`` is
    replaced.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), or_empty("text").alias("text")
    )
    items_df = items_df.distinct()
    (n_bytes,) = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    n_partitions = max(1, math.ceil((n_bytes or 0) / thresholds.part_bytes))

    def build_matcher(partition_id: int) -> _Matcher:
        is_in_partition = (
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition_id
        )
        return _Matcher(items_df.where(is_in_partition).collect(), thresholds)

    join_key = unique_column_name(docs_df, "text_digest")
    digest = sha2(or_empty("text"), 256)
    null_matches = lit(None).cast(from_arrow_type(pa.list_(pa.struct(_MATCH_FIELDS))))

    def find_matches(partition_id: int) -> DataFrame:
        scanned_df = docs_df.select(
            digest.alias(join_key),
            build_matcher(partition_id).scan(null_matches).alias("found"),
        )
        match_struct = struct("found.items", "found.spans").alias("found")
        return store(scanned_df.where("found.n_hit > 0").select(join_key, match_struct))

    input_df = docs_df.withColumn(output_col, null_matches)
    if n_partitions > 1:
        prior_matches = reduce(
            DataFrame.union, map(find_matches, range(1, n_partitions))
        ).groupBy(join_key)
        prior_matches = store(
            prior_matches.agg(collect_set("found").alias(output_col))
        ).hint("merge")
        input_df = join_lookup(
            docs_df.drop(output_col).withColumn(join_key, digest),
            prior_matches,
            join_key,
            "left",
        ).drop(join_key)

    overlap = col(output_col)
    n_hit = overlap["n_hit"]
    is_contaminated = (n_hit > 0) & (
        thresholds.words_per_hit * n_hit >= overlap["n_words"]
    )
    overlap_with_text = overlap.withField(
        "clean_text", coalesce(overlap["clean_text"], "text")
    )
    scanned_df = input_df.withColumn(output_col, build_matcher(0).scan(overlap))
    return scanned_df.withColumn(
        output_col, overlap_with_text.withField("contaminated", is_contaminated)
    )


class _Matcher:
    """Suffix automaton and vocabulary for one benchmark partition."""

    def __init__(
        self, items: Sequence[tuple[str | None, str]], thresholds: OverlapThresholds
    ):
        self.ids = [item_id for item_id, _ in items]
        words = _tokenize_words([text.encode() for _, text in items])
        encoded_words = words.strings().dictionary_encode()
        self.vocabulary = encoded_words.dictionary
        word_ids = encoded_words.indices.to_pylist()
        sequences = [word_ids[start:end] for start, end in pairwise(words.bounds)]
        min_match_lengths = [
            min(thresholds.window, math.ceil(thresholds.item_share * len(s)))
            for s in sequences
        ]
        self.automaton = SuffixAutomaton.of(sequences, min_match_lengths)

    def scan(self, prior_matches: Column) -> Column:
        """Match ``text`` against this partition and merge in the others' ``prior_matches``."""

        @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
        def scan_texts(texts: pa.Array, prior_batch: pa.Array) -> pa.Array:
            results = []
            for chunk in iter_slices(texts):
                results += self._overlaps(
                    encode_utf8(chunk), prior_batch.slice(len(results), len(chunk))
                )
            return pa.array(results, _OVERLAP_TYPE)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
        return scan_texts.asNondeterministic()("text", prior_matches)

    def _overlaps(self, texts: list[bytes], prior_matches: pa.Array) -> list[tuple]:
        words = _tokenize_words(texts)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        # Insert an UNKNOWN sentinel after each text so matches cannot cross text boundaries.
        stream = np.insert(word_ids, words.bounds[1:], UNKNOWN)
        row_offsets = words.bounds + np.arange(len(words.bounds))
        spans = defaultdict(list)
        item_ids = defaultdict(set)
        for start, end, item in self.automaton.matches(stream):
            row = int(row_offsets.searchsorted(start, "right")) - 1
            spans[row].append(
                (start - int(row_offsets[row]), end - int(row_offsets[row]))
            )
            item_ids[row].add(self.ids[item])
        for row, row_matches in enumerate(prior_matches.to_pylist()):
            for match in row_matches or ():
                spans[row] += [(span["start"], span["end"]) for span in match["spans"]]
                item_ids[row].update(match["items"])

        results: list[tuple] = [
            (count, 0, [], [], None) for count in words.counts.tolist()
        ]
        for row, match in spans.items():
            merged_spans = merge_spans(match)
            clean_text = remove_spans(
                texts[row], (words.byte_span(row, *span) for span in merged_spans)
            )
            n_hit = sum(end - start for start, end in merged_spans)
            results[row] = (
                results[row][0],
                n_hit,
                sorted(item_ids[row] - {None}),
                merged_spans,
                clean_text,
            )
        return results


def _tokenize_words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
