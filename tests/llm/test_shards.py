from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import queries, shards
from earshot.llm.shards import Shards, Aggregator, lookup_totals
from earshot.llm.words import TokenizedTexts, encode_utf8
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_rows,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "fan_out", [shards.MAX_FAN_OUT, 2], ids=["direct", "through relays"]
)
def test_tally_counts_repeated_words_across_shards(
    frame, many_shards, monkeypatch, fan_out
):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", fan_out)
    docs = [
        (n, generate_text(n, n % 50)) for n in range(500)
    ] + make_edge_case_documents()
    sharded = Shards.of_documents(frame("documents", docs))
    aggregator = Aggregator(
        np.uint64,
        lambda values, offsets: np.add.reduceat(values, offsets),
        lambda n: n > 1,
    )
    n_shards = sharded.count
    schema = pa.schema({"word": pa.string(), "count": pa.int64()})

    def emit_word_counts(shard):
        hashes = TokenizedTexts.of(encode_utf8(shard["text"])).hashes()
        return hashes, np.ones_like(hashes)

    def lookup_word_counts(shard, messages):
        words = TokenizedTexts.of(encode_utf8(shard["text"]))
        totals = lookup_totals(messages, words.hashes(), n_shards, aggregator)
        return pa.table([words.strings(), totals], schema=schema).filter(totals > 0)

    actual_df = sharded.apply_with(
        sharded.tally(emit_word_counts, aggregator), lookup_word_counts, schema
    ).distinct()
    counts = Counter(word for _, text in docs for word in brute_force.split_words(text))
    assert n_shards > 9
    assert_rows(actual_df, [item for item in counts.items() if item[1] > 1])


@pytest.mark.parametrize("name", ["near_duplicate_groups", "deduplicated_passages"])
def test_results_are_unchanged_by_relays_and_shuffle_loss(
    spark, tiny, many_shards, monkeypatch, name
):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 2)
    expected = getattr(brute_force, name)(
        read_rows(tiny, "documents", "doc_id", "text")
    )
    with losing_shuffle_output(spark):
        assert_rows(getattr(queries, name)(spark, tiny), expected)


def make_duplicate_heavy_rows():
    """Return skewed rows: a third are duplicates of one row and another third are all null."""
    return [(n, generate_text(n, 60)) for n in range(400)] + [
        (7, generate_text(7, 60)),
        (None, None),
    ] * 400


def test_duplicate_rows_do_not_skew_shards(frame, many_shards):
    sharded = Shards.of_documents(frame("documents", make_duplicate_heavy_rows()))
    sizes = [size for _, size in sharded.rows.groupBy(shards.SHARD).count().collect()]
    assert len(sizes) == sharded.count > 9 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert_rows(sharded.rows.select("doc_id", "text"), make_duplicate_heavy_rows())
