import random

import pytest

from earshot.llm import queries
from earshot.llm.substring_dedup import deduplicate_substrings
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_rows,
    apply_random_edits,
    generate_text,
    read_rows,
    write_tables,
)


def make_repetitive_documents():
    """Generate texts over a two-word vocabulary (many branches and cycles) and texts sharing a passage."""
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    texts += [
        f"{generate_text(n, n % 7)} {apply_random_edits(generate_text('hot', 60), n, n % 3)}"
        for n in range(150)
    ]
    texts += [generate_text("short", size) for size in (12, 13, 12, 13, 14)]
    return list(enumerate(texts))


def assert_deduplicated(spark, data_dir):
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    expected = brute_force.deduplicated_passages(docs)
    assert_rows(queries.deduplicated_passages(spark, data_dir), expected)


def test_matches_brute_force_on_sample_data(spark, sample):
    assert_deduplicated(spark, sample)


def test_duplicate_spans_reference_matching_words_in_earlier_document(
    frame, many_shards
):
    words = {doc_id: text.split() for doc_id, text in make_repetitive_documents()}
    for row in deduplicate_substrings(
        frame("documents", make_repetitive_documents())
    ).collect():
        assert bool(row.repeats) == bool(row.n_removed)
        for start, length, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and length >= 13
            assert (
                words[row.doc_id][start : start + length]
                == words[source_id][source_start : source_start + length]
            )


def test_removes_long_duplicate_as_one_span_and_preserves_whitespace(frame):
    passage = generate_text(0, 500)
    docs = [
        (1, f"a b {passage}"),
        (2, f"é\n\n{passage}\tend\n"),
        (3, generate_text(0, 40)),
    ]
    row = deduplicate_substrings(frame("documents", docs)).filter("doc_id = 2").first()
    assert (row.text, row.repeats) == ("é\n\n\tend\n", [(1, 500, 1, 2)])
