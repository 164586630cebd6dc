import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import queries
from earshot.llm.decontamination import OverlapThresholds, find_overlap
from earshot.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from tests.helpers import get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_rows,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)

QUESTION = generate_text("question", 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:25]).upper()),
    (3, "One?"),
    (4, "ha, ha, HA"),
    (5, None),
    (6, "?!"),
    (None, generate_text("twice", 20)),
    (7, generate_text("long", 2000)),
]
DOCS = [
    (1, " ".join(QUESTION[:12])),
    (2, " ".join(QUESTION[12:])),
    (3, f"{generate_text(1, 247)} {'_'.join(QUESTION[:13])}"),
    (4, f"{generate_text(1, 248)} {'-'.join(QUESTION[:13])}"),
    *make_edge_case_documents(),
]


def assert_overlap(spark, data_dir):
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    items = read_rows(data_dir, "benchmark", "item_id", "text")
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_rows(overlap_df, brute_force.compute_benchmark_overlap(docs, items))
    assert "Exchange" not in get_physical_plan(overlap_df)


def test_sample_overlap_matches_brute_force(spark, sample):
    assert_overlap(spark, sample)


@pytest.mark.parametrize(
    "docs, items",
    [(DOCS, BENCHMARK_ITEMS), (DOCS, []), ([], BENCHMARK_ITEMS)],
    ids=range(3),
)
def test_handles_edge_cases_and_empty_tables(spark, tmp_path, docs, items):
    assert_overlap(spark, write_tables(tmp_path, documents=docs, benchmark=items))


def test_partitioned_benchmark_gives_same_result(frame):
    docs_df = frame("documents", DOCS)
    benchmark_df = frame("benchmark", BENCHMARK_ITEMS)
    baseline_df = find_overlap(docs_df, benchmark_df)
    partitioned_df = find_overlap(
        docs_df, benchmark_df, OverlapThresholds(part_bytes=4000)
    )
    expected, actual = (
        sorted(map(str, df[baseline_df.columns].collect()))
        for df in (baseline_df, partitioned_df)
    )
    assert expected == actual


def test_removes_spans_meeting_item_coverage_threshold(frame):
    benchmark_df = frame("benchmark", [(1, "what is the boiling point")])
    docs_df = frame(
        "documents",
        [(1, "Café: IS the\nboiling point high?"), (2, "the boiling point")],
    )
    overlap_df = find_overlap(docs_df, benchmark_df, OverlapThresholds(item_share=0.8))
    assert_rows(
        overlap_df.select("overlap.clean_text"),
        [("Café:  high?",), ("the boiling point",)],
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_suffix_automaton_matches_brute_force_ngram_search(items, text):
    text = [
        word if any(word in item for item in items) else UNKNOWN for word in text
    ] * 8
    ngram_sizes = [min(4, len(item)) for item in items]
    expected = [
        (start, start + ngram_size, item_idx)
        for item_idx, (item, ngram_size) in enumerate(zip(items, ngram_sizes))
        for start, ngram in enumerate(brute_force.build_ngrams(text, ngram_size))
        if item and ngram in brute_force.build_ngrams(item, ngram_size)
    ]
    matches = SuffixAutomaton.of(items, ngram_sizes).matches(np.array(text, int))
    assert sorted(matches) == sorted(expected)
