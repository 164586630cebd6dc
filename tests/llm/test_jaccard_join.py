import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise, permutations

import numpy as np
import pytest

from earshot.llm import jaccard_join, queries, set_verification
from earshot.llm.components import connected_components
from earshot.llm.pigeonhole import LIST_LENGTH_AGGREGATOR, SegmentedSets, TokenSets
from earshot.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_rows,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)


def assert_near_duplicate_groups(spark, data_dir):
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    expected = brute_force.near_duplicate_groups(docs)
    assert_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def make_overlapping_sets(seed, n_sets):
    """Generate word sets from a small vocabulary so many pairs fall at or near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(rng.choice([6, 12, 24, 70]))]
    prefixes = (vocabulary[: rng.randint(1, len(vocabulary))] for _ in range(n_sets))
    return [
        " ".join(word for word in prefix if rng.random() < 0.85) for prefix in prefixes
    ]


def test_sample_groups_match_brute_force(spark, sample):
    assert_near_duplicate_groups(spark, sample)


def test_groups_edge_cases_transitive_matches_and_borderline_pairs(
    spark, tmp_path, many_shards
):
    variants = [
        apply_random_edits(generate_text("crowd", 90), n, 1 + n % 4) for n in range(150)
    ]
    chain = [
        " ".join(generate_text("chain", 900).split()[10 * n : 10 * n + 100])
        for n in range(60)
    ]
    at_threshold = [
        " ".join(generate_text("limit", 30).split()[:size]) for size in (16, 20, 26)
    ]
    texts = variants + chain + at_threshold + [generate_text("copy", 50)] * 100
    random.Random(0).shuffle(texts)
    assert_near_duplicate_groups(
        spark,
        write_tables(
            tmp_path, documents=[*enumerate(texts), *make_edge_case_documents()]
        ),
    )


def test_handles_empty_input(spark, tmp_path):
    assert_near_duplicate_groups(spark, write_tables(tmp_path, documents=[]))


def test_counts_all_near_duplicates_per_document(frame, many_shards):
    docs = list(enumerate([*make_overlapping_sets(0, 200), None, "", "copy", "copy"]))
    sets = [brute_force.build_shingles(text, 1) for _, text in docs]
    expected_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) > 0 for b in sets) - bool(a) for a in sets
    ]
    counts_df = jaccard_join.count_near_duplicates(
        frame("documents", docs), shingle_words=1
    )
    assert_rows(counts_df, enumerate(expected_counts))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(9, 10)])
def test_candidate_generation_has_no_false_negatives(threshold):
    for seed in range(40):
        texts = make_overlapping_sets(seed, 40)
        sets = TokenSets.of_shingles(
            TokenizedTexts.of([text.encode() for text in texts]), 1
        )
        segments = SegmentedSets.of(sets, threshold)
        keys, values = (column.tolist() for column in segments.entries())
        totals_by_key = Counter()
        for key, value in zip(keys, values):
            totals_by_key[key] += value
        totals = np.array([totals_by_key[key] for key in keys], np.uint64)
        probes, postings, tokens = (
            [
                set(token_sets.tokens[start:end].tolist())
                for start, end in pairwise(token_sets.bounds)
            ]
            for token_sets in (
                *segments.allot(totals * LIST_LENGTH_AGGREGATOR.is_notable(totals), 40),
                sets,
            )
        )
        for left, right in permutations(range(40), 2):
            if (
                len(tokens[left] & tokens[right])
                >= threshold * len(tokens[left] | tokens[right])
                > 0
            ):
                assert probes[left] & postings[right]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((999, n) for n in range(300, 400)),
        (7, 7),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    roots = list(range(1000))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(
        components_df, [(node, root) for node, root in enumerate(roots) if root != node]
    )


def test_sets_resolved_by_anchors_skip_tiled_verification(frame, monkeypatch):
    row_counts = []
    original_tiles = set_verification._tiles

    def spy_tiles(members_df, *args):
        row_counts.append(members_df.count())
        return original_tiles(members_df, *args)

    monkeypatch.setattr(set_verification, "_tiles", spy_tiles)
    docs_df = frame(
        "documents", [(n, f"{generate_text(n // 2, 60)} end{n}") for n in range(10)]
    )
    groups_df = jaccard_join.group_near_duplicates(docs_df).select(
        "doc_id", "component_id"
    )
    assert_rows(groups_df, [(n, n - n % 2) for n in range(10)])
    assert row_counts == [0]
