import weakref
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import bm25, chains, packing, postings, queries, tokens
from earshot.llm.bm25 import Bm25Index
from earshot.llm.shards import Shards
from earshot.llm.words import sizes_to_bounds, concat_ranges
from earshot.session import configured
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)

FRAGMENTS = [*"ab sS't.,1\n\t\ré\u00a0\u3000\x85😀", "  ", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokens.load_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.load_tokenizer())


def assert_packed(spark, data_dir, tokenizer):
    """Assert that every token is in exactly one chunk and that sequences have no gaps.

    Return the sequence lengths.
    """
    chunks = queries.packed_sequences(spark, data_dir).collect()
    unmatched = defaultdict(Counter)
    for chunk in chunks:
        unmatched[chunk.doc_id, chunk.doc_tokens, chunk.start][
            chunk.length, chunk.ids_crc32
        ] += 1
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        while start < len(token_ids):
            candidates = unmatched[doc_id, len(token_ids), start]
            matched_key = next(
                k
                for k in +candidates
                if zlib.crc32(token_ids[start : start + k[0]]) == k[1]
            )
            candidates[matched_key] -= 1
            start += matched_key[0]
    assert not any(+remaining for remaining in unmatched.values())

    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= 1024
    return list(sequence_lengths.values())


def test_packs_sample_with_little_padding(spark, sample, tokenizer):
    assert np.mean(assert_packed(spark, sample, tokenizer)) > 0.995 * 1024


@pytest.mark.parametrize("docs", [[], make_edge_case_documents()], ids=["none", "odd"])
def test_handles_edge_cases_and_empty_input(
    spark, tmp_path, tokenizer, many_shards, docs
):
    assert_packed(spark, write_tables(tmp_path, documents=docs), tokenizer)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), max_size=4)
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "MAX_KNOWN_WORDS", 100)
        assert [
            ids.tolist() for ids in encoder.encode([t.encode() for t in texts])
        ] == expected


def test_packs_documents_by_topic_regardless_of_partitioning(frame):
    topic_alphabets = ["abcde", "fghij", "klmno", "pqrst", "uvwxy"] * 40
    texts = [
        f"{generate_text('topic', 15, alphabet)} {generate_text(n, 15, alphabet)}"
        for n, alphabet in enumerate(topic_alphabets)
    ]
    docs_df = frame("documents", enumerate(texts))
    chunks = packing.pack_sequences(docs_df).orderBy("sequence_id", "offset").collect()
    assert (
        sum(prev.doc_id % 5 != curr.doc_id % 5 for prev, curr in pairwise(chunks)) == 4
    )
    assert (
        chunks
        == packing.pack_sequences(docs_df.repartition(7))
        .orderBy("sequence_id", "offset")
        .collect()
    )


def test_neighbours_are_unused_documents_ranked_by_bm25(frame):
    texts = [generate_text(n, 5 + n, "ab").split() for n in range(30)]
    avg_length = np.mean(list(map(len, texts)))

    def compute_score(text):
        total = 0.0
        for term in sorted(set(texts[9])):
            doc_freq = sum(term in doc for doc in texts)
            term_freq = text.count(term)
            idf = np.log(1 + (30 - doc_freq + 0.5) / (doc_freq + 0.5))
            total += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / avg_length))
            )
        return total

    shards = Shards.of_documents(frame("documents", enumerate(map(" ".join, texts))))
    index = Bm25Index.of(shards, [np.arange(30)], np.array(list(map(len, texts))))
    candidates = [n for n in range(0, 30, 2) if compute_score(texts[n])]
    expected = sorted(candidates, key=lambda n: -compute_score(texts[n]))
    assert (
        index.neighbours(np.array([9]), np.arange(30) % 2 == 0, 30)[9].tolist()
        == expected
    )


def compute_bm25_scores(texts):
    """Return the pairwise BM25 score matrix, indexed by [query, document]."""
    bags = [Counter(text.split()) for text in texts]
    doc_freq = Counter(term for bag in bags for term in bag)
    avg_length = np.mean([bag.total() for bag in bags])

    def compute_weight(term, bag):
        idf = np.log(1 + (len(bags) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / avg_length))
        )

    weights = [{term: compute_weight(term, bag) for term in bag} for bag in bags]
    return np.array(
        [
            [sum(doc_weights.get(term, 0) for term in bag) for doc_weights in weights]
            for bag in bags
        ]
    )


def test_seeds_get_top_neighbours_across_shards(frame, many_shards):
    texts = [f"all {generate_text(n, 20 + n % 90, 'abc')}" for n in range(300)]
    docs_df = frame("documents", enumerate(texts))
    assert Shards.of_documents(docs_df).count > 5
    scores = compute_bm25_scores(texts)
    unused = list(range(1, 300))
    seed = 0
    for chunk in (
        packing.pack_sequences(docs_df).orderBy("sequence_id", "offset").collect()[1:]
    ):
        if chunk.start == 0:
            assert chunk.doc_id == unused.pop(scores[seed, unused].argmax())
        if chunk.offset == 0:
            seed = chunk.doc_id
    assert not unused


def test_parallel_chains_requery_when_neighbour_lists_are_exhausted(monkeypatch):
    monkeypatch.setattr(chains, "LISTED_NEIGHBOURS", 20)
    scores = compute_bm25_scores(
        [f"all {generate_text(min(n, 300), 20, 'abc')}" for n in range(400)]
    )
    sizes = np.random.default_rng(0).integers(1, 80, 400)
    seeds = {}

    def rank_neighbours(seed, is_unused):
        order = np.argsort(-scores[seed], kind="stable")
        return order[is_unused[order]]

    class ValidatingChains(chains.DocumentChains):
        def _take(self, doc_idx, chain):
            assert (
                chain not in seeds
                or doc_idx == rank_neighbours(seeds[chain], self.is_unused)[0]
            )
            if not 0 < self.lengths[chain] % 100 <= 100 - sizes[doc_idx]:
                seeds[chain] = doc_idx
            super()._take(doc_idx, chain)

    doc_chains = ValidatingChains(sizes, 100)
    doc_chains.grow(
        lambda seed_batch, is_unused, top_k: {
            s: rank_neighbours(s, is_unused)[:top_k] for s in seed_batch
        }
    )
    doc_indices, starts, lengths, positions = doc_chains.stretches()
    assert len(seeds) > 5
    for offsets in (positions, sizes_to_bounds(sizes)[doc_indices] + starts):
        assert sorted(concat_ranges(offsets, lengths)) == list(range(sizes.sum()))


@pytest.mark.parametrize("text", [None, "word{}", "same"])
def test_packs_null_unrelated_and_identical_texts(spark, tmp_path, tokenizer, text):
    docs = [(n, text and text.format(n)) for n in range(20)]
    assert (
        len(assert_packed(spark, write_tables(tmp_path, documents=docs), tokenizer))
        == 1
    )


def test_low_weight_seed_terms_retrieve_neighbours(frame):
    high_weight_terms = generate_text("heavy", 40)
    texts = [
        f"{high_weight_terms} {high_weight_terms} light",
        "unrelated",
        high_weight_terms,
        "light",
    ]
    chunks = (
        packing.pack_sequences(frame("documents", enumerate(texts)))
        .orderBy("offset")
        .collect()
    )
    assert [chunk.doc_id for chunk in chunks] == [0, 2, 3, 1]


def test_queries_are_inverted_on_executors_and_results_omit_scores(frame, monkeypatch):
    texts = ["a b", "a b c", "a", "z", "c d e f"]
    shards = Shards.of_documents(frame("documents", enumerate(texts)))
    index = Bm25Index.of(shards, [np.arange(5)], np.array([2, 3, 1, 1, 4]))
    monkeypatch.setattr(bm25, "QUERIES_PER_BLOCK", 2)
    driver_calls = []
    original_invert = bm25.Postings.of

    def spy_invert(*args):
        driver_calls.append(args)
        return original_invert(*args)

    monkeypatch.setattr(bm25.Postings, "of", spy_invert)
    neighbours = index.neighbours(np.array([4, 0, 3]), np.isin(np.arange(5), [1, 2]), 5)
    assert {seed: hits.tolist() for seed, hits in neighbours.items()} == {
        0: [1, 2],
        3: [],
        4: [1],
    }
    assert neighbours[0].itemsize == 4 and not driver_calls


def test_search_has_no_empty_partitions(spark, frame, many_shards):
    shards = Shards.of_documents(
        frame("documents", [(n, generate_text(n, 50)) for n in range(300)])
    )
    shard_sizes = [
        size for _, size in sorted(shards.rows.groupBy("shard").count().collect())
    ]
    index = Bm25Index.of(
        shards, np.split(np.arange(300), np.cumsum(shard_sizes)), np.full(300, 50)
    )
    small_splits = configured(spark, {"spark.sql.files.maxPartitionBytes": "2k"})
    with small_splits, configured(spark, bm25._SEARCH_SETTINGS):
        partition_sizes = (
            index.stored.selectExpr("length(numbers)").rdd.glom().map(len).collect()
        )
    assert sum(partition_sizes) == shards.count and min(partition_sizes) > 0


def build_index(frame, texts):
    """Return a BM25 index keyed by position in `texts`, and the document indices in each shard."""
    shards = Shards.of_documents(frame("documents", enumerate(texts)))
    shard_ids = np.array([row.shard for row in shards.rows.orderBy("doc_id").collect()])
    indices_by_shard = [
        np.flatnonzero(shard_ids == shard_id) for shard_id in range(shards.count)
    ]
    return (
        Bm25Index.of(
            shards, indices_by_shard, np.array([len(text.split()) for text in texts])
        ),
        indices_by_shard,
    )


def rank_unused_texts(scores, is_unused, top_k):
    order = np.argsort(-scores.astype(np.float32), kind="stable")
    return order[is_unused[order] & (scores[order] > 0)][:top_k].tolist()


def assert_neighbours(index, scores, seeds, is_unused, top_k):
    neighbours = index.neighbours(np.array(seeds), is_unused, top_k)
    expected = {
        seed: rank_unused_texts(scores[seed], is_unused, top_k) for seed in seeds
    }
    assert {seed: hits.tolist() for seed, hits in neighbours.items()} == expected


@pytest.mark.parametrize("depth", [1, 7, 2000])
def test_top_k_is_exact_within_and_across_vocabularies(monkeypatch, depth):
    monkeypatch.setattr(postings, "TEXTS_PER_PRODUCT", 16)
    monkeypatch.setattr(postings, "PAIRS_PER_STEP", 50)
    rng = np.random.default_rng(0)
    in_vocabulary = rng.integers(3, size=(500, 1)) == np.arange(900) % 3
    has_term = rng.random(in_vocabulary.shape) < np.where(
        in_vocabulary, 20 / np.arange(1, 901), 0.004
    )
    has_term[-5:] = False
    # Duplicate every document to force tie-breaking by document index.
    weights = np.tile(
        has_term * rng.uniform(0.1, 9, has_term.shape).astype(np.float32), (2, 1)
    )
    shards = []
    for doc_indices in np.split(rng.permutation(1000), [1, 300, 700]):
        rows, term_ids = np.nonzero(shard_weights := weights[doc_indices])
        lengths = np.count_nonzero(shard_weights, axis=1)
        shards.append(
            postings.TermVectors(
                np.arange(900),
                lengths,
                term_ids,
                shard_weights[rows, term_ids],
                doc_indices,
            )
        )
    query_postings = postings.Postings.of(*np.nonzero(has_term[:200].T))

    assert len(set(postings._cluster_vocabularies(query_postings, 200)[1])) == 3
    results = postings.decode_doc_numbers(
        postings.search_top_k(query_postings, 200, shards, depth)
    )
    for hits, scores in zip(
        results, has_term[:200] @ weights.T.astype(float), strict=True
    ):
        expected = rank_unused_texts(scores, np.ones(1000, bool), depth)
        assert hits[hits != postings.NO_DOCUMENT].tolist() == expected


def matrix_to_bags_of_words(weights):
    """Convert a dense document-term matrix to sparse term vectors."""
    (rows, term_ids), (n_docs, n_terms) = np.nonzero(weights), weights.shape
    lengths = np.count_nonzero(weights, axis=1)
    return postings.TermVectors(
        np.arange(n_terms),
        lengths,
        term_ids,
        weights[rows, term_ids],
        np.arange(n_docs),
    )


def test_scores_each_document_once_across_query_vocabularies(monkeypatch):
    has_term = np.arange(100)[:, None] % 3 == np.arange(60) % 3
    query_postings = postings.Postings.of(*np.nonzero(has_term.T))
    scored_docs = []
    original_scores = postings.Scorer.scores

    def spy_scores(scorer, doc_vectors, buffer):
        scored_docs.extend(doc_vectors.numbers.tolist())
        return original_scores(scorer, doc_vectors, buffer)

    monkeypatch.setattr(postings.Scorer, "scores", spy_scores)
    hits = postings.search_top_k(
        query_postings, 100, [matrix_to_bags_of_words(has_term.astype(np.float32))], 2
    )
    assert len(set(postings._cluster_vocabularies(query_postings, 100)[1])) == 3
    assert postings.decode_doc_numbers(hits).tolist() == [
        [n % 3, n % 3 + 3] for n in range(100)
    ]
    assert sorted(scored_docs) == list(range(100))


@pytest.mark.parametrize("own_share", [0, 0.5, 1])
@pytest.mark.parametrize("max_dense", [0, 24, 2000])
def test_dense_and_sparse_scoring_count_each_shared_term_once(
    monkeypatch, own_share, max_dense
):
    monkeypatch.setattr(postings, "MAX_DENSE_TERMS", max_dense)
    monkeypatch.setattr(postings, "PAIRS_PER_STEP", 70)
    rng = np.random.default_rng(0)
    query_has_term = rng.random((40, 80)) < 0.3
    doc_has_term = rng.random((30, 80)) < rng.choice([0, 0.02, 0.6], (30, 1))
    weights = doc_has_term * rng.uniform(0.1, 9, doc_has_term.shape).astype(np.float32)
    query_postings = postings.Postings.of(*np.nonzero(query_has_term.T))
    doc_vectors = matrix_to_bags_of_words(weights)
    scorer = postings.Scorer(query_postings, rng.random(40) < own_share, doc_vectors)
    expected = weights.astype(float) @ query_has_term[scorer.columns].T
    assert np.array_equal(
        scorer.scores(doc_vectors, np.full(expected.size, np.nan)), expected
    )


@pytest.mark.parametrize(
    "places, expected", [([], []), ([1], []), ([2, 1, 0, 2], [9, 7, 8, 9])]
)
def test_concatenates_packed_lists_in_requested_order(places, expected):
    lists = postings.PackedLists(np.uint16([7, 8, 9]), np.array([2, 0, 1]))
    assert lists.joined(np.array(places, int)).tolist() == expected


def test_search_prunes_used_documents_and_can_restore_them(
    frame, many_shards, monkeypatch
):
    monkeypatch.setattr(bm25, "MIN_REWRITTEN_WORDS", 0)
    texts = [generate_text(n, 20 + n % 90, "abc") for n in range(300)]
    (index, _), scores, is_unused = (
        build_index(frame, texts),
        compute_bm25_scores(texts),
        np.arange(300) % 5 == 0,
    )
    assert_neighbours(index, scores, [1, 2], is_unused, 10)
    stored_bytes = (
        index._holding(is_unused).selectExpr("sum(length(numbers))").first()[0]
    )
    assert stored_bytes == 8 * (60 + 2)
    assert_neighbours(index, scores, [3], is_unused, 10)
    assert_neighbours(index, scores, [5], ~is_unused, 10)


def test_search_limits_hits_per_task_and_retries_on_skew(
    frame, many_shards, monkeypatch
):
    texts = [f"all {generate_text(n, 20 + n % 90, 'abc')}" for n in range(300)]
    monkeypatch.setattr(bm25, "parallelism", lambda spark: 6)
    monkeypatch.setattr(bm25, "SPARE_HITS", 6)
    (index, indices_by_shard), scores = build_index(frame, texts), compute_bm25_scores(
        texts
    )
    hit_limits, original_search = [], index._search
    monkeypatch.setattr(
        index,
        "_search",
        lambda *args: hit_limits.append(args[-1]) or original_search(*args),
    )
    assert_neighbours(index, scores, [0], np.arange(300) > 0, 30)
    assert hit_limits == [16]
    assert_neighbours(
        index, scores, [0], np.isin(np.arange(300), indices_by_shard[1]), 30
    )
    assert hit_limits == [16, 16, 30]


def test_previous_search_results_are_garbage_collected(monkeypatch):
    monkeypatch.setattr(chains, "LISTED_NEIGHBOURS", 20)
    result_refs = []

    def search(seeds, is_unused, top_k):
        assert all(ref() is None for ref in result_refs)
        neighbours = np.tile(np.flatnonzero(is_unused)[:top_k], (len(seeds), 1)).copy()
        result_refs.append(weakref.ref(neighbours))
        return dict(zip(seeds.tolist(), neighbours))

    doc_chains = chains.DocumentChains(np.full(400, 40), 100)
    doc_chains.grow(search)
    assert len(result_refs) > 1 and all(ref() is None for ref in result_refs)


def test_driver_collects_sizes_without_keys_and_emits_one_row_per_shard(
    spark, frame, many_shards, monkeypatch
):
    docs_df = frame("documents", [(n, generate_text(n, 50)) for n in range(300)])
    n_shards = Shards.of_documents(docs_df).count
    collected_tables = []
    created_tables = []
    df_class = type(docs_df)
    to_arrow = type(docs_df).toArrow
    create_df = spark.createDataFrame
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
    )
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda rows: created_tables.append(rows) or create_df(rows),
    )
    assert packing.pack_sequences(docs_df).filter("start = 0").count() == 300
    assert sum(field.type.byte_width for field in collected_tables[0].schema) == 12
    assert list(map(len, created_tables)) == [n_shards]
