import zlib

import numpy as np
import pytest

from earshot.llm import gru, language, queries
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    write_tables,
)

ALPHABETS = {"aa": "abcde", "zz": "vwxyž"}
FAST_TRAINING_CONFIG = language.TrainingConfig(steps=40)


def make_bilingual_corpus():
    return [
        (2 * seed + lang_idx, generate_text(seed, 60, alphabet), lang)
        for seed in range(20)
        for lang_idx, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = gru.BidirectionalGru(
        *(weights.astype(float) for weights in gru.BidirectionalGru.random(3, 2, rng))
    )
    symbols = rng.integers(0, 3, (6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 0] = gru.PAD

    def compute_loss():
        true_class_probs = network.probabilities(symbols)[:, labels, np.arange(4)]
        return -np.log(true_class_probs[symbols != gru.PAD]).mean()

    for weights, gradients in zip(network, network.gradients(symbols, labels)):
        for idx in np.ndindex(*np.minimum(weights.shape, 4)):
            base_loss = compute_loss()
            weights[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[idx], abs=1e-6
            )
            weights[idx] -= 1e-7


def test_padding_does_not_affect_predictions():
    network = gru.BidirectionalGru.random(4, 3, np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[1], [2], [3]]))
    padded = network.probabilities(np.array([[1], [2], [3], [gru.PAD], [gru.PAD]]))
    assert np.allclose(padded[:3], unpadded) and not padded[3:].any()


def test_accuracy_on_held_out_documents(spark, sample):
    true_labels = dict(read_rows(sample, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_handles_edge_cases_without_leaking_held_out_labels(spark, tmp_path):
    held_out_id = next(
        n for n in range(1000, 2000) if zlib.crc32(str(n).encode()) % 5 == 0
    )
    docs = [
        *make_bilingual_corpus(),
        (held_out_id, "qqq qq", "qq"),
        (77, "12 + 3", "aa"),
        *make_edge_case_documents(),
    ]
    rows = queries.document_languages(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    assert len(rows) == len(docs)
    assert {row.lang_pred for row in rows} == {"aa", "zz", "und"}
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        -5,
        -4,
        -3,
        77,
        None,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in rows
    )


def test_model_scores_full_text_and_is_independent_of_partitioning(frame):
    docs_df = frame("documents", make_bilingual_corpus())
    model = language.fit(docs_df, FAST_TRAINING_CONFIG)
    assert all(
        map(
            np.array_equal,
            model.network,
            language.fit(docs_df.repartition(5), FAST_TRAINING_CONFIG).network,
        )
    )
    prefix = generate_text(0, 10_000, "abcde").encode()
    suffix = generate_text(1, 30_000, "vwxy").encode()
    assert model.pooled([prefix + suffix])[0] == pytest.approx([0.25, 0.75], abs=0.03)


@pytest.mark.parametrize("docs", [[], [(1, "no label here", None)]])
def test_predicts_undetermined_without_training_data(spark, tmp_path, docs):
    rows = queries.document_languages(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * len(docs)
