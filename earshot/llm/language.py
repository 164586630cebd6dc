"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample and serialized with the tasks. Each full text is split
into consecutive windows that are processed in batches, and every byte is classified. A document's
probabilities are the mean over its bytes, so mixed-language text gets a low score. Inference
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, length, lit, pmod, substr

from earshot.functions.draws import fast_uniform
from earshot.llm import gru
from earshot.llm.storage import store
from earshot.llm.words import sizes_to_bounds, encode_utf8, iter_slices
from earshot.operators.skew import join_lookup

UNDETERMINED = "und"

# Bytes per window and windows per batch for inference; a batch's state fits in the CPU cache.
INFERENCE_WINDOW = 128
INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    About ``rows_per_language`` excerpts are sampled per language, up to ``max_rows`` in total.
    """

    max_rows: int = 20_000
    rows_per_language: int = 1000
    excerpt_chars: int = 512
    units: int = 16
    steps: int = 200
    batch: int = 64
    window: int = 48
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    network: gru.BidirectionalGru

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and its probability, ``score``.

        Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts
        if the model has no languages. Ties are broken alphabetically. Only the text is read, so
        other columns and duplicate rows do not affect the result.
        """

        @arrow_udf("lang_pred string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(chunk) for chunk in iter_slices(texts)]
            )

        return identify_language(text)

    def pooled(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over its bytes."""
        sizes = np.array([len(text) for text in texts], np.int64)
        n_windows = -(-sizes // INFERENCE_WINDOW)
        padded = np.full(n_windows.sum() * INFERENCE_WINDOW, gru.PAD, np.int16)
        for text, start in zip(texts, sizes_to_bounds(n_windows) * INFERENCE_WINDOW):
            padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
        symbols = padded.reshape(-1, INFERENCE_WINDOW)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(symbols), INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            byte_probs = self.network.probabilities(
                symbols[batch].T.astype(np.intp, order="C")
            )
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=0).T)
        return totals / np.maximum(sizes, 1)[:, None]

    def _predict(self, texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            valid_mask = has_letter.to_numpy(zero_copy_only=False)
            scores[valid_mask, 1:] = self.pooled(encode_utf8(texts.filter(has_letter)))
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        top_scores = scores.max(axis=1).round(5).clip(0, 1)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(top_scores)], ["lang_pred", "score"]
        )


def fit(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no letters or a null language.

    The sample is stratified by language and drawn by hashing the texts, so the model does not
    depend on how the input is partitioned. Empty input yields a model with no languages.
    """
    sample = _stratified_sample(labelled, config)
    languages = sorted({language for language, _ in sample})
    rng = np.random.default_rng(config.seed)
    network = gru.BidirectionalGru.random(config.units, len(languages), rng)
    if len(languages) > 1:
        excerpts = [
            [text for label, text in sample if label == language]
            for language in languages
        ]
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        ).tolist()
        gru.train(network, _generate_batches(excerpts, config, rng), learning_rates)
    return LanguageModel(languages, network)


def _stratified_sample(
    labelled: DataFrame, config: TrainingConfig
) -> list[tuple[str, bytes]]:
    """Collect a sample of (language, excerpt) pairs, stratified by language.

    A row's uniform draw times its language's row count approximates its rank in a random
    permutation of that language's rows.
    """
    valid = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = store(valid.groupBy("lang").count())
    approx_rank = fast_uniform(config.seed, "text") * col("count")
    n_offsets = greatest(length("text") - config.excerpt_chars + 1, lit(1))
    excerpt = substr(
        "text", pmod(F.hash("text"), n_offsets) + 1, lit(config.excerpt_chars)
    )
    with_counts = join_lookup(valid.select("lang", "text"), lang_counts, "lang")
    sampled = with_counts.filter(approx_rank < config.rows_per_language).select(
        approx_rank, "lang", excerpt
    )
    distinct = sampled.toDF("place", "lang", "excerpt").distinct()
    rows = distinct.orderBy("place", "lang").limit(config.max_rows).collect()
    return [(row["lang"], row["excerpt"].encode()) for row in rows]


def _generate_batches(
    excerpts: Sequence[Sequence[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling languages uniformly."""
    while True:
        labels = rng.integers(len(excerpts), size=config.batch)
        symbols = np.full((config.window, config.batch), gru.PAD, np.intp)
        for column, (label, (excerpt_draw, offset_draw)) in enumerate(
            zip(labels, rng.random((len(labels), 2)))
        ):
            text = excerpts[label][int(excerpt_draw * len(excerpts[label]))]
            start = int(offset_draw * max(1, len(text) - config.window + 1))
            window = np.frombuffer(text[start : start + config.window], np.uint8)
            symbols[: len(window), column] = window
        yield symbols, labels
