"""Document quality filtering with a cost-ordered, short-circuiting rule cascade.

Each rule's runtime and rejection count are measured on a sample. The cascade evaluates the rule
with the most rejections per second first and stops at a document's first rejection. Rule order
affects the cost and the reported reason, but never whether a document is kept. The cascade uses
only column expressions and requires no shuffle.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from earshot.llm.expressions import let, or_empty, split_words

logger = logging.getLogger(__name__)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Timings below this are measurement noise.
MIN_COST_SECONDS = 0.001


@dataclass(frozen=True)
class QualityRule:
    """A named quality filter. ``rejects`` is a SQL predicate over the columns of ``profile``."""

    name: str
    rejects: str

    def fires(self) -> Column:
        return coalesce(F.expr(self.rejects), lit(False))


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    QualityRule("duplicate_lines", "n_dup_lines > 2 AND n_dup_lines > 0.5 * n_lines"),
    QualityRule("shouting", r"regexp_count(text, r'\p{Lu}{2,}') > 0.4 * n_words"),
    QualityRule("punctuation_runs", "regexp_count(text, '[!?]{2,}') > 0.1 * n_words"),
    QualityRule(
        "letterless_words",
        r"regexp_count(text, r'\s[^\s\p{L}]++(?!\S)') > 0.3 * n_words",
    ),
    QualityRule(
        "bullet_lines", r"regexp_count(text, r'(?md)^ *+[-*•] ') > 0.9 * n_lines"
    ),
    QualityRule(
        "cut_off_lines", r"regexp_count(text, r'(?md)(\.\.\.|…)$') > 0.3 * n_lines"
    ),
    QualityRule("placeholder", "text RLIKE '(?i)lorem ipsum'"),
)


def profile(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the text metrics used by the quality rules.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line; ``n_repeat_words`` counts words covered by an n-gram that occurs
    more than once in the text.
    """
    text = or_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    tokenized_df = docs.select(
        "doc_id",
        text.alias("text"),
        split_words(text).alias("words"),
        lines.alias("lines"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
    }
    return tokenized_df.select(
        "doc_id",
        "text",
        *(expr.cast("long").alias(name) for name, expr in metrics.items()),
    )


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> list[QualityRule]:
    """Order the rules by rejections per second, measured on about ``sample_rows`` documents."""
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample_df = profile(docs.sample(fraction=fraction, seed=0)).persist()
    try:
        eligible_df = sample_df.filter(~_fails_base_filter())
        failed_rules = array_compact(
            array(*(when(rule.fires(), rule.name) for rule in rules))
        )
        rejection_counts = {
            frozenset(names): n
            for names, n in eligible_df.groupBy(failed_rules).count().collect()
        }
        overhead = _time_condition(eligible_df, octet_length("text") > 0)
        costs = {
            rule.name: _time_condition(eligible_df, rule.fires()) - overhead
            for rule in rules
        }
    finally:
        sample_df.unpersist()
    order = greedy_rule_order(costs, rejection_counts)
    logger.info("quality rules run as %s; seconds on the sample: %s", order, costs)
    return sorted(rules, key=lambda rule: order.index(rule.name))


def greedy_rule_order(
    costs: Mapping[str, float], rejection_counts: Mapping[frozenset[str], int]
) -> list[str]:
    """Order rules greedily by marginal rejections per unit cost.

    ``rejection_counts`` counts documents by the set of rules that reject them, so a rule gets no
    credit for documents already rejected by an earlier rule.
    """
    order: list[str] = []

    def score_rule(name: str) -> tuple[float, float]:
        gain = sum(
            n
            for failed, n in rejection_counts.items()
            if name in failed and failed.isdisjoint(order)
        )
        return gain / max(costs[name], MIN_COST_SECONDS), -costs[name]

    while len(order) < len(costs):
        order.append(max((name for name in costs if name not in order), key=score_rule))
    return order


def apply_cascade(docs: DataFrame, cascade: Sequence[QualityRule]) -> DataFrame:
    """Return the ``profile`` columns plus ``base_failed``, ``rejected_by`` and ``kept`` per row.

    Text that is too short or too repetitive fails the base filter and skips the rules, as does null
    or empty text, whose counts are 0. Text is never truncated. Rows are evaluated independently, so
    duplicate rows and null ids are preserved. Empty input produces empty output, and extra columns
    are ignored.
    """
    reason = when(col("base_failed"), "base")
    for rule in cascade:
        reason = reason.when(rule.fires(), rule.name)
    profiled_df = profile(docs).withColumn("base_failed", _fails_base_filter())
    return profiled_df.withColumn("rejected_by", reason).withColumn(
        "kept", isnull("rejected_by")
    )


def _fails_base_filter() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _time_condition(sample_df: DataFrame, condition: Column) -> float:
    """Return the faster of two timings in seconds, since the first run includes compilation."""

    def time_once() -> float:
        start_time = time.perf_counter()
        sample_df.select(condition).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    return min(time_once(), time_once())


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have all-distinct n-gram hashes, which rules out repeats. Only the remaining texts
    need their actual n-grams sorted and compared.
    """
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)

    def map_ngrams(func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), n_ngrams)
        return transform(
            starts, lambda start: func(F.slice(words, start, REPEAT_WINDOW), start)
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    hashes = map_ngrams(lambda ngram, _: xxhash64(ngram))
    ngrams = map_ngrams(
        lambda ngram, start: struct(
            concat_ws(" ", ngram).alias("words"), start.alias("start")
        )
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
