"""URL filtering with a site allowlist and blocklist, falling back to mined association rules.

FP-growth finds the token itemsets that are frequent among blocked URLs; long URLs are mined with
Apriori instead. Itemsets are counted over all labelled URLs, pruned by support and confidence,
and matched through an inverted index. Only built-in Spark functions and Spark ML are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    isnull,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from earshot.llm.expressions import ascii_lower, or_empty, split_words
from earshot.llm.storage import store, materialize_with_metric
from earshot.operators.skew import join_lookup
from earshot.session import create_local_table

ALLOW, BLOCK = "allow", "block"
MINED_RULES_SCHEMA = (
    "token string, combination array<string>, support long, confidence double"
)

# Captures the host, path and remainder of a URL.
URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"

# FP-growth enumerates every subset of a frequent basket, so longer baskets are mined with Apriori.
BASKET_TOKENS = 10


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    return ascii_lower(regexp_extract(or_empty(url), URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    return regexp_extract(or_empty(url), URL_PARTS_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct lowercase words, prefixed by URL part, as in ``host:casino``."""

    def tokenize(group: int, part: str) -> Column:
        words = split_words(
            lower(regexp_extract(url, URL_PARTS_PATTERN, group)), r"\P{L}+"
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


def match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching site rule, or null if none match.

    Ties go to the rule listed first.
    """
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 10,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine association rules that predict ``blocked`` from the tokens of ``url``, using all rows.

    A rule has up to ``max_tokens`` tokens. It must match at least ``min_urls`` blocked rows and a
    ``min_support`` fraction of all blocked rows, and at least ``min_confidence`` of the rows it
    matches must be blocked. Supersets of another rule are dropped. ``token`` is a rule's rarest
    token and its key in the inverted index.

    Rows with a null label are ignored and duplicate rows are each counted. The result is empty if
    there are too few blocked rows.
    """
    valid_urls = labelled_urls.filter(col("blocked").isNotNull())
    url_counts = valid_urls.groupBy(url_tokens("url").alias("tokens")).agg(
        count_if("blocked").alias("n_blocked"), count("*").alias("n_urls")
    )
    with_ids = url_counts.filter("size(tokens) > 0").withColumn(
        "id", monotonically_increasing_id()
    )
    examples, n_blocked = materialize_with_metric(with_ids, F.sum("n_blocked"))
    min_count = max(1, min_urls, math.ceil(min_support * n_blocked))
    if n_blocked < min_count:
        return create_local_table(labelled_urls.sparkSession, [], MINED_RULES_SCHEMA)

    token_counts = store(
        _sum_url_counts(examples.withColumn("token", explode("tokens")), "token")
    )
    candidates = _find_candidate_itemsets(
        examples, token_counts, min_count, min_confidence, max_tokens
    )
    matches = _match_itemsets(
        examples, _index_by_rarest_token(store(candidates), token_counts)
    )
    rule_stats = matches.groupBy("token", "combination").agg(
        F.sum("n_blocked").alias("support"),
        (F.sum("n_blocked") / F.sum("n_urls")).alias("confidence"),
    )
    rules = store(rule_stats.filter(col("confidence") >= min_confidence))
    subsets = _match_itemsets(rules.select(col("combination").alias("tokens")), rules)
    redundant = subsets.filter("tokens != combination").select(
        col("tokens").alias("combination")
    )
    return store(
        rules.join(redundant, "combination", "left_anti").select(*rules.columns)
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A matching site rule takes precedence. Otherwise a URL is blocked if it contains all tokens of a
    mined rule. ``mined_rule`` and ``confidence`` report the highest-confidence match, with ties
    broken by higher support and then alphabetically. A null or empty URL, or one without ``://``,
    gets an empty host and path and is allowed. Long URLs are not truncated. Duplicate rows and null
    ids are preserved, empty input gives empty output, and other columns are ignored.
    """
    urls = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        concat_ws(" ", url_tokens("url")).alias("wording"),
    )
    token_sets = (
        urls.select("wording").distinct().withColumn("tokens", split("wording", " "))
    )
    best = min_by(
        struct(concat_ws(" ", "combination").alias("mined_rule"), "confidence"),
        struct(-col("confidence"), -col("support"), "combination"),
    )
    matches = store(
        _match_itemsets(token_sets, mined_rules)
        .groupBy("wording")
        .agg(best.alias("best"))
    )
    site_match = match_site_rule(col("host"), col("path"), site_rules)
    mined_verdict = when(isnull("best"), ALLOW).otherwise(BLOCK)
    return join_lookup(urls, matches, "wording", "left").select(
        "page_id",
        "host",
        "path",
        site_match["rule"].alias("rule"),
        coalesce(site_match["verdict"], mined_verdict).alias("verdict"),
        "best.*",
    )


def _sum_url_counts(df: DataFrame, key: Column | str, *extra_aggs: Column) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.sum(c).alias(c) for c in ("n_blocked", "n_urls")), *extra_aggs
    )


def _find_candidate_itemsets(
    examples: DataFrame,
    token_counts: DataFrame,
    min_count: int,
    min_confidence: float,
    max_tokens: int,
) -> DataFrame:
    """Return candidate itemsets that occur in at least ``min_count`` blocked URLs.

    The result includes every such itemset with no proper subset that meets ``min_confidence``.
    A URL's basket holds its tokens that are frequent but not rules on their own. A frequent itemset
    either occurs in some long basket, or is frequent among the short baskets alone.
    """
    is_low_confidence = col("n_blocked") / col("n_urls") < min_confidence
    frequent = token_counts.filter(col("n_blocked") >= min_count)
    exploded = examples.withColumn("token", explode("tokens")).drop("tokens")
    items = join_lookup(
        exploded, store(frequent.filter(is_low_confidence).select("token")), "token"
    )
    basket = sort_array(collect_list("token")).alias("tokens")
    urls = (
        items.groupBy("id", "n_blocked", "n_urls")
        .agg(basket)
        .filter("size(tokens) > 1")
    )
    is_long = (size("tokens") > BASKET_TOKENS) & (col("n_blocked") > 0)
    flagged = _sum_url_counts(urls, "tokens").withColumn("is_long", is_long)
    baskets, n_long = materialize_with_metric(flagged, count_if("is_long"))

    itemset_dfs = [frequent.select(array("token").alias("combination"))]
    itemset_dfs.append(_fp_growth(baskets.filter("NOT is_long"), min_count))
    if n_long:
        itemset_dfs += _apriori_levels(
            baskets, token_counts, min_count, is_low_confidence, max_tokens
        )
    candidates = reduce(lambda acc, df: acc.union(df), itemset_dfs)
    return candidates.filter(size("combination") <= max_tokens).distinct()


def _fp_growth(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets that occur in the baskets of at least ``min_count`` blocked URLs."""
    # FP-growth does not support weights, so replicate each basket. Capping at ``min_count`` copies
    # does not change which itemsets are frequent.
    copies = array_repeat("tokens", least("n_blocked", lit(min_count)).cast("int"))
    urls, n_urls = materialize_with_metric(
        baskets.select(explode(copies).alias("items")), count("*")
    )
    if n_urls < min_count:
        return create_local_table(baskets.sparkSession, [], "combination array<string>")
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_urls).fit(urls)
    return model.freqItemsets.select(sort_array("items").alias("combination"))


def _apriori_levels(
    baskets: DataFrame,
    token_counts: DataFrame,
    min_count: int,
    is_low_confidence: Column,
    max_tokens: int,
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size 2, 3 and so on that occur in a long basket.

    Support is counted over all baskets. Only itemsets below the confidence threshold are extended.
    """
    tokens = (
        baskets.filter("is_long").select(explode("tokens").alias("token")).distinct()
    )
    prefixes = tokens.select(array("token").alias("combination"))
    for _ in range(1, max_tokens):
        next_tokens = F.filter(
            "tokens", lambda token: token > element_at("combination", -1)
        )
        extensions = _match_itemsets(
            baskets, _index_by_rarest_token(prefixes, token_counts)
        ).withColumn("next", explode(next_tokens))
        itemset = array_append("combination", col("next")).alias("combination")
        itemset_counts = _sum_url_counts(
            extensions, itemset, bool_or("is_long").alias("is_long")
        )
        frequent = store(
            itemset_counts.filter(col("is_long") & (col("n_blocked") >= min_count))
        )
        yield frequent.select("combination")
        prefixes = frequent.filter(is_low_confidence).select("combination")


def _index_by_rarest_token(itemsets: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each itemset by its rarest token to limit join fan-out on common tokens."""
    exploded = itemsets.withColumn("token", explode("combination"))
    rarest = F.min(struct("n_urls", "token"))["token"].alias("token")
    return store(
        join_lookup(exploded, token_counts, "token").groupBy("combination").agg(rarest)
    )


def _match_itemsets(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to the indexed itemsets that are subsets of its ``tokens``."""
    candidates = join_lookup(df.withColumn("token", explode("tokens")), index, "token")
    return candidates.filter(size(array_except("combination", "tokens")) == 0)
