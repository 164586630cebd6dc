"""Full-table queries that run each operator with production settings on a Parquet directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    max_by,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from earshot.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language,
    license_scan,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    url_filter,
)
from earshot.llm.expressions import or_empty, split_words
from earshot.llm.license_templates import COPYLEFT, PERMISSIVE, RESTRICTED
from earshot.llm.storage import read_table, store
from earshot.llm.url_filter import ALLOW, BLOCK, SiteRule
from earshot.operators.skew import join_lookup

# Manually curated site allow/block rules.
SITES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def is_held_out() -> Column:
    """Flag documents excluded from training: a 20% holdout split, plus any with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page URL using the site rules, falling back to rules mined from labels.

    A page's training label comes from the site rules or, if none match, from the document whose id
    appears in its URL path. It is labelled as blocked if that document is toxic or low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    host = url_filter.extract_host("url")
    path = url_filter.extract_path("url")
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    labels = read_table(spark, folder, "labels").select(
        "doc_id", should_block.alias("is_bad")
    )
    keyed_pages = pages.withColumn(
        "doc_id", regexp_extract(path, r"/(\d+)", 1).try_cast("long")
    )
    is_blocked = coalesce(
        url_filter.match_site_rule(host, path, SITES)["verdict"] == BLOCK, "is_bad"
    )
    labelled_pages = join_lookup(keyed_pages, labels, "doc_id", "left").withColumn(
        "blocked", is_blocked
    )
    return url_filter.classify_urls(pages, SITES, url_filter.mine_rules(labelled_pages))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    prediction = language.fit(docs.filter(~is_held_out())).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    docs = read_table(spark, folder, "documents")
    evaluated_df = quality.apply_cascade(docs, quality.plan_cascade(docs))
    return evaluated_df.drop("text", "n_lines", "rejected_by")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning one row per piece with its checksum."""
    pieces = packing.pack_sequences(read_table(spark, folder, "documents"))
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash of base-rule findings.

    If a ``ledger`` path is given, texts scanned by a previous run are not rescanned.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return concat_ws(",", spans)

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return secret_scan.find_secrets(docs, ledger, secret_scan.REPORT_RULES).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's smallest id."""
    groups = jaccard_join.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark overlap and hash its list of matched benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    overlap_df = decontamination.find_overlap(
        docs, read_table(spark, folder, "benchmark")
    )
    return overlap_df.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document and hash the remaining words."""
    deduplicated_df = substring_dedup.deduplicate_substrings(
        read_table(spark, folder, "documents")
    )
    digest = sha2(concat_ws(" ", split_words("text")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article text using the wrapper inferred for its host."""
    pages = read_table(spark, folder, "pages")
    texts = html_extraction.extract_text(pages, html_extraction.infer_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses declared in each document and their most restrictive terms."""
    docs = read_table(spark, folder, "documents")
    strictness = array_position(lit([PERMISSIVE, COPYLEFT, RESTRICTED]), col("terms"))
    join_key = or_empty(col("doc_id").cast("string")).alias("key")
    licenses_by_doc = license_scan.find_licenses(docs).groupBy(join_key)
    summary_df = licenses_by_doc.agg(
        count("*").alias("n_licenses"),
        concat_ws(",", sort_array(collect_set("license"))).alias("licenses"),
        max_by("terms", strictness).alias("terms"),
        F.max("containment").alias("containment"),
    )
    joined_df = join_lookup(
        docs.select("doc_id", join_key), store(summary_df), "key", "left"
    ).drop("key")
    return joined_df.fillna({"n_licenses": 0, "licenses": ""})
