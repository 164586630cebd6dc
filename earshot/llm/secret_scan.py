"""Incremental secret scanning, with a ledger so each text is scanned once per rule version.

Every version of every file is a blob, identified by the SHA-256 of its text. The ledger records
which rule versions have scanned a blob and their findings. A run scans only the (blob, rule) pairs
missing from the ledger, then joins the findings back to all paths containing the blob. The ledger
stores offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from earshot.columns import unique_column_name
from earshot.llm.expressions import let, or_empty
from earshot.llm.storage import store
from earshot.operators.skew import fits_broadcast, join_lookup
from earshot.session import create_local_table
from earshot.sources import files

FINDINGS_TYPE = "array<struct<start: long, end: long, kind: string>>"
LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "found array<struct<rule_version: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    ``group`` is the capture group holding the secret and must end where the match ends. Matches
    are leftmost and non-overlapping; secrets shorter than ``min_length`` are dropped afterwards.
    A finding spans the secret, or the whole match if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False

    @property
    def version(self) -> str:
        """Hash of the rule definition. Any edit changes it and triggers a rescan of every blob."""
        fields = astuple(self) if self.spans_match else astuple(self)[:-1]
        return hashlib.sha256(repr(fields).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*+-----END [A-Z ]{1,40}-----",
    ),
    SecretRule(
        "prefixed_token",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES

# Reports span the whole assignment, including the name, whereas redaction masks only the value.
REPORT_RULES = tuple(replace(rule, spans_match=rule.kind == "assign") for rule in RULES)


def blob_id(text: Column | str) -> Column:
    return unhex(sha2(or_empty(text), 256))


def read_ledger(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the ledger (one row per blob and scan run), or return no rows if it does not exist."""
    if path and files.exists(spark, path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return create_local_table(spark, [], LEDGER_SCHEMA)


def find_pending_scans(
    df: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row per blob to scan: ``blob_id``, ``text`` and its pending ``rule_versions``.

    The ledger lookup uses ids only. If few blobs are pending, only their text is shuffled.
    """
    blobs = df.select(blob_id("text").alias("blob_id"), or_empty("text").alias("text"))
    current_versions = lit([rule.version for rule in rules])
    if ledger.isEmpty():
        return blobs.dropDuplicates(["blob_id"]).withColumn(
            "rule_versions", current_versions
        )
    scanned = ledger.groupBy("blob_id").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    missing_versions = array_except(current_versions, coalesce("seen", array())).alias(
        "rule_versions"
    )
    scan_history = blobs.select("blob_id").distinct().join(scanned, "blob_id", "left")
    pending = store(
        scan_history.select("blob_id", missing_versions).filter(
            size("rule_versions") > 0
        )
    )
    if fits_broadcast(pending):
        blobs = blobs.join(pending, "blob_id", "left_semi")
    return blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")


def scan_blobs(pending: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the output of ``find_pending_scans`` and return ledger rows, including for clean blobs.

    Spark does not expose match offsets, so each end offset is computed as a running sum of match
    and gap lengths. The blobs are already partitioned by id, so this adds no shuffle.
    """
    matches = flatten(array_compact(array(*(_extract_matches(rule) for rule in rules))))
    exploded = pending.select("blob_id", "rule_versions", inline_outer(matches))
    match_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    with_offsets = exploded.withColumn("end", F.sum("advance").over(match_window))
    finding = struct("rule_version", (col("end") - col("length")).alias("start"), "end")
    findings = collect_list(when(col("is_long_enough"), finding))
    return with_offsets.groupBy("blob_id", "rule_versions").agg(findings.alias("found"))


def find_secrets(
    df: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    output_col: str = "findings",
) -> DataFrame:
    """Add ``output_col`` with the start, end and kind of each secret in the row's ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Findings are sorted by start,
    then by rule order. New scans are appended to the ledger at ``ledger_path``; without a path,
    they apply to this run only. Ledger rows are self-contained, so an interrupted or repeated
    append is safe.

    All rows and other columns (paths, revisions, ids, even if null or duplicated) are preserved,
    except that an existing ``output_col`` is replaced. Null and empty texts have no findings, long
    texts are scanned in full, and empty input returns empty output.
    """
    ledger = read_ledger(df.sparkSession, ledger_path)
    scans = store(scan_blobs(find_pending_scans(df, ledger, rules), rules))
    if ledger_path:
        scans.write.mode("append").parquet(ledger_path)
        scans = read_ledger(df.sparkSession, ledger_path)
    join_key = unique_column_name(df, "blob_id")
    findings = store(_current_findings(scans, rules)).toDF(join_key, output_col)
    joined = join_lookup(
        df.withColumn(join_key, blob_id("text")).drop(output_col),
        findings,
        join_key,
        "left",
    )
    return joined.drop(join_key).withColumn(
        output_col, coalesce(output_col, array().cast(FINDINGS_TYPE))
    )


def redact(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping or adjacent findings with a single mask."""

    def apply_masks(parts: Column) -> Column:
        def build_segment(start: Column, i: Column) -> Column:
            prev_end = coalesce(get(parts["ends"], i - 1), lit(0))
            gap_text = concat_ws(
                "", F.slice(parts["letters"], prev_end + 1, start - prev_end)
            )
            return when((i == 0) | (start > prev_end), concat(gap_text, lit(mask)))

        tail = substr(text, element_at(parts["ends"], -1) + 1)
        return concat_ws("", transform(parts["starts"], build_segment), tail)

    parts = struct(
        split(text, "").alias("letters"),
        sort_array(findings["start"].cast("array<int>")).alias("starts"),
        sort_array(findings["end"].cast("array<int>")).alias("ends"),
    )
    return when(size(findings) > 0, let(parts, apply_masks)).otherwise(text)


def _extract_matches(rule: SecretRule) -> Column:
    """Extract the rule's matches from ``text``; null if there are none or no scan is pending."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match(segment: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole" if rule.spans_match else "secret"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("is_long_enough"),
        )

    is_pending = array_contains("rule_versions", rule.version)
    return when(
        is_pending & regexp_like("text", pattern), transform(segments, build_match)
    )


def _current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's sorted findings for ``rules``, excluding outdated rule versions."""
    rank = array_position(lit([rule.version for rule in rules]), col("rule_version"))
    ranked = ledger.select("blob_id", inline("found")).withColumn(
        "rank", rank.cast("int")
    )
    kinds = lit([rule.kind for rule in rules])
    findings = transform(
        sort_array(collect_set(struct("start", "rank", "end"))),
        lambda finding: struct(
            finding["start"], finding["end"], element_at(kinds, finding["rank"])
        ),
    )
    return (
        ranked.filter("rank > 0")
        .groupBy("blob_id")
        .agg(findings.cast(FINDINGS_TYPE).alias("findings"))
    )
