"""Approximate profiling of a raw log in a single scan, without shuffling user-track pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from earshot.columns import LISTENED_AT, TRACK, USER
from earshot.defaults import BETA
from earshot.functions.dates import utc_month
from earshot.functions.scores import damped_mean
from earshot.operators.counts import has_ids
from earshot.operators.summaries import sum_or_zero

# HyperLogLog sketches of 2**bits registers have a standard error of 1.04 / sqrt(2**bits):
# 0.8% for a period and 1.1% for a track.
PERIOD_SKETCH_BITS = 14
TRACK_SKETCH_BITS = 13

# Per-partition sketches are merged into this many intermediate buckets before the final merge.
MERGE_FAN_IN = 64


def monthly_summaries(log: DataFrame) -> DataFrame:
    """Compute listen counts and user and track sketches per UTC month ('unknown' if null)."""

    def build_sketch(key: str) -> Column:
        # Hash IDs first because the sketch would otherwise skip empty strings.
        return hll_sketch_agg(when(isnotnull(key), xxhash64(key)), PERIOD_SKETCH_BITS)

    partials = (
        log.withColumn("branch", _merge_bucket())
        .groupBy(utc_month(LISTENED_AT).alias("month"), "branch")
        .agg(
            count("*").alias("num_interactions"),
            build_sketch(USER).alias("users"),
            build_sketch(TRACK).alias("tracks"),
        )
    )
    period = regexp_replace(col("month").cast("string"), "-01$", "")
    return _merge_summaries(
        partials.groupBy(coalesce(period, lit("unknown")).alias("period"))
    )


def estimate_cardinalities(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users and tracks per period and add an overall 'total' row."""

    def estimate(sketch_col: str) -> Column:
        # Union the sketch with itself so the estimate uses only its registers. An unmerged
        # sketch's estimate also depends on input order.
        return coalesce(hll_sketch_estimate(hll_union(sketch_col, sketch_col)), lit(0))

    overall = _merge_summaries(summaries.groupBy()).withColumn("period", lit("total"))
    return summaries.unionByName(overall).select(
        "period",
        "num_interactions",
        estimate("users").alias("approx_users"),
        estimate("tracks").alias("approx_tracks"),
    )


def estimate_popularity(log: DataFrame, beta: float = BETA) -> DataFrame:
    """Estimate damped popularity from exact play counts and approximate distinct listeners."""
    listeners = hll_sketch_estimate(hll_sketch_agg(USER, TRACK_SKETCH_BITS))
    plays = count("*")
    tracks = (
        log.filter(has_ids())
        .groupBy(TRACK)
        .agg(plays.alias("plays"), least(listeners, plays).alias("approx_listeners"))
    )
    score = damped_mean(col("plays"), col("approx_listeners"), beta)
    return tracks.withColumn("avg_frequency", score)


def find_heavy_hitters(log: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Find the tracks and users that account for at least ``min_fraction`` of listens.

    The total for each side (track or user) counts the listens where that ID is not null.

    Only frequent-items sketches are shuffled. They are sized to keep the count error below
    ``min_fraction / 4`` of the total, so no heavy hitter is missed and no key below
    ``min_fraction / 2`` is reported.
    """
    if not 0 < min_fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {min_fraction}")
    sketch_size = math.ceil(16 / min_fraction)
    entry_type = "struct<entity_id: string, plays: bigint>"

    def summarize(side: str, key: str) -> Column:
        top_items = call_function(
            "approx_top_k", key, lit(sketch_size), lit(sketch_size)
        )
        entries = top_items.cast(f"array<{entry_type}>")
        non_null = F.filter(entries, lambda entry: entry["entity_id"].isNotNull())
        # A sentinel entry with a null ID holds the total listen count for this side.
        total = struct(lit(None), count(key)).cast(entry_type)
        return struct(
            lit(side).alias("side"), array_append(non_null, total).alias("entries")
        )

    merged = (
        log.withColumn("branch", _merge_bucket())
        .groupBy("branch")
        .agg(array(summarize("track", TRACK), summarize("user", USER)).alias("sides"))
        .select(inline("sides"))
        .select("side", inline("entries"))
        .groupBy("side", "entity_id")
        .agg(F.sum("plays").alias("approx_plays"))
    )
    # Each window partition holds at most MERGE_FAN_IN * sketch_size keys.
    threshold = (
        0.75 * min_fraction * F.max("approx_plays").over(Window.partitionBy("side"))
    )
    flagged = merged.withColumn("is_heavy", col("approx_plays") >= threshold)
    return flagged.filter(col("is_heavy") & isnotnull("entity_id")).drop("is_heavy")


def _merge_bucket() -> Column:
    return spark_partition_id() % MERGE_FAN_IN


def _merge_summaries(summaries: GroupedData) -> DataFrame:
    return summaries.agg(
        sum_or_zero("num_interactions").alias("num_interactions"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("tracks").alias("tracks"),
    )
