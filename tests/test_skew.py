"""Tests that hot keys are distributed across tasks without affecting results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, md5, row_number, spark_partition_id, when

from earshot.operators.ranking import number_rows, top_k_rows, top_k_per_group
from earshot.operators.skew import find_hot_keys, join_lookup, join_stored
from tests.helpers import get_physical_plan, rows, setting

N_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of rows are duplicates with key 0 and a third have null keys."""
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id") % 499)
    value = when(remainder == 0, 0).otherwise(col("id"))
    return spark.range(N_ROWS, numPartitions=24).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 499, 2).select(
        col("id").alias("key"), (-col("id")).alias("label")
    )


@pytest.fixture
def partitions_as_planned(spark):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_detects_hot_keys_by_sampling(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    hot_keys_df = find_hot_keys(spark.range(3_000_000).select(key), ["key"])
    assert [row.key for row in hot_keys_df.collect()] == [-1]


def test_small_lookup_join_avoids_shuffle(skewed, lookup):
    assert "hashpartitioning" not in get_physical_plan(
        join_lookup(skewed, lookup, "key")
    )


def test_small_changeset_prefilters_large_table_with_broadcast_semi_join(spark):
    stored_df = spark.range(2_000_000).withColumn("earlier", -col("id"))
    joined_df = join_stored(spark.range(-1, 2), stored_df, ["id"])
    assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(joined_df))
    assert rows(joined_df) == [(-1, None), (0, 0), (1, -1)]


def test_row_numbers_match_global_window(spark, partitions_as_planned):
    df = spark.range(N_ROWS).withColumn("name", md5(col("id").cast("string")))
    numbered_df, n_rows = number_rows(df, [desc("name")], "number")
    assert n_rows == N_ROWS
    assert len(numbered_df.inputFiles()) == 8
    expected_df = df.withColumn(
        "number", row_number().over(Window.orderBy(desc("name")))
    )
    assert rows(numbered_df) == rows(expected_df)


def test_top_k_rows_breaks_ties_by_key_and_enforces_limit(spark):
    df = spark.createDataFrame(
        [("c", 1.0), ("b", 1.0), ("a", 1.0), ("z", 2.0)], ["key", "v"]
    )
    assert rows(top_k_rows(df, "v", "key", 3)) == [
        (1, "z", 2.0),
        (2, "a", 1.0),
        (3, "b", 1.0),
    ]
    with pytest.raises(ValueError):
        top_k_rows(df, "v", "key", 0)


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_per_group_handles_small_and_large_k(spark, k):
    df = spark.range(N_ROWS, numPartitions=2).withColumn("group", col("id") % 2)
    top_k_df = top_k_per_group(df, ["group"], ["id"], k)
    assert rows(top_k_df) == [
        (row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * k)
    ]
