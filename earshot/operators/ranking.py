"""Row numbering and top-k selection without sorting a whole table or hot group in one task.

Every ``order_by`` must end in a unique key so that results do not depend on input row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from earshot.columns import RANK
from earshot.functions.vectors import integer_array
from earshot.operators.skew import SALT_BUCKETS, find_hot_keys, with_salt_buckets
from earshot.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def check_list_length(k: int) -> int:
    if k < 1:
        raise ValueError(f"a list length must be at least 1, not {k}")
    return k


def number_rows(df: DataFrame, order_by: Order, out_col: str) -> tuple[DataFrame, int]:
    """Assign global row numbers 1..n in the given order. Return the numbered rows and n.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    The partitions are materialized first because Spark resamples range bounds on every evaluation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.withColumn(out_col, monotonically_increasing_id())
    )
    partition_id = shiftright(out_col, _ROW_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)),
    ]
    offset = integer_array(offsets)[partition_id]
    local_index = col(out_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized.withColumn(out_col, offset + local_index + 1), offsets[-1]


def number_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, out_col: str
) -> DataFrame:
    """Assign row numbers 1..n within each group in the given order. Group keys must not be null.

    Regular groups use a single window. Hot groups are range-partitioned to distribute the sort.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    hot_keys = find_hot_keys(df, group_cols)
    if hot_keys is None:
        return df.withColumn(out_col, row_number)
    with_buckets = with_salt_buckets(df, hot_keys)
    regular = (
        with_buckets.filter(col(SALT_BUCKETS) == 1)
        .drop(SALT_BUCKETS)
        .withColumn(out_col, row_number)
    )
    skewed, _ = number_rows(
        with_buckets.filter(col(SALT_BUCKETS) > 1).drop(SALT_BUCKETS),
        [*group_cols, *order_by],
        out_col,
    )
    # One row per hot group, so this is small enough to broadcast.
    offsets = skewed.groupBy(*group_cols).agg((F.min(out_col) - 1).alias("_start"))
    with_offsets = skewed.join(broadcast(offsets), list(group_cols))
    return regular.unionByName(
        with_offsets.withColumn(out_col, col(out_col) - col("_start")).drop("_start")
    )


def top_k_rows(df: DataFrame, value_col: str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by value with their ``rank``, breaking ties by ascending key."""
    top_k = df.orderBy(desc(value_col), key).limit(check_list_length(k))
    entry = struct(-col(value_col), key, struct(*df.columns).alias("row"))
    ordered = top_k.agg(sort_array(collect_list(entry))["row"].alias("rows"))
    return ordered.select(posexplode("rows")).select(
        (col("pos") + 1).alias(RANK), "col.*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``rank``.

    Each task keeps at most ``k`` rows per group before the final shuffle. Spark does this
    automatically up to ``windowGroupLimitThreshold``; a larger ``k`` gets an explicit first pass
    per input partition.
    """

    def limit_per_group(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn(RANK, rank).filter(col(RANK) <= k)

    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if check_list_length(k) > int(threshold):
        with_partition_id = df.withColumn("_share", spark_partition_id())
        df = limit_per_group(with_partition_id, [*group_cols, "_share"]).drop(
            "_share", RANK
        )
    return limit_per_group(df, group_cols)
