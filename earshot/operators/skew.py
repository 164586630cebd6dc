"""Skew-aware joins for tables dominated by hot keys, such as a hit track or a radio account.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
nothing downstream reuses the partitioning. Joins against per-key aggregates rarely qualify, so this
module detects and salts hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from earshot.columns import unique_column_name
from earshot.session import create_local_table

# Below these sizes, a single task processes a table or key quickly regardless of skew.
SMALL_TABLE_BYTES = 16 << 20
SMALL_TABLE_ROWS = 500_000
MIN_HOT_ROWS = 50_000

# Key counts are estimated from a sample in which a hot key has at least this many rows. Sampling
# only affects partitioning; every row is still processed.
SAMPLED_HOT_ROWS = 500

# A hot key is split into salt buckets this many times smaller than an average partition.
SALT_BUCKETS_PER_PARTITION = 8

SALT_BUCKETS = "_parts"
SALT = "_salt"


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    n_partitions: int | None = None,
    n_rows: int | None = None,
) -> DataFrame | None:
    """Return the keys that exceed half an average shuffle partition, or ``None`` if none do.

    The result holds each hot key and its salt bucket count. By construction it has fewer than two
    rows per partition, so it can be broadcast. Null is treated as a key. Small tables are skipped,
    based on ``n_rows`` if given and on Spark's size estimate otherwise.
    """
    is_small = (
        n_rows <= SMALL_TABLE_ROWS
        if n_rows
        else estimated_bytes(df) <= SMALL_TABLE_BYTES
    )
    if is_small:
        return None
    spark = df.sparkSession
    n_partitions = n_partitions or spark._jconf.numShufflePartitions()
    fraction = min(1.0, SAMPLED_HOT_ROWS / MIN_HOT_ROWS)
    sizes = df.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    observation = Observation()
    sizes = sizes.toDF(*keys, SALT_BUCKETS).observe(
        observation, F.sum(SALT_BUCKETS).alias("rows")
    )
    candidates = sizes.filter(col(SALT_BUCKETS) > fraction * MIN_HOT_ROWS)
    top_keys = candidates.orderBy(desc(SALT_BUCKETS)).limit(2 * n_partitions).collect()
    if not top_keys:
        return None
    avg_partition_size = observation.get["rows"] / n_partitions
    hot_keys = [
        (*key, math.ceil(SALT_BUCKETS_PER_PARTITION * size / avg_partition_size))
        for *key, size in top_keys
        if size > avg_partition_size / 2
    ]
    return create_local_table(spark, hot_keys, sizes.schema) if hot_keys else None


def with_salt_buckets(
    df: DataFrame, hot_keys: DataFrame, out_col: str = SALT_BUCKETS
) -> DataFrame:
    """Add the salt bucket count for each row's key, which is 1 for keys not in ``hot_keys``."""
    aliases = {
        key: unique_column_name(df, f"_hot_{key}")
        for key in hot_keys.columns
        if key != SALT_BUCKETS
    }
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    lookup = broadcast(hot_keys.withColumnsRenamed({**aliases, SALT_BUCKETS: out_col}))
    joined = df.join(lookup, join_condition, "left").drop(*aliases.values())
    return joined.withColumn(out_col, coalesce(out_col, lit(1)))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed table to a lookup table with few rows per key.

    ``how`` must be inner or a left join type. Spark broadcasts a lookup that is under its size
    threshold. Otherwise, hot keys are salted across tasks and their lookup rows are replicated to
    every salt bucket.
    """
    return join_lookups(df, {key: lookup}, how)


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply ``join_lookup`` for each join key, detecting all hot keys before any join runs."""
    joined = df
    for key, lookup in lookups.items():
        hot_keys = None if fits_broadcast(lookup) else find_hot_keys(df, [key])
        if hot_keys is None:
            joined = joined.join(lookup, key, how)
        else:
            joined = _join_salted(joined, lookup, key, how, hot_keys)
    return joined


def join_stored(
    changes: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join changed rows to a large stored table. Both must have one row per key.

    Spark cannot broadcast the left side of a left join, so it would shuffle the whole table even
    for a few changes. For a small change set, a semi join first filters the table during its scan.
    """
    changed_keys = changes.select(*keys)
    if fits_broadcast(changed_keys) and not fits_broadcast(stored):
        stored = stored.join(changed_keys, list(keys), "left_semi")
    return changes.join(stored, list(keys), "left")


def _join_salted(
    df: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: DataFrame
) -> DataFrame:
    salt_col = unique_column_name(lookup, unique_column_name(df, SALT))
    # Salting by input partition ID distributes even identical rows and is stable on task retry.
    salted = with_salt_buckets(df, hot_keys, salt_col).withColumn(
        salt_col, spark_partition_id() % col(salt_col)
    )
    salts = explode(sequence(lit(0), col(salt_col) - 1))
    replicated = with_salt_buckets(lookup, hot_keys, salt_col).withColumn(
        salt_col, salts
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)
