"""Aggregations for reports that need a row for every group, including empty ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def aggregate_for_groups(
    groups: DataFrame, df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by the columns of ``groups``, including groups with no matching rows.

    Each group is padded with one row of nulls, so the aggregates must ignore nulls.
    """
    padded = df.unionByName(groups, allowMissingColumns=True)
    return padded.groupBy(*groups.columns).agg(*aggregates)


def sum_for_groups(groups: DataFrame, df: DataFrame, *sum_cols: str) -> DataFrame:
    """Sum ``sum_cols`` for each group in ``groups``, returning zeros for empty groups."""
    return aggregate_for_groups(
        groups, df, *(sum_or_zero(name).alias(name) for name in sum_cols)
    )
