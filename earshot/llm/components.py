"""Connected components using iterative joins, for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from earshot.llm.storage import store, materialize_with_metric
from earshot.operators.skew import join_lookups


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest id in its component.

    Roots have no output row. In each iteration a node's parent is its smallest neighbour; the edge
    to the parent is redirected to the grandparent, and every other edge to the parents of its
    endpoints. This preserves the components and shortens all paths until each component is a star.
    The edge count never increases.
    """
    edges_df, n_changed = materialize_with_metric(_orient_edges(pairs_df), count("*"))
    while n_changed:
        parents_df = store(edges_df.groupBy("node").agg(F.min("root")))
        parent_lookups = {
            "node": parents_df.toDF("node", "parent"),
            "root": parents_df.toDF("root", "above"),
        }
        joined_df = join_lookups(edges_df, parent_lookups, "left")
        is_parent_edge = col("root") == col("parent")
        redirected_df = joined_df.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("one"),
            coalesce("above", "root").alias("other"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        deduplicated_df = (
            _orient_edges(redirected_df)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges_df, n_changed = materialize_with_metric(
            deduplicated_df, count_if("moved")
        )
    return edges_df.select("node", "root")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    src, dst, *other_columns = edges_df.columns
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges_df.filter(col(src) != col(dst)).select(*endpoints, *other_columns)
