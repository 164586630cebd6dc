"""Ad hoc SQL over the logs and splits in a folder."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from earshot.session import run_concurrently
from earshot.sources.logs import LOG_TABLES, read_log
from earshot.sources.splits import SPLIT_NAMES, read_split

# User, track and play counts for each view. This query runs on both Spark and DuckDB.
OVERVIEW = "\nUNION ALL\n".join(
    f"""SELECT '{view}' AS view_name, count(DISTINCT user_id) AS num_users,
       count(DISTINCT recording_msid) AS num_tracks,
       CAST(coalesce(sum({plays_expr}), 0) AS BIGINT) AS num_plays
FROM {view}"""
    for view, plays_expr in [
        *((table, "1") for table in LOG_TABLES.values()),
        *((f"playcounts_{split}", "frequency") for split in SPLIT_NAMES),
    ]
)


def register_views(spark: SparkSession, folder: str, size: str = "all") -> list[str]:
    """Register each log and split in the folder as a temporary view and return the view names."""
    readers = {
        table: partial(read_log, spark, folder, log)
        for log, table in LOG_TABLES.items()
    }
    for split in SPLIT_NAMES:
        readers[f"playcounts_{split}"] = partial(read_split, spark, folder, split, size)

    def register_if_exists(view: str) -> bool:
        try:
            readers[view]().createOrReplaceTempView(view)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    registered = run_concurrently(
        spark, [partial(register_if_exists, view) for view in readers]
    )
    return [view for view, exists in zip(readers, registered) if exists]


def query_views(
    spark: SparkSession, folder: str, sql: str = OVERVIEW, size: str = "all"
) -> DataFrame:
    """Run SQL over the folder's logs and splits. The default query summarizes all of them.

    The views are ``interactions_train``, ``interactions_train_small``, ``interactions_test``,
    ``playcounts_train``, ``playcounts_val`` and ``playcounts_test``.
    """
    register_views(spark, folder, size)
    return spark.sql(sql)
