"""Raw listening logs: one row per play. All columns are nullable; duplicates are repeat plays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from earshot.columns import TRACK, USER
from earshot.sources import files
from earshot.sources.tables import INTEGER_TYPES, STRING_TYPES, read_table

# The training log comes in two sizes; the test log covers a later period.
SIZES = ("small", "all")
LOG_TABLES = {
    "all": "interactions_train",
    "small": "interactions_train_small",
    "test": "interactions_test",
}

LOG_COLUMNS = {USER: INTEGER_TYPES, TRACK: STRING_TYPES}


def check_size(size: str) -> str:
    if size not in SIZES:
        raise ValueError(f"size must be one of {', '.join(SIZES)}, not {size!r}")
    return size


def log_path(folder: str, dataset: str) -> str:
    if dataset not in LOG_TABLES:
        raise ValueError(f"log must be one of {', '.join(LOG_TABLES)}, not {dataset!r}")
    return files.join(folder, f"{LOG_TABLES[dataset]}.parquet")


def read_log(
    spark: SparkSession,
    folder: str,
    dataset: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the 'all', 'small' or 'test' log. ``columns`` maps source to canonical column names."""
    return read_table(spark, log_path(folder, dataset), LOG_COLUMNS, columns)


def read_interactions(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the 'small' or 'all' training log and validate the schema of its ID columns."""
    return read_log(spark, folder, check_size(size), columns)
