"""Parquet table I/O and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.sources import files

# Accepted column types. Readers cast to the first type in each tuple.
INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
STRING_TYPES = ("string",)

# Partition column for tables that are hash-partitioned by key.
BUCKET = "key_bucket"

RequiredColumns = Mapping[str, tuple[str, ...]]


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def check_columns(table: DataFrame, required: RequiredColumns, table_name: str) -> None:
    """Raise ``SchemaError`` listing all required columns that are missing or of the wrong type."""
    dtypes = dict(table.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}, expected {accepted_types[0]}"
        for name, accepted_types in required.items()
        if dtypes.get(name) not in accepted_types
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession,
    path: str,
    required: RequiredColumns,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all columns, apply ``renames`` (source to target), and validate and cast required ones."""
    table = spark.read.parquet(str(path))
    if renames:
        table = table.toDF(*(renames.get(name, name) for name in table.columns))
    check_columns(table, required, str(path))
    casts = {
        name: col(name).cast(required[name][0])
        for name, dtype in table.dtypes
        if name in required and dtype != required[name][0]
    }
    return table.withColumns(casts) if casts else table


def write_table(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table, overwriting an existing one, and return a scan of the output.

    If the path contains anything else, leave it untouched and raise ``FileExistsError``.
    """
    spark = table.sparkSession
    if files.exists(spark, path) and not _is_table_folder(spark, path):
        raise FileExistsError(
            f"{path} is not a table that Spark wrote, so it is not replaced"
        )
    table.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(path)


def _is_table_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a folder containing only complete or partial Spark write output."""
    if files.is_file(spark, path):
        return False
    match_count = files.count_glob_matches(
        spark, files.join(path, f"{{part-*,_*,.*.crc,{BUCKET}=*}}")
    )
    return match_count == files.count_glob_matches(spark, files.join(path, "*"))
