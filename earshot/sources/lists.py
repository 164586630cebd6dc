"""Recommendation lists: one row per list, with its entries in an array ordered by rank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType

from earshot.columns import RECOMMENDATIONS, RECOMMENDER, TRACK, USER
from earshot.sources import files
from earshot.sources.tables import (
    INTEGER_TYPES,
    STRING_TYPES,
    SchemaError,
    read_table,
    write_table,
)


def read_submitted_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read submitted recommendation lists, with one row per user and recommender."""
    path = files.join(folder, "submitted_lists.parquet")
    lists = read_table(spark, path, {USER: INTEGER_TYPES, RECOMMENDER: STRING_TYPES})
    data_type = (
        lists.schema[RECOMMENDATIONS].dataType
        if RECOMMENDATIONS in lists.columns
        else None
    )
    element_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    fields = element_type.fields if isinstance(element_type, StructType) else []
    if not any(
        field.name == TRACK and field.dataType == StringType() for field in fields
    ):
        raise SchemaError(
            f"{path}: {RECOMMENDATIONS} must be an array of entries with {TRACK}"
        )
    return lists.select(RECOMMENDER, USER, RECOMMENDATIONS)


def write_lists(lists: DataFrame, folder: str, model: str) -> DataFrame:
    """Publish a model's lists, overwriting existing ones, and return a scan of the output."""
    return write_table(lists, _published_path(folder, model))


def read_lists(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Read the lists published by ``write_lists``."""
    return read_table(spark, _published_path(folder, model), {USER: INTEGER_TYPES})


def _published_path(folder: str, model: str) -> str:
    return files.join(folder, f"lists_{model}.parquet")
