"""Helpers to read corpus tables and materialize intermediate results of multi-pass operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earshot.session import SHUFFLE_CLEANUP_KEY, configured
from earshot.sources import files
from earshot.sources.scratch import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and let Spark clean up its shuffle files.

    The result survives executor loss, and a job only needs local disk for one pass at a time.
    """
    with configured(df.sparkSession, {SHUFFLE_CLEANUP_KEY: "true"}):
        return materialize(df)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with ``store``, computing a count or sum during the write."""
    observation = Observation()
    materialized = store(df.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"] or 0
