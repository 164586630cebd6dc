"""Metrics reported alongside a job's result, such as table sizes and fit times."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from earshot.sources import files

logger = logging.getLogger(__name__)


def as_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary as dicts. Its row count should be bounded by settings, e.g. a top 20."""
    return [row.asDict() for row in summary.collect()]


def write_report(
    spark: SparkSession, folder: str, job_name: str, **figures: Any
) -> None:
    """Log the metrics and write them to ``reports/<job_name>.json`` in the job's output folder."""
    for name, value in figures.items():
        logger.info("%s: %s = %s", job_name, name, value)
    files.write_json(spark, _report_path(folder, job_name), figures)


def read_report(
    spark: SparkSession, folder: str, job_name: str
) -> dict[str, Any] | None:
    """Return a job's latest report from an output folder, or ``None`` if there is none."""
    return files.read_json(spark, _report_path(folder, job_name))


def _report_path(folder: str, job_name: str) -> str:
    return files.join(folder, "reports", f"{job_name}.json")
