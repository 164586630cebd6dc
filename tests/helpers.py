"""Test helpers for querying tables with DuckDB, comparing results and injecting failures."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from earshot.models import search
from earshot.sources import files
from tests.made_up import SCHEMAS


@contextmanager
def setting(spark, name, value):
    """Temporarily set a Spark config option that the test session leaves at its default."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_before(marker, expected=SimulatedCrash):
    """Crash the enclosed job just before it writes a marker file whose path contains ``marker``."""
    original_write = files.write_json

    def write_or_crash(spark, path, content):
        if marker in path:
            raise SimulatedCrash(f"stopped before {marker}")
        original_write(spark, path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected, match="stopped before"
    ):
        patch.setattr(files, "write_json", write_or_crash)
        yield


@contextmanager
def counting_writes(spark):
    """Yield a list that records the row count of each Parquet table written in the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.schema("unused int").parquet(path).count())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        yield row_counts


def connect(folder):
    """Open an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{pattern}'")
    return connection


def fetch(folder, sql):
    return connect(folder).sql(sql).fetchall()


def rows(frame):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return _sorted_rows(frame.toArrow())


def get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(frame):
    """Assert no Cartesian or nested loop joins, unpartitioned windows or row-wise Python UDFs."""
    plan = get_physical_plan(frame)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(
        r"Window .*\n(.*(Sort|WindowGroupLimit) .*\n)*.*SinglePartition", plan
    )


def assert_matches_sql(frame, folder, sql):
    """Assert the DataFrame and SQL result have the same columns and rows, ignoring row order."""
    expected = pa.table(connect(folder).sql(sql).arrow())
    assert frame.columns == expected.column_names
    assert_same_rows(rows(frame), _sorted_rows(expected))


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_close_vectors(actual, expected, tolerance):
    """Assert both mappings have the same IDs, with vectors within a relative L2 tolerance."""
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        error = np.linalg.norm(np.subtract(actual[key], vector))
        assert error <= tolerance * np.linalg.norm(vector), key


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sorted_rows(table):
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    records = zip(*(column.to_pylist() for column in columns))
    return sorted(records, key=lambda row: [_sort_key(cell) for cell in row])


def _sort_key(cell):
    if cell is None or isinstance(cell, float):
        return (0, 0)
    return (1, repr(cell) if isinstance(cell, list) else cell)
