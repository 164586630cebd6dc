"""Play-count splits: one row per user and track, with the number of plays as ``frequency``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.columns import FREQUENCY, TRACK, TRACK_NUMBER, USER
from earshot.session import run_concurrently
from earshot.sources import files
from earshot.sources.logs import check_size
from earshot.sources.tables import INTEGER_TYPES, STRING_TYPES, read_table, write_table

SPLIT_NAMES = ("train", "val", "test")
COUNT_COLUMNS = {USER: INTEGER_TYPES, TRACK: STRING_TYPES, FREQUENCY: INTEGER_TYPES}
ENCODED_COLUMNS = {**COUNT_COLUMNS, TRACK_NUMBER: ("int",)}

Splits = Mapping[str, DataFrame]


def split_path(folder: str, name: str, size: str = "all", encoded: bool = False) -> str:
    """Return a split's path. Both sizes share the test split, but not its encoded track indices."""
    check_size(size)
    if name not in SPLIT_NAMES:
        raise ValueError(f"split must be one of {', '.join(SPLIT_NAMES)}, not {name!r}")
    if encoded:
        return files.join(folder, f"playcounts_{name}_{size}_encoded.parquet")
    suffix = "" if name == "test" else f"_{size}"
    return files.join(folder, f"playcounts_{name}{suffix}.parquet")


def find_split(
    spark: SparkSession,
    folder: str,
    name: str,
    size: str = "all",
    encoded: bool = False,
) -> str:
    """Resolve a split's path. Unencoded 'all' splits fall back to a path with no size suffix."""
    path = split_path(folder, name, size, encoded)
    if size == "all" and not encoded and not files.exists(spark, path):
        return files.join(folder, f"playcounts_{name}.parquet")
    return path


def read_split(
    spark: SparkSession,
    folder: str,
    name: str,
    size: str = "all",
    encoded: bool = False,
) -> DataFrame:
    """Read a split and validate its schema."""
    path = find_split(spark, folder, name, size, encoded)
    required = ENCODED_COLUMNS if encoded else COUNT_COLUMNS
    return read_table(spark, path, required).select(*required)


def read_splits(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    names: Sequence[str] = SPLIT_NAMES,
    encoded: bool = False,
) -> Splits:
    """Read the named splits from a folder."""
    reads = [partial(read_split, spark, folder, name, size, encoded) for name in names]
    return dict(zip(names, run_concurrently(spark, reads)))


def write_splits(
    splits: Splits, folder: str, size: str = "all", encoded: bool = False
) -> Splits:
    """Write the splits, overwriting existing ones, and return scans of the output."""
    spark = next(iter(splits.values())).sparkSession
    writes = [
        partial(write_table, split, split_path(folder, name, size, encoded))
        for name, split in splits.items()
    ]
    return dict(zip(splits, run_concurrently(spark, writes)))
