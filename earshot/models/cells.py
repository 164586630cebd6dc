"""Apply NumPy functions to two DataFrames cell by cell, and convert between Arrow and NumPy.

A cell is a unit of work: the rows of both DataFrames that share a ``cell`` key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.session import parallelism

CELL = "cell"
_PARTITION_ID = "_turn"

# Number of vectors converted per chunk when a second full copy would use too much memory.
CHUNK_ROWS = 1 << 13


def choose_cell_count(
    spark: SparkSession, cost: float, min_cost: float, max_cost: float
) -> int:
    """Choose one cell per core, adjusted so each costs between ``min_cost`` and ``max_cost``."""
    return max(
        1,
        math.ceil(cost / max_cost),
        min(parallelism(spark), math.floor(cost / min_cost)),
    )


def partition_cells_round_robin(df: DataFrame, n_tasks: int) -> DataFrame:
    """Assign cells, numbered from 0, to partitions in round-robin order.

    Hash partitioning would leave some tasks idle, and adaptive query execution would coalesce
    partitions that are small in bytes but compute-intensive.
    """
    # Spark would reshuffle a single partition, so always use at least two.
    return df.repartitionById(max(2, n_tasks), CELL)


def apply_per_cell(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    keep_left: bool = False,
) -> DataFrame:
    """Cogroup two DataFrames by ``cell`` and apply ``func`` to each cell present in both.

    Both inputs must come from ``partition_cells_round_robin`` with the same number of tasks. With
    ``keep_left``, the function is also applied to cells present only in ``left``.
    """
    spark_schema = StructType.fromDDL(schema)
    empty = to_arrow_schema(spark_schema).empty_table()

    def process_cell(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        should_apply = len(left_rows) and (len(right_rows) or keep_left)
        result = (
            func(left_rows, right_rows).cast(empty.schema) if should_apply else empty
        )
        _release_memory()
        return result

    return (
        left.groupBy(CELL)
        .cogroup(right.groupBy(CELL))
        .applyInArrow(process_cell, spark_schema)
    )


def apply_batched_per_cell(
    stream_df: DataFrame,
    build_df: DataFrame,
    n_tasks: int,
    prepare: Callable[[pa.Table], Any],
    func: Callable[[pa.Table, Any], pa.Table],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Apply ``func`` to batches of ``stream_df`` rows and their cell's prepared ``build_df`` rows.

    Each batch has at most ``batch_size`` rows. A task retains only one cell's build side in
    memory, regardless of the size of the stream side or the output.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    stream_cols = stream_df.columns
    build_cols = build_df.columns

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[_PARTITION_ID])) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                for offset in range(start, stop, batch_size):
                    yield pa.Table.from_batches(
                        [batch[offset : min(offset + batch_size, stop)]]
                    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stream_key = prepared = None
        for key, chunks in groupby(
            rebatch(batches), lambda chunk: chunk[_PARTITION_ID][0].as_py()
        ):
            if key % 2 == 0:
                stream_key = key + 1
                prepared = prepare(pa.concat_tables(chunks).select(build_cols))
            elif key == stream_key:
                for chunk in chunks:
                    result = func(chunk.select(stream_cols), prepared)
                    yield from result.cast(arrow_schema).to_batches()
                prepared = None
            _release_memory()

    combined = build_df.withColumn(_PARTITION_ID, 2 * col(CELL)).unionByName(
        stream_df.withColumn(_PARTITION_ID, 2 * col(CELL) + 1), allowMissingColumns=True
    )
    return (
        partition_cells_round_robin(combined, n_tasks)
        .sortWithinPartitions(_PARTITION_ID)
        .mapInArrow(process_partition, spark_schema)
    )


def to_doubles(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column, dtype=np.float64)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors (lists or packed bytes) to matrix rows."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        values = np.frombuffer(b"".join(np.asarray(column)), np.float32)
    else:
        values = pc.list_flatten(column)
    return np.asarray(values, dtype).reshape(len(column), len(values) // len(column))


def to_matrix_chunks(column: pa.ChunkedArray) -> list[tuple[slice, np.ndarray]]:
    """Split a vector column into consecutive ``(row slice, matrix view)`` pairs without copying."""
    chunks, offset = [], 0
    for chunk in column.chunks:
        for start in range(0, len(chunk), CHUNK_ROWS):
            values = _matrix_view(chunk[start : start + CHUNK_ROWS])
            chunks.append((slice(offset, offset + len(values)), values))
            offset += len(values)
    return chunks


def to_value_chunks(column: pa.ChunkedArray) -> list[tuple[slice, np.ndarray]]:
    """Split a numeric column into ``(row slice, values)`` pairs, like ``to_matrix_chunks``."""
    spans = pairwise(accumulate(map(len, column.chunks), initial=0))
    return [
        (slice(*span), np.asarray(chunk)) for span, chunk in zip(spans, column.chunks)
    ]


def take_rows(chunks: list[tuple[slice, np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """Copy the selected rows from a column's chunks, in the given order."""
    order = np.argsort(rows)
    boundaries = np.searchsorted(rows[order], [span.stop for span, _ in chunks])
    dtype = np.result_type(*{values.dtype for _, values in chunks})
    result = np.empty((len(rows), *chunks[0][1].shape[1:]), dtype)
    for (span, values), positions in zip(chunks, np.split(order, boundaries)):
        result[positions] = values[rows[positions] - span.start]
    return result


def from_matrix(matrix: np.ndarray, packed: bool = False) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column.

    With ``packed``, each row is stored as float32 bytes instead. Spark cannot compute on packed
    vectors, but it passes them between tasks without per-element conversion.
    """
    if not packed:
        return to_lists(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))
    data = pa.py_buffer(np.ascontiguousarray(matrix, np.float32))
    rows = pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, data]
    )
    return rows.cast(pa.binary())


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def _matrix_view(vectors: pa.Array) -> np.ndarray:
    offset_type = {pa.binary(): np.int32, pa.large_binary(): np.int64}.get(vectors.type)
    if offset_type is None:
        return to_matrix(vectors, None)
    _, offsets, data = vectors.buffers()
    bounds = np.frombuffer(offsets, offset_type, vectors.offset + len(vectors) + 1)
    data_slice = data[int(bounds[vectors.offset]) : int(bounds[-1])]
    return np.frombuffer(data_slice, np.float32).reshape(len(vectors), -1)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which an idle worker would otherwise retain."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
