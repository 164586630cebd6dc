"""Extract the main text of web pages using wrappers induced from all pages of each host.

Each task aggregates its own pages into partial wrappers, and only those are shuffled. They are then
merged per host by tree aggregation, so even a host with a third of all pages is not a bottleneck.
A second pass aligns every page with its host's wrapper and extracts the article text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.llm.expressions import or_empty
from earshot.llm.main_text import extract_main_text
from earshot.llm.storage import store
from earshot.llm.url_filter import extract_host
from earshot.llm.wrappers import Pattern, induce_wrapper
from earshot.operators.skew import join_lookup

# Maximum number of wrappers per host after each level of the tree aggregation.
MERGE_LEVELS = (4096, 64, 1)

_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "shape": pa.int64(), "wrapper": pa.binary()}
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row of ``host`` and ``wrapper`` per host; deserialize with ``Pattern.loads``.

    Wrappers are merged in order of their structure hash (``shape``), so the result does not depend
    on how the input is partitioned.
    """
    schema = from_arrow_schema(_WRAPPER_SCHEMA)
    with_host = pages.select(
        extract_host("url").alias("host"), or_empty("html").alias("html")
    )
    wrappers = with_host.where("host != ''").mapInArrow(_infer_partial_wrappers, schema)
    for n_buckets in MERGE_LEVELS:
        bucketed = wrappers.withColumn("part", col("shape") % n_buckets).repartition(
            "host", "part"
        )
        wrappers = bucketed.sortWithinPartitions("host", "part", "shape").mapInArrow(
            _merge_wrappers, schema
        )
    return store(wrappers.drop("shape"))


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, one decoded block per line.

    Null or empty HTML, or a page without an article, yields an empty string. A page with a null URL
    or no wrapper for its host is processed using only its own content. Long and malformed pages are
    parsed in full. Duplicate rows and null ids are preserved, empty input yields empty output, and
    other columns are ignored.
    """

    @arrow_udf("string")
    def extract_page_texts(html: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        texts: list[str | None] = [None] * len(html)
        encoded = serialized_wrappers.dictionary_encode(null_encoding="encode")
        get_wrapper_index = encoded.indices.to_pylist().__getitem__
        for wrapper_index, rows in groupby(
            sorted(range(len(html)), key=get_wrapper_index), get_wrapper_index
        ):
            blob = encoded.dictionary[wrapper_index].as_py()
            wrapper = Pattern.loads(blob) if blob else None
            for row in rows:
                texts[row] = extract_main_text(
                    Pattern.of_page(html[row].as_py()), wrapper
                )
        return pa.array(texts, pa.string())

    with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    joined = join_lookup(with_host, wrappers, "host", "left")
    return joined.select(
        "page_id", "url", extract_page_texts(or_empty("html"), "wrapper").alias("text")
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return (tuple(value.as_py() for value in row) for row in zip(*batch.columns))


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one wrapper per batch, host and shape; merge order does not matter within a shape."""
    for batch in batches:
        wrappers: dict[tuple[str, int], Pattern] = {}
        for host, html in _iter_rows(batch):
            page = Pattern.of_page(html)
            structure = " ".join(
                f"{node.label}/{len(node.parts)}" for node in page.walk()
            )
            key = host, zlib.crc32(structure.encode())
            if key in wrappers:
                wrappers[key].absorb(page)
            else:
                wrappers[key] = induce_wrapper([page])
        yield from _to_record_batches(
            (*key, induce_wrapper([wrapper]).dumps())
            for key, wrapper in wrappers.items()
        )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted wrappers by ``host`` and ``part``, deserializing one at a time."""
    rows = (
        row
        for batch in batches
        for row in _iter_rows(batch.select(["host", "part", "wrapper"]))
    )
    return _to_record_batches(
        (*key, induce_wrapper(Pattern.loads(blob) for _, _, blob in group).dumps())
        for key, group in groupby(rows, lambda row: row[:2])
    )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 1000):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=_WRAPPER_SCHEMA
        )
