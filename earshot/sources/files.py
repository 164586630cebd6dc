"""Small-file I/O and directory listings on the Hadoop file systems that Spark uses for tables."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def join(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def listing_digest(spark: SparkSession, *paths: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without reading contents."""
    listing = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    metadata_hash = xxhash64("path", "length", "modificationTime")
    count, digest = listing.agg(F.count("*"), bit_xor(metadata_hash)).first()
    return f"{count}x{(digest or 0) % 2**64:016x}"


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    payload = json.dumps(content, indent=2).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(payload)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Parse a JSON file. Return ``None`` if it is missing or malformed, e.g. partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
