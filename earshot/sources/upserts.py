"""Idempotent upserts on plain Parquet, for incrementally updated tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, xxhash64

from earshot.session import create_local_table
from earshot.sources import files
from earshot.sources.scratch import materialize_with_count
from earshot.sources.tables import BUCKET, write_table

# Write a full snapshot at this interval to limit the number of versions merged on read.
VERSIONS_PER_SNAPSHOT = 16

# Approximate maximum rows per bucket. A version's bucket count is always a power of two.
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1 << 16


class Commit(NamedTuple):
    """A committed version, with an optional ``label`` such as the delivery it contains."""

    version: int
    is_snapshot: bool
    label: str
    buckets: int = 1


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as numbered versions, each a delta or a full snapshot.

    An upsert writes only the changed rows. A version is committed once its marker exists; until
    then it can be overwritten, and afterwards a retry is a no-op. A single writer that derives
    version n from ``read(before=n)`` can therefore be stopped and rerun at any point. Without
    ``keys``, upserts are append-only.

    Large versions are hash-partitioned on the first key column, so key lookups read only the
    matching buckets.

    This class never deletes versions. Those before the second-latest snapshot are no longer read.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()

    @cached_property
    def commits(self) -> list[Commit]:
        """Committed versions, oldest first. Cached on first access and extended on each write."""
        markers = files.list_names(self.spark, files.join(self.path, "_commits"))
        return list(map(_parse_marker, markers))

    def next_version(self) -> int:
        return max((commit.version + 1 for commit in self.commits), default=0)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        Pass a DataFrame with the first key column as ``near`` to prune buckets. The result has all
        rows matching those key values, and may include other rows, which can be stale.
        """
        commits = [c for c in self.commits if before is None or c.version < before]
        if not commits:
            return create_local_table(self.spark, [], self.schema)
        base_version = max(
            (c.version for c in commits if c.is_snapshot), default=commits[0].version
        )
        get_buckets = (
            None if near is None else cache(partial(self._touched_buckets, near))
        )
        base, *deltas = (
            self._read_version(c, get_buckets)
            for c in commits
            if c.version >= base_version
        )
        return self._overlay(base, self._newest_rows(deltas)) if deltas else base

    def upsert(
        self,
        changes_df: DataFrame,
        version: int,
        label: str = "",
        n_rows: int | None = None,
    ) -> None:
        """Insert rows, replacing those with the same key. ``changes_df`` must have unique keys.

        ``n_rows`` is the row count or an upper bound, used to size the buckets. If omitted, the
        rows are materialized and counted first.
        """
        if version % VERSIONS_PER_SNAPSHOT:
            self._write(changes_df, Commit(version, False, label), n_rows)
        elif version:
            self.replace(
                self._overlay(self.read(before=version), changes_df), version, label
            )
        else:
            self.replace(changes_df, version, label, n_rows)

    def replace(
        self, df: DataFrame, version: int, label: str = "", n_rows: int | None = None
    ) -> None:
        """Overwrite the table by writing ``df`` as a full snapshot."""
        self._write(df, Commit(version, True, label), n_rows)

    def _write(self, df: DataFrame, commit: Commit, n_rows: int | None) -> None:
        if self.commits and self.commits[-1]._replace(buckets=1) == commit:
            return
        if commit.version < self.next_version():
            raise ValueError(f"{self.path} is already past version {commit.version}")
        if self.keys:
            if n_rows is None:
                df, n_rows = materialize_with_count(df)
            required_buckets = 1 << (n_rows // BUCKET_ROWS).bit_length()
            commit = commit._replace(buckets=min(required_buckets, MAX_BUCKETS))
        if commit.buckets > 1:
            df = df.withColumn(BUCKET, self._bucket(commit.buckets)).hint(
                "rebalance", BUCKET
            )
        write_table(
            df, self._folder(commit.version), BUCKET if commit.buckets > 1 else None
        )
        commit_type = "snapshot" if commit.is_snapshot else "changes"
        marker = f"{commit.version:012d}-{commit_type}.{commit.buckets}-{commit.label}"
        files.write_json(self.spark, files.join(self.path, "_commits", marker), {})
        self.commits.append(commit)

    def _folder(self, version: int) -> str:
        return files.join(self.path, f"version={version}")

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self.keys[0]), buckets).cast("int")

    def _touched_buckets(self, near: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in near.select(self._bucket(MAX_BUCKETS)).distinct().collect()
        ]

    def _read_version(
        self, commit: Commit, get_buckets: Callable[[], list[int]] | None
    ) -> DataFrame:
        folder = self._folder(commit.version)
        paths = [folder]
        if get_buckets and commit.buckets > 1:
            requested_partitions = {
                f"{BUCKET}={bucket % commit.buckets}" for bucket in get_buckets()
            }
            existing_partitions = requested_partitions.intersection(
                files.list_names(self.spark, folder)
            )
            paths = [files.join(folder, name) for name in sorted(existing_partitions)]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _newest_rows(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        numbered_dfs = (
            df.withColumn("version", lit(n)) for n, df in enumerate(version_dfs)
        )
        df = reduce(DataFrame.union, numbered_dfs)
        if len(version_dfs) == 1 or not self.keys:
            return df.drop("version")
        value_cols = [
            name for name in df.columns if name not in (*self.keys, "version")
        ]
        return df.groupBy(*self.keys).agg(
            *(max_by(c, "version").alias(c) for c in value_cols)
        )

    def _overlay(self, base: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = (
            base.join(changes_df, list(self.keys), "left_anti") if self.keys else base
        )
        return unchanged_df.unionByName(changes_df).select(*base.columns)


def _parse_marker(name: str) -> Commit:
    version, layout, label = name.split("-", 2)
    commit_type, _, buckets = layout.partition(".")
    return Commit(int(version), commit_type == "snapshot", label, int(buckets or 1))
