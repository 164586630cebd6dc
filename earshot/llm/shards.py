"""A corpus dealt into shards of bounded size, and counting across them.

Operators that look at every word would drown in a shuffle of one row per word. Here each shard
combines its own entries, and sends them as packed arrays of some eight bytes an entry. Only what is
notable comes back. A hot key costs one entry per shard, however often it occurs.

With very many shards, a packet from each to every bucket would be nearly empty. The entries then
travel through relays, which combine those of some shards for some buckets. The totals are the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from earshot.llm.storage import store, materialize_with_metric
from earshot.llm.words import run_starts
from earshot.models.cells import choose_cell_count
from earshot.operators.skew import join_lookup

SHARD = "shard"
SHARD_BYTES = 4 << 20
SHARDS_PER_TASK = 8

# The most buckets that a shard writes to directly.
MAX_FAN_OUT = 30_000

# What a row costs besides its content, so that shards of empty texts are bounded too.
ROW_BYTES = 200

# The repeats of one row are spread out if they would take more than this share of a shard.
MAX_REPEAT_SHARE = 0.25

# Stands for "more than one tag"; real tags are odd.
CONFLICT_TAG = 2

_HALF_BITS = np.uint64(32)
_PACKET_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        SHARD: pa.int32(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)

Entries = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Aggregator:
    """How the values of a key combine, given where its run starts, and which totals matter."""

    dtype: type
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    is_notable: Callable[[np.ndarray], np.ndarray]


def _merge_tags(tags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    least = np.minimum.reduceat(tags, starts)
    most = np.maximum.reduceat(tags, starts)
    return np.where(least == most, least, np.uint32(CONFLICT_TAG))


# Finds the keys that occur with different tags.
CONFLICT_AGGREGATOR = Aggregator(
    np.uint32, _merge_tags, lambda tags: tags == CONFLICT_TAG
)


def hashes_to_tags(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _HALF_BITS).astype(np.uint32) | np.uint32(1)


def row_key() -> Column:
    """Tells the rows of a document table apart, even if ids are null or repeated."""
    return xxhash64("doc_id", "text")


@dataclass(frozen=True)
class Shards:
    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame, key: Column, n_bytes: Column) -> Shards:
        """Deal the rows by a hashed ``key`` into shards of about ``SHARD_BYTES``."""
        (total,) = rows.agg(_estimate_total_bytes(n_bytes)).first()
        return cls._sized(rows, key, total)

    @classmethod
    def of_documents(cls, docs: DataFrame) -> Shards:
        """Shards of ``doc_id``, ``text`` and ``row_key``. Copies of a text spread like any rows.

        No hash tells the repeats of a whole row apart. Where there are many, they are numbered and
        stored, so that they spread too and lie in the same shards in every pass.
        """
        rows = docs.select(
            col("doc_id").cast("long"), "text", row_key().alias("row_key")
        )
        seen = Observation()
        cost = _estimate_total_bytes(octet_length("text"))
        costs = rows.groupBy("row_key").agg(
            F.count("*").alias("repeats"), cost.alias("cost")
        )
        is_heavy = (col("repeats") > 1) & (col("cost") > MAX_REPEAT_SHARE * SHARD_BYTES)
        heavy = (
            costs.observe(seen, F.sum("cost").alias("total"))
            .where(is_heavy)
            .select("row_key")
        )
        heavy, n_heavy = materialize_with_metric(heavy, F.count("*"))
        if not n_heavy:
            return cls._sized(rows, col("row_key"), seen.get["total"])
        repeats, others = (
            join_lookup(rows, heavy, "row_key", how) for how in ("semi", "anti")
        )
        numbered = store(
            repeats.withColumn(SHARD, xxhash64(monotonically_increasing_id()))
        )
        keyed = others.withColumn(SHARD, col("row_key")).unionByName(numbered)
        return cls._sized(keyed, col(SHARD), seen.get["total"])

    @classmethod
    def _sized(cls, rows: DataFrame, key: Column, total_bytes: int | None) -> Shards:
        count = max(1, math.ceil((total_bytes or 0) / SHARD_BYTES))
        return cls(rows.withColumn(SHARD, pmod(key, lit(count)).cast("int")), count)

    def apply(
        self, function: Callable[[pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        grouped = self._dealt(self.rows)
        columns = from_arrow_schema(schema)
        return grouped.applyInArrow(
            lambda shard: _release_memory(function(shard)), columns
        )

    def apply_with(
        self,
        messages: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Join each shard to the ``messages`` with its number, and call ``function`` on both."""
        paired = self._dealt(self.rows).cogroup(self._dealt(messages))
        columns = from_arrow_schema(schema)
        return paired.applyInArrow(
            lambda own, sent: _release_memory(function(own, sent)), columns
        )

    def tally(
        self, entries: Callable[[pa.Table], Entries], tally: Aggregator
    ) -> DataFrame:
        """Total the 64-bit keys and values of all shards. Returns messages for ``look_up``.

        A key is known by its bucket and its lower half. Buckets grow in number with the data, so at
        any size fewer than one key in a thousand shares its total with another. Callers must
        therefore be right, if slower, when a total is too high.
        """
        if self.count <= MAX_FAN_OUT:
            return self._tally_directly(entries, tally)
        buckets = self.count
        fan_out = math.isqrt(self.count)

        def send(shard: pa.Table) -> pa.Table:
            keys, totals = _reduce_by_key(*entries(shard), tally)
            part = _compress_keys(keys, fan_out) >> _HALF_BITS
            number = shard[SHARD][0].as_py()
            cuts = run_starts(part)
            return _build_packets(
                number, part[cuts] + number - number % fan_out, keys, totals, cuts
            )

        def received(relay: pa.Table) -> Entries:
            return (
                unpack(relay["keys"], np.uint64)[0],
                unpack(relay["values"], tally.dtype)[0],
            )

        def hand_back(relay: pa.Table, messages: pa.Table) -> pa.Table:
            keys, packet = unpack(relay["keys"], np.uint64)
            totals = lookup_totals(messages, keys, buckets, tally)
            return _build_replies(
                relay, packet, _compress_keys(keys, buckets), totals, tally
            )

        relays = Shards(self.apply(send, _PACKET_SCHEMA), self.count)
        return relays.apply_with(
            relays._tally_directly(received, tally), hand_back, _PACKET_SCHEMA
        )

    def _tally_directly(
        self, entries: Callable[[pa.Table], Entries], tally: Aggregator
    ) -> DataFrame:
        buckets = self.count

        def send(shard: pa.Table) -> pa.Table:
            keys, values = entries(shard)
            short, totals = _reduce_by_key(_compress_keys(keys, buckets), values, tally)
            cuts = run_starts(short >> _HALF_BITS)
            number = shard[SHARD][0].as_py()
            return _build_packets(
                number, short[cuts] >> _HALF_BITS, short.astype(np.uint32), totals, cuts
            )

        def answer(bucket: pa.Table) -> pa.Table:
            lower, packet = unpack(bucket["keys"], np.uint32)
            order = np.argsort(lower)
            starts = run_starts(lower[order])
            totals, _ = unpack(bucket["values"], tally.dtype)
            combined = tally.combine(totals[order], starts)
            totals[order] = np.repeat(combined, np.diff(starts, append=len(lower)))
            short = np.uint64(bucket[SHARD][0].as_py()) << _HALF_BITS | lower.astype(
                np.uint64
            )
            return _build_replies(bucket, packet, short, totals, tally)

        return Shards(self.apply(send, _PACKET_SCHEMA), buckets).apply(
            answer, _PACKET_SCHEMA
        )

    def _dealt(self, rows: DataFrame) -> GroupedData:
        """Deal the shards to the tasks in turn; hashing would overload some task."""
        n_tasks = choose_cell_count(rows.sparkSession, self.count, 1, SHARDS_PER_TASK)
        return rows.repartitionById(max(2, n_tasks), SHARD).groupBy(SHARD)


def lookup_totals(
    messages: pa.Table, keys: np.ndarray, n_shards: int, tally: Aggregator
) -> np.ndarray:
    """The totals of keys that this shard sent to ``Shards.tally``; 0 where they are not notable."""
    known, _ = unpack(messages["keys"], np.uint64)
    totals = np.zeros(len(keys), tally.dtype)
    if len(known):
        short = _compress_keys(keys, n_shards)
        by_known = np.argsort(known)
        by_short = np.argsort(short)
        nearest = by_known.take(
            np.searchsorted(known[by_known], short[by_short]), mode="clip"
        )
        found = known[nearest] == short[by_short]
        totals[by_short[found]] = unpack(messages["values"], tally.dtype)[0][
            nearest[found]
        ]
    return totals


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary column, end to end, and the row that each is from."""
    blobs = column.to_pylist()
    sizes = (
        np.array([len(blob) for blob in blobs], np.int64) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(bytearray().join(blobs), dtype), np.repeat(
        np.arange(len(blobs)), sizes
    )


def _estimate_total_bytes(n_bytes: Column) -> Column:
    return F.sum(greatest(n_bytes, lit(0)) + ROW_BYTES)


def _release_memory(result: pa.Table) -> pa.Table:
    """Give back a shard's working memory, which an idle worker would otherwise keep."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return result


def _compress_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (
        (keys >> _HALF_BITS) * np.uint64(buckets)
    ) >> _HALF_BITS << _HALF_BITS | keys.astype(np.uint32)


def _reduce_by_key(keys: np.ndarray, values: np.ndarray, tally: Aggregator) -> Entries:
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], tally.combine(values[order], starts)


def _build_replies(
    received: pa.Table,
    packet: np.ndarray,
    short: np.ndarray,
    totals: np.ndarray,
    tally: Aggregator,
) -> pa.Table:
    """Tell the sender of each packet its notable totals."""
    notable = np.flatnonzero(tally.is_notable(totals))
    cuts = run_starts(packet[notable])
    askers = received["sender"].to_numpy()[packet[notable[cuts]]]
    return _build_packets(
        received[SHARD][0].as_py(), askers, short[notable], totals[notable], cuts
    )


def _build_packets(
    sender: int,
    receivers: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    cuts: np.ndarray,
) -> pa.Table:
    def packed(numbers: np.ndarray) -> pa.Array:
        offsets = (np.append(cuts, len(numbers)) * numbers.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(numbers)]
        return pa.Array.from_buffers(pa.binary(), len(cuts), buffers)

    heads = np.full(len(cuts), sender, np.int32), receivers.astype(np.int32)
    return pa.table([*heads, packed(keys), packed(values)], schema=_PACKET_SCHEMA)
