"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Which bytes belong to words. All bytes of a non-ASCII character do.
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# The increment and multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

SLICE_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_A
    values = (values ^ (values >> np.uint64(27))) * MIX_B
    return values ^ (values >> np.uint64(31))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, end to end."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as UTF-8; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch between rows into parts of about ``SLICE_BYTES``, which bounds working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = run_starts(sizes_to_bounds(sizes)[:-1] // SLICE_BYTES)[1:]
    for first, last in pairwise([0, *cuts, len(texts)]):
        yield texts[first:last]


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` begins at byte ``offsets[t]`` and has the words from ``bounds[t]`` to
    ``bounds[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: list[bytes],
        letters: np.ndarray = NON_WHITESPACE,
        lower: bool = False,
    ) -> TokenizedTexts:
        """Words are the runs of ``letters``. ``lower`` changes A to Z and nothing else."""
        data = b" ".join([b"", *texts, b" " * 8])
        data = data.lower() if lower else data
        offsets = 1 + sizes_to_bounds(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        inside = np.frombuffer(data.translate(letters.tobytes()), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        edges = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, read eight bytes at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read(at: np.ndarray, ends: np.ndarray) -> np.ndarray:
            left = (ends - at).astype(np.uint64)
            unused = np.uint64(64) - np.uint64(8) * np.minimum(left, np.uint64(8))
            return mix64(mix64(eights[at] << unused) + left * GOLDEN)

        hashes = read(self.starts, self.ends)
        long = np.flatnonzero(self.ends - self.starts > 8)
        more = (self.ends[long] - self.starts[long] - 1) // 8
        word = np.repeat(long, more)
        np.add.at(
            hashes,
            word,
            read(self.starts[word] + 8 * concat_ranges(1, more), self.ends[word]),
        )
        return hashes

    def byte_span(self, text: int, first: int, last: int) -> tuple[int, int]:
        """Where a text's words ``first`` to ``last - 1`` lie in its bytes."""
        word, byte = self.bounds[text], self.offsets[text]
        return int(self.starts[word + first] - byte), int(
            self.ends[word + last - 1] - byte
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` hashes, in their order."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for shift in range(width):
        total *= GOLDEN
        total += hashes[shift : shift + count]
    return mix64(total)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Unite half-open spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """The text without some ordered, disjoint spans of bytes."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))
