"""Vectorised helpers over text columns: words, hashes and windows of whole
Arrow batches as numpy arrays, without a Python loop over characters.

A text column is seen as one run of UTF-8 bytes with the offsets of its values;
words are spans of that run.  All hashes are 64 bits wide and depend on content
alone, so equal spans have equal hashes in every document, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is handled in slices of about this many bytes (a longer text is one slice).
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix finaliser)."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + _BASE) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)
_powers = {1: (np.ones(1, np.uint64), np.ones(1, np.uint64))}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for exponents 0..n-1."""
    size = max(_powers)
    if size < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers.clear()
        _powers[size] = tuple(tables)
    up, down = _powers[size]
    return up, down


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for every pair of bounds."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its values; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, bounds, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``slice_bytes`` of text each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + slice_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


#: Bytes between words: white space alone.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes between words: every ASCII character but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the word offsets of the values.

    Words are the longest runs of bytes outside ``breaks``; none crosses from
    one value into the next."""
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = inside & edge[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & edge[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """Bytes as well-spread 64-bit values, for hashing runs of bytes."""
    return _BYTE_VALUES[data]


def windows(offsets: np.ndarray, width: int, short: bool = False
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all windows of ``width`` elements inside the values
    bounded by ``offsets``, and the window offsets of the values.  With
    ``short``, a value of fewer elements, but not none, is one window."""
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - width + 1, 0)
    if short:
        counts = np.where((sizes > 0) & (counts == 0), 1, counts)
    at = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(at[-1]) + np.repeat(offsets[:-1] - at[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(offsets[1:], counts))
    return starts, ends, at
