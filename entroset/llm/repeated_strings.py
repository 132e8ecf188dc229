"""Removal of byte strings that stand in an earlier place already.

The result is that of a suffix array over all texts: a byte goes if it lies in a
string of the given length whose equal stands before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import text_arrays as ta
from .repeats import Elements, covered, keyed, repeated_spans, with_spans


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ta.utf8_buffer(column)
    return ta.byte_values(data), offsets


def _kept(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        data, at = ta.utf8_buffer(part.column("text"))
        gone = covered(part, at, length)
        before = np.concatenate([[0], np.cumsum(gone)])
        starts = gone.copy()  # of removed runs; a text's first byte starts a new one
        starts[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(gone)), at)
        runs = np.concatenate([[0], np.cumsum(starts)])
        kept = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [
            None, pa.py_buffer(at - before[at]), pa.py_buffer(data[~gone].tobytes())]).cast(pa.binary())
        yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(at)), pa.array(np.diff(before[at])),
                               pa.array(np.diff(runs[at])), kept],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Drop every byte inside a string of ``length`` bytes that starts earlier too.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one; overlaps count, and what is removed elsewhere does not matter.
    Returns a row for each document row: doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept (the remaining UTF-8 bytes, which may begin
    or end inside a character).

    Null texts are empty.  Rows that share a doc_id are compared by position
    alone; rows without one come after all others."""
    texts = keyed(documents)
    cut = Elements(_bytes, length, seed=max(length // 5, 1), within=True)
    return with_spans(texts, repeated_spans(texts, cut)).mapInArrow(
        lambda batches: _kept(batches, length),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
