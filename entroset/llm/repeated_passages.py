"""Removal of passages that an earlier document holds already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import text_arrays as ta
from .repeats import Elements, covered, keyed, repeated_spans, with_spans


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ta.utf8_buffer(column)
    starts, ends, at = ta.word_spans(data, offsets, ta.WHITE_SPACE)
    return ta.word_hashes(data, starts, ends), at


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        words = [(text or "").encode().split() for text in part.column("text").to_pylist()]
        at = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
        gone = covered(part, at, window)
        kept = [b" ".join([w for w, g in zip(own, gone[at[i]:at[i + 1]].tolist()) if not g]).decode()
                for i, own in enumerate(words)]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[at])
        yield pa.record_batch([part.column("doc_id"), pa.array(np.diff(at)), pa.array(removed), pa.array(kept, pa.string())],
                              names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Drop the words of every passage that stands in an earlier document too.

    A word goes if some ``window`` consecutive words around it also occur in a
    document with a smaller doc_id, whatever is removed there.  Returns a row for
    each document row: doc_id, n_words, n_removed and kept (the remaining words,
    joined by single spaces).

    Null and empty texts have no words.  Rows that share a doc_id never remove
    each other's words; rows without one come after all others and do not
    remove each other's words either."""
    texts = keyed(documents)
    cut = Elements(_words, window, seed=max(window * 2 // 5, 1), within=False)
    return with_spans(texts, repeated_spans(texts, cut)).mapInArrow(
        lambda batches: _kept(batches, window), "doc_id long, n_words long, n_removed long, kept string")
