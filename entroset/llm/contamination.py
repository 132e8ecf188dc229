"""Benchmark passages inside documents: a prefix-filtered containment join.

Every benchmark item is cut into windows of a few words.  A document holds a
window only if it holds the window's rarest word, so that word alone is looked
up; a match gives the one place where the window could lie.  Windows that would
reach over the document's ends are dropped, and the others are compared word by
word.  How rare a word is comes from counts over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .storage import stored

#: Benchmark text joined in one pass over the documents; more takes more passes.
BLOCK_BYTES = 32 << 20


class WindowIndex(NamedTuple):
    """Distinct benchmark windows in the order of their rarest words."""

    rarest: np.ndarray    #: hash of the rarest word
    position: np.ndarray  #: where it stands in the window
    length: np.ndarray    #: words of the window
    words: np.ndarray     #: word hashes, one row for each window
    item_at: np.ndarray   #: offsets into ``items``
    items: np.ndarray     #: item numbers of each window


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words of letters, digits and non-ASCII characters, as hashes."""
    data, offsets = ta.utf8_buffer(column)
    data = ta.LOWER[data]
    starts, ends, at = ta.word_spans(data, offsets, ta.PUNCTUATION)
    return ta.word_hashes(data, starts, ends), at


def window_index(words: np.ndarray, at: np.ndarray, counts: dict[int, int], width: int) -> WindowIndex:
    """Index the windows of items whose word hashes are ``words[at[i]:at[i + 1]]``."""
    starts, ends, item_at = ta.windows(at, width, short=True)
    items = np.repeat(np.arange(len(at) - 1), np.diff(item_at))
    prints = ta.span_hashes(words, starts, ends)
    order = np.lexsort((items, prints))
    _, first = np.unique(prints[order], return_index=True)
    one = order[first]
    length = (ends - starts)[one]
    table = np.zeros((len(one), width), np.uint64)
    rarity = np.full((len(one), width), np.iinfo(np.int64).max)
    frequency = np.array([counts.get(int(w), 0) for w in words], np.int64)
    for i in range(width):
        has = length > i
        table[has, i] = words[starts[one][has] + i]
        rarity[has, i] = frequency[starts[one][has] + i]
    position = rarity.argmin(axis=1)
    rarest = table[np.arange(len(one)), position]
    by_word = np.argsort(rarest, kind="stable")
    bounds = np.append(first, len(order))
    groups = [items[order[bounds[i]:bounds[i + 1]]] for i in by_word]
    return WindowIndex(rarest[by_word], position[by_word], length[by_word], table[by_word],
                       np.concatenate([[0], np.cumsum([len(g) for g in groups], dtype=np.int64)]),
                       np.concatenate(groups) if groups else items)


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(vocabulary) + 1, np.int64)
    for part in ta.slices(batches):
        words, _ = _words(part.column("text"))
        at = np.searchsorted(vocabulary, words)
        at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != words] = len(vocabulary)
        totals += np.bincount(at, minlength=len(totals))
    yield pa.record_batch([pa.array(vocabulary.view(np.int64)), pa.array(totals[:-1])], names=["word", "n"])


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one run after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def occurrences(words: np.ndarray, at: np.ndarray, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """First words and index rows of all windows that occur in the documents."""
    low, high = (np.searchsorted(index.rarest, words, side) for side in ("left", "right"))
    where = np.flatnonzero(high > low)
    counts = (high - low)[where]
    window = np.repeat(low[where], counts) + _spread(counts)
    place = np.repeat(where, counts)
    document = np.searchsorted(at, place, "right") - 1
    start = place - index.position[window]
    fits = (start >= at[document]) & (start + index.length[window] <= at[document + 1])
    start, window = start[fits], window[fits]
    for i in range(index.words.shape[1]):
        beyond = index.length[window] <= i
        same = beyond | (words[np.where(beyond, 0, start + i)] == index.words[window, i])
        start, window = start[same], window[same]
    return start, window


def _mark(batches: Iterator[pa.RecordBatch], index: WindowIndex, item_ids: list[int | None],
          last: bool) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        words, at = _words(part.column("text"))
        start, window = occurrences(words, at, index)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + index.length[window], -1)
        hit = np.cumsum(edges[:-1]) > 0
        document = np.searchsorted(at, start, "right") - 1
        runs = np.diff(index.item_at)[window]
        found = np.unique(np.stack([np.repeat(document, runs), index.items[
            np.repeat(index.item_at[window], runs) + _spread(runs)]]), axis=1)
        items = [set(x or ()) for x in part.column("item_ids").to_pylist()]
        for row, item in found.T.tolist():
            if item_ids[item] is not None:
                items[row].add(item_ids[item])
        hits = []
        for row, before in enumerate(part.column("hits").to_pylist()):
            now = np.packbits(hit[at[row]:at[row + 1]])
            hits.append((now | np.frombuffer(before, np.uint8) if before else now).tobytes())
        n_hit = [int.from_bytes(x, "little").bit_count() for x in hits]
        yield pa.record_batch([
            part.column("doc_id"), pa.nulls(part.num_rows, pa.string()) if last else part.column("text"),
            pa.array(np.diff(at)), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()),
            pa.array([sorted(x) for x in items], pa.list_(pa.int64()))],
            names=["doc_id", "text", "n_words", "n_hit", "hits", "item_ids"])


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which words of each document lie inside a benchmark window, and whose.

    A window is ``width`` consecutive words of an item; a shorter item is one
    window.  Returns a row for each document row: doc_id, n_words, n_hit (words
    inside any occurrence of a window), hits (those words as packed bits) and
    item_ids (sorted ids of the items with an occurring window).

    Null and empty texts have no words and no windows.  An item without an id
    still marks words but is not listed; items that repeat an id count as one."""
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / block_bytes) or 1
    marked = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hits"),
        F.lit(None).cast("array<long>").alias("item_ids"))
    schema = marked.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        words, at = _words(pa.array([r.text for r in rows], pa.string()))
        vocabulary = np.unique(words)
        counts = {}
        if len(vocabulary):
            counts = {r.word % 2**64: r.n for r in documents.select(F.col("text").cast("string")).mapInArrow(
                lambda batches, v=vocabulary: _count(batches, v), "word long, n long")
                .groupBy("word").agg(F.sum("n").alias("n")).collect()}
        shared = spark.sparkContext.broadcast(
            (window_index(words, at, counts, width), [r.item_id for r in rows]))
        last = block == blocks - 1
        marked = marked.mapInArrow(lambda batches, s=shared, e=last: _mark(batches, *s.value, e), schema)
        if not last:
            marked = stored(marked, "marked")
    return marked.drop("text")
