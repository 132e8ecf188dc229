"""Exact nearest vectors by integer inner product, with block-wise pruning.

The candidates are read in blocks of similar vectors.  The largest and smallest value of every
component in a block bound the score that any of its vectors can reach.  Each
query visits blocks from the highest bound down and stops when no bound reaches
its k-th best score, so no result is lost.  How many blocks are left out depends on the
vectors: most of them if vectors form clusters, none if they point anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Queries searched for in one pass over the candidates.
QUERY_ROWS = 1 << 14
BLOCK_ROWS = 512

_LEAST = -np.iinfo(np.int64).max


def _matrix(column: pa.Array, scale: int) -> np.ndarray:
    """Lists of numbers as integer rows, shorter ones filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), int(sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(
        column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return rows


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products over the components that both sides have."""
    n = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :n], rows[:, :n]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * n
    if largest < 2**53:  # doubles are exact up to there, and much faster
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _by_likeness(rows: np.ndarray, block_rows: int) -> np.ndarray:
    """An order of the rows in which those nearest to the same one of some rows follow each other.

    Those rows are spread evenly over all, one for each block; whichever they are, only the
    number of blocks left out later depends on them."""
    centres = rows[::block_rows].astype(np.float64)
    half = (centres * centres).sum(axis=1) / 2
    return np.argsort(np.argmax(rows.astype(np.float64) @ centres.T - half, axis=1), kind="stable")


class TopScores:
    """The k best candidates seen so far for every query."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self._queries, self._k = query_ids, queries, k
        self._high, self._low = np.maximum(queries, 0), np.minimum(queries, 0)
        self.n_scored = 0
        self.scores = np.full((len(queries), k), _LEAST)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _score(self, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = _products(self._queries[queries], rows)
        self.n_scored += scores.size
        scores[self.query_ids[queries][:, None] == ids] = _LEAST
        kth = self.scores[queries, -1]
        if scores.shape[1] > self._k:
            kth = np.maximum(kth, np.partition(scores, -self._k, axis=1)[:, -self._k])
        row, column = np.nonzero((scores >= kth[:, None]) & (scores > _LEAST))
        touched = np.unique(row)
        old = np.repeat(touched, self._k)
        row, score, found = (np.concatenate(x) for x in (
            (old, row), (self.scores[queries[touched]].ravel(), scores[row, column]),
            (self.ids[queries[touched]].ravel(), ids[column])))
        order = np.lexsort((found, -score, row))
        row, score, found = row[order], score[order], found[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        best = nth < self._k
        self.scores[queries[row[best]], nth[best]] = score[best]
        self.ids[queries[row[best]], nth[best]] = found[best]

    def visit(self, ids: np.ndarray, rows: np.ndarray, block_rows: int = BLOCK_ROWS) -> None:
        """Score candidates, a block at a time, as far as their bounds demand."""
        order = _by_likeness(rows, block_rows)
        ids, rows = ids[order], rows[order]
        starts = range(0, len(rows), block_rows)
        tops = np.array([rows[s:s + block_rows].max(axis=0) for s in starts])
        floors = np.array([rows[s:s + block_rows].min(axis=0) for s in starts])
        bounds = _products(self._high, tops) + _products(self._low, floors)
        order = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(self._queries))
        for nth in range(len(starts)):
            block = order[active, nth]
            open_ = bounds[active, block] >= self.scores[active, -1]
            active, block = active[open_], block[open_]
            if not len(active):
                return
            for b in np.unique(block).tolist():
                at = slice(b * block_rows, (b + 1) * block_rows)
                self._score(active[block == b], ids[at], rows[at])


def _search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int,
            scale: int) -> Iterator[pa.RecordBatch]:
    top = TopScores(query_ids, queries, k)
    for batch in batches:
        if batch.num_rows:
            top.visit(batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"), scale))
    row, column = np.nonzero(top.scores > _LEAST)
    yield pa.record_batch([pa.array(x) for x in (
        top.query_ids[row], top.ids[row, column], top.scores[row, column])], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` best other vectors for every vector that ``is_query`` selects.

    Components x count as floor(scale * x), and the score is the inner product.
    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  Rows without an id or vector, or with a null or non-finite
    component, take no part; of rows that repeat an id, the smallest vector
    stands for it.  Vectors of unequal length are compared over the components
    that both have."""
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
              .where("vec_id is not null and size(embedding) > 0")
              .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    usable = stored(usable, "vectors")  # read once for the queries and once for each block of them
    queries = usable.where(is_query)
    blocks = ceil(queries.count() / query_rows) or 1
    found = None
    for block in range(blocks):
        held = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = vectors.sparkSession.sparkContext.broadcast(
            (held.column("vec_id").to_numpy(), _matrix(held.column("embedding"), scale)))
        part = usable.mapInArrow(lambda batches, s=shared: _search(batches, *s.value, k, scale),
                                 "query_id long, vec_id long, score long")
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
