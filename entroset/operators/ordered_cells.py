"""Greedy search over order-sensitive cell keys, for checking results of the
original program.

The library's miners key a row's cell by *which* prefix features it holds.
The original program keys it by the prefix features it holds *in the row's
own order*, repeats included, and derives a candidate's absent counts by
subtracting from the parent cell with the same key.  A row that lists the
prefix in another order than it was selected therefore opens a new cell that
is never subtracted from its parent, and an item repeated in a row counts once
per occurrence: cell counts can add up to more than the number of rows, and
the scores differ from the true joint entropy.  This module reproduces those
counts as Spark jobs.  With ``N`` rows, prefix ``X`` and parent cells ``P``
(the first round's only parent cell is ``[]`` holding all ``N`` rows):

* a row's *projection* ``K`` is its items that belong to ``X``, in row order,
  repeats kept;
* every occurrence of a candidate ``f`` in a row with projection ``K`` adds
  one to the present cell ``K+[f]``;
* every parent cell ``K`` gives the absent cell ``K`` with
  ``P[K] − present[K+[f]]``;
* a present cell whose ``K`` is no parent cell keeps its count and has no
  absent partner;
* the score is ``−Σ (c/N)·ln(c/N)`` over the cells with a positive count;
* the winner's cells are the next round's parent cells.

Cells with a count of zero or less never contribute to a score, so only
positive cells are carried from round to round.  Ties are broken as in the
rest of the library: score rounded to 9 places, then the lowest rank; a round
in which every score is 0 takes the lowest remaining rank.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.entropy import score
from ..functions.text import space_pieces
from ..sources.state import load_state, save_state
from .mining import validate_k
from .text import sized_side

log = logging.getLogger(__name__)

#: Parent-cell tables with at most this many rows are broadcast.
PARENT_BROADCAST_ROWS = 1 << 20

RANKS = T.ArrayType(T.LongType())
CELL_SCHEMA = T.StructType([
    T.StructField("proj", RANKS),
    T.StructField("c", T.LongType()),
])


def encode_in_line_order(lines: DataFrame, vocab: DataFrame, n_features: int,
                         tid: str = "line_id", line: str = "line") -> DataFrame:
    """``tid`` and ``ranks``: the ranks of the feature-list members among a
    line's space-separated pieces, in line order with repeats.  A line holding
    no feature (a blank line included) keeps an empty array."""
    occ = lines.select(F.col(tid).cast("long").alias("tid"),
                       F.posexplode_outer(space_pieces(F.col(line))).alias("pos", "item"))
    side = sized_side(vocab.select("item", F.col("rank").cast("long").alias("rank")),
                      n_rows=n_features)
    pairs = occ.join(side, "item", "left")
    agg = pairs.groupBy("tid").agg(
        F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct("pos", "rank"))))
        .alias("_r"))
    return agg.select("tid", F.col("_r.rank").alias("ranks"))


def _h(count: Column, n_rows: int) -> Column:
    """One cell's term ``−(c/N)·ln(c/N)``; 0 for a count of zero or less."""
    p = count.cast("double") / F.lit(float(n_rows))
    return F.when(count > 0, -p * F.log(p)).otherwise(F.lit(0.0))


def _prefix_literal(prefix: list[int]) -> Column:
    return F.array(*[F.lit(int(r)) for r in prefix]).cast(RANKS)


def present_counts(rows: DataFrame, prefix: list[int]) -> DataFrame:
    """``(proj, rank, c1)``: occurrences of every non-prefix feature per row
    projection.  The projection is computed once per row, before the explode;
    partial aggregation combines hot keys before the shuffle."""
    pre = _prefix_literal(prefix)
    split = rows.select(
        F.filter("ranks", lambda r: F.array_contains(pre, r)).alias("proj"),
        F.filter("ranks", lambda r: ~F.array_contains(pre, r)).alias("rest"))
    return (
        split.select("proj", F.explode_outer("rest").alias("rank")).where(F.col("rank").isNotNull())
        .groupBy("proj", "rank").agg(F.count(F.lit(1)).alias("c1"))
    )


def _winner_counts(rows: DataFrame, prefix: list[int], winner: int) -> DataFrame:
    """``(proj, c1)`` of one feature: a pass over the rows that hold it."""
    pre = _prefix_literal(prefix)
    w = F.lit(int(winner)).cast("long")
    held = rows.where(F.array_contains("ranks", w))
    return (
        held.select(F.filter("ranks", lambda r: F.array_contains(pre, r)).alias("proj"),
                    F.size(F.filter("ranks", lambda r: r == w)).alias("occ"))
        .groupBy("proj").agg(F.sum("occ").cast("long").alias("c1"))
    )


def _sized_parent(parent: DataFrame, n_cells: int) -> DataFrame:
    return F.broadcast(parent) if n_cells <= PARENT_BROADCAST_ROWS else parent


def score_round(rows: DataFrame, vocab: DataFrame, n_rows: int, prefix: list[int],
                parent: DataFrame, n_cells: int, base: float) -> tuple[int, float]:
    """The best next feature ``(rank, score)`` given the parent cells.

    A feature's score is the parent cells' own terms (``base``) plus, for every
    present cell it opens, that cell's term and — when the projection is a
    parent cell — the change of the parent's term into the absent remainder.
    Features no row holds score ``base``."""
    counts = present_counts(rows, prefix)
    joined = counts.join(_sized_parent(parent, n_cells), "proj", "left")
    delta = _h(F.col("c1"), n_rows) + F.when(
        F.col("c").isNotNull(),
        _h(F.col("c") - F.col("c1"), n_rows) - _h(F.col("c"), n_rows)).otherwise(F.lit(0.0))
    sums = joined.groupBy("rank").agg(F.sum(delta).alias("s"))
    remaining = vocab.select(F.col("rank").cast("long").alias("rank")).where(
        ~F.col("rank").isin([int(r) for r in prefix]))
    scored = remaining.join(sums, "rank", "left").select(
        "rank", (F.lit(float(base)) + F.coalesce(F.col("s"), F.lit(0.0))).alias("entropy"))
    top = scored.orderBy(score(F.col("entropy")).desc(), F.col("rank").asc()).limit(1).collect()
    if not top:
        raise ValueError("no feature left to add")
    return int(top[0]["rank"]), float(top[0]["entropy"])


def next_cells(rows: DataFrame, prefix: list[int], parent: DataFrame, n_cells: int,
               winner: int) -> DataFrame:
    """The winner's positive cells: its present cells ``K+[w]`` and the absent
    remainders of the parent cells."""
    wc = _winner_counts(rows, prefix, winner)
    present = wc.select(
        F.concat(F.col("proj"), F.array(F.lit(int(winner)).cast("long"))).alias("proj"),
        F.col("c1").alias("c"))
    absent = (
        parent.join(wc, "proj", "left")
        .select("proj", (F.col("c") - F.coalesce(F.col("c1"), F.lit(0))).alias("c"))
        .where(F.col("c") > 0)
    )
    return present.unionByName(absent)


def _first_cells(spark: SparkSession, n_rows: int) -> DataFrame:
    return spark.createDataFrame([([], int(n_rows))], CELL_SCHEMA)


def _cell_stats(parent: DataFrame, n_rows: int) -> tuple[int, int, float]:
    r = parent.agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum("c"), F.lit(0)).alias("total"),
                   F.coalesce(F.sum(_h(F.col("c"), n_rows)), F.lit(0.0)).alias("h")).first()
    return int(r["n"]), int(r["total"]), float(r["h"])


def mine_greedy_ordered(rows: DataFrame, n_rows: int, vocab: DataFrame, k: int,
                        state_path: str) -> list[tuple]:
    """Greedy search with order-sensitive cells over ``rows`` (``tid``,
    ``ranks`` as from :func:`encode_in_line_order`) and the ranked ``vocab``.

    Returns ``(step, rank, entropy, gain, n_cells, cell_total)`` per round,
    where ``n_cells``/``cell_total`` count the winner's positive cells and
    their sum (which can exceed ``n_rows``).  Every round's cells are written
    as a new table under ``state_path`` (a shared folder), which also cuts the
    lineage; with the progress file there, a restarted run resumes after the
    last finished round.
    """
    spark = rows.sparkSession
    n_features = vocab.count()
    validate_k(k, n_features)
    if n_rows == 0:
        raise ValueError("no transactions to mine")
    state = load_state(spark, state_path) or {"trace": [], "cells": None}
    trace = [tuple(r) for r in state["trace"]]
    prefix = [int(r[1]) for r in trace]
    parent = (spark.read.schema(CELL_SCHEMA).parquet(state["cells"]) if state["cells"]
              else _first_cells(spark, n_rows))
    n_cells, _, base = _cell_stats(parent, n_rows)
    for step in range(len(trace) + 1, k + 1):
        winner, entropy = score_round(rows, vocab, n_rows, prefix, parent, n_cells, base)
        path = f"{state_path.rstrip('/')}/cells-{step:04d}-{uuid.uuid4().hex}"
        next_cells(rows, prefix, parent, n_cells, winner).write.parquet(path)
        parent = spark.read.schema(CELL_SCHEMA).parquet(path)
        n_cells, total, h = _cell_stats(parent, n_rows)
        prev = trace[-1][2] if trace else 0.0
        trace.append((step, winner, h, h - prev, n_cells, total))
        prefix.append(winner)
        base = h
        save_state(spark, state_path, step, {"trace": [list(t) for t in trace], "cells": path})
        log.info("ordered-cell round %d: rank %d, %d cells, score %.6f (scan %.6f)",
                 step, winner, n_cells, h, entropy)
    return trace[:k]
