"""Runs of elements (words or bytes) that occur in an earlier place as well.

Every window of a text has a seed: the least of all short runs inside it, by
hash.  Equal windows have equal seeds, so only texts that share a seed can share
a window.  Neighbouring windows with the same seed form one stretch.  Where all
stretches around a seed are equal, or an equal stretch came before, the match
extends over the whole stretch and one comparison settles all its windows.  A
new stretch around a known seed is where a match ends, or has been changed.  It
is cut into blocks of windows, at places counted from the seed, so that equal
windows lie in equal blocks.  If what all windows of a block have in common is
new, so are they; if the whole block came before, so did they.  Only the windows
of the other blocks, where a match ends, are compared one by one.

Matches are never listed as pairs of texts.  For each seed, stretch or window
only the earliest place is kept, by partial aggregation, so a passage that a
large share of all texts repeats costs no more than any other text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .storage import stored

#: Stands for a missing doc_id: such rows come last, so they never outrank another.
NO_ID = 2**63 - 1


#: Windows in a row, from element ``start`` on, that share the seed at ``place``.  Equal ``whole``: all
#: windows are equal.  Different ``core``: none are.
PIECES = "doc_id long, version int, core long, whole long, place int, start int, n int"


class Elements(NamedTuple):
    """How texts are cut, and how long the runs are that count."""

    of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]  #: hashes of all elements, and the texts' offsets
    window: int        #: elements of a window
    seed: int          #: elements of a seed
    within: bool       #: whether an earlier place in the same text counts too


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach:width - reach + n])


def _stretches(batches: Iterator[pa.RecordBatch], cut: Elements) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        values, offsets = cut.of(part.column("text"))
        starts, _, at = ta.windows(offsets, cut.window)
        if not len(starts):
            continue
        runs = np.arange(len(values) - cut.seed + 1)
        seeds = ta.span_hashes(values, runs, runs + cut.seed)
        # Hash above, place below: the minimum tells where the seed stands, the first one if it repeats.
        least = _least((seeds >> np.uint64(32) << np.uint64(32)) | runs.astype(np.uint64), cut.window - cut.seed + 1)
        place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        n = np.diff(np.append(first, len(starts)))
        text = np.searchsorted(at, first, "right") - 1
        begin = starts[first]
        prints = ta.span_hashes(values, begin, begin + n - 1 + cut.window)
        yield _pieces(part, text, seeds[place[first]], prints, place[first] - offsets[text], begin - offsets[text], n)


def _pieces(part: pa.RecordBatch, rows: np.ndarray, core: np.ndarray, whole: np.ndarray | None,
            place: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([
        *part.select(["doc_id", "version"]).take(pa.array(rows)).columns, pa.array(core.view(np.int64)),
        pa.nulls(len(rows), pa.int64()) if whole is None else pa.array(whole.view(np.int64)),
        *(pa.array(x.astype(np.int32)) for x in (place, start, n))],
        names=["doc_id", "version", "core", "whole", "place", "start", "n"])


def _blocks(batches: Iterator[pa.RecordBatch], cut: Elements, width: int) -> Iterator[pa.RecordBatch]:
    """The spans of every text in blocks of up to ``width`` windows.  Single windows have no ``whole``."""
    for part in ta.slices(batches):
        values, offsets = cut.of(part.column("text"))
        spans = part.column("spans")
        rows = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
        place, start, n = (spans.flatten().field(f).to_numpy().astype(np.int64) for f in ("place", "start", "n"))
        nearest = (place - start - n + 1) // width  # blocks are numbered from the seed backwards
        counts = (place - start) // width - nearest + 1
        number = np.arange(counts.sum()) + np.repeat(nearest - np.cumsum(counts) + counts, counts)
        rows, place, start, n = (np.repeat(x, counts) for x in (rows, place, start, n))
        last = place - number * width
        first = last - width + 1
        core = ta.span_hashes(values, offsets[rows] + last, offsets[rows] + first + cut.window)
        first, last = np.maximum(first, start), np.minimum(last, start + n - 1)
        whole = None if width == 1 else ta.span_hashes(
            values, offsets[rows] + first, offsets[rows] + last + cut.window)
        yield _pieces(part, rows, core, whole, place, first, last - first + 1)


def keyed(documents: DataFrame) -> DataFrame:
    """Texts with the key that tells apart rows which share a doc_id."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("version", F.hash("text"))


def _by_text(spans: DataFrame, *columns: str) -> DataFrame:
    return spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*columns)).alias("spans"))


def repeated_spans(texts: DataFrame, cut: Elements) -> DataFrame:
    """For each text of ``keyed`` documents, the windows that occur earlier.

    Returns doc_id, version and spans, a list of (start, n): n windows in a row,
    from element ``start`` on, each equal to a window of an earlier place.
    Texts without such windows have no row."""
    later = "doc_id > first.doc_id" + (" or doc_id = first.doc_id and start > first.start" if cut.within else "")
    shared = "n > 1" if cut.within else "last > first.doc_id"
    earliest = F.min(F.struct("doc_id", "start")).alias("first")
    columns = ["doc_id", "version", "place", "start", "n"]

    def matches(pieces: DataFrame) -> DataFrame:
        """Pieces that came before, and with ``whole`` those that may have in part."""
        # Stored, so that the join deals out both sides anew and can split a common core.
        cores = stored(pieces.groupBy("core").agg(
            earliest, F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"),
            F.min("whole").eqNullSafe(F.max("whole")).alias("alike")).where(shared).select("core", "first", "alike"), "cores")
        return pieces.join(cores, "core").where(f"not alike or {later}").select(
            *columns, F.expr("if(alike, null, whole)").alias("whole"))

    def blocks(spans: DataFrame, width: int) -> DataFrame:
        return stored(texts.join(_by_text(spans, "place", "start", "n"), ["doc_id", "version"])
                      .select("doc_id", "version", "text", "spans")
                      .mapInArrow(lambda batches: _blocks(batches, cut, width), PIECES), "blocks")

    pieces = stored(texts.mapInArrow(lambda batches: _stretches(batches, cut), PIECES), "stretches")
    found = []
    for width in (isqrt(cut.window - cut.seed + 1), 1):
        matched = stored(matches(pieces), "matched")
        # A piece that came before as a whole is settled; the first of its kind is looked at closely.
        kinds = stored(matched.where("whole is not null").groupBy("whole").agg(earliest), "kinds")
        mixed = stored(matched.join(kinds, "whole").select(*columns, F.expr(later).alias("later")), "mixed")
        found += [matched.where("whole is null").select(*columns), mixed.where("later").select(*columns)]
        pieces = blocks(mixed.where("not later"), width)
    return _by_text(reduce(DataFrame.unionByName, found, matches(pieces).select(*columns)), "start", "n")


def covered(part: pa.RecordBatch, offsets: np.ndarray, window: int) -> np.ndarray:
    """Which elements lie inside a repeated window, given the column ``spans``."""
    spans = part.column("spans")
    edges = np.zeros(offsets[-1] + 1, np.int64)
    rows = np.repeat(np.arange(part.num_rows), np.diff(spans.offsets.to_numpy()))
    start, n = (spans.flatten().field(f).to_numpy().astype(np.int64) for f in ("start", "n"))
    begin = offsets[rows] + start
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + n - 1 + window, -1)
    return np.cumsum(edges[:-1]) > 0


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Every text with its spans, an empty list if it has none."""
    none = F.array().cast("array<struct<start: int, n: int>>")
    return texts.join(spans, ["doc_id", "version"], "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.coalesce("spans", none).alias("spans"))
