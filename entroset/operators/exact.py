"""Sets that are truly the best, where a greedy search can miss them.

``top_sets`` finds the k-sets of highest joint entropy among all features.  A set's
entropy is at most the sum of its members' own entropies.  So features are taken in
falling order of their entropy, and the search ends once no set with a further
feature can reach the best ones found.  How many features that takes depends on how
evenly rows hold them, not on the number of rows or features.

``best_subsets`` finds the best subset of each size of one small pool, from a single
table of the pool's cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.entropy import SCORE_DIGITS, binary_entropy
from ..functions.masks import cell_key
from ..session import freeze
from .mining import MiningInput

#: Features taken first; each later step takes as many again as there are.
FIRST_FEATURES = 32

#: Sets counted in one pass over the rows.
PASS_SETS = 1 << 18

#: Members of a pool whose subsets can all be tried.
MOST_POOLED = 20

_TOLERANCE = 10.0 ** -SCORE_DIGITS


def _presence(batch: pa.RecordBatch, features: pa.Array) -> np.ndarray:
    """One bitmap for each feature with the rows that hold it, and one of all rows."""
    keys = batch.column("keys")
    held = pc.index_in(keys.flatten(), value_set=features)
    row = pc.list_parent_indices(keys).filter(held.is_valid()).to_numpy()
    bits = np.zeros((len(features) + 1, -(-batch.num_rows // 64) * 64), bool)
    bits[held.drop_null().to_numpy(), row] = True
    bits[-1, :batch.num_rows] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _count_sets(batches: Iterator[pa.RecordBatch], features: pa.Array, sets: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(sets), np.int64)
    for batch in batches:
        bits = _presence(batch, features)
        step = max(1, (1 << 20) // bits.shape[1])
        for start in range(0, len(sets), step):
            part = sets[start:start + step]
            rows = bits[part[:, 0]]
            for member in part.T[1:]:
                rows &= bits[member]
            counts[start:start + step] += np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
    yield pa.record_batch([pa.array(np.arange(len(sets))), pa.array(counts)], names=["at", "n"])


def set_entropies(inp: MiningInput, features: list, sets: np.ndarray) -> np.ndarray:
    """The joint entropy of many sets of the same size, given by places in ``features``.

    Each task turns its rows into one bitmap for each feature; a set's rows are those
    set in all of its members' bitmaps.  How many rows hold each part of a set then
    gives its cells."""
    k = sets.shape[1]
    parts = np.concatenate([np.where([mask >> i & 1 for i in range(k)], sets, -1) for mask in range(1 << k)])
    distinct, place = np.unique(np.sort(parts, axis=1), axis=0, return_inverse=True)
    values = pa.array(features, inp.table.select(F.explode("keys")).limit(0).toArrow().schema[0].type)
    counts = np.zeros(len(distinct))
    for start in range(0, len(distinct), PASS_SETS):
        part = distinct[start:start + PASS_SETS]
        for at, n in (inp.table.select("keys").mapInArrow(lambda batches: _count_sets(batches, values, part), "at long, n long")
                      .groupBy("at").agg(F.sum("n")).collect()):
            counts[start + at] = n
    cells = counts[place.ravel()].reshape((1 << k, len(sets)))
    for i in range(k):  # rows that hold a part and nothing else: take away those that hold more
        without = [m for m in range(1 << k) if not m >> i & 1]
        cells[without] -= cells[[m | 1 << i for m in without]]
    share = cells / inp.n_rows
    return np.maximum(-(share * np.log(np.where(share > 0, share, 1))).sum(axis=0), 0.0)


def _sets_reaching(entropies: list[float], last: int, k: int, least: float) -> Iterator[tuple[int, ...]]:
    """Sets of ``last`` and ``k - 1`` features before it whose entropies add up to ``least``."""
    def chosen(members: tuple[int, ...], start: int, total: float) -> Iterator[tuple[int, ...]]:
        left = k - 1 - len(members)
        if left == 0:
            yield (*members, last)
            return
        for i in range(start, last):
            if total + left * entropies[i] < least:
                return
            yield from chosen((*members, i), i + 1, total + entropies[i])
    yield from chosen((), 0, entropies[last])


def top_sets(inp: MiningInput, k: int, top: int) -> list[tuple[list, float]]:
    """The ``top`` sets of ``k`` features with the highest joint entropy, best first.

    Entropies are compared after rounding to 9 places; ties go to the set whose keys,
    in ascending order, come first.  Returns (keys, entropy); all sets, if fewer exist."""
    if k < 1 or k > inp.n_features:
        return []
    if inp.n_rows == 0:
        raise ValueError("no transactions to mine")
    support = inp.table.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    single = freeze(inp.features.join(support, "key", "left").select(
        "key", binary_entropy(F.coalesce("n", F.lit(0)), F.lit(inp.n_rows)).alias("h")))
    best: list[tuple[float, list, float]] = []
    taken, ended = 0, False
    while not ended:
        size = max(2 * taken, FIRST_FEATURES)
        rows = single.orderBy(F.col("h").desc(), "key").limit(size).collect()
        keys, entropies = [r["key"] for r in rows], [r["h"] for r in rows]
        constant = next((i for i, h in enumerate(entropies) if h == 0), len(rows))
        # A feature that all rows or none hold changes nothing: the first few stand for all of them.
        end = min(len(rows), constant + k + top - 1)
        ended = end < size
        least = -best[top - 1][0] - _TOLERANCE if len(best) >= top else -math.inf
        found = []
        for last in range(taken, end):
            if entropies[last] + sum(entropies[:k - 1]) < least:
                ended = True
                break
            found += _sets_reaching(entropies, last, k, least)
        if found:
            sets = np.array(found)
            for members, h in zip(found, set_entropies(inp, keys, sets).tolist()):
                best.append((-round(h, SCORE_DIGITS), sorted(keys[i] for i in members), h))
            best = sorted(best)[:top]
        taken = end
    return [(members, h) for _, members, h in best]


def _subset_entropies(batches: Iterator[pa.RecordBatch], cells: np.ndarray, fixed: int) -> Iterator[pa.RecordBatch]:
    """Entropies of all subsets whose choice among the last ``fixed`` members is given by a number.

    ``cells`` has one axis for each member, the last member first; a member is left
    out by adding up its axis."""
    total = cells.sum()

    def visit(table: np.ndarray, axis: int, member: int, subset: int) -> Iterator[tuple[int, float]]:
        if member < 0:
            held = table[table > 0] / total
            yield subset, max(float(-(held * np.log(held)).sum()), 0.0)
            return
        yield from visit(table, axis + 1, member - 1, subset | 1 << member)
        yield from visit(table.sum(axis=axis), axis, member - 1, subset)

    for batch in batches:
        for number in batch.column("id").to_pylist():
            table, axis, subset = cells, 0, 0
            for i in range(fixed):
                member = cells.ndim - 1 - i
                if number >> i & 1:
                    axis, subset = axis + 1, subset | 1 << member
                else:
                    table = table.sum(axis=axis)
            found = list(visit(table, axis, cells.ndim - 1 - fixed, subset))
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["subset", "entropy"])


def subset_entropies(inp: MiningInput, pool: list) -> DataFrame:
    """The joint entropy of every subset of ``pool``: subset (bit ``i`` for member ``i``), entropy.

    The rows are read once, for the cells of the whole pool; the subsets' tables are
    added up from those, each from one with a single member more."""
    k = len(pool)
    if not 1 <= k <= MOST_POOLED:
        raise ValueError(f"a pool has 1 to {MOST_POOLED} members, got {k}")
    members = F.array(*[F.lit(x) for x in pool]).cast(inp.table.schema["keys"].dataType)
    cells = np.zeros(1 << k)
    for mask, n in inp.table.groupBy(cell_key(F.col("keys"), members, k)).agg(F.count(F.lit(1))).collect():
        cells[mask] = n
    cells, fixed, spark = cells.reshape((2,) * k), min(k, 5), inp.table.sparkSession
    return spark.range(0, 1 << fixed, 1, 1 << fixed).mapInArrow(
        lambda batches: _subset_entropies(batches, cells, fixed), "subset long, entropy double")


def best_subsets(inp: MiningInput, pool: list) -> list[tuple[list, float]]:
    """The subset of ``pool`` with the highest joint entropy for each size, smallest first.

    Ties after rounding to 9 places go to the subset whose keys come first."""
    pool = sorted(pool)
    places = F.filter(F.sequence(F.lit(0), F.lit(len(pool) - 1)), lambda i: F.call_function("bit_get", "subset", i) == 1)
    best = (subset_entropies(inp, pool).where("subset > 0")
            .groupBy(F.bit_count("subset").alias("size"))
            .agg(F.min(F.struct((-F.round("entropy", SCORE_DIGITS)).alias("score"), places.alias("places"), "entropy")).alias("best")))
    return [([pool[i] for i in r["best"]["places"]], r["best"]["entropy"]) for r in best.orderBy("size").collect()]
