"""Maximally informative k-itemset search.

The entropy of an itemset ``X`` over ``N`` transactions is
``H(X) = -Σ (c/N)·ln(c/N)`` over its presence patterns (cells), the empty
pattern included.  Adding a feature ``f`` to ``X`` splits every cell ``p`` into
the rows that hold ``f`` (``c1``) and the rest, so

    H(X ∪ {f}) = H(X) + (1/N)·Σ_p [g(c(p)) − g(c1) − g(c(p) − c1)],  g(c) = c·ln c

and only the (feature, cell) pairs that actually occur need counting.  One
round of greedy search is therefore one Spark job: compute every row's cell
mask over the current prefix, explode the row's other features, count
``(group, cell, feature)`` with map-side partial aggregation, join the (small)
parent-cell table and sum the gain per feature.  A *group* is a split for
per-split search, or a prefix for the global check of two-phase search; all
groups advance in the same job.

Ties: candidates are compared on entropy rounded to 9 places; the lowest key
(rank) wins, and between candidate sets the lexicographically smallest sorted
key array wins.  Features that no row of a group holds have zero gain; the
lowest of them is added as an explicit candidate, so the feature list never
has to be crossed with the data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.entropy import SCORE_DIGITS, entropy_from_cells, score, xlogx
from ..functions.masks import MASK_MEMBERS, cell_key
from ..session import freeze

log = logging.getLogger(__name__)

@dataclass
class MiningInput:
    """A prepared, checkpointed transaction table for the miners.

    ``table`` has ``tid`` (long), optionally ``split`` (int) and ``keys`` — the
    distinct feature keys a row holds, already restricted to the feature list.
    A key is a feature's rank, or the feature itself where features are ranked
    by their own ascending order.  ``n_rows`` counts every transaction, empty
    ones included.  ``features`` is the feature list (column ``key``) and
    ``n_features`` its size; ``head`` holds its smallest keys, as many as a
    prefix has asked for so far.
    """

    table: DataFrame
    n_rows: int
    n_features: int
    head: list
    key_type: T.DataType
    features: DataFrame

    def lowest_unused(self, used: list) -> Any:
        """The smallest key of the feature list outside ``used``; None if there is none."""
        if len(self.head) <= len(used) and len(self.head) < self.n_features:
            self.head = _smallest(self.features, 2 * len(used) + 1)
        taken = set(used)
        return next((key for key in self.head if key not in taken), None)


def _smallest(features: DataFrame, n: int) -> list:
    return [r["key"] for r in features.orderBy("key").limit(n).collect()]


def prepare(tx: DataFrame, keys: str = "keys", tid: str | None = None,
            split: Column | None = None, features: DataFrame | None = None,
            head_size: int = 64) -> MiningInput:
    """Freeze ``tx`` as a mining table.

    ``features`` is a one-column frame ``key`` of the feature list; when None
    the feature list is every key occurring in ``tx``.  ``split`` is evaluated
    before freezing, so it may depend on the physical layout of ``tx``.
    """
    cols = [F.col(tid).cast("long").alias("tid") if tid else F.lit(None).cast("long").alias("tid")]
    if split is not None:
        cols.append(split.cast("int").alias("split"))
    cols.append(F.col(keys).alias("keys"))
    table = freeze(tx.select(*cols))
    n_rows = table.count()
    key_type = table.schema["keys"].dataType.elementType
    if features is None:
        features = table.select(F.explode("keys").alias("key")).distinct()
    n_features = features.count()
    return MiningInput(table, n_rows, n_features, _smallest(features, head_size), key_type, features)


def data_print(inp: MiningInput) -> str:
    """A short text that tells mining inputs apart: their sizes and a hash of all rows and features."""
    rows = inp.table.agg(F.bit_xor(F.xxhash64("tid", "keys"))).first()[0]
    features = inp.features.agg(F.bit_xor(F.xxhash64("key"))).first()[0]
    return f"{inp.n_rows}/{inp.n_features}/{rows}/{features}"


def validate_k(k: int, n_features: int) -> None:
    """A size ``k`` is valid when ``1 ≤ k < |F|``."""
    if not isinstance(k, int) or k < 1 or k >= n_features:
        raise ValueError(f"k must be between 1 and {n_features - 1}, got {k!r}")


#: Up to this many splits, per-split prefixes travel as literal maps in the
#: plan; beyond it they are a broadcast table joined on the split.
LITERAL_SPLITS = 1024


def _literal_map(pairs: dict, value_type: T.DataType) -> Column:
    return F.create_map(*[
        x for k, v in pairs.items()
        for x in (F.lit(int(k)), F.lit(v).cast(value_type) if not isinstance(v, list)
                  else F.array(*[F.lit(e) for e in v]).cast(value_type))
    ])


def _rows_with_prefix_per_split(inp: MiningInput, split: Column,
                                prefixes: dict[int, list], sizes: dict[int, int]) -> DataFrame:
    key_arr = T.ArrayType(inp.key_type)
    rows = inp.table.select(split.cast("int").alias("grp"), "keys")
    if len(sizes) <= LITERAL_SPLITS:
        prefix_of = _literal_map({s: list(prefixes[s]) for s in sizes}, key_arr)
        n_of = _literal_map({s: int(sizes[s]) for s in sizes}, T.LongType())
        return rows.select("grp", "keys", prefix_of[F.col("grp")].alias("prefix"),
                           n_of[F.col("grp")].alias("n"))
    schema = T.StructType([
        T.StructField("grp", T.IntegerType()),
        T.StructField("prefix", key_arr),
        T.StructField("n", T.LongType()),
    ])
    state = inp.table.sparkSession.createDataFrame(
        [(int(s), list(prefixes[s]), int(sizes[s])) for s in sizes], schema)
    return rows.join(F.broadcast(state), "grp")


def fanned_out(table: DataFrame, n_rows: int, prefixes: list[list]) -> DataFrame:
    """Every row of ``table`` once for each prefix: grp (the prefix's place), keys, prefix, n."""
    key_arr = table.schema["keys"].dataType
    groups = F.array(*[
        F.struct(F.lit(j).alias("grp"),
                 F.array(*[F.lit(x) for x in p]).cast(key_arr).alias("prefix"))
        for j, p in enumerate(prefixes)
    ])
    return table.select("keys", F.inline(groups)).withColumn("n", F.lit(n_rows).cast("long"))


def with_cells(rows: DataFrame, prefix_len: int) -> DataFrame:
    """Rows (grp, keys, prefix, n) with the cell of their prefix as ``mask``,
    computed once per row and not once per item exploded later."""
    return rows.select("grp", "n", "keys", "prefix", cell_key(F.col("keys"), F.col("prefix"), prefix_len).alias("mask"))


def cells_of(masked: DataFrame) -> DataFrame:
    """How many rows each cell of each group has: grp, mask, c."""
    return masked.groupBy("grp", "mask").agg(F.count(F.lit(1)).alias("c"))


def group_entropies(parent: DataFrame) -> DataFrame:
    """The entropy of every group's prefix from its cells: grp, h."""
    return (parent.groupBy("grp").agg(F.sum(xlogx(F.col("c"))).alias("sx"), F.sum("c").alias("n"))
            .select("grp", entropy_from_cells(F.col("sx"), F.col("n")).alias("h")))


#: Rounds whose parent cells are at most ``groups × 2^prefix_length`` cells
#: under this bound count them first with a pass that explodes nothing.
PARENT_COLLECT_ROWS = 1 << 16

#: When the parent cells take at most this many distinct masks, each
#: feature's presence per cell is one column of a single aggregation keyed by
#: (group, feature): one shuffle and no join.  Above it the (group, cell,
#: feature) counts are joined to the parent cells.
PIVOT_MASKS = 32

#: ... and when groups × masks parent counts stay a small plan literal.
PIVOT_LITERALS = 4096


def _score_extensions(rows: DataFrame, n_groups: int, prefix_len: int,
                      known_h: dict[int, float] | None = None,
                      parents: dict[int, dict[int, int]] | None = None, top: int = 1) -> dict[int, dict]:
    """For rows ``(grp, keys, prefix, n)``, per group: the prefix entropy and
    the best observed extension ``(key, entropy, gain)``.

    ``known_h`` gives each group's prefix entropy when the caller already
    knows it (greedy rounds carry it forward); otherwise it is computed from
    the parent cells.  ``parents`` (group → mask → rows) are the prefix cells
    when the caller knows them; where the best extension's cells are known
    they come back as ``after``, the next round's parent cells.  With a single
    group, its ``top`` best extensions come back as ``leading`` (key, gain)."""
    masked = with_cells(rows, prefix_len)
    if parents is None and n_groups * (1 << min(prefix_len, 40)) <= PARENT_COLLECT_ROWS:
        parents = {}
        for r in cells_of(masked).collect():
            parents.setdefault(r["grp"], {})[r["mask"]] = r["c"]
    if parents is not None and prefix_len <= MASK_MEMBERS:
        n_masks = len({m for cs in parents.values() for m in cs})
        if n_masks <= PIVOT_MASKS and n_groups * n_masks <= PIVOT_LITERALS:
            return _score_by_cell_columns(masked, parents, n_groups, prefix_len, known_h, top)
    return _score_by_join(masked, parents, n_groups, known_h, top)


def _score_by_cell_columns(masked: DataFrame, cells: dict[int, dict[int, int]], n_groups: int,
                           prefix_len: int, known_h: dict[int, float] | None, top: int) -> dict[int, dict]:
    sizes = {g: sum(cs.values()) for g, cs in cells.items()}
    if known_h is None:
        known_h = {g: (math.log(sizes[g]) - sum(c * math.log(c) for c in cs.values()) / sizes[g]
                       if sizes[g] > 0 else 0.0) for g, cs in cells.items()}
    masks = sorted({m for cs in cells.values() for m in cs})
    exploded = masked.select("grp", "n", "mask", F.explode(F.array_except("keys", "prefix")).alias("key"))
    per_key = exploded.groupBy("grp", "n", "key").agg(*[
        F.count(F.when(F.col("mask") == F.lit(m), F.lit(1))).alias(f"c{i}")
        for i, m in enumerate(masks)])
    term = F.lit(0.0)
    for i, m in enumerate(masks):
        if n_groups == 1:
            parent = F.lit(next(iter(cells.values())).get(m, 0)).cast("long")
        else:
            parent = F.coalesce(_literal_map({g: cs.get(m, 0) for g, cs in cells.items()},
                                             T.LongType())[F.col("grp")], F.lit(0).cast("long"))
        c1 = F.col(f"c{i}")
        term = term + (xlogx(parent) - xlogx(c1) - xlogx(parent - c1))
    h_of = _literal_map(known_h, T.DoubleType())
    counts = [f"c{i}" for i in range(len(masks))]
    scored = per_key.select(
        "grp", "key", F.coalesce(h_of[F.col("grp")], F.lit(0.0)).alias("h"),
        (term / F.col("n")).alias("gain"), F.array(*counts).alias("counts"))
    scored = scored.withColumn("entropy", F.col("h") + F.col("gain"))
    result = _best_per_group(scored, n_groups, {g: known_h.get(g, 0.0) for g in cells}, ["counts"], top)
    bit = 1 << prefix_len
    for g, info in result.items():
        if info["best"] is None or g not in cells:
            continue
        after = {}
        for m, c1 in zip(masks, info["extra"]["counts"]):
            rest = cells[g].get(m, 0) - c1
            if c1 > 0:
                after[m | bit] = c1
            if rest > 0:
                after[m] = rest
        info["after"] = after
    return result


def _score_by_join(masked: DataFrame, cells: dict[int, dict[int, int]] | None, n_groups: int,
                   known_h: dict[int, float] | None, top: int) -> dict[int, dict]:
    if cells is None:
        parent = cells_of(masked)
    else:  # at most PARENT_COLLECT_ROWS cells, counted before
        rows = [(g, m, c) for g, cs in cells.items() for m, c in cs.items()]
        parent = F.broadcast(masked.sparkSession.createDataFrame(rows, T.StructType(
            [masked.schema["grp"], masked.schema["mask"], T.StructField("c", T.LongType())])))
    scored = extension_gains(masked, parent)
    if known_h is None:
        known_h = dict(map(tuple, group_entropies(parent).collect()))
    h_of = _literal_map(known_h, T.DoubleType())
    scored = scored.withColumn("entropy", F.coalesce(h_of[F.col("grp")], F.lit(0.0)) + F.col("gain"))
    return _best_per_group(scored, n_groups, known_h, top=top)


def extension_counts(masked: DataFrame) -> DataFrame:
    """How many rows of each cell hold each further feature: grp, n, mask, key, c1."""
    return (masked.select("grp", "n", "mask", F.explode(F.array_except("keys", "prefix")).alias("key"))
            .groupBy("grp", "n", "mask", "key").agg(F.count(F.lit(1)).alias("c1")))


def extension_gains(masked: DataFrame, parent: DataFrame) -> DataFrame:
    """What each feature adds to the entropy of each group's prefix: grp, key, gain.

    ``masked`` has the rows (grp, n, mask, keys, prefix) and ``parent`` the cells of
    the prefixes (grp, mask, c).  A feature that no row of a group holds adds
    nothing and has no row."""
    return counted_gains(extension_counts(masked), parent)


def counted_gains(counts: DataFrame, parent: DataFrame) -> DataFrame:
    """The gains of ``extension_gains`` from counts made before."""
    term = xlogx(F.col("c")) - xlogx(F.col("c1")) - xlogx(F.col("c") - F.col("c1"))
    return (counts.join(parent, ["grp", "mask"]).groupBy("grp", "n", "key").agg(F.sum(term).alias("s"))
            .select("grp", "key", (F.col("s") / F.col("n")).alias("gain")))


def _best_per_group(scored: DataFrame, n_groups: int, prefix_h: dict[int, float],
                    extra: tuple[str, ...] = (), top: int = 1) -> dict[int, dict]:
    """The best ``(key, entropy, gain)`` of every group of ``scored``: highest
    rounded entropy, then lowest key; groups with no scored key get None.
    The ``extra`` columns of each best row come back under ``extra``; a single
    group has its ``top`` best keys and gains under ``leading``."""
    result: dict[int, dict] = {g: {"h": h, "best": None} for g, h in prefix_h.items()}
    if n_groups == 1:
        leading = scored.orderBy(score(F.col("entropy")).desc(), F.col("key").asc()).limit(top).collect()
        best = leading[:1]
        for r in best:
            result.setdefault(r["grp"], {"h": 0.0})["leading"] = [(x["key"], x["gain"]) for x in leading]
    else:
        order = [(-score(F.col("entropy"))).alias("neg"), "key", "entropy", "gain", *extra]
        best = [r["b"] for r in scored.groupBy("grp").agg(F.min(F.struct("grp", *order)).alias("b")).collect()]
    for r in best:
        info = result.setdefault(r["grp"], {"h": 0.0, "best": None})
        info["best"] = (r["key"], r["entropy"], r["gain"])
        info["extra"] = {c: r[c] for c in extra}
    return result


def _choose(h: float, best: tuple | None, zero_key: Any) -> tuple:
    """Pick between the best observed extension and the lowest zero-gain one:
    highest rounded entropy, then lowest key."""
    cands = []
    if best is not None:
        cands.append((round(best[1], SCORE_DIGITS), best[0], best[1], best[2]))
    if zero_key is not None:
        cands.append((round(h, SCORE_DIGITS), zero_key, h, 0.0))
    if not cands:
        raise ValueError("no feature left to add")
    cands.sort(key=lambda c: (-c[0], c[1]))
    _, key, entropy, gain = cands[0]
    return key, entropy, gain


def split_sizes(inp: MiningInput, split: Column) -> dict[int, int]:
    """Transactions per split (only splits that hold some)."""
    rows = inp.table.groupBy(split.cast("int").alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["s"]: r["n"] for r in rows if r["s"] is not None}


#: Features that a single search keeps looking at after a round over all of them.
SHORTLIST = 500


def _shortlisted(inp: MiningInput, leading: list[tuple], prefix: list) -> tuple[MiningInput, float]:
    """The rows with only the ``leading`` features (key, gain) and those of
    ``prefix``, and a gain that no other feature can exceed from now on."""
    kept = [key for key, _ in leading[:SHORTLIST]]
    least = leading[SHORTLIST][1] if len(leading) > SHORTLIST else 0.0
    table = inp.table.withColumn("keys", F.filter("keys", lambda key: key.isin([*prefix, *kept])))
    return replace(inp, table=freeze(table)), least + 10.0 ** (1 - SCORE_DIGITS)


def greedy_per_split(inp: MiningInput, rounds: int, split: Column | None = None,
                     resume: list[tuple] | None = None, on_round=None) -> list[tuple]:
    """Greedy forward selection run independently inside each split, all
    splits advancing together.  Returns ``(split, step, key, entropy, gain)``
    rows.  ``split=None`` runs one global search (split 0).

    ``resume`` is a trace of finished rounds to continue from, of which at most
    ``rounds`` count; ``on_round`` is
    called with the trace after every round (to persist it).

    A feature never adds more to a longer prefix than to a shorter one.  So a single
    search over many features goes on with those that added most, and counts all
    features again only when one of the others could win.
    """
    if inp.n_rows == 0:
        raise ValueError("no transactions to mine")
    split = F.lit(0) if split is None else split
    sizes = split_sizes(inp, split)
    prefixes = {s: [] for s in sizes}
    entropy = {s: 0.0 for s in sizes}
    trace = []
    done_steps = 0
    for row in sorted(resume or [], key=lambda r: (r[1], r[0])):
        s, step, key, h, gain = row
        if s in prefixes and step == len(prefixes[s]) + 1 and step <= rounds:
            prefixes[s].append(key)
            entropy[s] = h
            trace.append(row)
    if prefixes:
        done_steps = min(len(p) for p in prefixes.values())
    # Cells of every split's prefix: known before the first round and, after
    # each round, derived from the winner's counts, so no round rescans the
    # rows just to count them.
    cells = ({s: {0: n} for s, n in sizes.items()}
             if done_steps == 0 and len(sizes) <= PARENT_COLLECT_ROWS else None)
    short, least = None, 0.0
    for step in range(done_steps + 1, rounds + 1):
        if any(len(p) >= inp.n_features for p in prefixes.values()):
            raise ValueError("more rounds than features")
        res = None
        if short is not None:
            rows = _rows_with_prefix_per_split(short, split, prefixes, sizes)
            res = _score_extensions(rows, 1, step - 1, known_h=entropy, parents=cells)
            if not any(info["best"] and info["best"][2] > least for info in res.values()):
                res = short = None
        if res is None:
            narrow = len(sizes) == 1 and step < rounds and inp.n_features > 4 * SHORTLIST
            rows = _rows_with_prefix_per_split(inp, split, prefixes, sizes)
            res = _score_extensions(rows, len(sizes), step - 1, known_h=entropy, parents=cells,
                                    top=SHORTLIST + 1 if narrow else 1)
            for s, info in res.items():
                if narrow and info["best"] is not None:
                    short, least = _shortlisted(inp, info["leading"], prefixes[s])
        next_cells: dict[int, dict[int, int]] | None = {}
        for s in sorted(sizes):
            info = res.get(s, {"h": entropy[s], "best": None})
            key, h, gain = _choose(entropy[s], info["best"],
                                   inp.lowest_unused(prefixes[s]))
            gain = h - entropy[s]
            if next_cells is not None and info["best"] is not None \
                    and key == info["best"][0] and "after" in info:
                next_cells[s] = info["after"]
            else:
                next_cells = None
            prefixes[s].append(key)
            entropy[s] = h
            trace.append((s, step, key, h, gain))
        if next_cells is not None and sum(len(c) for c in next_cells.values()) > PARENT_COLLECT_ROWS:
            next_cells = None
        cells = next_cells
        log.info("greedy round %d done for %d split(s)", step, len(sizes))
        if on_round is not None:
            on_round(list(trace))
    return trace


def mine_greedy(inp: MiningInput, k: int, resume: list[tuple] | None = None,
                on_round=None) -> list[tuple]:
    """Global greedy search: ``(step, key, entropy, gain)`` for steps 1..k."""
    validate_k(k, inp.n_features)
    trace = greedy_per_split(inp, k, None, resume=resume, on_round=on_round)
    return [(step, key, h, gain) for _, step, key, h, gain in trace]


#: Prefixes scored together in one fanned-out pass.
FANOUT_PREFIXES = 32


def best_extensions_of_prefixes(inp: MiningInput, prefixes: list[list]) -> list[dict]:
    """Global scores of every extension of each prefix, summarised per prefix:
    its own entropy ``h``, the best candidate set and that set's entropy.

    One pass over the table scores up to ``FANOUT_PREFIXES`` prefixes: each
    row is fanned out once per prefix of the pass, so neither a pass's rows
    nor its plan grow with the number of splits that proposed prefixes."""
    if not prefixes:
        return []
    res: dict[int, dict] = {}
    for start in range(0, len(prefixes), FANOUT_PREFIXES):
        chunk = prefixes[start:start + FANOUT_PREFIXES]
        rows = fanned_out(inp.table, inp.n_rows, chunk)
        part = _score_extensions(rows, len(chunk), max(len(p) for p in chunk))
        res.update({start + j: info for j, info in part.items()})
    return _proposals(prefixes, res, inp.lowest_unused)


def _proposals(prefixes: list[list], found: dict[int, dict], lowest_unused: Callable[[list], Any]) -> list[dict]:
    out = []
    for j, p in enumerate(prefixes):
        info = found.get(j, {"h": 0.0, "best": None})
        key, h, _ = _choose(info["h"], info["best"], lowest_unused(p))
        out.append({"prefix": list(p), "h": info["h"],
                    "itemset": sorted(list(p) + [key]), "entropy": h})
    return out


def proposals_from_counts(prefixes: list[list], counts: DataFrame, parent: DataFrame,
                          lowest_unused: Callable[[list], Any]) -> list[dict]:
    """The best extension of each prefix from tables counted before: ``counts``
    (grp, n, mask, key, c1) and ``parent`` (grp, mask, c), grp being the prefix's place."""
    entropies = dict(map(tuple, group_entropies(parent).collect()))
    h_of = _literal_map(entropies, T.DoubleType())
    scored = counted_gains(counts, parent).withColumn("h", h_of[F.col("grp")]).withColumn("entropy", F.col("h") + F.col("gain"))
    return _proposals(prefixes, _best_per_group(scored, len(prefixes), entropies), lowest_unused)


def pick_best_set(cands: list[dict]) -> dict:
    """Highest rounded entropy, then the smallest sorted key array."""
    return sorted(cands, key=lambda c: (-round(c["entropy"], SCORE_DIGITS), c["itemset"]))[0]


def split_prefixes(trace: list[tuple], length: int) -> dict[int, list]:
    """Each split's greedy prefix of ``length`` features from a per-split trace."""
    out: dict[int, list] = {}
    for s, step, key, _, _ in sorted(trace, key=lambda r: (r[0], r[1])):
        if step <= length:
            out.setdefault(s, []).append(key)
    return out


def distinct_sets(prefixes) -> list[list]:
    """Distinct prefixes as sets, each in ascending key order."""
    seen = {}
    for p in prefixes:
        seen.setdefault(tuple(sorted(p)), None)
    return [list(p) for p in seen]


def extension_bounds(inp: MiningInput, prefixes: list[list]) -> list[float]:
    """For each prefix a bound that none of its extensions exceeds.

    A feature adds no more to a set than to any part of that set.  So what the
    features add to the members that all prefixes share, found in one pass, bounds
    what they add to each prefix.  The prefixes' own entropies need a pass in which
    no row's items are exploded."""
    entropies = {}
    for start in range(0, len(prefixes), FANOUT_PREFIXES):
        chunk = prefixes[start:start + FANOUT_PREFIXES]
        masked = with_cells(fanned_out(inp.table, inp.n_rows, chunk), max(map(len, chunk)))
        entropies |= {start + g: h for g, h in group_entropies(cells_of(masked)).collect()}
    shared = sorted(set(prefixes[0]).intersection(*prefixes[1:]))
    masked = with_cells(fanned_out(inp.table, inp.n_rows, [shared]), len(shared))
    n_used = len(set().union(*prefixes))
    top = extension_gains(masked, cells_of(masked)).orderBy(F.col("gain").desc()).limit(n_used + 1).collect()
    most = [next((r["gain"] for r in top if r["key"] not in p), 0.0) for p in prefixes]
    return [min(entropies[j] + most[j], math.log(inp.n_rows)) for j in range(len(prefixes))]


def best_proposal(inp: MiningInput, prefixes: list[list]) -> tuple[dict, list[dict]]:
    """The best extension of any prefix, and the scores of the prefixes visited.

    Prefixes are visited by falling bound, a growing number in each pass, until none
    of the others can reach the best set found.  Ties survive: only a bound clearly
    below the best entropy ends the search."""
    step = 2
    bounds = extension_bounds(inp, prefixes) if len(prefixes) > step else [math.inf] * len(prefixes)
    waiting = sorted(range(len(prefixes)), key=lambda j: -bounds[j])
    scored = []
    while waiting:
        visit, waiting = waiting[:step], waiting[step:]
        scored += best_extensions_of_prefixes(inp, [prefixes[j] for j in visit])
        best = pick_best_set(scored)
        waiting = [j for j in waiting if bounds[j] >= best["entropy"] - 10.0 ** -SCORE_DIGITS]
        step = min(2 * step, FANOUT_PREFIXES)
    log.info("two-phase: %d of %d prefixes extended", len(scored), len(prefixes))
    return best, scored


def mine_two_phase(inp: MiningInput, k: int, split: Column) -> dict:
    """Two-phase search.  Phase 1: every non-empty split runs ``k−1`` greedy
    rounds on its own rows and proposes its prefix plus each feature it lacks.
    Phase 2: every proposal is scored exactly over all rows and the best wins.

    Prefixes are visited best first, so most proposals that cannot win are never
    counted; ``scored`` holds what was found for each visited prefix.
    """
    validate_k(k, inp.n_features)
    if inp.n_rows == 0:
        raise ValueError("no transactions to mine")
    if k == 1:
        prefixes = [[]]
        trace = []
    else:
        trace = greedy_per_split(inp, k - 1, split)
        prefixes = distinct_sets(split_prefixes(trace, k - 1).values())
    best, scored = best_proposal(inp, prefixes)
    return {"itemset": best["itemset"], "entropy": best["entropy"],
            "prefixes": prefixes, "trace": trace, "scored": scored}

