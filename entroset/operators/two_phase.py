"""The split-by-split route of two-phase mining, step by step.

Each split proposes its greedy prefix plus every feature the prefix lacks.
The splits' local cell tables are merged; a candidate every split counted is
*complete* and its merged table is exact.  The others are *incomplete* and
need an exact recount over all rows, unless an entropy upper bound shows they
cannot win.  The miner in :mod:`.mining` reaches the same winner with one
extension pass; this route serves merging tables of separately processed
shards, pruning, and cross-checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.entropy import SCORE_DIGITS, entropy_from_cells, score, xlogx
from ..functions.masks import MASK_MEMBERS, cell_key, member_bit
from ..session import freeze
from . import cells
from .mining import FANOUT_PREFIXES, cells_of, extension_gains, fanned_out, group_entropies, with_cells

log = logging.getLogger(__name__)


def _prefix_literal(prefixes: dict[int, list]) -> Column:
    return F.array(*[
        F.struct(F.lit(int(s)).alias("split"),
                 F.array(*[F.lit(x) for x in p]).cast("array<long>").alias("prefix"))
        for s, p in sorted(prefixes.items())
    ])


def extend_candidates(vocab: DataFrame, prefixes: list[list]) -> DataFrame:
    """Every distinct prefix (a set) plus every feature it lacks, as rank
    arrays ``members``, with ``n_prefixes``, how many distinct prefixes give
    the same set.  The feature list is fanned out once per prefix."""
    lit = F.array(*[
        F.struct(F.lit(j).alias("pid"), F.array(*[F.lit(x) for x in p]).cast("array<long>").alias("prefix"))
        for j, p in enumerate(prefixes)
    ])
    cand = (
        vocab.select("rank", F.inline(lit))
        .where(~F.array_contains("prefix", F.col("rank")))
        .select("pid", F.array_sort(F.array_append("prefix", F.col("rank"))).alias("members"))
    )
    return cand.groupBy("members").agg(F.countDistinct("pid").cast("int").alias("n_prefixes"))


def local_candidate_cells(keys_tx: DataFrame, split: Column, vocab: DataFrame,
                          prefixes: dict[int, list]) -> DataFrame:
    """Non-zero local cells of every split's candidates: ``split``,
    ``members`` (rank array), ``mask`` (bit ``i`` for the ``i``-th member in
    rank order; an array of masks from 64 members on) and ``n``.

    Presence is counted once per (split, prefix cell, feature); absence is the
    parent count minus presence.  Candidates are the feature list fanned out
    per split, matched with that split's few observed prefix cells.
    """
    spark = keys_tx.sparkSession
    state = spark.createDataFrame(
        [(int(s), [int(x) for x in p]) for s, p in sorted(prefixes.items())],
        T.StructType([T.StructField("split", T.IntegerType()),
                      T.StructField("prefix", T.ArrayType(T.LongType()))]))
    rows = keys_tx.select(split.cast("int").alias("split"), "keys").join(F.broadcast(state), "split")
    others = F.array_except("keys", "prefix")
    width = max((len(p) for p in prefixes.values()), default=0)
    counts = (
        rows.select("split", "keys", "prefix", cell_key(F.col("keys"), F.col("prefix"), width).alias("pmask"))
        .select("split", "pmask", F.explode(F.concat(others, F.array(F.lit(None).cast("long")))).alias("rank"))
        .groupBy("split", "pmask", "rank").agg(F.count(F.lit(1)).alias("c1"))
    )
    parent = counts.where(F.col("rank").isNull()).select("split", "pmask", F.col("c1").alias("c"))
    present = counts.where(F.col("rank").isNotNull())
    cand = (
        vocab.select("rank", F.inline(_prefix_literal(prefixes)))
        .where(~F.array_contains("prefix", F.col("rank")))
    )
    grid = cand.join(parent, "split")
    full = grid.join(present, ["split", "pmask", "rank"], "left").withColumn(
        "c1", F.coalesce("c1", F.lit(0)))
    stacked = full.select(
        "split", "prefix", "rank", "pmask",
        F.inline(F.array(
            F.struct(F.lit(1).alias("fbit"), F.col("c1").alias("n")),
            F.struct(F.lit(0).alias("fbit"), (F.col("c") - F.col("c1")).alias("n")),
        )),
    ).where(F.col("n") > 0)
    members = F.array_sort(F.array_append("prefix", F.col("rank")))
    held = F.array_compact(F.array(
        F.when(F.col("fbit") == 1, F.col("rank")),
        *[F.when(member_bit(F.col("pmask"), i, width > MASK_MEMBERS) == 1, F.get("prefix", F.lit(i))) for i in range(width)]))
    mask = cell_key(held, members, width + 1)
    return stacked.select("split", members.alias("members"), mask.alias("mask"), F.col("n").cast("long"))


def set_key(members: Column) -> Column:
    """A stable identifier of a rank set: its ranks joined by commas."""
    return F.array_join(members, ",")


def merge_cells(local: DataFrame) -> DataFrame:
    """Add up the splits' tables per candidate and mask."""
    return local.groupBy("members", "mask").agg(F.sum("n").alias("n"))


def candidate_coverage(merged: DataFrame, n_rows: int) -> DataFrame:
    """Per candidate: ``n_seen``, ``complete`` (all rows counted) and the
    entropy of complete candidates (null otherwise)."""
    agg = merged.groupBy("members").agg(
        F.sum("n").alias("n_seen"), F.sum(xlogx(F.col("n"))).alias("sx"))
    complete = F.col("n_seen") == F.lit(n_rows)
    return agg.select(
        "members", F.col("n_seen").cast("long"), complete.alias("complete"),
        F.when(complete, entropy_from_cells(F.col("sx"), F.lit(n_rows))).alias("entropy"))


def rescore(keys_tx: DataFrame, candidates: DataFrame, n_rows: int) -> DataFrame:
    """Exact global entropy of arbitrary candidate sets ``members``.

    Each candidate is taken as a shorter set plus one feature, and the shorter set
    is the one that most candidates share.  One pass then counts all features
    beside a shared set, so the work grows with the sets that are shared and not
    with the candidates."""
    sets = candidates.select("members").distinct()
    parts = sets.select("members", F.explode("members").alias("key")).withColumn(
        "prefix", F.array_remove("members", F.col("key")))
    shared = parts.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
    chosen = freeze(parts.join(shared, "prefix").groupBy("members")
                    .agg(F.max(F.struct("n", "prefix", "key")).alias("best")).select("members", "best.prefix", "best.key"))
    prefixes = [r["prefix"] for r in chosen.select("prefix").distinct().collect()]
    found = chosen.where(F.lit(False)).select("members", F.lit(0.0).alias("entropy"))
    for start in range(0, len(prefixes), FANOUT_PREFIXES):
        chunk = prefixes[start:start + FANOUT_PREFIXES]
        masked = with_cells(fanned_out(keys_tx, n_rows, chunk), max(map(len, chunk)))
        parent = cells_of(masked)
        numbered = keys_tx.sparkSession.createDataFrame(list(enumerate(chunk)), "grp int, prefix array<bigint>")
        scored = (chosen.join(numbered, "prefix").join(group_entropies(parent), "grp")
                  .join(extension_gains(masked, parent), ["grp", "key"], "left"))
        found = found.unionByName(scored.select("members", (F.col("h") + F.coalesce("gain", F.lit(0.0))).alias("entropy")))
    return found


def best_of(scored: DataFrame) -> tuple[list, float] | None:
    """Highest rounded entropy, then the lexicographically smallest members."""
    row = scored.orderBy(score(F.col("entropy")).desc(), F.col("members").asc()).limit(1).collect()
    if not row:
        return None
    return list(row[0]["members"]), row[0]["entropy"]


def mine_two_phase_pruned(keys_tx: DataFrame, split: Column, vocab: DataFrame,
                          prefixes: dict[int, list], n_rows: int) -> dict:
    """Two-phase mining by the split-by-split route, recounting only
    incomplete candidates whose entropy upper bound can still reach the best
    complete one (ties survive: only bounds below ``best − 1e-9`` are cut).

    Bounds use the global entropy of each split prefix and of every single
    feature: ``H(P ∪ {f}) ≤ min(H(P) + H(f), Σ H(x), ln N)``.
    """
    local = local_candidate_cells(keys_tx, split, vocab, prefixes)
    coverage = candidate_coverage(merge_cells(local), n_rows).cache()
    complete = coverage.where("complete").select("members", "entropy")
    best_complete = best_of(complete)
    incomplete = coverage.where(~F.col("complete")).select("members")
    n_incomplete = incomplete.count()
    threshold = -float("inf") if best_complete is None else round(best_complete[1], SCORE_DIGITS) - 1e-9

    singles = cells.item_entropy(keys_tx, vocab, n_rows).select("rank", F.col("entropy").alias("h"))
    distinct_prefixes = {tuple(sorted(p)) for p in prefixes.values() if p}
    ids = keys_tx.sparkSession.createDataFrame(
        [(",".join(map(str, p)), list(p)) for p in distinct_prefixes],
        T.StructType([T.StructField("set_id", T.StringType()),
                      T.StructField("members", T.ArrayType(T.LongType()))]))
    h_prefix = cells.joint_entropy(cells.projection_counts(keys_tx, ids, n_rows), n_rows)
    subset_rows = ids.join(h_prefix, "set_id").select(F.col("members").alias("subset"), F.col("entropy").alias("h"))
    cand_ids = incomplete.withColumn("set_id", set_key(F.col("members")))
    bounds = cells.upper_bounds(cand_ids, subset_rows, singles, n_rows)
    survivors = cand_ids.join(bounds, "set_id").where(F.col("bound") >= F.lit(threshold)).select("members")
    n_recount = survivors.count()
    rescored = rescore(keys_tx, survivors, n_rows) if n_recount else None
    pool = complete if rescored is None else complete.unionByName(rescored)
    best = best_of(pool)
    log.info("two-phase: %d incomplete candidates, %d recounted, %d pruned",
             n_incomplete, n_recount, n_incomplete - n_recount)
    coverage.unpersist()
    return {"itemset": best[0], "entropy": best[1], "n_incomplete": n_incomplete,
            "n_recounted": n_recount, "n_pruned": n_incomplete - n_recount}
