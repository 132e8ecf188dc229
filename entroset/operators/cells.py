"""Contingency tables (cells) of itemsets and the entropies built on them.

Transactions here carry ``keys``: the ascending, distinct ranks of the
features they hold.  Itemsets are arrays of ranks; member ``i`` of an itemset
is its ``i``-th feature in rank order unless stated otherwise.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.entropy import binary_entropy, entropy_from_cells, xlogx
from ..functions.masks import MASK_MEMBERS, cell_key, held_members, member_bit
from .text import sized_side

#: Prefix cell tables up to this many cells are expanded as literals.
MAX_LITERAL_CELLS = 1 << 16


def encode(tx: DataFrame, vocab: DataFrame, ids: list[str], n_features: int | None = None) -> DataFrame:
    """Map each transaction's ``items`` onto the feature list.

    Returns ``ids``, ``keys`` (ascending distinct ranks of the features it
    holds) and ``names`` (those features in the same order).  Items outside
    the list are ignored; transactions holding no feature keep an empty row.
    """
    occ = tx.select(*ids, F.explode_outer("items").alias("item"))
    side = sized_side(vocab.select("item", "rank"), n_rows=n_features)
    pairs = occ.join(side, "item", "left")
    agg = pairs.groupBy(*ids).agg(
        F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(),
                                           F.struct("rank", "item")))).alias("_f"))
    return agg.select(*ids, F.col("_f.rank").alias("keys"), F.col("_f.item").alias("names"))


def item_entropy(keys_tx: DataFrame, vocab: DataFrame, n_rows: int) -> DataFrame:
    """Support and single-feature entropy of every feature of ``vocab``, those
    held by no transaction included (support 0, entropy 0)."""
    support = (
        keys_tx.select(F.explode("keys").alias("rank"))
        .groupBy("rank").agg(F.count(F.lit(1)).alias("support"))
    )
    return (
        vocab.select("item", "rank").join(support, "rank", "left")
        .select("item", "rank", F.coalesce("support", F.lit(0)).cast("long").alias("support"))
        .withColumn("entropy", binary_entropy(F.col("support"), F.lit(n_rows)))
    )


def project(tx: DataFrame, members: list, items: str = "items", ids: list[str] | None = None) -> DataFrame:
    """Restrict every transaction to ``members``: ``mask`` (``Σ 2^i`` over held
    members ``i``; from 64 members on an array of such masks, each for 63 of them) and ``present`` (held members in member order, space-joined)."""
    arr = F.array(*[F.lit(m) for m in members])
    return tx.select(
        *(ids or []),
        cell_key(F.col(items), arr, len(members)).alias("mask"),
        F.array_join(held_members(F.col(items), arr), " ").alias("present"),
    )


def bits_string(keys: Column, width: int) -> Column:
    """A ``width``-character 0/1 string with ``1`` at every position in the
    ascending array ``keys``, built in one pass over the keys."""
    prev = lambda i: F.when(i == 0, F.lit(-1)).otherwise(F.element_at(keys, i).cast("int"))
    segments = F.transform(
        keys,
        lambda k, i: F.concat(F.repeat(F.lit("0"), k.cast("int") - prev(i) - 1), F.lit("1")),
    )
    last = F.coalesce(F.try_element_at(keys, F.lit(-1)).cast("int"), F.lit(-1))
    return F.concat(F.array_join(segments, ""), F.repeat(F.lit("0"), F.lit(width) - last - 1))


def itemset_subsets(itemsets: DataFrame, col: str = "members") -> DataFrame:
    """Every non-empty proper subset of each itemset (``2^k − 2`` of them, none
    for a singleton), keeping member order: ``col``, ``subset``.

    A subset's code is counted up in two parts.  The first parts are dealt over all
    tasks, as a task holds all rows that it makes of one row at once."""
    last = F.call_function("shiftleft", F.lit(1).cast("long"), F.size(col)) - 2
    upper = F.sequence(F.lit(0).cast("long"), F.shiftright(last, 16))
    lower = F.sequence(F.lit(0).cast("long"), F.least(last, F.lit(65535)))
    exploded = (itemsets.where(F.size(col) >= 2).select("*", F.explode(upper).alias("_upper"))
                .repartition("_upper", col).select("*", F.explode(lower).alias("_lower"))
                .withColumn("_code", F.shiftleft("_upper", 16) + F.col("_lower"))
                .where((F.col("_code") >= 1) & (F.col("_code") <= last)).drop("_upper", "_lower"))
    subset = F.filter(F.col(col), lambda m, i: F.call_function("bit_get", F.col("_code"), i) == 1)
    return exploded.withColumn("subset", subset).drop("_code")


def projection_counts(keys_tx: DataFrame, itemsets: DataFrame, n_rows: int) -> DataFrame:
    """Exact contingency tables of arbitrary itemsets ``(set_id, members)``.

    Every feature occurrence is joined to the itemsets holding that feature,
    bits are OR-ed per transaction and itemset, and masks are counted.
    Transactions holding no member form mask 0, derived as ``N`` minus the rest,
    so rows holding nothing relevant never move.  If any itemset has more members
    than a mask has room for, every ``mask`` is an array of masks.
    """
    longest = itemsets.agg(F.max(F.size("members"))).first()[0] or 0
    n_masks = max(1, math.ceil(longest / MASK_MEMBERS))
    member_bits = itemsets.select(
        "set_id", F.posexplode("members").alias("bit", "rank"))
    occ = keys_tx.select("tid", F.explode("keys").alias("rank"))
    hits = occ.join(member_bits, "rank")
    own = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") % MASK_MEMBERS)
    none = F.lit(0).cast("long")
    masks = [F.bit_or(F.when(F.floor(F.col("bit") / MASK_MEMBERS) == i, own).otherwise(none)) for i in range(n_masks)]
    per_row = hits.groupBy("tid", "set_id").agg((masks[0] if n_masks == 1 else F.array(*masks)).alias("mask"))
    nonzero = per_row.groupBy("set_id", "mask").agg(F.count(F.lit(1)).alias("n"))
    seen = nonzero.groupBy("set_id").agg(F.sum("n").alias("seen"))
    zero = (
        itemsets.select("set_id").join(seen, "set_id", "left")
        .select("set_id", (none if n_masks == 1 else F.array(*[none] * n_masks)).alias("mask"),
                (F.lit(n_rows) - F.coalesce("seen", F.lit(0))).alias("n"))
    )
    return nonzero.unionByName(zero).where(F.col("n") > 0)


def joint_entropy(cells: DataFrame, n_rows: int, key: str = "set_id") -> DataFrame:
    """Entropy of each itemset's cells: ``key``, ``n_cells``, ``entropy``."""
    return (
        cells.where(F.col("n") > 0).groupBy(key)
        .agg(F.count(F.lit(1)).cast("int").alias("n_cells"), F.sum(xlogx(F.col("n"))).alias("sx"))
        .select(key, "n_cells", entropy_from_cells(F.col("sx"), F.lit(n_rows)).alias("entropy"))
    )


def marginalize(cells: DataFrame, positions: list[int]) -> DataFrame:
    """A subset's table from a superset's: the subset's member ``j`` is the
    superset's member ``positions[j]``.  Bits are repacked and counts summed."""
    if len(positions) > MASK_MEMBERS:
        raise ValueError(f"a subset has at most {MASK_MEMBERS} members, got {len(positions)}")
    wide = cells.schema["mask"].dataType.typeName() == "array"
    mask = F.lit(0).cast("long")
    for j, pos in enumerate(positions):
        mask = mask + F.call_function("shiftleft", member_bit(F.col("mask"), pos, wide), F.lit(j))
    return cells.groupBy(mask.alias("mask")).agg(F.sum("n").alias("n")).where(F.col("n") > 0)


def extension_counts(keys_tx: DataFrame, prefix: list, group: Column | None = None) -> DataFrame:
    """For every feature outside ``prefix`` and every prefix cell, the rows of
    that cell holding the feature: ``grp``, ``rank``, ``mask``, ``n_present``."""
    arr = F.array(*[F.lit(p) for p in prefix]).cast("array<long>")
    grp = (group if group is not None else F.lit(0)).cast("int")
    masked = keys_tx.select(grp.alias("grp"), "keys",
                            cell_key(F.col("keys"), arr, len(prefix)).alias("mask"))
    return (
        masked.select("grp", "mask", F.explode(F.array_except("keys", arr)).alias("rank"))
        .groupBy("grp", "rank", "mask").agg(F.count(F.lit(1)).alias("n_present"))
    )


def prefix_cells(keys_tx: DataFrame, prefix: list, group: Column | None = None) -> DataFrame:
    """Cell counts of ``prefix`` (selection order bits): ``grp``, ``mask``, ``n``."""
    arr = F.array(*[F.lit(p) for p in prefix]).cast("array<long>")
    grp = (group if group is not None else F.lit(0)).cast("int")
    return (
        keys_tx.select(grp.alias("grp"), cell_key(F.col("keys"), arr, len(prefix)).alias("mask"))
        .groupBy("grp", "mask").agg(F.count(F.lit(1)).alias("n"))
    )


def _cell_grid(features: DataFrame, cells: DataFrame) -> DataFrame:
    """Every ``rank`` of ``features`` beside every row of ``cells``.

    Up to ``MAX_LITERAL_CELLS`` cells (checked by a bounded take) travel as a
    literal array expanded on each feature row, with no shuffle.  Beyond it
    the cells are hashed into buckets, every feature row is repeated once per
    bucket, and the two meet in an equi-join on the bucket, so the pairs are
    built across all tasks."""
    rows = cells.limit(MAX_LITERAL_CELLS + 1).collect()
    if len(rows) <= MAX_LITERAL_CELLS:
        literal = F.array(*[
            F.struct(F.lit(r["grp"]).alias("grp"), F.lit(r["mask"]).cast("long").alias("mask"),
                     F.lit(r["n"]).cast("long").alias("n"))
            for r in rows
        ])
        return features.select("rank", F.inline(literal))
    buckets = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = cells.withColumn("_b", F.pmod(F.xxhash64("grp", "mask"), F.lit(buckets)))
    spread = features.select("rank", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("_b"))
    return spread.join(keyed, "_b").select("rank", "grp", "mask", "n")


def extension_cells(keys_tx: DataFrame, vocab: DataFrame, prefix: list) -> DataFrame:
    """Present and absent counts of every remaining feature in every observed
    prefix cell: ``rank``, ``mask``, ``n_present``, ``n_absent``.  Absence is
    the parent count minus presence, so the rows are read once."""
    ext = extension_counts(keys_tx, prefix)
    remaining = vocab.where(~F.col("rank").isin(list(prefix))).select("rank")
    grid = _cell_grid(remaining, prefix_cells(keys_tx, prefix))
    return (
        grid.join(ext, ["grp", "rank", "mask"], "left")
        .select("rank", "mask",
                F.coalesce("n_present", F.lit(0)).cast("long").alias("n_present"),
                (F.col("n") - F.coalesce("n_present", F.lit(0))).cast("long").alias("n_absent"))
    )


def upper_bounds(candidates: DataFrame, subset_entropy: DataFrame, single_entropy: DataFrame,
                 n_rows: int) -> DataFrame:
    """Entropy upper bounds by subadditivity: for candidate ``members`` and
    each scored proper subset ``S`` of it, ``H(S) + Σ H(f)`` over the members
    outside ``S``; the bound is the least of those, ``Σ H(f)`` over all members
    and ``ln N``.

    ``subset_entropy`` holds ``subset`` (rank array) and ``h``;
    ``single_entropy`` holds ``rank`` and ``h`` of every member.

    ``H(S) − Σ H(f)`` over the members of ``S`` is what knowing ``S`` saves, the
    same for every candidate that contains it.  A scored subset meets the
    candidates that hold its first member, so no candidate's subsets are listed.
    """
    single = single_entropy.select("rank", F.col("h").alias("h_one"))
    members = candidates.select("set_id", "members", F.explode("members").alias("rank"))
    alone = members.join(single, "rank").groupBy("set_id").agg(F.sum("h_one").alias("alone"))
    saved = (subset_entropy.where(F.size("subset") > 0).select("subset", "h", F.explode("subset").alias("rank")).join(single, "rank")
             .groupBy("subset", "h").agg((F.col("h") - F.sum("h_one")).alias("saved")))
    within = (F.size("subset") < F.size("members")) & (F.size(F.array_except("subset", "members")) == 0)
    best = (members.join(saved.select("subset", "saved", F.col("subset")[0].alias("rank")), "rank").where(within)
            .groupBy("set_id").agg(F.min("saved").alias("saved")))
    return alone.join(best, "set_id", "left").select("set_id", F.least(
        F.col("alone") + F.coalesce("saved", F.lit(0.0)), F.lit(math.log(n_rows) if n_rows > 0 else 0.0)).alias("bound"))


def names_of(ranks: Column, names: dict) -> Column:
    """Feature names for an array of ranks via a small literal map."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in names.items()))
    return F.transform(ranks, lambda r: m[r])

