"""A Merkle tree over a table of documents, and each row's proof that it belongs.

Every source has a tree of its own, and the roots of the sources are the leaves
of one tree above them.  Nodes are labelled with the interval of leaf ranks that
they cover.  A node's ancestor on any level is the one node there whose interval
contains its own; it lies in a bucket that follows from the node's place, so that
a containment join meets at most one run of nodes for each parent.  The siblings
of a node are what remains of its parent's interval without its own.

A digest is the lower-case hex SHA-256 of its inputs joined together.  With every
leaf's siblings at hand, the root can be computed again from any one row: it comes
out the same only if that row is unchanged.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import with_dense_index
from .storage import stored

#: Nodes that share a parent.
RUN = 16

#: Columns that place a node: its tree, its place on its level and the level's width.
PLACE = ["tree", "place", "width"]

STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _leaves(rows: DataFrame) -> DataFrame:
    """Number the rows (tree, doc_id, digest, ...) of every tree from 0, by doc_id.

    The table is cut into sorted ranges, which split even a tree that holds most
    rows; a range's part of a tree starts where the ranges before it end.  Rows of
    one doc_id follow the order of their digests, and equal rows can change places
    without changing any node."""
    order = ["tree", "doc_id", "digest", "_tie"]
    ranges = stored(rows.withColumn("_tie", F.monotonically_increasing_id())
                    .repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
                    .withColumn("_range", F.spark_partition_id())
                    .withColumn("_at", F.monotonically_increasing_id()), "leaves")
    tree = Window.partitionBy("tree")
    parts = stored(ranges.groupBy("_range", "tree").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("n"))
                   .select("_range", "tree", F.sum("n").over(tree).alias("width"),
                           (F.col("_from") - F.sum("n").over(tree.orderBy("_range")) + F.col("n")).alias("_shift")),
                   "ranges")
    ranked = ranges.join(parts, ["_range", "tree"]).withColumn("place", F.col("_at") - F.col("_shift"))
    return ranked.select(*PLACE, F.col("place").alias("first"), F.col("place").alias("last"),
                         *[c for c in rows.columns if c != "tree"])


def _parents(nodes: DataFrame, run: int) -> DataFrame:
    """The level above ``nodes``: each parent with its children and the interval that they cover."""
    children = F.array_sort(F.collect_list(F.struct(*[c for c in nodes.columns if c not in [*PLACE, "children"]])))
    above = (nodes.where("width > 1")
             .groupBy("tree", F.floor(F.col("place") / run).alias("place"), F.ceil(F.col("width") / run).alias("width"))
             .agg(children.alias("children")))
    return above.select(*PLACE, F.col("children")[0]["first"].alias("first"),
                        F.element_at("children", -1)["last"].alias("last"),
                        digest(F.array_join("children.digest", "")).alias("digest"), "children")


def grow(leaves: DataFrame, run: int = RUN) -> list[DataFrame]:
    """All levels of the trees over ``leaves``, which come first."""
    levels = [leaves]
    width = leaves.agg(F.max("width")).first()[0] or 0
    while width > 1:
        levels.append(stored(_parents(levels[-1], run), "nodes"))
        width = ceil(width / run)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree, digest."""
    tops = [level.where("width = 1").select("tree", "digest") for level in levels]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def _siblings(children: Column, first: Column, last: Column) -> Column:
    """What a parent's interval holds before and after that of one child."""
    def joined(beside):
        return F.array_join(F.transform(F.filter(children, beside), lambda c: c["digest"]), "")
    return F.array(F.struct(joined(lambda c: c["last"] < first).alias("left"),
                            joined(lambda c: c["first"] > last).alias("right")))


def paths(levels: list[DataFrame], outer: DataFrame, run: int = RUN) -> DataFrame:
    """The leaves, each with the siblings on its way up as ``path``, and what ``outer`` says.

    ``outer`` has a row for each tree: its ``tree``, the ``path`` that leads on
    from its root, and any other columns."""
    carried = [c for c in outer.columns if c != "tree"]
    known = None
    for level in reversed(levels[1:]):
        placed = level.where("width = 1").join(outer, "tree")
        if known is not None:
            up = known.select(*[F.col(c).alias(f"up_{c}") for c in known.columns])
            inner = level.where("width > 1").join(
                up, (F.col("tree") == F.col("up_tree")) & (F.floor(F.col("place") / run) == F.col("up_place"))
                & (F.col("up_first") <= F.col("first")) & (F.col("last") <= F.col("up_last")))
            way = F.concat(_siblings(F.col("up_children"), F.col("first"), F.col("last")), "up_path")
            placed = placed.unionByName(inner.select(
                *level.columns, *[way.alias(c) if c == "path" else F.col(f"up_{c}").alias(c) for c in carried]))
        known = placed
    held = [c for c in levels[0].columns if c not in PLACE]
    found = levels[0].where("width = 1").join(outer, "tree").select("tree", *held, *carried)
    if known is None:
        return found
    leaf = known.select("tree", "children", *carried, F.explode("children").alias("leaf"))
    way = F.concat(_siblings(F.col("children"), F.col("leaf.first"), F.col("leaf.last")), "path")
    return found.unionByName(leaf.select("tree", *[F.col(f"leaf.{c}").alias(c) for c in held],
                                         *[way.alias(c) if c == "path" else F.col(c) for c in carried]))


def document_proofs(documents: DataFrame, received: str = "text", run: int = RUN) -> DataFrame:
    """Prove every document against the root of the whole table.

    A leaf is the digest of doc_id, source, lang, n_chars and text.  ``received``
    names a column with each text as it arrived somewhere else; the root is
    computed again from that text and the siblings of the original leaf.  Returns
    a row for each input row: doc_id, leaf, subroot (of its source), root, proof
    (its siblings' digests, from the leaf's level upwards and from left to right,
    joined together), folded_root and verified (whether that is the root).

    Null values have a leaf of their own, unlike that of an empty text, and a null
    source or doc_id comes before all others.  Rows that repeat a doc_id are leaves
    of their own.  An only row is the root itself and has an empty proof; an empty
    table gives none.  Other columns play no part."""
    names = ("doc_id", "source", "lang", "n_chars")
    values = [F.col(c) for c in names]
    rows = stored(documents.select(
        F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("-")).alias("tree"), "doc_id",
        row_digest(*values, F.col("text")).alias("digest"),
        F.when(~F.col(received).eqNullSafe(F.col("text")), row_digest(*values, F.col(received))).alias("changed")), "digests")
    sources = grow(stored(_leaves(rows), "leaves"), run)
    subroots = stored(roots(sources), "roots")
    ranked = with_dense_index(subroots, ["tree"], "place")
    n_sources = subroots.count()
    top = grow(stored(ranked.select(
        F.lit("").alias("tree"), "place", F.lit(n_sources).cast("long").alias("width"), F.col("place").alias("first"),
        F.col("place").alias("last"), "digest", F.col("tree").alias("source_tree")), "leaves"), run)
    whole = roots(top).select("tree", F.array().cast(STEPS).alias("path"), F.col("digest").alias("root"))
    outer = paths(top, whole, run).select(
        F.col("source_tree").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    found = paths(sources, stored(outer, "subroots"), run)
    folded = F.aggregate("path", F.coalesce("changed", "digest"), lambda node, s: digest(s["left"], node, s["right"]))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return (found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof"),
                         folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
