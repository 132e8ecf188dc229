"""What the presence of features tells about a label.

The information of a set ``X`` about a label ``Y`` is ``H(X) + H(Y) - H(X, Y)``: how
much less is unknown of the label once it is known which members a row holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.entropy import SCORE_DIGITS, score, xlogx
from ..functions.masks import cell_key
from ..session import freeze
from .mining import MiningInput
from .text import sized_side


def labelled_rows(inp: MiningInput, labels: DataFrame, key: str) -> DataFrame:
    """Rows with a label: label (its name), value, keys; a row has one for each label that is not null.

    ``labels`` has the rows' ids as ``key`` and one column for each label."""
    names = [c for c in labels.columns if c != key]
    values = F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).cast("string").alias("value")) for n in names])
    return freeze(inp.table.join(labels.select(F.col(key).alias("tid"), F.inline(values)).where("value is not null"), "tid")
                  .select("label", "value", "keys"))


def _with_cells(rows: DataFrame, sets: dict[str, list], key_type: T.DataType) -> DataFrame:
    """Rows with the cell of their label's set as ``mask``.

    The sets go to the rows: dealt by label, all rows would meet in as many tasks as there are labels."""
    width = max((len(s) for s in sets.values()), default=0)
    chosen = rows.sparkSession.createDataFrame(list(sets.items()), T.StructType([
        T.StructField("label", T.StringType()), T.StructField("chosen", T.ArrayType(key_type))]))
    return rows.join(F.broadcast(chosen), "label").withColumn("mask", cell_key(F.col("keys"), F.col("chosen"), width))


def label_information(rows: DataFrame, sets: dict[str, list], key_type: T.DataType) -> dict[str, tuple[int, float, float]]:
    """Rows, label entropy and information of each label's set."""
    cells = _with_cells(rows, sets, key_type).groupBy("label", "mask", "value").agg(F.count(F.lit(1)).alias("n"))

    def spread(*by: str) -> DataFrame:
        """Σ c·ln c over the cells of ``by``."""
        return cells.groupBy("label", *by).agg(F.sum("n").alias("n")).groupBy("label").agg(
            F.sum("n").alias("n"), F.sum(xlogx(F.col("n"))).alias("s"))
    x, y, both = spread("mask").alias("x"), spread("value").alias("y"), spread("mask", "value").alias("both")
    log_n = F.log(F.col("x.n"))
    of_label = F.greatest(log_n - F.col("y.s") / F.col("x.n"), F.lit(0.0))
    found = x.join(y, "label").join(both, "label").select(
        "label", "x.n", of_label, F.greatest(log_n - (F.col("x.s") + F.col("y.s") - F.col("both.s")) / F.col("x.n"), F.lit(0.0)))
    return {r[0]: (r[1], r[2], min(r[2], r[3])) for r in found.collect()}


def _most_informative(rows: DataFrame, sets: dict[str, list], key_type: T.DataType) -> dict[str, tuple]:
    """Of the features that rows hold, the one that adds most to each label's set: (key, what it adds).

    There are far fewer cells than counts of features in them, so cells are broadcast to the counts
    unless labels have very many values."""
    masked = _with_cells(rows, sets, key_type)
    parent = freeze(masked.groupBy("label", "mask", "value").agg(F.count(F.lit(1)).alias("c")))
    held = (masked.select("label", "mask", "value", F.explode(F.array_except("keys", "chosen")).alias("key"))
            .groupBy("label", "mask", "value", "key").agg(F.count(F.lit(1)).alias("c1")))

    def split(c, c1):
        return xlogx(c) - xlogx(c1) - xlogx(c - c1)
    sizes = parent.groupBy("label", "mask").agg(F.sum("c").alias("of_mask"))
    total = parent.groupBy("label").agg(F.sum("c").alias("n"))
    joint = (held.join(sized_side(parent), ["label", "mask", "value"]).groupBy("label", "mask", "key")
             .agg(F.sum("c1").alias("c1"), F.sum(split(F.col("c"), F.col("c1"))).alias("joint")))
    added = (joint.join(sized_side(sizes), ["label", "mask"]).groupBy("label", "key")
             .agg(F.sum(split(F.col("of_mask"), F.col("c1")) - F.col("joint")).alias("s")).join(F.broadcast(total), "label")
             .select("label", "key", (F.col("s") / F.col("n")).alias("added")))
    best = added.groupBy("label").agg(F.min(F.struct((-score(F.col("added"))).alias("o"), "key", "added")).alias("b"))
    return {r["label"]: (r["b"]["key"], r["b"]["added"]) for r in best.collect()}


def mine_for_labels(inp: MiningInput, rows: DataFrame, k: int) -> dict[str, list]:
    """For each label the ``k`` features chosen one after another so that the set's
    information about it is highest; ties go to the lowest key."""
    sets: dict[str, list] = {r["label"]: [] for r in rows.select("label").distinct().collect()}
    for _ in range(k if sets else 0):
        best = _most_informative(rows, sets, inp.key_type)
        for label, chosen in sets.items():
            unused = inp.lowest_unused(chosen)
            key, added = best.get(label, (unused, 0.0))
            if round(added, SCORE_DIGITS) <= 0 and unused is not None:
                key = min(key, unused)
            if key is None:
                raise ValueError("no feature left to add")
            chosen.append(key)
    return sets
