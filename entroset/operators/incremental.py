"""Two-phase mining kept current while splits arrive one by one.

A split that arrives is searched alone and proposes its prefix.  What is stored are
counts: the cells of every proposed prefix, alone and with each further feature, over
every split.  So a new split costs a search of its own rows, a count of the known
prefixes over them and, if its prefix is new, one count of that prefix over the
earlier splits; those are never searched again.

All tables are new folders, and a state file written last names the ones that count.
A stop at any moment therefore leaves the state before, and a split delivered again
takes the place of its earlier version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.state import load_state, save_state
from . import mining

EMPTY = {"arrivals": 0, "splits": {}, "prefixes": [], "counts": []}


def finished_splits(spark: SparkSession, folder: str) -> dict[str, dict]:
    """The splits taken in so far by name, each with its version, rows and prefix."""
    return (load_state(spark, folder) or EMPTY)["splits"]


def _count(rows: DataFrame, prefixes: dict[int, list], path: str) -> None:
    """Write the cells of ``prefixes`` over rows (split, version, keys), with and without each further feature."""
    length = max(map(len, prefixes.values()))
    groups = F.array(*[F.struct(F.lit(number).alias("grp"), F.array(*map(F.lit, prefix)).cast("array<long>").alias("prefix"))
                       for number, prefix in prefixes.items()])
    cells = rows.select("split", "version", "keys", F.inline(groups)).select(
        "split", "version", "grp", mining.cell_key(F.col("keys"), F.col("prefix"), length).alias("mask"),
        F.array_append(F.array_except("keys", "prefix"), F.lit(None).cast("long")).alias("keys"))
    (cells.select("split", "version", "grp", "mask", F.explode("keys").alias("key"))
     .groupBy("split", "version", "grp", "mask", "key").agg(F.count(F.lit(1)).alias("n")).write.parquet(path))


def take_in(tx: DataFrame, name: str, features: DataFrame, k: int, folder: str) -> dict:
    """Take in the rows of split ``name`` and return the best set over all splits so far.

    ``tx`` has the transactions (tid, keys) of this split over ``features`` (key, the
    ranks of the feature list).  Returns n_rows, itemset (ascending ranks) and entropy,
    equal to two-phase mining of all splits in one go."""
    if k - 1 > mining.MASK_MEMBERS:
        raise ValueError(f"k must be at most {mining.MASK_MEMBERS + 1}, got {k}")
    spark = tx.sparkSession
    state = load_state(spark, folder) or EMPTY
    inp = mining.prepare(tx, tid="tid", features=features)
    mining.validate_k(k, inp.n_features)
    prefix = sorted(row[2] for row in mining.greedy_per_split(inp, k - 1)) if k > 1 else []
    version, unique = state["arrivals"] + 1, uuid.uuid4().hex
    own, counted = f"{folder}/rows-{unique}", f"{folder}/counts-{unique}"
    inp.table.select(F.lit(name).alias("split"), F.lit(version).alias("version"), "keys").write.parquet(own)
    earlier = {n: s for n, s in state["splits"].items() if n != name}
    splits = earlier | {name: {"version": version, "rows": own, "n": inp.n_rows, "prefix": prefix}}
    prefixes, counts = list(state["prefixes"]), [*state["counts"], counted]
    if prefix not in prefixes:
        prefixes.append(prefix)
        if earlier:
            counts.append(f"{counted}-earlier")
            _count(spark.read.parquet(*[s["rows"] for s in earlier.values()]), {len(prefixes) - 1: prefix}, counts[-1])
    _count(spark.read.parquet(own), dict(enumerate(prefixes)), counted)
    state = {"arrivals": version, "splits": splits, "prefixes": prefixes, "counts": counts}
    best = _best(spark, state, inp)
    save_state(spark, folder, version, state)
    return best


def merged_counts(spark: SparkSession, state: dict, proposed: list[list]) -> DataFrame:
    """The stored counts of ``proposed`` prefixes over the current splits: grp (the prefix's place), mask, key, c1.

    The short lists of splits and prefixes are sent to the counts, which never leave the executors."""
    places = spark.createDataFrame([(state["prefixes"].index(p), i) for i, p in enumerate(proposed)], "grp int, place int")
    current = spark.createDataFrame([(n, s["version"]) for n, s in state["splits"].items()], "split string, version int")
    counts = spark.read.parquet(*state["counts"]).join(F.broadcast(current), ["split", "version"])
    return (counts.join(F.broadcast(places), "grp")
            .groupBy(F.col("place").alias("grp"), "mask", "key").agg(F.sum("n").alias("c1")))


def _best(spark: SparkSession, state: dict, inp: mining.MiningInput) -> dict:
    splits, n_rows = state["splits"], sum(s["n"] for s in state["splits"].values())
    proposed = mining.distinct_sets(s["prefix"] for s in splits.values())
    merged = merged_counts(spark, state, proposed)
    parent = merged.where("key is null").select("grp", "mask", F.col("c1").alias("c"))
    if len(proposed) << max(map(len, proposed)) <= mining.PARENT_COLLECT_ROWS:
        parent = F.broadcast(parent)
    counts = merged.where("key is not null").withColumn("n", F.lit(n_rows).cast("long"))
    best = mining.pick_best_set(mining.proposals_from_counts(proposed, counts, parent, inp.lowest_unused))
    return {"n_rows": n_rows, "itemset": best["itemset"], "entropy": best["entropy"]}
