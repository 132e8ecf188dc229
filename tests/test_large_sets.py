"""Sets with more members than one mask has room for, bounds and recounts."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute
from entroset.operators import cells, mining, two_phase

SETS = "set_id string, members array<bigint>"


def frame(spark, rows):
    return spark.createDataFrame([(i, sorted(r)) for i, r in enumerate(rows)], "tid long, keys array<bigint>")


def named(spark, sets):
    return spark.createDataFrame([(",".join(map(str, s)), list(s)) for s in sets], SETS)


@pytest.fixture(scope="module")
def wide(spark):
    rng = random.Random(8)
    common = set(range(0, 70, 3))
    rows = [common ^ {rng.randrange(70) for _ in range(rng.choice([0, 1, 2]))} for _ in range(60)] + [set(), {69}, {5, 69}]
    return frame(spark, rows).cache(), rows


def number(mask):
    return sum(m << 63 * i for i, m in enumerate(mask)) if isinstance(mask, list) else mask


def test_cells_of_seventy_members(spark, wide):
    df, rows = wide
    members = list(range(70))
    table = cells.projection_counts(df, named(spark, [members, [0, 69]]), len(rows)).cache()
    found = {s: {number(r["mask"]): r["n"] for r in table.where(F.col("set_id") == s).collect()}
             for s in (",".join(map(str, members)), "0,69")}
    assert found == {",".join(map(str, s)): dict(brute.cells_of(rows, s)) for s in (members, [0, 69])}
    pair = cells.marginalize(table.where("set_id != '0,69'"), [3, 69])
    assert {r["mask"]: r["n"] for r in pair.collect()} == dict(brute.cells_of(rows, [3, 69]))
    held = cells.project(df, members, "keys", ["tid"]).collect()
    assert [number(r["mask"]) for r in sorted(held)] == [sum(1 << i for i in row) for row in rows]


def test_bounds_of_a_set_of_forty(spark, wide):
    df, rows = wide
    sets = [list(range(40)), [3, 4], [5]]
    subsets = [[0, 3], [6, 9, 12], [3], [50, 51], [3, 4]]
    vocab = spark.createDataFrame([(f"f{i}", i) for i in range(70)], "item string, rank bigint")
    scored = spark.createDataFrame([(s, brute.entropy(rows, s)) for s in subsets], "subset array<bigint>, h double")
    singles = cells.item_entropy(df, vocab, len(rows)).selectExpr("rank", "entropy AS h")
    found = {r["set_id"]: r["bound"] for r in cells.upper_bounds(named(spark, sets), scored, singles, len(rows)).collect()}
    for s in sets:
        sums = [brute.entropy(rows, x) + sum(brute.entropy(rows, [f]) for f in s if f not in x)
                for x in subsets if set(x) < set(s)] + [sum(brute.entropy(rows, [f]) for f in s)]
        assert found[",".join(map(str, s))] == pytest.approx(min(*sums, math.log(len(rows))), abs=1e-9)


def test_recount_of_any_sets(spark, wide):
    df, rows = wide
    sets = [list(range(66)) + [r] for r in (67, 68)] + [list(c) for c in combinations(range(3), 2)] + [[7], [1, 2, 3]]
    found = {tuple(r["members"]): r["entropy"] for r in two_phase.rescore(
        df, spark.createDataFrame([(s,) for s in sets + sets[:1]], "members array<bigint>"), len(rows)).collect()}
    assert found == {tuple(s): pytest.approx(brute.entropy(rows, s), abs=1e-9) for s in sets}


@pytest.mark.parametrize("k", [1, 2, 4, 67])
def test_split_by_split_route_finds_the_same_winner(spark, wide, k):
    df, rows = wide
    vocab = spark.createDataFrame([(f"f{i}", i) for i in range(70)], "item string, rank bigint")
    split = F.pmod("tid", F.lit(3))
    inp = mining.prepare(df, tid="tid", features=vocab.select(F.col("rank").alias("key")))
    if k == 67:  # long prefixes given, as finding them would take many rounds
        prefixes = {0: list(range(66)), 1: list(range(66))[::-1], 2: list(range(2, 68))}
        best, _ = mining.best_proposal(inp, mining.distinct_sets(prefixes.values()))
    else:
        trace = mining.greedy_per_split(inp, k - 1, split) if k > 1 else []
        prefixes = mining.split_prefixes(trace, k - 1) or {s: [] for s in range(3)}
        best = mining.mine_two_phase(inp, k, split)
    pruned = two_phase.mine_two_phase_pruned(df, split, vocab, prefixes, len(rows))
    assert (pruned["itemset"], pruned["entropy"]) == (best["itemset"], pytest.approx(best["entropy"], abs=1e-9))


def test_prefixes_that_cannot_win_are_not_extended(spark):
    rng = random.Random(2)
    chances = [0.5] * 4 + [0.02] * 30
    rows = [{f for f, p in enumerate(chances) if rng.random() < p} for _ in range(400)]
    inp = mining.prepare(frame(spark, rows), tid="tid")
    prefixes = [[0, 1], *([f, f + 1] for f in range(4, 33))]
    best, visited = mining.best_proposal(inp, prefixes)
    assert len(visited) <= 4 < len(prefixes)
    every = mining.best_extensions_of_prefixes(inp, prefixes)
    assert best == mining.pick_best_set(every)
    for bound, scored in zip(mining.extension_bounds(inp, prefixes), every):
        assert bound >= scored["entropy"] - 1e-12
