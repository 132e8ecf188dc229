"""Cell tables, subsets, marginals and bounds against brute force."""

import math
import random
from itertools import combinations

import pytest

from entroset.operators import cells

import brute


@pytest.fixture(scope="module")
def keyed(spark):
    rnd = random.Random(3)
    rows = [sorted({r for r in range(6) if rnd.random() < 0.4}) for _ in range(80)] + [[], []]
    df = spark.createDataFrame([(i, [int(x) for x in r]) for i, r in enumerate(rows)], "tid long, keys array<bigint>")
    return df, [set(r) for r in rows]


def sets_frame(spark, sets):
    return spark.createDataFrame([(",".join(map(str, s)), [int(x) for x in s]) for s in sets],
                                 "set_id string, members array<bigint>")


def test_projection_counts_and_entropy(spark, keyed):
    df, rows = keyed
    sets = [list(c) for c in combinations(range(5), 2)] + [[0, 1, 2]]
    tab = cells.projection_counts(df, sets_frame(spark, sets), len(rows))
    got = {}
    for r in tab.collect():
        got.setdefault(r["set_id"], {})[r["mask"]] = r["n"]
    for s in sets:
        expect = brute.cells_of(rows, s)
        assert got[",".join(map(str, s))] == {m: n for m, n in expect.items() if n}
    ent = {r["set_id"]: r["entropy"] for r in cells.joint_entropy(tab, len(rows)).collect()}
    for s in sets:
        assert ent[",".join(map(str, s))] == pytest.approx(brute.entropy(rows, s), abs=1e-12)


@pytest.mark.parametrize("literal_bound", [cells.MAX_LITERAL_CELLS, 1])
def test_extension_cells_by_both_routes(spark, keyed, monkeypatch, literal_bound):
    monkeypatch.setattr(cells, "MAX_LITERAL_CELLS", literal_bound)
    df, rows = keyed
    vocab = spark.createDataFrame([(r,) for r in range(8)], "rank long")
    prefix = [0, 1, 2]
    got = {(r["rank"], r["mask"]): (r["n_present"], r["n_absent"])
           for r in cells.extension_cells(df, vocab, prefix).collect()}
    parents = {m: n for m, n in brute.cells_of(rows, prefix).items() if n}
    expect = {}
    for f in range(3, 8):
        for m, n in parents.items():
            held = sum(1 for r in rows if f in r and sum(1 << i for i, p in enumerate(prefix) if p in r) == m)
            expect[(f, m)] = (held, n - held)
    assert got == expect


def test_marginal_equals_direct_count(spark, keyed):
    df, rows = keyed
    tab = cells.projection_counts(df, sets_frame(spark, [[0, 1, 2, 3]]), len(rows))
    got = {r["mask"]: r["n"] for r in cells.marginalize(tab, [1, 3]).collect()}
    assert got == {m: n for m, n in brute.cells_of(rows, [1, 3]).items() if n}


def test_subsets_of_sets(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([7],)], "members array<bigint>")
    got = sorted(tuple(r["subset"]) for r in cells.itemset_subsets(df).collect())
    assert got == [(1,), (1, 2), (1, 3), (2,), (2, 3), (3,)]


def test_bounds_are_never_below_entropy(spark, keyed):
    df, rows = keyed
    triples = [list(c) for c in combinations(range(6), 3)]
    pairs = [list(c) for c in combinations(range(6), 2)]
    pair_h = cells.joint_entropy(cells.projection_counts(df, sets_frame(spark, pairs), len(rows)), len(rows))
    subset_entropy = sets_frame(spark, pairs).join(pair_h, "set_id").selectExpr("members AS subset", "entropy AS h")
    vocab = spark.createDataFrame([(f"f{i}", i) for i in range(6)], "item string, rank bigint")
    singles = cells.item_entropy(df, vocab, len(rows)).selectExpr("rank", "entropy AS h")
    bounds = cells.upper_bounds(sets_frame(spark, triples), subset_entropy, singles, len(rows)).collect()
    assert len(bounds) == 20
    for r in bounds:
        s = [int(x) for x in r["set_id"].split(",")]
        assert r["bound"] >= brute.entropy(rows, s) - 1e-12
        assert r["bound"] <= math.log(len(rows)) + 1e-12


def test_bits_string(spark):
    df = spark.createDataFrame([([0, 2],), ([],), ([4],)], "keys array<bigint>")
    got = [r[0] for r in df.select(cells.bits_string(df["keys"], 5)).collect()]
    assert got == ["10100", "00000", "00001"]
