"""Greedy and two-phase mining against plain-Python brute force and the
hand-worked examples."""

import random

import pytest
from pyspark.sql import functions as F

from entroset.operators import mining

import brute


def tx_frame(spark, rows, split=None):
    data = [(i, sorted(set(r)), (i % split) if split else 0) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "id long, items array<string>, s int")


def prepare(spark, rows, features):
    tx = tx_frame(spark, rows)
    feats = spark.createDataFrame([(f,) for f in features], "key string")
    kept = tx.withColumn("items", F.filter("items", lambda x: x.isin(list(features))))
    return mining.prepare(kept, keys="items", tid="id", features=feats)


# Five transactions over features F, D, S, P, E (keys chosen so ascending
# string order is the feature-list order).
F1_ROWS = [["aF", "cS", "dP", "eE"], ["aF", "bD", "eE"], ["aF", "dP", "eE"],
           ["aF", "cS", "dP", "eE"], ["aF", "bD", "dP", "eE"]]
F1_FEATURES = ["aF", "bD", "cS", "dP", "eE"]


def test_greedy_trace_of_five_rows(spark):
    inp = prepare(spark, F1_ROWS, F1_FEATURES)
    steps = mining.mine_greedy(inp, 4)
    assert [s[1] for s in steps] == ["bD", "cS", "dP", "aF"]
    assert [round(s[2], 6) for s in steps] == [0.673012, 1.054920, 1.332179, 1.332179]


def test_item_order_does_not_matter(spark):
    rows = [["a", "b", "x"], ["b", "a", "x"], ["a"], ["a"], ["b"], ["b"], ["z"], ["z"]]
    inp = prepare(spark, rows, ["a", "b", "x", "z"])
    steps = mining.mine_greedy(inp, 3)
    assert [s[1] for s in steps] == ["a", "b", "x"]
    assert round(steps[-1][2], 6) == 1.386294


def test_greedy_is_not_optimal_and_empty_rows_count(spark):
    rows = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["b"], ["a", "c"], ["c"], ["z"], ["z"]]
    inp = prepare(spark, rows, ["a", "b", "c"])
    assert inp.n_rows == 8
    steps = mining.mine_greedy(inp, 2)
    assert [s[1] for s in steps] == ["a", "b"]
    assert round(steps[-1][2], 6) == 1.255482


def test_bad_k_and_no_rows(spark):
    inp = prepare(spark, F1_ROWS, F1_FEATURES)
    with pytest.raises(ValueError):
        mining.mine_greedy(inp, 0)
    with pytest.raises(ValueError):
        mining.mine_greedy(inp, 5)
    empty = prepare(spark, [], F1_FEATURES)
    with pytest.raises(ValueError):
        mining.mine_greedy(empty, 2)


def test_identical_rows_take_lowest_ranks(spark):
    inp = prepare(spark, [["bD"], ["bD"], ["bD"]], F1_FEATURES)
    steps = mining.mine_greedy(inp, 2)
    assert [s[1] for s in steps] == ["aF", "bD"]
    assert all(s[2] == 0.0 for s in steps)


def random_rows(seed, n_rows=60, n_feat=7):
    rnd = random.Random(seed)
    feats = [f"f{i}" for i in range(n_feat)]
    weights = [0.6, 0.5, 0.45, 0.3, 0.2, 0.05, 0.0]
    rows = []
    for _ in range(n_rows):
        r = [f for f, w in zip(feats, weights) if rnd.random() < w]
        if rnd.random() < 0.2:
            r += ["zz_unknown"]
        rows.append(r)
    rows += [[], [], rows[0], rows[0]]
    return rows, feats


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_greedy_matches_brute_force(spark, seed):
    rows, feats = random_rows(seed)
    inp = prepare(spark, rows, feats)
    steps = mining.mine_greedy(inp, 4)
    expect = brute.greedy([set(r) for r in rows], feats, 4)
    assert [s[1] for s in steps] == [e[0] for e in expect]
    for s, e in zip(steps, expect):
        assert s[2] == pytest.approx(e[1], abs=1e-9)


@pytest.mark.parametrize("seed,n_splits,k", [(4, 3, 3), (5, 4, 2), (6, 1, 3), (7, 5, 1)])
def test_two_phase_matches_brute_force(spark, seed, n_splits, k):
    rows, feats = random_rows(seed)
    inp = prepare(spark, rows, feats)
    res = mining.mine_two_phase(inp, k, F.pmod(F.col("tid"), F.lit(n_splits)))
    by_split = {}
    for i, r in enumerate(rows):
        by_split.setdefault(i % n_splits, []).append(set(r))
    items, h = brute.two_phase(by_split, feats, k)
    assert res["itemset"] == items
    assert res["entropy"] == pytest.approx(h, abs=1e-9)


def test_two_phase_with_one_split_equals_greedy(spark):
    rows, feats = random_rows(9)
    inp = prepare(spark, rows, feats)
    greedy = mining.mine_greedy(inp, 3)
    res = mining.mine_two_phase(inp, 3, F.lit(0))
    assert res["itemset"] == sorted(s[1] for s in greedy)
    assert res["entropy"] == pytest.approx(greedy[-1][2], abs=1e-12)


def test_resume_continues_from_saved_rounds(spark):
    rows, feats = random_rows(10)
    inp = prepare(spark, rows, feats)
    saved = []
    full = mining.mine_greedy(inp, 4, on_round=lambda tr: saved.append(tr))
    resumed = mining.mine_greedy(inp, 4, resume=saved[1])
    assert [s[1] for s in resumed] == [s[1] for s in full]
    assert mining.mine_greedy(inp, 1, resume=saved[1]) == full[:1]


def test_zero_gain_tie_then_recounted_cells(spark):
    # ``a`` is in no row and ``b`` in every row: both add nothing, the lower
    # rank ``a`` wins that round, and the next round counts its cells anew.
    rows = [["b", "c"], ["b", "c", "d"], ["b"], ["b", "d"], ["b", "c"], ["b"]]
    feats = ["a", "b", "c", "d", "e"]
    inp = prepare(spark, rows, feats)
    steps = mining.mine_greedy(inp, 4)
    expect = brute.greedy([set(r) for r in rows], feats, 4)
    assert [s[1] for s in steps] == [e[0] for e in expect]
    assert [round(s[2], 9) for s in steps] == [round(e[1], 9) for e in expect]


def test_prefixes_scored_in_several_passes(spark, monkeypatch):
    rnd = random.Random(7)
    feats = [f"f{i}" for i in range(8)]
    rows = [rnd.sample(feats, rnd.randint(0, 5)) for _ in range(60)]
    inp = prepare(spark, rows, feats)
    prefixes = [[a, b] for a in feats[:4] for b in feats[4:]]
    whole = mining.best_extensions_of_prefixes(inp, prefixes)
    monkeypatch.setattr(mining, "FANOUT_PREFIXES", 3)
    chunked = mining.best_extensions_of_prefixes(inp, prefixes)
    assert [(c["itemset"], round(c["entropy"], 9)) for c in chunked] == \
        [(c["itemset"], round(c["entropy"], 9)) for c in whole]
    for c in whole:
        assert round(c["entropy"], 9) == round(
            max(brute.entropy([set(r) for r in rows], c["prefix"] + [f])
                for f in feats if f not in c["prefix"]), 9)


def test_more_members_than_one_mask_holds(spark):
    rng = random.Random(5)
    features = [f"f{i:02}" for i in range(72)]
    rows = [rng.sample(features[:70], rng.randrange(12)) for _ in range(12)] + [[features[68]]] * 3
    expected = brute.greedy([set(r) for r in rows], features, 70)
    inp = prepare(spark, rows, features)
    done = [(0, step, key, h, 0.0) for step, (key, h, *_) in enumerate(expected[:62], 1)]
    steps = mining.greedy_per_split(inp, 70, resume=done)
    assert [s[2] for s in steps] == [e[0] for e in expected]
    assert steps[-1][3] == pytest.approx(expected[-1][1])

    # No row tells these prefixes' extensions apart by the first 63 members alone.
    prefix = features[:66]
    best = mining.best_extensions_of_prefixes(inp, [prefix, features[2:68]])
    for found, own in zip(best, (prefix, features[2:68])):
        scores = {f: round(brute.entropy([set(r) for r in rows], own + [f]), 9) for f in features if f not in own}
        top = min(scores, key=lambda f: (-scores[f], f))
        assert found["itemset"] == sorted(own + [top])
        assert found["entropy"] == pytest.approx(scores[top])


@pytest.mark.parametrize("shortlist", [1, 3])
def test_greedy_search_with_a_shortlist_equals_counting_all_features(spark, monkeypatch, shortlist):
    """The features that add most at first are often near copies, so that others have to come back."""
    rng = random.Random(shortlist)
    rows = []
    for _ in range(80):
        first = rng.random() < 0.5
        rows.append({i for i in range(6) if first != (rng.random() < 0.03)} | {i for i in range(6, 16) if rng.random() < 0.02 * i})
    frame = spark.createDataFrame([(i, sorted(r)) for i, r in enumerate(rows)], "tid long, keys array<bigint>")
    inp = mining.prepare(frame, tid="tid")
    whole = mining.mine_greedy(inp, 5)
    monkeypatch.setattr(mining, "SHORTLIST", shortlist)
    narrowed = []
    shortlisted = mining._shortlisted
    monkeypatch.setattr(mining, "_shortlisted", lambda *args: narrowed.append(args) or shortlisted(*args))
    found = mining.mine_greedy(inp, 5)
    assert [s[:2] for s in found] == [s[:2] for s in whole]
    assert [s[2] for s in found] == pytest.approx([s[2] for s in whole], abs=1e-9)
    assert len(narrowed) > 1
