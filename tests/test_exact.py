"""Best sets against trying all of them."""

import random
from itertools import combinations

import pytest

import brute
from entroset.operators import exact, mining
from entroset.plans import shared_views


def prepared(spark, rows, features=None):
    tx = spark.createDataFrame([(i, sorted(r)) for i, r in enumerate(rows)], "id long, items array<string>").repartition(3)
    listed = spark.createDataFrame([(f,) for f in features], "key string") if features else None
    return mining.prepare(tx, keys="items", tid="id", features=listed)


def ranked(rows, features, k):
    return sorted((-round(brute.entropy(rows, s), 9), list(s)) for s in combinations(sorted(features), k))


@pytest.mark.parametrize("k,top", [(1, 3), (2, 1), (3, 10), (4, 2)])
def test_top_sets_are_those_of_an_exhaustive_search(spark, k, top, monkeypatch):
    monkeypatch.setattr(exact, "FIRST_FEATURES", 4)
    monkeypatch.setattr(exact, "PASS_SETS", 50)
    rng = random.Random(k)
    features = [f"f{i:02}" for i in range(18)]
    rows = [{f for i, f in enumerate(features[:15]) if rng.random() < 0.5 / (1 + i % 5)} | {"f15"} for _ in range(70)] + [set(), {"f15"}]
    found = exact.top_sets(prepared(spark, rows, features), k, top)
    assert [(-round(h, 9), s) for s, h in found] == ranked(rows, features, k)[:top]


def test_ties_and_few_features(spark):
    rows = [{"a", "b", "c"}] * 3  # every feature is in every row: all sets tie at 0
    inp = prepared(spark, rows, ["a", "b", "c", "d", "e"])
    assert exact.top_sets(inp, 2, 4) == [(["a", "b"], 0.0), (["a", "c"], 0.0), (["a", "d"], 0.0), (["a", "e"], 0.0)]
    assert [s for s, _ in exact.top_sets(inp, 5, 9)] == [["a", "b", "c", "d", "e"]]
    assert exact.top_sets(inp, 6, 1) == []


def test_few_features_are_tried_where_many_are_rare(spark, monkeypatch):
    counted = []
    plain = exact.set_entropies
    monkeypatch.setattr(exact, "set_entropies", lambda inp, keys, sets: counted.extend(sets) or plain(inp, keys, sets))
    rng = random.Random(0)
    rows = [{f"f{i:03}" for i in range(400) if rng.random() < (0.5 if i < 5 else 0.01)} for _ in range(300)]
    ((best, _),) = exact.top_sets(prepared(spark, rows), 2, 1)
    assert best == ranked(rows, [f"f{i:03}" for i in range(12)], 2)[0][1]
    assert len(counted) < 1000 < 400 * 399 / 2


@pytest.mark.parametrize("size", [1, 4, 8])
def test_best_subset_of_each_size(spark, size):
    rng = random.Random(size)
    features = [f"f{i}" for i in range(size)]
    rows = [{f for f in features if rng.random() < 0.4} for _ in range(60)]
    inp = prepared(spark, rows)
    entropies = {r["subset"]: r["entropy"] for r in exact.subset_entropies(inp, features).collect()}
    assert entropies == {m: pytest.approx(brute.entropy(rows, [f for i, f in enumerate(features) if m >> i & 1]), abs=1e-12)
                         for m in range(1 << size)}
    found = exact.best_subsets(inp, features[::-1])
    assert [(-round(h, 9), s) for s, h in found] == [ranked(rows, features, n)[0] for n in range(1, size + 1)]


def test_document_words(spark, sf_small):
    greedy = shared_views.mine_greedy_documents(spark, sf_small, k=6).collect()
    shorter = shared_views.shorten_mined_words(spark, sf_small, k=6).collect()
    assert [r["size"] for r in shorter] == [1, 2, 3, 4, 5, 6]
    assert all(s["entropy"] >= g["entropy"] for s, g in zip(shorter, greedy))
    assert shorter[-1]["entropy"] == greedy[-1]["entropy"] and set(shorter[-1]["itemset"].split()) == {g["item"] for g in greedy}
    best = shared_views.mine_exact_documents(spark, sf_small).collect()
    assert [r["place"] for r in best] == list(range(1, 11)) and best[0]["entropy"] >= greedy[2]["entropy"]
