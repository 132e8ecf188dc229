"""Splits taken in one by one against mining all of them in one go."""

import random

import pytest

import brute
from entroset.operators import incremental
from entroset.sources.state import load_state


def test_each_arrival_equals_mining_in_one_go(spark, tmp_path):
    rng = random.Random(6)
    features = spark.createDataFrame([(i,) for i in range(9)], "key long")

    def rows(n, shift):
        return [{i for i in range(8) if rng.random() < 0.2 + 0.1 * ((i + shift) % 5)} for _ in range(n)]

    def deliver(name, k=3):
        frame = spark.createDataFrame([(i, sorted(r)) for i, r in enumerate(splits[name])], "tid long, keys array<bigint>")
        found = incremental.take_in(frame, name, features, k, str(tmp_path / "state"))
        itemset, entropy = brute.two_phase(splits, list(range(9)), 3)
        assert (found["itemset"], found["n_rows"]) == (itemset, sum(map(len, splits.values())))
        assert found["entropy"] == pytest.approx(entropy, abs=1e-9)
        return found

    splits = {}
    for name, shift in (("a", 0), ("b", 2), ("c", 0), ("d", 3)):
        splits[name] = rows(40, shift)
        last = deliver(name)
    assert deliver("d") == last  # the same file again changes nothing
    splits["b"] = rows(30, 4)
    deliver("b")  # another version takes the place of the first
    assert set(incremental.finished_splits(spark, str(tmp_path / "state"))) == set("abcd")
    with pytest.raises(ValueError):
        deliver("a", k=9)


def test_stored_counts_are_not_collected_for_a_broadcast(spark, tmp_path):
    features = spark.createDataFrame([(i,) for i in range(4)], "key long")
    for name in "ab":
        rows = spark.createDataFrame([(i, [i % 3]) for i in range(9)], "tid long, keys array<bigint>")
        incremental.take_in(rows, name, features, 2, str(tmp_path))
    state = load_state(spark, str(tmp_path))
    merged = incremental.merged_counts(spark, state, state["prefixes"])
    depth = None  # of the broadcast whose inputs are being read
    for line in merged._jdf.queryExecution().executedPlan().toString().splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if "BroadcastExchange" in line:
            depth = at
        assert depth is None or "FileScan" not in line
    assert "BroadcastExchange" in merged._jdf.queryExecution().executedPlan().toString()
