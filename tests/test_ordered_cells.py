"""Greedy search over order-sensitive cell keys against a plain-Python
statement of the same counting rule."""

import random

import pytest

from entroset.operators import ordered_cells
from entroset.plans import baskets
from entroset.session import work_path

import brute


def run(spark, lines, features, k):
    line_df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    vocab = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "item string, rank long")
    rows = ordered_cells.encode_in_line_order(line_df, vocab, len(features)).cache()
    trace = ordered_cells.mine_greedy_ordered(rows, rows.count(), vocab, k,
                                              work_path(spark, "ordered-test"))
    return [(features[r], h, nc, tot) for _, r, h, _, nc, tot in trace]


def test_rows_in_another_order_open_extra_cells(spark):
    lines = ["a b x", "b a x", "a", "a", "b", "b", "z", "z"]
    steps = run(spark, lines, ["a", "b", "x", "z"], 3)
    assert [s[0] for s in steps] == ["a", "b", "x"]
    assert [round(s[1], 6) for s in steps] == [0.693147, 1.386294, 1.819511]
    # Six positive cells holding nine counts for eight rows.
    assert steps[-1][2:] == (6, 9)


def test_repeated_items_count_per_occurrence(spark):
    lines = ["a a b", "a b", "b", "", "c"]
    features = ["a", "b", "c"]
    got = run(spark, lines, features, 2)
    want = brute.ordered_greedy([ln.split() for ln in lines], features, 2)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [round(g[1], 9) for g in got] == [round(w[1], 9) for w in want]
    assert [g[2:] for g in got] == [w[2:] for w in want]
    # Two occurrences of ``a`` in the first line: the first round's absent
    # cell is 5 - 3 = 2 rows.
    assert got[0][3] == 5


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_plain_python_on_shuffled_rows(spark, seed):
    rnd = random.Random(seed)
    features = ["f0", "f1", "f2", "f3", "f4", "f5"]
    lines = []
    for _ in range(40):
        items = [rnd.choice(features + ["junk"]) for _ in range(rnd.randint(0, 6))]
        lines.append(" ".join(items))
    got = run(spark, lines, features, 4)
    want = brute.ordered_greedy([ln.split() for ln in lines], features, 4)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [round(g[1], 9) for g in got] == [round(w[1], 9) for w in want]
    assert [g[2:] for g in got] == [w[2:] for w in want]


def test_restart_resumes_from_saved_round(spark):
    lines = ["a b x", "b a x", "a", "a", "b", "b", "z", "z"]
    features = ["a", "b", "x", "z"]
    line_df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    vocab = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "item string, rank long")
    rows = ordered_cells.encode_in_line_order(line_df, vocab, 4).cache()
    path = work_path(spark, "ordered-restart")
    first = ordered_cells.mine_greedy_ordered(rows, 8, vocab, 2, path)
    resumed = ordered_cells.mine_greedy_ordered(rows, 8, vocab, 3, path)
    assert resumed[:2] == first
    assert [r[1] for r in resumed] == [0, 1, 2]


def test_bad_k(spark):
    with pytest.raises(ValueError):
        run(spark, ["a b"], ["a", "b"], 2)


def test_shared_baskets_match_plain_python(spark, sf_small):
    got = baskets.mine_greedy_ordered_cells(spark, sf_small, k=3).collect()
    lines = (spark.read.parquet(f"{sf_small}/basket_lines.parquet")
             .dropDuplicates(["line_id"]).select("line").collect())
    vocab = baskets.feature_list(spark, sf_small, baskets.FULL_LIST).orderBy("rank").collect()
    features = [r["item"] for r in vocab]
    fset = set(features)
    rows = [[x for x in r["line"].split(" ") if x in fset] for r in lines]
    want = brute.ordered_greedy(rows, features, 3)
    assert [r["item"] for r in got] == [w[0] for w in want]
    assert [r["entropy"] for r in got] == [round(w[1], 9) + 0.0 for w in want]
    assert [(r["n_cells"], r["cell_total"]) for r in got] == [w[2:] for w in want]
