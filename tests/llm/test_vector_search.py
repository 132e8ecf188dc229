import math
import random

import numpy as np
import pytest

from entroset.llm.vector_search import TopScores, top_k


def brute_force(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in usable:
        if q % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(found)


@pytest.mark.parametrize("query_rows", [1000, 7])
def test_matches_all_scores(spark, query_rows):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1.5, -0.01, 0.0, 0.3, 0.5]) for _ in range(6)]) for i in range(1400)]
    rows += [(2000, None), (2005, [1.0, None]), (2010, [float("nan")] * 6), (2015, [float("inf")] * 6), (2020, []),
             (2025, [1e30] * 2), (None, [1.0] * 6), (2030, [0.5, 0.5])]
    rows = [r for r in rows if r[0] != 2025]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    as_floats = [(r.vec_id, r.embedding) for r in frame.collect()]
    assert sorted(map(tuple, top_k(frame, "vec_id % 5 = 0", query_rows=query_rows).collect())) == brute_force(as_floats, 5)


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_k(spark.createDataFrame([], schema), "vec_id % 5 = 0").count() == 0
    rows = [(0, [1.0]), (0, [1.0]), (3, [-1.0])]
    assert [tuple(r) for r in top_k(spark.createDataFrame(rows, schema), "vec_id % 5 = 0").collect()] == [
        (0, 1, 3, -65536)]


def test_blocks_of_other_clusters_are_not_scored():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16)) * 200
    rows = np.floor(centres[rng.integers(0, 20, 8000)] + rng.normal(size=(8000, 16)) * 5).astype(np.int64)
    ids = np.arange(8000)
    top = TopScores(ids[::50], rows[::50], 5)
    for start in range(0, 8000, 4000):
        top.visit(ids[start:start + 4000], rows[start:start + 4000], 50)
    assert top.n_scored < 0.3 * 160 * 8000
    for query, found, scores in zip(ids[::50].tolist(), top.ids, top.scores):
        expected = sorted((-s, i) for i, s in enumerate((rows @ rows[query]).tolist()) if i != query)[:5]
        assert list(zip((-scores).tolist(), found.tolist())) == expected
