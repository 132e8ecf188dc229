import random

from entroset.llm.components import connected_components, joined


def smallest_reachable(edges):
    found = {n: n for edge in edges for n in edge}
    for _ in found:
        for a, b in edges:
            found[a] = found[b] = min(found[a], found[b])
    return found


def linked(edges):
    return [e for e in edges if None not in e and e[0] != e[1]]


def table(spark, edges):
    return spark.createDataFrame(edges, "a long, b long")


def test_chains_repeats_loops_and_nulls(spark):
    edges = [(9, 8), (8, 7), (7, 6), (6, 5), (5, 9), (1, 2), (2, 1), (1, 2), (3, 3), (4, None), (20, 30), (30, 10)]
    rows = [tuple(r) for r in connected_components(table(spark, edges)).collect()]
    assert len(rows) == len(dict(rows))
    assert dict(rows) == smallest_reachable(linked(edges))


def test_no_edges(spark):
    assert connected_components(table(spark, [])).isEmpty()


def test_adding_links_equals_searching_all_of_them(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    groups = connected_components(table(spark, edges[:25]))
    rows = [tuple(r) for r in joined(groups, table(spark, edges[25:])).collect()]
    assert len(rows) == len(dict(rows))
    assert dict(rows) == smallest_reachable(linked(edges))
