import hashlib

import pytest
from pyspark.sql import functions as F

from entroset.llm.merkle import document_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, received string, tree int, place string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, run):
    """The root, and for every leaf its siblings before and after it on each level."""
    paths, cover = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        blocks = range(0, len(nodes), run)
        for start in blocks:
            block = nodes[start:start + run]
            for j in range(len(block)):
                for i in cover[start + j]:
                    paths[i].append(("".join(block[:j]), "".join(block[j + 1:])))
        nodes = [sha("".join(nodes[s:s + run])) for s in blocks]
        cover = [sum(cover[s:s + run], []) for s in blocks]
    return nodes[0], paths


def expected(rows, run):
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    held = [sorted((r[0] is not None, r[0] or 0, leaf(*r[:5]), r) for r in sources[s]) for s in order]
    inner = [tree([x[2] for x in rows], run) for rows in held]
    root, above = tree([subroot for subroot, _ in inner], run)
    for rows, (subroot, paths), way in zip(held, inner, above):
        for (_, _, own, row), path in zip(rows, paths):
            path = path + way
            node = leaf(row[0], row[5], *row[2:5])
            for left, right in path:
                node = sha(left + node + right)
            yield row[0], own, subroot, root, "".join(a + b for a, b in path), node, node == root


@pytest.mark.parametrize("run", [2, 3, 16])
def test_every_row_is_proved_as_by_plain_python(spark, run):
    # Invented documents: one source with most rows, others with one or none, changed texts, repeated rows and ids.
    rows = [(i * 7 % 300, f"text é {i}", "en", "big", i, f"text é {i}" if i % 5 else "changed", 1, "x") for i in range(300)]
    rows += [(5, "", None, None, 0, "", 1, "x"), (6, None, None, None, None, "", 1, "x"), (None, "t", "", "", 1, None, 1, "x")]
    rows += [(i, "t", "de", f"s{i}", 1, "t", 1, "x") for i in range(20)] + [(9, "same", "de", "big", 4, "same", 1, "x")] * 9
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in document_proofs(frame, "received", run).collect()]
    assert sorted(found, key=str) == sorted(expected(rows, run), key=str)


def test_one_row_is_the_root_and_no_row_has_none(spark):
    one = spark.createDataFrame([(1, "a long text " * 100000, "en", "s", 3, None, 1, "x")], SCHEMA)
    (row,) = document_proofs(one).collect()
    assert (row.leaf, row.subroot, row.proof, row.verified) == (row.root, row.root, "", True)
    assert document_proofs(one.where(F.lit(False))).count() == 0
