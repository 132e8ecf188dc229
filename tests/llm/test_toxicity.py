import random

import numpy as np
from pyspark.sql import functions as F

from entroset.llm.toxicity import BLOCK_EXAMPLES, ExampleIndex, toxicity

LABELS = "doc_id long, toxic int"


def test_search_finds_the_nearest_of_all():
    rng = np.random.default_rng(4)
    idf = rng.uniform(1, 5, 40)
    examples = [(i, sorted(rng.choice(40, rng.integers(1, 5), replace=False).tolist()), None, i % 2)
                for i in range(5 * BLOCK_EXAMPLES + 7)]
    examples = [(i, t, rng.integers(1, 4, len(t)).tolist(), y) for i, t, _, y in examples]
    index = ExampleIndex(examples, idf)
    dense = np.zeros((len(examples), 40))
    for i, terms, counts, _ in examples:
        dense[i, terms] = (1 + np.log(counts)) * idf[terms]
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    for i, terms, counts, _ in examples[::9]:
        rows, likeness = index.nearest(np.array(terms), np.array(counts), 10)
        assert np.allclose(likeness, np.sort(dense @ dense[i])[::-1][:10], atol=1e-5)
        assert i in rows or np.isclose(likeness[-1], 1, atol=1e-5)


def test_held_out_documents_are_told_apart(spark, documents):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(600):  # invented insults stand for toxic language
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 60))]
        if i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Blorg", "zonk,"])
        texts.append(" ".join(words))
        labels.append((i, int(i % 6 == 0)))
    texts += [None, "", "blorg " * 20000]
    held_out = F.col("doc_id") % 5 == 0
    found = {r.doc_id: r for r in toxicity(documents(texts), spark.createDataFrame(labels, LABELS), held_out).collect()}
    assert all((found[i].score >= 0.5) == (i % 6 == 0) for i in range(0, 600, 5))
    assert found[602].score > 0.5 > found[600].score == found[601].score
    assert all(e.doc_id % 5 for r in found.values() for e in r.evidence)


def test_no_labels_and_no_documents(spark, documents):
    labels = spark.createDataFrame([(None, 1), (0, None)], LABELS)
    assert [r.score for r in toxicity(documents(["a", None]), labels).collect()] == [0.5, 0.5]
    assert toxicity(documents([]), labels).count() == 0
