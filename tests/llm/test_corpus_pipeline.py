"""Each stage of the pipeline on a few invented documents."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from entroset.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, changed_id int"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    # Invented benchmark items and labels.
    spark.createDataFrame([(1, words("item", 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = [(i, int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def run(spark, folder, stage, texts):
    rows = [(*(t if isinstance(t, tuple) else (i, t)), "en", "s", -1, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert stage == "packing" or found.columns == docs.columns
    return found


def test_toxic_documents_go(spark, folder):
    texts = [f"{'kind' if i % 4 else 'vile'} {words(i, 5)}" for i in range(80)] + ["a vile one", "a kind one", None, ""]
    left = {r["doc_id"] for r in run(spark, folder, "toxicity", texts).collect()}
    assert left == {i for i in range(80) if i % 4} | {81, 82, 83}


def test_one_near_duplicate_stays(spark, folder):
    long = words(1, 200)
    left = run(spark, folder, "near duplicates", [words(0, 9), long, long + " more", long, None, ""]).collect()
    assert sorted(r["doc_id"] for r in left) == [0, 1, 4, 5]


def test_repeated_passages_are_cut(spark, folder):
    passage = words(2, 60)
    texts = [f"a {passage} b", f"c  {passage} d", passage, None, "short", (None, passage), (1, f"c  {passage} d")]
    left = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"], r["n_chars"]) for r in run(
        spark, folder, "repeated passages", texts).collect() if r["text"])
    assert left == [(False, 0, texts[0], -1), (False, 1, "c d", 3), (False, 1, "c d", 3), (False, 4, "short", -1), (True, 0, passage, -1)]


def test_benchmark_passages_are_found(spark, folder):
    texts = [f"x {words('item', 12)} y", words(3, 30), None]
    assert {r["doc_id"] for r in run(spark, folder, "benchmark contamination", texts).collect()} == {1, 2}


def test_packing_and_what_stays_on_disk(spark, folder):
    assert {r["doc_id"] for r in run(spark, folder, "packing", ["one", None, words(4, 5000)]).collect()} == {0, 1, 2}
    work = Path(checkpoint_root(spark)) / "entroset-work"
    before = set(work.iterdir())
    run(spark, folder, "near duplicates", [words(1, 200)] * 3)
    assert [p.name.split("-")[0] for p in set(work.iterdir()) - before] == ["rejected"]
