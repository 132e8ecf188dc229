import random
import re

import pytest

from entroset.llm.contamination import contamination


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(texts, items, width):
    found = {}
    for doc_id, text in texts:
        have, hit, ids = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(width, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for j in range(len(have) - n + 1):
                    if have[j:j + n] == item[i:i + n]:
                        hit.update(range(j, j + n))
                        ids.add(item_id)
        found[doc_id] = len(have), len(hit), sorted(ids - {None})
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_all_windows(spark, documents, block_bytes):
    rng = random.Random(3)
    items = [(i, " ".join(rng.choice("abcdé7")
             for _ in range(rng.choice([0, 2, 5, 9])))) for i in range(20)]
    items += [(3, "repeated id here now"), (None, "no id at all here"), (50, None), (51, "Solo")]
    texts = [" ".join(rng.choice("abcdé7") for _ in range(rng.randrange(80))) for _ in range(30)]
    texts += [None, "", "?!", "xx NO-id at  ALL here, solo", "repeated id here", "é" * 3000]
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(
        documents(texts), spark.createDataFrame(items, "item_id long, text string"), 4, block_bytes).collect()}
    assert found == brute_force(enumerate(texts), items, 4)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    row = contamination(documents(["some words"]), none).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
    assert contamination(documents([]), none).count() == 0
