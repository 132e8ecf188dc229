import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from entroset.llm import alignment
from entroset.llm.storage import stored
from entroset.llm.tokenizers_as_bytes import byte_fallback, byte_level

SCHEMA = "doc_id long, text string, row int, pairs string"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def walk(ends_a, ends_b):
    """Links and groups of one text, by a plain walk over both lists."""
    links, groups, first = [], [], (0, 0)
    i = j = 0
    while i < len(ends_a):
        links.append((i, j))
        a, b = ends_a[i], ends_b[j]
        if a == b:
            groups.append((range(first[0], i + 1), range(first[1], j + 1)))
            first = (i + 1, j + 1)
        i, j = i + (a <= b), j + (b <= a)
    return links, groups


def test_lanes_change_no_link():
    rng = np.random.default_rng(5)
    texts = []
    for size in (1, 40, 0, 700, 5000, 3):
        shared = 0.002 if size == 5000 else 0.3
        cuts = np.flatnonzero(rng.random(size) < shared) + 1
        texts.append([np.unique(np.r_[np.flatnonzero(rng.random(size) < 0.5) + 1, cuts, [size] * (size > 0)]).astype(int)
                      for _ in range(2)])
    bases = np.cumsum([0] + [int(a[-1]) if len(a) else 0 for a, _ in texts])
    ends = [np.concatenate([t[side] + base for t, base in zip(texts, bases)]) for side in (0, 1)]
    at = [np.cumsum([0] + [len(t[side]) for t in texts]) for side in (0, 1)]
    merged = alignment.merge(ends[0], ends[1], at[0])
    expected, last = set(), set()
    for i, (a, b) in enumerate(texts):
        links, groups = walk(a, b)
        expected |= {(at[0][i] + x, at[1][i] + y) for x, y in links}
        last |= {at[0][i] + g[0][-1] for g in groups}
    found = list(zip(merged.link_a.tolist(), merged.link_b.tolist()))
    assert len(found) == len(expected) and set(found) == expected
    assert set(np.flatnonzero(merged.cut_a).tolist()) == last and merged.cut_b.sum() == len(last)


def test_ids_are_those_of_the_tokenizers_library(paths):
    plain = Tokenizer.from_file(paths[0])
    plain.encode_special_tokens = True
    texts = ["".join(f"a{chr(c)} {chr(c)}1{chr(c)}{chr(c)}  {chr(c)}!" for c in range(start, start + 64))
             for start in [*range(0, 0xD800, 64), *range(0xE000, 0x20000, 64)]]
    texts += ["it's <|endoftext|>'ll", "  \n\n  x", ""]
    assert [byte_level(paths[0]).encode(t) for t in texts] == [
        e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("frequent", [1 << 20, 3, 0])
def test_documents_are_aligned_as_by_a_plain_walk(spark, paths, frequent, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    long = "Tokenization of unbelievably long naïve texts, 12345 times. " * 400
    rows = [(1, "The cat sat."), (2, "the cats sat down"), (2, "the cats sat down"), (None, "Überraschung 日本 <s>"),
            (4, None), (5, ""), (6, " "), (7, "changed▁by B"), (8, "<|endoftext|> </s>\x00\t"), (9, long), (10, "The end")]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    a, b = byte_level(paths[0]), byte_fallback(paths[1])
    model = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    texts, counts = [], Counter()
    for doc_id, text in rows:
        ids_a, ids_b = (a.encode(" " + text), model.encode(text)) if text and "▁" not in text else ([], [])
        ends = [np.cumsum([len(t.token_bytes[i]) for i in ids]) for t, ids in ((a, ids_a), (b, ids_b))]
        links, groups = walk(*ends)
        pairs = [(ids_a[i], ids_b[j]) for i, j in links]
        counts.update(set(pairs))
        texts.append((doc_id, len(ids_a), len(ids_b), len(groups), pairs, ";".join(
            "|".join(",".join(str(ids[i]) for i in part) for ids, part in zip((ids_a, ids_b), g)) for g in groups)))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    expected = [(d, n_a, n_b, n, len(pairs), groups, sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs))
                for d, n_a, n_b, n, pairs, groups in texts]
    found = alignment.with_link_counts(stored(alignment.aligned_tokens(frame, *paths), "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_documents(spark, paths):
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.with_link_counts(stored(alignment.aligned_tokens(empty, *paths), "aligned")).count() == 0
