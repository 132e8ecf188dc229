import random

import pytest

from entroset.llm.repeated_passages import without_repeated_passages
from entroset.llm.repeated_strings import without_repeated_strings


def copies(rng, alphabet, joiner):
    """Invented texts that share passages, some of them changed, cut or repeated."""
    passages = [[rng.choice(alphabet) for _ in range(rng.randrange(5, 70))] for _ in range(6)]
    texts = []
    for _ in range(60):
        text = []
        for _ in range(rng.randrange(5)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = rng.choice(alphabet)
            text += part[rng.randrange(4):] + [rng.choice(alphabet) for _ in range(rng.randrange(9))]
        texts.append(joiner.join(text))
    return texts


@pytest.mark.parametrize("window", [8, 1])
def test_words_match_all_windows(spark, documents, window):
    rng = random.Random(8)
    texts = copies(rng, [f"w{i}" for i in range(90)], " ")
    texts += [None, "", "same " * 100, "same " * 300, "é\x0bö\n" * 20, "é ö " * 20]
    rows = [*enumerate(texts), (3, texts[3]), (4, texts[5]), (None, texts[7])]
    expected, seen = [], {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), doc_id) != doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected.append((doc_id, len(words), len(gone), kept))
    found = [tuple(r) for r in without_repeated_passages(documents(rows), window).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("length", [10, 33])
def test_bytes_match_all_strings(spark, documents, length):
    rng = random.Random(9)
    texts = copies(rng, "abcdefghé", "")
    texts += [None, "", "a" * 300, "a" * 400, "ab" * 200, "öé" * 90, texts[0] * 2]
    expected, seen = [], set()
    for doc_id, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        spans = sum(i in gone and i - 1 not in gone for i in range(len(data)))
        expected.append((doc_id, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    found = without_repeated_strings(documents(texts).repartition(3), length).collect()
    assert sorted((*r[:4], bytes(r.kept)) for r in found) == expected


def test_empty_table(spark, documents):
    assert without_repeated_strings(documents([(None, None), (None, "a" * 200)])).agg({"n_removed": "sum"}).first()[0] == 199
    assert without_repeated_strings(documents([])).count() == 0
    assert without_repeated_passages(documents([])).count() == 0
