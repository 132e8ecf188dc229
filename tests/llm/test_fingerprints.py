import re

import numpy as np
import pytest
import xxhash

from entroset.llm import fingerprints as fp


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """For every number the smallest place reachable over steps of two bits or fewer."""
    groups = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    return groups


def test_documents_are_grouped_as_by_comparing_all(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 900, 60)]
    texts = ["", None, "  \n", "One", "one", "a b", "A\tb", "a b c d", "É è Ü a", "x" * 70000, "long text " * 60000]
    for _ in range(50):
        changed = base.copy()
        changed[rng.integers(60)] = "other"
        texts.append(" ".join(changed))
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)] + [(11, texts[3], 0, 0), (None, texts[5], 0, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component int").repartition(3)
    prints = [simhash(t) for _, t, _, _ in rows]
    groups = components(prints)
    least = {}
    for (doc_id, *_), group in zip(rows, groups):
        least[group] = min(least.get(group, doc_id), doc_id) if doc_id is not None else least.get(group)
    expected = [(r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, groups)]
    assert sorted(map(tuple, fp.similar_documents(frame).collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("n_parts,crowd", [(3, 65), (2, 65), (3, 2), (4, 5), (3, 0)])
def test_links_connect_all_near_fingerprints(spark, n_parts, crowd):
    rng = np.random.default_rng(n_parts + crowd)
    centres = rng.integers(0, 1 << 64, 6, np.uint64, endpoint=False)
    found = {int(c) for c in rng.integers(0, 1 << 64, 150, np.uint64, endpoint=False)} | {0, (1 << 64) - 1}
    for _ in range(400):  # fingerprints around a few centres, up to five bits away
        flips = rng.choice(64, rng.integers(0, 6), replace=False)
        found.add(int(centres[rng.integers(6)]) ^ sum(1 << int(b) for b in flips))
    prints = sorted(found)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long").repartition(3)
    links = [tuple(r) for r in fp.near_fingerprints(frame, n_parts, crowd).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    groups, place = list(range(len(prints))), {p: i for i, p in enumerate(signed)}
    for a, b in links:
        low, high = sorted((groups[place[a]], groups[place[b]]))
        groups = [low if g == high else g for g in groups]
    assert groups == components(prints)


def test_budgets_are_the_cheapest_that_miss_nothing():
    rng = np.random.default_rng(1)
    costs = rng.random((3, 4, 50)) * 100
    costs[:, 0] = 0
    chosen = fp.budgets(costs)
    options = [(a, b, c) for a in range(4) for b in range(4) for c in range(4) if a + b + c == 3]
    for i in range(50):
        best = min(options, key=lambda o: sum(costs[p, n, i] for p, n in enumerate(o)))
        assert tuple(chosen[:, i] + 1) == best


def test_no_documents(spark):
    assert fp.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
