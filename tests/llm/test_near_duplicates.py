import random
import re

from entroset.llm.near_duplicates import _likely, near_duplicates


def brute_force(texts, n, percent):
    sets = {}
    for i, text in texts:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = {tuple(words[j:j + n]) for j in range(max(len(words) - n + 1, 1))} if words else set()
        sets[i] = grams
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            x, y = sets[i], sets[j]
            if i < j and x and y and 100 * len(x & y) >= percent * len(x | y) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_matches_all_pairs(spark, documents):
    rng = random.Random(5)
    texts = []
    for group in range(8):  # copies with a few changed words each, chains included
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([1, 3, 60, 200]))]
        for _ in range(rng.choice([1, 5, 25])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 14)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
            base = words if group % 2 else base
    texts += [None, "", " \t\n", "One", "one", "ONE\x0btwo", "one two", "é É", "long " * 30000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert result(near_duplicates(documents(rows), 2)) == brute_force(rows, 2, 80)


def test_empty_table_repeated_rows_and_missing_ids(spark, documents):
    assert near_duplicates(documents([])).count() == 0
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "g h i j k l"), (None, None)]
    found = near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (-1, 5, False), (5, 5, True), (5, 5, True), (7, 7, True)]


def test_finds_copies_among_documents_of_common_lines(spark, documents):
    rng = random.Random(3)
    pool = [f"a{i} b{i}" for i in range(120)]
    texts = [rng.sample(pool, 40) for _ in range(3000)]
    texts += [texts[i][3:] + [f"own{i} x{i}"] for i in range(40)]
    found = result(near_duplicates(documents(["\n".join(lines) for lines in texts]), 1, n_bands=200, band_rows=1))
    assert {i: component for i, (_, component, kept) in found.items() if not kept} == {3000 + i: i for i in range(40)}


def test_texts_are_picked_where_they_are_read(spark, documents):
    texts = documents([(i if i % 7 else None, f"text {i}") for i in range(-3000, 3000)]).repartition(3)
    wanted = documents([(i, None) for i in range(1, 3000, 50)]).select("doc_id")
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more ids than are sent to every task
    try:
        likely = _likely(texts, wanted)
        found = {r.doc_id: r.text for r in likely.collect()}
        assert "SortMergeJoin" not in likely._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert all(found[i] == f"text {i}" for i in range(1, 3000, 50) if i % 7)
    assert len(found) < 600
    assert _likely(texts, wanted.limit(0)).count() == 0
