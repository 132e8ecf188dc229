"""Jobs of the split-by-split route, and others over baskets, against plain Python."""

from collections import Counter
from itertools import chain

import pytest

import brute
from entroset.plans import baskets, requests, text_files
from entroset.sources.lines import read_feature_list, read_transactions
from entroset.sources.tables import read_table


class Small:
    """The transactions of a data folder over its small feature list, in four splits."""

    def __init__(self, spark, folder):
        listed = read_feature_list(read_table(spark, folder, "feature_lines")).collect()
        self.lists = {name: [r["item"] for r in sorted(listed, key=lambda r: r["rank"]) if r["list_name"] == name]
                      for name in {r["list_name"] for r in listed}}
        self.features = self.lists[baskets.SMALL_LIST]
        self.tx = {r["line_id"]: set(r["items"]) for r in read_transactions(read_table(spark, folder, "basket_lines")).collect()}
        self.rows, self.splits = list(self.tx.values()), {}
        for line_id, items in self.tx.items():
            self.splits.setdefault(line_id % 4, []).append(items)
        self.greedy = {s: brute.greedy(rows, self.features, 3) for s, rows in self.splits.items()}
        self.proposals = {s: {self.ordered([w for w, _ in steps[:2]] + [f]) for f in self.features
                              if f not in (steps[0][0], steps[1][0])} for s, steps in self.greedy.items()}

    def ordered(self, items):
        return tuple(sorted(items, key=self.features.index))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return folder, Small(spark, folder)


def found(frame):
    return {tuple(r)[:1]: tuple(r)[1:] for r in frame.collect()}


def test_searches_and_proposals(spark, small):
    folder, s = small
    steps = {(r["split"], r["step"]): (r["item"], r["entropy"]) for r in baskets.mine_per_split(spark, folder).collect()}
    assert steps == {(split, i + 1): (item, pytest.approx(h, abs=1e-9))
                     for split, trace in s.greedy.items() for i, (item, h) in enumerate(trace)}
    prefixes = {frozenset(w for w, _ in steps[:2]) for steps in s.greedy.values()}
    counts = Counter(s.ordered([*p, f]) for p in prefixes for f in s.features if f not in p)
    assert found(baskets.extend_candidates(spark, folder)) == {(" ".join(c),): (n,) for c, n in counts.items()}


def test_cells_of_proposals(spark, small):
    folder, s = small
    local = {(split, " ".join(c), mask): n for split, proposed in s.proposals.items() for c in proposed
             for mask, n in brute.cells_of(s.splits[split], list(c)).items()}
    assert {tuple(r)[:3]: r["n"] for r in baskets.local_candidate_cells(spark, folder).collect()} == local
    merged, seen = Counter(), Counter()
    for (_, c, mask), n in local.items():
        merged[c, mask] += n
        seen[c] += n
    assert {tuple(r)[:2]: r["n"] for r in baskets.merge_cells(spark, folder).collect()} == merged
    entropies = {c: pytest.approx(brute.entropy(s.rows, c.split(" ")), abs=1e-9) for c in seen}
    assert found(baskets.candidate_coverage(spark, folder)) == {
        (c,): (n, n == len(s.rows), entropies[c] if n == len(s.rows) else None) for c, n in seen.items()}
    partly = {c for c, n in seen.items() if n < len(s.rows)}
    assert found(baskets.incomplete_candidates(spark, folder)) == {(c,): (seen[c],) for c in partly}
    assert found(baskets.rescore_candidates(spark, folder)) == {(c,): (entropies[c],) for c in partly}


def test_written_files(spark, small):
    folder, s = small
    lines = [r["line"].rpartition("\t") for r in text_files.write_word_counts(spark, folder).collect()]
    assert {w: int(n) for w, _, n in lines} == dict(map(tuple, text_files.word_count(spark, folder).collect()))
    proposed = baskets.write_itemsets(spark, folder, k=2, n_splits=2).collect()
    full = s.lists[baskets.FULL_LIST]
    first = Counter()
    for split in (0, 1):
        rows = [items for line_id, items in s.tx.items() if line_id % 2 == split]
        support = Counter(chain.from_iterable(rows))
        item = min(full, key=lambda f: (-round(brute.entropy([{1}] * support[f] + [set()] * (len(rows) - support[f]), [1]), 9), full.index(f)))
        first.update(frozenset((item, f)) for f in full if f != item)
    assert {frozenset(r["itemset"].split(" ")): r["n_splits_proposing"] for r in proposed if r["itemset"].count(" ") == 1} == {
        pair: n for pair, n in first.items() if all(" " not in f for f in pair)}


def test_equivalent_features_and_drift(spark, small):
    folder, s = small
    held = {}
    for line_id, items in s.tx.items():
        for item in items:
            held.setdefault(item, set()).add(line_id)
    full, groups = s.lists[baskets.FULL_LIST], {}
    for f in full:
        groups.setdefault(frozenset(held.get(f, ())), []).append(f)
    assert found(baskets.equivalent_features(spark, folder)) == {
        (f,): (full.index(f), len(lines), group[0], len(group)) for lines, group in groups.items() for f in group}
    months = {}
    for r in {r["line_id"]: r for r in read_table(spark, folder, "basket_lines").collect()}.values():
        if r["loaded_at"] is not None:
            months.setdefault((r["loaded_at"].year, r["loaded_at"].month), []).append(s.tx[r["line_id"]])
    drift = {(r["month"].year, r["month"].month): r for r in baskets.mine_monthly_drift(spark, folder, k=2).collect()}
    assert {m: r["n_rows"] for m, r in drift.items()} == {m: len(rows) for m, rows in months.items()}
    for (year, month), r in drift.items():
        chosen = r["itemset"].split(" ")
        assert r["entropy"] == pytest.approx(brute.entropy(months[year, month], chosen), abs=1e-9)
        later = months.get((year, month + 1) if month < 12 else (year + 1, 1))
        assert r["next_entropy"] == (None if later is None else pytest.approx(brute.entropy(later, chosen), abs=1e-9))


def test_requests_run_as_asked(spark, small):
    folder, s = small
    # Made-up request lines.
    asked = [(1, f"1 all {baskets.SMALL_LIST} 3"), (2, f"2 all {baskets.SMALL_LIST} 3 4"), (3, "2 all nothing 3"), (4, "")]
    greedy, two, *invalid = requests.run_requests(spark, folder, asked)
    steps = brute.greedy(s.rows, s.features, 3)
    assert greedy == (1, "ok", 1, " ".join(w for w, _ in steps), pytest.approx(steps[-1][1], abs=1e-9))
    itemset, entropy = brute.two_phase(s.splits, s.features, 3)
    assert two == (2, "ok", 2, " ".join(itemset), pytest.approx(entropy, abs=1e-9))
    assert [r[1] for r in invalid] == ["invalid", "invalid"]


def test_physical_splits_reach_no_more_than_the_best_set(spark, small):
    folder, s = small
    (best,) = baskets.mine_two_phase_physical_splits(spark, folder, k=2).collect()
    assert best["entropy"] == pytest.approx(brute.entropy(s.rows, best["itemset"].split(" ")), abs=1e-9)
