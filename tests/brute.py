"""Plain-Python computations that give the tests their expected values."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations


def entropy(rows: list[set], itemset) -> float:
    n = len(rows)
    cells = Counter(frozenset(r & set(itemset)) for r in rows)
    return -sum(c / n * math.log(c / n) for c in cells.values() if c)


def cells_of(rows: list[set], members: list) -> Counter:
    out = Counter()
    for r in rows:
        out[sum(1 << i for i, m in enumerate(members) if m in r)] += 1
    return out


def greedy(rows: list[set], features: list, k: int) -> list[tuple]:
    """(item, entropy) per step; rounded comparison, lowest rank wins ties."""
    chosen, out = [], []
    for _ in range(k):
        best = None
        for f in features:
            if f in chosen:
                continue
            h = entropy(rows, chosen + [f])
            if best is None or round(h, 9) > round(best[1], 9):
                best = (f, h)
        chosen.append(best[0])
        out.append(best)
    return out


def two_phase(rows_by_split: dict, features: list, k: int) -> tuple[list, float]:
    rank = {f: i for i, f in enumerate(features)}
    every = [r for rows in rows_by_split.values() for r in rows]
    cands = set()
    for rows in rows_by_split.values():
        if not rows:
            continue
        prefix = [f for f, _ in greedy(rows, features, k - 1)] if k > 1 else []
        for f in features:
            if f not in prefix:
                cands.add(frozenset(prefix + [f]))
    scored = [(sorted(rank[x] for x in c), entropy(every, c)) for c in cands]
    scored.sort(key=lambda s: (-round(s[1], 9), s[0]))
    ranks, h = scored[0]
    return [features[r] for r in ranks], h


def best_pair(rows, features):
    rank = {f: i for i, f in enumerate(features)}
    scored = [(sorted([rank[a], rank[b]]), entropy(rows, [a, b])) for a, b in combinations(features, 2)]
    scored.sort(key=lambda s: (-round(s[1], 9), s[0]))
    return scored[0]


def ordered_greedy(rows: list[list], features: list, k: int) -> list[tuple]:
    """Greedy search with cells keyed by the prefix items a row holds in row
    order (repeats kept): ``(item, score, n_positive_cells, positive_total)``
    per step.  Absent cells exist only for parent keys; present cells of other
    keys keep their count.  Rounded comparison, lowest rank wins ties."""
    n = len(rows)
    parent = {(): n}
    chosen, out = [], []
    for _ in range(k):
        best = None
        for f in features:
            if f in chosen:
                continue
            cells = {key + (f,): 0 for key in parent}
            for r in rows:
                proj = tuple(x for x in r if x in chosen)
                for x in r:
                    if x == f:
                        cells[proj + (f,)] = cells.get(proj + (f,), 0) + 1
            for key, c in parent.items():
                cells[key] = c - cells[key + (f,)]
            h = -sum(c / n * math.log(c / n) for c in cells.values() if c > 0)
            if best is None or round(h, 9) > round(best[1], 9):
                best = (f, h, cells)
        f, h, cells = best
        chosen.append(f)
        positive = [c for c in cells.values() if c > 0]
        out.append((f, h, len(positive), sum(positive)))
        parent = cells
    return out
