"""How the tokens of two tokenizers lie over one another.

Both tokenizers cut the same bytes.  Tokens are linked where their bytes overlap,
and wherever both end a token the text falls into separate groups.  The texts of a
batch are merged in lockstep: one vector points at the current token of tokenizer
A in every text, another at that of B.  Each step links all pairs of current
tokens, notes a cut where both end together, and moves on whichever ends first;
finished texts leave the vectors.  Long texts take part as several lanes, which
begin where both tokenizers end a token, so that no text is merged alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .storage import stored, texts_of
from .tokenizers_as_bytes import ByteTokenizer, byte_fallback, byte_level

#: Tokens after which a text goes on in a new lane, at the next fitting place.
LANE_TOKENS = 512
#: Tokens searched for such a place.
LANE_SEARCH = 64
#: Id pairs whose counts are sent to every task; the others are joined by a shuffle.
FREQUENT_PAIRS = 1 << 20

SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
          "pairs array<long>, times array<int>")


class Merged(NamedTuple):
    """Links and cuts of all texts in a batch."""

    link_a: np.ndarray  #: A's token of each link
    link_b: np.ndarray  #: B's token of each link
    cut_a: np.ndarray   #: whether a group ends with this token of A
    cut_b: np.ndarray   #: the same for B


def _lanes(ends_a: np.ndarray, ends_b: np.ndarray, at_a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First tokens of A and B, and the token of A after the last, for every lane."""
    sizes = np.diff(at_a)
    more = np.maximum(sizes - LANE_SEARCH - 1, 0) // LANE_TOKENS
    text = np.repeat(np.arange(len(sizes)), more)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(more) - more, more) + 1
    near = (at_a[text] + nth * LANE_TOKENS)[:, None] + np.arange(LANE_SEARCH)
    other = np.searchsorted(ends_b, ends_a[near])
    shared = ends_b[other] == ends_a[near]
    found = np.flatnonzero(shared.any(axis=1))
    first = shared[found].argmax(axis=1)
    starts = np.concatenate([at_a[:-1][sizes > 0], near[found, first] + 1])
    starts.sort()
    before = np.searchsorted(ends_b, ends_a[starts - 1]) + 1
    before[starts == 0] = 0
    return starts, before, np.append(starts[1:], at_a[-1:])[:len(starts)]


def merge(ends_a: np.ndarray, ends_b: np.ndarray, at_a: np.ndarray) -> Merged:
    """Merge the tokens of many texts that lie one after another.

    ``ends_a`` and ``ends_b`` are the places where tokens end, counted through all
    texts; ``at_a`` has the offsets of the texts' tokens in ``ends_a``.  Both
    tokenizers end a token where a text ends."""
    a, b, stop = _lanes(ends_a, ends_b, at_a)
    links_a, links_b = [a[:0]], [b[:0]]
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cut_a[a[cut]] = True
        cut_b[b[cut]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return Merged(np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b)


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _tokens(texts: list[str | None], a: ByteTokenizer, b: ByteTokenizer) -> Iterator[tuple[list[int], list[int]]]:
    """Both tokenizers' ids of every text; none where either stands for other bytes."""
    for text in texts:
        if text:
            of_a, of_b = a.encode(" " + text), b.encode(text)
            content = b" " + text.encode()
            if (b"".join(map(a.token_bytes.__getitem__, of_a)) == content
                    and b"".join(map(b.token_bytes.__getitem__, of_b)) == content):
                yield of_a, of_b
                continue
        yield [], []


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, merged: Merged,
                 written: np.ndarray) -> list[str]:
    """Groups as ``a1,a2|b1;a3|b2,b3``: ids of A, a bar, ids of B, a semicolon.

    ``written`` holds every id as text with a comma, bar or semicolon after it."""
    last_a, last_b = np.flatnonzero(merged.cut_a), np.flatnonzero(merged.cut_b)
    group_a = np.cumsum(merged.cut_a) - merged.cut_a
    group_b = np.cumsum(merged.cut_b) - merged.cut_b
    parts = np.zeros(len(ids_a) + len(ids_b), np.int64)
    parts[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = 3 * ids_a + merged.cut_a
    parts[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = 3 * ids_b + 2 * merged.cut_b
    at = (at_a + at_b).tolist()
    return ["".join(written[parts[start:end]])[:-1] for start, end in zip(at[:-1], at[1:])]


def _align(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    a, b = byte_level(path_a), byte_fallback(path_b)
    width = np.array([len(t) for t in a.token_bytes]), np.array([len(t) for t in b.token_bytes])
    size_b = len(b.token_bytes)
    written = np.array([f"{i}{mark}" for i in range(max(len(a.token_bytes), size_b)) for mark in ",|;"], object)
    for part in ta.slices(batches):
        tokens = list(_tokens(part.column("text").to_pylist(), a, b))
        at_a, at_b = (_offsets([len(x[side]) for x in tokens]) for side in (0, 1))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x[side] for x in tokens), np.int64, at[-1])
                        for side, at in ((0, at_a), (1, at_b)))
        merged = merge(np.cumsum(width[0][ids_a]), np.cumsum(width[1][ids_b]), at_a)
        text = np.searchsorted(at_a, merged.link_a, "right") - 1
        n_pairs = len(a.token_bytes) * size_b
        held, times = np.unique(text * n_pairs + ids_a[merged.link_a] * size_b + ids_b[merged.link_b],
                                return_counts=True)
        pair_at = np.searchsorted(held, np.arange(part.num_rows + 1) * n_pairs).astype(np.int32)
        of_a, of_b = np.divmod(held % n_pairs, size_b)
        cuts = np.append(0, np.cumsum(merged.cut_a))
        yield pa.record_batch([
            part.column("row"), part.column("doc_id"), pa.array(np.diff(at_a)), pa.array(np.diff(at_b)),
            pa.array(np.diff(cuts[at_a])), pa.array(np.bincount(text, minlength=part.num_rows).astype(np.int64)),
            pa.array(_group_texts(ids_a, ids_b, at_a, at_b, merged, written), pa.string()),
            pa.ListArray.from_arrays(pair_at, pa.array(of_a << 32 | of_b)),
            pa.ListArray.from_arrays(pair_at, pa.array(times.astype(np.int32)))],
            names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def aligned_tokens(documents: DataFrame, byte_level_path: str, byte_fallback_path: str) -> DataFrame:
    """Lay two tokenizations of every text over one another.

    Tokenizer A is a byte-level BPE file, which reads a space and then the text; B
    is a SentencePiece model, which adds that space itself.  Returns a row for each
    input row: row (a number of its own), doc_id, n_a and n_b (tokens), n_groups,
    n_links, groups (as ``a1,a2|b1;a3|b2,b3``), pairs (the distinct linked ids, A's
    in the upper 32 bits) and times (how many links each pair has).

    Null and empty texts have no tokens, and neither have texts that a tokenizer
    changes, so that its tokens stand for other bytes.  Strings of special tokens
    are plain text.  Rows that repeat a doc_id are treated apart."""
    rows = texts_of(documents).withColumn("row", F.monotonically_increasing_id())
    return rows.mapInArrow(lambda batches: _align(batches, byte_level_path, byte_fallback_path), SCHEMA)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add how common each text's links are among all texts.

    ``aligned`` is a written table of ``aligned_tokens``.  A pair of ids counts once
    for every text that links it.  Adds n_best (links whose pair is the most common
    one of its id in A, ties included) and count_sum (of all links' counts).

    Counts of frequent pairs go to every task: they are few, and a join by shuffle
    would gather most texts' links at some of them.  Rare pairs have few uses each."""
    uses = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")))
    counted = stored(uses.groupBy("pairs").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    id_a = F.shiftright("pairs", 32)
    most = counted.groupBy(id_a.alias("a")).agg(F.max("n").alias("most"))  # a row for each id of the vocabulary
    counts = stored(counted.join(F.broadcast(most), id_a == F.col("a")).select(
        "pairs", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")
    least, held = 1 << 62, 0
    for bits, n in counts.groupBy(F.length(F.bin("n"))).count().orderBy(F.length(F.bin("n")).desc()).collect():
        held += n
        if held > FREQUENT_PAIRS:
            break
        least = 1 << (bits - 1)
    frequent = F.broadcast(counts.where(F.col("n") >= least))
    rare = uses.join(frequent.select("pairs"), "pairs", "left_anti").join(counts.where(F.col("n") < least), "pairs")
    columns = ["row", "times", "n", "best"]
    sums = (uses.join(frequent, "pairs").select(columns).unionByName(rare.select(columns)).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return aligned.join(sums, "row", "left").select(
        *aligned.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])
