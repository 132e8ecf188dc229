"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it set.  Two fingerprints that differ in few bits are found without comparing
all of them: their 64 bits are divided into parts, and a budget of allowed
differences is divided among the parts.  If the budgets add up to the total less
the number of parts plus one, then any two near fingerprints are near within the
budget of at least one part.

Bits that go together form a part, which leaves the parts unlike each other.  How
the budget is best divided differs from fingerprint to fingerprint: one part may
hold a value that thousands share, another a rare one.  From counts over all
fingerprints each one gets the division that promises the fewest candidates, found
by dynamic programming; a part can be left out altogether.

Fingerprints that meet a crowd however the budget is divided are linked to each
other through the fingerprints one bit away: two of them differ in two bits or fewer
exactly if they share such a neighbour, and no neighbour has more than 65.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays as ta
from .components import connected_components
from .storage import stored, texts_of

BITS = 64
SEED = 42

#: Bits in which linked fingerprints may differ.
NEAR = 2

#: Fingerprints sharing a part's value beyond which it is a crowd; asking for all
#: neighbours of a fingerprint costs as much.
CROWD = BITS + 1

#: Bits of a part whose values are counted together.
PIECE_BITS = 11


class Parts(NamedTuple):
    """Groups of bits, and how many fingerprints lie near each value of their pieces."""

    bits: list[np.ndarray]           #: the bits of each part
    near: list[list[np.ndarray]]     #: for each piece: shares at distance 0, 1, ... by value
    total: int                       #: fingerprints


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for part in ta.slices(batches):
        data, offsets = ta.utf8_buffer(part.column("text"))
        starts, ends, words = ta.word_spans(data, offsets, ta.WHITE_SPACE)
        sizes = ends - starts
        joined = np.full(sizes.sum() + len(sizes), ord(" "), np.uint8)
        letters = ta.LOWER[data[~ta.WHITE_SPACE[data]]]
        joined[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
        place = np.concatenate([[0], np.cumsum(sizes + 1)])
        first, last, at = ta.windows(words, shingle_words, short=True)
        content = joined.tobytes()
        hashes = np.fromiter((xxhash.xxh64_intdigest(content[s:e], SEED) for s, e in
                              zip(place[first].tolist(), (place[last] - 1).tolist())), np.uint64, len(first))
        found = np.zeros((part.num_rows, BITS), np.uint8)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            set_bits = np.add.reduceat(_bits(hashes), at[full], axis=0, dtype=np.int64)
            found[full] = 2 * set_bits > np.diff(at)[full][:, None]
        yield pa.record_batch([part.column("doc_id"), pa.array(
            np.packbits(found, axis=1, bitorder="little").view(np.int64).ravel())], names=["doc_id", "fingerprint"])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The SimHash of every text: doc_id, fingerprint (64 bits as a long)."""
    return texts_of(documents).mapInArrow(
        lambda batches: _fingerprints(batches, shingle_words), "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _pieces(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // PIECE_BITS))


def _values(rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The number that some bits of each row form."""
    return rows[:, bits].astype(np.int64) @ (1 << np.arange(len(bits)))


def _column(batch: pa.RecordBatch, name: str = "fingerprint") -> np.ndarray:
    return batch.column(name).to_numpy()


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together."""
    counts = np.zeros((BITS, BITS))
    for batch in batches:
        rows = _bits(_column(batch)).astype(np.float32)
        counts += rows.T @ rows
    yield pa.record_batch([pa.array(np.arange(BITS * BITS)), pa.array(counts.ravel().astype(np.int64))], names=["at", "n"])


def _totals(frame: DataFrame, size: int) -> np.ndarray:
    totals = np.zeros(size)
    for at, n in frame.groupBy("at").agg(F.sum("n")).collect():
        totals[at] = n
    return totals


def grouped_bits(together: np.ndarray, total: int, n_parts: int) -> list[np.ndarray]:
    """Divide the bits into parts of about equal size, each with the bits that go together most."""
    share = together / max(total, 1)
    single = np.diag(share)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-12))
    alike = np.abs(share - np.outer(single, single)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, parts = np.ones(BITS, bool), []
    for size in [len(x) for x in np.array_split(np.arange(BITS), n_parts)]:
        part = [int(np.argmax(np.where(left, alike[:, left].sum(axis=1), -1)))]
        left[part] = False
        while len(part) < size:
            part.append(int(np.argmax(np.where(left, alike[:, part].sum(axis=1), -1))))
            left[part[-1]] = False
        parts.append(np.sort(part))
    return parts


def _piece_counts(batches: Iterator[pa.RecordBatch], pieces: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    width = 1 << PIECE_BITS
    counts = np.zeros(len(pieces) * width, np.int64)
    for batch in batches:
        rows = _bits(_column(batch))
        for i, piece in enumerate(pieces):
            counts[i * width:(i + 1) * width] += np.bincount(_values(rows, piece), minlength=width)
    held = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(held), pa.array(counts[held])], names=["at", "n"])


def described_parts(prints: DataFrame, n_parts: int, near: int = NEAR) -> Parts:
    """Parts of correlated bits, with counts over all fingerprints."""
    total = prints.count()
    together = _totals(prints.select("fingerprint").mapInArrow(_together, "at long, n long"), BITS * BITS)
    bits = grouped_bits(together.reshape(BITS, BITS), total, n_parts)
    pieces = [piece for part in bits for piece in _pieces(part)]
    width = 1 << PIECE_BITS
    counts = _totals(prints.select("fingerprint").mapInArrow(
        lambda batches: _piece_counts(batches, pieces), "at long, n long"), len(pieces) * width).reshape(-1, width)
    numbers = np.arange(width)
    apart = np.bitwise_count(numbers[:, None] ^ numbers)
    shares = [np.stack([(apart == d) @ row for d in range(near + 1)]) / max(total, 1) for row in counts]
    of_part = iter(shares)
    return Parts(bits, [[next(of_part) for _ in _pieces(part)] for part in bits], total)


def expected_costs(rows: np.ndarray, parts: Parts, near: int = NEAR) -> np.ndarray:
    """Keys and candidates that each part costs each fingerprint, by budget from -1 (left out) to ``near``."""
    costs = np.zeros((len(parts.bits), near + 2, len(rows)))
    for i, (bits, tables) in enumerate(zip(parts.bits, parts.near)):
        at = np.zeros((near + 1, len(rows)))
        at[0] = 1
        for piece, table in zip(_pieces(bits), tables):
            own = table[:, _values(rows, piece)]
            at = np.stack([sum(at[d - j] * own[j] for j in range(d + 1)) for d in range(near + 1)])
        keys = np.cumsum([1, len(bits), len(bits) * (len(bits) - 1) // 2][:near + 1])
        costs[i, 1:] = parts.total * np.cumsum(at, axis=0) + keys[:, None]
    return costs


def budgets(costs: np.ndarray, near: int = NEAR) -> np.ndarray:
    """The cheapest budget of every part for each fingerprint: rows are parts, -1 leaves a part out.

    Budgets plus one must add up to ``near`` plus one."""
    best = np.full((near + 2, costs.shape[2]), np.inf)
    best[0] = 0
    choices = []
    for part in costs:
        options = np.stack([[best[used - own] + part[own] if own <= used else np.full(costs.shape[2], np.inf)
                             for own in range(near + 2)] for used in range(near + 2)])
        choices.append(options.argmin(axis=1))
        best = options.min(axis=1)
    used = np.full(costs.shape[2], near + 1)
    found = np.zeros(costs.shape[::2], np.int64)
    for i in range(len(costs) - 1, -1, -1):
        found[i] = choices[i][used, np.arange(costs.shape[2])]
        used = used - found[i]
    return found - 1


def _changes(width: int, budget: int) -> np.ndarray:
    """Everything that a value of ``width`` bits can differ by within a budget."""
    single = 1 << np.arange(width)
    pairs = single[:, None] | single
    return np.concatenate([[0], single, pairs[np.triu_indices(width, 1)]][:budget + 1])


def _probes(batches: Iterator[pa.RecordBatch], parts: Parts) -> Iterator[pa.RecordBatch]:
    """The part values under which each fingerprint looks for others; ``own`` marks its own values."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            prints = _column(batch.slice(start, 4096))
            rows = _bits(prints)
            chosen = budgets(expected_costs(rows, parts))
            found = []
            for i, bits in enumerate(parts.bits):
                values = _values(rows, bits)
                found.append((np.arange(len(prints)), values * len(parts.bits) + i, chosen[i] >= 0, np.ones(len(prints), bool)))
                for budget in range(1, NEAR + 1):
                    who = np.flatnonzero(chosen[i] == budget)
                    changes = _changes(len(bits), budget)[1:]
                    keys = (values[who][:, None] ^ changes).ravel() * len(parts.bits) + i
                    found.append((np.repeat(who, len(changes)), keys, np.ones(len(keys), bool), np.zeros(len(keys), bool)))
            who, keys, asks, own = (np.concatenate(c) for c in zip(*found))
            yield pa.record_batch([pa.array(prints[who]), pa.array(keys), pa.array(asks), pa.array(own)],
                                  names=["fingerprint", "key", "asks", "own"])


def near_fingerprints(prints: DataFrame, n_parts: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links between fingerprints that differ in at most two bits.

    ``prints`` has distinct fingerprints.  Returns pairs (a, b) of them that
    connect all such fingerprints, some only through others; no pair is further
    apart."""
    parts = described_parts(prints, n_parts)
    probes = stored(prints.select("fingerprint").mapInArrow(
        lambda batches: _probes(batches, parts), "fingerprint long, key long, asks boolean, own boolean"), "probes")
    crowds = stored(probes.where("own").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > crowd).select("key"), "crowds")
    crowded = stored(probes.where("asks").join(crowds, "key", "left_semi").select("fingerprint").distinct(), "crowded")
    asking = probes.where("asks").join(crowded, "fingerprint", "left_anti").select("key", F.col("fingerprint").alias("a"))
    held = probes.where("own").join(crowds, "key", "left_anti").select("key", F.col("fingerprint").alias("b"))
    pairs = (asking.join(held, "key").select("a", "b")
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= NEAR)))
    changes = [0, *(1 << i for i in range(BITS - 1)), -1 << (BITS - 1)]
    neighbours = crowded.select("fingerprint", F.explode(F.array(*[F.lit(c).cast("long") for c in changes])).alias("change"))
    shared = (neighbours.groupBy(F.col("fingerprint").bitwiseXOR(F.col("change")).alias("neighbour"))
              .agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("sharing")))
    return pairs.unionByName(shared.select("a", F.explode("sharing").alias("b")).where("a != b")).distinct()


def similar_documents(documents: DataFrame, shingle_words: int = 3, n_parts: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits.

    Returns a row for each input row: doc_id, fingerprint (16 hexadecimal digits)
    and component_id (smallest doc_id reachable over links, itself included).

    Shingles count as often as the text repeats them; a text of fewer words is one
    shingle.  Null, empty and blank texts have fingerprint zero and are linked like
    any other.  Rows that repeat a doc_id are linked by their own texts alone.  A row
    without an id is linked too, but names no group."""
    signed = stored(fingerprints(documents, shingle_words), "fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "classes")
    groups = connected_components(near_fingerprints(prints, n_parts)).withColumnRenamed("node", "fingerprint")
    placed = stored(prints.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), "groups")
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = stored(placed.join(least, "component").select("fingerprint", "component_id"), "named")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
