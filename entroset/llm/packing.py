"""Packing tokenized documents into sequences of a fixed length.

Which pieces share a sequence depends on their lengths alone, so the plan is
made on the counts of each length, a table that no amount of data can enlarge.
It fills gaps exactly first: for each length, a single, a pair or a triple of
other lengths that sums to the gap is taken as often as the counts allow.  What
is left over goes, longest first, where it leaves the least room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import text_arrays as ta
from .storage import stored, texts_of
from .tokens import text_encoder

Plan = list[tuple[tuple[int, ...], int]]


def _sums(left: np.ndarray) -> list[np.ndarray]:
    """Which totals one length, a pair and a triple of lengths make up."""
    there = (left > 0).astype(float)
    sums = [there]
    for _ in range(2):
        sums.append((np.convolve(sums[-1], there)[:len(left)] > 0.5).astype(float))
    return sums


def _complements(left: np.ndarray, sums: list[np.ndarray], gap: int, parts: int, most: int) -> Iterator[tuple[int, ...]]:
    """Every ``parts`` lengths of at most ``most`` that sum to ``gap``, the longest first.

    ``left`` may fall between two results; ``sums`` rules out what never existed."""
    if gap < parts or not sums[parts - 1][gap]:
        return
    if parts == 1:
        if gap <= most and left[gap]:
            yield (gap,)
        return
    longest, shortest = min(most, gap - parts + 1), -(-gap // parts)
    lengths = np.arange(longest, shortest - 1, -1)
    for one in lengths[(left[lengths] > 0) & (sums[parts - 2][gap - lengths] > 0)].tolist():
        if left[one]:
            for rest in _complements(left, sums, gap - one, parts - 1, one):
                yield (one, *rest)


def _exact(left: np.ndarray, room: int, most_parts: int) -> Plan:
    """Combinations that fill a sequence to the last token; lowers ``left``.

    The longest piece's gap is filled with one other length, or up to ``most_parts``."""
    plan: Plan = [((room,), int(left[room]))] if left[room] else []
    left[room] = 0
    for parts in range(1, most_parts + 1):
        sums = _sums(left)
        for length in range(room - 1, room // (parts + 1) - 1, -1):
            if not left[length]:
                continue
            for rest in _complements(left, sums, room - length, parts, length):
                needed = Counter((length, *rest))
                times = min(int(left[x]) // n for x, n in needed.items())
                if times:
                    for x, n in needed.items():
                        left[x] -= n * times
                    plan.append(((length, *rest), times))
                if not left[length]:
                    break
    return plan


def _best_fit(left: np.ndarray, room: int) -> Plan:
    """Longest first, each into the sequence where it leaves the least room."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(held: tuple[int, ...], times: int) -> None:
        rest = room - sum(held)
        if rest not in open_:
            open_[rest] = []
            insort(rooms, rest)
        open_[rest].append((held, times))

    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(count, room // length)
                put((length,) * each, count // each)
                count %= each
                continue
            rest = rooms[at]
            held, times = open_[rest].pop()
            if not open_[rest]:
                del open_[rest], rooms[at]
            used = min(times, count)
            if used < times:
                put(held, times - used)
            put((*held, length), used)
            count -= used
    return [entry for entries in open_.values() for entry in entries]


def packing_plan(counts: dict[int, int], room: int) -> Plan:
    """Combinations of lengths and how many sequences hold each of them.

    Filling gaps with pairs and triples can use up short pieces that would fit better
    beside what is left, so the fewest sequences count, whether gaps were filled with up
    to three, two or one length."""
    plans = []
    for most_parts in (3, 2, 1):
        left = np.zeros(room + 1, np.int64)
        for length, count in counts.items():
            left[length] = count
        plans.append(_exact(left, room, most_parts) + _best_fit(left, room))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, room: int
            ) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    for part in ta.slices(batches):
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            ids = encoder.encode(text or "") + end
            for piece, start in enumerate(range(0, len(ids), 4 * room)):
                held = ids[start:start + 4 * room]
                rows.append((doc_id, piece, start // 4, len(held) // 4, zlib.crc32(held)))
        columns = zip(*rows)
        yield pa.record_batch([pa.array(next(columns), t) for t in (
            pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])


def _placed(batches: Iterator[pa.RecordBatch], slots: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    keys, sequences, offsets = slots
    for batch in batches:
        key = (batch.column("length").to_numpy().astype(np.int64) << 48) + batch.column("place").to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        yield batch.drop_columns(["place"]).append_column(
            "sequence_id", pa.array(sequences[at] + key - keys[at])).append_column(
            "offset", pa.array(offsets[at]))


def pack(documents: DataFrame, tokenizer: str, end_id: int = 1, room: int = 4096) -> DataFrame:
    """Place every document in sequences of at most ``room`` tokens.

    A document is the ids of its whole text and ``end_id``; only longer ones are
    cut, into pieces of ``room`` tokens and a rest.  Returns a row for each
    piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32, sequence_id and offset (its place in the sequence, without gaps).

    Null and empty texts are the end id alone.  Rows that repeat an id, or have
    none, are packed like any other."""
    spark = documents.sparkSession
    pieces = stored(texts_of(documents).mapInArrow(
        lambda batches: _pieces(batches, tokenizer, end_id, room),
        "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, used, sequences = [], Counter(), 0
    for lengths, times in packing_plan(counts, room):
        offset = 0
        for length in lengths:
            slots.append(((length << 48) + used[length], sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    shared = spark.sparkContext.broadcast(
        tuple(np.array(x, np.int64) for x in zip(*sorted(slots))) if slots else (np.zeros(0, np.int64),) * 3)

    # Number the pieces of each length in many small groups, so that a common length is no hot key.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = (salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "salt", (F.sum("n").over(Window.partitionBy("length").orderBy("salt"))
                                         - F.col("n")).alias("before")))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = salted.withColumn("nth", F.row_number().over(order) - 1).join(before, ["length", "salt"])
    return numbered.select(*pieces.columns, (F.col("before") + F.col("nth")).alias("place")).mapInArrow(
        lambda batches: _placed(batches, shared.value),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
