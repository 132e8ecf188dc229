"""Token ids in files of fixed-width bit-packed blocks.

Each id takes as few bits as the vocabulary needs.  Ids are stored in blocks of
equal size, so numpy unpacks a block at once and any document can be read by
its place alone.  A file is its blocks, an index and a fixed-size tail:

    blocks      packed ids, BLOCK_IDS to a block, the last one shorter
    index       doc_id, flag (0: no doc_id) and end place of every document,
                then the byte offset of every block, as little-endian 64-bit integers
    tail        byte offset of the index, documents, blocks, ids, bits
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path
from . import text_arrays as ta
from .files import open_file, open_new
from .storage import stored, texts_of
from .tokens import text_encoder

BLOCK_IDS = 1 << 16
TAIL_BYTES = 40


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of every id, one after another."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, n: int, bits: int) -> np.ndarray:
    """The ``n`` ids packed in ``data``."""
    octets = np.zeros((n, 4), np.uint8)
    if bits % 8 == 0:
        octets[:, :bits // 8] = np.frombuffer(data, np.uint8).reshape(n, -1)
    else:
        flat = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
        wide = np.zeros((n, 32), np.uint8)
        wide[:, :bits] = flat
        octets = np.packbits(wide, axis=1, bitorder="little")
    return octets.view("<u4").ravel()


class TokenFileWriter:
    """Writes documents' ids to one file, a block at a time."""

    def __init__(self, path: str, bits: int):
        self.path, self._bits, self._file = path, bits, open_new(path)
        self._waiting, self._ids, self._at = b"", 0, 0
        self._documents: list[tuple[int, int, int]] = []
        self._blocks: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._ids += len(ids) // 4
        self._documents.append((doc_id or 0, int(doc_id is not None), self._ids))
        self._waiting += ids
        whole = len(self._waiting) // (4 * BLOCK_IDS) * 4 * BLOCK_IDS
        for at in range(0, whole, 4 * BLOCK_IDS):
            self._write(self._waiting[at:at + 4 * BLOCK_IDS])
        self._waiting = self._waiting[whole:]

    def _write(self, ids: bytes) -> None:
        packed = pack_ids(np.frombuffer(ids, "<u4"), self._bits)
        self._blocks.append(self._at)
        self._at += self._file.write(packed)

    @property
    def n_ids(self) -> int:
        return self._ids

    def close(self) -> None:
        if self._waiting:
            self._write(self._waiting)
        self._file.write(np.array(self._documents, "<i8").tobytes() + np.array(self._blocks, "<i8").tobytes())
        self._file.write(np.array([self._at, len(self._documents), len(self._blocks), self._ids, self._bits],
                                  "<i8").tobytes())
        self._file.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        self._file = open_file(path)
        size = self._file.size()
        self._end, documents, blocks, self.n_ids, self.bits = np.frombuffer(
            self._file.read_at(TAIL_BYTES, size - TAIL_BYTES), "<i8").tolist()
        index = np.frombuffer(self._file.read_at(size - TAIL_BYTES - self._end, self._end), "<i8")
        ids, known, self.ends = index[:3 * documents].reshape(-1, 3).T
        self.doc_ids = [i if k else None for i, k in zip(ids.tolist(), known.tolist())]
        self._blocks = np.append(index[3 * documents:], self._end)
        self._held: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def _block(self, i: int) -> np.ndarray:
        if self._held[0] != i:
            start, end = self._blocks[i:i + 2].tolist()
            n = min(BLOCK_IDS, self.n_ids - i * BLOCK_IDS)
            self._held = i, unpack_ids(self._file.read_at(end - start, start), n, self.bits)
        return self._held[1]

    def start(self, row: int) -> int:
        """Ids before the document that stands at ``row``."""
        return int(self.ends[row - 1]) if row else 0

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document at ``row``; reads only the blocks that hold them."""
        start, end = self.start(row), int(self.ends[row])
        parts = [self._block(i)[max(start - i * BLOCK_IDS, 0):end - i * BLOCK_IDS]
                 for i in range(start // BLOCK_IDS, -(-end // BLOCK_IDS))]
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, file_ids: int
           ) -> Iterator[pa.RecordBatch]:
    encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    bits = max(encoder.vocabulary_size - 1, end_id, 1).bit_length()
    task, attempt, done, writer = TaskContext.get().partitionId(), uuid4().hex, [], None

    def finish() -> None:
        writer.close()
        done.append((task, len(done), writer.path, writer.n_ids))

    for part in ta.slices(batches):
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            if writer is None:
                writer = TokenFileWriter(f"{folder}/{task:06d}-{len(done):06d}-{attempt}.ids", bits)
            writer.add(doc_id, encoder.encode(text or "") + end)
            if writer.n_ids >= file_ids:
                finish()
                writer = None
    if writer is not None:
        finish()
    if done:
        yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["task", "number", "path", "n_ids"])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = 0, file_ids: int = 1 << 25) -> DataFrame:
    """Encode whole texts and write them in ascending order of doc_id.

    Returns the table of files: task and number (their order), path, n_ids and
    start (ids of all files before).  A file belongs to the data only if the
    table names it, so what a lost or repeated task leaves behind is never read.
    A null text is empty; every document ends with ``end_id``."""
    folder = work_path(documents.sparkSession, "tokens")
    ordered = texts_of(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = stored(ordered.mapInArrow(
        lambda batches: _write(batches, folder, tokenizer, end_id, file_ids),
        "task long, number long, path string, n_ids long"), "token-files")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            with TokenFile(path) as file:
                rows = range(len(file.doc_ids))
                sums = [(len(ids), zlib.crc32(ids.tobytes())) for ids in map(file.ids, rows)]
                yield pa.record_batch([
                    pa.array(file.doc_ids, pa.int64()), pa.array([start + file.start(i) for i in rows], pa.int64()),
                    pa.array([n for n, _ in sums], pa.int64()), pa.array([c for _, c in sums], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files back: doc_id, start, n_tokens and ids_crc32 of every document."""
    return files.select("path", "start").repartition(max(files.count(), 1)).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")
