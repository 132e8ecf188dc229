"""Documents from whole XML dump files, however large, given by path.

A dump file is one root element around many records.  Spark's text reader cuts the
files at the records' end tag, so that the parts of a large file are read by many
tasks, and each piece is parsed alone.  Where the pieces of a file do not add up (a
tag left open, an end tag inside a CDATA section, a file cut short) that file is
read again from its start to its end, by one task and piece by piece, which either
gives its documents or shows that it is not well-formed.

Every element whose local name is ``text`` (any prefix, any depth) is a document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from typing import NamedTuple
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.text import sized_side
from ..session import freeze

#: The end of a file's last piece: the root's end tag, with nothing after it but space.
_ROOT_END = re.compile(r"\s*</([^\s>]+)\s*>\s*")

#: Text handed from a parsing task to Spark at once.
BATCH_CHARACTERS = 1 << 22

#: Up to this many files are picked by name where they are read, more by a join.
NAMED_FILES = 1000

PIECE_SCHEMA = "file string, block long, at long, opens string, closes string, fits boolean, n_before long, texts array<string>"


class DumpDocuments(NamedTuple):
    docs: DataFrame    #: dump_file, doc_no (from 1 in each file), text
    broken: DataFrame  #: dump_file, problem: files that are not well-formed and give no documents


class TextStream:
    """Parses XML as it arrives and collects the content of its text elements."""

    def __init__(self):
        self.depth = 0
        self.root: str | None = None
        self._found: list[list[str]] = []
        self._open: list[tuple[int, list[str]]] = []
        self._parser = expat.ParserCreate()
        self._parser.buffer_text = True
        self._parser.StartElementHandler = self._start
        self._parser.EndElementHandler = self._end
        self._parser.CharacterDataHandler = self._characters

    def _start(self, name: str, _) -> None:
        self.depth += 1
        self.root = self.root or name
        if name.rpartition(":")[2] == "text":
            self._open.append((self.depth, []))
            self._found.append(self._open[-1][1])

    def _end(self, _) -> None:
        if self._open and self._open[-1][0] == self.depth:
            self._open.pop()
        self.depth -= 1

    def _characters(self, content: str) -> None:
        for _, parts in self._open:
            parts.append(content)

    def feed(self, content: str, last: bool = False) -> None:
        self._parser.Parse(content, last)

    def finished(self) -> list[str]:
        """Texts that have ended since the last call, in the order of their start tags."""
        if self._open:
            return []
        done, self._found = ["".join(parts) for parts in self._found], []
        return done


def _piece(content: str, end_tag: str) -> tuple[str | None, str | None, bool, list[str]]:
    """One piece alone: the root it opens or closes, whether it is complete, its texts."""
    closing = _ROOT_END.fullmatch(content)
    if closing:
        return None, closing[1], True, []
    for before in ("<root>", ""):  # a piece inside a file, or its first one
        stream = TextStream()
        try:
            stream.feed(before + content + end_tag)
        except expat.ExpatError:
            continue
        if stream.depth == 1:
            return None if before else stream.root, None, True, stream.finished()
    return None, None, False, []


_PIECES = pa.schema([("file", pa.string()), ("block", pa.int64()), ("at", pa.int64()), ("opens", pa.string()),
                     ("closes", pa.string()), ("fits", pa.bool_()), ("n_before", pa.int64()), ("texts", pa.list_(pa.string()))])
_WHOLE = pa.schema([("file", pa.string()), ("doc_no", pa.int64()), ("text", pa.string()), ("problem", pa.string())])


def _gathered(rows: Iterator[dict], schema: pa.Schema, size: Callable[[dict], int]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``BATCH_CHARACTERS``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_CHARACTERS or len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            yield from batch.slice(start, 100).to_pylist()


def _pieces(batches: Iterator[pa.RecordBatch], end_tag: str) -> Iterator[pa.RecordBatch]:
    def parsed():
        for _, block in groupby(_rows(batches), lambda row: (row["file"], row["block"])):
            n_texts = 0
            for row in block:
                opens, closes, fits, texts = _piece(row.pop("value"), end_tag)
                yield row | {"opens": opens, "closes": closes, "fits": fits, "n_before": n_texts, "texts": texts}
                n_texts += len(texts)
    return _gathered(parsed(), _PIECES, lambda row: sum(map(len, row["texts"])))


def _whole_files(batches: Iterator[pa.RecordBatch], end_tag: str) -> Iterator[pa.RecordBatch]:
    """Parse files from start to end; the pieces of each arrive in order."""
    def parsed():
        for file, pieces in groupby(_rows(batches), lambda row: row["file"]):
            stream, n_texts = TextStream(), 0
            pieces = chain((row["value"] for row in pieces), [None])
            piece = next(pieces)
            try:
                while piece is not None:
                    after = next(pieces)
                    stream.feed(piece + (end_tag if after is not None else ""), after is None)
                    for text in stream.finished():
                        n_texts += 1
                        yield {"file": file, "doc_no": n_texts, "text": text, "problem": None}
                    piece = after
            except expat.ExpatError as error:
                yield {"file": file, "doc_no": None, "text": None, "problem": str(error)}
    return _gathered(parsed(), _WHOLE, lambda row: len(row["text"] or ""))


def _placed(lines: DataFrame) -> DataFrame:
    """``lines`` with their file block and a number that grows within it."""
    return lines.select("value", "file", F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("at"))


def _of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The placed lines of ``files``.  Spark opens no others when it is given their names."""
    names = [row.file for row in files.take(NAMED_FILES + 1)]
    if len(names) > NAMED_FILES:
        return _placed(lines).join(files, "file", "left_semi")
    return _placed(lines.where(F.col("_metadata.file_path").isin(names)))


def read_dump_files(spark: SparkSession, path: str | list[str], record: str = "page") -> DumpDocuments:
    """The documents of every dump file under ``path``, and the files that are broken.

    ``record`` is the tag around each record, without a prefix; files that hold no
    such tag are read right as well, but each as a whole.  A text's content is all of
    its characters, those of elements inside it included, with entities decoded.
    Empty texts are documents too.  Files are UTF-8."""
    end_tag = f"</{record}>"
    lines = spark.read.option("lineSep", end_tag).text(path).withColumn("file", F.col("_metadata.file_path"))
    pieces = freeze(_placed(lines).mapInArrow(lambda batches: _pieces(batches, end_tag), PIECE_SCHEMA))
    opened, closed = (F.when(F.col(tag).isNotNull(), F.col("at")) for tag in ("opens", "closes"))
    blocks = freeze(pieces.groupBy("file", "block").agg(
        F.sum(F.size("texts")).alias("n"), F.min("fits").alias("fits"),
        F.count("opens").alias("n_opens"), F.count("closes").alias("n_closes"), F.max("opens").alias("opens"), F.max("closes").alias("closes"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(opened).alias("opened"), F.max(closed).alias("closed")))

    def place(at: str) -> Column:
        return F.when(F.col(at).isNotNull(), F.struct("block", at))
    files = blocks.groupBy("file").agg(
        F.min("fits").alias("fits"), F.sum("n_opens").alias("n_opens"), F.sum("n_closes").alias("n_closes"),
        F.max("opens").alias("opens"), F.max("closes").alias("closes"), F.min(place("first")).alias("first"),
        F.max(place("last")).alias("last"), F.max(place("opened")).alias("opened"), F.max(place("closed")).alias("closed"))
    sound = F.coalesce(F.expr("fits and n_opens = 1 and n_closes = 1 and opens = closes and opened = first and closed = last"),
                       F.lit(False))
    files = freeze(files.select("file", sound.alias("sound")))

    starts = blocks.join(files.where("sound"), "file").select(
        "file", "block", (F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")).alias("n_earlier"))
    split = pieces.join(sized_side(starts, n_rows=blocks.count()), ["file", "block"]).select(
        "file", "n_earlier", "n_before", F.posexplode("texts").alias("i", "text"))
    docs = split.select("file", (F.col("n_earlier") + F.col("n_before") + F.col("i") + 1).alias("doc_no"), "text")

    unsound = _of_files(lines, files.where("not sound").select("file"))
    again = freeze(unsound.repartition("file").sortWithinPartitions("file", "block", "at").mapInArrow(
        lambda batches: _whole_files(batches, end_tag), "file string, doc_no long, text string, problem string"))
    broken = again.where("problem is not null").select("file", "problem")
    docs = docs.unionByName(again.where("problem is null").join(broken, "file", "left_anti").select("file", "doc_no", "text"))
    name = F.url_decode(F.replace(F.element_at(F.split("file", "/"), -1), F.lit("+"), F.lit("%2B"))).alias("dump_file")
    return DumpDocuments(docs.select(name, "doc_no", "text"), broken.select(name, "problem"))
