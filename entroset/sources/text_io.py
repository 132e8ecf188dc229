"""Text sinks and their readers: transaction files, feature lists, binary
matrices, itemsets and word counts, one record per line.

Ordered outputs are range-partitioned on their order key and sorted inside
each partition, so part files in name order hold the lines in key order and
no single task has to write everything.  The ordered reader restores that
order from file name, block offset and position within the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import space_pieces
from ..operators.ranking import with_dense_index
from ..session import freeze

#: Lines end with a line feed only, so a carriage return inside an item (the
#: transaction files split on spaces alone) survives a write and read back.
LINE_SEP = "\n"


def _ordered(df: DataFrame, order: list[str]) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_lines(df: DataFrame, value: Column, path: str, mode: str = "overwrite",
                order: list[str] | None = None, folders: str | None = None,
                compression: str = "none") -> None:
    """Write one ``value`` per line under folder ``path`` (``overwrite`` or
    ``append``); with ``order`` the lines follow those columns.  ``folders``, the
    first of them, gives each of its values a folder of its own."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, got {mode!r}")
    kept = [folders] if folders else []
    # Lines are made after the rows are in order: they can be much longer than what they are made of.
    out = (_ordered(df, order) if order else df).select(value.alias("value"), *kept)
    out.write.mode(mode).option("lineSep", LINE_SEP).option("compression", compression).partitionBy(*kept).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path``: ``value`` only, in no order."""
    return spark.read.option("lineSep", LINE_SEP).text(path)


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines under ``path`` with ``line_no`` (1-based) in file-name order and
    line order within each file."""
    raw = read_lines(spark, path).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    numbered = with_dense_index(raw, ["_file", "_block", "_pos"], "_idx")
    return numbered.select((F.col("_idx") + 1).alias("line_no"), "value")


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the text files under ``path`` as they stand there: data_file,
    line_id (from 0 through all files in name order), line_no (from 1 in each file)
    and line.  A line ends at a line feed, a carriage return or both together.

    Numbers follow from a count of the lines in every file block, so that large
    files are read by many tasks and no line has to be moved or sorted."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    blocks = freeze(raw.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("n")))
    in_file, in_all = Window.partitionBy("_file").orderBy("_block"), Window.orderBy("_file", "_block")
    starts = blocks.select("_file", "_block", "_first", (F.sum("n").over(in_file) - F.col("n")).alias("_in_file"),
                           (F.sum("n").over(in_all) - F.col("n")).alias("_in_all"))
    position = F.col("_at") - F.col("_first")
    return raw.join(starts, ["_file", "_block"]).select(
        F.element_at(F.split("_file", "/"), -1).alias("data_file"), (F.col("_in_all") + position).alias("line_id"),
        (F.col("_in_file") + position + 1).alias("line_no"), "line")


def write_transactions(tx: DataFrame, path: str, mode: str = "overwrite",
                       items: str = "items", order: list[str] | None = None, folders: str | None = None) -> None:
    """Transactions as space-joined items, one per line; an empty transaction
    is an empty line."""
    placed_by = order or ([folders] if folders else [])
    lines = tx.select(*placed_by, F.array_join(items, " ").alias("line"))  # shorter than the arrays they are made of
    write_lines(lines, F.col("line"), path, mode, order, folders)


def read_transaction_folder(spark: SparkSession, path: str) -> DataFrame:
    """A written transaction folder read back: ``line`` and ``items``."""
    return read_lines(spark, path).select(
        F.col("value").alias("line"), F.array_distinct(space_pieces(F.col("value"))).alias("items"))


def write_vocabulary(vocab: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One feature per line in ascending rank."""
    write_lines(vocab, F.col("item"), path, mode, order=["rank"])


def write_binary_matrix(encoded: DataFrame, path: str, order: list[str], mode: str = "overwrite",
                        bits: Column | None = None) -> None:
    """One undelimited 0/1 string (``bits``, or the column of that name) per line, in ``order``.

    Nearly all of a wide matrix is zeros, so the text files are compressed (gzip)."""
    write_lines(encoded, F.col("bits") if bits is None else bits, path, mode, order=order, compression="gzip")


def write_itemsets(itemsets: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One space-joined itemset (column ``itemset``) per line."""
    write_lines(itemsets, F.col("itemset"), path, mode)


def write_word_counts(counts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """``word<TAB>count`` lines with no quoting or escaping."""
    write_lines(counts, F.concat_ws("\t", F.col("word"), F.col("n").cast("string")), path, mode)
