"""Line-oriented inputs held as tables: transaction files, feature lists and
word lists, one row per file line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_line, space_pieces
from ..operators.ranking import with_dense_index
from . import text_io


def read_transactions(lines: DataFrame) -> DataFrame:
    """Transactions from transaction-file lines.

    One row per distinct ``line_id`` (a replayed line counts once).  ``items``
    are the pieces of ``line`` split on the space character, empty pieces
    removed and only the first occurrence of each kept, in line order; a blank
    line gives an empty transaction that still counts.  Tabs and carriage
    returns stay inside items.
    """
    return _with_items(lines.dropDuplicates(["line_id"]))


def _with_items(lines: DataFrame) -> DataFrame:
    items = F.array_distinct(space_pieces(F.col("line")))
    return lines.select("line_id", "data_file", "line_no", items.alias("items")).withColumn("n_items", F.size("items"))


def read_transaction_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Transactions of the text files under ``path``: every line is one, empty
    and repeated lines included.  Columns are those of ``read_transactions``."""
    return _with_items(text_io.read_numbered_lines(spark, path))


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Ranked features (item, rank) of a text file, in the order of its lines;
    blank lines are dropped and a repeated feature keeps its first line."""
    lines = text_io.read_numbered_lines(spark, path).select(F.lit("").alias("list_name"), F.col("line_id").alias("line_no"), "line")
    return read_feature_list(lines).select("item", "rank")


def read_feature_list(feature_lines: DataFrame, list_name: str | None = None) -> DataFrame:
    """Ranked features of a feature-list file (or of every list when
    ``list_name`` is None).

    Lines in ``line_no`` order; blank or whitespace-only lines are dropped,
    other lines are taken verbatim, and a repeated feature keeps its first
    line.  ``rank`` is 0-based and dense within each list.
    """
    fl = feature_lines
    if list_name is not None:
        fl = fl.where(F.col("list_name") == list_name)
    kept = (
        fl.where(~blank_line(F.col("line")))
        .groupBy("list_name", F.col("line").alias("item"))
        .agg(F.min("line_no").alias("line_no"))
    )
    indexed = with_dense_index(kept, ["list_name", "line_no", "item"], "_pos")
    starts = indexed.groupBy("list_name").agg(F.min("_pos").alias("_start"))
    return (
        indexed.join(F.broadcast(starts), "list_name")
        .select("list_name", "item", (F.col("_pos") - F.col("_start")).alias("rank"), "line_no")
    )


def read_word_lists(word_lists: DataFrame) -> DataFrame:
    """Membership lists (dictionary, stopwords): one row per distinct
    non-empty line of each list, verbatim, with how many lines hold it."""
    return (
        word_lists.where(F.length("line") > 0)
        .groupBy("list_name", F.col("line").alias("item"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def word_list(word_lists: DataFrame, list_name: str) -> DataFrame:
    """The distinct words of one list, as a single ``item`` column."""
    return (
        word_lists.where((F.col("list_name") == list_name) & (F.length("line") > 0))
        .select(F.col("line").alias("item"))
        .distinct()
    )
