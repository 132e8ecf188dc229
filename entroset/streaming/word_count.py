"""Running word counts over free-text lines arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.text import word_count
from .common import RunningTotals, file_stream, run_available


def run_word_count(spark: SparkSession, source_dir: str, schema: T.StructType,
                   table_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Count the tokens of every arriving line (column ``text``) into the table of
    running counts in ``table_dir``, which has one row for each word."""
    totals = RunningTotals(spark, table_dir, "word")
    run_available(file_stream(spark, source_dir, schema, files_per_batch),
                  lambda batch, batch_id: totals.add(word_count(batch), batch_id), checkpoint_dir)


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running counts after the last batch: word, n."""
    return RunningTotals(spark, table_dir, "word").current()
