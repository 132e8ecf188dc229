"""Jobs over free-text files (``text_lines``): word counts, token streams
and sizing estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.text import tokenize as tokenize_docs
from ..operators.text import word_count as count_words
from ..session import freeze, work_path
from ..sources import text_io
from ..sources.tables import read_table
from .common import spread


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "text_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every raw token of the free-text files, also written as
    ``word<TAB>count`` lines."""
    counts = freeze(count_words(_lines(spark, data_dir)))
    text_io.write_word_counts(counts, work_path(spark, "word-counts"))
    return counts


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts written as text and read back, one row per line."""
    counts = count_words(_lines(spark, data_dir))
    path = work_path(spark, "word-count-lines")
    text_io.write_word_counts(counts, path)
    return text_io.read_lines(spark, path).select(F.col("value").alias("line"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned raw tokens of every free-text line."""
    out = tokenize_docs(_lines(spark, data_dir), ["line_id"])
    return out.select("line_id", F.col("pos").cast("int"), "token")


def approx_top_words(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent raw tokens with their counts, for choosing
    stopwords.  Counts come from a partially aggregated group-by, so they are
    exact (well inside any allowed error) at the cost of one shuffle of the
    distinct tokens; the top ``n`` is a bounded ordered take."""
    counts = count_words(_lines(spark, data_dir))
    return counts.orderBy(F.col("n").desc(), F.col("word")).limit(n).select(
        "word", F.col("n").alias("n_est"))


# DuckDB statement of the word count over the table as a view of the same name.
WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

# DuckDB statement of the positioned tokens.
TOKENIZE_SQL = """
WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(coalesce(text, ''), '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS toks
  FROM text_lines
)
SELECT line_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS token
FROM t
"""
