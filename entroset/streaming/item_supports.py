"""Feature supports and single-feature entropies over transaction lines
arriving as a stream; a replayed line counts once whenever it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.entropy import binary_entropy
from ..operators.text import sized_side
from ..sources.lines import read_transactions
from .common import RunningTotals, file_stream, run_available


def run_item_supports(spark: SparkSession, source_dir: str, schema: T.StructType,
                      features: DataFrame, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = 1) -> None:
    """Lines are de-duplicated on ``line_id`` in the stream's own checkpointed
    state; each batch brings the table of supports in ``out_dir`` up to date.  It has
    one row for each item held so far and one, without an item, for all lines."""
    feats = sized_side(features.select("item").distinct())
    stream = file_stream(spark, source_dir, schema, files_per_batch).dropDuplicates(["line_id"])
    totals = RunningTotals(spark, out_dir, "item")

    def process(batch: DataFrame, batch_id: int) -> None:
        held = read_transactions(batch).select(F.explode(F.array_append("items", F.lit(None).cast("string"))).alias("item"))
        totals.add(held.where("item is null").unionByName(held.join(feats, "item", "left_semi"))
                   .groupBy("item").agg(F.count(F.lit(1)).alias("n")), batch_id)

    run_available(stream, process, checkpoint_dir)


def current_supports(spark: SparkSession, out_dir: str, features: DataFrame) -> DataFrame:
    """Every feature with its support, the number of distinct lines and the
    single-feature entropy."""
    totals = RunningTotals(spark, out_dir, "item").current()
    lines = totals.where("item is null").first()
    return (
        features.select("item").distinct().join(totals.withColumnRenamed("n", "support"), "item", "left")
        .select("item", F.coalesce("support", F.lit(0)).cast("long").alias("support"),
                F.lit(lines["n"] if lines else 0).cast("long").alias("n_rows"))
        .withColumn("entropy", binary_entropy(F.col("support"), F.col("n_rows")))
    )
