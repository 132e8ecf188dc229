"""Sizing estimates for a mining run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import xml as xml_source
from ..sources.tables import read_table
from . import baskets, corpus

#: Relative standard deviation asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct items of the transaction file and distinct words of
    the normalised article texts (HyperLogLog++, mergeable partial sketches,
    so no shuffle of the items themselves)."""
    tx = baskets.transactions(spark, data_dir)
    b = tx.select(F.explode_outer("items").alias("w")).agg(
        F.approx_count_distinct("w", DISTINCT_RSD).alias("n_distinct")).select(
        F.lit("baskets").alias("source"), "n_distinct")
    docs = corpus.normalized_documents(
        xml_source.article_texts(corpus.parse(read_table(spark, data_dir, "wiki_dump"))))
    a = corpus.word_arrays(docs).select(F.explode_outer("items").alias("w")).agg(
        F.approx_count_distinct("w", DISTINCT_RSD).alias("n_distinct")).select(
        F.lit("articles").alias("source"), "n_distinct")
    return b.unionByName(a).select("source", F.col("n_distinct").cast("long"))
