"""Corpus cleaning of article records arriving as a stream.

Replayed records are dropped by the stream's checkpointed de-duplication on
``record_id`` (late records are kept: there is no watermark).  Each batch
quarantines its malformed records, writes its transactions, and appends only
its unseen words to the vocabulary, ranked after every earlier word by first
appearance in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import with_dense_index
from ..plans.corpus import DOC_KEYS, clean_documents, parse
from ..session import freeze
from ..sources import xml as xml_source
from .common import file_stream, read_batches, run_available, write_batch

VOCAB_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("rank", T.LongType())])
TX_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("text_no", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def run_clean_corpus(spark: SparkSession, source_dir: str, schema: T.StructType,
                     dictionary: DataFrame, stopwords: DataFrame, out_dir: str,
                     checkpoint_dir: str, min_items: int = 1, files_per_batch: int | None = 1) -> None:
    stream = file_stream(spark, source_dir, schema, files_per_batch).dropDuplicates(["record_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch, also=["fetched_at"]).cache()
        write_batch(xml_source.malformed(parsed).select("record_id", "dump_file"),
                    f"{out_dir}/quarantine", batch_id)
        docs = xml_source.article_texts(parsed, also=["fetched_at"]).where("record_id is not null")
        tx = clean_documents(docs, dictionary, stopwords, min_items, [*DOC_KEYS, "fetched_at"]).cache()
        write_batch(tx.select("record_id", "text_no", "items"), f"{out_dir}/transactions", batch_id)
        old = read_batches(spark, f"{out_dir}/vocabulary", VOCAB_SCHEMA, before=batch_id)
        n_old = old.count()
        firsts = freeze(
            tx.select("fetched_at", "record_id", "text_no", F.posexplode("items").alias("pos", "item"))
            .join(old.select("item"), "item", "left_anti")
            .groupBy("item").agg(F.min(F.struct("fetched_at", "record_id", "text_no", "pos")).alias("first"))
        )
        new = with_dense_index(firsts, ["first"], "_i").select(
            "item", (F.col("_i") + n_old).alias("rank"))
        write_batch(new, f"{out_dir}/vocabulary", batch_id)
        parsed.unpersist()
        tx.unpersist()

    run_available(stream, process, checkpoint_dir)


def current_vocabulary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The vocabulary so far with each word's support over the written
    transactions."""
    vocab = read_batches(spark, f"{out_dir}/vocabulary", VOCAB_SCHEMA)
    tx = read_batches(spark, f"{out_dir}/transactions", TX_SCHEMA)
    sup = tx.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    return vocab.join(sup, "item", "left").select(
        "item", "rank", F.coalesce("support", F.lit(0)).cast("long").alias("support"))


def current_transactions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/transactions", TX_SCHEMA).drop("batch_id")
