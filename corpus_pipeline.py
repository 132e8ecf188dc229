"""From raw documents to training sequences, one written table after another.

Each stage takes the documents that the one before kept and returns what it
keeps itself, in the same columns; the last returns the placed pieces.  Rows
without a doc_id are judged like others where a stage changes texts, and kept
where it drops documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entroset.llm.contamination import contamination
from entroset.llm.near_duplicates import near_duplicates
from entroset.llm.packing import pack
from entroset.llm.repeated_passages import without_repeated_passages
from entroset.llm.storage import settled, stored
from entroset.llm.toxicity import toxicity
from entroset.sources.tables import read_table


def _without(docs: DataFrame, judge: Callable[[], DataFrame], rejected: str) -> DataFrame:
    """``docs`` without those that the table of ``judge`` rejects.

    Only the rejected ids stay on disk, so that no stage carries the tables of the
    stages before it."""
    ids = settled(lambda: judge().where(rejected).select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are rather clean than toxic."""
    return _without(docs, lambda: toxicity(docs, read_table(spark, data_dir, "labels")), "score >= 0.5")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles."""
    return _without(docs, lambda: near_duplicates(docs), "not kept")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages of earlier ones; what loses every word goes."""
    changed = settled(lambda: without_repeated_passages(docs).where("n_removed > 0 and doc_id is not null")
                      .groupBy("doc_id").agg(F.min("kept").alias("kept")), "changed")
    kept, changed = changed["kept"], changed.withColumnRenamed("doc_id", "changed_id")
    left = docs.join(changed, docs["doc_id"] == changed["changed_id"], "left").where(kept.isNull() | (kept != ""))
    columns = {c: docs[c] for c in docs.columns}
    columns["text"] = F.coalesce(kept, docs["text"])
    if "n_chars" in columns:
        columns["n_chars"] = F.when(kept.isNull(), docs["n_chars"]).otherwise(F.length(kept)).cast(docs.schema["n_chars"].dataType)
    return left.select(*[column.alias(name) for name, column in columns.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of the benchmark."""
    return _without(docs, lambda: contamination(docs, read_table(spark, data_dir, "benchmark")), "n_hit > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' places in training sequences of 4,096 tokens."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
