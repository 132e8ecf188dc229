"""The language-model data jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .alignment import aligned_tokens, with_link_counts
from .contamination import contamination
from .fingerprints import similar_documents
from .licenses import file_licenses
from .near_duplicates import near_duplicates
from .packing import pack
from .repeated_passages import without_repeated_passages
from .repeated_strings import without_repeated_strings
from .storage import stored
from .token_files import read_token_files, write_token_files
from .toxicity import toxicity
from .vector_search import top_k
from .web_archive import read_archives, write_archives


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of word pairs share four fifths of their union."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def documents_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose fingerprints of word triples differ in at most two bits."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document states.

    Documents have no folders or file names, so each is a file that speaks for itself
    alone.  Returns doc_id, license, similarity and stated_in, a row for each id."""
    documents = read_table(spark, data_dir, "documents")
    found = file_licenses(documents.select(F.col("doc_id").cast("string").alias("path"), "text"))
    return found.select(F.col("path").cast("long").alias("doc_id"), "license", "similarity",
                        F.col("stated_in").cast("long").alias("stated_in"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside ten-word passages of the benchmark.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the items' ids,
    sorted as strings and joined by commas) and contaminated."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents in training sequences of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")


def held_out() -> Column:
    """A fixed fifth of all documents, kept for measuring what the others taught."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, with its nearest labelled examples."""
    found = toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out())
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives and read back."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"))).drop("url")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents written as bit-packed token ids and read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return read_token_files(write_token_files(
        read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 100 bytes that came before are gone."""
    found = without_repeated_strings(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once 50-word passages of earlier ones are gone."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document, and how common those links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"),
                             f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = with_link_counts(stored(aligned.withColumn("groups_sha256", groups).drop("groups"), "aligned"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
