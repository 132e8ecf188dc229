"""Text operators: normalisation, tokenisation, transactions from words,
word-list filters and the word count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize, raw_tokens
from ..session import freeze

#: Word lists with at most this many entries are broadcast to the words they
#: filter; larger ones are joined by a shuffle.
WORD_LIST_BROADCAST_ROWS = 500_000


def normalize_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its normalised form (ASCII letters, digits and single
    inner spaces, lower case); a null text stays null."""
    return docs.withColumn(text, normalize(F.col(text)))


def tokenize(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per token occurrence: ``keys``, ``pos`` (0-based) and ``token``.
    Tokens split on space, tab, LF, CR and FF and keep everything else."""
    return docs.select(*keys, F.posexplode(raw_tokens(F.col(text))).alias("pos", "token"))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every raw token: ``word``, ``n``.  Map-side partial
    aggregation combines hot words before the shuffle."""
    return (
        docs.select(F.explode(raw_tokens(F.col(text))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )


def to_transactions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct words of an already normalised text, in first-occurrence
    order, as ``items`` with ``n_items``; null text gives an empty array."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), " "), "")
    return (
        docs.withColumn("items", F.array_distinct(words))
        .withColumn("n_items", F.size("items"))
    )


def filter_min_items(tx: DataFrame, min_items: int = 1, items: str = "items") -> DataFrame:
    """Transactions with at least ``max(1, min_items)`` distinct items."""
    return tx.where(F.size(items) >= max(1, int(min_items)))


def sized_side(words: DataFrame, max_rows: int = WORD_LIST_BROADCAST_ROWS,
               n_rows: int | None = None) -> DataFrame:
    """``words`` with a broadcast hint when its row count is known to be small."""
    n = words.count() if n_rows is None else n_rows
    return F.broadcast(words) if n <= max_rows else words


def _word_side(words: DataFrame, col: str) -> DataFrame:
    """``words`` to be joined on ``col``.  They are counted and then joined, so they are
    frozen first and their source is read once."""
    return sized_side(freeze(words.select(F.col("item").alias(col)).distinct()))


def keep_words(tokens: DataFrame, words: DataFrame, col: str = "item") -> DataFrame:
    """Token rows whose ``col`` is in ``words`` (a one-column frame ``item``)."""
    return tokens.join(_word_side(words, col), col, "left_semi")


def remove_words(tokens: DataFrame, words: DataFrame, col: str = "item") -> DataFrame:
    """Token rows whose ``col`` is not in ``words``."""
    return tokens.join(_word_side(words, col), col, "left_anti")


def filter_items_by_lists(docs: DataFrame, keys: list[str], items: str,
                          keep: DataFrame | None, drop: DataFrame | None) -> DataFrame:
    """Restrict each row's ``items`` array to words of ``keep`` (when given)
    and not in ``drop`` (when given), keeping the array's order; rows left
    with no word disappear.  Returns ``keys`` and the filtered ``items``."""
    # The outer form keeps the optimizer from inferring a non-empty filter
    # that it would push below, and so re-evaluate, the expression that
    # computed ``items``; empty arrays give a null row, removed here.
    occ = docs.select(*keys, F.posexplode_outer(items).alias("pos", "item")).where(
        F.col("item").isNotNull())
    if keep is not None and drop is not None:  # the occurrences are joined once
        keep, drop = remove_words(keep, drop), None
    if keep is not None:
        occ = keep_words(occ, keep)
    if drop is not None:
        occ = remove_words(occ, drop)
    return (
        occ.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("pos", "item"))).alias("_w"))
        .select(*keys, F.col("_w.item").alias(items))
    )
