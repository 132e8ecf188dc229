"""Mining over the shared tables: documents as word sets, orders as brand
sets and user-days as event-type sets.  In these views every item that occurs
is a feature and features rank in ascending string order, so an item is its
own key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.entropy import binary_entropy
from ..functions.text import normalize
from ..operators import exact, labels, mining
from ..operators.ranking import with_dense_index
from ..operators.text import to_transactions, word_count
from ..sources.tables import read_table
from .common import clean_float, set_frame, spread, steps_frame


# ---------------------------------------------------------------- documents

def clean_documents_of(documents: DataFrame) -> DataFrame:
    """Documents as word transactions: normalised, split on spaces, each
    word's first occurrence kept; null or empty text gives an empty row."""
    docs = spread(documents.select("doc_id", "text"))
    return to_transactions(docs.withColumn("text", normalize(F.col("text")))).select(
        "doc_id", "items", "n_items")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word transactions of the documents table (no word lists)."""
    return clean_documents_of(read_table(spark, data_dir, "documents"))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw token counts over the documents, case and punctuation kept."""
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    return word_count(docs.where(F.col("text").isNotNull()))


def document_mining_input(spark: SparkSession, data_dir: str) -> mining.MiningInput:
    return mining.prepare(clean_documents(spark, data_dir), keys="items", tid="doc_id")


def mine_greedy_documents(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k words whose joint presence best tells the documents apart."""
    inp = document_mining_input(spark, data_dir)
    return steps_frame(spark, mining.mine_greedy(inp, k))


def mine_two_phase_documents(spark: SparkSession, data_dir: str, k: int = 3,
                             n_splits: int = 4) -> DataFrame:
    """Two-phase word-set search with splits by document id."""
    inp = document_mining_input(spark, data_dir)
    res = mining.mine_two_phase(inp, k, F.pmod(F.col("tid"), F.lit(n_splits)))
    return set_frame(spark, res["itemset"], res["entropy"])


def mine_exact_documents(spark: SparkSession, data_dir: str, k: int = 3, top: int = 10) -> DataFrame:
    """The ``top`` sets of ``k`` words that truly tell the documents apart best,
    where greedy and two-phase mining can miss them."""
    found = exact.top_sets(document_mining_input(spark, data_dir), k, top)
    return spark.createDataFrame([(i + 1, " ".join(words), clean_float(h)) for i, (words, h) in enumerate(found)],
                                 "place int, itemset string, entropy double")


def shorten_mined_words(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """How little is lost with fewer words: the best subset of each size of the
    ``k`` words that greedy mining selects."""
    inp = document_mining_input(spark, data_dir)
    pool = [step[1] for step in mining.mine_greedy(inp, k)]
    return spark.createDataFrame([(len(words), " ".join(words), clean_float(h)) for words, h in exact.best_subsets(inp, pool)],
                                 "size int, itemset string, entropy double")


def _label_steps(spark: SparkSession, rows: DataFrame, words: dict[str, list], key_type: T.DataType) -> DataFrame:
    """The information of each label's first word, first two words and so on."""
    found = []
    for step in range(1, max(map(len, words.values()), default=0) + 1):
        known = labels.label_information(rows, {label: chosen[:step] for label, chosen in words.items()}, key_type)
        found += [(label, step, words[label][step - 1], n, clean_float(h), clean_float(i)) for label, (n, h, i) in known.items()]
    return spark.createDataFrame(
        found, "label string, step int, item string, n_docs bigint, label_entropy double, information double")


def _document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")


def mined_words_label_information(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """How much the words that greedy mining selects without labels tell about each label."""
    inp = document_mining_input(spark, data_dir)
    chosen = [step[1] for step in mining.mine_greedy(inp, k)]
    rows = labels.labelled_rows(inp, _document_labels(spark, data_dir), "doc_id")
    held = [r["label"] for r in rows.select("label").distinct().collect()]
    return _label_steps(spark, rows, {label: chosen for label in held}, inp.key_type)


def mine_label_words(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The words that together tell most about each label, selected one after another."""
    inp = document_mining_input(spark, data_dir)
    rows = labels.labelled_rows(inp, _document_labels(spark, data_dir), "doc_id")
    return _label_steps(spark, rows, labels.mine_for_labels(inp, rows, k), inp.key_type)


# ------------------------------------------------------------ brand baskets

def brand_baskets_of(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One transaction per order key: the distinct brands of its parts.  An
    order whose lines match no branded part is an empty transaction."""
    lines = lineitem.where(F.col("l_orderkey").isNotNull()).select("l_orderkey", "l_partkey")
    brands = part.where(F.col("p_brand").isNotNull()).select(
        F.col("p_partkey").alias("l_partkey"), "p_brand")
    return (
        lines.join(brands, "l_partkey", "left")
        .groupBy("l_orderkey")
        .agg(F.array_sort(F.collect_set("p_brand")).alias("items"))
    )


def brand_mining_input(spark: SparkSession, data_dir: str) -> mining.MiningInput:
    tx = brand_baskets_of(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part"))
    return mining.prepare(tx, keys="items", tid="l_orderkey")


def mine_greedy_brand_baskets(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k brands whose joint presence best tells orders apart."""
    return steps_frame(spark, mining.mine_greedy(brand_mining_input(spark, data_dir), k))


def mine_two_phase_brand_baskets(spark: SparkSession, data_dir: str, k: int = 3,
                                 n_splits: int = 4) -> DataFrame:
    """Two-phase brand-set search with splits by order key."""
    inp = brand_mining_input(spark, data_dir)
    res = mining.mine_two_phase(inp, k, F.pmod(F.col("tid"), F.lit(n_splits)))
    return set_frame(spark, res["itemset"], res["entropy"])


def item_entropy_of(tx: DataFrame, items: str = "items") -> DataFrame:
    """Support, rank (ascending string order) and single-item entropy of every
    item that occurs in ``tx``; ``N`` counts every row of ``tx``."""
    n = tx.count()
    support = (
        tx.select(F.explode(items).alias("item"))
        .groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    )
    ranked = with_dense_index(support, ["item"], "rank")
    return ranked.select(
        "item", "rank", "support",
        binary_entropy(F.col("support"), F.lit(n)).alias("entropy"))


def brand_item_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support and single-brand entropy of every brand over order baskets."""
    tx = brand_baskets_of(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part"))
    return item_entropy_of(tx)


# ---------------------------------------------------------------- user days

def event_day(ts_field: T.StructField):
    """The calendar date of a timestamp as stored: wall-clock date for a
    timestamp without time zone, UTC date otherwise."""
    col = F.col(ts_field.name)
    if isinstance(ts_field.dataType, T.TimestampNTZType):
        return F.to_date(col)
    micros = F.unix_micros(col)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def user_days_of(events: DataFrame) -> DataFrame:
    """One row per (user_id, day): distinct event types in ascending order and
    the number of event rows."""
    day = event_day(events.schema["ts"])
    return (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", day.alias("day"), "event_type")
        .groupBy("user_id", "day")
        .agg(F.array_sort(F.collect_set("event_type")).alias("items"),
             F.count(F.lit(1)).alias("n_events"))
    )


def user_day_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-day event-type transactions from the event stream."""
    return user_days_of(read_table(spark, data_dir, "events"))


def mine_greedy_user_days(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k event types whose joint presence best tells user-days apart."""
    tx = user_day_transactions(spark, data_dir)
    inp = mining.prepare(tx, keys="items")
    return steps_frame(spark, mining.mine_greedy(inp, k))


# DuckDB statements of some results above, over the tables as views of the
# same names; the tests compare them with the Spark jobs.

BRAND_ITEM_ENTROPY_SQL = """
WITH tx AS (
  SELECT l.l_orderkey, list_distinct(list(p.p_brand) FILTER (WHERE p.p_brand IS NOT NULL)) AS items
  FROM lineitem l LEFT JOIN part p ON p.p_partkey = l.l_partkey
  WHERE l.l_orderkey IS NOT NULL GROUP BY l.l_orderkey
),
n AS (SELECT count(*) AS n FROM tx),
s AS (SELECT item, count(*) AS support FROM (SELECT unnest(items) AS item FROM tx) GROUP BY item)
SELECT item, CAST(row_number() OVER (ORDER BY item) - 1 AS BIGINT) AS rank, CAST(support AS BIGINT) AS support,
       CASE WHEN support = n.n THEN 0.0
            ELSE ln(n.n) - (support * ln(support) + (n.n - support) * ln(n.n - support)) / n.n END AS entropy
FROM s CROSS JOIN n
"""

USER_DAY_TRANSACTIONS_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day,
       coalesce(list_sort(list_distinct(list(event_type) FILTER (WHERE event_type IS NOT NULL))), []) AS items,
       count(*) AS n_events
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, CAST(ts AS DATE)
"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

# Normalised document words as transactions of first occurrences.
CLEAN_DOCUMENTS_SQL = """
WITH n AS (
  SELECT doc_id,
         lower(trim(regexp_replace(regexp_replace(coalesce(text, ''), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g'),
                                   '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ')) AS text
  FROM documents
),
w AS (SELECT doc_id, list_filter(string_split(text, ' '), lambda x: x <> '') AS ws FROM n)
SELECT doc_id, list_filter(ws, lambda x, i: list_position(ws, x) = i) AS items,
       CAST(len(list_distinct(ws)) AS INTEGER) AS n_items
FROM w
"""
