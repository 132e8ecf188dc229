"""Jobs over the XML article dump (``wiki_dump``) and the word lists
(``word_lists``): extraction, cleaning into word transactions, vocabularies,
binary matrices, incremental cleaning and mining of the cleaned articles."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalize
from ..operators import cells, mining
from ..operators.ranking import with_dense_index
from ..operators.text import filter_items_by_lists, remove_words, word_count
from ..session import freeze, work_path
from ..sources import lines as line_sources
from ..sources import text_io
from ..sources import xml as xml_source
from ..sources.dump_files import read_dump_files
from ..sources.tables import read_table
from .common import set_frame, spread, steps_frame

log = logging.getLogger(__name__)

DOC_KEYS = ["record_id", "dump_file", "byte_offset", "text_no"]
CORPUS_ORDER = ["dump_file", "byte_offset", "text_no"]


# ------------------------------------------------------------- extraction

def parse(dump: DataFrame, keys: list[str] = ["record_id"], also: list[str] = []) -> DataFrame:
    """Parse every distinct record (by ``keys``) once; records are spread over the cluster
    before the (Python) parser runs, and replays are dropped afterwards.  The columns
    ``also`` are kept."""
    raw = spread(dump.select("record_id", "dump_file", "byte_offset", "page_id", *also, "xml"))
    parsed = raw.withColumn("_p", xml_source.parse_records(F.col("xml"))).select(
        "record_id", "dump_file", "byte_offset", "page_id", *also,
        F.col("_p.well_formed").alias("well_formed"), F.col("_p.texts").alias("texts"))
    return parsed.dropDuplicates(keys)


def parsed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return freeze(parse(read_table(spark, data_dir, "wiki_dump")))


def extract_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text elements of well-formed records as documents; malformed
    records are quarantined to a work folder."""
    parsed = parsed_dump(spark, data_dir)
    quarantine(parsed, work_path(spark, "quarantine"))
    return xml_source.article_texts(parsed)


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump records that are not well-formed XML."""
    return xml_source.malformed(parse(read_table(spark, data_dir, "wiki_dump")))


def quarantine(parsed: DataFrame, path: str) -> int:
    """Write the malformed records' ids and files to ``path``; returns how many."""
    bad = xml_source.malformed(parsed).select("record_id", "dump_file")
    bad.write.mode("overwrite").parquet(path)
    return bad.count()


def concat_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in dump-file name order, then byte offset and element
    order, with a dense 0-based ``doc_id``."""
    docs = xml_source.article_texts(parsed_dump(spark, data_dir))
    ranked = with_dense_index(docs.select("dump_file", "byte_offset", "record_id", "text_no"),
                              CORPUS_ORDER, "doc_id")
    return ranked.select("doc_id", "dump_file", "record_id", "text_no")


def article_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw token counts of the extracted article texts, written as
    ``word<TAB>count`` lines."""
    docs = xml_source.article_texts(parse(read_table(spark, data_dir, "wiki_dump")))
    counts = word_count(docs)
    frozen = freeze(counts)
    text_io.write_word_counts(frozen, work_path(spark, "article-word-counts"))
    return frozen


# -------------------------------------------------------------- cleaning

def normalized_documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", normalize(F.col("text")))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised article texts (ASCII letters, digits, single spaces, lower case)."""
    docs = xml_source.article_texts(parse(read_table(spark, data_dir, "wiki_dump")))
    return normalized_documents(docs).select("record_id", "text_no", "text")


def word_arrays(docs: DataFrame) -> DataFrame:
    """Distinct words of normalised documents in first-occurrence order."""
    words = F.array_remove(F.split(F.col("text"), " "), "")
    return docs.withColumn("items", F.array_distinct(words)).withColumn("n_items", F.size("items"))


def to_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised article texts as transactions of distinct words, without
    word lists; documents with no word give no row."""
    docs = normalized_documents(xml_source.article_texts(parse(read_table(spark, data_dir, "wiki_dump"))))
    return word_arrays(docs).where(F.col("n_items") > 0).select("record_id", "text_no", "items", "n_items")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised word occurrence that is not a stopword, with its
    position in the document."""
    docs = normalized_documents(xml_source.article_texts(parse(read_table(spark, data_dir, "wiki_dump"))))
    words = docs.select("record_id", "text_no",
                        F.posexplode(F.array_remove(F.split("text", " "), "")).alias("pos", "word"))
    stop = line_sources.word_list(read_table(spark, data_dir, "word_lists"), "stopwords")
    return remove_words(words, stop, col="word").select(
        "record_id", "text_no", F.col("pos").cast("int"), "word")


def clean_documents(docs: DataFrame, dictionary: DataFrame | None, stopwords: DataFrame | None,
                    min_items: int = 1, keys: list[str] = DOC_KEYS) -> DataFrame:
    """Documents → word transactions: normalise, split, keep dictionary words
    that are not stopwords, keep first occurrences, drop documents with fewer
    than ``max(1, min_items)`` words.  Returns ``keys``, ``items``,
    ``n_items``."""
    words = word_arrays(normalized_documents(docs)).select(*keys, "items")
    if dictionary is None and stopwords is None:
        kept = words
    else:
        kept = filter_items_by_lists(words, keys, "items", dictionary, stopwords)
    return kept.withColumn("n_items", F.size("items")).where(F.col("n_items") >= max(1, int(min_items)))


def corpus_vocabulary_of(tx: DataFrame) -> DataFrame:
    """Every kept word ranked by first appearance in corpus order, with its
    support and the record of its first appearance."""
    occ = tx.select(*DOC_KEYS, F.posexplode("items").alias("pos", "item"))
    firsts = freeze(occ.groupBy("item").agg(
        F.min(F.struct("dump_file", "byte_offset", "text_no", "pos", "record_id")).alias("first"),
        F.count(F.lit(1)).alias("support")))
    ranked = with_dense_index(firsts, ["first"], "rank")
    return ranked.select("item", "rank", "support", F.col("first.record_id").alias("first_record_id"),
                         F.col("first.dump_file").alias("first_dump_file"))


@dataclass
class CleanResult:
    tx: DataFrame       # DOC_KEYS, items, n_items (frozen)
    vocab: DataFrame    # item, rank, support, first_record_id, first_dump_file (frozen)
    report: dict


def clean_corpus_job(dump: DataFrame, word_lists: DataFrame, out_dir: str,
                     min_items: int = 1) -> CleanResult:
    """The whole preparation run: parse, quarantine malformed records, clean
    with the dictionary and stopwords, then write the transactions (one
    space-joined row per line in corpus order) and the vocabulary (one word per
    line in rank order) under ``out_dir``."""
    # A checkpoint would forget that each record lies in the partition of its id, and the
    # words of a document would have to be shuffled to come together again.
    parsed = parse(dump).persist(StorageLevel.DISK_ONLY)
    n_bad = quarantine(parsed, f"{out_dir}/quarantine")
    docs = xml_source.article_texts(parsed)
    tx = freeze(clean_documents(docs, line_sources.word_list(word_lists, "dictionary"),
                                line_sources.word_list(word_lists, "stopwords"), min_items))
    vocab = freeze(corpus_vocabulary_of(tx))
    text_io.write_transactions(tx, f"{out_dir}/transactions", order=CORPUS_ORDER)
    text_io.write_vocabulary(vocab, f"{out_dir}/vocabulary")
    report = {
        "rows_read": dump.count(),
        "records": parsed.count(),
        "malformed": n_bad,
        "documents": docs.count(),
        "transactions": tx.count(),
        "vocabulary": vocab.count(),
    }
    parsed.unpersist()
    log.info("corpus cleaning: %s", report)
    return CleanResult(tx, vocab, report)


def _clean(spark: SparkSession, data_dir: str, name: str) -> CleanResult:
    return clean_corpus_job(read_table(spark, data_dir, "wiki_dump"),
                            read_table(spark, data_dir, "word_lists"), work_path(spark, name))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article records cleaned into word transactions with the word lists."""
    res = _clean(spark, data_dir, "clean-corpus")
    return res.tx.select("record_id", "text_no", F.array_join("items", " ").alias("items"), "n_items")


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of the cleaned corpus, ranked by first appearance."""
    res = _clean(spark, data_dir, "corpus-vocabulary")
    return res.vocab.select("item", "rank", "support", "first_record_id")


def write_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned corpus vocabulary written one word per line in rank order
    and read back with line numbers."""
    res = _clean(spark, data_dir, "write-vocabulary")
    path = work_path(spark, "vocabulary-text")
    text_io.write_vocabulary(res.vocab, path)
    return text_io.read_ordered_lines(spark, path).select("line_no", F.col("value").alias("item"))


def encode_corpus_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned corpus as 0/1 strings over the vocabulary, written in
    corpus order."""
    res = _clean(spark, data_dir, "corpus-matrix")
    width = res.vocab.count()
    enc = freeze(cells.encode(res.tx, res.vocab.select("item", "rank"), DOC_KEYS, width).select(*DOC_KEYS, "keys"))
    bits = cells.bits_string(F.col("keys"), width)
    text_io.write_binary_matrix(enc, work_path(spark, "corpus-matrix-text"), order=CORPUS_ORDER, bits=bits)
    return enc.select("record_id", "text_no", bits.alias("bits"))


def article_mining_input(res: CleanResult) -> mining.MiningInput:
    vocab = res.vocab.select("item", "rank")
    enc = cells.encode(res.tx, vocab, ["record_id", "text_no"], res.report["vocabulary"])
    return mining.prepare(enc, keys="keys", tid="record_id",
                          features=vocab.select(F.col("rank").alias("key")))


def _labels(res: CleanResult, ranks) -> dict:
    rows = res.vocab.where(F.col("rank").isin([int(r) for r in ranks])).select("rank", "item").collect()
    return {r["rank"]: r["item"] for r in rows}


def mine_greedy_articles(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Clean the dump (writing transactions and vocabulary), then greedily
    select the k words that best tell the articles apart."""
    res = _clean(spark, data_dir, "greedy-articles")
    inp = article_mining_input(res)
    steps = mining.mine_greedy(inp, k)
    return steps_frame(spark, steps, _labels(res, [s[1] for s in steps]).get)


def mine_two_phase_articles(spark: SparkSession, data_dir: str, k: int = 3, n_splits: int = 4) -> DataFrame:
    """Clean the dump, then two-phase mining with splits by record id."""
    res = _clean(spark, data_dir, "two-phase-articles")
    inp = article_mining_input(res)
    out = mining.mine_two_phase(inp, k, F.pmod(F.col("tid"), F.lit(n_splits)))
    return set_frame(spark, out["itemset"], out["entropy"], _labels(res, out["itemset"]).get)


def new_words(old: DataFrame, tx: DataFrame) -> DataFrame:
    """Words of ``tx`` that are not in ``old``, ranked after its features by first
    appearance in corpus order: item, rank, first_dump_file."""
    n_old = old.count()
    occ = tx.select(*DOC_KEYS, F.posexplode("items").alias("pos", "item"))
    new = (
        occ.join(old.select("item"), "item", "left_anti")
        .groupBy("item").agg(F.min(F.struct("dump_file", "byte_offset", "text_no", "pos")).alias("first"))
    )
    return with_dense_index(new, ["first"], "_i").select(
        "item", (F.col("_i") + n_old).alias("rank"), F.col("first.dump_file").alias("first_dump_file"))


def extend_vocabulary_of(old: DataFrame, tx: DataFrame) -> DataFrame:
    """Old features keep their ranks; unseen words of ``tx`` are ranked after
    them by first appearance in corpus order.  Returns item, rank, is_new."""
    return old.select("item", "rank", F.lit(False).alias("is_new")).unionByName(
        new_words(old, tx).select("item", "rank", F.lit(True).alias("is_new")))


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cleaned corpus's unseen words to the stored article feature
    list; only the new rows are appended to the stored table."""
    old = line_sources.read_feature_list(read_table(spark, data_dir, "feature_lines"), "article_features")
    old = old.select("item", "rank")
    res = _clean(spark, data_dir, "extend-vocabulary")
    store = work_path(spark, "feature-store")
    old.write.mode("overwrite").parquet(store)
    merged = freeze(extend_vocabulary_of(spark.read.parquet(store), res.tx))
    merged.where("is_new").select("item", "rank").write.mode("append").parquet(store)
    return merged


def clean_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned text of each page's current revision alone, so that a page with
    many revisions weighs no more than others.

    A page is known by its own id element.  Its current revision is the one with the
    latest timestamp; ties go to the greatest revision id and then to the last place
    in the dump.  Records that are not well-formed are written to a work folder."""
    raw = spread(read_table(spark, data_dir, "wiki_dump").dropDuplicates(["record_id"]))
    parsed = freeze(raw.withColumn("_p", xml_source.parse_revisions("xml")).select(
        "record_id", "dump_file", "byte_offset", F.col("_p.page_id").alias("page_id"), F.col("_p.revisions").alias("revisions")))
    parsed.where("revisions is null").select("record_id", "dump_file").write.parquet(work_path(spark, "quarantine"))
    revisions = parsed.where("page_id is not null").select(
        "page_id", "record_id", "dump_file", "byte_offset", F.posexplode("revisions").alias("place", "r"))
    order = F.struct(F.coalesce(F.try_to_timestamp("r.time"), F.timestamp_seconds(F.lit(-1e11))).alias("time"),
                     "r.revision_id", "dump_file", "byte_offset", "place", "record_id")
    current = revisions.groupBy("page_id").agg(F.max(order).alias("o")).select(
        "page_id", F.col("o.record_id").alias("record_id"), F.col("o.place").alias("place"))
    docs = revisions.join(current, ["page_id", "record_id", "place"]).select(
        "page_id", F.col("r.revision_id").alias("revision_id"), "record_id", F.col("r.text").alias("text"))
    words = read_table(spark, data_dir, "word_lists")
    kept = clean_documents(docs, line_sources.word_list(words, "dictionary"), line_sources.word_list(words, "stopwords"),
                           keys=["page_id", "revision_id", "record_id"])
    return kept.select("page_id", "revision_id", "record_id", F.array_join("items", " ").alias("items"), "n_items")


def word_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which article words the word lists keep, and which they would keep if the
    lists' own lines were cleaned like the text."""
    docs = normalized_documents(xml_source.article_texts(parse(read_table(spark, data_dir, "wiki_dump"))))
    words = F.array_remove(F.split("text", " "), "")
    one, none = F.lit(1), F.lit(0)
    uses = F.concat(F.transform(words, lambda w: F.struct(w.alias("word"), one.alias("occurs"), none.alias("held"))),
                    F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), none.alias("occurs"), one.alias("held"))))
    found = docs.select(F.inline(uses)).groupBy("word").agg(
        F.sum("held").alias("n_documents"), F.sum("occurs").alias("n_occurrences"))
    lists = read_table(spark, data_dir, "word_lists")

    def listed(lines: DataFrame, name: str) -> DataFrame:
        return line_sources.word_list(lines, name).select(F.col("item").alias("word"), F.lit(True).alias(f"in_{name}"))
    for column, lines in (("kept", lists), ("kept_if_cleaned", lists.withColumn("line", normalize(F.col("line"))))):
        found = (found.join(listed(lines, "dictionary"), "word", "left").join(listed(lines, "stopwords"), "word", "left")
                 .withColumn(column, F.col("in_dictionary").isNotNull() & F.col("in_stopwords").isNull())
                 .drop("in_dictionary", "in_stopwords"))
    return found


# --------------------------------------------------------- whole dump files

FILE_KEYS = ["dump_file", "doc_no"]


def clean_dump_files(spark: SparkSession, path: str | list[str], word_lists: DataFrame, out_dir: str,
                     min_items: int = 1, record: str = "page") -> DataFrame:
    """Clean whole XML dump files, given by path, into word transactions.

    Each ``text`` element is a document, numbered from 1 in its file.  Writes under
    ``out_dir`` the transactions (one space-joined row per line, in file order), the
    vocabulary (one word per line, by first appearance) and a table of the files
    that are not well-formed; those give no documents and stop no others.  Returns
    dump_file, doc_no, items (words in first-occurrence order) and n_items for every
    document that keeps at least ``min_items`` words.  ``record`` is the tag around
    each record of a file (see :mod:`entroset.sources.dump_files`)."""
    found = read_dump_files(spark, path, record)
    found.broken.write.parquet(f"{out_dir}/broken-files")
    for file, problem in spark.read.parquet(f"{out_dir}/broken-files").limit(20).collect():
        log.warning("not well-formed, left out: %s (%s)", file, problem)
    tx = freeze(clean_documents(found.docs, line_sources.word_list(word_lists, "dictionary"),
                                line_sources.word_list(word_lists, "stopwords"), min_items, FILE_KEYS))
    text_io.write_transactions(tx, f"{out_dir}/transactions", order=FILE_KEYS)
    occurrences = tx.select(*FILE_KEYS, F.posexplode("items").alias("pos", "item"))
    firsts = freeze(occurrences.groupBy("item").agg(F.min(F.struct(*FILE_KEYS, "pos")).alias("first")))
    text_io.write_lines(firsts, F.col("item"), f"{out_dir}/vocabulary", order=["first"])
    return tx


# ------------------------------------------------------ incremental cleaning

PROGRESS_SCHEMA = T.StructType([T.StructField("dump_file", T.StringType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a folder not written yet reads as empty
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


VOCAB_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()), T.StructField("rank", T.LongType()),
    T.StructField("first_dump_file", T.StringType()), T.StructField("after", T.LongType()),
])


def clean_incremental(dump: DataFrame, word_lists: DataFrame, out_dir: str,
                      min_items: int = 1, stop_after: int | None = None) -> DataFrame:
    """Clean dump files in name order, resumable.

    Files are cleaned in groups, each as large as all files finished before it and
    at least one.  So a few passes clean any number of files, and a stop costs no
    more than what is finished already.  Finished files are recorded in
    ``out_dir/progress``; a restart skips them.  What a group writes (transactions
    in a folder for each file, malformed records, new vocabulary rows) goes to
    folders named ``after=`` and the number of files finished before it, in overwrite
    mode, so redoing an unfinished group replaces its partial output: nothing is
    written twice or lost.  New words are ranked after all earlier ones in corpus
    order.  ``stop_after`` stops after that many files (to test restarts).
    Returns the vocabulary so far: item, rank, first_dump_file.
    """
    spark = dump.sparkSession
    dictionary = line_sources.word_list(word_lists, "dictionary")
    stopwords = line_sources.word_list(word_lists, "stopwords")
    progress_path, vocab_path = f"{out_dir}/progress", f"{out_dir}/vocabulary"
    done = {r["dump_file"] for r in _read_or_empty(spark, progress_path, PROGRESS_SCHEMA).collect()}
    waiting = sorted({r["dump_file"] for r in dump.select("dump_file").distinct().collect()} - done)[:stop_after]
    n_done = len(done)

    def vocabulary() -> DataFrame:
        return _read_or_empty(spark, vocab_path, VOCAB_SCHEMA).where(F.col("after") < n_done)
    while waiting:
        group, waiting = waiting[:max(1, n_done)], waiting[max(1, n_done):]
        part = f"after={n_done}"
        parsed = freeze(parse(dump.where(F.col("dump_file").isin(group)), ["dump_file", "record_id"]))
        quarantine(parsed, f"{out_dir}/quarantine/{part}")
        tx = freeze(clean_documents(xml_source.article_texts(parsed), dictionary, stopwords, min_items))
        text_io.write_transactions(tx, f"{out_dir}/transactions/{part}", order=CORPUS_ORDER, folders="dump_file")
        new_words(vocabulary(), tx).write.mode("overwrite").parquet(f"{vocab_path}/{part}")
        spark.createDataFrame([(f,) for f in group], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)
        n_done += len(group)
    return vocabulary().select("item", "rank", "first_dump_file")


def clean_corpus_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental cleaning of every dump file; the run is stopped once after
    the first files and resumed, which must give the same vocabulary."""
    dump = read_table(spark, data_dir, "wiki_dump")
    words = read_table(spark, data_dir, "word_lists")
    out = work_path(spark, "incremental")
    clean_incremental(dump, words, out, stop_after=2)
    return freeze(clean_incremental(dump, words, out))
