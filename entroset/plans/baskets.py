"""Jobs over transaction files (``basket_lines``) and feature lists
(``feature_lines``): reading, auditing, cell tables and both miners."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ASCII_SPACE_CLASS, blank_line, space_pieces
from ..operators import cells, exact, incremental, mining, ordered_cells, two_phase
from ..operators.ranking import with_dense_index
from ..operators.text import sized_side
from ..sources import lines as line_sources
from ..sources import text_io
from ..sources.state import load_state, save_state
from ..sources.tables import read_table
from ..session import freeze, work_path
from .common import clean_float, set_frame, steps_frame

FULL_LIST = "basket_features"
SMALL_LIST = "basket_features_small"


@dataclass
class Baskets:
    """Transactions of a transaction file encoded over one feature list."""

    tx: DataFrame            # line_id, data_file, line_no, items, n_items
    vocab: DataFrame         # item, rank
    inp: mining.MiningInput  # table: tid (= line_id), keys (ranks)

    @property
    def keys_tx(self) -> DataFrame:
        return self.inp.table

    @property
    def n_rows(self) -> int:
        return self.inp.n_rows

    def names(self, ranks) -> dict:
        """Feature names of the given ranks."""
        ranks = sorted({int(r) for r in ranks})
        if not ranks:
            return {}
        rows = self.vocab.where(F.col("rank").isin(ranks)).select("rank", "item").collect()
        return {r["rank"]: r["item"] for r in rows}

    def label_list(self, ranks) -> list[str]:
        names = self.names(ranks)
        return [names[int(r)] for r in ranks]


def transactions(spark: SparkSession, data_dir: str, data_file: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "basket_lines")
    if data_file is not None:
        lines = lines.where(F.col("data_file") == data_file)
    return line_sources.read_transactions(lines)


def feature_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    fl = line_sources.read_feature_list(read_table(spark, data_dir, "feature_lines"), list_name)
    return fl.select("item", "rank").cache()


def load_baskets(spark: SparkSession, data_dir: str, list_name: str = FULL_LIST,
                 data_file: str | None = None, split: Column | None = None) -> Baskets:
    """Read and encode a transaction file over a feature list, frozen for
    repeated passes.  ``split`` (over the line columns) is kept as ``split``."""
    return encoded(transactions(spark, data_dir, data_file), feature_list(spark, data_dir, list_name), split)


def encoded(tx: DataFrame, vocab: DataFrame, split: Column | None = None) -> Baskets:
    """Transactions encoded over the features of ``vocab``, frozen for repeated passes."""
    n_features = vocab.count()
    ids = ["line_id"]
    src = tx
    if split is not None:
        src = tx.withColumn("split", split)
        ids = ["line_id", "split"]
    enc = cells.encode(src, vocab, ids, n_features)
    inp = mining.prepare(enc, keys="keys", tid="line_id",
                         split=F.col("split") if split is not None else None,
                         features=vocab.select(F.col("rank").alias("key")))
    return Baskets(tx, vocab, inp)


def _rank_set_frame(b: Baskets, members_df: DataFrame, extra: list[str]) -> DataFrame:
    """Replace rank arrays ``members`` by space-joined names ``itemset``."""
    exploded = members_df.select("members").distinct().select(
        "members", F.posexplode("members").alias("i", "rank"))
    named = exploded.join(b.vocab, "rank")
    joined = named.groupBy("members").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "item"))), lambda s: s["item"]), " ")
        .alias("itemset"))
    return members_df.join(joined, "members").select("itemset", *extra)


# ------------------------------------------------------------------ readers

def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of every transaction-file line."""
    return transactions(spark, data_dir)


def read_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature list, ranked by line order."""
    return line_sources.read_feature_list(read_table(spark, data_dir, "feature_lines"))


def read_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary and stopword lists as membership lists."""
    return line_sources.read_word_lists(read_table(spark, data_dir, "word_lists"))


# --------------------------------------------------------------- statistics

def dataset_stats(spark: SparkSession, data_dir: str, n_splits: int = 8) -> DataFrame:
    """Transactions per split and in total (split null), empty ones, those
    holding a feature, and the feature-list size."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    n_features = b.inp.n_features
    tt = (
        b.tx.select(F.pmod(F.col("line_id"), F.lit(n_splits)).cast("int").alias("split"),
                    F.col("line_id").alias("tid"), "n_items")
        .join(b.keys_tx.select("tid", F.size("keys").alias("n_keys")), "tid")
    )
    return tt.rollup("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("n_items") == 0, 1).otherwise(0)).cast("long").alias("n_empty"),
        F.sum(F.when(F.col("n_keys") > 0, 1).otherwise(0)).cast("long").alias("n_with_feature"),
    ).select("split", "n_rows", "n_empty", "n_with_feature", F.lit(n_features).cast("long").alias("n_features"))


def item_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support and single-feature entropy of every feature of the list."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    return cells.item_entropy(b.keys_tx, b.vocab, b.n_rows)


def feature_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature list: lines, blanks, repeats, features, padded features and
    features no transaction holds."""
    fl = read_table(spark, data_dir, "feature_lines")
    blank = blank_line(F.col("line"))
    per_list = fl.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(blank, 1).otherwise(0)).cast("long").alias("n_blank"),
        F.sum(F.when(~blank, 1).otherwise(0)).cast("long").alias("_n_nonblank"),
    )
    feats = fl.where(~blank).select("list_name", F.col("line").alias("item")).distinct().cache()
    padded = F.regexp_like(F.col("item"), F.lit(f"^[{ASCII_SPACE_CLASS}]|[{ASCII_SPACE_CLASS}]$"))
    tx = transactions(spark, data_dir)
    distinct_feats = feats.select("item").distinct()
    held = (
        tx.select(F.explode("items").alias("item"))
        .join(sized_side(distinct_feats), "item", "left_semi")
        .distinct()
    )
    unseen = feats.join(held, "item", "left_anti").groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_unseen"))
    feat_stats = feats.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.sum(F.when(padded, 1).otherwise(0)).cast("long").alias("n_padded"))
    return (
        per_list.join(feat_stats, "list_name", "left").join(unseen, "list_name", "left")
        .select("list_name", "n_lines", "n_blank",
                (F.col("_n_nonblank") - F.coalesce("n_features", F.lit(0))).cast("long").alias("n_repeated"),
                F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
                F.coalesce("n_padded", F.lit(0)).cast("long").alias("n_padded"),
                F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"))
    )


def transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction file: rows, distinct lines, empty lines, lines with a
    repeated item, lines with an unknown item and lines with tabs or CRs."""
    raw = read_table(spark, data_dir, "basket_lines")
    rows = raw.groupBy("data_file").agg(F.count(F.lit(1)).alias("n_rows"))
    once = raw.dropDuplicates(["line_id"]).select(
        "data_file", "line_id", "line", space_pieces(F.col("line")).alias("pieces"))
    vocab = feature_list(spark, data_dir, FULL_LIST)
    unknown_lines = (
        once.select("line_id", F.explode(F.array_distinct("pieces")).alias("item"))
        .join(sized_side(vocab.select("item")), "item", "left_anti")
        .select("line_id").distinct().withColumn("unknown", F.lit(1))
    )
    per_line = once.join(unknown_lines, "line_id", "left")
    stats = per_line.groupBy("data_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.size("pieces") == 0, 1).otherwise(0)).cast("long").alias("n_empty"),
        F.sum(F.when(F.size("pieces") > F.size(F.array_distinct("pieces")), 1).otherwise(0))
        .cast("long").alias("n_repeated"),
        F.sum(F.coalesce("unknown", F.lit(0))).cast("long").alias("n_unknown"),
        F.sum(F.when(F.col("line").contains("\t") | F.col("line").contains("\r"), 1).otherwise(0))
        .cast("long").alias("n_odd_chars"),
    )
    return rows.join(stats, "data_file").select(
        "data_file", "n_rows", "n_lines", "n_empty", "n_repeated", "n_unknown", "n_odd_chars")


def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the transaction file that no feature names, with how many
    transactions hold each and the first line holding it."""
    tx = transactions(spark, data_dir)
    vocab = feature_list(spark, data_dir, FULL_LIST)
    occ = tx.select("line_id", F.explode("items").alias("item"))
    return (
        occ.join(sized_side(vocab.select("item")), "item", "left_anti")
        .groupBy("item").agg(F.count(F.lit(1)).alias("n_transactions"),
                             F.min("line_id").alias("first_line_id"))
    )


def keep_feature_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction restricted to the small feature list, in rank order."""
    tx = transactions(spark, data_dir)
    vocab = feature_list(spark, data_dir, SMALL_LIST)
    return cells.encode(tx, vocab, ["line_id"]).select("line_id", F.col("names").alias("items"))


def filter_min_items(spark: SparkSession, data_dir: str, min_items: int = 3) -> DataFrame:
    """Transactions with at least ``min_items`` distinct items."""
    tx = transactions(spark, data_dir)
    return tx.where(F.col("n_items") >= max(1, min_items)).select("line_id", "n_items")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feature list from transactions: every item ranked by first appearance
    (line_id order, then position), with its support."""
    tx = transactions(spark, data_dir)
    occ = tx.select("line_id", F.posexplode("items").alias("pos", "item"))
    firsts = occ.groupBy("item").agg(
        F.min(F.struct("line_id", "pos")).alias("first"), F.count(F.lit(1)).alias("support"))
    ranked = with_dense_index(firsts, ["first"], "rank")
    return ranked.select("item", "rank", "support")


def equivalent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that exactly the same transactions hold, each with the one of lowest
    rank that can stand for it.

    Two independent 64-bit hashes over all of a feature's transactions tell features
    apart, so that no feature's transactions are gathered in one place."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    held = b.keys_tx.select("tid", F.explode("keys").alias("rank")).groupBy("rank").agg(
        F.count(F.lit(1)).alias("support"), F.bit_xor(F.xxhash64("tid")).alias("one"),
        F.bit_xor(F.xxhash64(F.lit("other"), "tid")).alias("two"))
    known = freeze(b.vocab.join(held, "rank", "left").select(
        "item", "rank", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("support", "one", "two")]))
    groups = known.groupBy("support", "one", "two").agg(
        F.min(F.struct("rank", "item")).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return known.join(groups, ["support", "one", "two"]).select(
        "item", "rank", "support", F.col("first.item").alias("representative"), "group_size")


def remaining_features(spark: SparkSession, data_dir: str, selected=(0, 2, 4)) -> DataFrame:
    """Features not in the selected set (ranks 0, 2 and 4), ranks kept."""
    vocab = feature_list(spark, data_dir, FULL_LIST)
    return vocab.where(~F.col("rank").isin(list(selected))).select("item", "rank")


# --------------------------------------------------------------- cell tables

def project_itemset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction projected onto the first three small-list features."""
    tx = transactions(spark, data_dir)
    vocab = feature_list(spark, data_dir, SMALL_LIST)
    members = [r["item"] for r in vocab.where(F.col("rank") < 3).orderBy("rank").collect()]
    return cells.project(tx, members, ids=["line_id"])


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction as the ascending ranks of the features it holds."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    return b.keys_tx.select(F.col("tid").alias("line_id"), F.col("keys").alias("indices"),
                            F.lit(b.inp.n_features).cast("long").alias("n_features"))


def _small_itemsets(b: Baskets, ranks: list[list[int]]) -> DataFrame:
    spark = b.keys_tx.sparkSession
    return spark.createDataFrame(
        [(",".join(map(str, r)), [int(x) for x in r]) for r in ranks],
        T.StructType([T.StructField("set_id", T.StringType()),
                      T.StructField("members", T.ArrayType(T.LongType()))]))


def _named_sets(b: Baskets, sets: list[list[int]], df: DataFrame) -> DataFrame:
    """Add ``itemset`` (names in member order) for rank arrays ``members``, which are among ``sets``."""
    names = b.names(rank for members in sets for rank in members)
    return df.withColumn("itemset", F.array_join(cells.names_of(F.col("members"), names), " "))


def itemset_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty proper subset of the 3-sets over ranks 0 to 5."""
    vocab = feature_list(spark, data_dir, SMALL_LIST)
    names = {r["rank"]: r["item"] for r in vocab.where(F.col("rank") < 6).collect()}
    sets = [list(c) for c in combinations(sorted(names), 3)]
    df = spark.createDataFrame([(s,) for s in sets], "members array<bigint>")
    subs = cells.itemset_subsets(df, "members")
    return subs.select(
        F.array_join(cells.names_of(F.col("members"), names), " ").alias("itemset"),
        F.array_join(cells.names_of(F.col("subset"), names), " ").alias("subset"),
        F.size("subset").cast("int").alias("subset_size"))


def extension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence counts of every remaining small-list feature in every cell of
    the prefix (ranks 0 and 1)."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    ext = cells.extension_counts(b.keys_tx, [0, 1])
    return ext.join(b.vocab, "rank").select("item", "mask", "n_present")


def extension_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and absent counts of every remaining small-list feature in
    every observed cell of the prefix (ranks 0 and 1)."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    ext = cells.extension_cells(b.keys_tx, b.vocab, [0, 1])
    return ext.join(b.vocab, "rank").select("item", "mask", "n_present", "n_absent")


def _projection_sets() -> list[list[int]]:
    return [list(p) for p in combinations(range(5), 2)] + [[0, 1, 2]]


def projection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cell tables of the pairs over ranks 0 to 4 and of ranks 0, 1, 2."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    sets = _small_itemsets(b, _projection_sets())
    tab = cells.projection_counts(b.keys_tx, sets, b.n_rows)
    return _named_sets(b, _projection_sets(), tab.join(sets, "set_id")).select("itemset", "mask", "n")


def joint_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint entropy of the same itemsets as the cell tables."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    sets = _small_itemsets(b, _projection_sets())
    ent = cells.joint_entropy(cells.projection_counts(b.keys_tx, sets, b.n_rows), b.n_rows)
    return _named_sets(b, _projection_sets(), ent.join(sets, "set_id")).select("itemset", "n_cells", "entropy")


def marginalize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of ranks {1, 3} derived from the table of ranks {0,1,2,3}."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    sets = _small_itemsets(b, [[0, 1, 2, 3]])
    tab = cells.projection_counts(b.keys_tx, sets, b.n_rows)
    return cells.marginalize(tab, [1, 3])


def entropy_upper_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper bounds of the 3-sets over ranks 0 to 5 from their 2-subsets and
    single entropies, beside the exact entropies."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    triples = [list(c) for c in combinations(range(6), 3)]
    pairs = [list(c) for c in combinations(range(6), 2)]
    cand = _small_itemsets(b, triples)
    pair_sets = _small_itemsets(b, pairs)
    pair_h = cells.joint_entropy(cells.projection_counts(b.keys_tx, pair_sets, b.n_rows), b.n_rows)
    subset_entropy = pair_sets.join(pair_h, "set_id").select(
        F.col("members").alias("subset"), F.col("entropy").alias("h"))
    singles = cells.item_entropy(b.keys_tx, b.vocab.where(F.col("rank") < 6), b.n_rows).select(
        "rank", F.col("entropy").alias("h"))
    bounds = cells.upper_bounds(cand, subset_entropy, singles, b.n_rows)
    exact = cells.joint_entropy(cells.projection_counts(b.keys_tx, cand, b.n_rows), b.n_rows)
    out = cand.join(bounds, "set_id").join(exact.select("set_id", "entropy"), "set_id")
    return _named_sets(b, triples, out).select("itemset", "bound", "entropy")


# ------------------------------------------------------------------- mining

def best_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature that most increases the entropy of the prefix (ranks 0, 1)."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    res = mining.best_extensions_of_prefixes(b.inp, [[0, 1]])[0]
    (item,) = [r for r in res["itemset"] if r not in (0, 1)]
    schema = "item string, entropy double, gain double"
    return spark.createDataFrame(
        [(b.label_list([item])[0], clean_float(res["entropy"]), clean_float(res["entropy"] - res["h"]))],
        schema)


def best_itemset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair of small-list features with the highest joint entropy of all pairs."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    ((ranks, entropy),) = exact.top_sets(b.inp, 2, 1)
    return set_frame(spark, ranks, entropy, b.names(ranks).get)


def mine_greedy_baskets(spark: SparkSession, data_dir: str, k: int = 5,
                        state_path: str | None = None) -> DataFrame:
    """Greedy selection of ``k`` features of the full list.  The trace is kept
    after every round under ``state_path`` (a new work folder by default) so a
    restarted run continues from the last finished round.  A trace found over
    other transactions or features is an error."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    state_path = state_path or work_path(spark, "greedy-state")
    data = mining.data_print(b.inp)
    steps = mining.mine_greedy(b.inp, k, resume=load_trace(spark, state_path, data),
                               on_round=lambda tr: save_trace(spark, state_path, data, tr))
    return steps_frame(spark, steps, b.names([s[1] for s in steps]).get)


def mine_text_files(spark: SparkSession, transactions_path: str | list[str], features_path: str,
                    k: int) -> DataFrame:
    """Greedy selection of ``k`` features straight from text files: transactions
    as lines of space-separated items, features as one line each in rank order."""
    b = encoded(line_sources.read_transaction_files(spark, transactions_path),
                freeze(line_sources.read_feature_file(spark, features_path)))
    steps = mining.mine_greedy(b.inp, k)
    return steps_frame(spark, steps, b.names([s[1] for s in steps]).get)


DRIFT_SCHEMA = "month date, n_rows bigint, itemset string, entropy double, next_entropy double"

ORDERED_STEP_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("n_cells", T.LongType()),
    T.StructField("cell_total", T.LongType()),
])


def mine_greedy_ordered_cells(spark: SparkSession, data_dir: str, k: int = 5,
                              state_path: str | None = None) -> DataFrame:
    """Greedy selection over the full list with the original program's
    order-sensitive cell keys (see :mod:`entroset.operators.ordered_cells`),
    for checking its old results.  Each step reports the winner's score and
    its cells' count and total, which can exceed the number of lines.  A
    replayed line counts once; items keep their line order and repeats."""
    lines = read_table(spark, data_dir, "basket_lines").dropDuplicates(["line_id"])
    vocab = feature_list(spark, data_dir, FULL_LIST)
    n_features = vocab.count()
    rows = freeze(ordered_cells.encode_in_line_order(lines, vocab, n_features))
    state_path = state_path or work_path(spark, "ordered-cells")
    trace = ordered_cells.mine_greedy_ordered(rows, rows.count(), vocab, k, state_path)
    names = Baskets(None, vocab, None).names([t[1] for t in trace])
    out = [(int(step), names[rank], clean_float(h), clean_float(g), int(nc), int(tot))
           for step, rank, h, g, nc, tot in trace]
    return spark.createDataFrame(out, ORDERED_STEP_SCHEMA)


def save_trace(spark: SparkSession, path: str, data: str, trace: list[tuple]) -> None:
    """Persist a search trace (a few rows per round) and the data that it is of as the next state file."""
    rounds = max((int(r[1]) for r in trace), default=0)
    save_state(spark, path, rounds, {"data": data, "trace": [list(r) for r in trace]})


def load_trace(spark: SparkSession, path: str, data: str) -> list[tuple]:
    """A persisted trace, or an empty one when none was written."""
    state = load_state(spark, path)
    if state is None:
        return []
    if state["data"] != data:
        raise ValueError(f"{path} holds the trace of other transactions or features")
    return [tuple(r) for r in state["trace"]]


def mine_two_phase_baskets(spark: SparkSession, data_dir: str, k: int = 4, n_splits: int = 8) -> DataFrame:
    """Two-phase mining of the full list with splits by line id."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    res = mining.mine_two_phase(b.inp, k, F.pmod(F.col("tid"), F.lit(n_splits)))
    return set_frame(spark, res["itemset"], res["entropy"], b.names(res["itemset"]).get)


def mine_two_phase_physical_splits(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Two-phase mining where a split is whichever physical partition of the
    transaction table a line was read into, as the original program splits."""
    lines = read_table(spark, data_dir, "basket_lines").withColumn("_part", F.spark_partition_id())
    tx = line_sources.read_transactions(lines.dropDuplicates(["line_id"])).join(
        lines.select("line_id", "_part").dropDuplicates(["line_id"]), "line_id")
    vocab = feature_list(spark, data_dir, FULL_LIST)
    enc = cells.encode(tx, vocab, ["line_id", "_part"], vocab.count())
    inp = mining.prepare(enc, keys="keys", tid="line_id", split=F.col("_part"),
                         features=vocab.select(F.col("rank").alias("key")))
    b = Baskets(tx, vocab, inp)
    res = mining.mine_two_phase(inp, k, F.col("split"))
    return set_frame(spark, res["itemset"], res["entropy"], b.names(res["itemset"]).get)


def mine_two_phase_incremental(spark: SparkSession, data_dir: str, k: int = 5,
                               state_path: str | None = None) -> DataFrame:
    """The best set after each transaction file, every file being one split.

    Files are taken in by name; those that ``state_path`` has finished are not
    read again, but their results are kept there."""
    state_path = state_path or work_path(spark, "incremental-mining")
    vocab = freeze(feature_list(spark, data_dir, FULL_LIST))
    tx = cells.encode(transactions(spark, data_dir), vocab, ["line_id", "data_file"], vocab.count())
    tx = freeze(tx.select("data_file", F.col("line_id").alias("tid"), "keys"))
    results = load_state(spark, f"{state_path}/results") or []
    for row in tx.select("data_file").distinct().orderBy("data_file").collect()[len(results):]:
        best = incremental.take_in(tx.where(F.col("data_file") == row["data_file"]), row["data_file"],
                                   vocab.select(F.col("rank").alias("key")), k, f"{state_path}/cells")
        results.append([row["data_file"], best["n_rows"], best["itemset"], best["entropy"]])
        save_state(spark, f"{state_path}/results", len(results), results)
    names = Baskets(None, vocab, None).names(rank for r in results for rank in r[2])
    return spark.createDataFrame([(f, n, " ".join(names[r] for r in ranks), clean_float(h)) for f, n, ranks, h in results],
                                 "data_file string, n_rows bigint, itemset string, entropy double")


def mine_monthly_drift(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The best set of each month's transactions, and how well it still tells the
    next month's apart.

    Months are searched together, each as a split of its own.  A transaction without
    a time of loading belongs to none."""
    months = read_table(spark, data_dir, "basket_lines").dropDuplicates(["line_id"]).select(
        "line_id", (F.year("loaded_at") * 12 + F.month("loaded_at") - 1).alias("split")).where("split is not null")
    b = encoded(transactions(spark, data_dir).join(months, "line_id"), feature_list(spark, data_dir, FULL_LIST), F.col("split"))
    if b.n_rows == 0:
        return spark.createDataFrame([], DRIFT_SCHEMA)
    mining.validate_k(k, b.inp.n_features)
    sizes = mining.split_sizes(b.inp, F.col("split"))
    trace = mining.greedy_per_split(b.inp, k, F.col("split"))
    sets = mining.split_prefixes(trace, k)
    reached = {row[0]: row[3] for row in trace if row[1] == k}
    before = spark.createDataFrame([(month + 1, ranks) for month, ranks in sets.items()], "split int, prefix array<bigint>")
    following = b.keys_tx.join(before, "split").select(F.col("split").alias("grp"), "keys", "prefix", F.lit(None).alias("n"))
    later = dict(map(tuple, mining.group_entropies(mining.cells_of(mining.with_cells(following, k))).collect()))
    names = b.names(rank for ranks in sets.values() for rank in ranks)
    return spark.createDataFrame(
        [(date(month // 12, month % 12 + 1, 1), sizes[month], " ".join(names[r] for r in ranks),
          clean_float(reached[month]), clean_float(later.get(month + 1))) for month, ranks in sorted(sets.items())], DRIFT_SCHEMA)


def mine_per_split(spark: SparkSession, data_dir: str, k: int = 3, n_splits: int = 4) -> DataFrame:
    """Greedy selection inside each split of the small list, ``k`` rounds."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    trace = mining.greedy_per_split(b.inp, k, F.pmod(F.col("tid"), F.lit(n_splits)))
    names = b.names([r[2] for r in trace])
    rows = [(int(s), int(step), names[key], clean_float(h)) for s, step, key, h, _ in trace]
    return spark.createDataFrame(rows, "split int, step int, item string, entropy double")


def _split_setting(spark, data_dir, k=3, n_splits=4):
    b = load_baskets(spark, data_dir, SMALL_LIST)
    split = F.pmod(F.col("tid"), F.lit(n_splits))
    trace = mining.greedy_per_split(b.inp, k - 1, split)
    return b, split, mining.split_prefixes(trace, k - 1)


def extend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate sets: each split's 2-feature prefix plus each missing feature."""
    b, _, prefixes = _split_setting(spark, data_dir)
    cand = two_phase.extend_candidates(b.vocab, mining.distinct_sets(prefixes.values()))
    return _rank_set_frame(b, cand, ["n_prefixes"])


def local_candidate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's non-zero local cells of its candidates."""
    b, split, prefixes = _split_setting(spark, data_dir)
    local = two_phase.local_candidate_cells(b.keys_tx, split, b.vocab, prefixes)
    return _rank_set_frame(b, local, ["split", "mask", "n"]).select("split", "itemset", "mask", "n")


def merge_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The splits' local tables added up per candidate."""
    b, split, prefixes = _split_setting(spark, data_dir)
    merged = two_phase.merge_cells(two_phase.local_candidate_cells(b.keys_tx, split, b.vocab, prefixes))
    return _rank_set_frame(b, merged, ["mask", "n"])


def _coverage(spark, data_dir):
    b, split, prefixes = _split_setting(spark, data_dir)
    merged = two_phase.merge_cells(two_phase.local_candidate_cells(b.keys_tx, split, b.vocab, prefixes))
    return b, two_phase.candidate_coverage(merged, b.n_rows)


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates marked complete when every row was counted; only complete
    ones are scored."""
    b, cov = _coverage(spark, data_dir)
    return _rank_set_frame(b, cov, ["n_seen", "complete", "entropy"])


def incomplete_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates some split did not count."""
    b, cov = _coverage(spark, data_dir)
    return _rank_set_frame(b, cov.where(~F.col("complete")), ["n_seen"])


def rescore_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global entropy of the incomplete candidates."""
    b, cov = _coverage(spark, data_dir)
    scored = two_phase.rescore(b.keys_tx, cov.where(~F.col("complete")), b.n_rows)
    return _rank_set_frame(b, scored, ["entropy"])


def mine_two_phase_pruned(spark: SparkSession, data_dir: str, k: int = 4, n_splits: int = 8) -> DataFrame:
    """Two-phase mining that recounts only candidates whose upper bound can
    still win; the winner equals the unpruned miner's."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    split = F.pmod(F.col("tid"), F.lit(n_splits))
    mining.validate_k(k, b.inp.n_features)
    if k == 1:
        prefixes = {s: [] for s in mining.split_sizes(b.inp, split)}
    else:
        prefixes = mining.split_prefixes(mining.greedy_per_split(b.inp, k - 1, split), k - 1)
    res = two_phase.mine_two_phase_pruned(b.keys_tx, split, b.vocab, prefixes, b.n_rows)
    return set_frame(spark, res["itemset"], res["entropy"], b.names(res["itemset"]).get)


def write_itemsets(spark: SparkSession, data_dir: str, k: int = 4, n_splits: int = 8) -> DataFrame:
    """The distinct proposals of two-phase mining (full list), written one
    itemset per line; returns them with how many splits proposed each."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    trace = mining.greedy_per_split(b.inp, k - 1, F.pmod(F.col("tid"), F.lit(n_splits)))
    prefixes = mining.split_prefixes(trace, k - 1)
    lit = F.array(*[
        F.struct(F.lit(int(s)).alias("split"), F.array(*[F.lit(x) for x in p]).cast("array<long>").alias("prefix"))
        for s, p in sorted(prefixes.items())
    ])
    proposals = (
        b.vocab.select("rank", F.inline(lit))
        .where(~F.array_contains("prefix", F.col("rank")))
        .select("split", F.array_sort(F.array_append("prefix", F.col("rank"))).alias("members"))
        .groupBy("members").agg(F.countDistinct("split").cast("int").alias("n_splits_proposing"))
    )
    named = _rank_set_frame(b, proposals, ["n_splits_proposing"]).cache()
    text_io.write_itemsets(named, work_path(spark, "itemsets"))
    return named


def write_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions written as text (overwrite), read back as line counts."""
    tx = transactions(spark, data_dir)
    path = work_path(spark, "transactions")
    text_io.write_transactions(tx, path, "overwrite")
    back = text_io.read_lines(spark, path)
    return back.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("n"))


def write_binary_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 strings over the small list, one per transaction in line_id order."""
    b = load_baskets(spark, data_dir, SMALL_LIST)
    enc = b.keys_tx.select(F.col("tid").alias("line_id"),
                           cells.bits_string(F.col("keys"), b.inp.n_features).alias("bits"))
    text_io.write_binary_matrix(enc, work_path(spark, "matrix"), order=["line_id"])
    return enc


def compare_miners(spark: SparkSession, data_dir: str, ks=(2, 3, 4, 5), split_counts=(1, 4, 16)) -> DataFrame:
    """Greedy against two-phase entropy for several ``k`` and split counts.

    Greedy prefixes are nested, so one greedy run of ``max(k)`` rounds serves
    every ``k``, one per-split run of ``max(k) − 1`` rounds serves every ``k``
    of a split count, and all proposals are scored in one pass."""
    b = load_baskets(spark, data_dir, FULL_LIST)
    kmax = max(ks)
    greedy = mining.mine_greedy(b.inp, kmax)
    greedy_h = {step: h for step, _, h, _ in greedy}
    greedy_keys = [key for _, key, _, _ in greedy]
    jobs = {}
    for n in split_counts:
        if n == 1:
            continue
        trace = mining.greedy_per_split(b.inp, kmax - 1, F.pmod(F.col("tid"), F.lit(n)))
        for k in ks:
            mining.validate_k(k, b.inp.n_features)
            pre = mining.distinct_sets(mining.split_prefixes(trace, k - 1).values()) if k > 1 else [[]]
            jobs[(k, n)] = pre
    all_prefixes = mining.distinct_sets(p for pre in jobs.values() for p in pre)
    scored = mining.best_extensions_of_prefixes(b.inp, all_prefixes)
    by_prefix = {tuple(s["prefix"]): s for s in scored}
    results = []
    for k in ks:
        for n in split_counts:
            if n == 1:
                itemset, h = sorted(greedy_keys[:k]), greedy_h[k]
            else:
                best = mining.pick_best_set([by_prefix[tuple(p)] for p in jobs[(k, n)]])
                itemset, h = best["itemset"], best["entropy"]
            results.append((k, n, greedy_h[k], h, itemset))
    names = b.names({r for *_, s in results for r in s})
    rows = [(k, n, clean_float(g), clean_float(h), " ".join(names[r] for r in s))
            for k, n, g, h, s in results]
    return spark.createDataFrame(
        rows, "k int, n_splits int, greedy_entropy double, two_phase_entropy double, two_phase_itemset string")



# DuckDB statements of some results above, over the tables as views of the
# same names; the tests compare them with the Spark jobs.

_TX_SQL = """
tx AS (
  SELECT line_id, any_value(data_file) AS data_file, any_value(line) AS line,
         list_filter(list_filter(string_split(any_value(line), ' '), lambda x: x <> ''),
                     lambda x, i: list_position(list_filter(string_split(any_value(line), ' '), lambda y: y <> ''), x) = i)
           AS items
  FROM basket_lines GROUP BY line_id
)"""

_FEATURES_SQL = """
fl AS (
  SELECT line AS item, min(line_no) AS line_no FROM feature_lines
  WHERE list_name = '{list}' AND NOT regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')
  GROUP BY line
),
f AS (SELECT item, row_number() OVER (ORDER BY line_no) - 1 AS rank FROM fl)"""

READ_TRANSACTIONS_SQL = f"""
WITH {_TX_SQL}
SELECT tx.line_id, tx.data_file, b.line_no, tx.items, CAST(len(tx.items) AS INTEGER) AS n_items
FROM tx JOIN (SELECT line_id, any_value(line_no) AS line_no FROM basket_lines GROUP BY line_id) b USING (line_id)
"""

DATASET_STATS_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=FULL_LIST)},
held AS (SELECT DISTINCT o.line_id FROM (SELECT line_id, unnest(items) AS item FROM tx) o JOIN f USING (item)),
per AS (
  SELECT CAST(((tx.line_id % 8) + 8) % 8 AS INTEGER) AS split, len(tx.items) = 0 AS empty,
         held.line_id IS NOT NULL AS has_feature
  FROM tx LEFT JOIN held USING (line_id)
)
SELECT split, count(*) AS n_rows, CAST(sum(CAST(empty AS INTEGER)) AS BIGINT) AS n_empty,
       CAST(sum(CAST(has_feature AS INTEGER)) AS BIGINT) AS n_with_feature,
       (SELECT count(*) FROM f) AS n_features
FROM per GROUP BY ROLLUP (split)
"""

ITEM_ENTROPY_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=FULL_LIST)},
n AS (SELECT count(*) AS n FROM tx),
s AS (SELECT item, count(*) AS support FROM (SELECT unnest(items) AS item FROM tx) GROUP BY item)
SELECT f.item, CAST(f.rank AS BIGINT) AS rank, CAST(coalesce(s.support, 0) AS BIGINT) AS support,
       CASE WHEN coalesce(s.support, 0) = 0 OR s.support = n.n THEN 0.0
            ELSE ln(n.n) - (s.support * ln(s.support) + (n.n - s.support) * ln(n.n - s.support)) / n.n
       END AS entropy
FROM f LEFT JOIN s USING (item) CROSS JOIN n
"""

FILTER_MIN_ITEMS_SQL = f"""
WITH {_TX_SQL}
SELECT line_id, CAST(len(items) AS INTEGER) AS n_items FROM tx WHERE len(items) >= 3
"""

UNKNOWN_ITEMS_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=FULL_LIST)}
SELECT item, count(*) AS n_transactions, min(line_id) AS first_line_id
FROM (SELECT line_id, unnest(items) AS item FROM tx)
WHERE item NOT IN (SELECT item FROM f)
GROUP BY item
"""

REMAINING_FEATURES_SQL = f"""
WITH {_FEATURES_SQL.format(list=FULL_LIST)}
SELECT item, CAST(rank AS BIGINT) AS rank FROM f WHERE rank NOT IN (0, 2, 4)
"""

TRANSACTION_AUDIT_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=FULL_LIST)},
p AS (SELECT line_id, data_file, line, list_filter(string_split(line, ' '), lambda x: x <> '') AS pieces FROM tx),
unknown AS (SELECT DISTINCT line_id FROM (SELECT line_id, unnest(pieces) AS item FROM p)
            WHERE item NOT IN (SELECT item FROM f)),
rows_per_file AS (SELECT data_file, count(*) AS n_rows FROM basket_lines GROUP BY data_file)
SELECT p.data_file, any_value(r.n_rows) AS n_rows, count(*) AS n_lines,
       CAST(sum(CASE WHEN len(pieces) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_empty,
       CAST(sum(CASE WHEN len(pieces) > len(list_distinct(pieces)) THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated,
       CAST(sum(CASE WHEN u.line_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unknown,
       CAST(sum(CASE WHEN contains(line, chr(9)) OR contains(line, chr(13)) THEN 1 ELSE 0 END) AS BIGINT)
         AS n_odd_chars
FROM p LEFT JOIN unknown u USING (line_id) JOIN rows_per_file r USING (data_file)
GROUP BY p.data_file
"""

READ_WORD_LISTS_SQL = """
SELECT list_name, line AS item, count(*) AS n_lines FROM word_lists WHERE line <> ''
GROUP BY list_name, line
"""

# Items of the transactions that are features of the list ``f``, with ranks.
_HELD_SQL = """
held AS (SELECT t.line_id, f.item, f.rank FROM (SELECT line_id, unnest(items) AS item FROM tx) t JOIN f USING (item))"""

READ_FEATURE_LIST_SQL = """
SELECT list_name, line AS item, CAST(row_number() OVER (PARTITION BY list_name ORDER BY min(line_no)) - 1 AS BIGINT) AS rank,
       CAST(min(line_no) AS BIGINT) AS line_no
FROM feature_lines
WHERE NOT regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')
GROUP BY list_name, line
"""

KEEP_FEATURE_ITEMS_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL}
SELECT tx.line_id, coalesce(list(h.item ORDER BY h.rank) FILTER (WHERE h.item IS NOT NULL), []::VARCHAR[]) AS items
FROM tx LEFT JOIN held h USING (line_id) GROUP BY tx.line_id
"""

BUILD_VOCABULARY_SQL = f"""
WITH {_TX_SQL},
occ AS (SELECT line_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM tx),
firsts AS (SELECT item, min(line_id) AS first_line, arg_min(pos, line_id) AS first_pos, count(*) AS support
           FROM occ GROUP BY item)
SELECT item, CAST(row_number() OVER (ORDER BY first_line, first_pos) - 1 AS BIGINT) AS rank,
       CAST(support AS BIGINT) AS support
FROM firsts
"""

PROJECT_ITEMSET_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL}
SELECT tx.line_id,
       CAST(coalesce(sum(CASE WHEN h.rank < 3 THEN CAST(2 ** h.rank AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS mask,
       coalesce(string_agg(h.item, ' ' ORDER BY h.rank) FILTER (WHERE h.rank < 3), '') AS present
FROM tx LEFT JOIN held h USING (line_id) GROUP BY tx.line_id
"""

BINARY_ENCODE_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=FULL_LIST)}, {_HELD_SQL}
SELECT tx.line_id,
       coalesce(list(CAST(h.rank AS BIGINT) ORDER BY h.rank) FILTER (WHERE h.rank IS NOT NULL), []::BIGINT[]) AS indices,
       (SELECT count(*) FROM f) AS n_features
FROM tx LEFT JOIN held h USING (line_id) GROUP BY tx.line_id
"""

# Cell mask of every transaction over the prefix of ranks 0 and 1.
_PREFIX_MASK_SQL = """
mk AS (SELECT tx.line_id, CAST(coalesce(sum(CASE WHEN h.rank < 2 THEN CAST(2 ** h.rank AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS mask
       FROM tx LEFT JOIN held h USING (line_id) GROUP BY tx.line_id),
ext AS (SELECT h.item, mk.mask, count(*) AS n_present FROM held h JOIN mk USING (line_id)
        WHERE h.rank >= 2 GROUP BY h.item, mk.mask)"""

EXTENSION_COUNTS_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL}, {_PREFIX_MASK_SQL}
SELECT item, mask, CAST(n_present AS BIGINT) AS n_present FROM ext
"""

EXTENSION_CELLS_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL}, {_PREFIX_MASK_SQL},
cell AS (SELECT mask, count(*) AS c FROM mk GROUP BY mask)
SELECT f.item, cell.mask, CAST(coalesce(ext.n_present, 0) AS BIGINT) AS n_present,
       CAST(cell.c - coalesce(ext.n_present, 0) AS BIGINT) AS n_absent
FROM f CROSS JOIN cell LEFT JOIN ext ON ext.item = f.item AND ext.mask = cell.mask
WHERE f.rank >= 2
"""

# Every transaction's feature ranks, and its cell mask over each set of
# ``sets(itemset, rs)`` (rank lists; member i is the i-th rank of the list).
_SET_CELLS_SQL = """
ranks AS (SELECT tx.line_id, list(h.rank) FILTER (WHERE h.rank IS NOT NULL) AS rl
          FROM tx LEFT JOIN held h USING (line_id) GROUP BY tx.line_id),
cells AS (
  SELECT s.itemset, s.rs,
         CAST(list_sum(list_transform(generate_series(1, len(s.rs)),
              lambda i: CASE WHEN list_contains(coalesce(r.rl, []), s.rs[i]) THEN CAST(2 ** (i - 1) AS BIGINT) ELSE 0 END))
              AS BIGINT) AS mask,
         count(*) AS n
  FROM sets s CROSS JOIN ranks r GROUP BY s.itemset, s.rs, mask
),
total AS (SELECT CAST(count(*) AS DOUBLE) AS nn FROM tx),
ent AS (SELECT itemset, rs, count(*) AS n_cells, greatest(0.0, -sum((n / nn) * ln(n / nn))) AS entropy
        FROM cells CROSS JOIN total GROUP BY itemset, rs)"""

# The pairs over ranks 0 to 4 and the set of ranks 0, 1, 2.
_PROJECTION_SQL = """
sets AS (
  SELECT [a.rank, b.rank] AS rs, a.item || ' ' || b.item AS itemset
  FROM f a JOIN f b ON a.rank < b.rank WHERE b.rank <= 4
  UNION ALL
  SELECT list(rank ORDER BY rank), string_agg(item, ' ' ORDER BY rank) FROM f WHERE rank < 3
),""" + _SET_CELLS_SQL

PROJECTION_COUNTS_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL}, {_PROJECTION_SQL}
SELECT itemset, mask, CAST(n AS BIGINT) AS n FROM cells
"""

JOINT_ENTROPY_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL}, {_PROJECTION_SQL}
SELECT itemset, CAST(n_cells AS INTEGER) AS n_cells, entropy FROM ent
"""

FEATURE_LIST_AUDIT_SQL = f"""
WITH {_TX_SQL},
fl AS (SELECT list_name, line, regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*') AS blank FROM feature_lines),
feats AS (SELECT DISTINCT list_name, line AS item FROM fl WHERE NOT blank),
seen AS (SELECT DISTINCT unnest(items) AS item FROM tx),
per AS (SELECT list_name, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank,
               count(*) FILTER (WHERE NOT blank) AS n_nonblank FROM fl GROUP BY list_name),
fs AS (SELECT list_name, count(*) AS n_features,
              count(*) FILTER (WHERE regexp_matches(item, '^[ \\t\\n\\x0B\\f\\r]|[ \\t\\n\\x0B\\f\\r]$')) AS n_padded,
              count(*) FILTER (WHERE item NOT IN (SELECT item FROM seen)) AS n_unseen
       FROM feats GROUP BY list_name)
SELECT per.list_name, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_blank AS BIGINT) AS n_blank,
       CAST(n_nonblank - coalesce(n_features, 0) AS BIGINT) AS n_repeated,
       CAST(coalesce(n_features, 0) AS BIGINT) AS n_features,
       CAST(coalesce(n_padded, 0) AS BIGINT) AS n_padded, CAST(coalesce(n_unseen, 0) AS BIGINT) AS n_unseen
FROM per LEFT JOIN fs USING (list_name)
"""

ITEMSET_SUBSETS_SQL = f"""
WITH {_FEATURES_SQL.format(list=SMALL_LIST)},
s AS (SELECT a.rank AS r0, b.rank AS r1, c.rank AS r2, a.item AS i0, b.item AS i1, c.item AS i2
      FROM f a JOIN f b ON a.rank < b.rank JOIN f c ON b.rank < c.rank WHERE c.rank <= 5),
sub AS (SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) v(m))
SELECT i0 || ' ' || i1 || ' ' || i2 AS itemset,
       array_to_string(list_filter([i0, i1, i2], lambda x, i: (m >> (i - 1)) & 1 = 1), ' ') AS subset,
       CAST(bit_count(m) AS INTEGER) AS subset_size
FROM s CROSS JOIN sub
"""

MARGINALIZE_CELLS_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL},
mk AS (SELECT tx.line_id,
              CAST(coalesce(sum(CASE h.rank WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 0 END), 0) AS BIGINT) AS mask
       FROM tx LEFT JOIN held h USING (line_id) GROUP BY tx.line_id)
SELECT mask, CAST(count(*) AS BIGINT) AS n FROM mk GROUP BY mask
"""

BEST_ITEMSET_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL},
sets AS (SELECT [a.rank, b.rank] AS rs, a.item || ' ' || b.item AS itemset FROM f a JOIN f b ON a.rank < b.rank),
{_SET_CELLS_SQL}
SELECT itemset, entropy FROM ent ORDER BY round(entropy, 9) DESC, rs LIMIT 1
"""

ENTROPY_UPPER_BOUND_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL},
sets AS (
  SELECT [a.rank] AS rs, a.item AS itemset FROM f a WHERE a.rank <= 5
  UNION ALL
  SELECT [a.rank, b.rank], a.item || ' ' || b.item FROM f a JOIN f b ON a.rank < b.rank WHERE b.rank <= 5
  UNION ALL
  SELECT [a.rank, b.rank, c.rank], a.item || ' ' || b.item || ' ' || c.item
  FROM f a JOIN f b ON a.rank < b.rank JOIN f c ON b.rank < c.rank WHERE c.rank <= 5
),
{_SET_CELLS_SQL},
tri AS (SELECT * FROM ent WHERE len(rs) = 3),
pair AS (SELECT * FROM ent WHERE len(rs) = 2),
single AS (SELECT rs[1] AS r, entropy FROM ent WHERE len(rs) = 1),
bound AS (
  SELECT t.itemset, min(p.entropy + s.entropy) AS m
  FROM tri t JOIN pair p ON list_has_all(t.rs, p.rs)
  JOIN single s ON list_contains(t.rs, s.r) AND NOT list_contains(p.rs, s.r)
  GROUP BY t.itemset
)
SELECT t.itemset, least(ln(nn), bound.m) AS bound, t.entropy
FROM tri t JOIN bound USING (itemset) CROSS JOIN total
"""

BEST_EXTENSION_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=FULL_LIST)}, {_HELD_SQL}, {_PREFIX_MASK_SQL},
total AS (SELECT CAST(count(*) AS DOUBLE) AS nn FROM tx),
cell AS (SELECT mask, CAST(count(*) AS DOUBLE) AS c FROM mk GROUP BY mask),
hp AS (SELECT greatest(0.0, -sum((c / nn) * ln(c / nn))) AS h FROM cell CROSS JOIN total),
g AS (SELECT ext.item,
             sum(cell.c * ln(cell.c) - ext.n_present * ln(ext.n_present)
                 - CASE WHEN cell.c > ext.n_present THEN (cell.c - ext.n_present) * ln(cell.c - ext.n_present)
                        ELSE 0 END) AS s
      FROM ext JOIN cell USING (mask) GROUP BY ext.item),
scored AS (SELECT f.item, f.rank, hp.h + coalesce(g.s, 0) / total.nn AS entropy, hp.h AS h
           FROM f LEFT JOIN g USING (item) CROSS JOIN hp CROSS JOIN total WHERE f.rank >= 2)
SELECT item, entropy, entropy - h AS gain FROM scored ORDER BY round(entropy, 9) DESC, rank LIMIT 1
"""

WRITE_TRANSACTIONS_SQL = f"""
WITH {_TX_SQL}
SELECT array_to_string(items, ' ') AS line, count(*) AS n FROM tx GROUP BY 1
"""

WRITE_BINARY_MATRIX_SQL = f"""
WITH {_TX_SQL}, {_FEATURES_SQL.format(list=SMALL_LIST)}, {_HELD_SQL},
ranks AS (SELECT tx.line_id, list(h.rank) FILTER (WHERE h.rank IS NOT NULL) AS rl
          FROM tx LEFT JOIN held h USING (line_id) GROUP BY tx.line_id),
width AS (SELECT count(*) AS n FROM f)
SELECT line_id,
       array_to_string(list_transform(range(n), lambda r: CASE WHEN list_contains(coalesce(rl, []), r) THEN '1' ELSE '0' END), '') AS bits
FROM ranks CROSS JOIN width
"""
