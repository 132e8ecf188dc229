"""Text sinks: write then read back."""

import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from entroset.sources import text_io


def test_transactions_round_trip_and_append(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="entroset-io-"), "tx")
    tx = spark.createDataFrame([(["a", "b"],), ([],), (["a", "b"],), (["c"],)], "items array<string>")
    text_io.write_transactions(tx, out, "overwrite")
    back = sorted(r["line"] for r in text_io.read_transaction_folder(spark, out).collect())
    assert back == ["", "a b", "a b", "c"]
    text_io.write_transactions(tx.limit(1), out, "append")
    assert text_io.read_lines(spark, out).count() == 5


def test_carriage_return_inside_an_item_survives(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="entroset-io-"), "tx")
    tx = spark.createDataFrame([(["a\r"],), (["a"],), (["b\r", "c"],)], "items array<string>")
    text_io.write_transactions(tx, out, "overwrite")
    back = sorted(r["line"] for r in text_io.read_transaction_folder(spark, out).collect())
    assert back == ["a", "a\r", "b\r c"]


def test_vocabulary_reads_back_in_rank_order(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="entroset-io-"), "vocab")
    vocab = spark.range(0, 500).select(F.concat(F.lit("w"), (F.lit(1000) - F.col("id")).cast("string")).alias("item"),
                                       F.col("id").alias("rank")).repartition(7)
    text_io.write_vocabulary(vocab, out)
    back = text_io.read_ordered_lines(spark, out).orderBy("line_no").collect()
    assert [r["value"] for r in back] == [f"w{1000 - i}" for i in range(500)]
    assert [r["line_no"] for r in back] == list(range(1, 501))


def test_wide_matrix_takes_little_room(spark):
    rows = spark.range(50).select("id", F.concat(F.repeat(F.lit("0"), F.lit(20_000)), F.lit("1")).alias("bits"))
    path = tempfile.mkdtemp(prefix="entroset-matrix-") + "/matrix"
    text_io.write_binary_matrix(rows, path, order=["id"])
    assert sum(f.stat().st_size for f in Path(path).glob("part-*")) < 100_000
    assert [r["value"] for r in text_io.read_lines(spark, path).collect()] == ["0" * 20_000 + "1"] * 50
