"""Articles cleaned as their files arrive."""

from entroset.streaming.clean_corpus import current_transactions, current_vocabulary, run_clean_corpus


def test_files_that_arrive_together_are_one_batch_in_order_of_arrival(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    words = spark.createDataFrame([(w,) for w in ("river", "boats", "stone", "bank")], "item string")
    stop = spark.createDataFrame([("bank",)], "item string")

    def land(*records):
        rows = spark.createDataFrame([(i, "f", i, i, f"<page><text>{text}</text></page>", day) for i, day, text in records],
                                     "record_id long, dump_file string, byte_offset long, page_id long, xml string, day string")
        rows = rows.selectExpr("record_id", "dump_file", "byte_offset", "page_id", "to_timestamp(day) as fetched_at", "xml")
        rows.coalesce(1).write.mode("append").parquet(source)
        return rows.schema

    land((1, "2025-01-02", "boats stone"))
    schema = land((2, "2025-01-01", "river bank stone"))
    run_clean_corpus(spark, source, schema, words, stop, out, checkpoint, files_per_batch=None)
    land((2, "2025-01-03", "river bank stone"))  # a replay
    run_clean_corpus(spark, source, schema, words, stop, out, checkpoint, files_per_batch=None)
    assert sorted(map(tuple, current_vocabulary(spark, out).collect())) == [("boats", 2, 1), ("river", 0, 1), ("stone", 1, 2)]


def test_records_without_id_or_time_of_arrival(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    words = spark.createDataFrame([("river",), ("boats",), ("stone",)], "item string")
    rows = spark.sql("""select * from values
        (1L, 'f', 1L, 1L, timestamp'2025-01-01', '<page><text>river</text></page>'),
        (2L, null, null, null, null, '<page><text>stone</text><text>boats river</text></page>'),
        (null, 'f', 3L, 3L, timestamp'2025-01-01', '<page><text>boats</text></page>')
        as t(record_id, dump_file, byte_offset, page_id, fetched_at, xml)""")
    rows.write.parquet(source)
    run_clean_corpus(spark, source, rows.schema, words, words.limit(0), out, checkpoint, files_per_batch=None)
    assert sorted(map(tuple, current_transactions(spark, out).collect())) == [(1, 1, ["river"]), (2, 1, ["stone"]), (2, 2, ["boats", "river"])]
    assert sorted(map(tuple, current_vocabulary(spark, out).collect())) == [("boats", 1, 1), ("river", 2, 2), ("stone", 0, 1)]
