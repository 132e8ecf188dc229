"""Tables of running totals, batch by batch."""

from collections import Counter

from entroset.sources.state import finished_versions
from entroset.streaming.common import RunningTotals
from entroset.streaming.word_count import current_counts, run_word_count


def test_one_row_for_each_key_after_every_batch_and_replay(spark, tmp_path):
    folder, total = str(tmp_path / "totals"), Counter()
    batches = [{"a": 1, "b": 2}, {"b": 3, None: 4}, {}, {"a": 5, "c": 1}]
    totals = RunningTotals(spark, folder, "word")
    assert totals.current().count() == 0
    for i, batch in enumerate(batches):
        total.update(batch)
        counts = spark.createDataFrame(list(batch.items()), "word string, n long")
        totals.add(counts, i)
        RunningTotals(spark, folder, "word").add(counts, i)  # the same batch again, after a restart
        assert sorted(map(tuple, totals.current().collect()), key=str) == sorted(total.items(), key=str)
    assert finished_versions(spark, folder) == [2, 3]


def test_stream_of_files_in_two_runs(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    total = Counter()
    for lines in (["a b a", "B"], ["b\ta", ""], ["c"]):
        frame = spark.createDataFrame([(line,) for line in lines], "text string")
        frame.coalesce(1).write.mode("append").parquet(source)
        run_word_count(spark, source, frame.schema, table, checkpoint)
        total.update(word for line in lines for word in line.split())
        assert dict(map(tuple, current_counts(spark, table).collect())) == total
