"""Whole jobs over the small data folder: restarts, routes that must agree,
request validation and estimates within their allowed error."""

import tempfile

import pytest
from pyspark.sql import functions as F

from entroset.plans import baskets, corpus, requests, sizing, text_files
from entroset.sources import text_io, xml
from entroset.sources.state import load_state
from entroset.sources.tables import read_table


def test_request_parsing():
    files = {"a.txt"}
    sizes = {"small": 40}
    # Made-up request lines covering valid and invalid forms.
    ok = requests.parse_args(1, "  1   a.txt   small   2 ", files, sizes)
    assert ok.valid and ok.algorithm == 1 and ok.k == 2 and ok.n_splits == 4
    assert requests.parse_args(2, "2 all small 39 3", files, sizes).valid
    for args in ["", "1 all small", "3 all small 2", "x all small 2", "1 all small 40",
                 "1 all small 0", "1 b.txt small 2", "2 all nope 2 4", "2 all small 2 0", "1 all small two"]:
        assert not requests.parse_args(9, args, files, sizes).valid, args
    assert requests.parse_args(9, "3 all small 2", files, sizes).algorithm == 3
    assert requests.parse_args(9, "x all small 2", files, sizes).algorithm is None


def test_incremental_cleaning_matches_batch_vocabulary(spark, sf_small):
    batch = {r["item"]: r["rank"] for r in corpus.corpus_vocabulary(spark, sf_small).collect()}
    dump = read_table(spark, sf_small, "wiki_dump")
    words = read_table(spark, sf_small, "word_lists")
    out = tempfile.mkdtemp(prefix="entroset-incr-")
    corpus.clean_incremental(dump, words, out, stop_after=3)
    again = corpus.clean_incremental(dump, words, out)
    got = {r["item"]: r["rank"] for r in again.collect()}
    assert got == batch


def test_incremental_cleaning_takes_a_few_passes(spark, sf_small):
    dump, words = read_table(spark, sf_small, "wiki_dump"), read_table(spark, sf_small, "word_lists")
    out = tempfile.mkdtemp(prefix="entroset-incr-")
    corpus.clean_incremental(dump, words, out)
    files = sorted(r[0] for r in dump.select("dump_file").distinct().collect())
    n_passes = spark.read.parquet(f"{out}/vocabulary").select("after").distinct().count()
    assert len(files) > 3 and n_passes <= (len(files) - 1).bit_length() + 1
    tx = corpus.clean_corpus_job(dump, words, f"{out}/at-once").tx.orderBy(*corpus.CORPUS_ORDER).collect()
    for file in files:
        lines = text_io.read_ordered_lines(spark, f"{out}/transactions/*/dump_file={file}").orderBy("line_no").collect()
        assert [r["value"] for r in lines] == [" ".join(r["items"]) for r in tx if r["dump_file"] == file]


def test_greedy_resumes_from_saved_trace(spark, sf_small, data_root):
    path = tempfile.mkdtemp(prefix="entroset-trace-") + "/trace"
    first = baskets.mine_greedy_baskets(spark, sf_small, k=3, state_path=path).collect()
    assert len(load_state(spark, path)["trace"]) == 3
    again = baskets.mine_greedy_baskets(spark, sf_small, k=3, state_path=path).collect()
    assert first == again
    with pytest.raises(ValueError, match="other transactions"):
        baskets.mine_greedy_baskets(spark, f"{data_root}/odd", k=3, state_path=path)


def test_pruned_two_phase_equals_unpruned(spark, sf_small):
    a = baskets.mine_two_phase_baskets(spark, sf_small).collect()
    b = baskets.mine_two_phase_pruned(spark, sf_small).collect()
    assert a[0]["itemset"] == b[0]["itemset"]
    assert a[0]["entropy"] == pytest.approx(b[0]["entropy"], abs=1e-9)


def test_vocabulary_text_reads_back_with_ranks(spark, sf_small):
    back = {r["item"]: r["line_no"] for r in corpus.write_vocabulary(spark, sf_small).collect()}
    vocab = {r["item"]: r["rank"] for r in corpus.corpus_vocabulary(spark, sf_small).collect()}
    assert back == {k: v + 1 for k, v in vocab.items()}


def test_compare_miners_single_split_is_greedy(spark, sf_small):
    rows = baskets.compare_miners(spark, sf_small, ks=(2, 3), split_counts=(1, 4)).collect()
    assert len(rows) == 4
    for r in rows:
        if r["n_splits"] == 1:
            assert r["two_phase_entropy"] == r["greedy_entropy"]


def test_estimates_within_allowed_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    est = {r["source"]: r["n_distinct"] for r in sizing.approx_distinct_items(spark, data_dir).collect()}
    exact_b = baskets.transactions(spark, data_dir).select(F.explode("items")).distinct().count()
    exact_a = corpus.to_transactions(spark, data_dir).select(F.explode("items")).distinct().count()
    assert abs(est["baskets"] - exact_b) <= 0.05 * exact_b
    assert abs(est["articles"] - exact_a) <= 0.05 * exact_a
    top = text_files.approx_top_words(spark, data_dir).collect()
    exact = {r["word"]: r["n"] for r in text_files.word_count(spark, data_dir).collect()}
    assert len(top) == 50
    for r in top:
        assert r["n_est"] == exact[r["word"]]


@pytest.mark.parametrize("parser", [xml.parse_records, xml.parse_revisions])
def test_records_reach_the_parser_in_small_batches(spark, parser):
    """Arrow batches hold thousands of records, which made workers grow with the dump."""
    parsed = spark.range(5000, numPartitions=1).select(parser(F.lit("<page/>")).alias("p"))
    assert "ArrowEvalPython" not in parsed._jdf.queryExecution().toString()
