"""Text cleaning, tokenisation and XML extraction on small made-up inputs."""

from pyspark.sql import functions as F

from entroset.functions.text import normalize, raw_tokens
from entroset.operators.text import filter_items_by_lists
from entroset.plans import corpus
from entroset.sources.xml import text_elements


def test_normalize_deletes_punctuation_and_folds(spark):
    df = spark.createDataFrame(
        [("The River-bank, the RIVER\nand 2 boats.",), ("Boats & stone",), ("a\tb\x0bc  é ",), (None,)],
        "t string")
    got = [r[0] for r in df.select(normalize(F.col("t"))).collect()]
    assert got == ["the riverbank the river and 2 boats", "boats stone", "a b c", None]


def test_raw_tokens_keep_case_and_nbsp(spark):
    df = spark.createDataFrame([("  Hello,\tWorld\r\n x y  ",), ("",)], "t string")
    got = [r[0] for r in df.select(raw_tokens(F.col("t"))).collect()]
    assert got == [["Hello,", "World", "x y"], []]


def test_text_elements_of_made_up_records():
    # Made-up records covering entities, CDATA, prefixes and broken XML.
    ok = ('<page xmlns:mw="urn:x"><revision><text>Boats &amp; stone&#9;x</text>'
          '<mw:text><![CDATA[<text>not a tag</text>]]></mw:text><text/></revision></page>')
    assert text_elements(ok) == ["Boats & stone\tx", "<text>not a tag</text>", ""]
    assert text_elements("<page><text>cut off") is None
    assert text_elements("<page><x:text>a</x:text></page>") is None
    assert text_elements("<page><text>&nbsp;</text></page>") is None


def test_clean_documents_with_word_lists(spark):
    docs = spark.createDataFrame([
        (1, "f", 0, 1, "The River-bank, the RIVER\nand 2 boats."),
        (2, "f", 10, 1, "#REDIRECT [[River]]"),
        (3, "f", 20, 1, "Boats & stone"),
        (4, "f", 30, 1, "The and"),
    ], "record_id long, dump_file string, byte_offset long, text_no int, text string")
    dictionary = spark.createDataFrame([(w,) for w in ["the", "and", "river", "boats", "stone", "redirect"]], "item string")
    stop = spark.createDataFrame([(w,) for w in ["the", "and", "redirect"]], "item string")
    tx = corpus.clean_documents(docs, dictionary, stop).orderBy("record_id").collect()
    assert [(r["record_id"], r["items"]) for r in tx] == [
        (1, ["river", "boats"]), (2, ["river"]), (3, ["boats", "stone"])]
    vocab = corpus.corpus_vocabulary_of(corpus.clean_documents(docs, dictionary, stop))
    assert sorted((r["item"], r["rank"]) for r in vocab.collect()) == [("boats", 1), ("river", 0), ("stone", 2)]
    two = corpus.clean_documents(docs, dictionary, stop, min_items=2).collect()
    assert sorted(r["record_id"] for r in two) == [1, 3]


def test_vocabulary_is_counted_once(spark, tmp_path):
    dump = spark.createDataFrame([(1, "f", 0, 1, "<page><text>river boats river</text></page>")],
                                 "record_id long, dump_file string, byte_offset long, page_id long, xml string")
    words = spark.createDataFrame([("dictionary", 1, "river"), ("dictionary", 2, "boats")], "list_name string, line_no long, line string")
    found = corpus.clean_corpus_job(dump, words, str(tmp_path / "out"))
    assert sorted((r.item, r.rank, r.support) for r in found.vocab.collect()) == [("boats", 1, 1), ("river", 0, 1)]
    plan = found.vocab._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan and "Aggregate" not in plan


def test_word_lists_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(word):
        computed.add(1)
        return word

    def words(*found):
        return spark.createDataFrame([(w,) for w in found], "word string").select(counted("word").alias("item"))
    docs = spark.createDataFrame([(1, ["b", None, "a", "c"]), (2, ["c"]), (3, []), (4, None)], "id long, items array<string>")
    found = filter_items_by_lists(docs, ["id"], "items", words("a", "b", "c", "a", None), words("c", None))
    assert [tuple(r) for r in found.collect()] == [(1, ["b", "a"])]
    assert computed.value == 7
