"""Documents of whole XML files against a parser that reads each file at once."""

import random
import re
import xml.etree.ElementTree as ET

import pytest

from entroset.plans import corpus
from entroset.sources import dump_files
from entroset.sources.dump_files import read_dump_files
from entroset.sources.lines import word_list
from entroset.sources.tables import read_table

# Invented records; some look like other tags, some hold elements inside their text.
RECORDS = [
    "<page><text>one &amp; two</text></page>", "<page><title>t</title><mw:text>pre\nfix &#9;x</mw:text></page>",
    "<page><text/><text></text><text> </text></page>", "<page><text>a <b>bold <i>it</i></b> z</text></page>",
    "<page><text>out <text>nested</text> tail</text></page>", "<page><x><![CDATA[ <text>no</text> ]]></x></page>",
    "<page><!-- <text>no</text> --><text>é 日本</text></page >", "<other/>", "<page><textual>no</textual></page>",
]
CLOSING_INSIDE = "<page><text><![CDATA[ a </page> b ]]></text></page>"
BROKEN = {
    "cut": "<d>" + RECORDS[0] * 3, "open": "<d>" + RECORDS[0] + "<page><text>x</tex></page></d>", "empty": " ",
    "twice": "<d><page/></d>" + RECORDS[0], "end": "<d>" + RECORDS[0] + "</e>", "entity": "<d><page>&no;</page></d>",
}


def texts(content):
    root = ET.fromstring(content.replace("mw:", ""))
    return ["".join(e.itertext()) for e in root.iter("text")]


@pytest.mark.parametrize("named_files", [1000, 2])
def test_files_give_the_documents_of_a_whole_parse(spark, tmp_path, monkeypatch, named_files):
    monkeypatch.setattr(dump_files, "NAMED_FILES", named_files)
    rng = random.Random(4)
    files = {f"f{i} +ü.xml": '<?xml version="1.0"?>\n<d>' + "\n".join(rng.choices(RECORDS, k=n)) + "</d>\n"
             for i, n in enumerate([1, 3, 40, 400])}
    files |= {"inside.xml": "<d>" + RECORDS[0] + CLOSING_INSIDE + RECORDS[3] + "</d>", "none.xml": "<d><text>only</text></d>"}
    for name, content in (files | {f"{k}.xml": v for k, v in BROKEN.items()}).items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")  # the larger files are read by many tasks
    try:
        found = read_dump_files(spark, str(tmp_path))
        docs = {(r.dump_file, r.doc_no): r.text for r in found.docs.collect()}
        broken = {r.dump_file for r in found.broken.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert docs == {(name, i + 1): t for name, content in files.items() for i, t in enumerate(texts(content))}
    assert broken == {f"{k}.xml" for k in BROKEN}


def test_texts_are_numbered_where_they_lie(spark, tmp_path):
    (tmp_path / "a.xml").write_text(f"<d>{RECORDS[0] * 3}</d>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with files too large for it
    try:
        docs = read_dump_files(spark, str(tmp_path)).docs
        plan = docs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"hashpartitioning\(file#\w+, block#", plan)
    assert sorted(r.doc_no for r in docs.collect()) == [1, 2, 3]


def test_only_files_that_do_not_add_up_are_opened_again(spark, tmp_path, monkeypatch):
    (tmp_path / "inside.xml").write_text(f"<d>{CLOSING_INSIDE}</d>")
    (tmp_path / "sound.xml").write_text(f"<d>{RECORDS[0]}</d>")
    of_files = dump_files._of_files

    def without_the_sound_file(lines, files):
        (tmp_path / "sound.xml").unlink()  # opening it would fail now
        return of_files(lines, files)
    monkeypatch.setattr(dump_files, "_of_files", without_the_sound_file)
    docs = read_dump_files(spark, str(tmp_path)).docs
    assert sorted(map(tuple, docs.collect())) == [("inside.xml", 1, " a </page> b "), ("sound.xml", 1, "one & two")]


def test_cleaning_writes_transactions_and_vocabulary_in_file_order(spark, sf_small, tmp_path):
    words = read_table(spark, sf_small, "word_lists")
    stop = {r.item for r in word_list(words, "stopwords").collect()}
    one, two, three = sorted(r.item for r in word_list(words, "dictionary").collect()
                             if r.item.isalpha() and r.item.islower() and r.item not in stop)[:3]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/b.xml").write_text(f"<d><page><text>{one} {three}</text></page></d>")
    (tmp_path / "in/a.xml").write_text(f"<d><page><text/><text>{two}, {one.upper()} {two} Zzzz</text></page></d>")
    (tmp_path / "in/c.xml").write_text(f"<d><page><text>{three}</text></page>")
    out = tmp_path / "out"
    found = corpus.clean_dump_files(spark, str(tmp_path / "in"), words, str(out)).orderBy("dump_file").collect()
    assert [tuple(r) for r in found] == [("a.xml", 2, [two, one], 2), ("b.xml", 1, [one, three], 2)]

    def lines(name):
        return [line for part in sorted(out.glob(f"{name}/part-*")) for line in part.read_text().splitlines()]
    assert lines("transactions") == [f"{two} {one}", f"{one} {three}"]
    assert lines("vocabulary") == [two, one, three]
    assert [r.dump_file for r in spark.read.parquet(str(out / "broken-files")).collect()] == ["c.xml"]


def test_a_missing_path_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_dump_files(spark, str(tmp_path / "nothing"))
