"""XML article records: well-formedness and ``text`` element extraction.

Each record is parsed on its own by a conforming XML parser, so a malformed
record (cut off, unbalanced, an undeclared entity or namespace prefix) is
flagged instead of stopping the run or truncating its text.  Records go to
Python in small pickled batches: an Arrow batch holds thousands of records, and
with their texts as many times over in each worker's memory.  Every element whose local name is ``text`` (any
prefix, any depth) yields its whole character content with entities decoded
and CDATA included; a ``text``-like string inside CDATA is not an element.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_SCHEMA = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
])


def text_elements(record: str) -> list[str] | None:
    """Character content of every ``text`` element of one record, in
    document order, or None when the record is not well-formed XML."""
    try:
        root = ET.fromstring(record)
    except ET.ParseError:
        return None
    out = []
    for el in root.iter():
        tag = el.tag
        if isinstance(tag, str) and tag.rsplit("}", 1)[-1] == "text":
            out.append("".join(el.itertext()))
    return out


@F.udf(PARSED_SCHEMA, useArrow=False)
def parse_records(xml: str | None) -> tuple[bool, list[str] | None]:
    texts = None if xml is None else text_elements(xml)
    return texts is not None, texts


REVISIONS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("revisions", T.ArrayType(T.StructType([
        T.StructField("time", T.StringType()), T.StructField("revision_id", T.LongType()), T.StructField("text", T.StringType())]))),
])


def _local(element: ET.Element) -> str:
    return element.tag.rsplit("}", 1)[-1] if isinstance(element.tag, str) else ""


def page_revisions(record: str) -> tuple[int | None, list[dict]] | None:
    """A page's id and its revisions in document order, or None when the record
    is not well-formed.  Prefixes of element names play no part."""
    try:
        root = ET.fromstring(record)
    except ET.ParseError:
        return None

    def child(parent: ET.Element, name: str) -> str | None:
        found = next((e for e in parent if _local(e) == name), None)
        return None if found is None else "".join(found.itertext())

    def number(text: str | None) -> int | None:
        return int(text) if text is not None and text.strip().isdecimal() else None
    return number(child(root, "id")), [
        {"time": (child(e, "timestamp") or "").strip(), "revision_id": number(child(e, "id")), "text": child(e, "text")}
        for e in root.iter() if _local(e) == "revision"]


@F.udf(REVISIONS_SCHEMA, useArrow=False)
def parse_revisions(xml: str | None) -> tuple[int | None, list[dict] | None]:
    return (None if xml is None else page_revisions(xml)) or (None, None)


def parse_dump(dump: DataFrame) -> DataFrame:
    """Distinct records (a replayed ``record_id`` counts once) with
    ``well_formed`` and ``texts`` (all ``text`` elements, empty ones included,
    so positions give ``text_no``)."""
    once = dump.dropDuplicates(["record_id"])
    parsed = once.withColumn("_p", parse_records(F.col("xml")))
    return parsed.select(
        *[c for c in once.columns if c != "xml"],
        F.col("_p.well_formed").alias("well_formed"),
        F.col("_p.texts").alias("texts"),
    )


def article_texts(parsed: DataFrame, also: list[str] = []) -> DataFrame:
    """Documents of well-formed records: ``record_id``, ``dump_file``,
    ``byte_offset``, ``text_no`` (1-based element order) and ``text``;
    elements with empty content give no row.  The columns ``also`` are kept."""
    return (
        parsed.where("well_formed")
        .select("record_id", "dump_file", "byte_offset", *also,
                F.posexplode("texts").alias("_i", "text"))
        .where(F.length("text") > 0)
        .select("record_id", "dump_file", "byte_offset", *also,
                (F.col("_i") + 1).cast("int").alias("text_no"), "text")
    )


def malformed(parsed: DataFrame) -> DataFrame:
    """Records that are not well-formed XML."""
    return parsed.where(~F.col("well_formed")).select("record_id", "dump_file", "byte_offset", "page_id")
