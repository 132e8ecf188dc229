import hashlib

from entroset.llm.web_archive import read_archives, records, write_archives

SCHEMA = "page_id long, url string, html string"


def test_archives_hold_every_page(spark):
    long, other = "<p>é</p>" * 40, "x" * 100
    pages = [(9, "http://a/", long), (2, "http://b/ü\n", long), (5, None, long), (1, "u", "short"), (3, "u", "short"),
             (4, "u", None), (6, "u", ""), (7, "u", other), (8, "u", other), (8, "u", other), (None, "u", other),
             (10, "u", "y" * 99), (11, "u", "y" * 99), (12, "u", "\r\n\r\n" * 99999)]
    manifest = write_archives(spark.createDataFrame(pages, SCHEMA), file_bytes=400)
    assert manifest.count() > 2
    refers = {9: 2, 5: 2, 8: 7, None: 7}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        expected.append((page_id or -1, len(payload), hashlib.sha256(payload).hexdigest(),
                         "revisit" if page_id in refers else "response", refers.get(page_id)))
    found = [(r.page_id or -1, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
             for r in read_archives(manifest).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    in_order = [int(h["X-Page-ID"]) for r in manifest.orderBy("path").collect()
                for h, _ in records(r.path) if "X-Page-ID" in h]
    assert in_order == sorted(in_order)


def test_same_pages_give_the_same_files(spark):
    frame = spark.createDataFrame([(i, f"u{i}", "text " * i) for i in range(60)] + [(3, "again", "text " * 70)] * 2, SCHEMA)
    files = [[(r.records, r.bytes) for r in write_archives(frame, 2000).orderBy("path").collect()] for _ in range(2)]
    assert files[0] == files[1]
    assert [r.record_type for r in read_archives(write_archives(frame)).where("url = 'again'").collect()] == [
        "response", "revisit"]


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA))).count() == 0
