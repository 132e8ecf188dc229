"""Mining from the paths of text files."""

import pytest

from brute import greedy
from entroset.plans import baskets
from entroset.sources.lines import read_feature_file, read_transaction_files
from entroset.sources.text_io import read_numbered_lines

# Invented transactions with every kind of line end, blank lines and repeats.
FILES = {"b.txt": "a b\r\nc  a c\n\n b\td\r\re\n", "a.txt": "é\nlast line", "c.txt": "a e\n" * 300 + "b\n" * 200 + "a c\n" * 100}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "tx").mkdir()
    for name, content in FILES.items():
        (tmp_path / "tx" / name).write_bytes(content.encode())
    (tmp_path / "features.txt").write_text("e\n\nc\nb\ne\n \na\nnever\n")
    return tmp_path


def file_lines(content):
    return content.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n").split("\n")


def test_lines_keep_their_numbers_when_files_are_split(spark, folder):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        found = sorted(map(tuple, read_numbered_lines(spark, str(folder / "tx")).collect()), key=lambda r: r[1])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, i + 1, line) for name in sorted(FILES) for i, line in enumerate(file_lines(FILES[name]))]
    assert found == [(name, i, n, line) for i, (name, n, line) in enumerate(expected)]


def test_mining_from_paths(spark, folder):
    rows = [set(line.split(" ")) - {""} for name in FILES for line in file_lines(FILES[name])]
    tx = read_transaction_files(spark, str(folder / "tx"))
    assert sorted(sorted(r["items"]) for r in tx.collect()) == sorted(map(sorted, rows))
    features = sorted(map(tuple, read_feature_file(spark, str(folder / "features.txt")).collect()), key=lambda r: r[1])
    assert features == [("e", 0), ("c", 1), ("b", 2), ("a", 3), ("never", 4)]
    found = baskets.mine_text_files(spark, str(folder / "tx"), str(folder / "features.txt"), 4).collect()
    expected = greedy(rows, [f for f, _ in features], 4)
    assert [r["item"] for r in found] == [item for item, _ in expected]
    assert [r["entropy"] for r in found] == pytest.approx([h for _, h in expected])
    one = baskets.mine_text_files(spark, str(folder / "tx/c.txt"), str(folder / "features.txt"), 1).collect()
    assert one[0]["item"] == greedy([set(x.split()) for x in file_lines(FILES["c.txt"])], [f for f, _ in features], 1)[0][0]
    for k in (0, 5):
        with pytest.raises(ValueError):
            baskets.mine_text_files(spark, str(folder / "tx"), str(folder / "features.txt"), k)
