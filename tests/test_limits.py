"""Inputs at the edge of what the jobs accept."""

from pyspark.sql import functions as F

from entroset.functions.text import blank_line
from entroset.operators.cells import itemset_subsets
from entroset.plans.requests import parse_args


def test_a_line_of_another_separator_is_not_blank(spark):
    lines = spark.createDataFrame([("\u0085",), ("\u2028",), ("",), (" \t\r",), ("a",)], "line string")
    assert [r[0] for r in lines.select(blank_line(F.col("line"))).collect()] == [False, False, True, True, False]


def test_large_itemsets_have_all_subsets(spark):
    sets = spark.createDataFrame([([f"m{i}" for i in range(21)],), (["a"],), (["a", "b"],)], "members array<string>")
    found = itemset_subsets(sets).groupBy(F.size("members").alias("n")).agg(F.count_distinct(F.xxhash64("subset"))).collect()
    assert dict(map(tuple, found)) == {21: 2**21 - 2, 2: 2}


def test_oversized_algorithm_number_is_reported_as_none():
    request = parse_args(1, "99999999999 all basket_features 3", set(), {"basket_features": 9})
    assert (request.valid, request.algorithm) == (False, None)
