"""How rows are dealt while features are compared with labels."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from entroset.operators import labels


def test_rows_of_one_label_stay_spread(spark):
    rows = spark.range(800, numPartitions=8).select(
        F.lit("toxic").alias("label"), (F.col("id") % 2).cast("string").alias("value"), F.array(F.lit("a")).alias("keys"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dealt = labels._with_cells(rows, {"toxic": ["a"]}, T.StringType()).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(r["count"] for r in dealt) == [100] * 8
