"""Helpers shared by the jobs: input spreading and small result frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.entropy import SCORE_DIGITS


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` when it has fewer partitions than the cluster has
    cores (a table stored as one row group is read by one task)."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def clean_float(x: float | None, digits: int = SCORE_DIGITS) -> float | None:
    """Round a reported entropy and turn ``-0.0`` into ``0.0``."""
    if x is None:
        return None
    return round(x, digits) + 0.0


STEP_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
])

SET_SCHEMA = T.StructType([
    T.StructField("itemset", T.StringType()),
    T.StructField("entropy", T.DoubleType()),
])


def steps_frame(spark: SparkSession, steps: list[tuple], label=lambda k: k) -> DataFrame:
    """The trace of a greedy search as ``(step, item, entropy, gain)`` rows."""
    rows = [(int(s), str(label(k)), clean_float(h), clean_float(g)) for s, k, h, g in steps]
    return spark.createDataFrame(rows, STEP_SCHEMA)


def set_frame(spark: SparkSession, itemset: list, entropy: float, label=lambda k: k) -> DataFrame:
    """One winning itemset, its members space-joined in key order."""
    return spark.createDataFrame(
        [(" ".join(str(label(k)) for k in itemset), clean_float(entropy))], SET_SCHEMA)
