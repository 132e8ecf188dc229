"""Dense 0-based numbering of rows in a total order.

A window ``row_number()`` with no partition moves every row to one task, so it
is used only when the row count is checked to be small.  Larger inputs are
range-partitioned on the order columns, sorted inside each partition and
numbered by ``monotonically_increasing_id``; a checkpoint freezes that layout,
and per-partition row counts (one small row per partition) turn the local
numbers into global ones.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import freeze

#: Inputs with at most this many rows are numbered in one sorted task.
SINGLE_TASK_ROWS = 1_000_000


def with_dense_index(df: DataFrame, order: list[Column | str], name: str,
                     n_partitions: int | None = None) -> DataFrame:
    """Add a column ``name``: the 0-based position of each row when ``df`` is
    sorted by ``order``.  The order columns must identify rows uniquely."""
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if df.count() <= SINGLE_TASK_ROWS:
        return df.withColumn(name, (F.row_number().over(Window.orderBy(*cols)) - 1).cast("long"))
    if n_partitions is None:
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n_partitions, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    frozen = freeze(laid_out)
    counts = sorted(
        (r["_pid"], r["n"])
        for r in frozen.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets = {}
    running = 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if not offsets:
        return frozen.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long"))
    offset_map = F.create_map(*chain.from_iterable(
        (F.lit(pid), F.lit(off).cast("long")) for pid, off in offsets.items()))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return frozen.withColumn(name, offset_map[F.col("_pid")] + local).drop("_pid", "_mid")
