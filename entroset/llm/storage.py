"""Intermediate tables in the shared folder, and typed views of input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path

#: Makes Spark remove the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Tables that this process has stored inside each running call of ``settled``.
_passing: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under the shared checkpoint folder and read
    it back, so that a lost executor costs a re-read and not the plan above.

    Once the table stands nothing reads the shuffle files behind it, so they go
    at once and local disks hold those of one step only."""
    spark = df.sparkSession
    path = work_path(spark, name)
    if _passing:
        _passing[-1].append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the tables that were stored on the way
    there, which nothing reads any more."""
    _passing.append([])
    try:
        result = make()
        passed = _passing.pop()
    except BaseException:
        _passing.pop()
        raise
    result = stored(result, name)
    hadoop = result.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    for path in map(hadoop.Path, passed):
        path.getFileSystem(result.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result


def texts_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids and texts alone, so that no other column can clash or be carried along."""
    return documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"))
