"""Running a file-stream job to completion and reading its batch tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.state import finished_versions, remove_version


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int | None = 1) -> DataFrame:
    """Parquet files landing in ``source_dir`` as a stream, oldest first; without
    ``files_per_batch`` all files that wait make one batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint_dir: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s partition of ``table_dir``."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


class RunningTotals:
    """A table of totals with one row for each key, brought up to date by every batch.

    Each batch writes the whole table anew as the version of its number, made from
    the version before and the batch's own counts.  So a batch run again after a stop
    gives the same table, and readers always find the last complete version."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self._spark, self._folder, self._key = spark, folder, key
        self._written: list[int] = []

    def current(self, before: int | None = None) -> DataFrame:
        """Key and total ``n`` after the last batch (of those below ``before``, if given)."""
        versions = [v for v in finished_versions(self._spark, self._folder) if before is None or v < before]
        schema = T.StructType([T.StructField(self._key, T.StringType()), T.StructField("n", T.LongType())])
        if not versions:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(f"{self._folder}/version={versions[-1]}")

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add a batch's counts (key, ``n``); versions that this run wrote before the last one go."""
        (self.current(before=batch_id).unionByName(counts).groupBy(self._key).agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(f"{self._folder}/version={batch_id}"))
        self._written.append(batch_id)
        while len(self._written) > 2:
            remove_version(self._spark, self._folder, self._written.pop(0))


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """Rows of every written batch (only batches below ``before`` if given);
    an unwritten table reads as empty."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(table_dir)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise
    if before is not None:
        df = df.where(df["batch_id"] < before)
    return df
