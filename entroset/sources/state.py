"""Small progress files in the shared folder, through the Hadoop FileSystem
API, so an iterative job started again can resume where it stopped.

Each save writes a new numbered file (first under a temporary name, then
renamed), so nothing is ever overwritten or deleted; loading reads the
highest-numbered complete file.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def save_state(spark: SparkSession, folder: str, number: int, value) -> None:
    """Write ``value`` (JSON-serialisable) as state number ``number``."""
    fs, base, jvm = _fs(spark, folder)
    fs.mkdirs(base)
    final = jvm.org.apache.hadoop.fs.Path(base, f"state-{number:08d}.json")
    tmp = jvm.org.apache.hadoop.fs.Path(base, f"_tmp-{number:08d}.json")
    out = fs.create(tmp, True)
    out.writeBytes(json.dumps(value, ensure_ascii=True))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish state {number} in {folder}")


def load_state(spark: SparkSession, folder: str):
    """The latest saved value, or None when nothing was saved."""
    fs, base, jvm = _fs(spark, folder)
    if not fs.exists(base):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(base)
                   if st.getPath().getName().startswith("state-"))
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(base, names[-1]))
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def finished_versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the tables written in full as ``folder/version=<number>``, ascending."""
    fs, base, jvm = _fs(spark, folder)
    if not fs.exists(base):
        return []
    found = [st.getPath() for st in fs.listStatus(base) if st.getPath().getName().startswith("version=")]
    return sorted(int(path.getName().removeprefix("version=")) for path in found
                  if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def remove_version(spark: SparkSession, folder: str, number: int) -> None:
    """Remove a table that this run has written and replaced by a later one."""
    fs, _, jvm = _fs(spark, folder)
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{folder}/version={number}"), True)
