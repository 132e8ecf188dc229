"""Session helpers: a sensible local session, the shared work folder and
reliable checkpoints.

Jobs that iterate (the miners) or number rows in a fixed order cut their
lineage with ``DataFrame.checkpoint`` so a lost executor costs a re-read of a
compact table instead of the whole upstream plan.  The checkpoint folder comes
from the session setting ``spark.checkpoint.dir``; on a cluster that must name a
shared folder.  Only a local-mode session without the setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "entroset", checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC clock, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return builder.getOrCreate()


_local_roots: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder;
    any other session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or _local_roots.get(id(sc))
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="entroset-ckpt-")
        _local_roots[id(sc)] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/entroset-work/{name}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and return the new frame."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
