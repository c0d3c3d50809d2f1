"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and stream checkpoints below it, so that lost
    executors never take intermediate results with them. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="salvo-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, in session ``reader`` if one is given.

    Later steps then start from files that survive lost executors, and what
    ``df`` was computed from is not computed again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)
