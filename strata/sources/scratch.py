"""The shared folder jobs use for staging, checkpoints and per-run warehouses.

On a cluster this is the folder named by ``spark.checkpoint.dir`` (shared
storage every executor can reach). A job reads that setting from the session
and never invents a machine-local folder there: with the setting unset on a
cluster it raises. Only in local mode (tests, a laptop) a fresh folder under the
system temp dir is created and registered as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to a fresh folder and read back, so that later steps never repeat its work."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created with :func:`fresh_folder` (e.g. staging).

    Goes through the Hadoop file system of the session, so it works on any
    shared storage the cluster uses. Never call it on a path that came from an
    argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def scratch_warehouse(spark: SparkSession, purpose: str):
    """A new, empty warehouse (folder and namespace) for one run of a job."""
    from strata.sources.tables import Warehouse

    suffix = uuid.uuid4().hex[:12]
    return Warehouse(root=f"{shared_root(spark)}/{purpose}-{suffix}", namespace=f"{purpose}_{suffix}")
