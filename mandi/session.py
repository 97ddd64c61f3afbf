"""Session helpers: the shared working folder and lineage cuts.

Jobs that materialise intermediate results or write outputs use the folder the
cluster names in ``spark.checkpoint.dir``; it must be storage every executor
can reach. Only a local session without that setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, creating one only in local mode."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage all executors share"
            )
        configured = tempfile.mkdtemp(prefix="mandi-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder to go to."""
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared folder.

    Used where a result is read more than once and must not be recomputed
    differently (sampled range bounds) or where recomputation after a lost
    executor would repeat a long plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run's outputs."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's filesystem layer."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; callers only pass folders they created."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The bytes of all files below ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).getContentSummary(hpath).getLength()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker) through Hadoop's filesystem layer."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    out = hpath.getFileSystem(conf).create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


__all__ = [
    "delete_path",
    "ensure_checkpoint_dir",
    "folder_bytes",
    "list_dirs",
    "materialize",
    "new_output_dir",
    "path_exists",
    "shared_dir",
    "write_marker",
]
