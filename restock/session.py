"""Session helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a shared file system or
    object store). Only a local-mode session without the setting gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="restock-ckpt-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint location for one job's outputs."""
    base = checkpoint_dir(spark)
    return _join(base, f"restock-{name}-{uuid.uuid4().hex[:12]}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text to a file, replacing the one there."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = file.getFileSystem(spark._jsc.hadoopConfiguration()).create(file, True)
    out.writeUTF(text)
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text that ``write_note`` left; None if there is none, or its writer was stopped."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(file) or system.getFileStatus(file).getLen() == 0:
        return None
    source = system.open(file)
    text = source.readUTF()
    source.close()
    return text


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return it.

    Used where later steps read the same rows twice and must see identical
    values even if executors are lost (for example partition ids after a
    range exchange).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _join(base: str, leaf: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def python_stage_partitions(spark: SparkSession) -> int:
    """Partition count for a stage that does much work per row, mostly in Python workers: at
    least one per core, and at least the configured shuffle width, so adaptive coalescing
    cannot funnel the work into a handful of tasks."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)
