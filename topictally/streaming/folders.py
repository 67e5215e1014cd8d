"""Run folders and versioned tables under the session's checkpoint folder.

Streaming jobs keep checkpoints, consumer state and outputs as files. On a
cluster they must live in shared storage, so every run folder is created below
``spark.checkpoint.dir`` (or the checkpoint folder set on the SparkContext).
Only when neither is set in a local session, as in tests, a fresh local folder
is made and registered as the context's checkpoint folder; on a cluster that is
an error.

A versioned table is a folder ``<root>/v=<n>`` per version; version n is
complete once its ``_SUCCESS`` marker exists, so a version half-written by a
failed task is never read.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and state of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running streaming jobs on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="topictally-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run used, for one job's checkpoint, state and output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def completed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished, ascending."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker = st.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The greatest completed version below ``before`` (any when None), or None."""
    vs = [v for v in completed_versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write (or rewrite, when a batch is retried) one version of a table."""
    df.write.mode("overwrite").parquet(version_path(root, version))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def kept(rows: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write rows as a table in a new run folder, in folders by the columns ``by``, and read them back."""
    path = f"{new_run_folder(rows.sparkSession, name)}/table"
    rows.write.parquet(path, partitionBy=list(by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def kept_lines(rows: DataFrame, name: str, line: str = "line") -> DataFrame:
    """Write rows as a table, and their ``line`` column as text in record order, in a new run folder; read the table back."""
    spark, run = rows.sparkSession, new_run_folder(rows.sparkSession, name)
    rows.write.parquet(f"{run}/table")
    table = spark.read.schema(rows.schema).parquet(f"{run}/table")
    table.orderBy("topic", "partition", "offset").select(line).write.text(f"{run}/lines")
    return table
