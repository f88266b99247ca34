"""Writers for job outputs.

Jobs write their tables under a shared folder that the whole cluster can
reach: the session's ``spark.checkpoint.dir`` unless the caller names another
root.  Every write goes to a folder of its own and never replaces existing
files, so a re-run or a retried batch cannot clobber earlier output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder under which jobs write tables and checkpoints.

    Uses ``root`` when given, else the session's ``spark.checkpoint.dir``.
    Only a session with a local master and no setting gets a private
    temporary folder; on a cluster the setting must name a shared folder.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="dartboard-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table, which may have no rows."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_output_path(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job`` under ``out_dir`` (or the shared root)."""
    return f"{output_root(spark, out_dir)}/{job}/{uuid.uuid4().hex}"
