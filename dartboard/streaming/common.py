"""Shared pieces of the streaming jobs: sources, output folders, seeds."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from dartboard.sources.sinks import hadoop_fs, job_output_path
from dartboard.sources.tables import table_path


# Files that one micro-batch may take.
FILES_PER_BATCH = 1000


def job_root(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` itself when given (so a restart finds its checkpoint), else a new folder."""
    return out_dir.rstrip("/") if out_dir else job_output_path(spark, job)


def read_stream(
    spark: SparkSession, tables_dir: str, table: str, source: str | None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files of ``source`` (default: the table in ``tables_dir``), oldest first.

    A folder is streamed as it is; a single file is streamed from its parent
    folder with a file-name filter, since file streams watch folders.
    """
    path = source or table_path(tables_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    fs, jpath = hadoop_fs(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_seed(root: str, batch_id: int) -> int:
    """A seed fixed by the job folder and batch, so a replayed batch draws the same points."""
    return (zlib.crc32(root.encode()) << 31) ^ (batch_id * 2654435761 + 1)
