"""Generators of trial ids.

A run of scale ``s`` draws 100,000 x s trials in ``s`` slices (tasks); slice
``p`` holds trial ids p x 100,000 ... (p + 1) x 100,000 - 1.
"""

from __future__ import annotations

import numbers

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRIALS_PER_SLICE = 100_000


def validate_scale(scale) -> int:
    """Return ``scale`` as an int, or raise TypeError / ValueError."""
    if isinstance(scale, bool) or not isinstance(scale, numbers.Integral):
        raise TypeError(f"scale must be an integer, got {scale!r}")
    if scale < 1:
        raise ValueError(f"scale must be at least 1, got {scale}")
    return int(scale)


def row_source(spark: SparkSession, scale: int = 2) -> DataFrame:
    """Trial ids 0 ... 100,000 x scale - 1 in ``scale`` equal partitions.

    Executors generate the ids; nothing passes through the driver.  The column
    ``part`` is the slice number of each id.
    """
    scale = validate_scale(scale)
    ids = spark.range(0, TRIALS_PER_SLICE * scale, 1, scale)
    return ids.withColumn("part", (F.col("id") / F.lit(TRIALS_PER_SLICE)).cast("int"))


def expand_slices(df: DataFrame, scale: Column | str, slice_col: str = "slice") -> DataFrame:
    """One row per slice 0 ... scale - 1 of every input row (rows with scale < 1 vanish)."""
    s = scale if isinstance(scale, Column) else F.col(scale)
    return df.filter(s >= 1).withColumn(slice_col, F.explode(F.sequence(F.lit(0), s.cast("int") - 1)))


def spread(df: DataFrame, spark: SparkSession, per_core: int = 4) -> DataFrame:
    """Round-robin rows over a fixed number of partitions.

    Slice rows are a few bytes each but carry 100,000 trials of work, so
    adaptive coalescing by bytes would put them all in one task; an explicit
    partition count keeps the work spread over the cluster.
    """
    # With dynamic allocation few cores may be there yet when the job starts.
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffle, spark.sparkContext.defaultParallelism * per_core)
    return df.repartition(parts)
