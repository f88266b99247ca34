"""The estimation chain: draw points, flag hits, count, scale, label.

With default arguments the chain estimates pi: points uniform in
[-1, 1)^2, a hit when x^2 + y^2 < 1, estimate = 4 x hits / n.  Each step is a
plain DataFrame transformation built from Spark SQL expressions, so the whole
chain compiles into one scan, one partial aggregate per partition and a
single-row final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dartboard.functions.draws import fresh_unit, keyed_unit, scale_unit
from dartboard.functions.numbers import ANSWER_PREFIX, hit_flag, ratio_estimate, with_answer_message

DEFAULT_SEED = 42


def uniform_columns(df: DataFrame, names=("x", "y"), low=-1.0, high=1.0, key=None, seed=None) -> DataFrame:
    """Add one uniform column in [low, high) per name.

    Without ``key`` every column gets its own ``rand()`` draw, new on each
    call.  With ``key`` (a unique column) the draw is reproducible from the key
    and ``seed`` (default 42): equal keys give equal points whatever the
    partitioning.  ``seed`` without ``key`` is rejected because ``rand(seed)``
    still depends on partitioning.
    """
    if key is None and seed is not None:
        raise ValueError("seed needs key: unkeyed draws depend on partitioning")
    if key is not None and seed is None:
        seed = DEFAULT_SEED
    columns = {}
    for name in names:
        unit = fresh_unit() if key is None else keyed_unit(key, seed, name)
        columns[name] = scale_unit(unit, low, high)
    return df.withColumns(columns)


def flag_within_radius(df: DataFrame, x="x", y="y", radius=1.0, out="hit") -> DataFrame:
    """Add ``hit``: 1 strictly inside the circle, 0 outside or on it, null if x or y is null."""
    return df.withColumn(out, hit_flag(x, y, radius))


def count_hits(df: DataFrame, flag="hit") -> DataFrame:
    """One row: n = rows with a non-null flag, hits = sum of the flag (0 when none)."""
    return df.agg(
        F.count(flag).alias("n"),
        F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias("hits"),
    )


def scaled_ratio(df: DataFrame, factor=4.0, hits="hits", n="n", out="estimate") -> DataFrame:
    """Add ``factor * hits / n`` (null when n is 0)."""
    return df.withColumn(out, ratio_estimate(hits, n, factor))


def label_estimate(df: DataFrame, prefix=ANSWER_PREFIX, estimate="estimate", out="message") -> DataFrame:
    """Add the answer sentence: prefix plus the estimate's shortest round-trip text."""
    return with_answer_message(df, estimate, out, prefix)


def monte_carlo_estimate(df: DataFrame, key=None, seed=None, radius=1.0, factor=4.0) -> DataFrame:
    """One trial per input row: n, hits, estimate and message in one row."""
    return (
        df.transform(uniform_columns, key=key, seed=seed)
        .transform(flag_within_radius, radius=radius)
        .transform(count_hits)
        .transform(scaled_ratio, factor=factor)
        .transform(label_estimate)
    )
