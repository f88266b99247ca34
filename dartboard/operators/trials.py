"""Running trials: 100,000 random points per slice, counted into hits.

The unit of work is a row per (key, slice), or per group of a request's slices, so
Spark spreads even a single request of scale 21,474 over the whole cluster, and the
per-key hit totals are summed with a partial (map-side) aggregate.

Fresh draws run inside an Arrow-batched pandas UDF: each row seeds its
own NumPy generator from (call seed, key, slice) and counts hits among its
points in vectorised form, without a Spark row per trial.  In the circle that
touches the square's sides, a point is drawn only as finely as it takes to tell a
hit from a miss.  A retried task redraws exactly the same points, so lost
executors do not change the answer of a call.

Keyed draws must reproduce an MD5-derived point per trial id, so they stay in
Spark SQL: one generated row per trial, hashed with the built-in ``md5``.
Their hit counts depend only on (seed, bounds, radius, slice), so each
distinct combination is computed once and shared by every run that needs it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dartboard.functions import vectorized
from dartboard.functions.draws import keyed_unit, scale_unit
from dartboard.functions.numbers import hit_flag, ratio_estimate, with_answer_message
from dartboard.sources.trials import TRIALS_PER_SLICE, expand_slices, spread

# Slices of one request that are drawn together.  Seeding a generator takes as long as drawing a good part of a slice.
SLICES_PER_DRAW = 64

_fresh_hits_udf = F.pandas_udf(vectorized.count_fresh_hits, LongType())


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def fresh_slice_hits(
    slices: DataFrame,
    key="key",
    slice_col="slice",
    trials=TRIALS_PER_SLICE,
    low=-1.0,
    high=1.0,
    radius=1.0,
    call_seed: int | None = None,
) -> DataFrame:
    """Add ``hits``: hits among ``trials`` fresh uniform points for each slice row.

    A new ``call_seed`` is drawn per call, so every call takes a new sample;
    within a call, each (key, slice) has its own independent stream.
    """
    base = secrets.randbits(63) if call_seed is None else int(call_seed)
    return slices.withColumn(
        "hits",
        _fresh_hits_udf(
            F.lit(base).cast("long"),
            F.col(key).cast("long"),
            F.col(slice_col).cast("long"),
            _as_col(trials).cast("long"),
            _as_col(low).cast("double"),
            _as_col(high).cast("double"),
            _as_col(radius).cast("double"),
        ),
    )


def keyed_slice_hits(
    slices: DataFrame,
    seed="seed",
    slice_col="slice",
    low=-1.0,
    high=1.0,
    radius=1.0,
    trials=TRIALS_PER_SLICE,
) -> DataFrame:
    """Hits of reproducible draws per distinct (seed, low, high, radius, slice).

    Trial ids of slice p are p x trials ... (p + 1) x trials - 1; each trial's
    coordinates come from ``keyed_unit(id, seed, 'x' | 'y')`` scaled to
    [low, high).  Returns columns seed, low, high, radius, slice, hits.
    """
    spark = slices.sparkSession
    distinct = slices.select(
        F.col(seed).cast("long").alias("seed"),
        _as_col(low).cast("double").alias("low"),
        _as_col(high).cast("double").alias("high"),
        _as_col(radius).cast("double").alias("radius"),
        F.col(slice_col).cast("long").alias("slice"),
    ).distinct()
    first = F.col("slice") * F.lit(trials)
    ids = spread(distinct, spark).withColumn(
        "trial_id", F.explode(F.sequence(first, first + F.lit(trials - 1)))
    )
    x = scale_unit(keyed_unit(F.col("trial_id"), F.col("seed"), "x"), F.col("low"), F.col("high"))
    y = scale_unit(keyed_unit(F.col("trial_id"), F.col("seed"), "y"), F.col("low"), F.col("high"))
    flagged = ids.withColumn("hit", hit_flag(x, y, F.col("radius")))
    return flagged.groupBy("seed", "low", "high", "radius", "slice").agg(F.sum("hit").cast("long").alias("hits"))


def serve_scales(requests: DataFrame, key="request_id", scale="scale", call_seed: int | None = None) -> DataFrame:
    """Answer each row's request: n = 100,000 x scale fresh trials, hits, estimate, message.

    Rows with a null scale get null n, hits, estimate and message.  The trials
    run up to ``SLICES_PER_DRAW`` slices at a time and their counts are summed per key.
    """
    spark = requests.sparkSession
    asked = requests.select(F.col(key).alias("key"), F.col(scale).alias("scale"))
    draws = expand_slices(asked, F.ceil(F.col("scale") / F.lit(SLICES_PER_DRAW)), "draw")
    slices = F.least(F.lit(SLICES_PER_DRAW), F.col("scale") - F.col("draw") * F.lit(SLICES_PER_DRAW))
    draws = spread(draws.select("key", "draw", (slices * F.lit(TRIALS_PER_SLICE)).cast("long").alias("n")), spark)
    totals = fresh_slice_hits(draws, slice_col="draw", trials=F.col("n"), call_seed=call_seed).groupBy("key").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("hits").cast("long").alias("hits"),
    )
    out = requests.join(totals.withColumnRenamed("key", key), on=key, how="left")
    return with_answer_message(out.withColumn("estimate", ratio_estimate("hits", "n")))
