"""Reproducible estimates driven by stored draw settings.

Keyed draws make these jobs repeatable: trial ``i`` of a setting always
lands on the same point, so an estimate can be recomputed, compared across
seeds, or grown round by round without redrawing earlier trials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.numbers import ratio_estimate, with_double_text
from dartboard.operators.trials import keyed_slice_hits
from dartboard.sources.sinks import output_root
from dartboard.sources.tables import DEFAULT_SETTING, SETTINGS, read_table, setting_row
from dartboard.sources.trials import TRIALS_PER_SLICE, expand_slices

REPLICATE_SEEDS = tuple(range(1, 21))
TARGET_HALF_WIDTH = 0.01
# Half-width multiplier: 6 sigma of the estimate 4p is 24 sigma of p.
HALF_WIDTH_SIGMAS = 24.0


def parameter_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reproducible estimate per stored setting, or the reason it cannot run."""
    settings = read_table(spark, tables_dir, SETTINGS)
    reason = (
        F.when(F.col("low") >= F.col("high"), F.lit("bad_bounds"))
        .when(F.col("radius").isNull() | (F.col("radius") <= 0), F.lit("bad_radius"))
        .when(F.col("scale").isNull() | (F.col("scale") < 1), F.lit("bad_scale"))
        .otherwise(F.lit("ok"))
    )
    checked = settings.withColumn("reason", reason)
    ok = checked.filter(F.col("reason") == "ok")
    slices = expand_slices(ok.select("setting_id", "seed", "low", "high", "radius", "scale"), "scale")
    hits = keyed_slice_hits(slices, low=F.col("low"), high=F.col("high"), radius=F.col("radius"))
    per_setting = (
        slices.join(hits, ["seed", "low", "high", "radius", "slice"])
        .groupBy("setting_id")
        .agg(F.sum("hits").cast("long").alias("hits"), F.count("*").alias("slices"))
        .withColumn("n", (F.col("slices") * F.lit(TRIALS_PER_SLICE)).cast("long"))
        .drop("slices")
    )
    result = checked.join(per_setting, "setting_id", "left").withColumn(
        "estimate", ratio_estimate("hits", "n", F.col("factor"))
    )
    result = with_double_text(result, "estimate", "estimate_text").withColumn(
        "message", F.concat(F.col("label_prefix"), F.col("estimate_text"))
    )
    return result.select("setting_id", "name", "reason", "n", "hits", "estimate", "message")


def _default_setting(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, SETTINGS).filter(F.trim(F.col("name")) == name)


def seed_replicates(
    spark: SparkSession, tables_dir: str, seeds=REPLICATE_SEEDS, name: str = DEFAULT_SETTING
) -> DataFrame:
    """The default estimate repeated under each seed, to measure its spread."""
    setting = _default_setting(spark, tables_dir, name).select(
        "low", "high", "scale", F.explode(F.array(*[F.lit(int(s)).cast("long") for s in seeds])).alias("seed")
    )
    slices = expand_slices(setting, "scale")
    hits = keyed_slice_hits(slices, low=F.col("low"), high=F.col("high"))
    return (
        hits.groupBy("seed")
        .agg(F.sum("hits").cast("long").alias("hits"), F.count("*").alias("slices"))
        .withColumn("n", (F.col("slices") * F.lit(TRIALS_PER_SLICE)).cast("long"))
        .withColumn("estimate", ratio_estimate("hits", "n"))
        .select("seed", "n", "hits", "estimate")
    )


def adaptive_sample_size(
    spark: SparkSession,
    tables_dir: str,
    target: float = TARGET_HALF_WIDTH,
    first_size: int = TRIALS_PER_SLICE,
    name: str = DEFAULT_SETTING,
) -> DataFrame:
    """Double the reproducible sample until the estimate's 6-sigma half-width <= target.

    Round k covers trial ids 0 ... first_size x 2^k - 1.  Each round draws
    only the ids it adds, as slices of ``first_size`` trials, and keeps the
    per-slice hit counts in a checkpointed table, so no trial is drawn twice
    and the plan does not grow with the number of rounds.
    """
    if first_size < 1:
        raise ValueError("first_size must be positive")
    if not target > 0:
        raise ValueError("target must be positive")
    output_root(spark)
    setting = setting_row(spark, tables_dir, name)
    seed, low, high = int(setting["seed"]), float(setting["low"]), float(setting["high"])
    counted = None
    done_slices = 0
    rounds = 0
    while True:
        want_slices = 2**rounds
        new = spark.range(done_slices, want_slices).select(
            F.lit(seed).cast("long").alias("seed"), F.col("id").alias("slice")
        )
        added = keyed_slice_hits(new, low=low, high=high, trials=first_size).select("slice", "hits")
        counted = (added if counted is None else counted.unionByName(added)).checkpoint()
        done_slices = want_slices
        n = first_size * want_slices
        hits = counted.agg(F.sum("hits")).collect()[0][0]
        p = hits / n
        half_width = HALF_WIDTH_SIGMAS * (p * (1.0 - p) / n) ** 0.5
        rounds += 1
        if half_width <= target:
            break
    total = counted.agg(F.sum("hits").cast("long").alias("hits"))
    return total.select(
        F.lit(rounds).cast("int").alias("rounds"),
        F.lit(n).cast("long").alias("n"),
        "hits",
        ratio_estimate("hits", F.lit(n)).alias("estimate"),
        F.lit(half_width).cast("double").alias("half_width"),
    )


__all__ = ["adaptive_sample_size", "parameter_sweep", "seed_replicates"]


# Reference SQL (DuckDB).  Keyed draw of column c for trial id i under seed s:
# first 13 hex digits of md5('<s>:<c>:<i>') / 2^52, scaled to [low, high).
PARAMETER_SWEEP_SQL = """
WITH checked AS (
  SELECT *, CASE WHEN low >= high THEN 'bad_bounds' WHEN radius IS NULL OR radius <= 0 THEN 'bad_radius'
    WHEN scale IS NULL OR scale < 1 THEN 'bad_scale' ELSE 'ok' END AS reason
  FROM draw_settings
),
trials AS (
  SELECT setting_id, seed, low, high, radius, unnest(range(0::BIGINT, scale * 100000::BIGINT)) AS id
  FROM checked WHERE reason = 'ok'
),
points AS (
  SELECT setting_id, radius,
    concat('0x', substr(md5(concat(seed, ':x:', id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * (high - low) + low AS x,
    concat('0x', substr(md5(concat(seed, ':y:', id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * (high - low) + low AS y
  FROM trials
),
counts AS (
  SELECT setting_id, count(*) AS n, CAST(sum(CAST(x * x + y * y < radius * radius AS INTEGER)) AS BIGINT) AS hits
  FROM points GROUP BY setting_id
)
SELECT c.setting_id, c.name, c.reason, t.n, t.hits, c.factor * t.hits / t.n AS estimate,
  c.label_prefix || CAST(c.factor * t.hits / t.n AS VARCHAR) AS message
FROM checked c LEFT JOIN counts t ON t.setting_id = c.setting_id
"""

SEED_REPLICATES_SQL = """
WITH s AS (SELECT low, high, scale FROM draw_settings WHERE trim(name) = 'square_default'),
trials AS (
  SELECT seed, low, high, unnest(range(0::BIGINT, scale * 100000::BIGINT)) AS id
  FROM s, (SELECT unnest(range(1, 21)) AS seed)
),
points AS (
  SELECT seed,
    concat('0x', substr(md5(concat(seed, ':x:', id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * (high - low) + low AS x,
    concat('0x', substr(md5(concat(seed, ':y:', id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * (high - low) + low AS y
  FROM trials
)
SELECT CAST(seed AS BIGINT) AS seed, count(*) AS n, CAST(sum(CAST(x * x + y * y < 1.0 AS INTEGER)) AS BIGINT) AS hits,
  4.0::DOUBLE * sum(CAST(x * x + y * y < 1.0 AS INTEGER)) / count(*) AS estimate
FROM points GROUP BY seed
"""
