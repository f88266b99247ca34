"""Jobs over runs: daily counts, per-run results from either source, error checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.numbers import PI, ratio_estimate
from dartboard.functions.times import seconds_between, utc_date
from dartboard.operators.cleaning import accepted_reports, point_outcomes, point_totals, report_totals
from dartboard.plans.points import KEPT_POINTS
from dartboard.plans.reports import ACCEPTED
from dartboard.sources.tables import POINTS, REPORTS, RUNS, read_table
from dartboard.sources.trials import TRIALS_PER_SLICE

OUTLIER_Z = 6.0


def _point_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = read_table(spark, tables_dir, POINTS, ["run_id", "point_id", "attempt", "x", "y"])
    return point_totals(point_outcomes(points))


def _report_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_table(
        spark, tables_dir, REPORTS, ["run_id", "slice", "state", "reported_at", "report_id", "n", "hits"]
    )
    return report_totals(accepted_reports(reports))


def runs_by_day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs started per UTC day and status, with the trials they planned."""
    runs = read_table(spark, tables_dir, RUNS, ["started_at", "status", "scale"])
    trials = F.col("scale").cast("long") * F.lit(TRIALS_PER_SLICE)
    return runs.groupBy(utc_date("started_at").alias("day"), "status").agg(
        F.count("*").alias("runs"), F.coalesce(F.sum(trials), F.lit(0)).cast("long").alias("trials")
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result line per run, from its kept points or else its accepted reports."""
    runs = read_table(spark, tables_dir, RUNS, ["run_id", "status", "scale"])
    from_points = _point_run_totals(spark, tables_dir).select(
        "run_id", F.col("n").alias("p_n"), F.col("hits").alias("p_hits")
    )
    from_reports = _report_run_totals(spark, tables_dir).select(
        "run_id", F.col("n").alias("r_n"), F.col("hits").alias("r_hits")
    )
    joined = runs.join(from_points, "run_id", "left").join(from_reports, "run_id", "left")
    has_points = F.col("p_n").isNotNull()
    has_reports = F.col("r_n").isNotNull()
    source = F.when(has_points, F.lit("points")).when(has_reports, F.lit("reports")).otherwise(F.lit("none"))
    n = F.when(has_points, F.col("p_n")).when(has_reports, F.col("r_n"))
    hits = F.when(has_points, F.col("p_hits")).when(has_reports, F.col("r_hits"))
    return (
        joined.select("run_id", "status", "scale", source.alias("source"), n.alias("n"), hits.alias("hits"))
        .withColumn("estimate", ratio_estimate("hits", "n"))
    )


def best_pi_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One estimate from the trials of all runs, from their kept points or else their accepted reports.

    Runs that drew from the same seed repeat each other's trials, so only the
    longest of them counts (of equally long ones that with the smaller id).
    """
    points = _point_run_totals(spark, tables_dir).select("run_id", "n", "hits", F.lit(0).alias("source"))
    reports = _report_run_totals(spark, tables_dir).select("run_id", "n", "hits", F.lit(1).alias("source"))
    own = points.unionByName(reports).groupBy("run_id").agg(F.min(F.struct("source", "n", "hits")).alias("own"))
    seeds = read_table(spark, tables_dir, RUNS, ["run_id", "draw_mode", "seed"]).filter((F.col("draw_mode") == "keyed") & F.col("seed").isNotNull())
    own = own.select("run_id", "own.n", "own.hits").filter("n > 0").join(seeds.select("run_id", "seed"), "run_id", "left")
    longest = own.filter("seed is not null").groupBy("seed").agg(F.min(F.struct(-F.col("n"), "run_id", "n", "hits")).alias("first"))
    counted = own.filter("seed is null").select("n", "hits").unionByName(longest.select("first.n", "first.hits"))
    total = counted.agg(F.count("*").alias("runs"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n", "hits")))
    std_error = F.when(F.col("n") > 0, F.sqrt(F.lit(PI * (4.0 - PI)) / F.col("n")))
    return total.withColumn("estimate", ratio_estimate("hits", "n")).withColumn("std_error", std_error)


def _error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _point_run_totals(spark, tables_dir).withColumn("source", F.lit("points"))
    reports = _report_run_totals(spark, tables_dir).drop("slices_done").withColumn("source", F.lit("reports"))
    rows = points.unionByName(reports).filter(F.col("n") > 0)
    estimate = ratio_estimate("hits", "n")
    std_error = F.sqrt(F.lit(PI * (4.0 - PI)) / F.col("n").cast("double"))
    return (
        rows.withColumn("estimate", estimate)
        .withColumn("error", F.col("estimate") - F.lit(PI))
        .withColumn("std_error", std_error)
        .withColumn("z", F.col("error") / F.col("std_error"))
    )


def run_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of each run's estimate against pi, its standard error, z score and outlier flag."""
    return _error_rows(spark, tables_dir).select(
        "run_id",
        "source",
        "n",
        "estimate",
        "error",
        "std_error",
        "z",
        (F.abs("z") > OUTLIER_Z).alias("outlier"),
    )


def error_by_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate error per decade of trial count: does it shrink like 1 / sqrt(n)?"""
    rows = _error_rows(spark, tables_dir)
    decade = (F.length(F.col("n").cast("string")) - 1).cast("int")
    return rows.groupBy(decade.alias("decade")).agg(
        F.count("*").alias("runs"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("z") * F.col("z"))).alias("rms_z"),
        F.count_if(F.abs("z") > OUTLIER_Z).alias("outliers"),
    )


def run_durations_by_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and trial throughput of finished runs, per scale."""
    runs = read_table(spark, tables_dir, RUNS, ["status", "scale", "started_at", "finished_at"]).filter(
        (F.col("status") == "finished") & F.col("finished_at").isNotNull()
    )
    seconds = seconds_between("started_at", "finished_at")
    trials = F.col("scale").cast("long") * F.lit(TRIALS_PER_SLICE)
    per_scale = runs.withColumn("seconds", seconds).groupBy("scale").agg(
        F.count("*").alias("runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.sum(trials).alias("trials"),
        F.sum("seconds").alias("total_seconds"),
    )
    return per_scale.select(
        "scale",
        "runs",
        "mean_seconds",
        "max_seconds",
        F.when(F.col("total_seconds") > 0, F.col("trials") / F.col("total_seconds")).alias("trials_per_second"),
    )


__all__ = [
    "best_pi_estimate",
    "error_by_sample_size",
    "run_durations_by_scale",
    "run_error_report",
    "run_summary",
    "runs_by_day_status",
]


# Reference SQL (DuckDB).  Days are UTC dates; run results come from kept
# points (highest attempt per point, copies once, null coordinates left out)
# or from accepted task reports (earliest successful report per slice).
RUNS_BY_DAY_STATUS_SQL = """
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS runs,
  CAST(coalesce(sum(CAST(scale AS BIGINT) * 100000), 0) AS BIGINT) AS trials
FROM pi_runs GROUP BY 1, 2
"""

RUN_SOURCES = """
kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM trial_points)
  QUALIFY rank() OVER (PARTITION BY run_id, point_id ORDER BY attempt DESC) = 1
),
point_totals AS (
  SELECT run_id, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n,
    CAST(coalesce(sum(CAST(x * x + y * y < 1.0 AS INTEGER)), 0) AS BIGINT) AS hits
  FROM kept GROUP BY run_id
),
accepted AS (
  SELECT * FROM task_reports
  WHERE state = 'success' AND n IS NOT NULL AND hits IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, slice ORDER BY reported_at, report_id) = 1
),
report_totals AS (
  SELECT run_id, CAST(sum(n) AS BIGINT) AS n, CAST(sum(hits) AS BIGINT) AS hits FROM accepted GROUP BY run_id
),
error_rows AS (
  SELECT run_id, source, n, estimate, estimate - pi() AS error, sqrt(pi() * (4 - pi()) / n) AS std_error,
    (estimate - pi()) / sqrt(pi() * (4 - pi()) / n) AS z
  FROM (
    SELECT run_id, 'points' AS source, n, 4.0::DOUBLE * hits / n AS estimate FROM point_totals WHERE n > 0
    UNION ALL
    SELECT run_id, 'reports' AS source, n, 4.0::DOUBLE * hits / n AS estimate FROM report_totals WHERE n > 0
  )
)
"""

RUN_SUMMARY_SQL = "WITH" + RUN_SOURCES + """
SELECT r.run_id, r.status, r.scale,
  CASE WHEN p.run_id IS NOT NULL THEN 'points' WHEN t.run_id IS NOT NULL THEN 'reports' ELSE 'none' END AS source,
  CASE WHEN p.run_id IS NOT NULL THEN p.n ELSE t.n END AS n,
  CASE WHEN p.run_id IS NOT NULL THEN p.hits ELSE t.hits END AS hits,
  CASE WHEN p.run_id IS NOT NULL THEN (CASE WHEN p.n <> 0 THEN 4.0::DOUBLE * p.hits / p.n END)
       ELSE (CASE WHEN t.n <> 0 THEN 4.0::DOUBLE * t.hits / t.n END) END AS estimate
FROM pi_runs r LEFT JOIN point_totals p ON p.run_id = r.run_id LEFT JOIN report_totals t ON t.run_id = r.run_id
"""

RUN_ERROR_REPORT_SQL = "WITH" + RUN_SOURCES + """
SELECT run_id, source, n, estimate, error, std_error, z, abs(z) > 6 AS outlier FROM error_rows
"""

ERROR_BY_SAMPLE_SIZE_SQL = "WITH" + RUN_SOURCES + """
SELECT CAST(length(CAST(n AS VARCHAR)) - 1 AS INTEGER) AS decade, count(*) AS runs,
  avg(abs(error)) AS mean_abs_error, sqrt(avg(z * z)) AS rms_z, count(*) FILTER (WHERE abs(z) > 6) AS outliers
FROM error_rows GROUP BY 1
"""

RUN_DURATIONS_BY_SCALE_SQL = """
WITH f AS (
  SELECT scale, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds
  FROM pi_runs WHERE status = 'finished' AND finished_at IS NOT NULL
)
SELECT scale, count(*) AS runs, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
  CASE WHEN sum(seconds) > 0 THEN sum(CAST(scale AS BIGINT) * 100000) / sum(seconds) END AS trials_per_second
FROM f GROUP BY scale
"""

BEST_PI_ESTIMATE_SQL = "WITH" + KEPT_POINTS + "," + ACCEPTED + """,
own AS (
  SELECT run_id, sum(counted) AS n, sum(hit) AS hits FROM scored GROUP BY run_id
  UNION ALL
  SELECT run_id, n, hits FROM totals WHERE run_id NOT IN (SELECT run_id FROM trial_points)
),
counted AS (
  SELECT o.n, o.hits FROM own o LEFT JOIN pi_runs r ON r.run_id = o.run_id
  WHERE o.n > 0
  QUALIFY r.draw_mode IS DISTINCT FROM 'keyed' OR r.seed IS NULL
    OR row_number() OVER (PARTITION BY r.draw_mode, r.seed ORDER BY o.n DESC, o.run_id) = 1
)
SELECT count(*) AS runs, CAST(coalesce(sum(n), 0) AS BIGINT) AS n, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
  4.0::DOUBLE * sum(hits) / sum(n) AS estimate, sqrt(pi() * (4 - pi()) / sum(n)) AS std_error
FROM counted
"""
