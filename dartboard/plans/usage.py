"""Jobs on what runs cost and held up: load, slow slices, trials per client, repeated draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dartboard.functions.times import MICROS_PER_HOUR, seconds_between, utc_date
from dartboard.operators.cleaning import accepted_reports, latest_attempts, success_reports
from dartboard.sources.tables import POINTS, REPORTS, REQUESTS, RUNS, read_table


def peak_load_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day with a start: the most runs, and the most slices, active at one moment.

    Starts and ends change the load.  It is summed up hour by hour, and within
    each hour from moment to moment, so no task has to order all runs.
    """
    runs = read_table(spark, tables_dir, RUNS, ["started_at", "finished_at", "slices"])
    days = runs.select(utc_date("started_at").alias("day")).distinct()
    active = runs.filter("finished_at is null or finished_at > started_at")

    def changes(rows, at, runs, slices):
        return rows.select(at.cast("long").alias("at"), runs.cast("long").alias("runs"), slices.cast("long").alias("slices"))

    started = changes(active, F.unix_micros("started_at"), F.lit(1), F.col("slices"))
    ended = changes(active.filter("finished_at is not null"), F.unix_micros("finished_at"), F.lit(-1), -F.col("slices"))
    # The load at midnight counts for a day, whether or not anything changes then.
    midnights = changes(days, F.unix_date("day").cast("long") * 24 * MICROS_PER_HOUR, F.lit(0), F.lit(0))
    every = started.unionByName(ended).unionByName(midnights)
    moments = every.groupBy("at").agg(F.sum("runs").alias("runs"), F.sum("slices").alias("slices"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))

    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("runs").alias("runs"), F.sum("slices").alias("slices"))
    before = hours.select("hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("runs", "slices")))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    load = moments.select("hour", *(F.sum(c).over(so_far).alias(c) for c in ("runs", "slices"))).join(before, "hour")
    peaks = load.groupBy(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")).agg(
        F.max(F.col("runs") + F.col("runs_before")).alias("peak_runs"),
        F.max(F.col("slices") + F.col("slices_before")).alias("peak_slices"),
    )
    return peaks.join(days, "day", "left_semi")


def slowest_slice_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: how long its slices took to report, and which one came last."""
    reports = read_table(spark, tables_dir, REPORTS)
    runs = read_table(spark, tables_dir, RUNS, ["run_id", "started_at"])
    accepted = accepted_reports(reports, extra=["attempt"]).join(runs, "run_id")
    delays = accepted.withColumn("seconds", seconds_between("started_at", "reported_at")).withColumn("earlier", -F.col("slice"))
    per_run = delays.groupBy("run_id").agg(
        F.count("*").cast("int").alias("slices_done"),
        F.percentile("seconds", F.lit(0.5)).alias("median_seconds"),
        F.max(F.struct("seconds", "earlier", "slice", "attempt")).alias("last"),
    )
    return per_run.select(
        "run_id",
        "slices_done",
        "median_seconds",
        F.col("last.slice").alias("last_slice"),
        F.col("last.seconds").alias("last_seconds"),
        F.col("last.attempt").alias("last_attempt"),
    )


def run_cost_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: the runs its requests started and all trials they drew, retries included.

    Runs that keep their points are counted by them, others by their reports.
    """
    clients = read_table(spark, tables_dir, REQUESTS, ["request_id", "client_id"]).distinct()
    runs = read_table(spark, tables_dir, RUNS, ["run_id", "request_id"]).join(clients, "request_id").select("run_id", "client_id")
    points = read_table(spark, tables_dir, POINTS, ["run_id", "point_id", "attempt"]).distinct()
    drawn = points.groupBy("run_id").agg(F.count("*").alias("drawn"))
    first = F.min(F.struct("reported_at", "report_id", "n")).alias("first")
    reports = success_reports(read_table(spark, tables_dir, REPORTS).withColumn("hits", F.lit(0)))
    reported = reports.groupBy("run_id", "slice", "attempt").agg(first).groupBy("run_id").agg(F.sum("first.n").alias("reported"))
    trials = F.coalesce("drawn", "reported", F.lit(0))
    costs = runs.join(drawn, "run_id", "left").join(reported, "run_id", "left")
    return costs.groupBy("client_id").agg(F.count("*").alias("runs"), F.sum(trials).cast("long").alias("trials"))


def repeated_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: its trials, those whose point another trial drew too, and those that another run drew."""
    points = read_table(spark, tables_dir, POINTS, ["run_id", "point_id", "attempt", "x", "y"])
    kept = latest_attempts(points, columns=("x", "y"), part="part")
    limit = F.lit(float("inf"))
    finite = (F.abs("x") < limit) & (F.abs("y") < limit)
    # Adding zero turns -0.0 into 0.0.
    drawn = kept.filter(finite).select("run_id", "part", (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y"))
    # Counted where they lie first, the trials of a point that comes up very often are few rows when all of them meet.
    counted = drawn.groupBy("run_id", "part", "x", "y").agg(F.count("*").alias("n"))
    same = Window.partitionBy("x", "y").orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one_run = F.first("run_id").over(same).eqNullSafe(F.last("run_id").over(same))
    points = counted.select("run_id", "n", F.sum("n").over(same).alias("all"), one_run.alias("one_run"))
    return points.groupBy("run_id").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("all") > 1, F.col("n")).otherwise(0)).alias("repeated"),
        F.sum(F.when(F.col("one_run"), 0).otherwise(F.col("n"))).alias("shared"),
    )


# Reference SQL (DuckDB) for each job.
PEAK_LOAD_BY_DAY_SQL = """
WITH runs AS (SELECT started_at AT TIME ZONE 'UTC' AS s, finished_at AT TIME ZONE 'UTC' AS e, slices FROM pi_runs),
days AS (SELECT DISTINCT CAST(s AS DATE) AS day FROM runs),
moments AS (
  SELECT day, CAST(day AS TIMESTAMP) AS t FROM days
  UNION SELECT CAST(s AS DATE), s FROM runs
)
SELECT day, max(active) AS peak_runs, CAST(max(slices) AS BIGINT) AS peak_slices FROM (
  SELECT day, t, count(r.s) AS active, coalesce(sum(r.slices), 0) AS slices
  FROM moments LEFT JOIN runs r ON r.s <= t AND (r.e IS NULL OR r.e > t)
  GROUP BY day, t
) GROUP BY day
"""

_ACCEPTED = """
  SELECT * FROM task_reports WHERE state = 'success' AND n IS NOT NULL AND hits IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, slice ORDER BY reported_at, report_id) = 1
"""

SLOWEST_SLICE_PER_RUN_SQL = f"""
WITH delays AS (
  SELECT a.*, date_diff('microsecond', started_at, reported_at) / 1000000.0::DOUBLE AS seconds
  FROM ({_ACCEPTED}) a JOIN pi_runs USING (run_id)
)
SELECT run_id, CAST(count(*) OVER (PARTITION BY run_id) AS INTEGER) AS slices_done,
  median(seconds) OVER (PARTITION BY run_id) AS median_seconds, slice AS last_slice, seconds AS last_seconds, attempt AS last_attempt
FROM delays QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seconds DESC, slice) = 1
"""

RUN_COST_BY_CLIENT_SQL = """
WITH clients AS (SELECT DISTINCT request_id, client_id FROM pi_requests),
drawn AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT run_id, point_id, attempt FROM trial_points) GROUP BY run_id),
reported AS (
  SELECT run_id, sum(n) AS n FROM (
    SELECT * FROM task_reports WHERE state = 'success' AND n IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, slice, attempt ORDER BY reported_at, report_id) = 1
  ) GROUP BY run_id
)
SELECT client_id, count(*) AS runs, CAST(sum(coalesce(drawn.n, reported.n, 0)) AS BIGINT) AS trials
FROM pi_runs JOIN clients USING (request_id) LEFT JOIN drawn USING (run_id) LEFT JOIN reported USING (run_id)
GROUP BY client_id
"""

REPEATED_DRAWS_SQL = """
WITH kept AS (
  SELECT run_id, x + 0.0 AS x, y + 0.0 AS y FROM (SELECT DISTINCT * FROM trial_points)
  QUALIFY rank() OVER (PARTITION BY run_id, point_id ORDER BY attempt DESC) = 1
),
trials AS (SELECT * FROM kept WHERE isfinite(x) AND isfinite(y)),
points AS (SELECT x, y, count(*) AS n, count(DISTINCT run_id) AS runs FROM trials GROUP BY x, y)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE points.n > 1) AS repeated, count(*) FILTER (WHERE runs > 1) AS shared
FROM trials JOIN points USING (x, y) GROUP BY run_id
"""
