"""Live per-run estimates from streaming trial points.

Retried slices send their points again under a higher attempt, copies
arrive twice, and rows can be days late.  Each micro-batch is reduced to the
attempt that counts for every (run_id, point_id) and compared with what
earlier batches stored for the same points: a newer attempt takes back the old
contribution and adds its own.  The changes are summed per run and hour and
appended; the totals are the sum of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.numbers import PI, hit_flag, ratio_estimate
from dartboard.functions.times import MICROS_PER_HOUR
from dartboard.operators.cleaning import latest_of_batch
from dartboard.operators.ranking import rank_within_run
from dartboard.sources.batches import BatchLog, in_buckets, record_changes, run_changes, run_state
from dartboard.sources.tables import POINTS
from dartboard.streaming.common import job_root, read_stream, run_to_end

STATE_SCHEMA = "run_id long, point_id long, attempt int, window long, counted int, hit int, bucket int"
ALERT_SCHEMA = "run_id long, n long, max_abs_z double, alert boolean, alert_n long, alert_estimate double, batch long"
# Standard errors from pi at which a running estimate is flagged.
ALERT_Z = 6.0
CHANGE_SCHEMA = "run_id long, window long, kept long, n long, hits long"


def _flagged(points: DataFrame) -> DataFrame:
    hour = F.floor(F.unix_micros("drawn_at") / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return points.select(
        "run_id",
        "point_id",
        "attempt",
        hour.cast("long").alias("window"),
        (F.col("x").isNotNull() & F.col("y").isNotNull()).cast("int").alias("counted"),
        F.coalesce(hit_flag("x", "y"), F.lit(0)).alias("hit"),
    )


def _latest(rows: DataFrame) -> DataFrame:
    return latest_of_batch(rows, columns=("window", "counted", "hit"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id", "window").agg(
        F.sum("sign").alias("kept"),
        F.sum(F.col("sign") * F.col("counted")).alias("n"),
        F.sum(F.col("sign") * F.col("hit")).alias("hits"),
    )


def _totals(spark: SparkSession, tables_dir: str, job: str, keys, out_dir, source) -> DataFrame:
    root = job_root(spark, job, out_dir)
    state = run_state(spark, f"{root}/points", STATE_SCHEMA, _latest)
    changes = run_changes(spark, f"{root}/changes", CHANGE_SCHEMA, ["run_id", "window"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        record_changes(state, changes, batch, batch_id, ("run_id", "point_id"), _latest, _summed)

    run_to_end(_flagged(read_stream(spark, tables_dir, POINTS, source)).writeStream.foreachBatch(merge), f"{root}/checkpoint")
    summed = changes.read().groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("kept", "n", "hits")))
    return summed.filter(F.col("kept") > 0).withColumn("estimate", ratio_estimate("hits", "n"))


def stream_run_estimates(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Per-run n, hits and estimate kept current while trial points stream in."""
    totals = _totals(spark, tables_dir, "stream_run_estimates", ("run_id",), out_dir, source)
    return totals.select("run_id", "n", "hits", "estimate")


def stream_windowed_estimates(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Per-run, per-UTC-hour (by draw time) n, hits and estimate; late rows are never dropped."""
    totals = _totals(spark, tables_dir, "stream_windowed_estimates", ("run_id", "window"), out_dir, source)
    return totals.select("run_id", F.timestamp_micros("window").alias("window_start"), "n", "hits", "estimate")


def convergence_alerts(points: DataFrame) -> DataFrame:
    """Per run: the largest distance of its running estimate from pi in standard errors, and the first beyond ``ALERT_Z``.

    ``points`` has run_id, point_id and hit for the trials that count.
    """
    k = F.col("rank")
    estimate = ratio_estimate("cum_value", "rank")
    z = F.abs(estimate - F.lit(PI)) / F.sqrt(F.lit(PI * (4 - PI)) / k)
    steps = rank_within_run(points, value="hit").select("run_id", k, estimate.alias("estimate"), z.alias("z"))
    beyond = F.when(F.col("z") > ALERT_Z, F.col("rank"))
    return steps.groupBy("run_id").agg(
        F.max("rank").alias("n"),
        F.max("z").alias("max_abs_z"),
        (F.max("z") > ALERT_Z).alias("alert"),
        F.min(beyond).alias("alert_n"),
        F.min_by("estimate", beyond).alias("alert_estimate"),
    )


def stream_convergence_alerts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Flag runs whose running estimate leaves the 6-sigma band around pi, revised as late and retried points arrive."""
    root = job_root(spark, "stream_convergence_alerts", out_dir)
    state = run_state(spark, f"{root}/points", STATE_SCHEMA, _latest)
    alerts = BatchLog(spark, f"{root}/alerts", ALERT_SCHEMA)

    def revise(batch: DataFrame, batch_id: int) -> None:
        new = state.write(in_buckets(_latest(batch)), batch_id)
        touched = new.select("run_id").distinct()
        rows = state.read_parts(new, before=batch_id).join(touched, "run_id", "left_semi").unionByName(new)
        kept = _latest(rows).filter("counted = 1")
        found = touched.join(convergence_alerts(kept.select("run_id", "point_id", "hit")), "run_id", "left")
        alerts.write(found.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    run_to_end(_flagged(read_stream(spark, tables_dir, POINTS, source)).writeStream.foreachBatch(revise), f"{root}/checkpoint")
    columns = ("n", "max_abs_z", "alert", "alert_n", "alert_estimate")
    last = alerts.read().groupBy("run_id").agg(F.max_by(F.struct(*columns), "batch").alias("last"))
    return last.select("run_id", "last.*").filter(F.col("n") >= 1)


# Reference SQL (DuckDB) for the final results once every row has arrived.
STREAM_RUN_ESTIMATES_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM trial_points)
  QUALIFY rank() OVER (PARTITION BY run_id, point_id ORDER BY attempt DESC) = 1
)
SELECT run_id, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n,
  CAST(coalesce(sum(CAST(x * x + y * y < 1.0 AS INTEGER)), 0) AS BIGINT) AS hits,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) <> 0
    THEN 4.0::DOUBLE * coalesce(sum(CAST(x * x + y * y < 1.0 AS INTEGER)), 0)
      / count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS estimate
FROM kept GROUP BY run_id
"""

STREAM_WINDOWED_ESTIMATES_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM trial_points)
  QUALIFY rank() OVER (PARTITION BY run_id, point_id ORDER BY attempt DESC) = 1
),
w AS (
  SELECT run_id, date_trunc('hour', drawn_at AT TIME ZONE 'UTC') AS window_start,
    CAST(x IS NOT NULL AND y IS NOT NULL AS INTEGER) AS counted, coalesce(CAST(x * x + y * y < 1.0 AS INTEGER), 0) AS hit
  FROM kept
)
SELECT run_id, window_start, CAST(sum(counted) AS BIGINT) AS n, CAST(sum(hit) AS BIGINT) AS hits,
  CASE WHEN sum(counted) <> 0 THEN 4.0::DOUBLE * sum(hit) / sum(counted) END AS estimate
FROM w GROUP BY run_id, window_start
"""

STREAM_CONVERGENCE_ALERTS_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT DISTINCT * FROM trial_points)
  QUALIFY rank() OVER (PARTITION BY run_id, point_id ORDER BY attempt DESC) = 1
),
steps AS (
  SELECT run_id, row_number() OVER w AS k, 4.0::DOUBLE * sum(CAST(x * x + y * y < 1.0 AS INTEGER)) OVER w / row_number() OVER w AS estimate
  FROM kept WHERE x IS NOT NULL AND y IS NOT NULL
  WINDOW w AS (PARTITION BY run_id ORDER BY point_id ROWS UNBOUNDED PRECEDING)
),
scored AS (SELECT *, abs(estimate - pi()) / sqrt(pi() * (4 - pi()) / k) AS z FROM steps)
SELECT run_id, max(k) AS n, max(z) AS max_abs_z, max(z) > 6 AS alert,
  min(k) FILTER (WHERE z > 6) AS alert_n, arg_min(estimate, k) FILTER (WHERE z > 6) AS alert_estimate
FROM scored GROUP BY run_id
"""
