"""How requests could be served: from earlier answers, or in turn on one cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from dartboard.operators.ranking import running
from dartboard.plans.requests import scale_check_sql, valid_requests
from dartboard.sources.tables import RUNS, read_table

# Time that one slice takes on the forecast's cluster.
SECONDS_PER_SLICE = 5


def _hour(at: str):
    return F.floor(F.col(at) / F.lit(MICROS_PER_HOUR)).alias("hour")


def reusable_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run of the same scale that had finished before each valid request came in.

    Requests and finished runs of a scale are put in one order of time, in
    which each request looks back.  Most requests ask for the same few scales, so a
    scale is cut into hours and the latest run is carried from one to the next.
    """
    requests = valid_requests(spark, tables_dir, ["received_at"]).select("request_id", "scale", F.unix_micros("received_at").alias("at"))
    runs = read_table(spark, tables_dir, RUNS, ["run_id", "scale", "status", "finished_at"])
    runs = runs.filter((F.col("status") == "finished") & F.col("finished_at").isNotNull())
    runs = runs.select("scale", F.unix_micros("finished_at").alias("at"), "run_id")
    # A run that ends in the same microsecond is not an earlier one: requests go first.
    events = requests.withColumns({"is_run": F.lit(False), "run": F.lit(None).cast("struct<at:bigint,run_id:bigint>")}).unionByName(
        runs.select(F.lit(None).cast("long").alias("request_id"), "scale", "at", F.lit(True).alias("is_run"), F.struct("at", "run_id").alias("run"))
    )
    found = running(events.select("*", _hour("at")), ["scale"], "hour", ["at", "is_run"], "run", "latest", how=F.max)
    age = (F.col("at") - F.col("latest.at")) / F.lit(float(MICROS_PER_SECOND))
    return found.filter("not is_run").select("request_id", "scale", "latest.run_id", age.alias("age_seconds"))


def request_queue_forecast(spark: SparkSession, tables_dir: str, seconds_per_slice: int = SECONDS_PER_SLICE) -> DataFrame:
    """When each valid request would start and end on a cluster that serves one at a time, in order of receipt.

    With S the running sum of service times, a request ends at S plus the
    largest value, over it and all earlier requests, of the time it came in less the S
    before it.  Both run over hours whose results are carried on, so no task needs the whole
    log.
    """
    cost = F.col("scale").cast("long") * F.lit(seconds_per_slice * MICROS_PER_SECOND)
    requests = valid_requests(spark, tables_dir, ["received_at"]).select("request_id", "scale", F.unix_micros("received_at").alias("at"), cost.alias("cost"))
    order = ["at", "request_id"]
    served = running(requests.select("*", _hour("at")), [], "hour", order, "cost", "spent")
    served = served.withColumn("free", F.col("at") - F.col("spent") + F.col("cost"))
    served = running(served, [], "hour", order, "free", "latest", how=F.max).withColumn("ends", F.col("spent") + F.col("latest"))
    starts = F.col("ends") - F.col("cost")
    return served.select(
        "request_id",
        "scale",
        F.timestamp_micros(starts).alias("starts_at"),
        F.timestamp_micros("ends").alias("ends_at"),
        ((starts - F.col("at")) / F.lit(float(MICROS_PER_SECOND))).alias("wait_seconds"),
    )


__all__ = ["request_queue_forecast", "reusable_answers"]


# Reference SQL (DuckDB).
REUSABLE_ANSWERS_SQL = "WITH" + scale_check_sql() + """
SELECT c.request_id, c.scale, r.run_id, (epoch_us(c.received_at) - epoch_us(r.finished_at)) / 1e6 AS age_seconds
FROM checked c LEFT JOIN LATERAL (
  SELECT run_id, finished_at FROM pi_runs p
  WHERE p.status = 'finished' AND p.scale = c.scale AND p.finished_at < c.received_at
  ORDER BY finished_at DESC, run_id DESC LIMIT 1
) r ON true
WHERE c.outcome = 'ok'
"""

# Each request in turn, as the cluster would take them.
REQUEST_QUEUE_FORECAST_SQL = "WITH RECURSIVE" + scale_check_sql() + """,
numbered AS MATERIALIZED (
  SELECT request_id, scale, epoch_us(received_at) AS came, scale * 5000000::BIGINT AS cost,
    row_number() OVER (ORDER BY received_at, request_id) AS i
  FROM checked WHERE outcome = 'ok'
),
served(request_id, scale, came, cost, i, starts) AS (
  SELECT *, came FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.*, greatest(n.came, s.starts + s.cost) FROM served s JOIN numbered n ON n.i = s.i + 1
)
SELECT request_id, scale, make_timestamptz(starts) AS starts_at, make_timestamptz(starts + cost) AS ends_at,
  (starts - came) / 1e6 AS wait_seconds
FROM served
"""
