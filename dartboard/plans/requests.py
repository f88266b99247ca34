"""Jobs over the service's HTTP request log.

The log shipper sometimes delivers a line twice; copies are identical, so a
request counts once per request_id.  Only ``/sparkpi`` and ``/sparkpi/``
reach the estimate handler, and their ``scale`` text must pass the scale
check before any trial runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.numbers import ratio_estimate, with_answer_message
from dartboard.functions.requests import ESTIMATE_PATHS, OK, non_ascii_digits, route, with_scale_check
from dartboard.functions.times import MICROS_PER_HOUR, seconds_between, utc_date, utc_floor
from dartboard.operators.trials import fresh_slice_hits, serve_scales
from dartboard.sources.sinks import job_output_path, write_table
from dartboard.sources.tables import REQUESTS, RUNS, read_table
from dartboard.sources.trials import TRIALS_PER_SLICE

# Relative standard deviation asked of the approximate distinct count.
CLIENT_COUNT_RSD = 0.01


def _distinct_requests(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    cols = ["request_id", *[c for c in columns if c != "request_id"]]
    # Lines with one request_id are identical copies, so distinct rows are
    # distinct requests; grouping on the columns keeps a hash aggregate.
    return read_table(spark, tables_dir, REQUESTS, cols).distinct()


def _estimate_requests(spark: SparkSession, tables_dir: str, columns=()) -> DataFrame:
    """Distinct requests to the estimate paths, with ``scale`` and ``reason``."""
    rows = _distinct_requests(spark, tables_dir, ["path", "scale_param", *columns]).filter(
        F.col("path").isin(*ESTIMATE_PATHS)
    )
    return with_scale_check(rows)


def valid_requests(spark: SparkSession, tables_dir: str, columns=()) -> DataFrame:
    """Distinct requests to the estimate paths whose scale passes the check."""
    return _estimate_requests(spark, tables_dir, columns).filter(F.col("reason") == OK)


def validate_scale_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scale check of every distinct /sparkpi request; rejected ones go to a quarantine table."""
    checked = _estimate_requests(spark, tables_dir).select("request_id", "scale_param", "scale", "reason")
    checked = write_table(checked, job_output_path(spark, "checked_requests", out_dir))
    write_table(checked.filter(F.col("reason") != OK), job_output_path(spark, "rejected_requests", out_dir))
    return checked


def dedupe_request_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the request log without the lines delivered twice."""
    log = read_table(spark, tables_dir, REQUESTS)
    return write_table(log.distinct(), job_output_path(spark, "dedupe_request_log", out_dir))


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _distinct_requests(spark, tables_dir, ["received_at", "client_id", "path", "scale_param"])
    checked = with_scale_check(rows)
    r = route("path")
    outcome = F.when(r == "sparkpi", F.col("reason")).otherwise(r)
    return checked.withColumn("route", r).withColumn("outcome", outcome)


def requests_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per UTC hour and outcome (scale check result, banner or not_found)."""
    rows = _outcomes(spark, tables_dir)
    return rows.groupBy(utc_floor("received_at", MICROS_PER_HOUR).alias("hour"), "outcome").agg(
        F.count("*").alias("requests")
    )


def trial_demand_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pi requests per UTC day, the trials they ask for and the largest scale."""
    valid = valid_requests(spark, tables_dir, ["received_at"])
    return valid.groupBy(utc_date("received_at").alias("day")).agg(
        F.count("*").alias("valid_requests"),
        F.sum(F.col("scale").cast("long") * F.lit(TRIALS_PER_SLICE)).cast("long").alias("trials"),
        F.max("scale").alias("max_scale"),
    )


def client_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, served and rejected pi requests, trials asked for."""
    rows = _outcomes(spark, tables_dir)
    is_pi = F.col("route") == "sparkpi"
    served = is_pi & (F.col("reason") == OK)
    trials = F.when(served, F.col("scale").cast("long") * F.lit(TRIALS_PER_SLICE)).otherwise(F.lit(0))
    return rows.groupBy("client_id").agg(
        F.count("*").alias("requests"),
        F.count_if(served).alias("served"),
        F.count_if(is_pi & (F.col("reason") != OK)).alias("rejected"),
        F.sum(trials).cast("long").alias("trials"),
    )


def request_run_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid pi request with the runs it started, its first run and the wait for it."""
    valid = valid_requests(spark, tables_dir, ["received_at"]).select("request_id", "received_at")
    runs = read_table(spark, tables_dir, RUNS, ["run_id", "request_id", "started_at", "status"]).filter(
        F.col("request_id").isNotNull()
    )
    per_request = runs.groupBy("request_id").agg(
        F.count("*").alias("runs"), F.min(F.struct("started_at", "run_id", "status")).alias("first")
    )
    wait = seconds_between("received_at", "first.started_at")
    return valid.join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.col("first.run_id").alias("first_run_id"),
        wait.alias("wait_seconds"),
        F.col("first.status").alias("first_status"),
    )


def approx_distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact distinct requests and approximate distinct clients (HyperLogLog++)."""
    log = read_table(spark, tables_dir, REQUESTS, ["request_id", "received_at", "client_id"])
    by_day = log.withColumn("day", utc_date("received_at")).groupBy("day")
    # Apart: together, Spark would keep a sketch for every request.
    requests = by_day.agg(F.count_distinct("request_id").alias("requests"))
    clients = by_day.agg(F.approx_count_distinct("client_id", CLIENT_COUNT_RSD).alias("clients"))
    return requests.join(clients, "day")


def _served_request(spark: SparkSession, tables_dir: str, request_id: int | None):
    """``request_id, scale, reason`` of the request to serve, or None; by default the earliest valid one."""
    lines = with_scale_check(read_table(spark, tables_dir, REQUESTS, ["request_id", "received_at", "path", "scale_param"]))
    if request_id is None:
        lines = lines.filter(F.col("path").isin(*ESTIMATE_PATHS) & (F.col("reason") == OK))
    else:
        lines = lines.filter(F.col("request_id") == F.lit(request_id))
    return lines.agg(F.min(F.struct("received_at", "request_id", "scale", "reason")).alias("first")).first()["first"]


def sparkpi_request(spark: SparkSession, tables_dir: str, request_id: int | None = None) -> DataFrame:
    """Serve one logged request: check its scale, then run 100,000 x scale fresh trials.

    Without ``request_id``, the earliest received /sparkpi request whose scale
    passes the check is served.  An unknown request or a rejected scale raises
    ValueError before any trial runs.  The trials run as ``scale`` slices of
    100,000, whose hit counts are summed.
    """
    request = _served_request(spark, tables_dir, request_id)
    if request is None:
        raise ValueError("the request log holds no valid pi request" if request_id is None else f"unknown request_id {request_id}")
    if request["reason"] != OK:
        raise ValueError(f"request {request_id} has an invalid scale: {request['reason']}")
    tasks = min(request["scale"], 4 * spark.sparkContext.defaultParallelism)
    slices = spark.range(0, request["scale"], 1, tasks).select(F.lit(request["request_id"]).alias("key"), F.col("id").alias("slice"))
    total = fresh_slice_hits(slices).agg((F.count("*") * TRIALS_PER_SLICE).alias("n"), F.sum("hits").alias("hits"))
    return with_answer_message(total.withColumn("estimate", ratio_estimate("hits", "n")))


def serve_request_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the log: answer every distinct /sparkpi request with a fresh estimate.

    Rejected requests are written with their reason to a quarantine table,
    and one response row per request to a responses table, which is returned.
    """
    checked = _estimate_requests(spark, tables_dir).select("request_id", "scale", "reason")
    root = job_output_path(spark, "serve_request_log", out_dir)
    write_table(checked.filter(F.col("reason") != OK), f"{root}/rejected")
    answered = serve_scales(checked)
    responses = answered.select("request_id", "scale", "reason", "n", "hits", "estimate", "message")
    return write_table(responses, f"{root}/responses")


def resubmit_failed_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-serve valid pi requests that never got a finished run; write the new responses."""
    valid = valid_requests(spark, tables_dir).select("request_id", "scale")
    finished = read_table(spark, tables_dir, RUNS, ["request_id", "status"]).filter(
        (F.col("status") == "finished") & F.col("request_id").isNotNull()
    )
    candidates = valid.join(finished, "request_id", "left_anti")
    responses = serve_scales(candidates).select("request_id", "scale", "n", "hits", "estimate", "message")
    return write_table(responses, job_output_path(spark, "resubmit_failed_requests", out_dir))


__all__ = [
    "approx_distinct_clients_per_day",
    "client_usage",
    "dedupe_request_log",
    "request_run_link",
    "requests_by_hour",
    "resubmit_failed_requests",
    "serve_request_log",
    "sparkpi_request",
    "scale_check_sql",
    "trial_demand_by_day",
    "valid_requests",
    "validate_scale_requests",
]


def scale_check_sql() -> str:
    """DuckDB CTEs ``uniq`` (one line per request) and ``checked`` (with scale and reason)."""
    src, dst = non_ascii_digits()
    return f"""
uniq AS (SELECT DISTINCT ON (request_id) * FROM pi_requests),
texts AS (
  SELECT *, translate(CASE WHEN scale_param IS NULL OR scale_param = '' THEN '2' ELSE scale_param END,
    '{src}', '{dst}') AS txt
  FROM uniq
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+')
      AND length(ltrim(regexp_replace(txt, '^[+-]', ''), '0')) <= 10
    THEN (CASE WHEN txt LIKE '-%' THEN -1 ELSE 1 END)
      * coalesce(TRY_CAST(nullif(ltrim(regexp_replace(txt, '^[+-]', ''), '0'), '') AS BIGINT), 0)
    END AS val
  FROM texts
),
checked AS (
  SELECT *, CASE WHEN reason = 'ok' THEN CAST(val AS INTEGER) END AS scale,
    CASE WHEN path IN ('/sparkpi', '/sparkpi/') THEN reason WHEN path = '/' THEN 'banner' ELSE 'not_found' END
      AS outcome
  FROM (
    SELECT *, CASE WHEN val IS NULL OR val < -2147483648 OR val > 2147483647 THEN 'not_integer'
      WHEN val <= 0 THEN 'not_positive' WHEN val > 21474 THEN 'too_large' ELSE 'ok' END AS reason
    FROM parsed
  )
)
"""


# Reference SQL (DuckDB), built around the scale check above.
VALIDATE_SCALE_REQUESTS_SQL = "WITH" + scale_check_sql() + """
SELECT request_id, scale_param, scale, reason FROM checked WHERE path IN ('/sparkpi', '/sparkpi/')
"""

DEDUPE_REQUEST_LOG_SQL = "SELECT DISTINCT * FROM pi_requests"

REQUESTS_BY_HOUR_SQL = "WITH" + scale_check_sql() + """
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour, outcome, count(*) AS requests
FROM checked GROUP BY 1, 2
"""

TRIAL_DEMAND_BY_DAY_SQL = "WITH" + scale_check_sql() + """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS valid_requests,
  CAST(sum(CAST(scale AS BIGINT) * 100000) AS BIGINT) AS trials, max(scale) AS max_scale
FROM checked WHERE outcome = 'ok' GROUP BY 1
"""

CLIENT_USAGE_SQL = "WITH" + scale_check_sql() + """
SELECT client_id, count(*) AS requests,
  count(*) FILTER (WHERE outcome = 'ok') AS served,
  count(*) FILTER (WHERE path IN ('/sparkpi', '/sparkpi/') AND outcome <> 'ok') AS rejected,
  CAST(coalesce(sum(CAST(scale AS BIGINT) * 100000) FILTER (WHERE outcome = 'ok'), 0) AS BIGINT) AS trials
FROM checked GROUP BY client_id
"""

REQUEST_RUN_LINK_SQL = "WITH" + scale_check_sql() + """,
per_request AS (
  SELECT request_id, count(*) AS runs, arg_min(run_id, (started_at, run_id)) AS first_run_id,
    arg_min(started_at, (started_at, run_id)) AS first_started, arg_min(status, (started_at, run_id)) AS first_status
  FROM pi_runs WHERE request_id IS NOT NULL GROUP BY request_id
)
SELECT c.request_id, coalesce(p.runs, 0) AS runs, p.first_run_id,
  (epoch_us(p.first_started) - epoch_us(c.received_at)) / 1e6 AS wait_seconds, p.first_status
FROM checked c LEFT JOIN per_request p ON p.request_id = c.request_id
WHERE c.outcome = 'ok'
"""

APPROX_DISTINCT_CLIENTS_PER_DAY_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT request_id) AS requests,
  count(DISTINCT client_id) AS clients
FROM pi_requests GROUP BY 1
"""
