"""Live handling of the request log: validation, serving and per-minute load.

A line delivered twice is an identical copy, so both copies bear the same
times.  What has been handled is kept by UTC day, and each micro-batch leaves
out the requests that its own days already have.  No line is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.requests import ESTIMATE_PATHS, OK, route, with_scale_check
from dartboard.functions.times import MICROS_PER_MINUTE, utc_date
from dartboard.operators.trials import serve_scales
from dartboard.plans.requests import VALIDATE_SCALE_REQUESTS_SQL
from dartboard.sources.batches import BatchLog
from dartboard.sources.tables import REQUESTS
from dartboard.streaming.common import batch_seed, job_root, read_stream, run_to_end

VALIDATED_SCHEMA = "request_id long, scale int, reason string, day date"
RESPONSE_SCHEMA = "request_id long, scale int, n long, hits long, estimate double, message string, day date"
COUNTED_SCHEMA = "request_id long, minute long, route string, day date"


def unhandled(handled: BatchLog, batch: DataFrame, batch_id: int, key: str = "request_id") -> DataFrame:
    """Distinct rows of the batch whose ``key`` no earlier batch has handled."""
    earlier = handled.read_parts(batch, before=batch_id).select(key)
    return batch.distinct().join(earlier, key, "left_anti").select(*batch.columns)


def _checked(spark: SparkSession, tables_dir: str, source: str | None) -> DataFrame:
    lines = read_stream(spark, tables_dir, REQUESTS, source).filter(F.col("path").isin(*ESTIMATE_PATHS))
    return with_scale_check(lines).select("request_id", "scale", "reason", utc_date("logged_at").alias("day"))


def stream_request_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Validate /sparkpi lines as they arrive; good ones pass on, bad ones go to quarantine."""
    root = job_root(spark, "stream_request_validation", out_dir)
    validated = BatchLog(spark, f"{root}/validated", VALIDATED_SCHEMA, part="day")
    quarantine = BatchLog(spark, f"{root}/quarantine", VALIDATED_SCHEMA)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        written = validated.write(unhandled(validated, batch, batch_id), batch_id)
        quarantine.write(written.filter(F.col("reason") != OK), batch_id)

    run_to_end(_checked(spark, tables_dir, source).writeStream.foreachBatch(route_batch), f"{root}/checkpoint")
    return validated.read().drop("day")


def stream_serve_requests(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Answer each valid pi request once as it arrives, with a fresh estimate."""
    root = job_root(spark, "stream_serve_requests", out_dir)
    responses = BatchLog(spark, f"{root}/responses", RESPONSE_SCHEMA, part="day")

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        new = unhandled(responses, batch, batch_id).persist()
        answered = serve_scales(new.select("request_id", "scale"), call_seed=batch_seed(root, batch_id))
        answered = answered.select("request_id", "scale", "n", "hits", "estimate", "message")
        responses.write(answered.join(new.select("request_id", "day"), "request_id"), batch_id)
        new.unpersist()

    valid = _checked(spark, tables_dir, source).filter(F.col("reason") == OK).select("request_id", "scale", "day")
    run_to_end(valid.writeStream.foreachBatch(serve_batch), f"{root}/checkpoint")
    return responses.read().drop("day")


def stream_requests_by_minute(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Distinct requests per UTC minute of receipt and route, however late their lines come."""
    root = job_root(spark, "stream_requests_by_minute", out_dir)
    counted = BatchLog(spark, f"{root}/counted", COUNTED_SCHEMA, part="day")
    minute = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE)
    lines = read_stream(spark, tables_dir, REQUESTS, source).select(
        "request_id", minute.cast("long").alias("minute"), route("path").alias("route"), utc_date("received_at").alias("day")
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        counted.write(unhandled(counted, batch, batch_id), batch_id)

    run_to_end(lines.writeStream.foreachBatch(count), f"{root}/checkpoint")
    totals = counted.read().groupBy("minute", "route").agg(F.count("*").alias("requests"))
    return totals.select(F.timestamp_micros("minute").alias("minute"), "route", "requests")


# Reference SQL (DuckDB) for the final results once every line has arrived.
STREAM_REQUEST_VALIDATION_SQL = VALIDATE_SCALE_REQUESTS_SQL.replace(
    "SELECT request_id, scale_param, scale, reason FROM checked", "SELECT request_id, scale, reason FROM checked"
)

STREAM_REQUESTS_BY_MINUTE_SQL = """
SELECT date_trunc('minute', received_at AT TIME ZONE 'UTC') AS minute,
  CASE WHEN path IN ('/sparkpi', '/sparkpi/') THEN 'sparkpi' WHEN path = '/' THEN 'banner' ELSE 'not_found' END AS route,
  count(DISTINCT request_id) AS requests
FROM pi_requests GROUP BY 1, 2
"""
