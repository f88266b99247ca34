"""Live matching of pi requests with the runs they start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.requests import ESTIMATE_PATHS, OK, with_scale_check
from dartboard.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date
from dartboard.plans.requests import scale_check_sql
from dartboard.sources.batches import BatchLog
from dartboard.sources.tables import REQUESTS, RUNS
from dartboard.streaming.common import job_root, read_stream, run_to_end
from dartboard.streaming.requests import unhandled

# A run answers a request if it starts at most this much later.
LONGEST_WAIT = 10 * MICROS_PER_MINUTE

EVENT_SCHEMA = "request_id long, run_id long, at long, day date"
MATCH_SCHEMA = "request_id long, run_id long, wait_seconds double"


def _matches(requests: DataFrame, runs: DataFrame) -> DataFrame:
    wait = F.col("run.at") - F.col("request.at")
    pairs = requests.alias("request").join(runs.alias("run"), "request_id").filter(wait.between(0, LONGEST_WAIT))
    return pairs.select("request_id", "run.run_id", (wait / F.lit(float(MICROS_PER_SECOND))).alias("wait_seconds"))


def _beside(rows: DataFrame, days: int) -> DataFrame:
    """The days of ``rows`` and those ``days`` after them, where partners can lie."""
    return rows.select(F.explode(F.array("day", F.date_add("day", days))).alias("day"))


def stream_request_run_match(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None, runs_source: str | None = None
) -> DataFrame:
    """Each valid pi request with the runs that started within ten minutes of it; null where none did.

    Requests and runs are one stream, and either may come first.  Each batch
    is matched within itself and with what earlier batches stored for the same and the neighbouring day,
    and its matches are appended.  A request without a match stays open,
    however late its run arrives.
    """
    root = job_root(spark, "stream_request_run_match", out_dir)
    requests = BatchLog(spark, f"{root}/requests", EVENT_SCHEMA, part="day")
    runs = BatchLog(spark, f"{root}/runs", EVENT_SCHEMA, part="day")
    matches = BatchLog(spark, f"{root}/matches", MATCH_SCHEMA)

    def match(batch: DataFrame, batch_id: int) -> None:
        new_requests = requests.write(unhandled(requests, batch.filter("run_id is null"), batch_id), batch_id)
        new_runs = runs.write(unhandled(runs, batch.filter("run_id is not null"), batch_id, key="run_id"), batch_id)
        old_runs = runs.read_parts(_beside(new_requests, 1), before=batch_id)
        old_requests = requests.read_parts(_beside(new_runs, -1), before=batch_id)
        found = _matches(new_requests, new_runs.unionByName(old_runs)).unionByName(_matches(old_requests, new_runs))
        matches.write(found, batch_id)

    lines = read_stream(spark, tables_dir, REQUESTS, source).filter(F.col("path").isin(*ESTIMATE_PATHS))
    valid = with_scale_check(lines).filter(F.col("reason") == OK)
    valid = valid.select("request_id", F.lit(None).cast("long").alias("run_id"), F.unix_micros("received_at").alias("at"), utc_date("received_at").alias("day"))
    started = read_stream(spark, tables_dir, RUNS, runs_source).filter("request_id is not null")
    started = started.select("request_id", "run_id", F.unix_micros("started_at").alias("at"), utc_date("started_at").alias("day"))
    run_to_end(valid.unionByName(started).writeStream.foreachBatch(match), f"{root}/checkpoint")
    return requests.read().select("request_id").join(matches.read(), "request_id", "left")


# Reference SQL (DuckDB) for the final result once every row has arrived.
STREAM_REQUEST_RUN_MATCH_SQL = "WITH" + scale_check_sql() + """
SELECT c.request_id, r.run_id, (epoch_us(r.started_at) - epoch_us(c.received_at)) / 1e6 AS wait_seconds
FROM checked c LEFT JOIN pi_runs r ON r.request_id = c.request_id
  AND r.started_at BETWEEN c.received_at AND c.received_at + INTERVAL 10 MINUTE
WHERE c.outcome = 'ok'
"""
