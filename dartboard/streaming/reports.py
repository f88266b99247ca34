"""Live run totals from streaming task reports.

The earliest success with counts is a slice's accepted report, ties to the
smaller report_id.  Each micro-batch is compared with the reports stored for
the same slices: an earlier report that arrives late replaces the kept one;
re-sent and later speculative reports change nothing.  Changes are appended,
and the totals of a run are the sum of its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dartboard.plans.reports import RunTotals
from dartboard.sources.tables import REPORTS
from dartboard.streaming.common import job_root, read_stream, run_to_end


def stream_task_report_merge(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None
) -> DataFrame:
    """Upsert per-run totals (slices_done, n, hits, estimate) as task reports arrive."""
    root = job_root(spark, "stream_task_report_merge", out_dir)
    totals = RunTotals(spark, root)
    reports = read_stream(spark, tables_dir, REPORTS, source)
    run_to_end(reports.writeStream.foreachBatch(totals.merge), f"{root}/checkpoint")
    return totals.read()


# Reference SQL (DuckDB) for the final result once every report has arrived.
STREAM_TASK_REPORT_MERGE_SQL = """
WITH accepted AS (
  SELECT * FROM task_reports
  WHERE state = 'success' AND n IS NOT NULL AND hits IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, slice ORDER BY reported_at, report_id) = 1
)
SELECT run_id, CAST(count(*) AS INTEGER) AS slices_done, CAST(sum(n) AS BIGINT) AS n, CAST(sum(hits) AS BIGINT) AS hits,
  CASE WHEN sum(n) <> 0 THEN 4.0::DOUBLE * sum(hits) / sum(n) END AS estimate
FROM accepted GROUP BY run_id
"""
