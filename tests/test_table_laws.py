"""Laws of the jobs that write tables: idempotence and conservation of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from dartboard.operators.cleaning import latest_attempts
from dartboard.plans import reports
from dartboard.sources.tables import REPORTS, read_table
from tests.conftest import assert_same_rows, tables_dir


def test_report_merge_is_idempotent_and_order_free(spark, out_dir):
    reported = read_table(spark, tables_dir("odd"), REPORTS)
    middle = F.lit("2026-10-15").cast("timestamp")
    early, late = reported.filter(F.col("reported_at") < middle), reported.filter(F.col("reported_at") >= middle)
    once = reports.RunTotals(spark, f"{out_dir}/once")
    once.merge(reported, 1)
    expected = once.read().collect()
    assert len(expected) > 10

    parts = reports.RunTotals(spark, f"{out_dir}/parts")
    parts.merge(late, 1)
    files = set(glob.glob(f"{out_dir}/parts/**/*.parquet", recursive=True))
    stamps = {f: os.stat(f).st_mtime_ns for f in files}
    for batch, rows in ((2, early), (2, early), (3, late), (4, reported)):
        parts.merge(rows, batch)
        if batch > 1:
            assert_same_rows(parts.read().collect(), expected, once.read().columns)
    # What was written before stays as it was.
    assert {f: os.stat(f).st_mtime_ns for f in files} == stamps


def test_late_report_replaces_the_kept_one(spark, out_dir):
    schema = "run_id long, slice int, state string, reported_at timestamp, report_id long, n long, hits long"
    day = [dt.datetime(2026, 9, d, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    batches = [
        [(1, 0, "success", day[2], 10, 100, 70), (1, 1, "failed", day[0], 11, None, None)],
        # An earlier report of the same slice, a tie that the smaller id wins, and a new run.
        [(1, 0, "success", day[1], 12, 100, 80), (1, 0, "success", day[1], 9, 100, 90), (2, 0, "success", day[3], 13, 0, 0)],
        [(1, 0, "success", day[3], 1, 100, 10), (1, 1, "success", day[3], 14, 100, 75)],
    ]
    totals = reports.RunTotals(spark, out_dir)
    expected = [[(1, 1, 100, 70, 2.8)], [(1, 1, 100, 90, 3.6), (2, 1, 0, 0, None)], [(1, 2, 200, 165, 3.3), (2, 1, 0, 0, None)]]
    for number, (batch, result) in enumerate(zip(batches, expected)):
        totals.merge(spark.createDataFrame(batch, schema), number)
        assert sorted(map(tuple, totals.read().collect())) == result
