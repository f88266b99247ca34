"""Stored batches: each counts once, and folding them together changes no total."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from dartboard.plans.reports import RunTotals, upsert_run_totals
from dartboard.sources import batches
from dartboard.sources.batches import BatchLog

REPORTS = "run_id long, slice int, state string, reported_at timestamp, report_id long, n long, hits long"


def _reports(spark, batch):
    """Batch ``b`` reports slices b to b + 2 of ten runs; the repeated slices come late and don't count."""
    rows = f"select id as run_id, explode(sequence({batch}, {batch} + 2)) as slice from range(10)"
    return spark.sql(
        f"select run_id, slice, 'success' as state, timestamp_seconds({batch}) as reported_at, "
        f"{batch} * 1000L + run_id as report_id, 100L as n, slice + run_id as hits from ({rows})"
    )


def _totals(totals):
    return sorted((r["run_id"], r["slices_done"], r["n"], r["hits"]) for r in totals.read().collect())


@pytest.mark.parametrize("fold_after", [2, 100])
def test_folding_and_replays_keep_totals(spark, out_dir, monkeypatch, fold_after):
    monkeypatch.setattr(batches, "FOLD_AFTER", fold_after)
    totals = RunTotals(spark, out_dir)
    for batch in range(6):
        totals.merge(_reports(spark, batch), batch)
        if batch in (3, 5):
            totals.merge(_reports(spark, batch), batch)
        expected = [(run, batch + 3, 100 * (batch + 3), sum(s + run for s in range(batch + 3))) for run in range(10)]
        assert _totals(totals) == expected
    assert bool(glob.glob(f"{out_dir}/changes/run=m*")) == (fold_after == 2)


def _report_days(spark, days):
    """Each day reports one new slice of two runs and repeats the slice of the day before."""
    return spark.sql(
        "select run_id, slice, 'success' as state, timestamp_seconds(86400 * day + run_id) as reported_at, "
        "day * 10L + 2 * run_id + day - slice as report_id, 100L as n, day + run_id as hits "
        f"from (select id as day, explode(array(1L, 2L)) as run_id from range({days})) "
        "lateral view explode(sequence(cast(greatest(day - 1, 0) as int), cast(day as int))) as slice"
    )


def test_days_merged_together_give_the_totals_of_each_day(spark, out_dir):
    reports = _report_days(spark, 5)
    together, apart = RunTotals(spark, f"{out_dir}/together"), RunTotals(spark, f"{out_dir}/apart")
    together.merge(reports, 1)
    for day in range(5):
        apart.merge(reports.filter(f"unix_seconds(reported_at) div 86400 = {day}"), day)
        after = _totals(apart)
        assert after == [(run, day + 1, 100 * (day + 1), sum(d + run for d in range(day + 1))) for run in (1, 2)]
        rows = together.read(until=dt.date(1970, 1, 1) + dt.timedelta(days=day)).collect()
        assert sorted((r["run_id"], r["slices_done"], r["n"], r["hits"]) for r in rows) == after


def test_upsert_merges_many_days_in_few_passes(spark, out_dir):
    _report_days(spark, 70).write.parquet(f"{out_dir}/task_reports.parquet")
    spark.sql("select 1L as run_id, 70 as slices").write.parquet(f"{out_dir}/pi_runs.parquet")
    rows = upsert_run_totals(spark, out_dir, f"{out_dir}/totals").collect()
    expected = [(run, 70, 7000, sum(d + run for d in range(70)), complete) for run, complete in ((1, True), (2, None))]
    assert sorted((r["run_id"], r["slices_done"], r["n"], r["hits"], r["complete"]) for r in rows) == expected
    # Later passes update runs that the first one brought in.
    assert len(glob.glob(f"{out_dir}/totals/upsert_run_totals/*/changes/run=b*")) == 3


def test_reads_only_parts_of_the_batch(spark, out_dir):
    log = BatchLog(spark, out_dir, "k long, day int", part="day")
    log.write(spark.sql("select id as k, cast(id % 5 as int) as day from range(100)"), 1)
    new = log.write(spark.sql("select id as k, 3 as day from range(20, 40)"), 2)
    found = log.read_parts(new, before=2, within="k")
    assert sorted(r["k"] for r in found.collect()) == [23, 28, 33, 38]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in scan or "PartitionFilters: [(day" in scan
    assert "GreaterThanOrEqual(k" in scan


def test_large_part_is_written_by_several_tasks(spark, out_dir):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        BatchLog(spark, out_dir, "k long, day int", part="day").write(spark.sql("select id as k, 1 as day from range(0, 300000, 1, 6)"), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(f"{out_dir}/run=b*/day=1/*.parquet")) > 1
