"""Checks of the links between tables that other jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.sources.sinks import job_output_path, write_table
from dartboard.sources.tables import POINTS, REPORTS, REQUESTS, RUNS, read_table
from dartboard.sources.trials import TRIALS_PER_SLICE

RULES = {
    RUNS: ("run_request", "run_resumed", "run_slices", "run_seed", "run_end"),
    REPORTS: ("report_run", "report_slice", "report_counts"),
    POINTS: ("point_run", "point_slice"),
}
# Parts that each run is dealt into where its rows are looked up.
RUN_PARTS = 32


def _broken(rows: DataFrame, rules: dict) -> DataFrame:
    """``rule, row`` for every rule that a row breaks; a condition that is null breaks none."""
    names = F.array_compact(F.array(*(F.when(condition, F.lit(rule)) for rule, condition in rules.items())))
    kept = [c for c in rows.columns if not c.startswith("__")]
    return rows.withColumn("__rules", names).filter("size(__rules) > 0").select(F.explode("__rules").alias("rule"), F.to_json(F.struct(*kept)).alias("row"))


def _with_slices(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` with ``__slices`` of their run, null where it is unknown.  A run may hold a large share of the rows, so it is dealt into parts."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(RUN_PARTS - 1)))
    planned = runs.select("run_id", F.col("slices").alias("__slices"), parts.alias("__part"))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(RUN_PARTS)).cast("int"))
    # Spark doesn't see how many rows the parts make of the runs, and would send them all to every task.
    return dealt.join(planned.hint("merge"), ["run_id", "__part"], "left")


def _broken_runs(runs: DataFrame, requests: DataFrame) -> list[DataFrame]:
    unknown = runs.filter("request_id is not null").join(requests.select("request_id"), "request_id", "left_anti")
    known = runs.select(F.col("run_id").alias("resumed_from"))
    orphans = runs.filter("resumed_from is not null").join(known, "resumed_from", "left_anti")
    ended = F.col("finished_at").isNotNull()
    own = {
        "run_slices": F.col("slices") != F.col("scale"),
        "run_seed": (F.col("draw_mode") == "keyed") & F.col("seed").isNull(),
        "run_end": (F.col("finished_at") < F.col("started_at")) | (~ended & (F.col("status") != "running")),
    }
    every = F.lit(True)
    return [_broken(unknown.select(*runs.columns), {"run_request": every}), _broken(orphans.select(*runs.columns), {"run_resumed": every}), _broken(runs, own)]


def cross_table_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many rows each rule checks and how many break it; those are written to a quarantine table.

    A run must name a known request, resume a known run, have as many slices
    as its scale, a seed if it is keyed, and an end that fits its status.
    Reports and points must belong to a known run and one of its slices, and a
    successful report must count 100,000 trials and no more hits than that.
    """
    runs, reports, points = (read_table(spark, tables_dir, name) for name in (RUNS, REPORTS, POINTS))
    slices = F.col("__slices")
    outside = slices.isNotNull() & ((F.col("slice") < 0) | (F.col("slice") >= slices))
    n, hits = F.col("n"), F.col("hits")
    counts = n.isNull() | (n != TRIALS_PER_SLICE) | hits.isNull() | (hits < 0) | (hits > n)
    broken = [
        *_broken_runs(runs, read_table(spark, tables_dir, REQUESTS, ["request_id"])),
        _broken(_with_slices(reports, runs), {"report_run": slices.isNull(), "report_slice": outside, "report_counts": (F.col("state") == "success") & counts}),
        _broken(_with_slices(points, runs), {"point_run": slices.isNull(), "point_slice": outside}),
    ]
    quarantine = broken[0]
    for rows in broken[1:]:
        quarantine = quarantine.unionByName(rows)
    quarantine = write_table(quarantine, job_output_path(spark, "cross_table_audit", out_dir))
    checked = None
    for table, name in ((runs, RUNS), (reports, REPORTS), (points, POINTS)):
        rules = F.explode(F.array(*map(F.lit, RULES[name])))
        counted = table.agg(F.count("*").alias("checked")).select(rules.alias("rule"), "checked")
        checked = counted if checked is None else checked.unionByName(counted)
    bad = quarantine.groupBy("rule").agg(F.count("*").alias("bad"))
    return checked.join(bad, "rule", "left").select("rule", "checked", F.coalesce("bad", F.lit(0)).alias("bad"))


__all__ = ["cross_table_audit"]


# Reference SQL (DuckDB).
CROSS_TABLE_AUDIT_SQL = """
WITH placed AS (
  SELECT 'report' AS kind, t.slice, r.run_id AS known, r.slices FROM task_reports t LEFT JOIN pi_runs r ON r.run_id = t.run_id
  UNION ALL
  SELECT 'point', t.slice, r.run_id, r.slices FROM trial_points t LEFT JOIN pi_runs r ON r.run_id = t.run_id
)
SELECT 'run_request' AS rule, count(*) AS checked,
  count(*) FILTER (WHERE request_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM pi_requests)) AS bad FROM pi_runs
UNION ALL SELECT 'run_resumed', count(*),
  count(*) FILTER (WHERE resumed_from IS NOT NULL AND resumed_from NOT IN (SELECT run_id FROM pi_runs)) FROM pi_runs
UNION ALL SELECT 'run_slices', count(*), count(*) FILTER (WHERE slices <> scale) FROM pi_runs
UNION ALL SELECT 'run_seed', count(*), count(*) FILTER (WHERE draw_mode = 'keyed' AND seed IS NULL) FROM pi_runs
UNION ALL SELECT 'run_end', count(*),
  count(*) FILTER (WHERE finished_at < started_at OR (finished_at IS NULL AND status <> 'running')) FROM pi_runs
UNION ALL SELECT 'report_counts', count(*), count(*) FILTER (
  WHERE state = 'success' AND (n IS NULL OR n <> 100000 OR hits IS NULL OR hits < 0 OR hits > n)) FROM task_reports
UNION ALL SELECT k || '_run', count(*) FILTER (WHERE kind = k), count(*) FILTER (WHERE kind = k AND known IS NULL)
  FROM placed, (VALUES ('report'), ('point')) v(k) GROUP BY k
UNION ALL SELECT k || '_slice', count(*) FILTER (WHERE kind = k),
  count(*) FILTER (WHERE kind = k AND known IS NOT NULL AND (slice < 0 OR slice >= slices))
  FROM placed, (VALUES ('report'), ('point')) v(k) GROUP BY k
"""
