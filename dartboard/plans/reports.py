"""Jobs over task reports: merging per-slice counts into run results.

Runs that do not keep their points send one report per slice attempt.  A
slice's accepted report is its earliest successful report with counts (ties
to the smaller report_id), the result the scheduler takes first; failed,
killed and re-sent reports add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.functions.requests import MAX_SCALE
from dartboard.functions.numbers import PI, ratio_estimate, with_answer_message
from dartboard.functions.times import utc_date
from dartboard.operators.cleaning import accepted_reports, report_totals, success_reports
from dartboard.operators.trials import fresh_slice_hits, keyed_slice_hits
from dartboard.sources.batches import record_changes, run_changes, run_state
from dartboard.sources.sinks import job_output_path, output_root, write_table
from dartboard.sources.tables import REPORTS, RUNS, read_table
from dartboard.sources.trials import TRIALS_PER_SLICE, expand_slices, spread

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
# percentile_approx accuracy: relative rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
OUTLIER_Z = 6.0

ACCEPTED_SCHEMA = "run_id long, slice int, reported_at timestamp, report_id long, n long, hits long, bucket int"
CHANGE_SCHEMA = "run_id long, day date, slices long, n long, hits long"
# Days that are merged into the run totals in one pass.
DAYS_PER_PASS = 31


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORTS, ["run_id", "slice", "state", "reported_at", "report_id", "n", "hits"])


def _runs(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    return read_table(spark, tables_dir, RUNS, columns)


def _with_complete(totals: DataFrame, runs: DataFrame) -> DataFrame:
    planned = runs.select("run_id", F.col("slices").alias("planned"), F.lit(True).alias("known"))
    return (
        totals.join(planned, "run_id", "left")
        .withColumn(
            "complete",
            F.when(F.col("known").isNull(), F.lit(None).cast("boolean")).otherwise(
                F.coalesce(F.col("slices_done") == F.col("planned"), F.lit(False))
            ),
        )
        .drop("planned", "known")
    )


def merge_task_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run totals from one accepted report per slice, with the answer and completeness."""
    totals = report_totals(accepted_reports(_reports(spark, tables_dir)))
    totals = with_answer_message(totals.withColumn("estimate", ratio_estimate("hits", "n")))
    return _with_complete(totals, _runs(spark, tables_dir, ["run_id", "slices"])).select(
        "run_id", "slices_done", "n", "hits", "estimate", "message", "complete"
    )


def incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with reports whose planned slices are not all accepted."""
    reports = _reports(spark, tables_dir)
    runs = _runs(spark, tables_dir, ["run_id", "status", "slices"])
    reported = reports.select("run_id").distinct()
    accepted = accepted_reports(reports).join(runs.select("run_id", "slices"), "run_id")
    in_plan = accepted.filter((F.col("slice") >= 0) & (F.col("slice") < F.col("slices")))
    done = in_plan.groupBy("run_id").agg(F.count("*").cast("int").alias("slices_done"))
    return (
        runs.join(reported, "run_id", "left_semi")
        .join(done, "run_id", "left")
        .withColumn("slices_done", F.coalesce("slices_done", F.lit(0)))
        .filter(F.col("slices_done") < F.col("slices"))
        .withColumn("missing", (F.col("slices") - F.col("slices_done")).cast("int"))
        .select("run_id", "status", "slices", "slices_done", "missing")
    )


def speculative_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices whose successful attempts disagree on hits, with the report that counts."""
    success = success_reports(_reports(spark, tables_dir))
    grouped = success.groupBy("run_id", "slice").agg(
        F.count("*").alias("successes"),
        F.count_distinct("hits").alias("distinct_hits"),
        F.min(F.struct("reported_at", "report_id", "hits")).alias("first"),
    )
    return grouped.filter(F.col("distinct_hits") >= 2).select(
        "run_id",
        "slice",
        "successes",
        "distinct_hits",
        F.col("first.report_id").alias("accepted_report_id"),
        F.col("first.hits").alias("accepted_hits"),
    )


def slice_outliers(spark: SparkSession, tables_dir: str, threshold: float = OUTLIER_Z) -> DataFrame:
    """Accepted slice reports whose hit count is more than 6 standard deviations off."""
    p = PI / 4.0
    accepted = accepted_reports(_reports(spark, tables_dir)).filter(F.col("n") > 0)
    n = F.col("n").cast("double")
    z = (F.col("hits") - n * F.lit(p)) / F.sqrt(n * F.lit(p) * F.lit(1.0 - p))
    return accepted.withColumn("z", z).filter(F.abs("z") > threshold).select(
        "run_id", "slice", "report_id", "n", "hits", "z"
    )


def estimate_quantiles(spark: SparkSession, tables_dir: str, quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of the per-run estimates merged from task reports."""
    totals = report_totals(accepted_reports(_reports(spark, tables_dir))).filter(F.col("n") > 0)
    estimates = totals.select(ratio_estimate("hits", "n").alias("estimate"))
    qs = [float(q) for q in quantiles]
    values = estimates.agg(
        F.percentile_approx("estimate", F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY).alias("v")
    )
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def replay_keyed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute every keyed run from its seed and compare with what its tasks reported."""
    runs = _runs(spark, tables_dir, ["run_id", "draw_mode", "seed", "scale"]).filter(
        (F.col("draw_mode") == "keyed") & F.col("seed").isNotNull() & F.col("scale").between(1, MAX_SCALE)
    )
    run_slices = expand_slices(runs.select("run_id", "seed", "scale"), "scale")
    slice_hits = keyed_slice_hits(run_slices).select("seed", "slice", "hits")
    recomputed = (
        run_slices.join(slice_hits, ["seed", "slice"])
        .groupBy("run_id", "scale")
        .agg(F.sum("hits").cast("long").alias("hits"))
        .withColumn("n", (F.col("scale") * F.lit(TRIALS_PER_SLICE)).cast("long"))
    )
    reported = report_totals(accepted_reports(_reports(spark, tables_dir))).select(
        "run_id", F.col("n").alias("reported_n"), F.col("hits").alias("reported_hits")
    )
    agrees = F.when(
        F.col("reported_n").isNotNull(),
        (F.col("reported_n") == F.col("n")) & (F.col("reported_hits") == F.col("hits")),
    )
    return (
        recomputed.join(reported, "run_id", "left")
        .withColumn("estimate", ratio_estimate("hits", "n"))
        .withColumn("agrees", agrees)
        .select("run_id", "n", "hits", "estimate", "reported_n", "reported_hits", "agrees")
    )


def _chains(runs: DataFrame) -> DataFrame:
    """Members of every resume chain: root_run_id, run_id, depth (root = 1).

    Each member's successor is the run that names it in resumed_from with the
    latest started_at (ties: larger run_id).  Chains are walked one step per
    round until no chain grows; every round joins the frontier with the
    successor table, and the member table is checkpointed to keep the plan
    short however long a chain is.
    """
    spark = runs.sparkSession
    output_root(spark)
    known = runs.select("run_id")
    resumers = runs.filter(F.col("resumed_from").isNotNull())
    successor = resumers.groupBy(F.col("resumed_from").alias("prev")).agg(
        F.max(F.struct("started_at", "run_id")).alias("next")
    ).select("prev", F.col("next.run_id").alias("next_id"))
    resumed = resumers.select(F.col("resumed_from").alias("run_id")).distinct()
    parent_missing = runs.join(known.withColumnRenamed("run_id", "resumed_from"), "resumed_from", "left_anti")
    roots = parent_missing.select("run_id").join(resumed, "run_id", "left_semi")
    members = roots.select(F.col("run_id").alias("root_run_id"), "run_id", F.lit(1).alias("depth"))
    frontier = members
    depth = 1
    while True:
        step = frontier.join(successor, frontier.run_id == successor.prev).select(
            "root_run_id", F.col("next_id").alias("run_id"), F.lit(depth + 1).alias("depth")
        )
        step = step.checkpoint()
        if step.isEmpty():
            break
        members = members.unionByName(step)
        frontier = step
        depth += 1
    return members.checkpoint() if depth > 1 else members


def resume_stopped_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals of each chain of stopped and resumed runs, each slice counted once.

    For every slice of the chain's last run, the accepted report of the latest
    member that has one counts.  The totals are written as a table.
    """
    runs = _runs(spark, tables_dir, ["run_id", "slices", "started_at", "resumed_from"])
    members = _chains(runs)
    last = members.groupBy("root_run_id").agg(
        F.max(F.struct("depth", "run_id")).alias("last"), F.count("*").cast("int").alias("runs")
    ).select("root_run_id", F.col("last.run_id").alias("last_run_id"), "runs")
    last = last.join(runs.select(F.col("run_id").alias("last_run_id"), "slices"), "last_run_id")
    accepted = accepted_reports(_reports(spark, tables_dir)).select("run_id", "slice", "n", "hits")
    per_slice = (
        members.join(accepted, "run_id")
        .join(last.select("root_run_id", "slices"), "root_run_id")
        .filter((F.col("slice") >= 0) & (F.col("slice") < F.col("slices")))
        .groupBy("root_run_id", "slice")
        .agg(F.max(F.struct("depth", "n", "hits")).alias("best"))
    )
    sums = per_slice.groupBy("root_run_id").agg(
        F.count("*").cast("int").alias("slices_done"),
        F.sum("best.n").cast("long").alias("n"),
        F.sum("best.hits").cast("long").alias("hits"),
    )
    result = (
        last.join(sums, "root_run_id", "left")
        .withColumn("slices_done", F.coalesce("slices_done", F.lit(0)))
        .withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
        .withColumn("hits", F.coalesce("hits", F.lit(0).cast("long")))
        .withColumn("estimate", ratio_estimate("hits", "n"))
        .withColumn("complete", F.col("slices_done") == F.col("slices"))
        .select("root_run_id", "last_run_id", "runs", "slices", "slices_done", "n", "hits", "estimate", "complete")
    )
    return write_table(result, job_output_path(spark, "resume_stopped_runs", out_dir))


def complete_stopped_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish stopped runs nobody resumed: rerun only their missing slices and merge.

    Missing slices draw 100,000 fresh points each; accepted slices keep their
    reported counts.  The completed totals are written as a table.
    """
    runs = _runs(spark, tables_dir, ["run_id", "status", "slices", "resumed_from"])
    resumed = runs.filter(F.col("resumed_from").isNotNull()).select(F.col("resumed_from").alias("run_id"))
    stopped = runs.filter(F.col("status") == "stopped").join(resumed, "run_id", "left_anti").select("run_id", "slices")
    accepted = (
        accepted_reports(_reports(spark, tables_dir))
        .join(stopped, "run_id")
        .filter((F.col("slice") >= 0) & (F.col("slice") < F.col("slices")))
        .select("run_id", "slice", "n", "hits")
    )
    planned = expand_slices(stopped, "slices")
    missing = planned.join(accepted.select("run_id", "slice"), ["run_id", "slice"], "left_anti")
    rerun = fresh_slice_hits(spread(missing, spark), key="run_id").select(
        "run_id", "slice", F.lit(TRIALS_PER_SLICE).cast("long").alias("n"), "hits", F.lit(1).alias("rerun")
    )
    both = accepted.withColumn("rerun", F.lit(0)).unionByName(rerun)
    totals = both.groupBy("run_id").agg(
        F.sum("rerun").cast("int").alias("rerun_slices"),
        F.sum("n").cast("long").alias("n"),
        F.sum("hits").cast("long").alias("hits"),
    )
    result = (
        stopped.select("run_id")
        .join(totals, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("rerun_slices", F.lit(0)).alias("rerun_slices"),
            F.coalesce("n", F.lit(0).cast("long")).alias("n"),
            F.coalesce("hits", F.lit(0).cast("long")).alias("hits"),
        )
        .withColumn("estimate", ratio_estimate("hits", "n"))
    )
    return write_table(result, job_output_path(spark, "complete_stopped_runs", out_dir))


class RunTotals:
    """Totals per run, kept current while reports arrive in numbered batches.

    Under ``root`` lie the accepted reports and the changes of the totals,
    each with a folder for every batch.  A batch is compared with the accepted
    reports of the same slices: an earlier report that arrives late replaces the
    kept one, re-sent and later ones change nothing.  The totals are the sum of
    all changes.  A batch merged again under its number counts once.

    Changes are kept by the UTC day of the report behind them.  As the earliest
    report counts, no later day can replace it, so the changes up to a day give the totals
    that merging one day at a time has then, also if a batch spans many days.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.accepted = run_state(spark, f"{root}/accepted_reports", ACCEPTED_SCHEMA, _earliest)
        self.changes = run_changes(spark, f"{root}/changes", CHANGE_SCHEMA, ["run_id", "day"])

    def merge(self, reports: DataFrame, batch: int) -> None:
        record_changes(self.accepted, self.changes, success_reports(reports), batch, ("run_id", "slice"), _earliest, _change)

    def read(self, until: dt.date | None = None) -> DataFrame:
        """``run_id, slices_done, n, hits, estimate`` of every run with an accepted report, after the day ``until`` if given."""
        changes = self.changes.read()
        if until is not None:
            changes = changes.filter(F.col("day") <= F.lit(until))
        totals = changes.groupBy("run_id").agg(*(F.sum(c).alias(c) for c in ("slices", "n", "hits")))
        return totals.filter(F.col("slices") > 0).select(
            "run_id", F.col("slices").cast("int").alias("slices_done"), "n", "hits", ratio_estimate("hits", "n").alias("estimate")
        )


def _earliest(reports: DataFrame) -> DataFrame:
    first = F.min(F.struct("reported_at", "report_id", "n", "hits")).alias("first")
    return reports.groupBy("run_id", "slice").agg(first).select("run_id", "slice", "first.*")


def _change(reports: DataFrame) -> DataFrame:
    return reports.groupBy("run_id", utc_date("reported_at").alias("day")).agg(
        F.sum("sign").alias("slices"),
        F.sum(F.col("sign") * F.col("n")).alias("n"),
        F.sum(F.col("sign") * F.col("hits")).alias("hits"),
    )


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def upsert_run_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep a run totals table current by merging each UTC day's task reports into it.

    Each day adds its accepted reports and what they change: new runs come in,
    and late reports revise the totals of earlier days.  One pass merges up to
    ``DAYS_PER_PASS`` days and keeps the changes of each day apart (see ``RunTotals``).
    Returns the totals after the last day.
    """
    totals = RunTotals(spark, job_output_path(spark, "upsert_run_totals", out_dir))
    reports = _reports(spark, tables_dir)
    days = [r["day"] for r in reports.select(utc_date("reported_at").alias("day")).distinct().orderBy("day").collect()]
    for first in range(0, len(days), DAYS_PER_PASS):
        start, last = days[first], days[first : first + DAYS_PER_PASS][-1]
        # A range on the raw column lets the scan skip row groups of other days.
        batch = reports.filter(
            (F.col("reported_at") >= F.lit(_midnight(start))) & (F.col("reported_at") < F.lit(_midnight(last + dt.timedelta(days=1))))
        )
        totals.merge(batch, last.toordinal())
    return _with_complete(totals.read(), _runs(spark, tables_dir, ["run_id", "slices"]))


__all__ = [
    "RunTotals",
    "complete_stopped_runs",
    "estimate_quantiles",
    "incomplete_runs",
    "merge_task_reports",
    "replay_keyed_runs",
    "resume_stopped_runs",
    "slice_outliers",
    "speculative_conflicts",
    "upsert_run_totals",
]


# Reference SQL (DuckDB).  ACCEPTED is the acceptance rule: per (run_id, slice)
# the successful report with counts that arrived first, ties to the smaller id.
ACCEPTED = """
accepted AS (
  SELECT * FROM task_reports
  WHERE state = 'success' AND n IS NOT NULL AND hits IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, slice ORDER BY reported_at, report_id) = 1
),
totals AS (
  SELECT run_id, CAST(count(*) AS INTEGER) AS slices_done, CAST(sum(n) AS BIGINT) AS n,
    CAST(sum(hits) AS BIGINT) AS hits
  FROM accepted GROUP BY run_id
)
"""

MERGE_TASK_REPORTS_SQL = "WITH" + ACCEPTED + """
SELECT t.run_id, t.slices_done, t.n, t.hits, e.estimate, 'Pi is rouuuughly ' || CAST(e.estimate AS VARCHAR) AS message,
  CASE WHEN r.run_id IS NULL THEN NULL ELSE t.slices_done = r.slices END AS complete
FROM totals t
CROSS JOIN LATERAL (SELECT CASE WHEN t.n <> 0 THEN 4.0::DOUBLE * t.hits / t.n END AS estimate) e
LEFT JOIN pi_runs r ON r.run_id = t.run_id
"""

UPSERT_RUN_TOTALS_SQL = "WITH" + ACCEPTED + """
SELECT t.run_id, t.slices_done, t.n, t.hits, CASE WHEN t.n <> 0 THEN 4.0::DOUBLE * t.hits / t.n END AS estimate,
  CASE WHEN r.run_id IS NULL THEN NULL ELSE t.slices_done = r.slices END AS complete
FROM totals t LEFT JOIN pi_runs r ON r.run_id = t.run_id
"""

INCOMPLETE_RUNS_SQL = "WITH" + ACCEPTED + """
SELECT r.run_id, r.status, r.slices, CAST(coalesce(d.done, 0) AS INTEGER) AS slices_done,
  CAST(r.slices - coalesce(d.done, 0) AS INTEGER) AS missing
FROM pi_runs r
LEFT JOIN (
  SELECT a.run_id, count(*) AS done FROM accepted a JOIN pi_runs p ON a.run_id = p.run_id
  WHERE a.slice >= 0 AND a.slice < p.slices GROUP BY a.run_id
) d ON d.run_id = r.run_id
WHERE r.run_id IN (SELECT run_id FROM task_reports) AND coalesce(d.done, 0) < r.slices
"""

SPECULATIVE_CONFLICTS_SQL = """
WITH s AS (SELECT * FROM task_reports WHERE state = 'success' AND n IS NOT NULL AND hits IS NOT NULL)
SELECT run_id, slice, count(*) AS successes, count(DISTINCT hits) AS distinct_hits,
  arg_min(report_id, (reported_at, report_id)) AS accepted_report_id,
  arg_min(hits, (reported_at, report_id)) AS accepted_hits
FROM s GROUP BY run_id, slice HAVING count(DISTINCT hits) >= 2
"""

SLICE_OUTLIERS_SQL = "WITH" + ACCEPTED + """
SELECT run_id, slice, report_id, n, hits, z FROM (
  SELECT *, (hits - n * (pi() / 4)) / sqrt(n * (pi() / 4) * (1 - pi() / 4)) AS z FROM accepted WHERE n > 0
) WHERE abs(z) > 6
"""

REPLAY_KEYED_RUNS_SQL = "WITH" + ACCEPTED + """,
runs AS (
  SELECT run_id, seed, scale FROM pi_runs
  WHERE draw_mode = 'keyed' AND seed IS NOT NULL AND scale BETWEEN 1 AND 21474
),
slices AS (SELECT DISTINCT seed, unnest(range(0, scale)) AS slice FROM runs),
trials AS (SELECT seed, slice, unnest(range(slice * 100000::BIGINT, (slice + 1) * 100000::BIGINT)) AS id FROM slices),
points AS (
  SELECT seed, slice,
    concat('0x', substr(md5(concat(seed, ':x:', id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * 2.0 + -1.0 AS x,
    concat('0x', substr(md5(concat(seed, ':y:', id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * 2.0 + -1.0 AS y
  FROM trials
),
slice_hits AS (SELECT seed, slice, sum(CAST(x * x + y * y < 1.0 AS INTEGER)) AS hits FROM points GROUP BY seed, slice),
recomputed AS (
  SELECT r.run_id, CAST(r.scale * 100000 AS BIGINT) AS n, CAST(sum(h.hits) AS BIGINT) AS hits
  FROM runs r JOIN slice_hits h ON h.seed = r.seed AND h.slice < r.scale
  GROUP BY r.run_id, r.scale
)
SELECT c.run_id, c.n, c.hits, 4.0::DOUBLE * c.hits / c.n AS estimate, t.n AS reported_n, t.hits AS reported_hits,
  CASE WHEN t.n IS NULL THEN NULL ELSE t.n = c.n AND t.hits = c.hits END AS agrees
FROM recomputed c LEFT JOIN totals t ON t.run_id = c.run_id
"""

RESUME_STOPPED_RUNS_SQL = "WITH RECURSIVE" + ACCEPTED + """,
successor AS (
  SELECT resumed_from AS prev, arg_max(run_id, (started_at, run_id)) AS next_id
  FROM pi_runs WHERE resumed_from IS NOT NULL GROUP BY resumed_from
),
roots AS (
  SELECT r.run_id FROM pi_runs r
  WHERE r.run_id IN (SELECT resumed_from FROM pi_runs WHERE resumed_from IS NOT NULL)
    AND (r.resumed_from IS NULL OR r.resumed_from NOT IN (SELECT run_id FROM pi_runs))
),
chain(root_run_id, run_id, depth) AS (
  SELECT run_id, run_id, 1 FROM roots
  UNION ALL
  SELECT c.root_run_id, s.next_id, c.depth + 1 FROM chain c JOIN successor s ON s.prev = c.run_id
),
last AS (
  SELECT root_run_id, arg_max(run_id, depth) AS last_run_id, CAST(count(*) AS INTEGER) AS runs
  FROM chain GROUP BY root_run_id
),
best AS (
  SELECT c.root_run_id, a.slice, arg_max(a.n, c.depth) AS n, arg_max(a.hits, c.depth) AS hits
  FROM chain c JOIN accepted a ON a.run_id = c.run_id
  JOIN last l ON l.root_run_id = c.root_run_id JOIN pi_runs lr ON lr.run_id = l.last_run_id
  WHERE a.slice >= 0 AND a.slice < lr.slices
  GROUP BY c.root_run_id, a.slice
),
sums AS (
  SELECT root_run_id, CAST(count(*) AS INTEGER) AS slices_done, CAST(sum(n) AS BIGINT) AS n,
    CAST(sum(hits) AS BIGINT) AS hits
  FROM best GROUP BY root_run_id
)
SELECT l.root_run_id, l.last_run_id, l.runs, lr.slices, coalesce(s.slices_done, 0) AS slices_done,
  coalesce(s.n, 0) AS n, coalesce(s.hits, 0) AS hits,
  CASE WHEN coalesce(s.n, 0) <> 0 THEN 4.0::DOUBLE * s.hits / s.n END AS estimate,
  coalesce(s.slices_done, 0) = lr.slices AS complete
FROM last l JOIN pi_runs lr ON lr.run_id = l.last_run_id LEFT JOIN sums s ON s.root_run_id = l.root_run_id
"""
