"""Cleaning rules for stored trial points and task reports.

Trial points: a retried slice draws its trials again under a higher attempt,
and the log shipper sometimes stores a row twice.  The points that count are,
per (run_id, point_id), those of the highest attempt; identical copies count
once.  The reduction is a hash aggregate on (run_id, point_id): it needs no
sort, and the key spreads even a run holding most of the rows over all tasks,
of which there are more the more points there are.

Task reports: a slice can report several times (failures, speculative
attempts, re-sent reports).  Its accepted report is the earliest successful
report with counts, ties to the smaller report_id -- the first result the
scheduler would have taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dartboard.functions.numbers import hit_flag

# Points that one task reduces; its hash tables take up to 1,300 bytes for each.
POINTS_PER_TASK = 200_000
# Ids of neighbouring points that stay together: few enough that a large run still spreads evenly.
RANGE_BITS = 10
POINT_COLUMNS = ("point_id", "run_id", "slice", "attempt", "x", "y", "drawn_at")


def task_count(points: DataFrame, rows_per_point: int = 1) -> int:
    """How many tasks ``points`` are dealt into: at least one for each core, and more the more there are."""
    return max(points.sparkSession.sparkContext.defaultParallelism, points.count() * rows_per_point // POINTS_PER_TASK + 1)


def id_range() -> Column:
    """The range of ids that a point belongs to."""
    return F.shiftright("point_id", RANGE_BITS)


def latest_attempts(points: DataFrame, columns=("slice", "x", "y", "drawn_at"), part: str | None = None) -> DataFrame:
    """One row per (run_id, point_id): the row of its highest attempt.

    ``columns`` are carried along unchanged; ``attempt`` is always kept.
    Rows that tie on the highest attempt are copies, so taking each column
    with ``max_by(column, attempt)`` gives that row.  Spark would size the tasks by
    compressed bytes, which are few, so stored points are counted and dealt first.

    ``part`` names a column to add for the point's ``id_range``.  The rows of a run and
    part then lie in one task, so grouping or joining by both moves no points again.
    """
    if part is None:
        return latest_of_batch(points.repartition(task_count(points), "run_id", "point_id"), columns)
    # A join deals rows anew if they lie in fewer tasks than it would take itself.
    tasks = max(task_count(points), int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = points.withColumn(part, id_range()).repartition(tasks, "run_id", part)
    return latest_of_batch(dealt, columns, keys=("run_id", part, "point_id"))


def latest_of_batch(points: DataFrame, columns, keys=("run_id", "point_id")) -> DataFrame:
    """``latest_attempts`` of rows that are few, or costly to count.

    All buffers are fixed-width, so Spark plans a hash aggregate.
    """
    carried = [F.max_by(c, "attempt").alias(c) for c in columns]
    return points.groupBy(*keys).agg(F.max("attempt").alias("attempt"), *carried)


def point_outcomes(points: DataFrame, extra=(), radius=1.0) -> DataFrame:
    """Cleaned points reduced to what estimates need.

    Per (run_id, point_id) of the highest attempt: ``counted`` (1 when x and y
    are both non-null) and ``hit`` (1 for x^2 + y^2 < radius^2; NaN and
    infinities miss; 0 when not counted).  ``extra`` columns ride along.
    Flags are computed before the shuffle so only a few bytes per row move.
    """
    flagged = points.select(
        "run_id",
        "point_id",
        "attempt",
        *extra,
        (F.col("x").isNotNull() & F.col("y").isNotNull()).cast("int").alias("counted"),
        F.coalesce(hit_flag("x", "y", radius), F.lit(0)).alias("hit"),
    )
    return latest_attempts(flagged, columns=(*extra, "counted", "hit"))


def point_totals(outcomes: DataFrame, keys=("run_id",)) -> DataFrame:
    """Sum cleaned point outcomes per key: n (counted rows) and hits."""
    return outcomes.groupBy(*keys).agg(
        F.sum("counted").cast("long").alias("n"),
        F.sum("hit").cast("long").alias("hits"),
    )


def success_reports(reports: DataFrame) -> DataFrame:
    """Reports with state exactly 'success' and non-null n and hits."""
    return reports.filter((F.col("state") == "success") & F.col("n").isNotNull() & F.col("hits").isNotNull())


def accepted_reports(reports: DataFrame, extra=()) -> DataFrame:
    """One row per (run_id, slice): its accepted report (report_id, reported_at, n, hits and ``extra``)."""
    first = F.min(F.struct("reported_at", "report_id", "n", "hits", *extra)).alias("first")
    return (
        success_reports(reports.select("run_id", "slice", "state", "reported_at", "report_id", "n", "hits", *extra))
        .groupBy("run_id", "slice")
        .agg(first)
        .select("run_id", "slice", "first.report_id", "first.reported_at", "first.n", "first.hits", *(f"first.{c}" for c in extra))
    )


def report_totals(accepted: DataFrame, keys=("run_id",)) -> DataFrame:
    """Per key: slices_done (accepted slices), n and hits summed over them."""
    return accepted.groupBy(*keys).agg(
        F.count("*").cast("int").alias("slices_done"),
        F.sum("n").cast("long").alias("n"),
        F.sum("hits").cast("long").alias("hits"),
    )
