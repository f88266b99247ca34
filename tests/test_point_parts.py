"""Jobs that keep the points of a run together in parts, on odd rows built here."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from dartboard.operators import cleaning
from dartboard.plans import usage

POINT_SCHEMA = "point_id long, run_id long, slice int, attempt int, x double, y double, drawn_at timestamp"
START = dt.datetime(2026, 9, 1, 12)


def _plan(df) -> str:
    """The plan as it is before the first run adapts it."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Initial Plan")[2]


def _store(spark, folder, name, rows, schema) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_parts_keep_the_latest_attempts_and_need_no_further_shuffle(spark):
    stored = spark.sql("select id div 2 % 3 as run_id, id div 2 as point_id, cast(id % 2 as int) as attempt, id as x from range(50000)")
    kept = cleaning.latest_attempts(stored, columns=("x",), part="part")
    plain = cleaning.latest_attempts(stored, columns=("x",)).withColumn("part", cleaning.id_range())
    assert kept.exceptAll(plain.select(*kept.columns)).isEmpty()
    assert kept.count() == 25_000
    assert _plan(kept.groupBy("run_id", "part").count()).count("Exchange ") == 1
    places = kept.select("run_id", "part", F.spark_partition_id().alias("task")).distinct()
    assert places.count() == kept.select("run_id", "part").distinct().count()


def test_repeated_draws_of_odd_points(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    drawn = [
        # One run draws the same point again and again, in several parts; another run draws it once.
        *((k, 1, 0, 0.0, 0.5) for k in range(0, 5000, 10)),
        (9000, 2, 0, -0.0, 0.5),
        # Twice within a run only, once in all, and once in a run and twice among points without one.
        (1, 3, 0, 0.1, 0.1), (4000, 3, 0, 0.1, 0.1), (2, 3, 0, 0.2, 0.1),
        (3, 3, 0, 0.3, 0.3), (1, None, 0, 0.3, 0.3), (2, None, 0, 0.3, 0.3),
        (3, None, 0, 0.4, 0.4), (4, None, 0, 0.4, 0.4),
        # A retried trial, a copied row, and coordinates that are no point.
        (7, 4, 0, 0.0, 0.5), (7, 4, 1, 0.7, 0.7), (8, 4, 0, 0.8, 0.8), (8, 4, 0, 0.8, 0.8),
        (1, 5, 0, nan, 0.0), (2, 5, 0, nan, 0.0), (3, 5, 0, inf, 0.0), (4, 5, 0, None, 0.0),
    ]
    _store(spark, tmp_path, "trial_points", [(k, run, 0, attempt, x, y, START) for k, run, attempt, x, y in drawn], POINT_SCHEMA)
    found = usage.repeated_draws(spark, str(tmp_path))
    assert {tuple(row) for row in found.collect()} == {(1, 500, 500, 500), (2, 1, 1, 1), (3, 4, 3, 1), (None, 4, 4, 2), (4, 2, 0, 0)}
    # Points are dealt by run, then by place; the last shuffle holds one row for each run and task.
    assert _plan(found).count("Exchange ") == 3
