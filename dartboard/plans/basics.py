"""The estimation chain applied to the service's own tables.

These jobs run each step of the chain -- generate trial ids, draw points,
flag hits, count, scale, label -- over a stored table, so every step can be
checked on real data on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dartboard.operators.cleaning import success_reports
from dartboard.operators.estimate import (
    count_hits as count_flags,
)
from dartboard.operators.estimate import (
    flag_within_radius as add_hit_flag,
)
from dartboard.operators.estimate import (
    label_estimate as add_message,
)
from dartboard.operators.estimate import (
    monte_carlo_estimate as estimate_chain,
)
from dartboard.operators.estimate import (
    scaled_ratio as add_estimate,
)
from dartboard.operators.estimate import (
    uniform_columns as add_uniform_columns,
)
from dartboard.sources.tables import DEFAULT_SETTING, EVENTS, POINTS, REPORTS, RUNS, read_table, setting_row
from dartboard.sources.trials import TRIALS_PER_SLICE, row_source as generate_ids


def row_source(spark: SparkSession, tables_dir: str, name: str = DEFAULT_SETTING) -> DataFrame:
    """Trial ids of a stored setting, summarised per slice: part, n, min_id, max_id.

    The setting's scale is checked (integer >= 1) before any id is generated.
    """
    setting = setting_row(spark, tables_dir, name)
    if setting["scale"] is None:
        raise ValueError(f"draw setting {name!r} has no scale")
    ids = generate_ids(spark, setting["scale"])
    return ids.groupBy("part").agg(
        F.count("*").cast("long").alias("n"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def uniform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh x and y in [-1, 1) for every run row."""
    runs = read_table(spark, tables_dir, RUNS, ["run_id"])
    return add_uniform_columns(runs)


def keyed_uniform_columns(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible x and y in [-1, 1) for every run row, keyed on run_id."""
    runs = read_table(spark, tables_dir, RUNS, ["run_id"])
    return add_uniform_columns(runs, key="run_id", seed=seed)


def flag_within_radius(spark: SparkSession, tables_dir: str, radius: float = 1.0) -> DataFrame:
    """Hit flag of every stored trial point, repeats and all attempts included."""
    points = read_table(spark, tables_dir, POINTS, ["point_id", "attempt", "x", "y"])
    return add_hit_flag(points, radius=radius).select("point_id", "attempt", "hit")


def count_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n and hits over the whole stored points table, as stored."""
    points = read_table(spark, tables_dir, POINTS, ["x", "y"])
    return count_flags(add_hit_flag(points))


def scaled_ratio(spark: SparkSession, tables_dir: str, factor: float = 4.0) -> DataFrame:
    """Estimate of pi from each successful task report's counts."""
    reports = success_reports(read_table(spark, tables_dir, REPORTS, ["report_id", "state", "n", "hits"]))
    return add_estimate(reports.select("report_id", "n", "hits"), factor=factor)


def label_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service's answer sentence for each successful task report."""
    reports = success_reports(read_table(spark, tables_dir, REPORTS, ["report_id", "state", "n", "hits"]))
    return add_message(add_estimate(reports)).select("report_id", "estimate", "message")


def monte_carlo_estimate(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """One reproducible trial per events row, keyed on event_id."""
    events = read_table(spark, tables_dir, EVENTS, ["event_id"])
    return estimate_chain(events, key="event_id", seed=seed)


__all__ = [
    "TRIALS_PER_SLICE",
    "count_hits",
    "flag_within_radius",
    "keyed_uniform_columns",
    "label_estimate",
    "monte_carlo_estimate",
    "row_source",
    "scaled_ratio",
    "uniform_columns",
]


# Reference SQL (DuckDB, tables registered as views under their names).
# Keyed draw of column c: first 13 hex digits of md5('<seed>:<c>:<key>') / 2^52.

ROW_SOURCE_SQL = """
WITH s AS (SELECT scale FROM draw_settings WHERE trim(name) = 'square_default'),
ids AS (SELECT unnest(range(0::BIGINT, 100000 * scale)) AS id FROM s)
SELECT CAST(id // 100000 AS INTEGER) AS part, count(*) AS n, min(id) AS min_id, max(id) AS max_id
FROM ids GROUP BY 1
"""

KEYED_UNIFORM_COLUMNS_SQL = """
SELECT run_id,
  concat('0x', substr(md5(concat('42:x:', run_id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * 2.0 + -1.0 AS x,
  concat('0x', substr(md5(concat('42:y:', run_id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * 2.0 + -1.0 AS y
FROM pi_runs
"""

FLAG_WITHIN_RADIUS_SQL = """
SELECT point_id, attempt, CAST(x * x + y * y < 1.0 AS INTEGER) AS hit FROM trial_points
"""

COUNT_HITS_SQL = """
SELECT count(hit) AS n, CAST(coalesce(sum(hit), 0) AS BIGINT) AS hits
FROM (SELECT CAST(x * x + y * y < 1.0 AS INTEGER) AS hit FROM trial_points)
"""

SCALED_RATIO_SQL = """
SELECT report_id, n, hits, CASE WHEN n <> 0 THEN 4.0::DOUBLE * hits / n END AS estimate
FROM task_reports WHERE state = 'success' AND n IS NOT NULL AND hits IS NOT NULL
"""

LABEL_ESTIMATE_SQL = """
SELECT report_id, estimate, 'Pi is rouuuughly ' || CAST(estimate AS VARCHAR) AS message
FROM (
  SELECT report_id, CASE WHEN n <> 0 THEN 4.0::DOUBLE * hits / n END AS estimate
  FROM task_reports WHERE state = 'success' AND n IS NOT NULL AND hits IS NOT NULL
)
"""

MONTE_CARLO_ESTIMATE_SQL = """
WITH p AS (
  SELECT
    concat('0x', substr(md5(concat('42:x:', event_id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * 2.0 + -1.0 AS x,
    concat('0x', substr(md5(concat('42:y:', event_id)), 1, 13))::BIGINT / 4503599627370496::DOUBLE * 2.0 + -1.0 AS y
  FROM events WHERE event_id IS NOT NULL
), t AS (
  SELECT count(*) AS n, CAST(coalesce(sum(CAST(x * x + y * y < 1.0 AS INTEGER)), 0) AS BIGINT) AS hits FROM p
)
SELECT n, hits, CASE WHEN n <> 0 THEN 4.0::DOUBLE * hits / n END AS estimate,
  'Pi is rouuuughly ' || CAST(CASE WHEN n <> 0 THEN 4.0::DOUBLE * hits / n END AS VARCHAR) AS message
FROM t
"""
