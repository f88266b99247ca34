"""Readers for the service's tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Readers select only the columns a job needs so the scan is pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUESTS = "pi_requests"
RUNS = "pi_runs"
POINTS = "trial_points"
REPORTS = "task_reports"
SETTINGS = "draw_settings"
EVENTS = "events"

DEFAULT_SETTING = "square_default"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def setting_row(spark: SparkSession, tables_dir: str, name: str = DEFAULT_SETTING):
    """The one draw_settings row whose trimmed name equals ``name``.

    Fails with ValueError when no row, or more than one, matches.
    """
    rows = (
        read_table(spark, tables_dir, SETTINGS)
        .filter(F.trim(F.col("name")) == name)
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected one draw setting named {name!r}, found {len(rows)}")
    return rows[0]
