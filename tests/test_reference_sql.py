"""Every deterministic job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from dartboard.plans import  reports, requests, settings
from tests.conftest import TABLES, assert_same_rows, duck, tables_dir


def test_replay_keyed_runs_matches_reference_sql(spark):
    df = reports.replay_keyed_runs(spark, tables_dir("sf0.001"))
    con = duck("sf0.001")
    expected = con.execute(reports.REPLAY_KEYED_RUNS_SQL).fetchall()
    assert [d[0] for d in con.description] == df.columns
    assert_same_rows(df.collect(), expected, df.columns)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    """The tables without rows, but for the stored settings."""
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(os.path.join(tables_dir("odd"), f"{name}.parquet"))
        pq.write_table(table if name == "draw_settings" else table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)
