"""Approximate and random results stay within their stated errors, and rare cases of runs are found."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dartboard.plans import durations, reports
from dartboard.streaming import clients
from tests.conftest import TABLES, assert_same_rows, duck, tables_dir

DURATIONS = """
SELECT (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 FROM pi_runs
WHERE status = 'finished' AND CAST(finished_at AT TIME ZONE 'UTC' AS DATE) BETWEEN ? AND ?
"""


def _assert_quantiles(rows, con, first):
    for row in rows:
        values = [value for (value,) in con.execute(DURATIONS, [first(row["day"]), row["day"]]).fetchall()]
        assert row["runs"] == len(values)
        assert sum(v < row["seconds"] for v in values) <= (row["q"] + 0.005) * len(values)
        assert sum(v <= row["seconds"] for v in values) >= (row["q"] - 0.005) * len(values)


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_rolling_durations(spark, dataset):
    rows = durations.rolling_run_durations(spark, tables_dir(dataset)).collect()
    con = duck(dataset)
    days = con.execute("SELECT count(DISTINCT CAST(finished_at AT TIME ZONE 'UTC' AS DATE)) FROM pi_runs WHERE status = 'finished'").fetchone()
    assert len(rows) == 3 * days[0]
    _assert_quantiles(rows, con, lambda day: day - dt.timedelta(days=27))


def test_durations_of_any_span(spark):
    summaries = durations.daily_run_durations(spark, tables_dir("sf0.1"))
    spans = spark.createDataFrame([(dt.date(2026, 11, 30), dt.date(2026, 9, 1), dt.date(2026, 11, 30))], "day date, first date, last date")
    rows = durations.duration_quantiles(summaries, spans).collect()
    assert len(rows) == 3 and rows[0]["runs"] > 1000
    _assert_quantiles(rows, duck("sf0.1"), lambda day: dt.date(2026, 9, 1))


def test_top_clients_over_two_files(spark, tmp_path):
    source, out = tmp_path / "arriving", str(tmp_path / "out")
    source.mkdir()
    log = pq.read_table(os.path.join(tables_dir("sf0.1"), "pi_requests.parquet"))
    for i, part in enumerate((log.slice(0, log.num_rows // 2), log.slice(log.num_rows // 3))):
        pq.write_table(part, str(source / f"part-{i}.parquet"))
        rows = clients.stream_top_clients(spark, tables_dir("sf0.1"), out, str(source)).collect()
    true = dict(duck("sf0.1").execute("SELECT client_id, count(DISTINCT request_id) FROM pi_requests GROUP BY 1").fetchall())
    n = sum(true.values())
    listed = {row["client_id"]: row["requests"] for row in rows}
    assert len(listed) == len(rows) and {c for c, k in true.items() if k > 0.01 * n} <= listed.keys()
    assert all(true[c] >= 0.009 * n and abs(true[c] - k) <= 0.001 * n for c, k in listed.items())


def _appended(folder, name: str, rows: list[dict]) -> None:
    path = str(folder / f"{name}.parquet")
    table = pq.read_table(path)
    pq.write_table(pa.concat_tables([table, pa.Table.from_pylist(rows, schema=table.schema)]), path)


def test_outlying_slices_forks_and_long_chains(spark, tmp_path):
    for name in TABLES:
        shutil.copyfile(os.path.join(tables_dir("odd"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    start = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    # Run 1 is resumed by 2 and 3, of which the later start counts; 3 is resumed by 4, and 4 by 5.
    base = 7_000_000_000_000
    resumed = {1: None, 2: 1, 3: 1, 4: 3, 5: 4}
    runs = [
        {"run_id": base + i, "scale": 6, "slices": 6, "draw_mode": "unseeded", "started_at": start + dt.timedelta(hours=i),
         "finished_at": start + dt.timedelta(hours=i + 1), "status": "finished" if i == 5 else "stopped", "resumed_from": of and base + of}
        for i, of in resumed.items()
    ]
    reported = [
        {"report_id": base + 10 * i + s, "run_id": base + i, "slice": s, "attempt": 0, "state": "success", "n": 100_000,
         "hits": 10 if (i, s) == (2, 3) else 78_500 + i, "reported_at": start + dt.timedelta(hours=i, minutes=s)}
        for i in resumed for s in range(i, i + 2)
    ]
    _appended(tmp_path, "pi_runs", runs)
    _appended(tmp_path, "task_reports", reported)
    con = duck(str(tmp_path))
    outliers = reports.slice_outliers(spark, str(tmp_path))
    rows = outliers.collect()
    assert [(row["run_id"], row["slice"]) for row in rows if row["run_id"] > base] == [(base + 2, 3)]
    assert_same_rows(rows, con.execute(reports.SLICE_OUTLIERS_SQL).fetchall(), outliers.columns)
    chains = reports.resume_stopped_runs(spark, str(tmp_path))
    rows = chains.collect()
    chain = next(row for row in rows if row["root_run_id"] == base + 1)
    assert (chain["last_run_id"], chain["runs"], chain["slices_done"]) == (base + 5, 4, 5)
    assert_same_rows(rows, con.execute(reports.RESUME_STOPPED_RUNS_SQL).fetchall(), chains.columns)
