"""Streaming jobs stopped and restarted between arriving files give the batch answer."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from dartboard.streaming import clients as stream_clients
from dartboard.streaming import matching as stream_matching
from dartboard.streaming import points as stream_points
from dartboard.streaming import reports as stream_reports
from dartboard.streaming import requests as stream_requests
from tests.conftest import assert_same_rows, duck, tables_dir

JOBS = {
    "trial_points": [
        (stream_points.stream_run_estimates, stream_points.STREAM_RUN_ESTIMATES_SQL),
        (stream_points.stream_windowed_estimates, stream_points.STREAM_WINDOWED_ESTIMATES_SQL),
        (stream_points.stream_convergence_alerts, stream_points.STREAM_CONVERGENCE_ALERTS_SQL),
    ],
    "task_reports": [(stream_reports.stream_task_report_merge, stream_reports.STREAM_TASK_REPORT_MERGE_SQL)],
    "pi_requests": [
        (stream_requests.stream_request_validation, stream_requests.STREAM_REQUEST_VALIDATION_SQL),
        (stream_requests.stream_requests_by_minute, stream_requests.STREAM_REQUESTS_BY_MINUTE_SQL),
        (stream_clients.stream_client_sessions, stream_clients.STREAM_CLIENT_SESSIONS_SQL),
    ],
}


def _chunks(table_path: str, parts: int):
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


@pytest.mark.parametrize("table", sorted(JOBS))
def test_restart_between_files(spark, tmp_path, table):
    dataset = "odd"
    source = tmp_path / "arriving"
    source.mkdir()
    chunks = _chunks(os.path.join(tables_dir(dataset), f"{table}.parquet"), 4)
    outs = {job.__name__: str(tmp_path / job.__name__) for job, _ in JOBS[table]}
    results = {}
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, str(source / f"part-{i:03d}.parquet"))
        time.sleep(0.05)
        for job, _ in JOBS[table]:
            results[job.__name__] = job(spark, tables_dir(dataset), outs[job.__name__], str(source))
    con = duck(dataset)
    for job, sql in JOBS[table]:
        df = results[job.__name__]
        assert_same_rows(df.collect(), con.execute(sql).fetchall(), df.columns)
    # Running again with nothing new changes nothing.
    for job, sql in JOBS[table]:
        df = job(spark, tables_dir(dataset), outs[job.__name__], str(source))
        assert_same_rows(df.collect(), con.execute(sql).fetchall(), df.columns)


def test_runs_and_requests_arrive_in_turn(spark, tmp_path):
    """Runs come first, then half of the requests, then the rest: every pair is found once."""
    dataset, out = "odd", str(tmp_path / "out")
    folders = {name: tmp_path / name for name in ("pi_requests", "pi_runs")}
    chunks = {name: _chunks(os.path.join(tables_dir(dataset), f"{name}.parquet"), 2) for name in folders}
    for folder in folders.values():
        folder.mkdir()
    pq.write_table(chunks["pi_requests"][0].slice(0, 0), str(folders["pi_requests"] / "empty.parquet"))
    for step in (("pi_runs", 1), ("pi_requests", 0), ("pi_requests", 1), ("pi_runs", 0)):
        name, i = step
        pq.write_table(chunks[name][i], str(folders[name] / f"part-{i}.parquet"))
        matched = stream_matching.stream_request_run_match(spark, tables_dir(dataset), out, *map(str, folders.values()))
    expected = duck(dataset).execute(stream_matching.STREAM_REQUEST_RUN_MATCH_SQL).fetchall()
    assert any(row[1] is not None for row in expected) and any(row[1] is None for row in expected)
    assert_same_rows(matched.collect(), expected, matched.columns)


def test_served_requests_are_answered_once(spark, tmp_path):
    dataset, source, out = "odd", tmp_path / "arriving", str(tmp_path / "out")
    source.mkdir()
    answers = {}
    for i, chunk in enumerate(_chunks(os.path.join(tables_dir(dataset), "pi_requests.parquet"), 20)[:2]):
        # The second file repeats lines of the first.
        pq.write_table(chunk, str(source / f"part-{i}.parquet"))
        pq.write_table(chunk.slice(0, 5), str(source / f"part-{i}-again.parquet"))
        rows = stream_requests.stream_serve_requests(spark, tables_dir(dataset), out, str(source)).collect()
        new = {row["request_id"]: row["hits"] for row in rows}
        assert len(new) == len(rows) and new.items() >= answers.items() and len(new) > len(answers)
        answers = new
