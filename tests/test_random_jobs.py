"""Jobs whose output is random or approximate: exact columns against DuckDB,
random ones within 6 standard deviations, approximate ones within their bound."""

from __future__ import annotations

import glob
import hashlib
import math

import pytest

from dartboard.plans import basics, reports, requests, settings
from dartboard.streaming import requests as stream_requests
from tests.conftest import duck, tables_dir

P = math.pi / 4


def within_six_sigma(n, hits):
    return abs(hits - n * P) <= 6 * math.sqrt(n * P * (1 - P)) + 1e-9


def test_uniform_columns_cover_every_run(spark):
    df = basics.uniform_columns(spark, tables_dir("sf0.01"))
    rows = df.collect()
    assert len(rows) == duck("sf0.01").execute("SELECT count(*) FROM pi_runs").fetchone()[0]
    assert all(-1.0 <= r.x < 1.0 and -1.0 <= r.y < 1.0 for r in rows)
    assert sum(r.x == r.y for r in rows) < 0.01 * len(rows)


def test_sparkpi_request_serves_default_and_rejects_bad(spark):
    d = tables_dir("sf0.01")
    row = requests.sparkpi_request(spark, d).collect()[0]
    assert row.n % 100000 == 0 and within_six_sigma(row.n, row.hits)
    assert row.estimate == 4.0 * row.hits / row.n
    assert row.message.startswith("Pi is rouuuughly ")
    con = duck("sf0.01")
    bad = con.execute("SELECT request_id FROM pi_requests WHERE scale_param IN ('abc', '0', '-1', '2.5') LIMIT 1").fetchone()
    if bad is not None:
        with pytest.raises(ValueError):
            requests.sparkpi_request(spark, d, bad[0])
    with pytest.raises(ValueError):
        requests.sparkpi_request(spark, d, -42)


def test_serve_request_log(spark, out_dir):
    dataset = "sf0.001"
    rows = requests.serve_request_log(spark, tables_dir(dataset), out_dir).collect()
    expected = {
        r[0]: (r[2], r[3])
        for r in duck(dataset).execute(requests.VALIDATE_SCALE_REQUESTS_SQL).fetchall()
    }
    assert {r.request_id: (r.scale, r.reason) for r in rows} == expected
    for r in rows:
        if r.reason == "ok":
            assert r.n == 100000 * r.scale and within_six_sigma(r.n, r.hits)
            assert r.message == "Pi is rouuuughly " + repr(r.estimate)
        else:
            assert (r.n, r.hits, r.estimate, r.message) == (None, None, None, None)
    (rejected_dir,) = glob.glob(f"{out_dir}/serve_request_log/*/rejected")
    rejected = {r.request_id: r.reason for r in spark.read.parquet(rejected_dir).collect()}
    assert rejected == {k: v[1] for k, v in expected.items() if v[1] != "ok"}


def test_resubmit_failed_requests(spark, out_dir):
    dataset = "sf0.001"
    rows = requests.resubmit_failed_requests(spark, tables_dir(dataset), out_dir).collect()
    sql = "WITH" + requests.scale_check_sql() + """
      SELECT request_id, scale FROM checked WHERE outcome = 'ok'
        AND request_id NOT IN (SELECT request_id FROM pi_runs WHERE status = 'finished' AND request_id IS NOT NULL)"""
    expected = dict(duck(dataset).execute(sql).fetchall())
    assert {r.request_id: r.scale for r in rows} == expected
    assert all(r.n == 100000 * r.scale and within_six_sigma(r.n, r.hits) for r in rows)


def test_complete_stopped_runs(spark, out_dir):
    dataset = "sf0.01"
    rows = reports.complete_stopped_runs(spark, tables_dir(dataset), out_dir).collect()
    sql = "WITH" + reports.ACCEPTED + """
      , stopped AS (SELECT run_id, slices FROM pi_runs WHERE status = 'stopped'
          AND run_id NOT IN (SELECT resumed_from FROM pi_runs WHERE resumed_from IS NOT NULL))
      SELECT s.run_id, s.slices, count(a.slice) AS done, coalesce(sum(a.n), 0) AS n, coalesce(sum(a.hits), 0) AS hits
      FROM stopped s LEFT JOIN accepted a ON a.run_id = s.run_id AND a.slice >= 0 AND a.slice < s.slices
      GROUP BY s.run_id, s.slices"""
    expected = {r[0]: r[1:] for r in duck(dataset).execute(sql).fetchall()}
    assert {r.run_id for r in rows} == set(expected)
    for r in rows:
        slices, done, acc_n, acc_hits = expected[r.run_id]
        assert r.rerun_slices == slices - done
        assert r.n == acc_n + 100000 * r.rerun_slices
        assert within_six_sigma(100000 * r.rerun_slices, r.hits - acc_hits)


def test_estimate_quantiles_rank_bound(spark):
    dataset = "sf0.1"
    rows = reports.estimate_quantiles(spark, tables_dir(dataset)).collect()
    sql = "WITH" + reports.ACCEPTED + " SELECT 4.0::DOUBLE * hits / n FROM totals WHERE n > 0"
    estimates = sorted(r[0] for r in duck(dataset).execute(sql).fetchall())
    n = len(estimates)
    values = [r.value for r in sorted(rows, key=lambda r: r.q)]
    assert values == sorted(values)
    for r in rows:
        lo = sum(e < r.value for e in estimates) + 1
        hi = sum(e <= r.value for e in estimates)
        target = r.q * n
        assert r.value in estimates
        assert lo - 1 - 0.001 * n <= target <= hi + 0.001 * n


def test_approx_distinct_clients_within_five_percent(spark):
    dataset = "sf0.1"
    rows = requests.approx_distinct_clients_per_day(spark, tables_dir(dataset)).collect()
    expected = {r[0]: (r[1], r[2]) for r in duck(dataset).execute(requests.APPROX_DISTINCT_CLIENTS_PER_DAY_SQL).fetchall()}
    assert len(rows) == len(expected)
    for r in rows:
        exact_requests, exact_clients = expected[r.day]
        assert r.requests == exact_requests
        assert abs(r.clients - exact_clients) <= 0.05 * exact_clients


def _keyed_hits(seed: int, first: int, last: int) -> int:
    hits = 0
    for i in range(first, last):
        x = int(hashlib.md5(f"{seed}:x:{i}".encode()).hexdigest()[:13], 16) / 2**52 * 2.0 + -1.0
        y = int(hashlib.md5(f"{seed}:y:{i}".encode()).hexdigest()[:13], 16) / 2**52 * 2.0 + -1.0
        hits += x * x + y * y < 1.0
    return hits


def test_adaptive_sample_size_matches_brute_force(spark):
    row = settings.adaptive_sample_size(spark, tables_dir("sf0.01")).collect()[0]
    hits, n, k = 0, 0, 0
    while True:
        target = 100000 * 2**k
        hits += _keyed_hits(42, n, target)
        n = target
        p = hits / n
        half = 24 * math.sqrt(p * (1 - p) / n)
        k += 1
        if half <= 0.01:
            break
    assert (row.rounds, row.n, row.hits) == (k, n, hits)
    assert row.estimate == 4.0 * hits / n and math.isclose(row.half_width, half, rel_tol=1e-12)


def test_stream_serve_requests_answers_each_valid_request_once(spark, out_dir):
    dataset = "sf0.001"
    rows = stream_requests.stream_serve_requests(spark, tables_dir(dataset), out_dir).collect()
    sql = "WITH" + requests.scale_check_sql() + " SELECT request_id, scale FROM checked WHERE outcome = 'ok'"
    expected = dict(duck(dataset).execute(sql).fetchall())
    assert sorted(r.request_id for r in rows) == sorted(expected)
    assert all(r.scale == expected[r.request_id] and within_six_sigma(r.n, r.hits) for r in rows)
    again = stream_requests.stream_serve_requests(spark, tables_dir(dataset), out_dir).collect()
    assert sorted((r.request_id, r.hits) for r in again) == sorted((r.request_id, r.hits) for r in rows)
