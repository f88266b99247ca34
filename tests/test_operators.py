"""The estimation chain on small tables built by the tests, including odd rows."""

from __future__ import annotations

import math

import pytest

from dartboard.operators.estimate import (
    count_hits,
    flag_within_radius,
    label_estimate,
    monte_carlo_estimate,
    scaled_ratio,
    uniform_columns,
)
from dartboard.operators import cleaning
from dartboard.sources.trials import row_source

SIGMA_FACTOR = math.sqrt(math.pi * (4 - math.pi))


def test_row_source_slices(spark):
    df = row_source(spark, 3)
    assert df.rdd.getNumPartitions() == 3
    per_part = {r.part: (r.c, r.lo, r.hi) for r in df.groupBy("part").agg({"id": "count"}).withColumnRenamed("count(id)", "c").join(
        df.groupBy("part").agg({"id": "min"}).withColumnRenamed("min(id)", "lo"), "part").join(
        df.groupBy("part").agg({"id": "max"}).withColumnRenamed("max(id)", "hi"), "part").collect()}
    assert per_part == {0: (100000, 0, 99999), 1: (100000, 100000, 199999), 2: (100000, 200000, 299999)}


@pytest.mark.parametrize("bad", [0, -1])
def test_row_source_rejects_small_scale(spark, bad):
    with pytest.raises(ValueError):
        row_source(spark, bad)


@pytest.mark.parametrize("bad", ["abc", 2.5, True])
def test_row_source_rejects_non_integer(spark, bad):
    with pytest.raises(TypeError):
        row_source(spark, bad)


def test_seed_without_key_is_rejected(spark):
    with pytest.raises(ValueError):
        uniform_columns(spark.range(3), seed=1)


def test_fresh_columns_are_uniform_and_independent(spark):
    m = 200000
    df = uniform_columns(spark.range(0, m, 1, 4)).cache()
    stats = df.selectExpr(
        "avg(x) mx", "avg(y) my", "avg(CAST(x <= 0 AS INT)) px", "min(x) lo", "max(x) hi",
        "avg(CAST(x * x + y * y < 1 AS INT)) inside", "sum(CAST(x = y AS INT)) same",
    ).collect()[0]
    assert abs(stats.mx) < 6 * math.sqrt(1 / (3 * m)) and abs(stats.my) < 6 * math.sqrt(1 / (3 * m))
    assert abs(stats.px - 0.5) < 6 * math.sqrt(0.25 / m)
    assert -1.0 <= stats.lo and stats.hi < 1.0
    assert abs(stats.inside - math.pi / 4) < 6 * math.sqrt(0.1686 / m)
    assert stats.same < m * 0.01
    df.unpersist()


def test_fresh_draws_differ_between_calls(spark):
    ids = spark.range(1000)
    a = [r.x for r in uniform_columns(ids).orderBy("id").collect()]
    b = [r.x for r in uniform_columns(ids).orderBy("id").collect()]
    assert a != b


def test_boundary_points_chain(spark):
    rows = [(0.0, 0.0), (0.5, 0.5), (0.9999999999999999, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.6, 0.8),
            (0.75, 0.75), (-1.0, -1.0), (float("nan"), 0.0), (float("inf"), 0.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = label_estimate(scaled_ratio(count_hits(flag_within_radius(df)))).collect()[0]
    assert (out.n, out.hits, out.estimate, out.message) == (10, 3, 1.2, "Pi is rouuuughly 1.2")


def test_empty_table_gives_zero_counts_and_null_estimate(spark):
    df = spark.createDataFrame([], "x double, y double")
    out = label_estimate(scaled_ratio(count_hits(flag_within_radius(df)))).collect()[0]
    assert (out.n, out.hits, out.estimate, out.message) == (0, 0, None, None)


def test_null_keys_count_in_neither(spark):
    df = spark.createDataFrame([(1,), (None,), (2,), (2,)], "k long")
    out = monte_carlo_estimate(df, key="k").collect()[0]
    assert out.n == 3


@pytest.mark.parametrize("scale", [1, 2])
def test_unkeyed_estimate_within_six_sigma(spark, scale):
    out = monte_carlo_estimate(row_source(spark, scale)).collect()[0]
    assert out.n == 100000 * scale
    assert abs(out.estimate - math.pi) < 6 * SIGMA_FACTOR / math.sqrt(out.n)


def test_plan_has_one_exchange_and_no_python(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(0, 1000, 1, 4).write.parquet(path)
    df = monte_carlo_estimate(spark.read.parquet(path), key="id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange ") == 1


def test_cleaning_takes_more_tasks_for_more_points(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "POINTS_PER_TASK", 1_000)
    points = spark.sql("select id div 2 % 3 as run_id, id div 2 as point_id, cast(id % 2 as int) as attempt, id as x from range(50000)")
    kept = cleaning.latest_attempts(points, columns=("x",))
    sizes = [r["count"] for r in kept.selectExpr("spark_partition_id() as task").groupBy("task").count().collect()]
    assert sum(sizes) == 25_000 and max(sizes) < 1_000
    assert kept.filter("x != 2 * point_id + 1 or attempt != 1").isEmpty()
