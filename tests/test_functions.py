"""Unit tests of column expressions: hit flags, estimates, answer text, scale checks."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

import pytest

from dartboard.functions.numbers import hit_flag, ratio_estimate, with_answer_message, with_double_text
from dartboard.functions.requests import with_scale_check

BOUNDARY_POINTS = [
    (0.0, 0.0, 1),
    (0.5, 0.5, 1),
    (0.9999999999999999, 0.0, 1),
    (-1.0, 0.0, 0),
    (0.0, 1.0, 0),
    (0.6, 0.8, 0),
    (0.75, 0.75, 0),
    (-1.0, -1.0, 0),
    (float("nan"), 0.0, 0),
    (float("inf"), 0.0, 0),
    (float("-inf"), 0.5, 0),
    (None, 0.0, None),
    (0.0, None, None),
]


def test_hit_flag_boundaries(spark):
    df = spark.createDataFrame([(x, y) for x, y, _ in BOUNDARY_POINTS], "x double, y double")
    got = [r.hit for r in df.select(hit_flag("x", "y").alias("hit")).collect()]
    assert got == [h for _, _, h in BOUNDARY_POINTS]


def test_ratio_estimate_multiplies_first_and_nulls_zero(spark):
    df = spark.createDataFrame([(200000, 156675), (4000000000, 3000000000), (10, 0), (0, 0), (399, 117)], "n long, hits long")
    got = [r.e for r in df.select(ratio_estimate("hits", "n").alias("e")).collect()]
    assert got == [4.0 * 156675 / 200000, 3.0, 0.0, None, 4.0 * 117 / 399]


def _java_text(d: float) -> str:
    """Shortest round-trip digits laid out as Java prints doubles."""
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1.0, d) < 0 else "0.0"
    t = Decimal(repr(d)).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    sign = "-" if d < 0 else ""
    if 1e-3 <= abs(d) < 1e7:
        if exp >= 0:
            return sign + (digits + "0" * (exp + 1))[: exp + 1] + "." + (digits[exp + 1 :] or "0")
        return sign + "0." + "0" * (-exp - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)


def test_double_text_matches_shortest_round_trip(spark):
    rng = random.Random(11)
    values = [4.0 * rng.randint(0, n) / n for n in (rng.randint(1, 10**7) for _ in range(3000))]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(3000)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(500)]
    values += [4.0e-4, 1.0e7, 3.0, 0.001, 9999999.999, -0.0, 0.0, float("nan"), float("inf"), 3.1436, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    rows = with_double_text(df, "d", "s").collect()
    # Java's formatter rounds from its own digit string, which can pick the
    # other of two equally short neighbours beyond 1e16; compare below that.
    bad = [(r.d, r.s) for r in rows if abs(r.d) < 1e16 or math.isnan(r.d) or math.isinf(r.d) if r.s != _java_text(r.d)]
    assert bad == []
    assert all(float(r.s) == r.d or math.isnan(r.d) for r in rows)


def test_answer_message(spark):
    df = spark.createDataFrame([(3.1335,), (3.0,), (0.0,), (None,), (4.0e-4,)], "estimate double")
    got = [r.message for r in with_answer_message(df).collect()]
    assert got == [
        "Pi is rouuuughly 3.1335",
        "Pi is rouuuughly 3.0",
        "Pi is rouuuughly 0.0",
        None,
        "Pi is rouuuughly 4.0E-4",
    ]


# Scale texts as a client might send them, with the expected check result.
SCALE_CASES = [
    (None, 2, "ok"),
    ("", 2, "ok"),
    ("2", 2, "ok"),
    ("007", 7, "ok"),
    ("+5", 5, "ok"),
    ("21474", 21474, "ok"),
    ("21475", None, "too_large"),
    ("2147483647", None, "too_large"),
    ("2147483648", None, "not_integer"),
    ("-2147483648", None, "not_positive"),
    ("-2147483649", None, "not_integer"),
    ("0", None, "not_positive"),
    ("-0", None, "not_positive"),
    ("-12", None, "not_positive"),
    (" 2", None, "not_integer"),
    ("2 ", None, "not_integer"),
    ("5\n", None, "not_integer"),
    ("2.5", None, "not_integer"),
    ("10,3", None, "not_integer"),
    ("abc", None, "not_integer"),
    ("two", None, "not_integer"),
    ("+", None, "not_integer"),
    ("1" * 40, None, "not_integer"),
    ("0000000000000000000003", 3, "ok"),
    ("٣", 3, "ok"),
    ("١٠", 10, "ok"),
    ("１２", 12, "ok"),
    ("\U0001d7d0", 2, "ok"),
    ("x٣", None, "not_integer"),
]


def test_scale_check(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(SCALE_CASES)], "i int, scale_param string")
    got = {r.i: (r.scale, r.reason) for r in with_scale_check(df).collect()}
    for i, (text, scale, reason) in enumerate(SCALE_CASES):
        assert got[i] == (scale, reason), text


@pytest.mark.parametrize("radius,expected", [(1.0, [1, 1, 0]), (0.5, [1, 0, 0])])
def test_hit_flag_radius(spark, radius, expected):
    df = spark.createDataFrame([(0.1, 0.1), (0.5, 0.5), (1.0, 0.0)], "x double, y double")
    assert [r.h for r in df.select(hit_flag("x", "y", radius).alias("h")).collect()] == expected


def test_keyed_draws_fixed_values(spark):
    from dartboard.operators.estimate import uniform_columns

    df = spark.range(4).withColumnRenamed("id", "k")
    rows = {r.k: (r.x, r.y) for r in uniform_columns(df, key="k", seed=42).collect()}
    assert rows[0] == (-0.922253814448371, 0.09707705309729953)
    assert rows[1] == (0.7751926385684635, 0.5284794145511458)
    assert rows[2] == (-0.2861113198512344, 0.5098900690071204)
    assert rows[3] == (0.28090641098428293, -0.45113001718411017)


def test_keyed_draws_ignore_partitioning(spark):
    from dartboard.operators.estimate import monte_carlo_estimate

    ids = spark.range(0, 200000, 1, 2)
    a = monte_carlo_estimate(ids, key="id").collect()[0]
    b = monte_carlo_estimate(ids.repartition(7), key="id").collect()[0]
    assert (a.n, a.hits, a.estimate) == (b.n, b.hits, b.estimate) == (200000, 157180, 3.1436)
