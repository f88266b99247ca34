"""Hit flags, estimates and the service's answer sentence."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The double nearest pi.
PI = math.pi

# Text the service puts before the estimate: four u's and one trailing space.
ANSWER_PREFIX = "Pi is rouuuughly "

# Java prints doubles with magnitude in [1e-3, 1e7) as plain decimals and
# everything else in computerized scientific notation (4.0E-4, 1.0E7).
PLAIN_LOW, PLAIN_HIGH = 1e-3, 1e7

# Doubles need at most 17 significant digits to read back exactly.
MAX_SIGNIFICANT_DIGITS = 17
# Smaller doubles have less than full precision.
SMALLEST_NORMAL = 2.0**-1022


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def hit_flag(x="x", y="y", radius=1.0) -> Column:
    """1 when x^2 + y^2 < radius^2 in doubles, else 0; null if x or y is null.

    The comparison is strict, so a point on the circle misses.  NaN and
    infinite coordinates give 0 (Spark orders NaN above every number).
    """
    xd, yd = _col(x).cast("double"), _col(y).cast("double")
    r = _lit(radius).cast("double")
    return (xd * xd + yd * yd < r * r).cast("int")


def ratio_estimate(hits, n, factor=4.0) -> Column:
    """``factor * hits / n`` in doubles, multiplied first; null when n is 0."""
    h, m = _col(hits).cast("double"), _col(n).cast("double")
    return F.when(m != 0, _lit(factor).cast("double") * h / m)


def with_double_text(df: DataFrame, value, out: str) -> DataFrame:
    """Add ``out``: the shortest decimal that reads back as the same double.

    Layout follows Java's ``Double.toString``: at least one digit after the
    point (``3.0``), plain notation for magnitudes in [1e-3, 1e7) and
    ``d.dddE<exp>`` otherwise (``4.0E-4``).  Null stays null.

    The work is staged over a few projections so that each intermediate
    value is computed once per row and the generated code stays small.
    """
    d = _col(value).cast("double")
    t_val, t_sci, t_digits, t_exp = (f"__{out}_{part}" for part in ("value", "sci", "digits", "exp"))
    # Shortest scientific form: the first precision whose text parses back.
    def first_exact(digits) -> Column:
        texts = [F.format_string(f"%.{k - 1}e", F.col(t_val)) for k in digits]
        return F.coalesce(*(F.when(t.try_cast("double") == F.col(t_val), t) for t in texts))

    # Any decimal of up to 15 digits survives as a double, so a shorter one
    # shows as 15 digits that end in zeros; only subnormal numbers hold fewer.
    every = range(1, MAX_SIGNIFICANT_DIGITS + 1)
    sci = F.when(F.abs(F.col(t_val)) < SMALLEST_NORMAL, first_exact(every)).otherwise(first_exact(every[14:]))
    staged = df.withColumn(t_val, d).withColumn(t_sci, sci)
    mantissa = F.regexp_extract(F.col(t_sci), r"^-?([0-9.]+)e", 1)
    stripped = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"0+$", "")
    staged = staged.withColumn(t_digits, F.when(stripped == "", F.lit("0")).otherwise(stripped)).withColumn(
        t_exp, F.regexp_extract(F.col(t_sci), r"e([+-][0-9]+)$", 1).try_cast("int")
    )
    v, digits, exponent = F.col(t_val), F.col(t_digits), F.col(t_exp)
    n_digits = F.length(digits)
    int_len = exponent + 1
    padded = F.rpad(digits, F.greatest(int_len, n_digits), "0")
    plain_nonneg = F.concat(
        F.substring(padded, 1, int_len),
        F.lit("."),
        F.when(n_digits > int_len, F.substring(digits, int_len + 1, MAX_SIGNIFICANT_DIGITS + 2)).otherwise(
            F.lit("0")
        ),
    )
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent >= 0, plain_nonneg).otherwise(plain_neg)
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.lit("."),
        F.when(n_digits > 1, F.substring(digits, 2, MAX_SIGNIFICANT_DIGITS)).otherwise(F.lit("0")),
        F.lit("E"),
        exponent.cast("string"),
    )
    magnitude = F.abs(v)
    body = F.when((magnitude >= PLAIN_LOW) & (magnitude < PLAIN_HIGH), plain).otherwise(scientific)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == float("inf"), F.lit("Infinity"))
        .when(v == float("-inf"), F.lit("-Infinity"))
        .when(v == 0, v.cast("string"))
        .otherwise(F.concat(sign, body))
    )
    return staged.withColumn(out, text).drop(t_val, t_sci, t_digits, t_exp)


def with_answer_message(df: DataFrame, estimate="estimate", out="message", prefix=ANSWER_PREFIX) -> DataFrame:
    """Add ``out``: ``prefix`` followed by the estimate's text; null when either is null."""
    tmp = f"__{out}_text"
    return (
        with_double_text(df, estimate, tmp)
        .withColumn(out, F.concat(_lit(prefix), F.col(tmp)))
        .drop(tmp)
    )
