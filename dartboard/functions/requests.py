"""Checks applied to the service's request log.

The service answers ``/sparkpi`` (and ``/sparkpi/``) with an estimate, ``/``
with a banner, and anything else -- including other letter case -- with
"not found".  The ``scale`` query parameter is raw text: it is accepted when
the whole text is an optional sign followed by decimal digits of any script,
the value fits a 32-bit signed integer, and it lies in 1 ... 21474 (the
largest scale whose trial count, 100,000 x scale, fits in 31 bits).
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Paths that reach the estimate handler (exact, case-sensitive).
ESTIMATE_PATHS = ("/sparkpi", "/sparkpi/")
# Path of the banner handler.
BANNER_PATH = "/"
# Scale used when the parameter is absent or empty.
DEFAULT_SCALE_TEXT = "2"
# Largest accepted scale.
MAX_SCALE = 21474
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

OK = "ok"
NOT_INTEGER = "not_integer"
NOT_POSITIVE = "not_positive"
TOO_LARGE = "too_large"


@lru_cache(maxsize=1)
def non_ascii_digits() -> tuple[str, str]:
    """All non-ASCII decimal digits (Unicode category Nd) and their ASCII values."""
    src, dst = [], []
    for cp in range(128, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def route(path="path") -> Column:
    """'sparkpi', 'banner' or 'not_found' for a request path."""
    p = path if isinstance(path, Column) else F.col(path)
    return (
        F.when(p.isin(*ESTIMATE_PATHS), F.lit("sparkpi"))
        .when(p == BANNER_PATH, F.lit("banner"))
        .otherwise(F.lit("not_found"))
    )


def with_scale_check(df: DataFrame, text_col="scale_param", scale_col="scale", reason_col="reason") -> DataFrame:
    """Add the parsed ``scale`` (null unless accepted) and the check's ``reason``.

    reason is 'ok', 'not_integer' (not a signed decimal integer in the 32-bit
    range, blanks included), 'not_positive' (<= 0) or 'too_large' (> 21474).
    """
    src, dst = non_ascii_digits()
    raw = F.col(text_col)
    text = F.when(raw.isNull() | (raw == ""), F.lit(DEFAULT_SCALE_TEXT)).otherwise(raw)
    ascii_text = F.translate(text, src, dst)
    well_formed = ascii_text.rlike(r"^[+-]?[0-9]+\z")
    magnitude_text = F.regexp_replace(F.regexp_replace(ascii_text, r"^[+-]", ""), r"^0+", "")
    short = F.length(magnitude_text) <= 10
    magnitude = F.when(magnitude_text == "", F.lit(0)).otherwise(magnitude_text.try_cast("long"))
    value = F.when(ascii_text.startswith("-"), -magnitude).otherwise(magnitude)
    tmp_value, tmp_ok = "__scale_value", "__scale_parsed"
    staged = df.withColumn(tmp_ok, F.coalesce(well_formed & short, F.lit(False))).withColumn(
        tmp_value, F.when(F.col(tmp_ok), value)
    )
    v = F.col(tmp_value)
    in_range = F.col(tmp_ok) & v.between(INT32_MIN, INT32_MAX)
    reason = (
        F.when(~in_range, F.lit(NOT_INTEGER))
        .when(v <= 0, F.lit(NOT_POSITIVE))
        .when(v > MAX_SCALE, F.lit(TOO_LARGE))
        .otherwise(F.lit(OK))
    )
    return (
        staged.withColumn(reason_col, reason)
        .withColumn(scale_col, F.when(F.col(reason_col) == OK, v.cast("int")))
        .drop(tmp_value, tmp_ok)
    )
