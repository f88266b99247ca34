"""Uniform random draws as Spark column expressions.

Two modes:

* fresh   -- ``F.rand()`` per column; a new sample on every call.
* keyed   -- a reproducible value derived from a row key and a seed, so the
             same key always gives the same point, whatever the partitioning
             or row order.  The draw hashes the text ``"<seed>:<column>:<key>"``
             with MD5, reads the first 13 hex digits (52 bits) as an integer
             and divides by 2**52, giving an exact double in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**52: the first 13 hex digits of the digest hold 52 bits.
UNIT_DENOMINATOR = float(2**52)
HEX_DIGITS_USED = 13


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def keyed_unit(key, seed, column_name: str) -> Column:
    """Reproducible uniform in [0, 1) for ``key`` under ``seed``.

    ``key`` is a column (integers are rendered in decimal), ``seed`` an int or
    a column.  Null keys or seeds give null.
    """
    key_col = key if isinstance(key, Column) else F.col(key)
    if isinstance(seed, Column):
        text = F.concat(seed.cast("string"), F.lit(f":{column_name}:"), key_col.cast("string"))
    else:
        text = F.concat(F.lit(f"{int(seed)}:{column_name}:"), key_col.cast("string"))
    digits = F.substring(F.md5(text), 1, HEX_DIGITS_USED)
    return F.conv(digits, 16, 10).cast("long") / F.lit(UNIT_DENOMINATOR)


def fresh_unit(seed: int | None = None) -> Column:
    """Uniform in [0, 1), drawn anew by each call of this function."""
    return F.rand() if seed is None else F.rand(seed)


def scale_unit(unit: Column, low=-1.0, high=1.0) -> Column:
    """Map a [0, 1) draw onto [low, high): ``u * (high - low) + low``."""
    low_c, high_c = _as_col(low).cast("double"), _as_col(high).cast("double")
    return unit * (high_c - low_c) + low_c
