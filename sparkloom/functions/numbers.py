"""Strict number recognition for hand-typed text.

Spark's casts accept forms that typed data should not (surrounding blanks, ``1.``,
``Infinity``), so each format is checked with a pattern first and then cast with
``try_cast``, which gives NULL instead of failing the job on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends each pattern: $ would also match before a final line break.
# Optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Optional sign and ASCII digits.
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# ASCII digits only.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_decimal(c: str | Column) -> Column:
    """DOUBLE when the text is a finite decimal number, else NULL."""
    c = _col(c)
    x = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    # Exponents such as 1e400 overflow to infinity, which is not a finite number.
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def strict_long(c: str | Column, pattern: str = SIGNED_INTEGER_PATTERN) -> Column:
    """BIGINT when the text matches ``pattern`` and fits 64 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))
