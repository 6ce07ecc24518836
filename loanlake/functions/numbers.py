"""Numeric parsing and arithmetic that never fails a job on bad input.

Everything here uses ``try_*`` functions, so results are the same whether or
not the session runs with ANSI mode: a malformed value or a zero divisor gives
NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions._col import ColumnOrName, as_col


def strip_underscores(c: ColumnOrName) -> Column:
    """Remove every ``_`` from a text value (``'52000.5_'`` -> ``'52000.5'``)."""
    return F.translate(as_col(c), "_", "")


def parse_int_text(c: ColumnOrName, recover_underscores: bool = False) -> Column:
    """Parse integer text to INT; anything that is not an integer gives NULL.

    Outer whitespace is allowed, ``'23_'``, ``''`` and ``'4.5'`` are NULL.
    With ``recover_underscores`` every ``_`` is removed first, so ``'23_'``
    gives 23 while ``'_'`` alone is still NULL.
    """
    c = as_col(c)
    if recover_underscores:
        c = strip_underscores(c)
    return c.try_cast("int")


#: A decimal number with optional sign and outer white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def parse_float_text(c: ColumnOrName, recover_underscores: bool = False) -> Column:
    """Parse decimal text to a 32-bit FLOAT; malformed text gives NULL.

    A cast alone would also take type suffixes (``10d``), hexadecimal numbers
    and ``NaN``."""
    c = as_col(c).cast("string")
    if recover_underscores:
        c = strip_underscores(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("float"))


def ceil_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Ceiling of ``a / b`` as INT, computed in double precision.

    NULL when ``b`` is 0 or either side is NULL, and when the result does not
    fit an INT.  32-bit inputs are widened to double first, so float error is
    kept: ``ceil(0.3f / 0.1f)`` is 4.
    """
    q = F.try_divide(as_col(a).cast("double"), as_col(b).cast("double"))
    return F.ceil(q).try_cast("int")


def to_cents(c: ColumnOrName) -> Column:
    """Exact money: round half up to the cent and hold as DECIMAL(18,2)."""
    return F.round(as_col(c).cast("double"), 2).try_cast("decimal(18,2)")


def ceil_div_exact(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Exact ceiling of ``a / b`` for DECIMAL(18,2) amounts, as INT.

    Works on whole cents with integer arithmetic, so no rounding can move the
    result across an integer: 0.30 / 0.10 gives 3.  NULL when ``b`` is 0 or
    either side is NULL.
    """
    a_c = (as_col(a) * 100).try_cast("long")
    b_c = (as_col(b) * 100).try_cast("long")
    rem = F.when(b_c != 0, a_c % b_c)
    # a - rem is an exact multiple of b, so the quotient below is exact.
    quotient = F.when(b_c != 0, ((a_c - rem) / b_c).cast("long"))
    bump = F.when((rem != 0) & ((rem > 0) == (b_c > 0)), 1).otherwise(0)
    return (quotient + bump).try_cast("int")


def round_money(c: ColumnOrName, places: int = 2) -> Column:
    """Round half up to ``places`` decimals, keeping the column's type."""
    return F.round(as_col(c), places)


def percent_to_fraction(c: ColumnOrName) -> Column:
    """Percent to a 32-bit fraction: ``5`` -> ``0.05f``."""
    return (as_col(c) / 100.0).cast("float")


def safe_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` as a 32-bit FLOAT; NULL if ``b`` is 0 or either side is NULL."""
    return F.try_divide(as_col(a).cast("double"), as_col(b).cast("double")).cast("float")
