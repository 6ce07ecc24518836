"""Text helpers: trimming, junk tokens, word positions, label names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions._col import ColumnOrName, as_col


def trim_text(c: ColumnOrName) -> Column:
    """Strip outer spaces; tabs and other whitespace stay."""
    return F.trim(as_col(c))


def replace_token(c: ColumnOrName, token: str, text: str) -> Column:
    """Replace every occurrence of a plain-text junk token (not a pattern)."""
    return F.replace(as_col(c), F.lit(token), F.lit(text))


def token_at(c: ColumnOrName, i: int) -> Column:
    """The 0-based word of ``c`` split on single spaces; NULL past the end."""
    return F.get(F.split(as_col(c), " "), i)


def duration_months(c: ColumnOrName) -> Column:
    """``'N Years and M Months'`` -> ``12 * N + M`` as INT.

    NULL when word 1 or word 4 is not an integer (``'NA'``, ``'10 Years'``).
    """
    years = token_at(c, 0).try_cast("int")
    months = token_at(c, 3).try_cast("int")
    return F.try_add(F.try_multiply(years, F.lit(12)), months).try_cast("int")


def label_definition(dpd: int, mob: int) -> Column:
    """Name of a label rule, e.g. ``30dpd_6mob``."""
    return F.lit(f"{int(dpd)}dpd_{int(mob)}mob")
