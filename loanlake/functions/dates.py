"""Business calendar and date arithmetic.

A monthly run looks only at first-of-month snapshots.  The calendar is a
short, bounded list (one date per month of the requested range), so it is
built on the driver and handed to Spark as an ``IN`` filter that reaches the
Parquet scan, or as a tiny DataFrame for reports that must list every month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions._col import ColumnOrName, as_col

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2025-01-01"


def _to_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def month_dates(start=DEFAULT_START, end=DEFAULT_END) -> list[dt.date]:
    """First-of-month dates from ``start`` (floored to its month) to ``end``
    inclusive; empty when the floored start is after ``end``."""
    cur = _to_date(start).replace(day=1)
    stop = _to_date(end)
    out = []
    while cur <= stop:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def month_calendar(spark: SparkSession, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The calendar as a one-column DataFrame ``snapshot_date DATE``."""
    s = F.trunc(F.lit(_to_date(start)), "month")
    e = F.lit(_to_date(end))
    seq = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return spark.range(1).select(F.explode(seq).alias("snapshot_date"))


def on_calendar(c: ColumnOrName = "snapshot_date", start=DEFAULT_START, end=DEFAULT_END, dates=None) -> Column:
    """True for calendar dates; pushes down to the scan as an IN filter."""
    days = list(dates) if dates is not None else month_dates(start, end)
    if not days:
        return F.lit(False)
    return as_col(c).isin(days)


def months_back(d: ColumnOrName, n: ColumnOrName) -> Column:
    """Move a date back by a per-row number of months (day clamped); NULL before the year 1."""
    d, n = as_col(d), as_col(n)
    return F.when(n < F.year(d) * 12 + F.month(d) - 12, F.add_months(d, -n))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end``."""
    return F.datediff(as_col(end), as_col(start))


def snapshot_key(c: ColumnOrName, sep: str = "-") -> Column:
    """Format a date as ``YYYY-MM-DD`` (or with another separator)."""
    return F.date_format(as_col(c), f"yyyy{sep}MM{sep}dd")
