"""Order-free, float-tolerant comparison of query results."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v.replace(tzinfo=None)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(f"{float(v):.9g}")
    return v


def bag(df: pd.DataFrame) -> collections.Counter:
    df = df.astype(object).where(pd.notna(df), None)
    return collections.Counter(tuple(_norm(x) for x in row) for row in df.itertuples(index=False))


def assert_same_rows(spark_df, expected: pd.DataFrame, check_columns: bool = True):
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(expected.columns)
    a, b = bag(got), bag(expected)
    extra, missing = a - b, b - a
    assert not extra and not missing, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:2]}; "
        f"{sum(missing.values())} missing rows, e.g. {list(missing)[:2]}"
    )
