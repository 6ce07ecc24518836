"""Column rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlake.functions import (
    ceil_div,
    ceil_div_exact,
    duration_months,
    month_dates,
    months_back,
    null_outside_range,
    on_calendar,
    parse_float_text,
    parse_int_text,
    replace_token,
    safe_ratio,
    snapshot_key,
    threshold_flag,
    to_cents,
    trim_text,
)


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_month_dates_cover_the_range_inclusive():
    days = month_dates("2023-01-01", "2025-01-01")
    assert len(days) == 25
    assert days[0] == dt.date(2023, 1, 1) and days[-1] == dt.date(2025, 1, 1)
    assert month_dates("2024-03-15", "2024-03-01") == [dt.date(2024, 3, 1)]
    assert month_dates("2024-04-15", "2024-03-01") == []


def test_parse_int_text_rejects_partial_numbers(spark):
    rows = _one_col(spark, ["23", " 41 ", "23_", "4.5", "", None, "-500", "_"])
    got = [r[0] for r in rows.select(parse_int_text("v")).collect()]
    assert got == [23, 41, None, None, None, None, -500, None]
    rec = [r[0] for r in rows.select(parse_int_text("v", recover_underscores=True)).collect()]
    assert rec == [23, 41, 23, None, None, None, -500, None]


def test_parse_float_text(spark):
    rows = _one_col(spark, ["52000.5", "52000.5_", "__10000__", None, "1e3"])
    got = [r[0] for r in rows.select(parse_float_text("v")).collect()]
    assert got[0] == 52000.5 and got[1] is None and got[2] is None and got[3] is None


def test_ceil_div_keeps_float_error_and_exact_does_not(spark):
    df = spark.createDataFrame([(0.3, 0.1), (10.0, 0.0), (None, 1.0), (5.0, 2.5)], "a double, b double")
    floats = df.select(ceil_div(F.col("a").cast("float"), F.col("b").cast("float"))).collect()
    assert [r[0] for r in floats] == [4, None, None, 2]
    exact = df.select(ceil_div_exact(to_cents("a"), to_cents("b"))).collect()
    assert [r[0] for r in exact] == [3, None, None, 2]


def test_duration_months(spark):
    rows = _one_col(spark, ["22 Years and 1 Months", "NA", None, "10 Years", "0 Years and 11 Months"])
    got = [r[0] for r in rows.select(duration_months("v")).collect()]
    assert got == [265, None, None, None, 11]


def test_bounds_flags_and_tokens(spark):
    df = spark.createDataFrame([(5, "a_b", 0.0), (-1, "!@9#%8", 2.0), (None, None, None)], "n int, t string, d double")
    out = df.select(
        null_outside_range("n", 0, 30).alias("n"),
        replace_token("t", "_", "None").alias("t"),
        threshold_flag("n", 5).alias("f"),
        safe_ratio(F.lit(1.0), "d").alias("r"),
    ).collect()
    assert [r.n for r in out] == [5, None, None]
    assert [r.t for r in out] == ["aNoneb", "!@9#%8", None]
    assert [r.f for r in out] == [1, 0, 0]
    assert out[0].r is None and abs(out[1].r - 0.5) < 1e-9 and out[2].r is None


def test_trim_text_strips_spaces_only(spark):
    rows = _one_col(spark, [" Lawyer ", "\tDoctor", "_______ ", None])
    got = [r[0] for r in rows.select(trim_text("v")).collect()]
    assert got == ["Lawyer", "\tDoctor", "_______", None]


def test_calendar_filter_and_months_back(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 1, 1),), (dt.date(2023, 1, 15),), (dt.date(2025, 2, 1),), (dt.date(2024, 3, 31),)], "d date"
    )
    kept = [r[0] for r in df.where(on_calendar("d")).collect()]
    assert kept == [dt.date(2023, 1, 1)]
    back = df.select(months_back("d", F.lit(1))).collect()
    assert back[3][0] == dt.date(2024, 2, 29)


def test_only_plain_decimals_are_numbers(spark):
    texts = ["10d", "5f", "0x1p3", "NaN", "Infinity", "1e3", "", " 7.5 ", "-.5", None]
    got = [r[0] for r in _one_col(spark, texts).select(parse_float_text("v")).collect()]
    assert got == [None] * 7 + [7.5, -0.5, None]


def test_months_back_ends_with_the_calendar(spark):
    rows = spark.createDataFrame([(dt.date(2024, 3, 31), n) for n in (1, 24_266, 24_267, 2_000_000_000)], "d date, n int")
    got = [r[0] for r in rows.select(months_back("d", "n")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2, 1, 31), dt.date(1, 12, 31), None]


def test_snapshot_key_formats_dates(spark):
    row = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date").select(snapshot_key("d"), snapshot_key("d", "_")).first()
    assert tuple(row) == ("2024-03-01", "2024_03_01")
