"""A feed delivered as header CSV reads back byte for byte."""

from __future__ import annotations

import datetime as dt

from loanlake.sources.feeds import ATTRIBUTES, FEED_SCHEMAS, read_csv_feed
from loanlake.sources.store import CSV_OPTIONS, fresh_dir


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up customer rows with awkward text: spaces, tabs, accents, commas, quotes, empty text and NULLs.
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [
        ("CUS_1", "  José Ñúñez ", "23_", "#F%$D@*&8", "\tEngineer", dt.date(2024, 1, 1), ts),
        ("CUS_2", 'Ann "Red", Smith', "", "123-45-6789", " _______ ", dt.date(2024, 2, 1), ts),
        ("CUS_3", "two\nlines", "\r\n", None, '"\n,', dt.date(2024, 2, 1), ts),
        ("CUS_3", None, None, None, None, dt.date(2024, 2, 1), ts),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMAS[ATTRIBUTES])
    path = fresh_dir(spark, "csv-test")
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(path)
    back = read_csv_feed(spark, path, ATTRIBUTES)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
