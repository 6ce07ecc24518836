"""Bronze, silver and gold layers as stored, snapshot-partitioned tables.

A backfill of any length is one plan per table: each source is read once,
filtered to the requested months (an ``IN`` list that reaches the scan, or
prunes partition folders of a stored layer), transformed, and written with
one dynamic-overwrite write.  A rerun replaces exactly the requested months,
so a stopped run is repaired by running it again.

* bronze: the raw feed rows of calendar months, unchanged, as header CSV;
* silver: typed and cleaned Parquet, built from stored bronze;
* gold: the label store, built from stored silver, partitioned by label
  definition and snapshot date so several definitions live side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions import month_dates
from loanlake.functions.dates import DEFAULT_END, DEFAULT_START
from loanlake.operators.gold import gold_label_store
from loanlake.operators.silver import calendar_rows, silver_attributes, silver_financials, silver_loans
from loanlake.sources.feeds import ATTRIBUTES, FEED_SCHEMAS, FINANCIALS, LEDGER, read_feed
from loanlake.sources.schemas import (
    LABEL_STORE_SCHEMA,
    SILVER_ATTRIBUTES_SCHEMA,
    SILVER_FINANCIALS_SCHEMA,
    SILVER_LOANS_SCHEMA,
)
from loanlake.sources.store import (
    BRONZE_ATTRIBUTES,
    BRONZE_FINANCIALS,
    BRONZE_LOANS,
    GOLD_LABEL_STORE,
    SILVER_ATTRIBUTES,
    SILVER_FINANCIALS,
    SILVER_LOANS,
    Store,
    read_snapshots,
    write_snapshots,
)

# Which feed lands in which bronze table, and which bronze table feeds which silver table.
BRONZE_OF_FEED = {LEDGER: BRONZE_LOANS, ATTRIBUTES: BRONZE_ATTRIBUTES, FINANCIALS: BRONZE_FINANCIALS}
SILVER_OF_BRONZE = {BRONZE_LOANS: SILVER_LOANS, BRONZE_ATTRIBUTES: SILVER_ATTRIBUTES, BRONZE_FINANCIALS: SILVER_FINANCIALS}
FEED_OF_BRONZE = {v: k for k, v in BRONZE_OF_FEED.items()}

SILVER_SCHEMAS = {
    SILVER_LOANS: SILVER_LOANS_SCHEMA,
    SILVER_ATTRIBUTES: SILVER_ATTRIBUTES_SCHEMA,
    SILVER_FINANCIALS: SILVER_FINANCIALS_SCHEMA,
}
SILVER_BUILDERS = {
    SILVER_LOANS: silver_loans,
    SILVER_ATTRIBUTES: silver_attributes,
    SILVER_FINANCIALS: silver_financials,
}

LABEL_DEF = "label_def"

# The log of rows stored per table and month; the definition is that of the label store's rows.
STORED_ROWS = "stored_rows"
STORED_ROWS_SCHEMA = (
    "table_name string, mob int, dpd int, feature_time string, snapshot_date date, row_count bigint, written_at timestamp"
)


def _months(start, end, months):
    return sorted(set(months)) if months is not None else month_dates(start, end)


# ---------------------------------------------------------------- reads


def read_bronze(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """A stored bronze table with its feed's declared schema, in feed column order."""
    schema = FEED_SCHEMAS[FEED_OF_BRONZE[table]]
    return read_snapshots(spark, store.path(table), schema, fmt="csv").select(*schema.names)


def read_silver(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """A stored silver table with the schema it was written with."""
    schema = SILVER_SCHEMAS[table]
    return read_snapshots(spark, store.path(table), schema).select(*schema.names)


def read_label_store(spark: SparkSession, store: Store, label_def: str | None = None) -> DataFrame:
    """The stored label store; ``label_def`` prunes to one definition's folder."""
    df = read_snapshots(spark, store.path(GOLD_LABEL_STORE), LABEL_STORE_SCHEMA).select(*LABEL_STORE_SCHEMA.names)
    return df if label_def is None else df.where(F.col(LABEL_DEF) == label_def)


# ---------------------------------------------------------------- writes


def log_stored_rows(
    spark: SparkSession, store: Store, written: dict, mob: int | None = None, dpd: int | None = None,
    feature_time: str | None = None,
) -> None:
    """Add what a write has stored to the store's log, which later checks compare the tables with.

    Every write adds one small file; of several entries for a month the latest holds."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(t, mob, dpd, feature_time, m, n, now) for t, per_month in written.items() for m, n in per_month.items()]
    spark.createDataFrame(rows, STORED_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(store.path(STORED_ROWS))


def land_bronze(
    spark: SparkSession, feed_dir: str, store: Store, start=DEFAULT_START, end=DEFAULT_END, months=None,
    feeds=(LEDGER, ATTRIBUTES, FINANCIALS), landed_by=None, read=read_feed,
) -> dict:
    """Land the calendar-month rows of each feed, unchanged, as header CSV.

    ``landed_by`` (a timestamp) lands only rows that had arrived by then,
    rebuilding the bronze layer as it stood at that moment.  ``read`` opens a
    feed: ``read_feed`` for Parquet, ``read_csv_delivery`` for header CSV.

    Returns ``{bronze table: {month: rows}}`` for every requested month.
    """
    days = _months(start, end, months)
    out = {}
    for feed in feeds:
        rows = calendar_rows(read(spark, feed_dir, feed), dates=days)
        if landed_by is not None:
            rows = rows.where(F.col("landed_at") <= F.lit(landed_by).cast("timestamp"))
        out[BRONZE_OF_FEED[feed]] = write_snapshots(rows, store.path(BRONZE_OF_FEED[feed]), days, fmt="csv")
    log_stored_rows(spark, store, out)
    return out


def build_silver(
    spark: SparkSession, store: Store, start=DEFAULT_START, end=DEFAULT_END, months=None,
    tables=(BRONZE_LOANS, BRONZE_ATTRIBUTES, BRONZE_FINANCIALS),
) -> dict:
    """Clean the requested months of stored bronze into silver Parquet."""
    days = _months(start, end, months)
    out = {}
    for bronze in tables:
        silver = SILVER_OF_BRONZE[bronze]
        rows = SILVER_BUILDERS[silver](calendar_rows(read_bronze(spark, store, bronze), dates=days))
        out[silver] = write_snapshots(rows, store.path(silver), days, by_month=True)
    log_stored_rows(spark, store, out)
    return out


def build_gold(
    spark: SparkSession, store: Store, start=DEFAULT_START, end=DEFAULT_END, months=None,
    mob: int = 6, dpd: int = 30, feature_time: str = "snapshot",
) -> dict:
    """Write the label store for the requested months from stored silver.

    With same-month features only the requested months of silver are read.
    Features known at loan start may lie in any earlier month, so that
    option reads the whole stored financials history.
    """
    days = _months(start, end, months)
    loans = calendar_rows(read_silver(spark, store, SILVER_LOANS), dates=days)
    attrs = calendar_rows(read_silver(spark, store, SILVER_ATTRIBUTES), dates=days)
    fin = read_silver(spark, store, SILVER_FINANCIALS)
    if feature_time == "snapshot":
        fin = calendar_rows(fin, dates=days)
    labels = gold_label_store(loans, attrs, fin, mob=mob, dpd=dpd, feature_time=feature_time)
    label_def = f"{int(dpd)}dpd_{int(mob)}mob"
    written = write_snapshots(
        labels, store.path(GOLD_LABEL_STORE), days, extra_partitions=(LABEL_DEF,), static={LABEL_DEF: label_def}
    )
    out = {GOLD_LABEL_STORE: written}
    log_stored_rows(spark, store, out, mob=int(mob), dpd=int(dpd), feature_time=feature_time)
    return out


def backfill(
    spark: SparkSession, feed_dir: str, store: Store, start=DEFAULT_START, end=DEFAULT_END, months=None,
    mob: int = 6, dpd: int = 30, landed_by=None, read=read_feed,
) -> dict:
    """Bronze, then silver from bronze, then gold from silver, for the
    requested months; returns rows written per table and month.

    ``landed_by`` restricts bronze to rows that had arrived by then, and
    ``read`` opens the feeds (see ``land_bronze``)."""
    days = _months(start, end, months)
    out = land_bronze(spark, feed_dir, store, months=days, landed_by=landed_by, read=read)
    out.update(build_silver(spark, store, months=days))
    out.update(build_gold(spark, store, months=days, mob=mob, dpd=dpd))
    return out


def stored_tables(spark: SparkSession, store: Store) -> dict[str, DataFrame]:
    """All seven stored tables by name."""
    return (
        {t: read_bronze(spark, store, t) for t in FEED_OF_BRONZE}
        | {t: read_silver(spark, store, t) for t in SILVER_SCHEMAS}
        | {GOLD_LABEL_STORE: read_label_store(spark, store)}
    )


def counts_frame(spark: SparkSession, written: dict) -> DataFrame:
    """``{table: {month: rows}}`` as ``(table_name, snapshot_date, row_count)``.

    The counts were observed while the tables were written; this is a
    report of one row per table and requested month.
    """
    rows = [(t, m, int(n)) for t, per_month in written.items() for m, n in per_month.items()]
    return spark.createDataFrame(rows, "table_name string, snapshot_date date, row_count bigint").orderBy(
        "table_name", "snapshot_date"
    )
