"""The three raw feeds: where they live and how to read them.

A feed folder holds one Parquet dataset per feed, named ``<feed>.parquet``.
Reads pass the declared schema and leave filters and projections to the
caller, so Catalyst pushes the calendar filter and the needed columns into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.sources.schemas import ATTRIBUTES_FEED_SCHEMA, FINANCIALS_FEED_SCHEMA, LEDGER_FEED_SCHEMA

LEDGER = "lms_loan_daily"
ATTRIBUTES = "features_attributes"
FINANCIALS = "features_financials"

FEED_SCHEMAS = {
    LEDGER: LEDGER_FEED_SCHEMA,
    ATTRIBUTES: ATTRIBUTES_FEED_SCHEMA,
    FINANCIALS: FINANCIALS_FEED_SCHEMA,
}


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(feed_dir, name))


def read_feeds(spark: SparkSession, feed_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(ledger, attributes, financials)`` from one feed folder."""
    return tuple(read_feed(spark, feed_dir, n) for n in (LEDGER, ATTRIBUTES, FINANCIALS))


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed delivered as header CSV files, read with its declared schema.

    Nothing is inferred and nothing is trimmed: text comes back byte for
    byte, an empty unquoted field is NULL and ``""`` is an empty string.
    Partition folders under ``path`` (if any) are ignored.
    """
    from loanlake.sources.store import CSV_READ_OPTIONS

    schema = FEED_SCHEMAS[name]
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path).select(*schema.names)


def read_csv_delivery(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """A feed from a folder of CSV deliveries, one folder ``<feed>.csv`` per feed; a stand-in for ``read_feed``."""
    return read_csv_feed(spark, f"{feed_dir.rstrip('/')}/{name}.csv", name)
