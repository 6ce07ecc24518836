"""Find stored months that have lost rows, and rebuild only those.

Every write logs how many rows it stored per month.  The check reads each
table once, skipping what cannot be read, and compares.  It finds files that
are gone, cut off, or damaged inside: all Parquet columns are decoded with
their page checksums verified.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake.plans import layers
from loanlake.sources.feeds import FEED_SCHEMAS, read_feed
from loanlake.sources.schemas import LABEL_STORE_SCHEMA
from loanlake.sources.store import GOLD_LABEL_STORE, PARTITION, Store, read_snapshots

#: Read what can be read; a page whose checksum is wrong counts as unreadable.
SALVAGE = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true", "parquet.page.verify-checksum.enabled": "true"}


def _readable(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """Readable rows per month of one table: ``table_name, label_def, snapshot_date, row_count``."""
    whole = F.lit(True)
    if table in layers.FEED_OF_BRONZE:
        schema = FEED_SCHEMAS[layers.FEED_OF_BRONZE[table]]
        rows = read_snapshots(spark, store.path(table), schema, "csv", SALVAGE)
        whole = F.col("landed_at").isNotNull()  # the last field of a line, lost when the line is cut off
    else:
        schema = layers.SILVER_SCHEMAS.get(table, LABEL_STORE_SCHEMA)
        rows = read_snapshots(spark, store.path(table), schema, options=SALVAGE)
    label_def = F.col(layers.LABEL_DEF) if table == GOLD_LABEL_STORE else F.lit(None).cast("string")
    return rows.groupBy(F.lit(table).alias("table_name"), label_def.alias("label_def"), PARTITION).agg(
        F.count_if(whole).alias("row_count"),
        # Needs every column, so that damage in any of them shows.
        F.bit_xor(F.xxhash64(*schema.names)).alias("content"),
    )


def damaged_months(spark: SparkSession, store: Store) -> list:
    """Log entries of the months whose readable rows are not those that were stored.

    There is one entry per table, label definition and month, whatever the size of the tables."""
    key = ("table_name", "mob", "dpd", "feature_time", PARTITION)
    log = spark.read.schema(StructType.fromDDL(layers.STORED_ROWS_SCHEMA)).parquet(store.path(layers.STORED_ROWS))
    label_def = F.concat(F.col("dpd"), F.lit("dpd_"), F.col("mob"), F.lit("mob"))
    latest = (
        log.withColumn("label_def", label_def)
        .groupBy("table_name", "label_def", PARTITION)
        .agg(F.max_by(F.struct(*key, "label_def", "row_count"), "written_at").alias("entry"))
        .select("entry.*")
        .collect()
    )
    found = {}
    for table in sorted({entry.table_name for entry in latest}):
        found |= {(r.table_name, r.label_def, r.snapshot_date): r.row_count for r in _readable(spark, store, table).collect()}
    return [e for e in latest if found.get((e.table_name, e.label_def, e.snapshot_date), 0) != e.row_count]


def repair_months(spark: SparkSession, feed_dir: str, store: Store, read=read_feed) -> dict:
    """Rebuild the damaged months of each table from the layer before it; returns rows written per table and month.

    Bronze is repaired first and the label store last, so each is built from
    whole months.  A bronze month is landed anew from the feed, with any rows
    that have arrived since."""
    months = defaultdict(list)
    for entry in damaged_months(spark, store):
        months[entry.table_name, entry.mob, entry.dpd, entry.feature_time].append(entry.snapshot_date)
    out = defaultdict(dict)

    def repaired(written: dict) -> None:
        for table, per_month in written.items():
            for month, rows in per_month.items():
                out[table][month] = out[table].get(month, 0) + rows

    for bronze, feed in layers.FEED_OF_BRONZE.items():
        if days := months.get((bronze, None, None, None)):
            repaired(layers.land_bronze(spark, feed_dir, store, months=days, feeds=(feed,), read=read))
    for bronze, silver in layers.SILVER_OF_BRONZE.items():
        if days := months.get((silver, None, None, None)):
            repaired(layers.build_silver(spark, store, months=days, tables=(bronze,)))
    for (table, mob, dpd, feature_time), days in months.items():
        if table == GOLD_LABEL_STORE:
            repaired(layers.build_gold(spark, store, months=days, mob=mob, dpd=dpd, feature_time=feature_time))
    return dict(out)
