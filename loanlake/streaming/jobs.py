"""The monthly layers kept up to date as feed rows arrive.

Each feed is read as a file stream with its declared schema; new files in
the feed folder are new rows.  Progress lives in a checkpoint folder beside
the output, so a stopped stream resumes where it left off without losing or
repeating rows.  The jobs below run each stream until every row available
now has been processed (``availableNow``), then return what was written,
read back; on a cluster the same queries run with a processing-time trigger.

* Row-by-row layers (bronze, silver, ledger-only labels) are stateless
  projections appended to a snapshot-partitioned file sink, whose commit
  log makes the append exactly-once.  A late row simply lands in its own
  snapshot's partition.
* The label store joins three feeds whose rows may arrive in any order.
  Rather than a stream-stream join (whose watermark would drop features
  that arrive late), every micro-batch is stored in silver under its own
  batch folder, and the months that batch touched are rebuilt from stored
  silver.  A replayed batch overwrites its own folder, so a restart
  repeats nothing.
* Defaults and cures depend on a loan's whole history, and a late row can
  disprove events already reported.  The state store keeps what is known of
  each loan; every micro-batch files the complete events of the loans it
  changed, and readers take each loan's newest.
* The running default rate per months on book is a streaming aggregation
  whose per-mob totals live in the checkpointed state store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanlake.operators.gold import gold_label_store, gold_labels
from loanlake.operators.silver import calendar_rows, silver_attributes, silver_financials, silver_loans
from loanlake.plans.reports import default_col
from loanlake.plans.risk import default_events, loan_histories
from loanlake.sources.feeds import ATTRIBUTES, FEED_SCHEMAS, FINANCIALS, LEDGER
from loanlake.sources.schemas import (
    LABEL_STORE_SCHEMA,
    SILVER_ATTRIBUTES_SCHEMA,
    SILVER_FINANCIALS_SCHEMA,
    SILVER_LOANS_SCHEMA,
)
from loanlake.sources.store import (
    BRONZE_LOANS,
    CSV_OPTIONS,
    CSV_ROWS_PER_FILE,
    GOLD_LABEL_STORE,
    PARTITION,
    SILVER_ATTRIBUTES,
    SILVER_FINANCIALS,
    SILVER_LOANS,
    Store,
    read_snapshots,
    write_snapshots,
)

BATCH = "batch_id"
GOLD_LABELS = "gold_labels"
MOB_TOTALS = "default_totals_by_mob"
LABEL_DEF = "label_def"

GOLD_LABELS_SCHEMA = "loan_id string, Customer_ID string, label int, label_def string, snapshot_date date"
DEFAULT_EVENTS = "default_events"
DEFAULT_EVENTS_SCHEMA = "loan_id string, events array<struct<snapshot_date: date, event: string, dpd: int>>, batch_id long"
MOB_TOTALS_SCHEMA = "mob int, rows bigint, defaults bigint"


def stream_path(feed_dir: str, name: str) -> str:
    """A glob matching exactly ``<feed>.parquet``, file or folder.

    A file stream needs a folder or a glob; the one-character class keeps
    the pattern exact while letting a single-file feed be streamed too.
    """
    return f"{feed_dir.rstrip('/')}/{name}.parque[t]"


def read_feed_stream(spark: SparkSession, feed_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream of rows with its declared schema (no inference)."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(feed_dir, name))


def checkpoint_path(store: Store, name: str) -> str:
    return f"{store.root.rstrip('/')}/_checkpoints/{name}"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed every row; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def append_partitioned(rows: DataFrame, root: str, checkpoint: str, fmt: str = "parquet", once: bool = True) -> StreamingQuery:
    """Append a stream to a snapshot-partitioned file sink (exactly-once)."""
    writer = (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .partitionBy(PARTITION)
        .option("checkpointLocation", checkpoint)
    )
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(root)


def _append_and_read(spark, rows: DataFrame, store: Store, table: str, schema, fmt="parquet") -> DataFrame:
    run_until_caught_up(append_partitioned(rows, store.path(table), checkpoint_path(store, table), fmt=fmt))
    return read_snapshots(spark, store.path(table), schema, fmt=fmt).select(*schema.names)


def _calendar_stream(spark, feed_dir, feed) -> DataFrame:
    return calendar_rows(read_feed_stream(spark, feed_dir, feed))


# ---------------------------------------------------------------- row-by-row layers


def streaming_bronze_ledger(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar-month ledger rows appended, unchanged, to bronze CSV as they arrive."""
    store = Store.fresh(spark)
    rows = _calendar_stream(spark, feed_dir, LEDGER)
    schema = FEED_SCHEMAS[LEDGER]
    return _append_and_read(spark, rows, store, BRONZE_LOANS, schema, fmt="csv")


def streaming_silver_ledger(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ledger rows typed and given delinquency columns as they arrive."""
    store = Store.fresh(spark)
    rows = silver_loans(_calendar_stream(spark, feed_dir, LEDGER))
    return _append_and_read(spark, rows, store, SILVER_LOANS, SILVER_LOANS_SCHEMA)


def streaming_silver_attributes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Attribute rows cleaned as they arrive; the identity number is never written."""
    store = Store.fresh(spark)
    rows = silver_attributes(_calendar_stream(spark, feed_dir, ATTRIBUTES))
    return _append_and_read(spark, rows, store, SILVER_ATTRIBUTES, SILVER_ATTRIBUTES_SCHEMA)


def streaming_silver_financials(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Financial rows cleaned as they arrive."""
    store = Store.fresh(spark)
    rows = silver_financials(_calendar_stream(spark, feed_dir, FINANCIALS))
    return _append_and_read(spark, rows, store, SILVER_FINANCIALS, SILVER_FINANCIALS_SCHEMA)


def streaming_gold_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Six-month, 30-day labels appended as the ledger rows that carry them arrive."""
    store = Store.fresh(spark)
    rows = gold_labels(silver_loans(_calendar_stream(spark, feed_dir, LEDGER)))
    schema = StructType.fromDDL(GOLD_LABELS_SCHEMA)
    return _append_and_read(spark, rows, store, GOLD_LABELS, schema)


# ---------------------------------------------------------------- label store from three streams


class LabelStoreStream:
    """Keeps a label store current while its three feeds arrive as streams.

    Each micro-batch is cleaned and stored in its silver table under
    ``snapshot_date=<month>/batch_id=<n>`` (a replayed batch overwrites its
    own folders), then the label-store months the batch touched are rebuilt
    from everything stored so far.  Features that arrive after their ledger
    row therefore still reach it, and a month whose features never arrive
    keeps NULL features.
    """

    SILVER = {
        LEDGER: (SILVER_LOANS, silver_loans, SILVER_LOANS_SCHEMA),
        ATTRIBUTES: (SILVER_ATTRIBUTES, silver_attributes, SILVER_ATTRIBUTES_SCHEMA),
        FINANCIALS: (SILVER_FINANCIALS, silver_financials, SILVER_FINANCIALS_SCHEMA),
    }

    def __init__(self, spark: SparkSession, store: Store, mob: int = 6, dpd: int = 30):
        self.spark, self.store, self.mob, self.dpd = spark, store, mob, dpd
        self.label_def = f"{int(dpd)}dpd_{int(mob)}mob"

    def _silver(self, feed: str) -> DataFrame:
        table, _, schema = self.SILVER[feed]
        return read_snapshots(self.spark, self.store.path(table), schema).select(*schema.names)

    def rebuild_months(self, months) -> dict:
        """Rebuild the given label-store months from stored silver."""
        months = sorted(set(months))
        if not months:
            return {}
        loans = calendar_rows(self._silver(LEDGER), dates=months)
        attrs = calendar_rows(self._silver(ATTRIBUTES), dates=months)
        fin = calendar_rows(self._silver(FINANCIALS), dates=months)
        labels = gold_label_store(loans, attrs, fin, mob=self.mob, dpd=self.dpd)
        return write_snapshots(
            labels, self.store.path(GOLD_LABEL_STORE), months,
            extra_partitions=(LABEL_DEF,), static={LABEL_DEF: self.label_def},
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        """Clean and store a micro-batch's rows of each feed, then rebuild the months they touch.

        The batch is read again for each feed rather than cached: cached rows take several
        times the room of the files, and every task would read whole file splits of them."""
        touched = set()
        for feed, (table, clean, _) in self.SILVER.items():
            stored = Observation()
            (
                clean(batch.where(F.col("feed") == feed).select(f"{feed}.*"))
                .withColumn(BATCH, F.lit(int(batch_id)))
                .hint("rebalance", F.col(PARTITION))
                .observe(stored, F.collect_set(PARTITION).alias("months"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION, BATCH)
                .parquet(self.store.path(table))
            )
            touched.update(stored.get.get("months") or ())  # nothing is observed of a feed without rows
        self.rebuild_months(touched)

    def start(self, feed_dir: str, once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """One query over all three feeds, so a month never has two writers."""
        feeds = []
        for feed in self.SILVER:
            rows = calendar_rows(read_feed_stream(self.spark, feed_dir, feed, max_files_per_trigger))
            feeds.append(rows.select(F.lit(feed).alias("feed"), F.struct("*").alias(feed)))
        arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
        writer = arriving.writeStream.foreachBatch(self._write).option(
            "checkpointLocation", checkpoint_path(self.store, "label_store")
        )
        writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 minutes")
        return writer.start()

    def read(self) -> DataFrame:
        df = read_snapshots(self.spark, self.store.path(GOLD_LABEL_STORE), LABEL_STORE_SCHEMA)
        return df.select(*LABEL_STORE_SCHEMA.names).where(F.col(LABEL_DEF) == self.label_def)


def streaming_label_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Six-month label store kept current from the three feed streams."""
    job = LabelStoreStream(spark, Store.fresh(spark))
    run_until_caught_up(job.start(feed_dir))
    return job.read()


# ---------------------------------------------------------------- running default rate


def default_totals_by_mob(loans: DataFrame, dpd: int = 30) -> DataFrame:
    """Running ledger rows and defaults per months on book (a stateful aggregation)."""
    return loans.groupBy("mob").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(default_col(dpd)).cast("bigint").alias("defaults"),
    )


def streaming_default_rate_by_mob(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Default rate per months on book, kept current as ledger rows arrive.

    Totals per mob live in the checkpointed state store; after every
    micro-batch the complete totals (one row per mob) replace a small
    Parquet table, from which the rate is read.
    """
    store = Store.fresh(spark)
    totals_root = store.path(MOB_TOTALS)
    totals = default_totals_by_mob(silver_loans(_calendar_stream(spark, feed_dir, LEDGER)))

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(totals_root)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(replace_totals)
        .option("checkpointLocation", checkpoint_path(store, MOB_TOTALS))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    try:
        stored = spark.read.schema(MOB_TOTALS_SCHEMA).parquet(totals_root)
    except AnalysisException:
        stored = spark.createDataFrame([], MOB_TOTALS_SCHEMA)
    return stored.select(
        F.col("mob").cast("int").alias("mob"),
        (F.col("defaults") / F.col("rows")).cast("double").alias("default_rate"),
    ).orderBy("mob")


# ---------------------------------------------------------------- defaults and cures


def start_default_events(spark: SparkSession, feed_dir: str, store: Store, once: bool = True) -> StreamingQuery:
    """Keep ``store``'s table of default events current with the arriving ledger.

    A replayed micro-batch overwrites its own folder, so a restart repeats
    nothing.  The state holds a few values per ledger row."""
    root = store.path(DEFAULT_EVENTS)

    def file_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH}={int(batch_id)}")

    events = default_events(loan_histories(silver_loans(_calendar_stream(spark, feed_dir, LEDGER))))
    writer = (
        events.writeStream.outputMode("update")
        .foreachBatch(file_changes)
        .option("checkpointLocation", checkpoint_path(store, DEFAULT_EVENTS))
    )
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def read_default_events(spark: SparkSession, store: Store) -> DataFrame:
    """The events as they stand: ``loan_id``, ``snapshot_date``, ``event`` (``default`` or ``cure``) and ``dpd``."""
    filed = read_snapshots(spark, store.path(DEFAULT_EVENTS), StructType.fromDDL(DEFAULT_EVENTS_SCHEMA))
    return filed.groupBy("loan_id").agg(F.max_by("events", BATCH).alias("events")).select("loan_id", F.inline("events"))


def streaming_default_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """When each loan falls into default and when it is current again, as ledger rows arrive in any order."""
    store = Store.fresh(spark)
    run_until_caught_up(start_default_events(spark, feed_dir, store))
    return read_default_events(spark, store)


__all__ = [
    "LabelStoreStream",
    "default_totals_by_mob",
    "read_default_events",
    "read_feed_stream",
    "start_default_events",
    "streaming_bronze_ledger",
    "streaming_default_events",
    "streaming_default_rate_by_mob",
    "streaming_gold_labels",
    "streaming_label_store",
    "streaming_silver_attributes",
    "streaming_silver_financials",
    "streaming_silver_ledger",
]
