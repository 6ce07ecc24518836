"""Where stored tables live, and the shared folder jobs write into.

A store is a root folder with one snapshot-partitioned dataset per table.
Jobs that need somewhere to write, and have not been given a root, take a
fresh folder under the session's checkpoint directory: on a cluster that is
the shared folder named by ``spark.checkpoint.dir``.  Only a local session
with no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

BRONZE_LOANS = "bronze_loan_daily"
BRONZE_ATTRIBUTES = "bronze_attributes"
BRONZE_FINANCIALS = "bronze_financials"
SILVER_LOANS = "silver_loan_daily"
SILVER_ATTRIBUTES = "silver_attributes"
SILVER_FINANCIALS = "silver_financials"
GOLD_LABEL_STORE = "gold_label_store"

BRONZE_TABLES = (BRONZE_LOANS, BRONZE_ATTRIBUTES, BRONZE_FINANCIALS)
SILVER_TABLES = (SILVER_LOANS, SILVER_ATTRIBUTES, SILVER_FINANCIALS)
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + (GOLD_LABEL_STORE,)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlake-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared directory."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Store:
    """Paths of the stored bronze, silver and gold tables under one root."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Store":
        return cls(fresh_dir(spark, "loanlake-store"))


# Options that keep bronze CSV text byte for byte: no trimming on either
# side, NULL as an empty unquoted field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field is the parser's null marker and "" the
# empty string; the marker is a NUL character no feed text consists of, so
# the two stay apart.
# Text may hold line breaks, so a file is read as a whole rather than split at
# lines; writers keep files small enough for that.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "mode": "PERMISSIVE", "multiLine": "true"}
CSV_ROWS_PER_FILE = 500_000

PARTITION = "snapshot_date"


def _partition_dir(root: str, day) -> str:
    return f"{root.rstrip('/')}/{PARTITION}={day.isoformat()}"


def write_snapshots(
    df: DataFrame,
    root: str,
    months,
    fmt: str = "parquet",
    extra_partitions: tuple[str, ...] = (),
    static: dict | None = None,
    by_month: bool = False,
) -> dict:
    """Replace exactly the requested months of a snapshot-partitioned table.

    ``df`` must hold only rows of ``months``.  Rows are first brought together
    by month; adaptive execution sizes the writing tasks by data, so a large
    month is written by many tasks and a small one leaves a single file.  One
    dynamic-overwrite write replaces the partitions that receive rows; per-month
    row counts are gathered by the writing tasks with ``observe``, so nothing is
    scanned twice and repeated tasks count once.  A requested month that received
    no rows is then overwritten with an empty dataset, so stale rows from an
    earlier run cannot survive.

    ``extra_partitions`` are partition columns written before the snapshot
    date (a label store keeps one folder per label definition); ``static``
    names their values for this write, which scopes the clearing of empty
    months to that definition.  ``by_month`` says that the rows come from files
    of one month each, as those of a stored table do: they are then written by the
    tasks that read them, without a shuffle.

    Returns ``{month: rows written}`` for every requested month.
    """
    months = sorted(set(months))
    spark = df.sparkSession
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    if months:
        counts = [F.count_if(F.col(PARTITION) == F.lit(m)).alias(f"m{i}") for i, m in enumerate(months)]
    else:
        counts = [F.count(F.lit(1)).alias("m_none")]
    gathered = df if by_month else df.hint("rebalance", *[F.col(c) for c in (*extra_partitions, PARTITION)])
    observed = gathered.observe(obs, *counts)
    writer = (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, PARTITION)
        .format(fmt)
    )
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.save(root)
    got = obs.get
    written = {m: int(got.get(f"m{i}", 0) or 0) for i, m in enumerate(months)}

    empty_schema = StructType([f for f in df.schema.fields if f.name not in (*extra_partitions, PARTITION)])
    prefix = root.rstrip("/")
    for name in extra_partitions:
        prefix = f"{prefix}/{name}={(static or {})[name]}"
    for m, n in written.items():
        if n == 0:
            empty = spark.createDataFrame([], empty_schema).write.mode("overwrite").format(fmt)
            if fmt == "csv":
                empty = empty.options(**CSV_OPTIONS)
            empty.save(_partition_dir(prefix, m))
    return written


def read_snapshots(
    spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read a snapshot-partitioned table with its declared schema; ``options`` are the reader's.

    The partition column comes from the folder names, so a filter on
    ``snapshot_date`` prunes folders before any file is opened.  A table
    that was never written reads as empty with the same columns.
    """
    read_schema = schema
    if fmt == "csv":
        # CSV columns are matched by position, and the partition column is
        # not in the files: declare the file columns only and take the
        # partition column from the folder names.
        read_schema = StructType([f for f in schema.fields if f.name != PARTITION])
    reader = spark.read.schema(read_schema).format(fmt).options(**(options or {}))
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    try:
        df = reader.load(root)
        if fmt == "csv" and PARTITION in schema.names:
            df = df.withColumn(PARTITION, F.col(PARTITION).cast(schema[PARTITION].dataType))
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
