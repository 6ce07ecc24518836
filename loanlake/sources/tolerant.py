"""Tolerant scan of a stored table: read what can be read, report the rest.

Files that cannot be opened are skipped by the reader
(``ignoreCorruptFiles``); which files those were is found by comparing the
table's file listing, taken as a distributed ``binaryFile`` scan that never
loads file contents, with the files that actually produced rows
(``_metadata.file_path``).  Damage that only shows while decoding a page,
after a file opened, is not caught here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def tolerant_read(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of the readable Parquet files under ``root``."""
    return spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(root)


#: Parquet files begin and end with these bytes; one without rows is smaller than the limit.
MAGIC, EMPTY_FILE_BYTES = b"PAR1", 1 << 16


def tolerant_scan_report(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """One row per data file under ``root``: ``file_path``, ``bytes``, ``rows_read`` and ``status``.

    ``status`` is ``read``, ``empty`` for an intact file without rows (a
    cleared month has one), or ``skipped`` for a file that could not be opened."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(root)
    )
    read = (
        tolerant_read(spark, root, schema)
        .select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows_read"))
    )
    # Only small files are opened here: the length is known from the listing.
    whole = (F.substring("content", 1, 4) == F.lit(MAGIC)) & (F.substring("content", -4, 4) == F.lit(MAGIC))
    small = files.where(F.col("length") < EMPTY_FILE_BYTES).select(F.col("path").alias("file_path"), whole.alias("intact"))
    return (
        files.select(F.col("path").alias("file_path"), F.col("length").alias("bytes"))
        .join(read, "file_path", "left")
        .join(small, "file_path", "left")
        .select(
            "file_path",
            "bytes",
            F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
            F.when(F.col("rows_read") > 0, "read").when(F.col("intact"), "empty").otherwise("skipped").alias("status"),
        )
        .orderBy("file_path")
    )
