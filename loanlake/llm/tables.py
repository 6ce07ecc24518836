"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.sources.store import shared_dir

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    Later stages read the stored rows, so a lost executor never repeats the
    work that led to them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the running job has written itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def complete_folder(spark: SparkSession, parent: str) -> str | None:
    """A folder in ``parent`` that a job has written to its end, if there is one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


#: A group with more rows than this is joined without gathering its rows, as is any that has a ten-thousandth of all.
HOT_ROWS, HOT_SHARE = 10_000, 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Add to each row what ``groups`` knows of its ``key``; every key has one group.

    ``size`` is the column of ``groups`` with the number of rows in a group.
    The rows of large groups stay where they are: at most ``HOT_SHARE`` groups
    can have that share of all rows, so those are few enough to broadcast.  All
    others are joined by a shuffle.  ``rows`` and ``groups`` are read twice,
    so they should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > max(HOT_ROWS, total // HOT_SHARE)
    hot = groups.where(large)
    if hot.isEmpty():
        return rows.join(groups, key)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(groups.where(~large), key))


def running_total(
    df: DataFrame, group: str, order: str, value: str, out: str, ties: tuple[str, ...] = (),
    about: DataFrame | None = None, slices_log2: int = 10,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including each row, within ``group``.

    ``order`` is a 64-bit hash, so its top bits cut every group, however
    large, into even slices.  Slice sums (at most ``2**slices_log2`` rows a
    group) give each slice its starting total, and only the rows of one slice
    are then sorted together.  NULL is a group like any other.

    ``about`` may hold more columns about each ``group``, which are added too.
    They travel with the slice sums, so rows are shuffled once in all.
    """
    # A struct that holds NULL equals another one, so it can serve as a plain key.
    key, place, before = f"{out}_key", f"{out}_slice", f"{out}_before"
    sliced = df.withColumns({key: F.struct(F.col(group)), place: F.shiftright(order, 64 - slices_log2)})
    sums = sliced.groupBy(key, place).agg(F.sum(value).alias(f"{out}_sum"))
    earlier = Window.partitionBy(key).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn(before, F.coalesce(F.sum(f"{out}_sum").over(earlier), F.lit(0))).drop(f"{out}_sum")
    if about is not None:
        starts = starts.join(about.withColumn(key, F.struct(F.col(group))).drop(group), key)
    within = Window.partitionBy(key, place).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.join(starts, [key, place])
        .withColumn(out, F.sum(value).over(within) + F.col(before))
        .drop(key, place, before)
    )


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
