"""Totals of everything that ranks below a value, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.sources.store import shared_dir


def totals_below(counts: DataFrame, group: str, value: str, amounts: Sequence[str]) -> DataFrame:
    """Add ``<amount>_below``, its sum over lower values of the ``group``, and ``<amount>_total``, over all.

    ``counts`` has one row per ``group`` and ``value``, neither of them NULL.
    Rows are dealt to tasks by ranges and stay there in a checkpoint; a task
    adds up its own rows and starts from the sums of those before it, so a
    group may be of any size."""
    shared_dir(counts.sparkSession)
    placed = counts.repartitionByRange(group, value).checkpoint().withColumn("part", F.spark_partition_id())
    sums = placed.groupBy(group, "part").agg(*[F.sum(a).alias(a) for a in amounts])
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        group,
        "part",
        *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"{a}_before") for a in amounts],
        *[F.sum(a).over(Window.partitionBy(group)).alias(f"{a}_total") for a in amounts],
    )
    lower = Window.partitionBy(group, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = {f"{a}_below": F.coalesce(F.sum(a).over(lower), F.lit(0)) + F.col(f"{a}_before") for a in amounts}
    return placed.join(starts, [group, "part"]).withColumns(below).drop("part", *[f"{a}_before" for a in amounts])
