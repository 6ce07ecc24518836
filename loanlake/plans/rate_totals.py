"""Default-rate reports in one table, those over the ledger from totals per month that add up.

One pass over the ledger gives the rows and defaults of its four reports for
each month.  Stored by month, these totals keep the reports current: after a month
is added or rebuilt only its own ledger rows are read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.plans import reports
from loanlake.plans.reports import default_col

RATE_TOTALS = "ledger_rate_totals"
RATE_TOTALS_SCHEMA = "report string, value long, row_count long, defaults long, snapshot_date date"

BY_SNAPSHOT = "default_rate_by_snapshot"


def monthly_rate_totals(loans: DataFrame, dpd: int = 30, cohort_before: str = "2024-01-01") -> DataFrame:
    """``row_count`` and ``defaults`` of every group of every report, per snapshot month.

    ``value`` is the group's number, for dates the days since 1970.  The ledger
    is read and shuffled once; only its totals per combination of groups are
    then dealt to the reports."""
    in_cohort = F.coalesce(F.col("loan_start_date") < F.to_date(F.lit(cohort_before)), F.lit(False))
    cells = loans.groupBy("snapshot_date", "mob", "installments_missed", in_cohort.alias("in_cohort")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(default_col(dpd)).alias("defaults")
    )
    groups = {
        "default_rate_by_mob": F.col("mob"),
        "default_rate_by_missed": F.col("installments_missed"),
        BY_SNAPSHOT: F.unix_date("snapshot_date"),
    }
    dealt = [F.struct(F.lit(report).alias("report"), value.cast("long").alias("value")) for report, value in groups.items()]
    cohort = F.struct(F.lit("cohort_bad_rate_by_mob").alias("report"), F.col("mob").cast("long").alias("value"))
    group = F.explode(F.array(*dealt, F.when(F.col("in_cohort"), cohort))).alias("group")
    return (
        cells.select("snapshot_date", "row_count", "defaults", group)
        .where("group is not null")
        .groupBy("group.report", "group.value", "snapshot_date")
        .agg(F.sum("row_count").alias("row_count"), F.sum("defaults").cast("long").alias("defaults"))
        .select("report", "value", "row_count", "defaults", "snapshot_date")
    )


def ledger_rates(totals: DataFrame) -> DataFrame:
    """The reports that the totals of some months make: ``report``, ``value``, ``bucket`` (as text), counts and rate."""
    text = F.when(F.col("report") == BY_SNAPSHOT, F.date_from_unix_date(F.col("value").cast("int")).cast("string"))
    return (
        totals.groupBy("report", "value")
        .agg(F.sum("row_count").alias("row_count"), F.sum("defaults").alias("defaults"))
        .select(
            "report",
            "value",
            F.coalesce(text, F.col("value").cast("string")).alias("bucket"),
            "row_count",
            "defaults",
            (F.col("defaults") / F.col("row_count")).alias("default_rate"),
        )
    )


def all_default_rates(spark: SparkSession, loans: DataFrame, attrs: DataFrame, fin: DataFrame) -> DataFrame:
    """The nine default-rate reports stacked: ``report``, ``position``, ``bucket`` (as text) and ``default_rate``."""
    tables = (loans, attrs, fin)
    others = {
        "default_rate_by_age_group": (reports.default_rate_by_age_group(*tables), "age_group", "age_group"),
        "default_rate_by_income": (reports.default_rate_by_income(spark, *tables), "bucket_idx", "bucket"),
        "default_rate_by_card_count": (reports.default_rate_by_card_count(*tables), "Num_Credit_Card", "Num_Credit_Card"),
        "default_rate_by_utilization": (reports.default_rate_by_utilization(spark, *tables), "bucket_idx", "bucket"),
        "default_rate_by_dti": (reports.default_rate_by_dti(spark, *tables), "bucket_idx", "bucket"),
    }
    place = F.row_number().over(Window.partitionBy("report").orderBy("value")).alias("position")
    ledger = ledger_rates(monthly_rate_totals(loans)).select("report", place, "bucket", "default_rate")
    parts = [
        report.select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy(order)).alias("position"),
            F.col(group).cast("string").alias("bucket"),
            "default_rate",
        )
        for name, (report, order, group) in others.items()
    ]
    return reduce(DataFrame.unionByName, parts, ledger)
