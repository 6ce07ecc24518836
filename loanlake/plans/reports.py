"""Default-rate reports and data-quality audits.

Every rate is the mean of the default flag over loan-month rows, each row
counted once per occurrence.  Grouped reports aggregate with Spark's
two-phase (map-side partial, then merge) aggregation, so a hot key such as
the bulk borrower never lands in one task.

Reports over the analysis rows (the date-free history join, where a
customer's ``a`` attribute rows and ``f`` financial rows turn each of their
ledger rows into ``a * f`` rows) are computed without building that
fan-out: each table is first reduced to per-customer counts, and a
customer's contribution to a group is the product of those counts.  Every
join below is on a key that is unique on at least one side, so no join
multiplies rows and the bulk borrower is one row per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions import cut, month_calendar, threshold_flag
from loanlake.functions.dates import DEFAULT_END, DEFAULT_START

KEY = "Customer_ID"

# Annual-income bands, right-closed on the 32-bit value; labels use an en dash.
INCOME_EDGES = (0, 20000, 50000, 100000, 200000, float("inf"))
INCOME_LABELS = ("<20k", "20k–50k", "50k–100k", "100k–200k", "200k+")
# Utilisation bands on Credit_Utilization_Ratio / 100 as a 32-bit float.
UTILIZATION_EDGES = (0, 0.2, 0.3, 0.4, 0.5, 0.6)
UTILIZATION_LABELS = ("0–20%", "20–30%", "30–40%", "40–50%", "50–60%")
# Debt-to-income bands; the last band stops at 1.5.
DTI_EDGES = (0, 0.2, 0.5, 0.8, 1.5)
DTI_LABELS = ("0–0.2", "0.2–0.5", "0.5–0.8", "0.8+")


def default_col(dpd: int = 30) -> Column:
    """1 when days past due reach ``dpd``, else 0 (NULL gives 0)."""
    return threshold_flag("dpd", dpd)


def utilization_norm(c="Credit_Utilization_Ratio") -> Column:
    """Utilisation percent as a 32-bit fraction."""
    return (F.col(c) / 100.0).cast("float")


# ---------------------------------------------------------------- ledger rates


def rate_by(loans: DataFrame, key: str, dpd: int = 30, name: str = "default_rate") -> DataFrame:
    """Mean default flag per value of ``key`` (NULL keys kept as a group)."""
    return loans.groupBy(key).agg(F.avg(default_col(dpd).cast("double")).alias(name)).orderBy(key)


def default_rate_by_mob(loans: DataFrame, dpd: int = 30) -> DataFrame:
    return rate_by(loans, "mob", dpd)


def default_rate_by_missed(loans: DataFrame, dpd: int = 30) -> DataFrame:
    return rate_by(loans, "installments_missed", dpd)


def default_rate_by_snapshot(loans: DataFrame, dpd: int = 30) -> DataFrame:
    return rate_by(loans, "snapshot_date", dpd)


def cohort_bad_rate_by_mob(loans: DataFrame, before="2024-01-01", dpd: int = 30) -> DataFrame:
    """Bad rate per months on book for loans started strictly before ``before``."""
    cohort = loans.where(F.col("loan_start_date") < F.to_date(F.lit(str(before))))
    return rate_by(cohort, "mob", dpd, name="bad_rate")


# ---------------------------------------------------------------- audits


def count_per_snapshot(df: DataFrame, name: str, cond: Column) -> DataFrame:
    """Rows matching ``cond`` and all rows, per snapshot present."""
    return (
        df.groupBy("snapshot_date")
        .agg(F.count_if(cond).alias(name), F.count(F.lit(1)).alias("row_count"))
        .orderBy("snapshot_date")
    )


def overdue_without_due_audit(loans: DataFrame) -> DataFrame:
    """Rows whose dpd is undefined (arrears while nothing was due)."""
    return count_per_snapshot(loans, "null_dpd_count", F.col("dpd").isNull())


def short_month_dpd_audit(loans: DataFrame) -> DataFrame:
    """Rows whose one missed installment spans February (dpd 28 or 29)."""
    return count_per_snapshot(loans, "short_month_rows", F.col("dpd").isin(28, 29))


def label_store_null_audit(store: DataFrame, col: str = "Annual_Income") -> DataFrame:
    """Label rows with no ``col`` per snapshot."""
    return count_per_snapshot(store, "null_count", F.col(col).isNull())


def null_audit(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count of every column per snapshot, one pass over the table.

    The per-column counts are gathered in one aggregation and then
    unpivoted to ``(table_name, column_name, snapshot_date, null_count,
    row_count)``.
    """
    cols = df.columns
    per_month = df.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stacked = per_month.select(
        "snapshot_date",
        "row_count",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("s"),
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("s.column_name").alias("column_name"),
        "snapshot_date",
        F.col("s.null_count").cast("bigint").alias("null_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def rows_per_month(spark: SparkSession, tables: dict, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rows per table and calendar month, every month listed with 0 when empty.

    ``tables`` maps a report name to a DataFrame with ``snapshot_date``.
    Each table is counted in one grouped aggregation; the calendar is a
    25-row frame joined to the counts.
    """
    cal = month_calendar(spark, start, end)
    parts = []
    for name, df in tables.items():
        counts = df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            cal.join(counts, "snapshot_date", "left").select(
                F.lit(name).alias("table_name"),
                "snapshot_date",
                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "snapshot_date")


def label_store_preview(store: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` label rows in a fixed order, with the store's row count.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n and a merge of
    those few rows; the total is a separate global count whose one number
    is attached as a literal.
    """
    order = [
        F.col(c).asc_nulls_first()
        for c in (
            "snapshot_date", "loan_id", "Customer_ID", "label", "Annual_Income",
            "Num_Credit_Card", "Credit_Utilization_Ratio", "debt_to_income_ratio",
        )
    ]
    top = store.orderBy(*order).limit(n)
    total = store.count()
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "position", *store.columns, F.lit(total).cast("bigint").alias("total_rows")
    ).orderBy("position")


# ---------------------------------------------------------------- history-join reports


def _ledger_per_customer(loans: DataFrame, dpd: int) -> DataFrame:
    return (
        loans.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(default_col(dpd)).alias("_d"))
    )


def _rows_per_customer(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(KEY).agg(F.count(F.lit(1)).alias(name))


def _history_rate(
    loans: DataFrame, attrs: DataFrame, fin: DataFrame, group: Column, side: str, dpd: int
) -> DataFrame:
    """Mean default per value of ``group`` over the history-join rows.

    ``group`` is an expression over the attribute rows (``side="attrs"``)
    or the financial rows (``side="fin"``).  With ``n``/``d`` a customer's
    ledger rows/defaults, ``g`` their rows on the grouped side with that
    value and ``o`` their row count on the other side (at least 1, as the
    left join keeps one NULL row), the group's rate is
    ``sum(d * g * o) / sum(n * g * o)``.  Rows whose group value is NULL
    are left out.
    """
    grouped_side, other_side = (attrs, fin) if side == "attrs" else (fin, attrs)
    per_group = (
        grouped_side.select(KEY, group.alias("_g"))
        .where(F.col("_g").isNotNull())
        .groupBy(KEY, "_g")
        .agg(F.count(F.lit(1)).alias("_gc"))
    )
    other = _rows_per_customer(other_side, "_oc")
    ledger = _ledger_per_customer(loans, dpd)
    joined = ledger.join(per_group, KEY).join(other, KEY, "left")
    weight = F.col("_gc") * F.coalesce(F.col("_oc"), F.lit(1))
    return joined.groupBy("_g").agg(
        (F.sum(F.col("_d") * weight) / F.sum(F.col("_n") * weight)).cast("double").alias("default_rate")
    )


def default_rate_by_age_group(loans, attrs, fin, dpd: int = 30) -> DataFrame:
    rates = _history_rate(loans, attrs, fin, F.col("age_group"), "attrs", dpd)
    return rates.select(F.col("_g").alias("age_group"), "default_rate").orderBy("age_group")


def default_rate_by_card_count(loans, attrs, fin, dpd: int = 30) -> DataFrame:
    rates = _history_rate(loans, attrs, fin, F.col("Num_Credit_Card"), "fin", dpd)
    return rates.select(F.col("_g").cast("int").alias("Num_Credit_Card"), "default_rate").orderBy("Num_Credit_Card")


def _band_report(
    spark: SparkSession, loans, attrs, fin, value: Column, edges: Sequence, labels: Sequence[str], dpd: int
) -> DataFrame:
    idx, _ = cut(value, edges, labels)
    rates = _history_rate(loans, attrs, fin, idx, "fin", dpd)
    bands = spark.createDataFrame(list(enumerate(labels, start=1)), "bucket_idx int, bucket string")
    return (
        bands.join(rates, bands.bucket_idx == rates._g, "left")
        .select("bucket_idx", "bucket", "default_rate")
        .orderBy("bucket_idx")
    )


def default_rate_by_income(spark, loans, attrs, fin, dpd: int = 30) -> DataFrame:
    return _band_report(spark, loans, attrs, fin, F.col("Annual_Income"), INCOME_EDGES, INCOME_LABELS, dpd)


def default_rate_by_utilization(spark, loans, attrs, fin, dpd: int = 30) -> DataFrame:
    return _band_report(spark, loans, attrs, fin, utilization_norm(), UTILIZATION_EDGES, UTILIZATION_LABELS, dpd)


def default_rate_by_dti(spark, loans, attrs, fin, dpd: int = 30) -> DataFrame:
    return _band_report(spark, loans, attrs, fin, F.col("debt_to_income_ratio"), DTI_EDGES, DTI_LABELS, dpd)


def history_join_fanout(loans: DataFrame, attrs: DataFrame, fin: DataFrame) -> DataFrame:
    """Per customer with ledger rows: rows in each table and the rows the
    history join makes for them."""
    ledger = loans.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("ledger_rows"))
    a = _rows_per_customer(attrs, "attr_rows")
    f = _rows_per_customer(fin, "fin_rows")
    out = ledger.join(a, KEY, "left").join(f, KEY, "left").select(
        KEY,
        F.col("ledger_rows").cast("bigint").alias("ledger_rows"),
        F.coalesce("attr_rows", F.lit(0)).cast("bigint").alias("attr_rows"),
        F.coalesce("fin_rows", F.lit(0)).cast("bigint").alias("fin_rows"),
    )
    return out.withColumn(
        "frame_rows",
        (F.col("ledger_rows") * F.greatest("attr_rows", F.lit(1)) * F.greatest("fin_rows", F.lit(1))).cast("bigint"),
    ).orderBy(KEY)


def feature_timing_coverage(loans: DataFrame, fin: DataFrame, mob: int = 6) -> DataFrame:
    """Per label month: label rows, those with same-month financials, and
    those with a financial row dated on or before the loan's start.

    Both checks are semi-join style: the financial side is reduced to
    distinct ``(customer, date)`` pairs or to each customer's earliest
    capture date, so a match never multiplies a ledger row.
    """
    at_mob = loans.where(F.col("mob") == mob)
    same = fin.select(KEY, "snapshot_date").distinct().withColumn("_same", F.lit(1))
    first = fin.groupBy(KEY).agg(F.min("snapshot_date").alias("_first"))
    joined = at_mob.join(same, [KEY, "snapshot_date"], "left").join(first, KEY, "left")
    return (
        joined.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("label_rows"),
            F.count_if(F.col("_same") == 1).alias("same_month_rows"),
            F.count_if(F.col("_first") <= F.col("loan_start_date")).alias("at_start_rows"),
        )
        .orderBy("snapshot_date")
    )
