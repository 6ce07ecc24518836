"""What was known of a borrower's other loans on the day a loan started.

A borrower may hold any number of loans, so loans are never paired with each
other.  Each loan's state is worked out once per day on which its borrower
started a loan (days of the calendar, not loans, bound that number), the
states are added up per borrower and day, and a loan's own share is taken out
of the total again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAN = ("Customer_ID", "loan_id")
START = ("Customer_ID", "loan_start_date")
MICROS_PER_DAY = 86_400_000_000


def _loan_months(loans: DataFrame) -> DataFrame:
    """Per loan, its ``months`` by date and day of arrival: what the rows landed last that day say, the highest
    of several.  ``replaced`` is the day on which a correction of the same month landed, NULL if none did."""
    landed_day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / MICROS_PER_DAY).cast("int"))  # in UTC
    daily = (
        loans.where(F.col("Customer_ID").isNotNull())
        .groupBy(*LOAN, "snapshot_date", landed_day.alias("landed"))
        .agg(
            F.max(F.struct("landed_at", "dpd"))["dpd"].alias("dpd"),
            F.max(F.struct("landed_at", "balance"))["balance"].alias("balance"),
        )
    )

    def with_replacement(row: Column, i: Column) -> Column:
        later = F.get("sorted", i + 1)
        return row.withField("replaced", F.when(later["snapshot_date"] == row["snapshot_date"], later["landed"]))

    sorted_months = F.array_sort(F.collect_list(F.struct("snapshot_date", "landed", "dpd", "balance")))
    return (
        daily.groupBy(*LOAN)
        .agg(sorted_months.alias("sorted"))
        .select(*LOAN, F.transform("sorted", with_replacement).alias("months"))
    )


def _states(loan_days: DataFrame) -> DataFrame:
    """Each loan's state from what had landed before ``loan_start_date``; loans unknown by then are left out."""
    day = F.col("loan_start_date")

    def known(row: Column) -> Column:
        return (row["landed"] < day) & ~F.coalesce(row["replaced"] < day, F.lit(False))

    latest = F.array_max(F.transform("known", lambda row: F.struct(row["snapshot_date"], row["balance"])))
    return (
        loan_days.select(*LOAN, "loan_start_date", F.filter("months", known).alias("known"))
        .where(F.size("known") > 0)
        .select(
            *LOAN,
            "loan_start_date",
            F.array_max(F.transform("known", lambda row: row["dpd"])).alias("worst"),
            # Decimals add up exactly, so that taking a loan out of a total leaves no residue.
            latest["balance"].cast("double").cast("decimal(28,10)").alias("owed"),
        )
    )


def borrower_history_at_start(loans: DataFrame, dpd: int = 30) -> DataFrame:
    """Per loan, the state of its borrower's other loans on the day it started.

    ``loans`` are silver ledger rows.  Only rows that had landed before that
    day (UTC) count, and of a month sent several times the rows landed last
    by then.  ``other_loans`` are the loans known, ``defaulted_loans`` those
    that had been ``dpd`` days past due, ``worst_dpd`` is the most days past
    due, and ``owed`` the sum of their latest balances.  Rows without a
    customer or start date give no result, but those without a start date
    still tell about the customer's other loans."""
    starts = loans.select(*LOAN, "loan_start_date").dropna().distinct()
    months = _loan_months(loans)
    days = starts.groupBy("Customer_ID").agg(F.collect_set("loan_start_date").alias("days"))
    states = _states(months.join(days, "Customer_ID").withColumn("loan_start_date", F.explode("days")))

    defaulted = F.coalesce(F.col("worst") >= dpd, F.lit(False))
    by_worst = states.groupBy(*START, "worst").agg(F.count(F.lit(1)).alias("loans"), F.sum("owed").alias("owed"))
    totals = by_worst.groupBy(*START).agg(
        F.sum("loans").alias("loans"),
        F.sum(F.when(defaulted, F.col("loans")).otherwise(0)).alias("defaulted"),
        F.sum("owed").alias("total_owed"),
        # One entry per number of days past due; a loan is taken out of its own entry.
        F.collect_list(F.struct("worst", "loans")).alias("levels"),
    )
    own = _states(starts.join(months, list(LOAN))).select(
        *LOAN, "loan_start_date", "worst", "owed", defaulted.cast("int").alias("own_default"), F.lit(1).alias("own")
    )
    others = F.filter("levels", lambda level: (level["loans"] > 1) | ~level["worst"].eqNullSafe(F.col("worst")) | F.col("own").isNull())

    def without_own(total: str, own_part: str) -> Column:
        return F.coalesce(total, F.lit(0)) - F.coalesce(own_part, F.lit(0))

    return (
        starts.join(own, [*LOAN, "loan_start_date"], "left")
        .join(totals, list(START), "left")
        .select(
            "loan_id",
            *START,
            without_own("loans", "own").cast("bigint").alias("other_loans"),
            without_own("defaulted", "own_default").cast("bigint").alias("defaulted_loans"),
            F.array_max(F.transform(others, lambda level: level["worst"])).alias("worst_dpd"),
            without_own("total_owed", "owed").cast("double").alias("owed"),
        )
    )
