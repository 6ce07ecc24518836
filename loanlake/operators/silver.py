"""Silver layer: typed, cleaned and derived monthly tables.

Each builder is a pure ``DataFrame -> DataFrame`` projection over raw feed
rows (or stored bronze rows, which have the same schema).  Nothing here
shuffles: one output row per input row, so silver runs as a single map-only
stage and partitions exactly like its input.  All parsing uses ``try_*``
functions, so malformed values become NULL under ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions import (
    band,
    ceil_div,
    ceil_div_exact,
    days_between,
    duration_months,
    months_back,
    null_if_negative,
    null_if_sentinel,
    null_outside_range,
    on_calendar,
    parse_float_text,
    parse_int_text,
    percent_to_fraction,
    replace_token,
    round_money,
    safe_ratio,
    threshold_flag,
    to_cents,
    trim_text,
)
from loanlake.functions.dates import DEFAULT_END, DEFAULT_START

AMOUNTS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
LOAN_COUNTS = ("tenure", "installment_num", "mob", "installments_missed")

# Placeholders the feeds use for "no value".
OCCUPATION_PLACEHOLDER = "_______"
LOAN_TYPE_PLACEHOLDER = "Not Specified"
CREDIT_MIX_JUNK = "_"
PAYMENT_BEHAVIOUR_JUNK = "!@9#%8"
JUNK_REPLACEMENT = "None"

# Age bands: an age below each upper bound gets the label beside it.
AGE_BAND_UPPERS = (26, 36, 46)
AGE_BAND_LABELS = ("18-25", "26-35", "36-45")
AGE_BAND_OTHER = "46+"


def calendar_rows(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END, dates=None) -> DataFrame:
    """Rows dated on a first-of-month of the business calendar.

    The filter is an ``IN`` list of dates, so it reaches the scan as a pushed
    filter (and prunes partitions of a snapshot-partitioned table).
    """
    return df.where(on_calendar("snapshot_date", start, end, dates))


def silver_loans(raw: DataFrame, fill_nulls: str = "all", money: str = "float") -> DataFrame:
    """Typed ledger with months on book, installments missed, first missed
    date and days past due.

    ``fill_nulls="all"`` turns every NULL count and amount into 0 after
    ``installments_missed`` is derived, as the monthly datamart always has;
    ``"missed"`` fills ``installments_missed`` alone and keeps missing
    amounts, tenure and months on book as NULL.

    ``money="float"`` holds amounts as 32-bit floats, so a ratio of cent
    amounts can land just above an integer and overcount a missed
    installment; ``money="cents"`` holds them as DECIMAL(18,2) and divides
    exact cents.
    """
    if fill_nulls not in ("all", "missed"):
        raise ValueError("fill_nulls is 'all' or 'missed'")
    if money not in ("float", "cents"):
        raise ValueError("money is 'float' or 'cents'")

    to_money = (lambda c: F.col(c).cast("float")) if money == "float" else (lambda c: to_cents(c))
    divide_up = ceil_div if money == "float" else ceil_div_exact

    typed = raw.select(
        F.col("loan_id").cast("string").alias("loan_id"),
        F.col("Customer_ID").cast("string").alias("Customer_ID"),
        F.col("loan_start_date").cast("date").alias("loan_start_date"),
        F.col("tenure").try_cast("int").alias("tenure"),
        F.col("installment_num").try_cast("int").alias("installment_num"),
        *[to_money(c).alias(c) for c in AMOUNTS],
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
    )
    derived = typed.withColumns(
        {
            "mob": F.col("installment_num"),
            "installments_missed": divide_up("overdue_amt", "due_amt"),
        }
    )
    zero_cols = LOAN_COUNTS + AMOUNTS if fill_nulls == "all" else ("installments_missed",)
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(derived.schema[c].dataType)) for c in zero_cols}
    filled = derived.withColumns(zero)
    missed = F.col("installments_missed")
    with_first = filled.withColumn(
        "first_missed_date", F.when(missed > 0, months_back("snapshot_date", missed))
    )
    return with_first.withColumn(
        "dpd",
        F.when(F.col("overdue_amt") > 0, days_between("snapshot_date", "first_missed_date"))
        .otherwise(F.lit(0))
        .cast("int"),
    )


def age_group(age: str, unknown_label: str | None = AGE_BAND_OTHER):
    """Age band of a cleaned age column; a NULL age gets ``unknown_label``."""
    banded = band(age, AGE_BAND_UPPERS, AGE_BAND_LABELS, AGE_BAND_OTHER)
    if unknown_label == AGE_BAND_OTHER:
        return banded
    return F.when(F.col(age).isNull(), F.lit(unknown_label).cast("string")).otherwise(banded)


def silver_attributes(
    raw: DataFrame, recover_underscores: bool = False, unknown_age_group: str | None = AGE_BAND_OTHER
) -> DataFrame:
    """Cleaned customer attributes; the identity number is dropped.

    Age is parsed only when it is an integer (outer spaces allowed) and kept
    in 18..99.  With ``recover_underscores`` stray ``_`` are removed first, so
    ``'23_'`` gives 23.  A missing or invalid age falls in ``46+`` unless
    ``unknown_age_group`` names another band.
    """
    age = null_outside_range(parse_int_text("Age", recover_underscores), 18, 99)
    cleaned = raw.select(
        F.col("Customer_ID").cast("string").alias("Customer_ID"),
        F.col("Name").cast("string").alias("Name"),
        age.alias("Age"),
        null_if_sentinel(trim_text("Occupation"), OCCUPATION_PLACEHOLDER).alias("Occupation"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
    )
    return cleaned.withColumn("age_group", age_group("Age", unknown_age_group))


def silver_financials(
    raw: DataFrame, recover_underscores: bool = False, exact_rate_bounds: bool = False
) -> DataFrame:
    """Cleaned customer financials with history months, limit-increase flag
    and debt-to-income.

    Text numbers parse only when wholly numeric, so ``'52000.5_'`` is NULL;
    ``recover_underscores`` removes every ``_`` first from income, loan count,
    delayed payments, limit change and debt.  The interest rate is a 32-bit
    fraction kept in 0.01..0.5, which for a 32-bit 0.01 (just under the
    bound) means 2%..50%; ``exact_rate_bounds`` tests the integer percent
    1..50 instead.
    """
    rec = recover_underscores
    income = round_money(parse_float_text("Annual_Income", rec))
    if exact_rate_bounds:
        rate = percent_to_fraction(null_outside_range(F.col("Interest_Rate"), 1, 50))
    else:
        rate = null_outside_range(percent_to_fraction(F.col("Interest_Rate").cast("float")), 0.01, 0.5)
    limit_change = null_if_negative(parse_float_text("Changed_Credit_Limit", rec))
    debt = parse_float_text("Outstanding_Debt", rec)

    cleaned = raw.select(
        F.col("Customer_ID").cast("string").alias("Customer_ID"),
        income.alias("Annual_Income"),
        round_money(F.col("Monthly_Inhand_Salary").cast("float")).alias("Monthly_Inhand_Salary"),
        null_outside_range(F.col("Num_Bank_Accounts").try_cast("int"), 0, 30).alias("Num_Bank_Accounts"),
        null_outside_range(F.col("Num_Credit_Card").try_cast("int"), 0, 35).alias("Num_Credit_Card"),
        rate.alias("Interest_Rate"),
        null_outside_range(parse_int_text("Num_of_Loan", rec), 0, 15).alias("Num_of_Loan"),
        null_if_sentinel(F.col("Type_of_Loan").cast("string"), LOAN_TYPE_PLACEHOLDER).alias("Type_of_Loan"),
        null_if_negative(F.col("Delay_from_due_date").try_cast("int")).alias("Delay_from_due_date"),
        null_if_negative(parse_int_text("Num_of_Delayed_Payment", rec)).alias("Num_of_Delayed_Payment"),
        limit_change.alias("Changed_Credit_Limit"),
        F.col("Num_Credit_Inquiries").cast("float").alias("Num_Credit_Inquiries"),
        replace_token("Credit_Mix", CREDIT_MIX_JUNK, JUNK_REPLACEMENT).alias("Credit_Mix"),
        debt.alias("Outstanding_Debt"),
        F.col("Credit_Utilization_Ratio").cast("float").alias("Credit_Utilization_Ratio"),
        F.col("Payment_of_Min_Amount").cast("string").alias("Payment_of_Min_Amount"),
        F.col("Total_EMI_per_month").cast("float").alias("Total_EMI_per_month"),
        parse_float_text("Amount_invested_monthly").alias("Amount_invested_monthly"),
        replace_token("Payment_Behaviour", PAYMENT_BEHAVIOUR_JUNK, JUNK_REPLACEMENT).alias("Payment_Behaviour"),
        F.col("Monthly_Balance").cast("float").alias("Monthly_Balance"),
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("landed_at").cast("timestamp").alias("landed_at"),
        duration_months("Credit_History_Age").alias("credit_history_months"),
    )
    return cleaned.select(
        *[c for c in cleaned.columns if c != "credit_history_months"],
        threshold_flag("Changed_Credit_Limit", 0, strict=True).alias("credit_limit_increased"),
        "credit_history_months",
        safe_ratio("Outstanding_Debt", "Annual_Income").alias("debt_to_income_ratio"),
    )
