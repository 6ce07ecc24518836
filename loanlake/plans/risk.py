"""Delinquency over time: roll rates, vintage curves, and checks of what labels rest on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.numbers import to_cents
from loanlake.plans.reports import default_col

LOAN_MONTH = ("loan_id", "snapshot_date")

# Delinquency buckets: days past due from each bound up to the next.
DELINQUENCY = ((0, "current"), (1, "1-29"), (30, "30-59"), (60, "60-89"), (90, "90+"))


def delinquency_bucket(dpd: Column) -> Column:
    """The bucket of a number of days past due; NULL counts as current."""
    bucket = F.lit(DELINQUENCY[0][1])
    for least, name in DELINQUENCY[1:]:
        bucket = F.when(dpd >= least, name).otherwise(bucket)
    return bucket


def monthly_states(loans: DataFrame) -> DataFrame:
    """``loan_id``, ``snapshot_date`` and ``dpd``: a loan's state in a month is that of its row
    landed last, the highest days past due among several; NULL counts as 0."""
    latest = F.max(F.struct("landed_at", F.coalesce("dpd", F.lit(0)).alias("dpd")))
    return loans.groupBy(*LOAN_MONTH).agg(latest["dpd"].alias("dpd"))


def roll_rate_matrix(spark: SparkSession, loans: DataFrame) -> DataFrame:
    """Moves of loans between delinquency buckets from one month to the next, for all 25 pairs.

    ``share`` is the share of all moves out of ``from_bucket``."""
    states = monthly_states(loans).withColumn("from_bucket", delinquency_bucket(F.col("dpd")))
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    moves = (
        states.withColumn("to_bucket", F.lead("from_bucket").over(by_month))
        .withColumn("next", F.lead("snapshot_date").over(by_month))
        .where(F.col("next") == F.add_months("snapshot_date", 1))
        .groupBy("from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    names = [name for _, name in DELINQUENCY]
    pairs = spark.createDataFrame([(a, b) for a in names for b in names], "from_bucket string, to_bucket string")
    moved = F.coalesce("moves", F.lit(0))
    total = F.sum(moved).over(Window.partitionBy("from_bucket"))
    return pairs.join(moves, ["from_bucket", "to_bucket"], "left").select(
        "from_bucket", "to_bucket", moved.cast("bigint").alias("moves"), F.try_divide(moved, total).cast("double").alias("share")
    )


def latest_rows(loans: DataFrame) -> DataFrame:
    """The rows of each loan-month that landed last, several if they landed together."""
    landed_last = F.max("landed_at").over(Window.partitionBy(*LOAN_MONTH))
    return loans.withColumn("landed_last", landed_last).where("landed_at = landed_last").drop("landed_last")


def vintage_default_curve(loans: DataFrame, dpd: int = 30) -> DataFrame:
    """Share of each start month's loans that have defaulted by each months on book.

    Of re-sent rows only the latest count.  A loan that catches up later stays
    defaulted, and a loan that has ended still counts."""
    rows = (
        latest_rows(loans)
        .where(F.col("loan_start_date").isNotNull())
        .select("loan_id", F.trunc("loan_start_date", "month").alias("start_month"), "mob", default_col(dpd).alias("default"))
    )
    per_loan = rows.groupBy("start_month", "loan_id").agg(F.min(F.when(F.col("default") == 1, F.col("mob"))).alias("mob"))
    sizes = per_loan.groupBy("start_month").agg(F.count(F.lit(1)).alias("loans"))
    first = per_loan.groupBy("start_month", "mob").agg(F.count(F.lit(1)).alias("newly"))
    so_far = Window.partitionBy("start_month").orderBy("mob")
    defaulted = F.coalesce(F.sum("newly").over(so_far), F.lit(0))
    return (
        rows.select("start_month", "mob")
        .distinct()
        .join(first, ["start_month", "mob"], "left")
        .join(sizes, "start_month")
        .select("start_month", "mob", "loans", defaulted.cast("bigint").alias("defaulted_loans"))
        .withColumn("cumulative_default_rate", F.col("defaulted_loans") / F.col("loans"))
    )


def time_to_default_curve(loans: DataFrame, dpd: int = 30) -> DataFrame:
    """Chance that a loan has defaulted by each month on book (the product-limit estimate).

    A loan is at risk until its first default or, without one, until its last
    month on book, so young and ended loans count only while they were
    observed.  ``loans`` keeps missing months on book as NULL; of re-sent rows
    only the latest count."""
    rows = latest_rows(loans).where(F.col("mob").isNotNull())
    first = F.min(F.when(default_col(dpd) == 1, F.col("mob")))
    per_loan = rows.groupBy("loan_id").agg(F.coalesce(first, F.max("mob")).alias("mob"), first.isNotNull().alias("defaulted"))
    exits = per_loan.groupBy("mob").agg(F.count(F.lit(1)).alias("exits"), F.count_if("defaulted").alias("defaults"))
    # From here on there is one row per month on book.
    by_mob = rows.select("mob").distinct().join(exits, "mob", "left").na.fill(0, ["exits", "defaults"])
    onward = Window.orderBy(F.desc("mob")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("mob").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_mob.withColumn("at_risk", F.sum("exits").over(onward)).where("at_risk > 0")
    survived = F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far)
    return at_risk.select("mob", "at_risk", "defaults", (1 - survived).alias("default_probability"))


def loan_histories(loans: DataFrame) -> DataFrame:
    """All that is known of each loan: ``months``, the distinct (``snapshot_date``, ``landed_at``, ``dpd``) of its rows."""
    return loans.groupBy("loan_id").agg(F.collect_set(F.struct("snapshot_date", "landed_at", "dpd")).alias("months"))


def default_events(histories: DataFrame, dpd: int = 30) -> DataFrame:
    """Each loan's ``events``, its defaults and cures by date, from its ``months`` in any order.

    A month counts as its row landed last says, the highest days past due among
    several; one without days past due is passed over.  A default lasts from
    ``dpd`` days past due until a month with none, so the two alternate."""

    def event(row: Column) -> Column:
        return F.when(row["dpd"] >= dpd, "default").when(row["dpd"] == 0, "cure")

    def changed(row: Column, i: Column) -> Column:  # a loan starts out current
        return row["event"] != F.coalesce(F.get("telling", i - 1)["event"], F.lit("cure"))

    def last_of_month(row: Column, i: Column) -> Column:
        return ~F.coalesce(F.get("sorted", i + 1)["snapshot_date"] == row["snapshot_date"], F.lit(False))

    def named(row: Column) -> Column:
        return F.struct(row["snapshot_date"].alias("snapshot_date"), event(row).alias("event"), row["dpd"].alias("dpd"))

    return (
        histories.select("loan_id", F.array_sort("months").alias("sorted"))  # NULL comes first
        .select("loan_id", F.transform(F.filter("sorted", last_of_month), named).alias("known"))
        .select("loan_id", F.filter("known", lambda row: row["event"].isNotNull()).alias("telling"))
        .select("loan_id", F.filter("telling", changed).alias("events"))
    )


def label_store_dedup_audit(loans: DataFrame, labels: DataFrame, mob: int = 6) -> DataFrame:
    """Per label month, what repeats a loan: re-sent ledger rows, or several feature rows of that month."""
    ledger = loans.where(F.col("mob") == mob).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("ledger_rows"))
    per_loan = labels.groupBy(*LOAN_MONTH).agg(F.count(F.lit(1)).alias("rows"))
    months = per_loan.groupBy("snapshot_date").agg(
        F.sum("rows").alias("label_rows"),
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("rows") > 1).alias("repeated_loans"),
    )
    return months.join(ledger, "snapshot_date").select(
        "snapshot_date",
        "label_rows",
        "loans",
        "repeated_loans",
        (F.col("ledger_rows") - F.col("loans")).alias("ledger_repeat_rows"),
        (F.col("label_rows") - F.col("ledger_rows")).alias("feature_repeat_rows"),
    )


def arrears_reconciliation(ledger: DataFrame) -> DataFrame:
    """Loan-months whose arrears differ from last month's arrears plus what fell due less what was paid.

    Amounts are compared in whole cents.  Of re-sent rows the latest counts,
    the one with the highest amounts among several."""
    amounts = ("overdue_amt", "paid_amt", "due_amt")
    latest = F.max(F.struct("landed_at", *[to_cents(c).alias(c) for c in amounts])).alias("row")
    months = ledger.groupBy(*LOAN_MONTH).agg(latest).select(*LOAN_MONTH, "row.*")
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    follows = F.lag("snapshot_date").over(by_month) == F.add_months("snapshot_date", -1)
    expected = F.when(follows, F.lag("overdue_amt").over(by_month)) + F.col("due_amt") - F.col("paid_amt")
    return (
        months.withColumn("expected_overdue", expected)
        .withColumn("difference", F.col("overdue_amt") - F.col("expected_overdue"))
        .where("difference <> 0")
        .select(*LOAN_MONTH, *[F.col(c).cast("double").alias(c) for c in ("overdue_amt", "expected_overdue", "difference")])
    )


def cure_rate_after_default(loans: DataFrame, dpd: int = 30, horizons: Sequence[int] = (3, 6, 12)) -> DataFrame:
    """Per month in which loans first reach ``dpd`` days past due: how many are current again later.

    ``cured_<n>m`` is the share with a month of 0 days past due among the ``n``
    months that follow, NULL where the ledger does not reach that far yet."""
    states = monthly_states(loans)
    late = F.when(F.col("dpd") >= dpd, F.col("snapshot_date"))
    defaulted = states.withColumns(
        {
            "default_month": F.min(late).over(Window.partitionBy("loan_id")),
            "months_after": F.months_between("snapshot_date", F.min(late).over(Window.partitionBy("loan_id"))),
        }
    ).where("months_after >= 0")
    per_loan = defaulted.groupBy("default_month", "loan_id").agg(
        F.min(F.when(F.col("dpd") == 0, F.col("months_after"))).alias("cured_after")
    )
    last = loans.agg(F.max("snapshot_date")).first()[0]
    rates = [
        F.when(F.add_months("default_month", n) <= F.lit(last), F.avg((F.coalesce("cured_after", F.lit(n + 1)) <= n).cast("double"))).alias(f"cured_{n}m")
        for n in horizons
    ]
    return per_loan.groupBy("default_month").agg(F.count(F.lit(1)).alias("loans"), *rates)


def feature_drift(labels: DataFrame, features: Sequence[str], baseline_end: str = "2024-01-01", bins: int = 10) -> DataFrame:
    """Population stability index of each feature per label month, against the months before ``baseline_end``.

    Values fall into ``bins`` ranges that the baseline fills evenly, and missing
    ones into a range of their own; half a row is added to each range, so an
    empty one stays finite.  Above 0.25, a population is usually taken to have changed."""
    early = F.col("snapshot_date") < F.to_date(F.lit(baseline_end))
    inner = [i / bins for i in range(1, bins)]
    edges = labels.where(early).agg(*[F.percentile_approx(F.col(c).cast("double"), inner).alias(c) for c in features]).first()
    ranges = [
        F.struct(
            F.lit(c).alias("feature"),
            sum((F.when(F.col(c) > e, 1).otherwise(0) for e in sorted(set(edges[c] or []))), F.when(F.col(c).isNull(), -1).otherwise(0)).alias("range"),
        )
        for c in features
    ]
    filled = labels.select("snapshot_date", early.alias("early"), F.explode(F.array(*ranges)).alias("r")).select("snapshot_date", "early", "r.*")
    counts = filled.groupBy("feature", "snapshot_date", "range").agg(F.count(F.lit(1)).alias("rows"), F.count_if("early").alias("base"))
    months = counts.select("feature", "snapshot_date").distinct()
    base = counts.groupBy("feature", "range").agg(F.sum("base").alias("base"))
    every = months.join(base, "feature").join(counts.drop("base"), ["feature", "snapshot_date", "range"], "left")

    def share(column: str, keys: tuple[str, ...]) -> Column:
        rows = F.coalesce(column, F.lit(0)) + 0.5
        return rows / F.sum(rows).over(Window.partitionBy(*keys))

    by_month = ("feature", "snapshot_date")
    shares = every.select(*by_month, share("rows", by_month).alias("now"), share("base", by_month).alias("then"))
    index = F.sum((F.col("now") - F.col("then")) * F.log(F.col("now") / F.col("then")))
    return shares.groupBy(*by_month).agg(index.alias("stability_index")).orderBy(*by_month)
