"""Ready-to-run jobs: each takes a session and the folder holding the three
raw feeds (``lms_loan_daily``, ``features_attributes``,
``features_financials`` as Parquet) and returns a DataFrame.

Jobs that store tables write them under a fresh folder of the session's
checkpoint directory (``spark.checkpoint.dir`` on a cluster) and return
what was stored, read back; report jobs build silver lazily from the feeds
and leave the whole plan to Catalyst, so the calendar filter and the needed
columns reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, StructType

from loanlake.functions import month_dates
from loanlake.operators.gold import LABEL_FEATURES
from loanlake.operators.gold import gold_label_store as label_store_rows
from loanlake.operators.gold import gold_labels as label_rows
from loanlake.operators.silver import (
    calendar_rows,
    silver_attributes as clean_attributes,
    silver_financials as clean_financials,
    silver_loans,
)
from loanlake.plans import analysis, bands, layers, persons, rate_totals, repair, reports, risk, scorecard, stats
from loanlake.plans.borrower_history import borrower_history_at_start as history_at_start
from loanlake.plans.history_moments import complete_moments, pair_moments
from loanlake.plans.mutual_information import history_value_counts, mutual_information
from loanlake.sources.feeds import ATTRIBUTES, FINANCIALS, LEDGER, read_csv_delivery, read_feed
from loanlake.sources.schemas import SILVER_FINANCIALS_SCHEMA, SILVER_LOANS_SCHEMA
from loanlake.sources.store import (
    GOLD_LABEL_STORE,
    SILVER_ATTRIBUTES,
    SILVER_FINANCIALS,
    SILVER_LOANS,
    Store,
    fresh_dir,
    read_snapshots,
    write_snapshots,
)
from loanlake.sources.tolerant import tolerant_scan_report

REFRESH_MONTH = dt.date(2024, 6, 1)
NEWEST_MONTH = dt.date(2025, 1, 1)
LATE_CUTOFF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- lazy silver from the feeds


def feed_rows(spark: SparkSession, feed_dir: str, feed: str, months=None) -> DataFrame:
    """A feed's calendar-month rows (the rows bronze keeps)."""
    return calendar_rows(read_feed(spark, feed_dir, feed), dates=months)


def loans_silver(spark, feed_dir, **kw) -> DataFrame:
    return silver_loans(feed_rows(spark, feed_dir, LEDGER), **kw)


def attributes_silver(spark, feed_dir, **kw) -> DataFrame:
    return clean_attributes(feed_rows(spark, feed_dir, ATTRIBUTES), **kw)


def financials_silver(spark, feed_dir, **kw) -> DataFrame:
    return clean_financials(feed_rows(spark, feed_dir, FINANCIALS), **kw)


def _silver_three(spark, feed_dir):
    return loans_silver(spark, feed_dir), attributes_silver(spark, feed_dir), financials_silver(spark, feed_dir)


# ---------------------------------------------------------------- stored layers


def _store_and_read(spark: SparkSession, rows: DataFrame, table: str, schema, months=None) -> DataFrame:
    store = Store.fresh(spark)
    write_snapshots(rows, store.path(table), months or month_dates())
    return read_snapshots(spark, store.path(table), schema).select(*schema.names)


def _bronze(spark, feed_dir, feed) -> DataFrame:
    store = Store.fresh(spark)
    layers.land_bronze(spark, feed_dir, store, feeds=(feed,))
    return layers.read_bronze(spark, store, layers.BRONZE_OF_FEED[feed])


def bronze_loan_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land the ledger's calendar-month rows unchanged as header CSV; return them as stored."""
    return _bronze(spark, feed_dir, LEDGER)


def bronze_attributes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land raw customer attributes (identity number included) as header CSV."""
    return _bronze(spark, feed_dir, ATTRIBUTES)


def bronze_financials(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Land raw customer financials, dirty text verbatim, as header CSV."""
    return _bronze(spark, feed_dir, FINANCIALS)


def silver_loan_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Typed ledger with months on book, installments missed, first missed date and dpd, as stored."""
    return _store_and_read(spark, loans_silver(spark, feed_dir), SILVER_LOANS, SILVER_LOANS_SCHEMA)


def silver_attributes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleaned attributes (age bounded, occupation tidied, identity number dropped), as stored."""
    return _store_and_read(spark, attributes_silver(spark, feed_dir), SILVER_ATTRIBUTES, layers.SILVER_SCHEMAS[SILVER_ATTRIBUTES])


def silver_financials(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cleaned financials with history months, limit-increase flag and debt-to-income, as stored."""
    return _store_and_read(spark, financials_silver(spark, feed_dir), SILVER_FINANCIALS, SILVER_FINANCIALS_SCHEMA)


def silver_loan_daily_keep_nulls(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ledger keeping missing amounts, tenure and months on book as NULL."""
    return loans_silver(spark, feed_dir, fill_nulls="missed")


def silver_loan_daily_exact_money(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver ledger with amounts as exact cents, so missed installments are never overcounted."""
    return loans_silver(spark, feed_dir, money="cents")


def silver_attributes_unknown_age(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver attributes with missing or invalid ages in an 'Unknown' age group."""
    return attributes_silver(spark, feed_dir, unknown_age_group="Unknown")


def silver_attributes_recovered(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver attributes recovering ages that carry stray underscores, as stored."""
    rows = attributes_silver(spark, feed_dir, recover_underscores=True)
    return _store_and_read(spark, rows, SILVER_ATTRIBUTES, layers.SILVER_SCHEMAS[SILVER_ATTRIBUTES])


def silver_financials_recovered(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Silver financials recovering underscored numbers and keeping a 1% rate, as stored."""
    rows = financials_silver(spark, feed_dir, recover_underscores=True, exact_rate_bounds=True)
    return _store_and_read(spark, rows, SILVER_FINANCIALS, SILVER_FINANCIALS_SCHEMA)


def _label_store(spark, feed_dir, mob=6, dpd=30, feature_time="snapshot") -> DataFrame:
    loans, attrs, fin = _silver_three(spark, feed_dir)
    rows = label_store_rows(loans, attrs, fin, mob=mob, dpd=dpd, feature_time=feature_time)
    store = Store.fresh(spark)
    write_snapshots(rows, store.path(GOLD_LABEL_STORE), month_dates(), extra_partitions=(layers.LABEL_DEF,),
                    static={layers.LABEL_DEF: f"{dpd}dpd_{mob}mob"})
    return layers.read_label_store(spark, store)


def gold_label_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Six-month, 30-day label store with same-month features, as stored."""
    return _label_store(spark, feed_dir)


def gold_label_store_mob3(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Three-month, 30-day label store with same-month features, as stored."""
    return _label_store(spark, feed_dir, mob=3)


def gold_label_store_origination(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Six-month label store with features as known at each loan's start, as stored."""
    return _label_store(spark, feed_dir, feature_time="origination")


def gold_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Six-month, 30-day labels from the ledger alone."""
    return label_rows(loans_silver(spark, feed_dir))


def multi_definition_label_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Two label definitions written into one store; each write leaves the other intact."""
    store = Store.fresh(spark)
    layers.land_bronze(spark, feed_dir, store)
    layers.build_silver(spark, store)
    layers.build_gold(spark, store, mob=6)
    layers.build_gold(spark, store, mob=3)
    return layers.read_label_store(spark, store)


# ---------------------------------------------------------------- backfills and refreshes


def _report(spark, written: dict) -> DataFrame:
    return layers.counts_frame(spark, written)


def bronze_backfill(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """Land all three feeds for 2023-01..2025-01 in one job; rows landed per table and month."""
    return _report(spark, layers.land_bronze(spark, feed_dir, store or Store.fresh(spark)))


def silver_backfill(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """Build silver from stored bronze for every month; rows written per table and month.

    Without a ``store`` that holds bronze, the feeds are landed in a new one first."""
    if store is None:
        store = Store.fresh(spark)
        layers.land_bronze(spark, feed_dir, store)
    return _report(spark, layers.build_silver(spark, store))


def gold_backfill(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """Build the six-month label store from stored silver; rows written per month.

    Without a ``store`` that holds silver, it is built in a new one first."""
    if store is None:
        store = Store.fresh(spark)
        layers.land_bronze(spark, feed_dir, store)
        layers.build_silver(spark, store)
    return _report(spark, layers.build_gold(spark, store))


def monthly_backfill(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """Bronze, silver and gold for every month; rows written per table and month."""
    return _report(spark, layers.backfill(spark, feed_dir, store or Store.fresh(spark)))


def filled_store(spark: SparkSession, feed_dir: str) -> Store:
    """A new store with every month of all seven tables."""
    store = Store.fresh(spark)
    layers.backfill(spark, feed_dir, store)
    return store


def single_month_refresh(
    spark: SparkSession, feed_dir: str, month=REFRESH_MONTH, store: Store | None = None
) -> DataFrame:
    """Rebuild one month of all seven tables of ``store``; return that month's label rows.

    No other month is touched.  Without a ``store``, a complete one is built first."""
    store = store or filled_store(spark, feed_dir)
    layers.backfill(spark, feed_dir, store, months=[month])
    return layers.read_label_store(spark, store).where(F.col("snapshot_date") == F.lit(month))


def csv_monthly_run(spark: SparkSession, delivery: str, store: Store, month=NEWEST_MONTH) -> DataFrame:
    """Run one month of all seven tables of ``store`` from feeds delivered as header CSV.

    ``delivery`` holds one folder ``<feed>.csv`` per feed.  Returns the rows now
    stored per table and calendar month."""
    layers.backfill(spark, delivery, store, months=[month], read=read_csv_delivery)
    return reports.rows_per_month(spark, layers.stored_tables(spark, store))


def rebuild_late_months(spark: SparkSession, feed_dir: str, store: Store, cutoff=LATE_CUTOFF) -> DataFrame:
    """Rebuild every calendar month that received rows after ``cutoff``.

    The months to rebuild come from one grouped pass over rows landed after
    the cutoff (at most one row per calendar month reaches the driver);
    those months are then rebuilt whole through bronze, silver and gold,
    and no other month is touched.  Returns ``(snapshot_date, new_rows)``
    for the rebuilt months.
    """
    cut = F.lit(cutoff).cast("timestamp")
    late = [
        feed_rows(spark, feed_dir, feed).where(F.col("landed_at") > cut).groupBy("snapshot_date").count()
        for feed in (LEDGER, ATTRIBUTES, FINANCIALS)
    ]
    new = (
        reduce(DataFrame.unionByName, late)
        .groupBy("snapshot_date")
        .agg(F.sum("count").cast("bigint").alias("new_rows"))
        .orderBy("snapshot_date")
    )
    months = [r[0] for r in new.select("snapshot_date").collect()]
    if months:
        layers.backfill(spark, feed_dir, store, months=months)
    return new


def repair_damaged_months(spark: SparkSession, feed_dir: str, store: Store) -> DataFrame:
    """Find months of ``store`` that have lost rows to damaged or missing files, and rebuild only those.

    Returns the rows now stored per damaged table and month; none if the store is whole."""
    return _report(spark, repair.repair_months(spark, feed_dir, store))


def late_row_rebuild(spark: SparkSession, feed_dir: str, cutoff=LATE_CUTOFF) -> DataFrame:
    """Backfill the store as it stood at ``cutoff`` (rows landed by then),
    then rebuild only the months that received rows after it; the store then
    equals a full backfill over all rows."""
    store = Store.fresh(spark)
    layers.backfill(spark, feed_dir, store, landed_by=cutoff)
    return rebuild_late_months(spark, feed_dir, store, cutoff)


# ---------------------------------------------------------------- reading stored tables


def _stored_silver(spark: SparkSession, feed_dir: str, feed: str, store: Store | None) -> tuple[Store, DataFrame]:
    """A stored silver table; without a ``store``, only that table and its bronze are built."""
    bronze = layers.BRONZE_OF_FEED[feed]
    if store is None:
        store = Store.fresh(spark)
        layers.land_bronze(spark, feed_dir, store, feeds=(feed,))
        layers.build_silver(spark, store, tables=(bronze,))
    return store, layers.read_silver(spark, store, layers.SILVER_OF_BRONZE[bronze])


def read_snapshot(spark: SparkSession, feed_dir: str, day=REFRESH_MONTH, store: Store | None = None) -> DataFrame:
    """One stored month of the silver ledger, read from its partition folder only."""
    return _stored_silver(spark, feed_dir, LEDGER, store)[1].where(F.col("snapshot_date") == F.lit(day))


def read_history(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """Every stored month of silver financials as one table, schema as written."""
    return _stored_silver(spark, feed_dir, FINANCIALS, store)[1]


def union_snapshots(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """Each stored month of the silver ledger read on its own, stacked by column name."""
    stored = _stored_silver(spark, feed_dir, LEDGER, store)[1]
    return stack_snapshots([stored.where(F.col("snapshot_date") == F.lit(m)) for m in month_dates()])


def stack_snapshots(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; differing column sets or no frames are errors."""
    if not frames:
        raise ValueError("no snapshots to stack")
    names = set(frames[0].columns)
    for f in frames[1:]:
        if set(f.columns) != names:
            raise ValueError(f"snapshot columns differ: {sorted(names ^ set(f.columns))}")
    return reduce(lambda a, b: a.unionByName(b), frames)


def tolerant_history_scan(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """Scan every stored silver file, skipping and reporting unreadable ones."""
    store, _ = _stored_silver(spark, feed_dir, FINANCIALS, store)
    return tolerant_scan_report(spark, store.path(SILVER_FINANCIALS), SILVER_FINANCIALS_SCHEMA)


# ---------------------------------------------------------------- ledger reports


def default_rate_by_mob(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of loan-month rows at 30+ days past due per months on book."""
    return reports.default_rate_by_mob(loans_silver(spark, feed_dir))


def default_rate_by_missed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of loan-month rows at 30+ days past due per installments missed."""
    return reports.default_rate_by_missed(loans_silver(spark, feed_dir))


def default_rate_by_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of loan-month rows at 30+ days past due per monthly snapshot."""
    return reports.default_rate_by_snapshot(loans_silver(spark, feed_dir))


def cohort_bad_rate_by_mob(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bad rate per months on book for loans started before 2024-01-01."""
    return reports.cohort_bad_rate_by_mob(loans_silver(spark, feed_dir))


def stored_risk_reports(spark: SparkSession, feed_dir: str, store: Store | None = None) -> DataFrame:
    """All nine default-rate reports from the stored silver tables of ``store``.

    Without a ``store``, silver is built in a new one first; the reports read only that."""
    if store is None:
        store = Store.fresh(spark)
        layers.land_bronze(spark, feed_dir, store)
        layers.build_silver(spark, store)
    silver = [layers.read_silver(spark, store, t) for t in (SILVER_LOANS, SILVER_ATTRIBUTES, SILVER_FINANCIALS)]
    return rate_totals.all_default_rates(spark, *silver)


def refresh_ledger_reports(spark: SparkSession, store: Store, months=None) -> DataFrame:
    """The four ledger default-rate reports of ``store`` after some ``months`` were added or rebuilt.

    Only those months of the stored silver ledger are read, all if none are
    named; the other months' totals are kept beside it from earlier runs."""
    months = list(months or month_dates())
    loans = calendar_rows(layers.read_silver(spark, store, SILVER_LOANS), dates=months)
    root, schema = store.path(rate_totals.RATE_TOTALS), StructType.fromDDL(rate_totals.RATE_TOTALS_SCHEMA)
    write_snapshots(rate_totals.monthly_rate_totals(loans), root, months)
    return rate_totals.ledger_rates(read_snapshots(spark, root, schema)).drop("value")


def roll_rate_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of loans moving between delinquency buckets from one month to the next."""
    return risk.roll_rate_matrix(spark, loans_silver(spark, feed_dir))


def vintage_default_curve(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cumulative default rate per loan-start month and months on book."""
    return risk.vintage_default_curve(loans_silver(spark, feed_dir))


def time_to_default_curve(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Chance that a loan has defaulted by each month on book, young and ended loans counted while observed."""
    return risk.time_to_default_curve(silver_loan_daily_keep_nulls(spark, feed_dir))


def borrower_history_at_start(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per loan, how its borrower's other loans stood on the day it started, from what had arrived by then."""
    return history_at_start(loans_silver(spark, feed_dir))


def cure_rate_after_default(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of loans current again within 3, 6 and 12 months of first reaching 30 days past due."""
    return risk.cure_rate_after_default(loans_silver(spark, feed_dir))


def feature_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How far each label-store feature has moved per label month from its values before 2024."""
    return risk.feature_drift(_labels(spark, feed_dir), LABEL_FEATURES)


def arrears_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Loan-months whose arrears do not follow from the month before."""
    return risk.arrears_reconciliation(feed_rows(spark, feed_dir, LEDGER))


def overdue_without_due_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per snapshot, ledger rows whose dpd is undefined (arrears with nothing due)."""
    return reports.overdue_without_due_audit(loans_silver(spark, feed_dir))


def short_month_dpd_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per snapshot, ledger rows with 28 or 29 days past due (a missed February)."""
    return reports.short_month_dpd_audit(loans_silver(spark, feed_dir))


def silver_null_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """NULLs per silver table, column and snapshot."""
    loans, attrs, fin = _silver_three(spark, feed_dir)
    parts = [
        reports.null_audit(loans, SILVER_LOANS),
        reports.null_audit(attrs, SILVER_ATTRIBUTES),
        reports.null_audit(fin, SILVER_FINANCIALS),
    ]
    return reduce(DataFrame.unionByName, parts)


def _labels(spark, feed_dir, **kw) -> DataFrame:
    loans, attrs, fin = _silver_three(spark, feed_dir)
    return label_store_rows(loans, attrs, fin, **kw)


def label_store_null_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per label month, label rows with no annual income."""
    return reports.label_store_null_audit(_labels(spark, feed_dir))


def label_store_dedup_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per label month, label rows that repeat a loan, by what repeats them."""
    return risk.label_store_dedup_audit(loans_silver(spark, feed_dir), _labels(spark, feed_dir))


def label_store_preview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """First five label rows in a fixed order, with the store's row count."""
    return reports.label_store_preview(_labels(spark, feed_dir))


def layer_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows per feed and calendar month as landed, and label rows per month, zeros included."""
    tables = {feed: feed_rows(spark, feed_dir, feed).select("snapshot_date") for feed in (LEDGER, ATTRIBUTES, FINANCIALS)}
    tables[GOLD_LABEL_STORE] = _labels(spark, feed_dir).select("snapshot_date")
    return reports.rows_per_month(spark, tables)


def feature_timing_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per label month, six-month rows with same-month financials vs financials known at loan start."""
    return reports.feature_timing_coverage(loans_silver(spark, feed_dir), financials_silver(spark, feed_dir))


# ---------------------------------------------------------------- analysis rows


def analysis_frame(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per loan-month analysis rows, joined to every feature row of the customer."""
    return analysis.analysis_frame(*_silver_three(spark, feed_dir))


def analysis_frame_origination(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per loan-month analysis rows with features as known at loan start; one row per ledger row."""
    return analysis.analysis_frame(*_silver_three(spark, feed_dir), feature_time="origination")


def history_join_fanout(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per customer, ledger, attribute and financial rows and the analysis rows they make."""
    return reports.history_join_fanout(*_silver_three(spark, feed_dir))


def default_rate_by_age_group(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Default rate per age group over the analysis rows."""
    return reports.default_rate_by_age_group(*_silver_three(spark, feed_dir))


def default_rate_by_card_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Default rate per number of credit cards over the analysis rows."""
    return reports.default_rate_by_card_count(*_silver_three(spark, feed_dir))


def default_rate_by_income(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Default rate per annual-income band, all five bands listed."""
    return reports.default_rate_by_income(spark, *_silver_three(spark, feed_dir))


def default_rate_by_utilization(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Default rate per credit-utilisation band, all five bands listed."""
    return reports.default_rate_by_utilization(spark, *_silver_three(spark, feed_dir))


def default_rate_by_dti(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Default rate per debt-to-income band, all four bands listed."""
    return reports.default_rate_by_dti(spark, *_silver_three(spark, feed_dir))


def correlation_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pearson correlation matrix over the analysis rows, NULLs dropped pair by pair."""
    loans, attrs, fin = _silver_three(spark, feed_dir)
    fin = fin.withColumn("credit_util_ratio_norm", reports.utilization_norm())
    return stats.correlations(pair_moments(loans, attrs, fin, stats.CORR_COLS))


def standardize_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Z-scored age, income, card count and debt-to-income over the complete analysis rows."""
    age, *amounts = stats.SCORE_FEATURES
    loans, attrs, fin = _silver_three(spark, feed_dir)
    return stats.standardize(analysis.analysis_frame(loans, attrs, fin), complete_moments(loans, attrs, fin, age, amounts))


def mutual_information_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mutual information (nats) of each customer feature with default."""
    age, *amounts = stats.SCORE_FEATURES
    counts = history_value_counts(*_silver_three(spark, feed_dir), age, amounts)
    return mutual_information(counts, stats.SCORE_FEATURES)


def feature_importance_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The four customer features ranked by mutual information with default, lowest first."""
    return stats.feature_ranking(mutual_information_scores(spark, feed_dir))


def default_scorecard(spark: SparkSession, feed_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a default scorecard, keep it at ``model_path``, and score every loan not yet six months on book.

    Without a path the model goes to a fresh folder of the shared directory."""
    path = model_path or fresh_dir(spark, "default-scorecard")
    age, *amounts = stats.SCORE_FEATURES
    loans, attrs, fin = _silver_three(spark, feed_dir)
    scorecard.fit_scorecard(analysis_frame_origination(spark, feed_dir).where("mob = 6"), stats.SCORE_FEATURES, path)
    return scorecard.score_loans(scorecard.young_loans(loans), attrs, fin, age, amounts, path)


def _labels_at_start(spark: SparkSession, feed_dir: str, amounts) -> DataFrame:
    loans, attrs, fin = _silver_three(spark, feed_dir)
    return analysis.labels_with_features_at_start(loans, attrs, [stats.SCORE_FEATURES[0]], fin, list(amounts))


def scorecard_validation(
    spark: SparkSession, feed_dir: str, split: dt.date = dt.date(2024, 1, 1), model_path: str | None = None
) -> DataFrame:
    """How well a scorecard fitted on labels before ``split`` ranks the loans started since, per start month."""
    rows = _labels_at_start(spark, feed_dir, stats.SCORE_FEATURES[1:])
    path = model_path or fresh_dir(spark, "validated-scorecard")
    return scorecard.validate_scorecard(rows, stats.SCORE_FEATURES, path, split)


def monotone_risk_bands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bands of each scorecard feature along which the default rate only rises or only falls."""
    return bands.monotone_bands(_labels_at_start(spark, feed_dir, stats.SCORE_FEATURES[1:]), stats.SCORE_FEATURES)


def feature_selection_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All numeric customer features by what each adds to predicting default beyond those before it."""
    numeric = [f.name for f in SILVER_FINANCIALS_SCHEMA if isinstance(f.dataType, (IntegerType, FloatType))]
    return bands.selection_order(_labels_at_start(spark, feed_dir, numeric), [stats.SCORE_FEATURES[0], *numeric])


def same_person_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers who are one person under several customer ids."""
    return persons.same_persons(read_feed(spark, feed_dir, ATTRIBUTES))
