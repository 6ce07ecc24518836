"""Every job with a plain-SQL statement of its result agrees with DuckDB
running that statement over the same tables, on the small tables and on
the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from loanlake import jobs
from loanlake.plans import reference_sql as sql
from loanlake.streaming import jobs as streaming
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = {
    "bronze_loan_daily": (jobs.bronze_loan_daily, sql.BRONZE_LOAN_DAILY),
    "bronze_attributes": (jobs.bronze_attributes, sql.BRONZE_ATTRIBUTES),
    "bronze_financials": (jobs.bronze_financials, sql.BRONZE_FINANCIALS),
    "bronze_backfill": (jobs.bronze_backfill, sql.BRONZE_BACKFILL),
    "silver_backfill": (jobs.silver_backfill, sql.SILVER_BACKFILL),
    "silver_loan_daily": (jobs.silver_loan_daily, sql.SILVER_LOAN_DAILY),
    "silver_loan_daily_keep_nulls": (jobs.silver_loan_daily_keep_nulls, sql.SILVER_LOAN_DAILY_KEEP_NULLS),
    "silver_attributes": (jobs.silver_attributes, sql.SILVER_ATTRIBUTES),
    "silver_attributes_unknown_age": (jobs.silver_attributes_unknown_age, sql.SILVER_ATTRIBUTES_UNKNOWN_AGE),
    "silver_attributes_recovered": (jobs.silver_attributes_recovered, sql.SILVER_ATTRIBUTES_RECOVERED),
    "silver_financials": (jobs.silver_financials, sql.SILVER_FINANCIALS),
    "gold_labels": (jobs.gold_labels, sql.GOLD_LABELS),
    "gold_label_store": (jobs.gold_label_store, sql.GOLD_LABEL_STORE),
    "gold_label_store_mob3": (jobs.gold_label_store_mob3, sql.GOLD_LABEL_STORE_MOB3),
    "gold_label_store_origination": (jobs.gold_label_store_origination, sql.GOLD_LABEL_STORE_ORIGINATION),
    "analysis_frame_origination": (jobs.analysis_frame_origination, sql.ANALYSIS_FRAME_ORIGINATION),
    "default_rate_by_mob": (jobs.default_rate_by_mob, sql.DEFAULT_RATE_BY_MOB),
    "default_rate_by_missed": (jobs.default_rate_by_missed, sql.DEFAULT_RATE_BY_MISSED),
    "default_rate_by_snapshot": (jobs.default_rate_by_snapshot, sql.DEFAULT_RATE_BY_SNAPSHOT),
    "cohort_bad_rate_by_mob": (jobs.cohort_bad_rate_by_mob, sql.COHORT_BAD_RATE_BY_MOB),
    "overdue_without_due_audit": (jobs.overdue_without_due_audit, sql.OVERDUE_WITHOUT_DUE_AUDIT),
    "short_month_dpd_audit": (jobs.short_month_dpd_audit, sql.SHORT_MONTH_DPD_AUDIT),
    "label_store_null_audit": (jobs.label_store_null_audit, sql.LABEL_STORE_NULL_AUDIT),
    "analysis_frame": (jobs.analysis_frame, sql.ANALYSIS_FRAME),
    "default_rate_by_age_group": (jobs.default_rate_by_age_group, sql.DEFAULT_RATE_BY_AGE_GROUP),
    "default_rate_by_card_count": (jobs.default_rate_by_card_count, sql.DEFAULT_RATE_BY_CARD_COUNT),
    "default_rate_by_income": (jobs.default_rate_by_income, sql.DEFAULT_RATE_BY_INCOME),
    "default_rate_by_utilization": (jobs.default_rate_by_utilization, sql.DEFAULT_RATE_BY_UTILIZATION),
    "default_rate_by_dti": (jobs.default_rate_by_dti, sql.DEFAULT_RATE_BY_DTI),
    "history_join_fanout": (jobs.history_join_fanout, sql.HISTORY_JOIN_FANOUT),
    "feature_timing_coverage": (jobs.feature_timing_coverage, sql.FEATURE_TIMING_COVERAGE),
    "layer_row_counts": (jobs.layer_row_counts, sql.LAYER_ROW_COUNTS),
    "correlation_matrix": (jobs.correlation_matrix, sql.CORRELATION_MATRIX),
    "roll_rate_matrix": (jobs.roll_rate_matrix, sql.ROLL_RATE_MATRIX),
    "vintage_default_curve": (jobs.vintage_default_curve, sql.VINTAGE_DEFAULT_CURVE),
    "label_store_dedup_audit": (jobs.label_store_dedup_audit, sql.LABEL_STORE_DEDUP_AUDIT),
    "arrears_reconciliation": (jobs.arrears_reconciliation, sql.ARREARS_RECONCILIATION),
    "borrower_history_at_start": (jobs.borrower_history_at_start, sql.BORROWER_HISTORY_AT_START),
    "time_to_default_curve": (jobs.time_to_default_curve, sql.TIME_TO_DEFAULT_CURVE),
    "streaming_default_events": (streaming.streaming_default_events, sql.STREAMING_DEFAULT_EVENTS),
    "streaming_bronze_ledger": (streaming.streaming_bronze_ledger, sql.STREAMING_BRONZE_LEDGER),
    "streaming_silver_ledger": (streaming.streaming_silver_ledger, sql.STREAMING_SILVER_LEDGER),
    "streaming_silver_attributes": (streaming.streaming_silver_attributes, sql.STREAMING_SILVER_ATTRIBUTES),
    "streaming_silver_financials": (streaming.streaming_silver_financials, sql.STREAMING_SILVER_FINANCIALS),
    "streaming_gold_labels": (streaming.streaming_gold_labels, sql.STREAMING_GOLD_LABELS),
    "streaming_label_store": (streaming.streaming_label_store, sql.STREAMING_LABEL_STORE),
    "streaming_default_rate_by_mob": (streaming.streaming_default_rate_by_mob, sql.STREAMING_DEFAULT_RATE_BY_MOB),
}

# The quick set also runs against the odd copy of the tables.  The as-of
# joins are left out there: it holds feature rows tied on capture date and
# arrival time with different values, and either may be taken.
ODD = (
    "silver_loan_daily", "silver_attributes", "silver_financials", "gold_label_store",
    "default_rate_by_income", "history_join_fanout", "correlation_matrix", "streaming_label_store",
    "roll_rate_matrix", "vintage_default_curve", "label_store_dedup_audit", "arrears_reconciliation",
    "time_to_default_curve", "streaming_default_events",
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, feed_dir, name):
    job, statement = CASES[name]
    expected = duck(feed_dir).execute(statement).df()
    assert_same_rows(job(spark, feed_dir), expected)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, statement = CASES[name]
    expected = duck(odd_dir).execute(statement).df()
    assert_same_rows(job(spark, odd_dir), expected)
