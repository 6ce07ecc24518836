"""Jobs over a datamart of a few made-up loans, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loanlake import jobs
from loanlake.sources.feeds import ATTRIBUTES, FEED_SCHEMAS, FINANCIALS, LEDGER
from loanlake.sources.store import SILVER_LOANS, Store, write_snapshots

START, JULY = dt.date(2024, 1, 1), dt.date(2024, 7, 1)


def loan(name, month, number, due=100.0, overdue=0.0, landed=None, customer="C1", start=START):
    landed = landed or dt.datetime(month.year, month.month, 2)
    return (name, customer, start, 10, number, 1000.0, due, 0.0, overdue, 500.0, month, landed)


def finances(customer, income, rate=5, cards=3, debt="500", month=JULY):
    values = {
        "Customer_ID": customer, "Annual_Income": income, "Interest_Rate": rate, "Num_Credit_Card": cards,
        "Outstanding_Debt": debt, "snapshot_date": month, "landed_at": dt.datetime(month.year, month.month, 3),
    }
    return tuple(values.get(f.name) for f in FEED_SCHEMAS[FINANCIALS])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    ledger = [
        loan("L1", JULY, 6, overdue=200.0),
        loan("L2", JULY, 6, due=0.1, overdue=0.3, customer="C2"),
        loan("L3", JULY, 6, due=0.01, overdue=1_000_000.0, customer="C3"),
        loan("L4", dt.date(2024, 8, 1), 2, customer="C2", landed=dt.datetime(2024, 12, 5)),
        loan("L5", dt.date(2024, 8, 15), 2),
    ]
    attributes = [("C1", "Ann", "30_", None, "Cook", JULY, dt.datetime(2024, 7, 3)), ("C2", None, "41", None, None, JULY, dt.datetime(2024, 7, 3))]
    money = [finances("C1", "52000.5_", rate=1), finances("C2", "40000.25"), finances("C2", "10d"), finances("C3", "NaN", debt="0x1p3")]
    for feed, rows in ((LEDGER, ledger), (ATTRIBUTES, attributes), (FINANCIALS, money)):
        spark.createDataFrame(rows, FEED_SCHEMAS[feed]).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_exact_money_counts_missed_installments(spark, folder):
    columns = ("loan_id", "installments_missed", "first_missed_date", "dpd")
    exact = rows(jobs.silver_loan_daily_exact_money(spark, folder), *columns)
    assert exact == [
        ("L1", 2, dt.date(2024, 5, 1), 61), ("L2", 3, dt.date(2024, 4, 1), 91), ("L3", 100_000_000, None, None), ("L4", 0, None, 0),
    ]
    assert rows(jobs.silver_loan_daily(spark, folder), *columns)[1] == ("L2", 4, dt.date(2024, 3, 1), 122)


def test_numbers_with_underscores_are_recovered(spark, folder):
    columns = ("Customer_ID", "Annual_Income", "Interest_Rate", "Outstanding_Debt")
    recovered = rows(jobs.silver_financials_recovered(spark, folder), *columns)
    cents, five = float(np.float32(0.01)), float(np.float32(0.05))
    assert recovered == [("C1", 52000.5, cents, 500.0), ("C2", 40000.25, five, 500.0), ("C2", None, five, 500.0), ("C3", None, five, None)]
    assert rows(jobs.silver_financials(spark, folder), *columns)[0] == ("C1", None, None, 500.0)
    assert rows(jobs.read_history(spark, folder), *columns) == rows(jobs.silver_financials(spark, folder), *columns)


def test_null_audit_counts_missing_values(spark, folder):
    audit = {(r.table_name, r.column_name, r.snapshot_date): (r.null_count, r.row_count) for r in jobs.silver_null_audit(spark, folder).collect()}
    assert audit["silver_attributes", "Age", JULY] == (1, 2)
    assert audit["silver_financials", "Annual_Income", JULY] == (3, 4)
    assert audit["silver_loan_daily", "dpd", JULY] == (1, 3)
    assert audit["silver_loan_daily", "dpd", dt.date(2024, 8, 1)] == (0, 1)


def test_preview_shows_labels_and_their_number(spark, folder):
    shown = jobs.label_store_preview(spark, folder)
    assert rows(shown, "position", "loan_id", "label", "Annual_Income", "total_rows") == [
        (1, "L1", 1, None, 4), (2, "L2", 1, None, 4), (3, "L2", 1, 40000.25, 4), (4, "L3", 0, None, 4),
    ]


def test_backfills_report_rows_per_month(spark, folder):
    written = {(r.table_name, r.snapshot_date): r.row_count for r in jobs.monthly_backfill(spark, folder).collect()}
    assert len(written) == 7 * 25
    august = dt.date(2024, 8, 1)
    assert {key: n for key, n in written.items() if n} == {
        ("bronze_loan_daily", JULY): 3, ("bronze_loan_daily", august): 1, ("silver_loan_daily", JULY): 3, ("silver_loan_daily", august): 1,
        ("bronze_attributes", JULY): 2, ("silver_attributes", JULY): 2, ("bronze_financials", JULY): 4, ("silver_financials", JULY): 4,
        ("gold_label_store", JULY): 4,
    }
    gold = jobs.gold_backfill(spark, folder)
    assert rows(gold.where("row_count > 0"), "table_name", "snapshot_date", "row_count") == [("gold_label_store", JULY, 4)]


def test_late_rows_name_their_months(spark, folder):
    assert rows(jobs.late_row_rebuild(spark, folder), "snapshot_date", "new_rows") == [(dt.date(2024, 8, 1), 1)]


def test_stored_reports_equal_the_single_ones(spark, feed_dir):
    stored = jobs.stored_risk_reports(spark, feed_dir).collect()
    for name in sorted({r.report for r in stored}):
        single = getattr(jobs, name)(spark, feed_dir).toPandas()
        found = sorted((r for r in stored if r.report == name), key=lambda r: r.position)
        assert [r.position for r in found] == list(range(1, len(single) + 1))
        assert np.allclose([np.nan if r.default_rate is None else r.default_rate for r in found], single.iloc[:, -1].astype(float), equal_nan=True)
        if "bucket" not in single:
            assert [r.bucket for r in found] == single.iloc[:, 0].astype(str).tolist()
    assert len({r.report for r in stored}) == 9


def test_scorecard_maximises_the_likelihood(spark, feed_dir):
    frame = jobs.analysis_frame_origination(spark, feed_dir).where("mob = 6")
    data = frame.select("default", *jobs.stats.SCORE_FEATURES).dropna().toPandas().to_numpy(float)
    y, raw = data[:, 0], data[:, 1:]
    mean, deviation = raw.mean(axis=0), raw.std(axis=0)
    x = np.column_stack([np.ones(len(y)), (raw - mean) / deviation])
    weights = np.zeros(5)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    scored = jobs.default_scorecard(spark, feed_dir)
    loans = jobs.loans_silver(spark, feed_dir)
    young = {r.loan_id for r in loans.groupBy("loan_id").agg({"mob": "max"}).where("`max(mob)` < 6").collect()}
    assert {r.loan_id for r in scored.collect()} <= young
    known = jobs.analysis.as_of_features(loans, jobs.attributes_silver(spark, feed_dir), ["Age"]).join(
        jobs.analysis.as_of_features(loans, jobs.financials_silver(spark, feed_dir), list(jobs.stats.SCORE_FEATURES[1:])), ["Customer_ID", "loan_start_date"]
    )
    both = scored.join(known, ["Customer_ID", "loan_start_date"]).select("default_probability", *jobs.stats.SCORE_FEATURES).dropna().toPandas().to_numpy(float)
    expected = 1 / (1 + np.exp(-np.column_stack([np.ones(len(both)), (both[:, 1:] - mean) / deviation]) @ weights))
    assert len(both) > 5 and np.allclose(both[:, 0], expected, atol=1e-3)


def test_cured_loans_are_counted_by_horizon(spark):
    months = [dt.date(2023, m, 1) for m in range(1, 9)]
    paths = {"back": [0, 31, 61, 0, 0, 0, 0, 0], "late": [0, 31, 31, 31, 31, 0, 0, 0], "never": [0, 31, 60, 90, 99, 99, 99, 99], "new": [0] * 7 + [45]}
    states = [(name, month, dpd, dt.datetime(2024, 1, 1)) for name, path in paths.items() for month, dpd in zip(months, path)]
    states.append(("back", months[1], 0, dt.datetime(2023, 1, 1)))  # replaced by the row that landed later
    loans = spark.createDataFrame(states, "loan_id string, snapshot_date date, dpd int, landed_at timestamp")
    assert rows(jobs.risk.cure_rate_after_default(loans), "default_month", "loans", "cured_3m", "cured_6m", "cured_12m") == [
        (months[1], 3, pytest.approx(1 / 3), pytest.approx(2 / 3), None), (months[7], 1, None, None, None),
    ]


def test_drift_is_zero_until_values_move(spark):
    early, same, moved = dt.date(2023, 5, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    values = [(m, float(v)) for m in (early, same) for v in range(1000)] + [(moved, float(v) + 500) for v in range(1000)] + [(moved, None)] * 50
    drift = jobs.risk.feature_drift(spark.createDataFrame(values, "snapshot_date date, x double"), ["x"])
    found = {r.snapshot_date: r.stability_index for r in drift.collect()}
    assert found[early] == found[same] == pytest.approx(0, abs=1e-6) and found[moved] > 1


def test_refreshed_reports_read_only_the_changed_months(spark, feed_dir):
    store, may, june = Store.fresh(spark), dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    loans = jobs.loans_silver(spark, feed_dir)
    write_snapshots(loans, store.path(SILVER_LOANS), jobs.month_dates())
    key = ("report", "bucket", "row_count", "defaults")
    whole = rows(jobs.refresh_ledger_reports(spark, store), *key)
    for name, column in (("default_rate_by_mob", "mob"), ("default_rate_by_missed", "installments_missed"), ("default_rate_by_snapshot", "snapshot_date")):
        rates = {str(r[0]): r[1] for r in getattr(jobs, name)(spark, feed_dir).collect()}
        assert {b: pytest.approx(bad / n) for report, b, n, bad in whole if report == name} == rates

    # Both months lose their rows in the store, but only June is refreshed.
    write_snapshots(loans.limit(0), store.path(SILVER_LOANS), [may, june])
    changed = rows(jobs.refresh_ledger_reports(spark, store, [june]), *key)
    assert changed == rows(jobs.refresh_ledger_reports(spark, store, [june]), *key)
    months = {b for report, b, *_ in whole if report == "default_rate_by_snapshot"}
    assert {b for report, b, *_ in changed if report == "default_rate_by_snapshot"} == months - {"2024-06-01"}
    totals = jobs.rate_totals.ledger_rates(jobs.rate_totals.monthly_rate_totals(loans.where(loans.snapshot_date != june)))
    assert changed == rows(totals, *key)


def test_snapshots_with_other_columns_do_not_stack(spark):
    frame = spark.range(1)
    with pytest.raises(ValueError, match="no snapshots"):
        jobs.stack_snapshots([])
    with pytest.raises(ValueError, match="extra"):
        jobs.stack_snapshots([frame, frame.withColumn("extra", frame.id)])


def test_bulk_borrower_is_split_in_the_history_join(spark, feed_dir):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.shuffle.partitions": "32",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        loans = jobs.loans_silver(spark, feed_dir).repartition(8)  # a skewed partition is split by the tasks it came from
        frame = jobs.analysis.analysis_frame(loans, jobs.attributes_silver(spark, feed_dir), jobs.financials_silver(spark, feed_dir))
        frame.collect()
        assert "SortMergeJoin(skew=true)" in frame._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
