"""Streams resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlake import jobs
from loanlake.sources.feeds import ATTRIBUTES, FINANCIALS, LEDGER, read_feed
from loanlake.sources.schemas import SILVER_LOANS_SCHEMA
from loanlake.sources.store import SILVER_LOANS, Store, fresh_dir, read_snapshots
from loanlake.streaming import jobs as streaming


def test_stopped_stream_resumes_without_loss_or_repeats(spark, feed_dir):
    ledger = read_feed(spark, feed_dir, LEDGER)
    # The feed arrives in two deliveries (files) into a new feed folder.
    landing = fresh_dir(spark, "landing")
    folder = f"{landing}/{LEDGER}.parquet"
    early = ledger.where("landed_at < TIMESTAMP '2024-06-01 00:00:00'")
    late = ledger.where("landed_at >= TIMESTAMP '2024-06-01 00:00:00'")
    early.write.parquet(folder)

    store = Store.fresh(spark)
    root, ckpt = store.path(SILVER_LOANS), streaming.checkpoint_path(store, SILVER_LOANS)

    def run():
        rows = streaming.silver_loans(streaming.calendar_rows(streaming.read_feed_stream(spark, landing, LEDGER)))
        streaming.run_until_caught_up(streaming.append_partitioned(rows, root, ckpt))
        return read_snapshots(spark, root, SILVER_LOANS_SCHEMA).select(*SILVER_LOANS_SCHEMA.names)

    first = run().count()
    late.write.mode("append").parquet(folder)
    resumed = run()
    again = run()  # nothing new: nothing is repeated
    batch = jobs.silver_loan_daily(spark, feed_dir)
    assert first < batch.count()
    assert again.count() == resumed.count() == batch.count()
    assert resumed.exceptAll(batch).count() == 0 and batch.exceptAll(resumed).count() == 0
    assert os.path.basename(streaming.stream_path(landing, LEDGER)) == f"{LEDGER}.parque[t]"


def test_label_store_stream_takes_rows_of_all_feeds_in_any_order(spark, feed_dir):
    """Three deliveries while the stream runs on; features may arrive before or after their loans."""
    landing, job = fresh_dir(spark, "landing"), streaming.LabelStoreStream(spark, Store.fresh(spark))
    parts = {LEDGER: (0, 1, 2), ATTRIBUTES: (2, 0, 1), FINANCIALS: (1, 2, 0)}
    for delivery in range(3):
        for feed, order in parts.items():
            rows = read_feed(spark, feed_dir, feed).where(F.pmod(F.hash("Customer_ID"), F.lit(3)) == order[delivery])
            rows.write.mode("append").parquet(f"{landing}/{feed}.parquet")
        streaming.run_until_caught_up(job.start(landing))
    got, batch = job.read(), jobs.gold_label_store(spark, feed_dir)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_label_store_stream_never_caches_a_batch(spark, feed_dir, monkeypatch):
    """Tasks read file splits and shuffled rows, however large a micro-batch is; here each holds some of the feeds."""

    def refuse(frame, *level):
        raise AssertionError("a micro-batch was cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    landing, job = fresh_dir(spark, "landing"), streaming.LabelStoreStream(spark, Store.fresh(spark))
    for feeds in ((LEDGER,), (ATTRIBUTES, FINANCIALS)):
        for feed in (LEDGER, ATTRIBUTES, FINANCIALS):
            rows = read_feed(spark, feed_dir, feed).where(F.lit(feed in feeds))
            if feed != LEDGER:  # features of the month in which loans taken with them get their label
                rows = rows.withColumn("snapshot_date", F.add_months("snapshot_date", 6))
            rows.write.mode("append").parquet(f"{landing}/{feed}.parquet")
        streaming.run_until_caught_up(job.start(landing))
        labels = job.read()
        assert (labels.where("Annual_Income IS NOT NULL").count() > 0) == (FINANCIALS in feeds)
    batch = jobs.gold_label_store(spark, landing)
    assert labels.exceptAll(batch).count() == 0 and batch.exceptAll(labels).count() == 0


def test_default_events_follow_late_and_correcting_rows(spark, feed_dir):
    """The newest rows arrive first; every later delivery changes what was reported."""
    landing, store = fresh_dir(spark, "landing"), Store.fresh(spark)
    ledger, seen = read_feed(spark, feed_dir, LEDGER), []
    for first, last in (("2024-06-01", "2026-01-01"), ("2023-09-01", "2024-06-01"), ("2000-01-01", "2023-09-01")):
        part = ledger.where((F.col("landed_at") >= first) & (F.col("landed_at") < last))
        part.write.mode("append").parquet(f"{landing}/{LEDGER}.parquet")
        streaming.run_until_caught_up(streaming.start_default_events(spark, landing, store))
        seen.append({tuple(r) for r in streaming.read_default_events(spark, store).collect()})
    batch = streaming.default_events(streaming.loan_histories(jobs.loans_silver(spark, feed_dir)))
    assert seen[-1] == {tuple(r) for r in batch.select("loan_id", F.inline("events")).collect()}
    assert seen[0] - seen[-1]  # some events did not outlast the older rows
    streaming.run_until_caught_up(streaming.start_default_events(spark, landing, store))
    assert streaming.read_default_events(spark, store).count() == len(seen[-1])
