"""Stored snapshot tables: reruns replace exactly the requested months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlake import jobs
from loanlake.plans import layers
from loanlake.sources.schemas import SILVER_LOANS_SCHEMA
from loanlake.sources.store import GOLD_LABEL_STORE, SILVER_LOANS, Store, read_snapshots, write_snapshots

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
DDL = "k string, v int, snapshot_date date"


def test_rewrite_replaces_only_requested_months(spark):
    store = Store.fresh(spark)
    root = store.path("t")
    first = spark.createDataFrame([("a", 1, JAN), ("b", 2, FEB), ("c", 3, MAR)], DDL)
    assert write_snapshots(first, root, [JAN, FEB, MAR]) == {JAN: 1, FEB: 1, MAR: 1}
    # February is rebuilt with new rows, March is rebuilt empty, January is not touched.
    second = spark.createDataFrame([("b2", 20, FEB), ("b3", 30, FEB)], DDL)
    assert write_snapshots(second, root, [FEB, MAR]) == {FEB: 2, MAR: 0}
    got = sorted(tuple(r) for r in read_snapshots(spark, root, spark.createDataFrame([], DDL).schema).collect())
    assert got == [("a", 1, JAN), ("b2", 20, FEB), ("b3", 30, FEB)]


def test_never_written_table_reads_empty(spark):
    store = Store.fresh(spark)
    df = read_snapshots(spark, store.path("missing"), SILVER_LOANS_SCHEMA)
    assert df.count() == 0 and df.columns == SILVER_LOANS_SCHEMA.names


def test_read_snapshot_prunes_to_one_folder(spark, feed_dir):
    df = jobs.read_snapshot(spark, feed_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "snapshot_date" in plan
    assert {r[0] for r in df.select("snapshot_date").distinct().collect()} <= {jobs.REFRESH_MONTH}
    empty = jobs.read_snapshot(spark, feed_dir, day=dt.date(2030, 1, 1))
    assert empty.count() == 0


def test_union_snapshots_equals_the_stored_table(spark, feed_dir):
    stacked = jobs.union_snapshots(spark, feed_dir)
    whole = jobs.silver_loan_daily(spark, feed_dir)
    assert stacked.exceptAll(whole).count() == 0 and whole.exceptAll(stacked).count() == 0


def test_late_rows_rebuild_equals_full_backfill(spark, feed_dir):
    rebuilt = Store.fresh(spark)
    layers.backfill(spark, feed_dir, rebuilt, landed_by=jobs.LATE_CUTOFF)
    jobs.rebuild_late_months(spark, feed_dir, rebuilt)
    full = Store.fresh(spark)
    layers.backfill(spark, feed_dir, full)
    for table in (SILVER_LOANS,):
        a = layers.read_silver(spark, rebuilt, table)
        b = layers.read_silver(spark, full, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    a, b = layers.read_label_store(spark, rebuilt), layers.read_label_store(spark, full)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_second_label_definition_keeps_the_first(spark, feed_dir):
    store = Store.fresh(spark)
    layers.land_bronze(spark, feed_dir, store)
    layers.build_silver(spark, store)
    layers.build_gold(spark, store, mob=6)
    six = layers.read_label_store(spark, store, "30dpd_6mob").count()
    layers.build_gold(spark, store, mob=3)
    assert layers.read_label_store(spark, store, "30dpd_6mob").count() == six
    assert layers.read_label_store(spark, store, "30dpd_3mob").count() > 0


def test_single_month_refresh_touches_one_month(spark, feed_dir):
    store = Store.fresh(spark)
    layers.backfill(spark, feed_dir, store)
    before = layers.read_label_store(spark, store).where(F.col("snapshot_date") != F.lit(jobs.REFRESH_MONTH))
    before_rows = sorted(map(tuple, before.collect()), key=repr)
    layers.backfill(spark, feed_dir, store, months=[jobs.REFRESH_MONTH])
    after = layers.read_label_store(spark, store).where(F.col("snapshot_date") != F.lit(jobs.REFRESH_MONTH))
    assert sorted(map(tuple, after.collect()), key=repr) == before_rows


def test_refresh_clears_months_without_rows(spark, feed_dir):
    """A month whose rows yield no labels, and one the feeds know nothing of, end up empty."""
    store, unknown, unlabelled = Store.fresh(spark), dt.date(2031, 1, 1), dt.date(2023, 1, 1)
    stale = jobs.gold_label_store(spark, feed_dir).limit(3)
    for month in (unknown, unlabelled):
        rows = stale.withColumn("snapshot_date", F.lit(month))
        write_snapshots(rows, store.path(GOLD_LABEL_STORE), [month], extra_partitions=("label_def",), static={"label_def": "30dpd_6mob"})
        assert layers.read_label_store(spark, store).count() == 3
        assert jobs.single_month_refresh(spark, feed_dir, month, store).count() == 0
        assert layers.read_label_store(spark, store).count() == 0


def test_large_month_is_written_by_several_tasks(spark):
    root, before = Store.fresh(spark).path("t"), {}
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.shuffle.partitions": "2"}
    for key, value in small.items():
        before[key] = spark.conf.get(key)
        spark.conf.set(key, value)
    try:
        rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.lit(JAN).alias("snapshot_date"))
        few = spark.createDataFrame([("a", FEB)], "k string, snapshot_date date")
        assert write_snapshots(rows.union(few), root, [JAN, FEB, MAR]) == {JAN: 200_000, FEB: 1, MAR: 0}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    written = spark.read.parquet(root).select("snapshot_date", F.col("_metadata.file_path").alias("file")).distinct()
    files = written.groupBy("snapshot_date").agg(F.count("file").alias("n")).collect()
    sizes = {r.snapshot_date: r.n for r in files}
    assert sizes[JAN] > 1 and sizes[FEB] == 1


def test_silver_is_written_without_a_shuffle(spark, feed_dir):
    """Stored bronze already lies by month, so no job of the cleaning has a second stage."""
    store, sc = Store.fresh(spark), spark.sparkContext
    landed = layers.land_bronze(spark, feed_dir, store)
    sc.setJobGroup("silver", "clean stored bronze")
    try:
        cleaned = layers.build_silver(spark, store)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {layers.SILVER_OF_BRONZE[table]: rows for table, rows in landed.items()} == cleaned
    stages = [len(sc.statusTracker().getJobInfo(job).stageIds) for job in sc.statusTracker().getJobIdsForGroup("silver")]
    assert stages and max(stages) == 1


def test_tolerant_scan_skips_and_reports_a_broken_file(spark):
    from loanlake.sources.tolerant import tolerant_read, tolerant_scan_report

    store = Store.fresh(spark)
    root = store.path("t")
    rows = spark.createDataFrame([("a", 1, JAN), ("b", 2, FEB)], DDL)
    write_snapshots(rows, root, [JAN, FEB])
    schema = spark.createDataFrame([], DDL).schema
    write_snapshots(rows.where("v = 0"), root, [JAN])
    # A made-up damaged file: bytes that are not Parquet.
    broken = f"{root}/snapshot_date={FEB.isoformat()}/part-broken.parquet"
    with open(broken.replace("file:", ""), "wb") as fh:
        fh.write(b"not a parquet file")
    assert tolerant_read(spark, root, schema).count() == 1
    status = {r["file_path"].split("/")[-2:][0][-10:] + r["file_path"][-14:-8]: r["status"] for r in tolerant_scan_report(spark, root, schema).collect()}
    assert status.pop(f"{FEB}broken") == "skipped"
    assert {key[:10]: found for key, found in status.items()} == {str(JAN): "empty", str(FEB): "read"}
