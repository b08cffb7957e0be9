"""Writing jobs: exports, CSV, snapshots and rotation, ingest idempotence, streaming restarts,
and table maintenance. Each writes into a fresh scratch folder and reads its output back."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from vendalake.operators import extracts as X
from vendalake.plans import exports as EX
from vendalake.plans import runs
from vendalake.sources import eventstore, fs, tables
from vendalake.streaming import kpis as SK


def test_export_by_platform_counts_and_summary(spark, sf001, scratch_dir):
    extract = X.select_available(tables.events(spark, sf001))
    got = {r["dataset"]: r["row_count"] for r in EX.export_by_platform(extract, scratch_dir).collect()}
    want = {r["platform"]: r["count"] for r in extract.groupBy("platform").count().collect()}
    assert {k: v for k, v in got.items() if k != "summary"} == want
    assert ("summary" in got) == (2 <= len(want) <= 10)
    written = spark.read.parquet(f"{scratch_dir}/datasets")
    assert "Plataforma" in written.columns and written.count() == sum(want.values())


def test_export_of_nothing_writes_nothing(spark, sf001, scratch_dir):
    ev = tables.events(spark, sf001)
    out = EX.excel_export(ev, scratch_dir, dt.datetime(2030, 1, 1), days=1)
    assert out.count() == 0 and not os.path.exists(f"{scratch_dir}/datasets")


def test_csv_export_round_trip(spark, odd, scratch_dir):
    ev = tables.events(spark, odd)
    rows = EX.export_csv(ev, f"{scratch_dir}/csv").collect()
    files = glob.glob(f"{scratch_dir}/csv/part-*.csv")
    assert len(files) == 1
    raw = open(files[0], "rb").read()
    assert b"\r\n" in raw and raw.count(b"\r\n") >= len(rows)
    with open(files[0], newline="", encoding="utf-8") as fh:
        parsed = list(csv.reader(fh))
    header, body = parsed[0], parsed[1:]
    assert header[-3:] == ["hour_of_day", "day_of_week", "event_category"] and len(body) == len(rows)
    for row, want in zip(body, rows):
        names = header.index("customer_name"), header.index("product_name")
        for i in names:
            assert row[i] == (want[header[i]] or "")
    times = [r["created_at"] for r in rows]
    assert times == sorted(times, reverse=True)


def test_csv_export_keeps_the_order_of_sorted_parts(spark, sf0001, scratch_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would join small parts
    try:
        rows = EX.export_csv(tables.events(spark, sf0001), f"{scratch_dir}/csv")
        assert rows.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    file, = glob.glob(f"{scratch_dir}/csv/part-*.csv")
    with open(file, newline="", encoding="utf-8") as lines:
        times = [dt.datetime.fromisoformat(row["created_at"]) for row in csv.DictReader(lines)]
    assert times == [r.created_at for r in rows.collect()] == sorted(times, reverse=True)


def test_backup_rotation_keeps_newest(spark, sf0001, scratch_dir):
    ev = tables.events(spark, sf0001)
    results = [
        EX.backup_snapshot(ev, scratch_dir, dt.datetime(2025, 1, d, 10, 0, 0), keep=3).first()
        for d in range(1, 6)
    ]
    os.makedirs(f"{scratch_dir}/webhooks_backup_full_20250101_000000")
    last = results[-1]
    assert last["rows"] == ev.count() and last["kept"] == 3 and last["deleted"] == 1
    left = sorted(os.listdir(scratch_dir))
    assert "webhooks_backup_20250101_100000" not in left and "webhooks_backup_20250105_100000" in left
    assert "webhooks_backup_full_20250101_000000" in left


def _split_landing(spark, sf_dir, folder, parts=4):
    # Made-up landing folder: the deliveries table split into several files by arrival order.
    raw = tables.deliveries_raw(spark, sf_dir)
    ranked = raw.withColumn("part", F.ntile(parts).over(Window.orderBy("received_at", "delivery_id")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{folder}/part={p}")
    return [f"{folder}/part={p}" for p in range(1, parts + 1)]


def test_stream_kpis_equal_batch_after_restart(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/events-landing"
    ev = tables.events(spark, sf001)
    ev.repartition(4).write.parquet(source)
    out, ck = f"{scratch_dir}/kpis", f"{scratch_dir}/ck"
    SK.stream_daily_kpis(spark, source, out, ck, max_files_per_trigger=1)
    SK.stream_daily_kpis(spark, source, out, ck, max_files_per_trigger=1)
    streamed = spark.read.parquet(out)
    batch = runs.daily_platform_kpis(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_kpis_with_watermark_publish_closed_days(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/events-landing"
    ev = tables.events(spark, sf001)
    ev.orderBy("created_at").repartition(1).write.parquet(source)
    out, ck = f"{scratch_dir}/kpis", f"{scratch_dir}/ck"
    SK.stream_daily_kpis(spark, source, out, ck, watermark="1 day")
    streamed = spark.read.parquet(out)
    batch = runs.daily_platform_kpis(spark, sf001)
    # Every published day equals the batch figure for that day.
    assert streamed.count() > 0 and streamed.exceptAll(batch).count() == 0


def test_export_by_platform_as_csv(spark, sf0001, scratch_dir):
    extract = X.select_available(tables.events(spark, sf0001))
    got = {r["dataset"]: r["row_count"] for r in EX.export_by_platform(extract, scratch_dir, fmt="csv").collect()}
    back = spark.read.option("header", "true").csv(f"{scratch_dir}/datasets")
    assert back.count() == sum(v for k, v in got.items() if k != "summary")
    assert "Plataforma" in back.columns
