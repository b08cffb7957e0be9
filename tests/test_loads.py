"""Replays, retention and compaction of stored loads. All deliveries are made up."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from vendalake.operators.normalize import Credentials
from vendalake.plans.repair import repair_table, with_amounts
from vendalake.plans.widen import widen_table
from vendalake.schema import DELIVERY_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from vendalake.sources import eventstore, fs

DAY = dt.datetime(2025, 5, 1, 9)


def creds(token):
    return Credentials(signing={}, url_token=token, payload_secret=None)


def deliveries(spark, rows):
    body = lambda i: json.dumps({"event": "purchase_approved", "data": {"id": f"t{i}", "amount": 10}})
    return spark.createDataFrame([(i, "cakto", at, body(i), None, token) for i, at, token in rows], DELIVERY_SCHEMA)


def event_rows(spark, rows):
    made = [tuple({"id": i, "platform": "braip", "created_at": at}.get(c) for c in EVENT_COLUMNS) for i, at in rows]
    return spark.createDataFrame(made, EVENT_SCHEMA)


def as_another_run(monkeypatch):
    """What this process wrote so far now belongs to an earlier one."""
    monkeypatch.setattr(fs, "_OWNED", set())
    monkeypatch.setattr(fs, "_OWNED_NAMES", set())


def ids(df, key="id"):
    return sorted(r[key] for r in df.collect())


@pytest.mark.parametrize("name, job", [("repaired", repair_table), ("widened", widen_table)])
def test_long_payloads_are_rewritten_by_more_tasks(spark, scratch_dir, monkeypatch, name, job):
    monkeypatch.setattr(eventstore, "BYTES_PER_TASK", 10_000)
    payload = F.lit(json.dumps({"total_price": "1.497,00", "note": "x" * 1000}))
    rows = event_rows(spark, [(i, DAY + dt.timedelta(seconds=i)) for i in range(40)])
    table = f"{scratch_dir}/t"
    eventstore.write_load(rows.withColumns({"platform": F.lit("kirvano"), "raw_data": payload}), table, "a")
    job(spark, table)
    assert len(glob.glob(f"{table}/event_date=*/load_id={name}~*/*.parquet")) >= 4
    assert ids(eventstore.read_table(spark, table)) == list(range(40))


def test_amounts_are_joined_in_as_many_parts_as_the_table_needs(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    events = event_rows(spark, [(i, DAY) for i in range(40)])
    restored = events.filter("id < 9").selectExpr("id", "platform", "created_at", "CAST(5 AS DECIMAL(10,2)) AS amount")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = with_amounts(events, restored, 20)
        assert joined.rdd.getNumPartitions() == 20
        assert ids(joined.filter("amount = 5")) == list(range(9)) and joined.count() == 40
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_stored_events_are_looked_up_in_as_many_parts_as_a_load_needs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(eventstore, "BYTES_PER_TASK", 2_000)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    rows = event_rows(spark, [(i, DAY + dt.timedelta(seconds=i)) for i in range(60)]).withColumn("raw_data", F.lit("x" * 1000))
    eventstore.write_load(rows.filter("id < 9"), f"{scratch_dir}/t", "a")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fresh = eventstore.new_rows_only(spark, rows, f"{scratch_dir}/t", "b")
        assert fresh.rdd.getNumPartitions() > 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert ids(fresh) == list(range(9, 60))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
