"""Reports against rows worked out by hand. All events and deliveries are made up."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from vendalake.operators import dashboard as D
from vendalake.operators import quality as Q
from vendalake.operators.normalize import conform_events
from vendalake.plans.dashboard import pdf_report
from vendalake.schema import EVENT_COLUMNS, EVENT_SCHEMA
from vendalake.streaming.kpis import stream_unique_customers

DAY = dt.datetime(2025, 3, 1)


def events(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)


def cart(i, hours, **more):
    return {"id": i, "platform": "kirvano", "event_type": "ABANDONED_CART", "created_at": DAY + dt.timedelta(hours=hours), **more}


def carts(spark):
    return events(spark, [
        cart(1, 1, customer_email="x" * 40, customer_name="n" * 26, product_name=" p", amount=Decimal("1234.56")),
        cart(2, 5, customer_email="", amount=Decimal("-150.00")),
        cart(3, 5, customer_email="b@x", amount=Decimal("0.00")),
        cart(4, 3), cart(5, 90 * 24), {**cart(6, 4), "event_type": "SALE_APPROVED"}, {**cart(7, 4), "platform": "Kirvano"},
    ])


CARTS = [
    (3, "kirvano", "b@x", "N/A", "N/A", "R$ 0,00", "01/03/2025 05:00"),
    (2, "kirvano", "N/A", "N/A", "N/A", "R$ -150.00", "01/03/2025 05:00"),
    (4, "kirvano", "N/A", "N/A", "N/A", "R$ 0,00", "01/03/2025 03:00"),
    (1, "kirvano", "x" * 30, "n" * 25, " p", "R$ 1,234.56", "01/03/2025 01:00"),
]


def test_newest_abandoned_carts_in_order(spark):
    get = lambda n: [tuple(r) for r in D.abandoned_carts(carts(spark), DAY.date(), DAY.date(), n=n).collect()]
    assert get(100) == CARTS and get(3) == CARTS[:3]


def test_report_holds_the_carts(spark):
    parts = pdf_report(carts(spark), DAY.date(), DAY.date())
    held = [[tuple(r) for r in df.collect()] for df in parts.values()]
    assert len(held) == 2 and CARTS in held


def test_records_conform_to_the_event_table(spark):
    wide = spark.createDataFrame(
        [(5, 12, {"a": 1}, "12.345", "many", "2025-03-01 10:00:00")],
        "id int, transaction_id int, status map<string,int>, amount string, commission_amount string, created_at string",
    )
    row = conform_events(wide).first().asDict()
    assert list(row) == EVENT_COLUMNS
    kept = {k: v for k, v in row.items() if v is not None and k != "raw_data"}
    assert kept == {"id": 5, "transaction_id": "12", "status": '{"a":1}', "amount": Decimal("12.35"), "created_at": dt.datetime(2025, 3, 1, 10)}
    assert json.loads(row["raw_data"])["commission_amount"] == "many"


def test_delays_between_payload_and_arrival(spark):
    rows = [{**cart(i, 1), "raw_data": json.dumps({"created_at": str(DAY + dt.timedelta(hours=1, seconds=-s)) + "-03:00"})} for i, s in enumerate(range(100))]
    rows += [{**cart(200, 1), "raw_data": "[]"}, {**cart(201, 1, platform="hubla"), "raw_data": '{"created_at":"2025-03-01 00:00:00"}'}]
    assert [tuple(r) for r in Q.delivery_lag_quantiles(events(spark, rows)).collect()] == [("kirvano", 100, 49.0, 94.0, 99.0)]


def test_streamed_customers_are_counted_per_day(spark, scratch_dir):
    rows = [cart(i, 24 * (i % 2), customer_email=f"c{i % 10}@x") for i in range(60)] + [cart(99, 0)]
    out = f"{scratch_dir}/out"
    for part in (rows[:30], rows[30:]):
        events(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream_unique_customers(spark, f"{scratch_dir}/in", out, f"{scratch_dir}/state")
    got = {(r.date, r.platform): r.approx_customers for r in spark.read.parquet(out).select("date", "platform", F.round("approx_customers").alias("approx_customers")).collect()}
    assert got == {(DAY.date(), "kirvano"): 5.0, ((DAY + dt.timedelta(1)).date(), "kirvano"): 5.0}
