"""Cases at the edges of dates, numbers, payload text and stored tables.

The deliveries and credentials are made up for these tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from vendalake.functions import jsonpath as J
from vendalake.functions import money as M
from vendalake.operators import dashboard as D
from vendalake.operators import extracts as X
from vendalake.operators.normalize import Credentials, assess, rejects
from vendalake.plans import runs
from vendalake.schema import DELIVERY_SCHEMA, EVENT_SCHEMA, SECRETS_SCHEMA

CREDS = Credentials({"kirvano": None, "hubla": None, "braip": None}, None, "live-value-1")
AT = dt.datetime(2025, 5, 2, 10)


def event(spark, rows):
    names = [f.name for f in EVENT_SCHEMA]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], EVENT_SCHEMA)


def sale(i, at, **more):
    return {"id": i, "platform": "kirvano", "event_type": "SALE_APPROVED", "product_name": "p", "created_at": at,
            "customer_email": "a@x", **more}


def delivery(i, body, platform="kirvano"):
    return (i, platform, AT, body, None, None)


def test_later_day_in_a_subfolder_is_counted(spark, scratch_dir):
    table = f"{scratch_dir}/sales_events.parquet"
    event(spark, [sale(1, AT)]).write.parquet(f"{table}/part=1")
    assert runs.kpi_summary(spark, scratch_dir).collect()
    before = sum(r.sales_count for r in runs.platform_performance(spark, scratch_dir).collect())
    event(spark, [sale(2, AT + dt.timedelta(days=9))]).write.parquet(f"{table}/part=2")
    after = sum(r.sales_count for r in runs.platform_performance(spark, scratch_dir).collect())
    assert (before, after) == (1, 2)


def test_credentials_are_found_in_a_large_table(spark):
    rows = [(f"shop{i}", "x", None, None) for i in range(1500)] + [("braip", "key", None, None), ("cakto", None, "t", "s")]
    creds = Credentials.from_table(spark.createDataFrame(rows, SECRETS_SCHEMA))
    assert creds.signing["braip"] == "key" and (creds.url_token, creds.payload_secret) == ("t", "s")


def test_only_whole_json_texts_parse(spark):
    good = ['{"event":"a"}', ' {"a":[1,2]} \n', "[]", '"x"', "null"]
    bad = ['{"event":"a"}{"event":"b"}', '{"event":"a"} x}', '{"a":1},{"b":2}', '{"a":1}] x', "", "{", '{"a":1}]}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    parsed = df.select("t", J.parse(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t for r in parsed if r.ok} == set(good)


def test_numbers_with_suffixes_are_no_numbers(spark):
    texts = ["49.90", "49.90d", "10f", "1e2", ".5", "5.", "0x10", "1 2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", M.text_number(F.col("t"))[1].alias("n")).collect()
    assert {r.t: r.n for r in found if r.n is not None} == {"49.90": 49.9, "1e2": 100.0, ".5": 0.5, "5.": 5.0}


def test_amount_bounds_are_exact(spark):
    ev = event(spark, [sale(1, AT, amount=Decimal("10.00"))])
    assert X.filter_events(ev, min_amount=10.004).count() == 0 and X.filter_events(ev, max_amount=9.996).count() == 0
    assert X.filter_events(ev, min_amount="10", max_amount=10).count() == 1


def test_stamps_are_strict(spark):
    good = ["2025-01-02T03:04:05", "2025-01-02 03:04:05.123456Z", "2025-01-02T03:04:05+03:00", "2025-01-02T03:04:05UTC"]
    bad = ["2025-01-02T03:04:05+0300", " 2025-01-02T03:04:05", "2025-01-02T03:04:05 ", "2025-01-02T03:04:05 +03:00", "2025-01-02"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = df.select("t", X.wall_clock(F.col("t")).alias("w")).collect()
    assert {r.t for r in found if r.w is not None} == set(good)


def test_live_secret_is_masked_under_any_platform(spark):
    rows = [delivery(i, json.dumps({"secret": "live-value-1"}), p) for i, p in enumerate(["Cakto", "gateway_x", "", "cakto"])]
    found = rejects(assess(spark.createDataFrame(rows, DELIVERY_SCHEMA), CREDS)).collect()
    assert len(found) >= 3 and "live-value-1" not in str(found)


def test_refund_rate_and_retention(spark):
    refund = {"event_type": "SALE_REFUNDED"}
    classed = D.classify_events(event(spark, [sale(1, AT), sale(2, AT, **refund)])).collect()
    assert {r.id: r.event_class for r in classed} == {1: "sale", 2: "refund"}
    month = lambda m: dt.datetime(2025, m, 5)
    ev = event(spark, [
        sale(1, month(1)), sale(2, month(1), customer_email="b@x"), sale(3, month(3)), sale(4, month(3)),
        sale(5, month(4), customer_email="c@x", product_name="q"), sale(6, month(4), product_name="r", **refund),
        sale(7, month(4), **refund), sale(8, month(4), product_name="", **refund),
    ])
    rates = {tuple(r)[1:] for r in D.refund_rate_by_product(ev, dt.date(2025, 1, 1), dt.date(2025, 4, 30)).collect()}
    assert rates == {("p", 4, 1, 0.25), ("q", 1, 0, 0.0), ("r", 0, 1, None)}
    got = {(r.cohort_month.month, r.month_number): (r.cohort_size, r.active_customers, r.retention) for r in D.cohort_retention(ev).collect()}
    assert got == {(1, 0): (2, 2, 1.0), (1, 1): (2, 0, 0.0), (1, 2): (2, 1, 0.5), (1, 3): (2, 0, 0.0), (4, 0): (1, 1, 1.0)}
