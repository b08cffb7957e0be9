"""Analytics without a reference statement: brute-force checks, accuracy bounds and laws."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vendalake.operators import dashboard as D
from vendalake.operators import extracts as X
from vendalake.operators import forecast as FC
from vendalake.operators import library as L
from vendalake.operators import quality as Q
from vendalake.plans import dashboard as DB
from vendalake.plans import runs
from vendalake.schema import EVENT_SCHEMA
from vendalake.sources import tables


def exact_quantile(values, q):
    values = sorted(values)
    k = max(0, math.ceil(q * len(values)) - 1)
    return values[k]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ticket_quantiles_within_bounds(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    got = {r["platform"]: r for r in runs.ticket_quantiles(spark, tables_dir).collect()}
    ev = runs.classify_events(spark, tables_dir).join(tables.events(spark, tables_dir).select("id", "amount"), "id")
    groups = defaultdict(list)
    for r in ev.filter((F.col("event_class") == "sale") & (F.col("amount") > 0)).collect():
        groups[r["platform"]].append(float(r["amount"]))
    assert set(got) == set(groups)
    for platform, values in groups.items():
        row = got[platform]
        assert row["sales"] == len(values)
        ordered = sorted(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want = exact_quantile(values, q)
            ok_rank = row[col] in values and abs(ordered.index(row[col]) - ordered.index(want)) <= max(1, 0.01 * len(values))
            assert ok_rank or abs(row[col] - want) <= 0.02 * abs(want)


def test_approx_unique_customers_within_bounds(spark, sf001):
    got = {(r["platform"], r["month"]): r["approx_customers"] for r in runs.approx_unique_customers(spark, sf001).collect()}
    exact = defaultdict(set)
    for r in tables.events(spark, sf001).select("platform", "created_at", "customer_email").collect():
        key = (r["platform"], dt.date(r["created_at"].year, r["created_at"].month, 1))
        exact[key]
        if r["customer_email"] is not None:
            exact[key].add(r["customer_email"])
    assert set(got) == set(exact)
    for key, emails in exact.items():
        assert abs(got[key] - len(emails)) <= max(2, 0.05 * len(emails))


def test_identity_groups_match_union_find(spark, odd):
    got = {r["email"]: r for r in runs.customer_identity_groups(spark, odd).collect()}
    links = Q.identity_links(tables.events(spark, odd)).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_doc = defaultdict(list)
    for r in links:
        find(r["email"])
        by_doc[r["document"]].append(r["email"])
    for emails in by_doc.values():
        for e in emails[1:]:
            a, b = find(emails[0]), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    docs = defaultdict(set)
    for r in links:
        members[find(r["email"])].add(r["email"])
    for r in links:
        docs[find(r["email"])].add(r["document"])
    assert set(got) == set(parent)
    for email, row in got.items():
        root = find(email)
        assert row["group_id"] == min(members[root])
        assert row["group_size"] == len(members[root])
        assert row["documents"] == len(docs[root])


def test_identity_groups_follow_long_chains(spark):
    # Made-up buyers: a chain e0-d0-e1-d1-...-e9 links ten e-mails through shared documents.
    rows = []
    for i in range(10):
        rows.append((i * 2, f"E{i}@x.test ", f"d{i}"))
        rows.append((i * 2 + 1, f"e{i + 1}@x.test", f" d{i}"))
    ev = spark.createDataFrame(rows, "id bigint, customer_email string, customer_document string")
    got = Q.customer_identity_groups(ev).collect()
    assert len(got) == 11
    assert {r["group_id"] for r in got} == {"e0@x.test"}
    assert {r["group_size"] for r in got} == {11} and {r["documents"] for r in got} == {10}


def _event(i, day, event_type, amount, platform="kirvano"):
    row = {c: None for c in EVENT_SCHEMA.names}
    row.update(id=i, platform=platform, event_type=event_type, amount=Decimal(amount),
               created_at=dt.datetime(2024, 1, day, 12, 0, 0))
    return tuple(row[c] for c in EVENT_SCHEMA.names)


@pytest.mark.parametrize(
    "days,spike_revenue,extra_sales,expected",
    [
        (6, True, 0, []),
        (7, False, 0, []),
        (7, True, 0, [(2.27, 0.0, ["revenue"], "medium")]),
        (7, False, 1, [(2.27, 2.27, ["revenue", "sales"], "medium")]),
        (11, True, 1, [(3.02, 3.02, ["revenue", "sales"], "high")]),
    ],
)
def test_anomaly_edges(spark, days, spike_revenue, extra_sales, expected):
    rows, i = [], 0
    for d in range(1, days + 1):
        amount = "1000.00" if (d == days and spike_revenue) else "100.00"
        rows.append(_event(i, d, "SALE_APPROVED", amount))
        i += 1
        if d == days:
            for _ in range(extra_sales):
                rows.append(_event(i, d, "SALE_APPROVED", "100.00"))
                i += 1
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = L.sales_anomalies(ev, dt.datetime(2024, 1, days + 1)).collect()
    assert [(r["revenue_z_score"], r["sales_z_score"], r["anomaly_type"], r["severity"]) for r in got] == expected


def test_dashboard_sections_agree(spark, sf001):
    rows = runs.dashboard_report(spark, sf001).collect()
    kpi = {r["metric"]: r["value"] for r in rows if r["section"] == "kpis"}
    trend = sum(r["value"] for r in rows if r["section"] == "trend")
    profits = sum(r["value"] for r in rows if r["section"] == "platforms" and r["metric"] == "profit")
    assert math.isclose(trend, kpi["sales_value"], rel_tol=1e-9)
    assert math.isclose(profits, kpi["sales_value"], rel_tol=1e-9)
    summary = runs.kpi_summary(spark, sf001).first()
    assert kpi["total_sales"] == summary["total_sales"]
    display = {r["metric"]: r["display"] for r in rows if r["section"] == "kpis"}
    assert display["sales_value"].startswith("R$ ") and "," in display["total_sales"] or summary["total_sales"] < 1000


def test_dashboard_report_on_empty_range(spark, sf001):
    ev = tables.events(spark, sf001)
    rows = DB.dashboard_report(ev, "2030-01-01", "2030-01-03").collect()
    kpis = [r for r in rows if r["section"] == "kpis"]
    assert len(kpis) == 4 and all(r["value"] == 0 for r in kpis)
    assert [r["label"] for r in rows if r["section"] == "trend"] == ["01/01", "02/01", "03/01"]


def test_daily_sales_trend_fills_gaps_and_empty_range(spark, sf001):
    ev = tables.events(spark, sf001)
    out = D.daily_sales_trend(ev, "2030-01-01", "2030-01-05").collect()
    assert len(out) == 5 and all(r["daily_profit"] == 0 for r in out)
    assert D.daily_sales_trend(ev, "2030-01-05", "2030-01-01").count() == 0


def test_forecast_beats_each_platforms_mean(spark, sf001):
    for folder in (sf001, os.path.join(os.path.dirname(sf001), "sf0.1")):
        mae, base = FC.holdout_error(tables.events(spark, folder))
        assert math.isfinite(mae) and mae < base
    out = runs.daily_revenue_forecast(spark, sf001).collect()
    assert out and all(r["forecast_sales_value"] >= 0 for r in out)


def test_unrecovered_carts_brute_force(spark, odd):
    got = {r["id"] for r in runs.unrecovered_carts(spark, odd).collect()}
    classed = runs.classify_events(spark, odd).join(
        tables.events(spark, odd).select("id", "customer_email", "product_name", "created_at"), "id").collect()
    sales = [r for r in classed if r["event_class"] == "sale"]
    want = set()
    for c in classed:
        if c["event_class"] != "abandon" or not c["customer_email"] or not c["product_name"]:
            continue
        if not any(s["customer_email"] == c["customer_email"] and s["product_name"] == c["product_name"]
                   and s["created_at"] > c["created_at"] for s in sales):
            want.add(c["id"])
    assert got == want


def test_clean_report_strips_and_nulls_tokens(spark):
    # Made-up report rows with padded and placeholder text.
    df = spark.createDataFrame(
        [(1, " kirvano\t", "None", "nan", " Ana ", "12.5", "2024-01-02 03:04:05")],
        "id bigint, platform string, customer_email string, customer_name string, product_name string, "
        "amount string, created_at string",
    )
    row = X.clean_report(df).first().asDict()
    assert row["Plataforma"] == "kirvano" and row["Email do Cliente"] is None and row["Nome do Cliente"] is None
    assert row["Nome do Produto"] == "Ana" and float(row["Valor"]) == 12.5
    assert row["Data de Criação"] == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_strip_timezones_keeps_wall_clock(spark):
    from vendalake.operators.extracts import strip_timezones

    # Made-up payloads with the stamp shapes the platforms send.
    rows = [
        (1, "cakto", '{"data": {"createdAt": "2024-11-07T20:21:55-03:00", "paidAt": "2024-11-08T10:00:00Z"}}'),
        (2, "cakto", '{"data": {}, "created_at": "2024-11-07 20:21:55.123456"}'),
        (3, "braip", '{"transaction": {"created_at": "", "paid_at": "not a date"}, "created_at": "2024-01-01 00:00:00 UTC"}'),
        (4, "kirvano", '{"created_at": "2024-02-30 10:00:00"}'),
        (5, "hubla", '{"created_at": "2024-01-01 00:00:00"}'),
        (6, "kirvano", "[1, 2]"),
    ]
    ev = spark.createDataFrame(rows, "id bigint, platform string, raw_data string")
    got = {r["id"]: (r["source_created_at"], r["paid_at"]) for r in strip_timezones(ev).collect()}
    assert got[1] == (dt.datetime(2024, 11, 7, 20, 21, 55), dt.datetime(2024, 11, 8, 10, 0, 0))
    assert got[2] == (dt.datetime(2024, 11, 7, 20, 21, 55, 123456), None)
    assert got[3] == (dt.datetime(2024, 1, 1, 0, 0, 0), None)
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)


def test_payload_paths_brute_force(spark, odd):
    import json

    got = {(r["platform"], r["path"]): (r["rows_present"], r["json_types"]) for r in runs.payload_paths(spark, odd).collect()}
    want = defaultdict(lambda: [0, set()])

    def kind(v):
        return ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")

    def walk(obj, prefix, platform, seen):
        for k, v in obj.items():
            path = prefix + k
            if isinstance(v, dict) and v:
                walk(v, path + ".", platform, seen)
            else:
                if (platform, path) not in seen:
                    want[(platform, path)][0] += 1
                    seen.add((platform, path))
                want[(platform, path)][1].add(kind(v))

    for r in tables.events(spark, odd).select("platform", "raw_data").collect():
        try:
            obj = json.loads(r["raw_data"]) if r["raw_data"] is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            walk(obj, "", r["platform"], set())
    assert got == {k: (v[0], sorted(v[1])) for k, v in want.items()}


def test_flatten_payload_adds_prefixed_leaf_columns(spark, sf0001):
    from vendalake.operators.extracts import flatten_payload

    ev = tables.events(spark, sf0001)
    flat = flatten_payload(ev)
    raw_cols = [c for c in flat.columns if c.startswith("raw.")]
    assert "raw_data" not in flat.columns and raw_cols and flat.count() == ev.count()


def test_field_coverage_counts_nulls(spark, sf001):
    ev = tables.events(spark, sf001)
    got = {(r["platform"], r["column"]): (r["rows"], r["null_rows"]) for r in Q.field_coverage(ev, ["amount", "status"]).collect()}
    for r in ev.groupBy("platform").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount").isNull()).alias("na")).collect():
        assert got[(r["platform"], "amount")] == (r["n"], r["na"])
