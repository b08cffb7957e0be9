"""Physical plans: no Python evaluation, pruned scans, pushed filters, bounded top-k."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from vendalake.operators import dashboard as D
from vendalake.plans import runs
from vendalake.sources import eventstore, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "kpi_summary", "platform_performance", "top_selling_products", "general_stats", "product_performance",
    "customer_cohorts", "sales_anomalies", "platform_stats", "top_affiliates", "unrecovered_carts",
    "hourly_activity", "strip_timezones", "dashboard_report",
])
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(getattr(runs, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = runs.platform_performance(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<platform:string,event_type:string,amount:decimal(10,2),created_at:timestamp_ntz>" in plan \
        or ("raw_data" not in plan.split("ReadSchema")[1].split("\n")[0])


def test_time_scope_reaches_the_reader(spark, sf0001):
    ev = tables.events(spark, sf0001)
    plan = plan_of(D.kpi_summary(ev, "2025-01-01", "2025-01-31"))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(created_at" in plan


def test_partitioned_table_prunes_dates(spark, sf0001, scratch_dir):
    eventstore.write_load(tables.events(spark, sf0001), scratch_dir, "p")
    ev = eventstore.read_table(spark, scratch_dir)
    length = "spark.sql.maxMetadataStringLength"  # by default the plan's text breaks off amid the filters
    before = spark.conf.get(length)
    try:
        spark.conf.set(length, "10000")
        plan = plan_of(D.kpi_summary(ev, "2025-01-01", "2025-01-31"))
    finally:
        spark.conf.set(length, before)
    # Beside the current loads, only the dates asked for are read.
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= ", plan)


def test_top_k_is_bounded(spark, sf0001):
    plan = plan_of(runs.top_selling_products(spark, sf0001))
    assert "TakeOrderedAndProject" in plan or "limit=5" in plan.replace(" ", "")


def test_unrecovered_carts_joins_one_row_per_key(spark, sf0001):
    df = runs.unrecovered_carts(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [customer_email" in optimized and "max(created_at" in optimized
    assert df.filter(F.col("id").isNull()).count() == 0
