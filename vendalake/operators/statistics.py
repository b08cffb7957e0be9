"""Statistics-export figures over LAST(days), plus table status and extract summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendalake.functions.scopes import last_scope
from vendalake.functions.taxonomy import named, status_flag
from vendalake.operators.dashboard import sum0
from vendalake.operators.library import mean_double


def flag_statuses(ev: DataFrame) -> DataFrame:
    """Paid, pending and cancelled flags from the free-text status (may overlap)."""
    return ev.select(
        "id",
        "status",
        status_flag("paid").alias("is_paid"),
        status_flag("pending").alias("is_pending"),
        status_flag("cancelled").alias("is_cancelled"),
    )


def platform_stats(ev: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per platform: events, customers, revenue, average amount, status buckets, time range."""
    scoped = last_scope(ev, as_of, days=days)
    return (
        scoped.groupBy("platform")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("customer_email").alias("unique_customers"),
            sum0(F.col("amount")).alias("total_revenue"),
            mean_double(F.col("amount")).alias("avg_amount"),
            F.count_if(status_flag("paid")).alias("paid_events"),
            F.count_if(status_flag("pending")).alias("pending_events"),
            F.count_if(status_flag("cancelled")).alias("cancelled_events"),
            F.min("created_at").alias("first_event"),
            F.max("created_at").alias("last_event"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("platform"))
    )


def payment_method_stats(ev: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Transactions and revenue per (platform, payment_method)."""
    scoped = last_scope(ev, as_of, days=days).filter(named("payment_method"))
    return (
        scoped.groupBy("platform", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            sum0(F.col("amount")).alias("total_revenue"),
            mean_double(F.col("amount")).alias("avg_amount"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("platform"), F.asc("payment_method"))
    )


def daily_timeline(ev: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Events, revenue and distinct customers per (day, platform), newest day first."""
    scoped = last_scope(ev, as_of, days=days)
    return (
        scoped.groupBy(F.to_date("created_at").alias("date"), "platform")
        .agg(
            F.count(F.lit(1)).alias("events"),
            sum0(F.col("amount")).alias("revenue"),
            F.count_distinct("customer_email").alias("unique_customers"),
        )
        .orderBy(F.desc("date"), F.asc("platform"))
    )


def top_products_by_revenue(ev: DataFrame, as_of, days: int = 30, n: int = 100) -> DataFrame:
    """The n (platform, product) pairs with the highest revenue."""
    scoped = last_scope(ev, as_of, days=days).filter(named("product_name"))
    agg = scoped.groupBy("platform", "product_name").agg(
        F.count(F.lit(1)).alias("sales_count"),
        sum0(F.col("amount")).alias("total_revenue"),
        mean_double(F.col("amount")).alias("avg_price"),
        F.count_distinct("customer_email").alias("unique_customers"),
    )
    order = [F.desc("total_revenue"), F.asc("platform"), F.asc("product_name")]
    top = agg.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "platform", "product_name", "sales_count", "total_revenue", "avg_price", "unique_customers",
    )


def top_affiliates(ev: DataFrame, as_of, days: int = 30, n: int = 50) -> DataFrame:
    """The n (platform, affiliate) pairs with the highest commission."""
    scoped = last_scope(ev, as_of, days=days).filter(named("affiliate_email"))
    agg = scoped.groupBy("platform", "affiliate_email").agg(
        F.count(F.lit(1)).alias("referrals"),
        sum0(F.col("commission_amount")).alias("total_commission"),
        sum0(F.col("amount")).alias("generated_revenue"),
        mean_double(F.col("commission_amount")).alias("avg_commission"),
    )
    order = [F.desc("total_commission"), F.asc("platform"), F.asc("affiliate_email")]
    top = agg.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "platform", "affiliate_email", "referrals", "total_commission", "generated_revenue", "avg_commission",
    )


def platform_summary(extract: DataFrame) -> DataFrame:
    """Per platform of an extract: rows, and the sum, mean and count of amounts."""
    return extract.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"),
        sum0(F.col("amount")).alias("amount_sum"),
        F.bround(mean_double(F.col("amount")), 2).alias("amount_mean"),
        F.count("amount").alias("amount_count"),
    )


def table_status(ev: DataFrame, available_columns: int) -> DataFrame:
    """One row: rows, platforms, oldest and newest record, exportable column count."""
    return ev.agg(
        F.count(F.lit(1)).alias("total_webhooks"),
        F.count_distinct("platform").alias("platforms"),
        F.min("created_at").alias("oldest_record"),
        F.max("created_at").alias("newest_record"),
    ).withColumn("available_columns", F.lit(available_columns).cast("int"))
