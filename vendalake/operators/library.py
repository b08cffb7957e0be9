"""Library statistics over literal BOUNDS, using the event-type categories.

These use the library categories (conversion, abandonment) rather than the
dashboard classes, and "revenue" means the sum of positive amounts of every
event type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.functions.scopes import bounds_scope, platform_filter, to_datetime
from vendalake.functions.taxonomy import event_category, event_class, is_category, named
from vendalake.operators.dashboard import sum0
from vendalake.schema import MONEY_SUM


def mean_double(value: Column) -> Column:
    """Exact decimal sum over the non-NULL count, as a double (NULL when none)."""
    return F.sum(value).cast("double") / F.count(value)


def enrich_events(ev: DataFrame) -> DataFrame:
    """Hour of day, day of week (Sunday = 0) and library category of every event."""
    return ev.select(
        "id",
        F.hour("created_at").cast("int").alias("hour_of_day"),
        (F.dayofweek("created_at") - 1).cast("int").alias("day_of_week"),
        event_category().alias("event_category"),
    )


def general_stats(ev: DataFrame, start=None, end=None, platform=None) -> DataFrame:
    """One-row overview: counts, distinct customers and products, revenue, time range."""
    scoped = platform_filter(bounds_scope(ev, start, end), platform)
    pos = F.when(F.col("amount") > 0, F.col("amount"))
    return scoped.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("platform").alias("platforms_count"),
        F.count_distinct("customer_email").alias("unique_customers"),
        F.count_distinct("product_name").alias("unique_products"),
        sum0(pos).alias("total_revenue"),
        F.coalesce(mean_double(pos), F.lit(0.0)).alias("avg_transaction"),
        F.min("created_at").alias("first_event"),
        F.max("created_at").alias("last_event"),
    )


def product_performance(ev: DataFrame, start=None, end=None, limit: int = 20) -> DataFrame:
    """Top products by positive-amount revenue, with conversion and abandonment rates."""
    scoped = bounds_scope(ev, start, end).filter(named("product_name"))
    pos = F.when(F.col("amount") > 0, F.col("amount"))
    agg = scoped.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_category("conversion")).alias("sales"),
        F.count_if(is_category("abandonment")).alias("abandons"),
        sum0(pos).alias("revenue"),
        F.coalesce(mean_double(pos), F.lit(0.0)).alias("avg_price"),
        F.count_distinct("customer_email").alias("unique_customers"),
        F.count_distinct("platform").alias("platforms_used"),
    )
    top = agg.orderBy(F.desc("revenue"), F.asc("product_name")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("product_name")))

    def rate(col: str) -> Column:
        return F.bround(F.lit(100.0) * F.col(col) / F.col("total_events"), 2)

    return top.select(
        rank.cast("int").alias("rank"),
        "product_name",
        "total_events",
        "sales",
        "abandons",
        "revenue",
        "avg_price",
        "unique_customers",
        "platforms_used",
        rate("sales").alias("conversion_rate"),
        rate("abandons").alias("abandon_rate"),
    )


def customer_ltv(ev: DataFrame, start=None, end=None) -> DataFrame:
    """Per customer e-mail: first and last purchase, purchases, spend, platforms."""
    buys = bounds_scope(ev, start, end).filter(
        is_category("conversion") & (F.col("amount") > 0) & F.col("customer_email").isNotNull()
    )
    return buys.groupBy("customer_email").agg(
        F.to_date(F.min("created_at")).alias("first_purchase_date"),
        F.max("created_at").alias("last_purchase"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").cast(MONEY_SUM).alias("spend"),
        F.count_distinct("platform").alias("platforms"),
    )


def customer_cohorts(ev: DataFrame, start=None, end=None) -> DataFrame:
    """Customers grouped by the date of their first purchase in scope."""
    ltv = customer_ltv(ev, start, end)
    return (
        ltv.groupBy("first_purchase_date")
        .agg(
            F.count(F.lit(1)).alias("customers_count"),
            F.sum("purchases").alias("total_purchases"),
            F.sum("spend").cast(MONEY_SUM).alias("total_revenue"),
        )
        .select(
            "first_purchase_date",
            "customers_count",
            "total_purchases",
            (F.col("total_purchases") / F.col("customers_count")).alias("avg_purchases_per_customer"),
            "total_revenue",
            (F.col("total_revenue").cast("double") / F.col("customers_count")).alias("avg_ltv"),
        )
        .orderBy("first_purchase_date")
    )


def sales_anomalies(ev: DataFrame, as_of, days: int = 90, min_days: int = 7, threshold: float = 2.0,
                    high: float = 3.0) -> DataFrame:
    """Days whose conversion revenue or count is more than ``threshold`` sample deviations off.

    The z-scores run over one row per day (a bounded set), so the whole-frame
    window is cheap; the heavy part is the daily partial aggregate.
    """
    cut_day = to_datetime(as_of).date() - dt.timedelta(days=days)
    cut = dt.datetime.combine(cut_day, dt.time())
    daily = (
        bounds_scope(ev, cut, None)
        .filter(is_category("conversion") & (F.col("amount") > 0))
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            F.sum("amount").cast(MONEY_SUM).alias("daily_revenue"),
        )
    )
    whole = Window.partitionBy()

    def zscore(col: Column) -> Column:
        dev = F.abs(col - F.avg(col).over(whole))
        sd = F.stddev_samp(col).over(whole)
        return F.when((dev == 0) | (sd == 0) | sd.isNull(), F.lit(0.0)).otherwise(dev / sd)

    scored = daily.select(
        "date",
        "sales_count",
        "daily_revenue",
        F.count(F.lit(1)).over(whole).alias("n_days"),
        zscore(F.col("daily_revenue").cast("double")).alias("rz"),
        zscore(F.col("sales_count").cast("double")).alias("sz"),
    )
    flagged = scored.filter((F.col("n_days") >= min_days) & ((F.col("rz") > threshold) | (F.col("sz") > threshold)))
    return flagged.select(
        "date",
        "sales_count",
        "daily_revenue",
        F.bround("rz", 2).alias("revenue_z_score"),
        F.bround("sz", 2).alias("sales_z_score"),
        F.array_compact(
            F.array(
                F.when(F.col("rz") > threshold, F.lit("revenue")),
                F.when(F.col("sz") > threshold, F.lit("sales")),
            )
        ).alias("anomaly_type"),
        F.when((F.col("rz") > high) | (F.col("sz") > high), F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
    ).orderBy("date")


def hourly_activity(ev: DataFrame, start=None, end=None, platform=None) -> DataFrame:
    """Events, conversions, abandonments and conversion revenue per weekday and hour (168 rows)."""
    scoped = platform_filter(bounds_scope(ev, start, end), platform)
    conv = is_category("conversion")
    agg = scoped.groupBy(
        (F.dayofweek("created_at") - 1).cast("int").alias("day_of_week"),
        F.hour("created_at").cast("int").alias("hour_of_day"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(conv).alias("conversions"),
        F.count_if(is_category("abandonment")).alias("abandonments"),
        sum0(F.when(conv, F.col("amount"))).alias("conversion_revenue"),
    )
    spark = ev.sparkSession
    spine = spark.range(7 * 24).select(
        (F.col("id") / 24).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    # At most 168 aggregated rows: a proven bound, so the broadcast is safe.
    return spine.join(F.broadcast(agg), ["day_of_week", "hour_of_day"], "left").select(
        "day_of_week",
        "hour_of_day",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"),
        F.coalesce("abandonments", F.lit(0)).cast("long").alias("abandonments"),
        F.coalesce("conversion_revenue", F.lit(0)).cast(MONEY_SUM).alias("conversion_revenue"),
    ).orderBy("day_of_week", "hour_of_day")


def event_type_counts(ev: DataFrame) -> DataFrame:
    """Inventory of (platform, event_type) pairs with both classification schemes."""
    pairs = ev.groupBy("platform", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return pairs.select(
        "platform",
        "event_type",
        "events",
        event_class().alias("event_class"),
        event_category().alias("event_category"),
        "first_seen",
        "last_seen",
    )
