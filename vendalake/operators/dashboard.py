"""Dashboard figures over the DAYS scope, classified by platform and event type.

Each function takes the event DataFrame and the dashboard filter (``start``,
``end``, optional ``platform``; ``as_of`` supplies the default range) and
returns a small result DataFrame. All are single-pass hash aggregates with
partial aggregation before the shuffle, so a hot product or a dominant
platform costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.functions.display import cart_amount_text, or_na
from vendalake.functions.scopes import DashboardRange, bounds_scope, dashboard_scope, days_scope
from vendalake.functions.taxonomy import event_class, is_class, named
from vendalake.schema import MONEY_SUM


def sum0(value: Column) -> Column:
    """Exact decimal sum, 0 when there is nothing to add."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def classify_events(ev: DataFrame) -> DataFrame:
    """id, platform, event_type and the dashboard class of every event."""
    return ev.select("id", "platform", "event_type", event_class().alias("event_class"))


def class_measures() -> list[Column]:
    sale, abandon, refund = is_class("sale"), is_class("abandon"), is_class("refund")
    return [
        sum0(F.when(sale, F.col("amount"))).alias("sales_value"),
        sum0(F.when(abandon, F.col("amount"))).alias("abandoned_value"),
        sum0(F.when(refund, F.col("amount"))).alias("refunds_value"),
        F.count_if(sale).alias("total_sales"),
    ]


def kpi_summary(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """One row: sales, abandoned and refunded value, and the number of sales."""
    scoped = dashboard_scope(ev, start, end, platform, as_of)
    return scoped.agg(*class_measures())


def daily_platform_kpis(ev: DataFrame) -> DataFrame:
    """kpi_summary's measures per calendar day and platform over the whole table."""
    return (
        ev.groupBy(F.to_date("created_at").alias("date"), "platform")
        .agg(*class_measures())
    )


def daily_sales(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Sales value per day that has sales, ascending."""
    scoped = dashboard_scope(ev, start, end, platform, as_of).filter(is_class("sale"))
    return (
        scoped.groupBy(F.to_date("created_at").alias("date"))
        .agg(sum0(F.col("amount")).alias("daily_profit"))
        .orderBy("date")
    )


def daily_sales_trend(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Sales value for every day of the range, 0 on days without sales."""
    rng = DashboardRange.resolve(start, end, as_of)
    spark = ev.sparkSession
    schema = "date date, label string, daily_profit decimal(20,2)"
    if rng.start > rng.end:
        return spark.createDataFrame([], schema)
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(rng.start), F.lit(rng.end))).alias("date")
    )
    daily = daily_sales(ev, rng.start, rng.end, platform)
    # One row per day of the range at most: a proven bound, so broadcasting is safe.
    return (
        spine.join(F.broadcast(daily), "date", "left")
        .select(
            "date",
            F.date_format("date", "dd/MM").alias("label"),
            F.coalesce(F.col("daily_profit"), F.lit(0)).cast(MONEY_SUM).alias("daily_profit"),
        )
        .orderBy("date")
    )


def platform_performance(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Per platform: sales, sales value, abandoned carts and average ticket."""
    scoped = dashboard_scope(ev, start, end, platform, as_of)
    sale = is_class("sale")
    agg = scoped.groupBy("platform").agg(
        F.count_if(sale).alias("sales_count"),
        sum0(F.when(sale, F.col("amount"))).alias("profit"),
        F.count_if(is_class("abandon")).alias("abandoned_count"),
    )
    return agg.select(
        "platform",
        "sales_count",
        "profit",
        "abandoned_count",
        F.when(F.col("sales_count") > 0, F.col("profit").cast("double") / F.col("sales_count"))
        .otherwise(F.lit(0.0))
        .alias("ticket"),
    ).orderBy(F.desc("profit"), F.asc("platform"))


def refunds_by_platform(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Refund events per platform, most first."""
    scoped = dashboard_scope(ev, start, end, platform, as_of).filter(is_class("refund"))
    return (
        scoped.groupBy("platform")
        .agg(F.count(F.lit(1)).alias("refund_count"))
        .orderBy(F.desc("refund_count"), F.asc("platform"))
    )


def refund_rate_by_product(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Refund rows over sale rows per platform and product; NULL for a product without sales in the range.

    A refund counts on the day it arrives, so the rate can exceed 1.
    """
    classed = dashboard_scope(ev, start, end, platform, as_of).filter(named("product_name")).select(
        "platform", "product_name", is_class("sale").alias("sale"), is_class("refund").alias("refund")
    )
    counts = classed.filter("sale OR refund").groupBy("platform", "product_name").agg(
        F.count_if("sale").alias("sales_count"), F.count_if("refund").alias("refund_count")
    )
    return counts.withColumn("refund_rate", F.try_divide(F.col("refund_count").cast("double"), "sales_count"))


def cohort_retention(ev: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of the cohort buy again, and their share.

    Purchases are reduced to one row per customer and month before anything else.
    The grid of cohorts and months has a row per pair of months only.
    """
    active = ev.filter(is_class("sale") & named("customer_email")).select(
        "customer_email", F.trunc(F.col("created_at").cast("date"), "month").alias("month")
    ).distinct()
    first = active.groupBy("customer_email").agg(F.min("month").alias("cohort_month"))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    seen = active.join(first, "customer_email").groupBy("cohort_month", since.alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = seen.filter("month_number = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    latest = active.agg(F.max("month").alias("latest"))
    months = F.sequence(F.lit(0), F.round(F.months_between("latest", "cohort_month")).cast("int"))
    grid = sizes.join(F.broadcast(latest)).select("cohort_month", "cohort_size", F.explode(months).alias("month_number"))
    count = F.coalesce("active_customers", F.lit(0))
    return grid.join(seen, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_size", count.alias("active_customers"),
        (count.cast("double") / F.col("cohort_size")).alias("retention"),
    )


def platform_share(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Each platform's share of the sales value (NULL when the total is 0)."""
    perf = platform_performance(ev, start, end, platform, as_of).select("platform", "profit")
    # One row per platform: the whole-frame window runs over a handful of rows.
    total = F.sum("profit").over(Window.partitionBy())
    return perf.select(
        "platform",
        "profit",
        F.when(total != 0, F.col("profit").cast("double") / total.cast("double")).alias("share"),
    )


def top_products(scoped: DataFrame, cls: str, n: int) -> DataFrame:
    """Top ``n`` product names by rows of dashboard class ``cls``, ties by name."""
    counts = (
        scoped.filter(is_class(cls) & named("product_name"))
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = counts.orderBy(F.desc("count"), F.asc("product_name")).limit(n)
    # The window only numbers the n rows that survived the top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("product_name")))
    return top.select(rank.cast("int").alias("rank"), "product_name", "count")


def top_selling_products(ev: DataFrame, start=None, end=None, platform=None, as_of=None, n: int = 5) -> DataFrame:
    """The n products with the most sale events."""
    return top_products(dashboard_scope(ev, start, end, platform, as_of), "sale", n)


def top_abandoned_products(ev: DataFrame, start=None, end=None, platform=None, as_of=None, n: int = 5) -> DataFrame:
    """The n products with the most abandoned-cart events."""
    return top_products(dashboard_scope(ev, start, end, platform, as_of), "abandon", n)


def abandoned_carts(ev: DataFrame, start=None, end=None, as_of=None, n: int = 100) -> DataFrame:
    """The newest n abandoned carts (any platform), formatted for the PDF report."""
    rng = DashboardRange.resolve(start, end, as_of)
    carts = days_scope(ev, rng.start, rng.end).filter(is_class("abandon"))
    newest = carts.orderBy(F.desc("created_at"), F.desc("id")).limit(n)
    return newest.select(
        "id",
        "platform",
        or_na(F.col("customer_email"), 30).alias("email"),
        or_na(F.col("customer_name"), 25).alias("name"),
        or_na(F.col("product_name"), 30).alias("product"),
        cart_amount_text(F.col("amount")).alias("amount"),
        F.date_format("created_at", "dd/MM/yyyy HH:mm").alias("time"),
        "created_at",
    ).orderBy(F.desc("created_at"), F.desc("id")).drop("created_at")


def utm_performance(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Sales, sales value and abandoned carts per (utm_source, utm_medium)."""
    scoped = dashboard_scope(ev, start, end, platform, as_of)
    sale = is_class("sale")
    return scoped.groupBy("utm_source", "utm_medium").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(sale).alias("sales_count"),
        sum0(F.when(sale, F.col("amount"))).alias("sales_value"),
        F.count_if(is_class("abandon")).alias("abandoned_count"),
    )


def ticket_quantiles(ev: DataFrame, start=None, end=None, platform=None, as_of=None, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive sale amounts per platform.

    ``percentile_approx`` keeps a mergeable sketch per group, so a platform
    holding most rows is summarised map-side like any other.
    """
    scoped = dashboard_scope(ev, start, end, platform, as_of).filter(
        is_class("sale") & (F.col("amount") > 0)
    )
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return scoped.groupBy("platform").agg(F.count(F.lit(1)).alias("sales"), q.alias("q")).select(
        "platform",
        "sales",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def unrecovered_carts(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Abandoned carts whose customer never bought the same product later.

    The sales side is reduced to the latest sale per (customer, product)
    before the join, so the join matches each cart with at most one row and
    never pairs every cart with every sale of a busy customer or product.
    """
    carts = dashboard_scope(ev, start, end, platform, as_of).filter(
        is_class("abandon") & named("customer_email") & named("product_name")
    )
    # Only a sale after a cart can recover it, so none before the range is read.
    first = dt.datetime.combine(DashboardRange.resolve(start, end, as_of).start, dt.time())
    latest_sale = (
        bounds_scope(ev, first, None).filter(is_class("sale") & named("customer_email") & named("product_name"))
        .groupBy("customer_email", "product_name")
        .agg(F.max("created_at").alias("last_sale_at"))
    )
    joined = carts.join(latest_sale, ["customer_email", "product_name"], "left")
    return joined.filter(
        F.col("last_sale_at").isNull() | (F.col("last_sale_at") <= F.col("created_at"))
    ).select("id", "platform", "customer_email", "product_name", "amount", "created_at")


def table_span(ev: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last calendar day of ``created_at`` (None for an empty table).

    One aggregate over the ``created_at`` column alone.
    """
    row = ev.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"].date(), row["hi"].date()
