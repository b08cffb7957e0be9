"""The dashboard and PDF report as one job over one filtered scan.

The scoped events are reduced once to a persisted pre-aggregate keyed by
(date, platform, product_name, class) — its size is bounded by days x
platforms x products x 4, not by events — and every section is rolled up
from it. Only the final labelled rows are small enough to collect.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.functions.display import count_text, money_text
from vendalake.functions.scopes import DashboardRange, dashboard_scope
from vendalake.functions.taxonomy import event_class
from vendalake.operators import dashboard as D
from vendalake.schema import MONEY_SUM

MONEY_METRICS = {"sales_value", "abandoned_value", "refunds_value", "daily_profit", "profit", "ticket"}

REPORT_SCHEMA = "section string, position int, label string, metric string, value double, display string"


def dashboard_cube(ev: DataFrame, start=None, end=None, platform=None, as_of=None) -> DataFrame:
    """Persisted pre-aggregate of the scoped events: one row per (date, platform, product, class)."""
    scoped = dashboard_scope(ev, start, end, platform, as_of)
    return (
        scoped.groupBy(
            F.to_date("created_at").alias("date"),
            "platform",
            "product_name",
            event_class().alias("cls"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _rows(df: DataFrame, section: str, position: Column, label: Column, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into report rows with display strings (one pass over ``df``)."""
    cells = [
        F.struct(
            F.col(m).cast("double").alias("value"),
            (money_text(F.col(m)) if m in MONEY_METRICS else count_text(F.col(m))).alias("display"),
        ).alias(m)
        for m in metrics
    ]
    wide = df.select(position.cast("int").alias("position"), label.cast("string").alias("label"), *cells)
    long = wide.unpivot(["position", "label"], metrics, "metric", "cell")
    return long.select(
        F.lit(section).alias("section"),
        "position",
        "label",
        "metric",
        F.col("cell.value").alias("value"),
        F.col("cell.display").alias("display"),
    )


def dashboard_report(ev: DataFrame, start=None, end=None, platform=None, as_of=None, top_n: int = 5) -> DataFrame:
    """Headline figures, daily trend, platform table, refunds and top products as labelled rows."""
    rng = DashboardRange.resolve(start, end, as_of)
    cube = dashboard_cube(ev, rng.start, rng.end, platform)
    cls = F.col("cls")

    def s0(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("amount_sum"))), F.lit(0)).cast(MONEY_SUM)

    def c0(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    kpis = cube.agg(
        s0(cls == "sale").alias("sales_value"),
        s0(cls == "abandon").alias("abandoned_value"),
        s0(cls == "refund").alias("refunds_value"),
        c0(cls == "sale").alias("total_sales"),
    )
    kpi_rows = _rows(kpis, "kpis", F.lit(0), F.lit("total"),
                     ["sales_value", "abandoned_value", "refunds_value", "total_sales"])

    spark = ev.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(rng.start), F.lit(rng.end))).alias("date")) \
        if rng.start <= rng.end else spark.createDataFrame([], "date date")
    daily = cube.filter(cls == "sale").groupBy("date").agg(s0(F.lit(True)).alias("daily_profit"))
    trend = spine.join(F.broadcast(daily), "date", "left").select(
        "date", F.coalesce("daily_profit", F.lit(0)).cast(MONEY_SUM).alias("daily_profit")
    )
    trend_rows = _rows(trend, "trend", F.datediff("date", F.lit(rng.start)), F.date_format("date", "dd/MM"),
                       ["daily_profit"])

    perf = cube.groupBy("platform").agg(
        c0(cls == "sale").alias("sales_count"),
        s0(cls == "sale").alias("profit"),
        c0(cls == "abandon").alias("abandoned_count"),
    ).withColumn(
        "ticket",
        F.when(F.col("sales_count") > 0, F.col("profit").cast("double") / F.col("sales_count")).otherwise(0.0),
    )
    perf_pos = F.row_number().over(Window.orderBy(F.desc("profit"), F.asc("platform")))
    platform_rows = _rows(perf, "platforms", perf_pos, F.upper("platform"),
                          ["sales_count", "profit", "abandoned_count", "ticket"])

    refunds = cube.filter(cls == "refund").groupBy("platform").agg(c0(F.lit(True)).alias("refund_count"))
    ref_pos = F.row_number().over(Window.orderBy(F.desc("refund_count"), F.asc("platform")))
    refund_rows = _rows(refunds, "refunds", ref_pos, F.upper("platform"), ["refund_count"])

    def top(c: str) -> DataFrame:
        counts = (
            cube.filter((cls == c) & F.col("product_name").isNotNull() & (F.col("product_name") != ""))
            .groupBy("product_name").agg(c0(F.lit(True)).alias("count"))
        )
        order = [F.desc("count"), F.asc("product_name")]
        return counts.orderBy(*order).limit(top_n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))

    sell_rows = _rows(top("sale"), "top_selling", F.col("rank"), F.col("product_name"), ["count"])
    aband_rows = _rows(top("abandon"), "top_abandoned", F.col("rank"), F.col("product_name"), ["count"])
    out = kpi_rows
    for part in (trend_rows, platform_rows, refund_rows, sell_rows, aband_rows):
        out = out.unionByName(part)
    return out


def pdf_report(ev: DataFrame, start=None, end=None, platform=None, as_of=None, top_n: int = 5,
               carts: int = 100) -> dict[str, DataFrame]:
    """The PDF's two result sets: the dashboard summary rows and the newest abandoned carts."""
    return {
        "summary": dashboard_report(ev, start, end, platform, as_of, top_n),
        "abandoned_carts": D.abandoned_carts(ev, start, end, as_of, carts),
    }
