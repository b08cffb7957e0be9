"""Daily sales-value forecast per platform, learned with Spark ML.

The history is the dashboard's daily sales value per (platform, date),
zero-filled over each platform's date range. One linear model is fitted on
all platforms at once: a level per platform and a shared day-of-week profile.
Its Huber loss counts far-off days by their distance, not its square, so a single
mistyped sale of a hundred million does not move the forecast. Training is a
distributed aggregate over the daily rows, never over raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.functions.taxonomy import is_class


def daily_history(ev: DataFrame) -> DataFrame:
    """(platform, date, dow, sales_value) for every day of each platform's range."""
    daily = (
        ev.filter(is_class("sale"))
        .groupBy("platform", F.to_date("created_at").alias("date"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("sales_value"))
    )
    ranges = daily.groupBy("platform").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = ranges.select("platform", F.explode(F.sequence("lo", "hi")).alias("date"))
    return spine.join(daily, ["platform", "date"], "left").select(
        "platform",
        "date",
        F.dayofweek("date").cast("string").alias("dow"),
        F.coalesce("sales_value", F.lit(0.0)).alias("sales_value"),
    )


def _pipeline(reg: float) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="platform", outputCol="platform_ix", handleInvalid="keep"),
            StringIndexer(inputCol="dow", outputCol="dow_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["platform_ix", "dow_ix"], outputCols=["platform_vec", "dow_vec"], dropLast=False),
            VectorAssembler(inputCols=["platform_vec", "dow_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="sales_value", regParam=reg, loss="huber", maxIter=200),
        ]
    )


def fit(history: DataFrame, reg: float = 0.001):
    return _pipeline(reg).fit(history)


def future_days(history: DataFrame, horizon: int) -> DataFrame:
    """The ``horizon`` days after each platform's last day, with model inputs."""
    last = history.groupBy("platform").agg(F.max("date").alias("last"))
    steps = last.select("platform", "last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    return steps.select(
        "platform",
        F.date_add("last", F.col("k")).alias("date"),
        F.dayofweek(F.date_add("last", F.col("k"))).cast("string").alias("dow"),
    )


def daily_revenue_forecast(ev: DataFrame, horizon: int = 7, reg: float = 0.001) -> DataFrame:
    """Forecast sales value for the next ``horizon`` days of every platform."""
    history = daily_history(ev).persist()
    model = fit(history, reg)
    scored = model.transform(future_days(history, horizon))
    return scored.select(
        "platform",
        "date",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_sales_value"),
    )


def holdout_error(ev: DataFrame, holdout_days: int = 14, reg: float = 0.001) -> tuple[float, float]:
    """(model MAE, mean-baseline MAE) on the last ``holdout_days`` of history."""
    history = daily_history(ev).persist()
    cut = history.agg(F.max("date")).first()[0] - dt.timedelta(days=holdout_days)
    train = history.filter(F.col("date") <= F.lit(cut))
    test = history.filter(F.col("date") > F.lit(cut))
    model = fit(train, reg)
    means = train.groupBy("platform").agg(F.avg("sales_value").alias("mean"))
    scored = model.transform(test).join(means, "platform")
    row = scored.agg(
        F.avg(F.abs(F.greatest("prediction", F.lit(0.0)) - F.col("sales_value"))).alias("mae"),
        F.avg(F.abs(F.col("mean") - F.col("sales_value"))).alias("base"),
    ).first()
    return float(row["mae"]), float(row["base"])
