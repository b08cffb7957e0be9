"""Restore sale values that were stored as NULL although the payload holds a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.functions.taxonomy import PLATFORMS
from vendalake.operators.normalize import Credentials, assess
from vendalake.session import work_root
from vendalake.sources import eventstore, maintenance

UNSIGNED = Credentials(signing={}, url_token=None, payload_secret=None)
KEY = ["id", "platform", "created_at"]


def restored_amounts(events: DataFrame) -> DataFrame:
    """(id, platform, created_at, amount) of every event without an amount whose payload gives one.

    Payloads are read as at their arrival, but points that group thousands no longer spoil a price.
    Zero counts as no price.
    """
    missing = events.filter(F.col("amount").isNull() & F.col("platform").isin(PLATFORMS))
    unread = F.lit(None).cast("string")
    stored = missing.select(
        F.col("id").alias("delivery_id"), "platform", F.col("created_at").alias("received_at"), F.col("raw_data").alias("body"),
        unread.alias("signature"), unread.alias("token"),
    )
    found = assess(stored, UNSIGNED, thousands=True).filter(F.col("is_object") & (F.col("amount") != 0))
    return found.select(F.col("delivery_id").alias("id"), "platform", F.col("received_at").alias("created_at"), "amount")


def with_amounts(events: DataFrame, restored: DataFrame, tasks: int) -> DataFrame:
    """``events`` with the restored amounts filled in, joined in ``tasks`` parts at least."""
    parts = max(tasks, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # The join deals out the events, payloads included, as the amounts are dealt here.
    values = restored.repartition(parts, *KEY).dropDuplicates(KEY).withColumnRenamed("amount", "restored")
    return events.join(values, KEY, "left").withColumn("amount", F.coalesce("amount", "restored")).drop("restored")


def repair_table(spark: SparkSession, table: str) -> DataFrame:
    """Write the restored amounts into a stored event table, all else unchanged; returns the events that gained one.

    A second run finds nothing to restore.
    """
    work_root(spark)  # sets the checkpoint folder
    restored = restored_amounts(eventstore.read_table(spark, table)).checkpoint()
    if restored.isEmpty():
        return restored
    maintenance.rewrite_table(spark, table, "repaired", lambda events, tasks: with_amounts(events, restored, tasks))
    return restored
