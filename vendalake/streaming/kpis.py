"""Streaming aggregates over the event table: daily KPIs and distinct customers.

Both keep their running state in the streaming checkpoint (one state row per
(date, platform), a bound of days x platforms) and publish the complete result
table after every micro-batch. There is no watermark: back-filled or late rows
still count in their own day, and the state stays small because its keys are
days, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.operators.dashboard import class_measures
from vendalake.schema import EVENT_SCHEMA
from vendalake.session import ensure_job_settings


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def daily_kpis_aggregate(events: DataFrame) -> DataFrame:
    """daily_platform_kpis as a streaming aggregation."""
    return events.groupBy(F.to_date("created_at").alias("date"), "platform").agg(*class_measures())


def unique_customers_aggregate(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per (date, platform): HyperLogLog++ sketches in state."""
    return events.groupBy(F.to_date("created_at").alias("date"), "platform").agg(
        F.approx_count_distinct("customer_email", rsd).cast("double").alias("approx_customers")
    )


def _publish(result: DataFrame, out_path: str, checkpoint: str, available_now: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_daily_kpis(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      watermark: str | None = None):
    """Keep the per-day, per-platform dashboard figures current as events land.

    Without ``watermark`` every late row still counts in its own day. With one
    (for example ``"1 day"``), results are published per finished day in
    append mode and state older than the watermark is dropped; rows behind it
    still reach the event table through ingest.
    """
    ensure_job_settings(spark)
    events = event_stream(spark, source, max_files_per_trigger)
    if watermark is None:
        return _publish(daily_kpis_aggregate(events), out_path, checkpoint, available_now)
    timed = events.withColumn("event_time", F.col("created_at").cast("timestamp")).withWatermark("event_time", watermark)
    windowed = (
        timed.groupBy(F.window("event_time", "1 day").alias("day"), "platform")
        .agg(*class_measures())
        .select(F.to_date(F.col("day.start")).alias("date"), "platform", "sales_value", "abandoned_value",
                "refunds_value", "total_sales")
    )
    writer = (
        windowed.writeStream.outputMode("append").format("parquet")
        .option("path", out_path).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_unique_customers(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep approximate distinct customers per day and platform current as events land."""
    ensure_job_settings(spark)
    return _publish(unique_customers_aggregate(event_stream(spark, source, max_files_per_trigger)),
                    out_path, checkpoint, available_now)
