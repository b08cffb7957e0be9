"""Landed webhook deliveries: one row per delivery, bodies byte-exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake.schema import DELIVERY_SCHEMA
from vendalake.sources import eventstore


def distinct_deliveries(landed: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per delivery_id (rows repeating an id are identical copies).

    A single hash shuffle on ``delivery_id`` into ``partitions`` parts (default:
    ``spark.sql.shuffle.partitions``, or more if the bodies need it); the de-duplication then runs inside each
    part without another shuffle. The part count is explicit because parsing
    and authenticating bodies is CPU-heavy per byte: adaptive coalescing by
    bytes would leave too few tasks for it.
    """
    n = partitions or eventstore.parts_for(landed)
    return landed.repartition(n, "delivery_id").dropDuplicates(["delivery_id"])


def read_deliveries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed deliveries with the fixed schema (no inference), one row per delivery.

    ``fmt`` is ``parquet`` or ``json`` (one JSON object per line). Text columns
    are returned exactly as landed: no trimming, no case change.
    """
    reader = spark.read.schema(DELIVERY_SCHEMA)
    landed = reader.json(path) if fmt == "json" else reader.parquet(path)
    return distinct_deliveries(landed)
