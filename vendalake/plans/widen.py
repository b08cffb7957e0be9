"""Schema evolution of the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalake.operators.widen import widen_events
from vendalake.sources import eventstore, maintenance


def widen_table(spark: SparkSession, table: str) -> DataFrame:
    """Add the payload columns to every event of a stored table; returns the table with them.

    The table's own columns stay as they are. Loads appended later have no such values until
    the job runs again.
    """
    maintenance.rewrite_table(spark, table, "widened", lambda events, _: widen_events(events))
    return eventstore.read_table(spark, table, wide=True).drop("load_id")
