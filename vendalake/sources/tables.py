"""Readers for the tables of a warehouse folder (``<folder>/<name>.parquet``) and the
event table itself, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vendalake.sources import fs
from vendalake.schema import (
    BACKUP_FILES_SCHEMA,
    DELIVERY_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    SECRETS_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a fixed schema (no inference), partition columns kept."""
    return spark.read.schema(schema).parquet(path)


def scan_events(spark: SparkSession, path: str, table: str = "webhooks",
                properties: dict[str, str] | None = None) -> DataFrame:
    """The event table: the 23 canonical columns in table order.

    ``path`` is a Parquet file or folder, or a JDBC URL (``jdbc:...``) naming a
    database that holds the table ``table``; a database is read in parallel
    ``id`` ranges. A partitioned Parquet table (``event_date=...``) also
    exposes ``event_date`` for partition pruning.
    """
    if path.startswith("jdbc:"):
        from vendalake.sources.maintenance import read_database_events

        return read_database_events(spark, path, table, properties)
    fields = [EVENT_SCHEMA[c] for c in EVENT_COLUMNS]
    if any(name.startswith("event_date=") for name, _ in fs.list_dir(spark, path)):
        fields.append(T.StructField("event_date", T.DateType()))
    return read_parquet(spark, path, T.StructType(fields))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event table ``sales_events`` of a warehouse folder."""
    return read_parquet(spark, table_path(tables_dir, "sales_events"), EVENT_SCHEMA)


def deliveries_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed deliveries as stored (copies of one delivery_id included)."""
    return read_parquet(spark, table_path(tables_dir, "deliveries"), DELIVERY_SCHEMA)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "platform_secrets"), SECRETS_SCHEMA)


def backup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "backup_files"), BACKUP_FILES_SCHEMA)


def stream_source(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The streaming source lists a folder or a glob; a single file is turned into
    a glob matching exactly that file (its last character as a one-letter
    character class).
    """
    if path.endswith("/") or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
