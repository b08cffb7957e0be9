"""The partitioned event table on plain Parquet.

Layout: ``<table>/event_date=YYYY-MM-DD/load_id=<load>~<attempt>/part-*.parquet``.

* ``event_date`` (the calendar date of ``created_at``) gives partition pruning
  to every time-scoped query and lets retention drop whole days.
* ``load_id`` names the batch or micro-batch that wrote the files, and its attempt.
  Replaying a load makes its newest attempt count and no other (see
  :mod:`vendalake.sources.manifest`); other loads are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendalake.schema import EVENT_COLUMNS, EVENT_SCHEMA, WIDE_SCHEMA
from vendalake.session import ensure_job_settings
from vendalake.sources import fs, manifest

PARTITION_COLUMNS = ["event_date", "load_id"]
#: What one task sorts and writes at most, or so. Payloads differ in length, so rows alone don't bound its memory.
ROWS_PER_TASK, BYTES_PER_TASK = 2_000_000, 256 << 20
# Named in full, so that a table whose loads held no rows can be read as well.
TABLE_SCHEMA = T.StructType(
    [EVENT_SCHEMA[c] for c in EVENT_COLUMNS]
    + [T.StructField("event_date", T.DateType()), T.StructField("load_id", T.StringType())]
)


def with_partitions(events: DataFrame, load_id: str) -> DataFrame:
    """Canonical columns, the further ones that ``events`` has, and the partition columns of the event table."""
    fields = [*EVENT_SCHEMA, *(f for f in WIDE_SCHEMA if f.name in events.columns)]
    return events.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields],
        F.to_date("created_at").alias("event_date"),
        F.lit(load_id).alias("load_id"),
    )


def tasks_for(events: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> tuple[int, int]:
    """Number of rows, and of tasks that can each sort an equal part of them in bounded memory."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in events.schema if isinstance(f.dataType, T.StringType)]
    width = sum(texts, F.lit(16 * len(events.columns))).cast("long")
    total, size = events.agg(F.count(F.lit(1)), F.sum(width)).first()
    return total, max(1, -(-total // rows_per_task), -(-(size or 0) // BYTES_PER_TASK))


def parts_for(rows: DataFrame) -> int:
    """``spark.sql.shuffle.partitions``, or more where its parts would be too large for one task."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks_for(rows)[1])


def clustered(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition on (event_date, platform, created_at) and sort within partitions.

    Range boundaries come from a sample, so a peak day or a dominant platform
    is split over several tasks instead of landing in one; each task writes few
    files per date folder, with non-overlapping, sorted key ranges that make
    Parquet min/max statistics prune well.
    """
    n = partitions or parts_for(df)
    keys = ["event_date", "platform", "created_at"]
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_load(events: DataFrame, path: str, load_id: str, cluster: bool = True) -> None:
    """Write one load into the table. It takes the place of that load's earlier attempts, whatever dates they hold."""
    ensure_job_settings(events.sparkSession)
    attempt = manifest.new_attempt(load_id)
    out = with_partitions(events, attempt)
    store(clustered(out) if cluster else out, path, load_id, attempt, PARTITION_COLUMNS)


def store(rows: DataFrame, path: str, load_id: str, attempt: str, partitions: list[str]) -> None:
    """Write the rows of one attempt and let it count."""
    spark = rows.sparkSession
    current = manifest.read(spark, path)
    rows.write.mode("append").partitionBy(*partitions).parquet(path)
    published = manifest.publish(spark, path, current, loads={**current.loads, load_id: attempt})
    if fs.owned(f"load_id={current.loads.get(load_id)}"):
        manifest.remove_hidden(spark, path, published)


def read_files(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """Every row in the table's folder, whether it counts or not."""
    schema = T.StructType([*TABLE_SCHEMA, *WIDE_SCHEMA]) if wide else TABLE_SCHEMA
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_table(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """The event table: 23 canonical columns plus ``event_date`` and ``load_id``.

    ``wide`` adds the columns of ``WIDE_SCHEMA``, NULL in files written without them.
    """
    return manifest.read(spark, path).visible(read_files(spark, path, wide))


def of_load(load_id: str) -> Column:
    """Whether a row belongs to a load, in any attempt."""
    return (F.col("load_id") == load_id) | F.col("load_id").startswith(load_id + "~")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table holds any load; one without rows has no partition folders."""
    return any(is_dir and "=" in name for name, is_dir in fs.list_dir(spark, path))


def load_dates(df: DataFrame, date_col: str) -> list:
    """The distinct dates of one load (a handful of days, collected to prune partitions)."""
    return [r[0] for r in df.select(date_col).distinct().collect()]


def new_rows_only(spark: SparkSession, events: DataFrame, path: str, load_id: str) -> DataFrame:
    """Drop rows whose id another load already stored.

    An event keeps its date for ever (``created_at`` is the arrival time), so
    only the date folders this load touches can hold its ids: their list is
    collected (a handful of days per load) and used as a partition filter, so
    the anti-join reads the ``id`` column of those folders only.
    It has as many parts as the load's payloads need, see :func:`parts_for`.
    """
    if not exists(spark, path):
        return events
    keyed = events.withColumn("event_date", F.to_date("created_at"))
    dates = load_dates(keyed, "event_date")
    if not dates:
        return events
    keys = ["event_date", "id"]
    stored = (
        read_table(spark, path)
        .filter(F.col("event_date").isin(dates) & ~of_load(load_id))
        .select(*keys)
        # The join deals out the events, payloads included, as the stored ids are dealt here.
        .repartition(parts_for(events), *keys)
    )
    return keyed.join(stored, keys, "left_anti").drop("event_date")
