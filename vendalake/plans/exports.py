"""Export jobs: per-platform datasets, CSV, statistics and analysis bundles, snapshots.

Executors write every output; the driver only sees row counts, which are read
back from the written Parquet footers (no second pass over the data).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.functions.scopes import bounds_scope, last_scope, platform_filter, to_datetime
from vendalake.functions.taxonomy import event_category
from vendalake.operators import extracts as X
from vendalake.operators import library as L
from vendalake.operators import statistics as S
from vendalake.session import work_root
from vendalake.sources import fs

RESULT_SCHEMA = "dataset string, row_count bigint"
SUMMARY_RANGE = (2, 10)


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str = "dataset") -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


def written_rows(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet dataset (answered from file footers)."""
    return spark.read.parquet(path).count()


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("overwrite").format(fmt)
    return w.options(**CSV_OPTIONS) if fmt == "csv" else w


def export_by_platform(extract: DataFrame, root: str, clean: bool = True, fmt: str = "parquet") -> DataFrame:
    """Write ``extract`` as one cleaned dataset per platform (exact text), plus a
    ``summary`` dataset (platform_summary) when there are 2 to 10 platforms.

    Platform datasets are partitions ``root/datasets/dataset=<platform>`` of one
    write; dynamic partition overwrite replaces earlier outputs of the same
    name and leaves the others. ``fmt`` is any Spark file format (``parquet``,
    ``csv`` with a header, ``json``, ``orc``). Returns (dataset, row_count) per
    written dataset.
    """
    spark = extract.sparkSession
    if extract.isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA)
    summary = S.platform_summary(extract).persist()
    n_platforms = summary.count()
    keyed = extract.withColumn("dataset", F.col("platform"))
    out = X.clean_report(keyed, passthrough=["dataset"]) if clean else keyed
    datasets = f"{root}/datasets"
    fs.claim_new(spark, root)
    _writer(out, fmt).option("partitionOverwriteMode", "dynamic").partitionBy("dataset").save(datasets)
    # The summary has one row per platform: its row counts are the datasets' sizes.
    rows = [(r["platform"], int(r["rows"])) for r in summary.select("platform", "rows").collect()]
    lo, hi = SUMMARY_RANGE
    if lo <= n_platforms <= hi:
        _writer(summary, fmt).save(f"{root}/summary")
        rows.append(("summary", n_platforms))
    summary.unpersist()
    return _counts(spark, rows)


def excel_export(ev: DataFrame, root: str, as_of, days: int = 30, start=None, end=None, fmt: str = "parquet",
                 **filters) -> DataFrame:
    """Filter as the user asks, clean, and write one dataset per platform plus a summary."""
    return export_by_platform(X.filtered_extract(ev, as_of, days, start, end, **filters), root, fmt=fmt)


def quick_export(ev: DataFrame, root: str, as_of, hours: int = 24, platform: str | None = None,
                 n: int = 1000, fmt: str = "parquet") -> DataFrame:
    """The newest ``n`` events of the last ``hours``, written per platform."""
    return export_by_platform(X.quick_extract(ev, as_of, hours, platform, n), root, fmt=fmt)


def scheduled_export(ev: DataFrame, root: str, as_of, days: int = 7, platform: str | None = None,
                     event_types: list[str] | None = None, backup: bool = False,
                     backup_name: str = "webhooks_backup", keep: int = 10) -> DataFrame:
    """Recurring extract written per platform; optionally also a rotated snapshot."""
    extract = X.scheduled_extract(ev, as_of, days, platform, event_types)
    result = export_by_platform(extract, f"{root}/export")
    if backup:
        snap = backup_snapshot(extract, f"{root}/backups", as_of, name=backup_name, keep=keep,
                               columns=X.SCHEDULED_COLUMNS)
        rows = snap.first()["rows"]
        result = result.unionByName(_counts(ev.sparkSession, [("backup", int(rows))]))
    return result


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

CSV_COLUMNS = [
    "platform", "event_type", "webhook_id", "customer_email", "customer_name", "customer_document",
    "product_name", "product_id", "transaction_id", "amount", "currency", "payment_method", "status",
    "commission_amount", "affiliate_email", "utm_source", "utm_medium", "sales_link", "attendant_name",
    "attendant_email", "created_at",
]


def csv_rows(ev: DataFrame, platform: str | None = None, start=None, end=None) -> DataFrame:
    """Rows of the CSV export, newest first, with hour, weekday (Sunday = 0) and category."""
    scoped = platform_filter(bounds_scope(ev, start, end), platform)
    return scoped.orderBy(*X.newest_first()).select(
        *CSV_COLUMNS,
        F.hour("created_at").cast("int").alias("hour_of_day"),
        (F.dayofweek("created_at") - 1).cast("int").alias("day_of_week"),
        event_category().alias("event_category"),
    )


def export_csv(ev: DataFrame, path: str, platform: str | None = None, start=None, end=None) -> DataFrame:
    """Write the matching events as one CSV file (header, CRLF, standard quoting).

    The rows are sorted in parallel and kept in the checkpoint folder; the one task
    that a single downloadable file requires only copies them, in order.
    """
    work_root(ev.sparkSession)  # sets the checkpoint folder
    rows = csv_rows(ev, platform, start, end).checkpoint()
    fs.claim_new(ev.sparkSession, path)
    rows.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return rows


STATS_RESULTS = ["platform_stats", "top_products_by_revenue", "payment_method_stats", "daily_timeline", "top_affiliates"]


def _labelled(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(X.REPORT_LABELS.get(c, c)) for c in df.columns])


def export_stats_bundle(ev: DataFrame, root: str, as_of, days: int = 30) -> DataFrame:
    """Write the five statistics results (timeline only up to 90 days), omitting empty ones."""
    spark = ev.sparkSession
    needed = ["platform", "customer_email", "amount", "status", "created_at", "product_name",
              "payment_method", "affiliate_email", "commission_amount"]
    scoped = last_scope(ev, as_of, days=days).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    results = {
        "platform_stats": S.platform_stats(scoped, as_of, days),
        "top_products_by_revenue": S.top_products_by_revenue(scoped, as_of, days),
        "payment_method_stats": S.payment_method_stats(scoped, as_of, days),
        "top_affiliates": S.top_affiliates(scoped, as_of, days),
    }
    if days <= 90:
        results["daily_timeline"] = S.daily_timeline(scoped, as_of, days)
    rows = []
    for name in STATS_RESULTS:
        df = results.get(name)
        if df is None or df.isEmpty():
            continue
        path = f"{root}/{name}"
        _labelled(df).write.mode("overwrite").parquet(path)
        rows.append((name, written_rows(spark, path)))
    scoped.unpersist()
    return spark.createDataFrame(rows, "result string, row_count bigint")


DETAIL_COLUMNS = [
    "id", "platform", "event_type", "created_at", "customer_email", "customer_name", "product_name",
    "transaction_id", "amount", "currency", "payment_method", "status", "utm_source", "utm_medium", "raw_data",
]


def export_analysis_bundle(ev: DataFrame, root: str, platform: str | None = None, start=None, end=None) -> DataFrame:
    """Detail with flattened payloads, overview, product performance and cohorts, each non-empty one written."""
    spark = ev.sparkSession
    scoped = bounds_scope(ev, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    mine = platform_filter(scoped, platform)
    detail = X.flatten_payload(mine.select(*DETAIL_COLUMNS)).orderBy(*X.newest_first())
    results = {
        "detail": detail,
        "general_stats": L.general_stats(mine),
        "product_performance": L.product_performance(scoped),
        "customer_cohorts": L.customer_cohorts(scoped),
    }
    rows = []
    for name, df in results.items():
        if df.isEmpty():
            continue
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, written_rows(spark, path)))
    scoped.unpersist()
    return _counts(spark, rows)


def snapshot_name(name: str, as_of) -> str:
    return f"{name}_{to_datetime(as_of):%Y%m%d_%H%M%S}"


def snapshot_stamp(folder: str, name: str) -> dt.datetime | None:
    """The stamp of a snapshot folder named exactly ``<name>_yyyyMMdd_HHmmss``; None otherwise."""
    m = re.fullmatch(re.escape(name) + r"_(\d{8}_\d{6})", folder)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")
    except ValueError:
        return None


def backup_snapshot(ev: DataFrame, root: str, as_of, name: str = "webhooks_backup", include_raw: bool = False,
                    keep: int = 15, columns: list[str] | None = None) -> DataFrame:
    """Copy all rows, newest first, to ``root/<name>_yyyyMMdd_HHmmss``, then keep the newest snapshots.

    Rotation runs only after the write succeeded, considers only folders named
    exactly ``<name>_<valid stamp>``, and removes only snapshots this process
    wrote itself; older ones past ``keep`` are left for the storage's lifecycle
    rules and reported as kept.
    """
    spark = ev.sparkSession
    cols = list(columns) if columns else X.available_columns(ev.columns)
    if include_raw and "raw_data" in ev.columns:
        cols.append("raw_data")
    snap = snapshot_name(name, as_of)
    path = f"{root}/{snap}"
    ordered = ev.orderBy(*X.newest_first()) if "id" in ev.columns else ev.orderBy(F.desc("created_at"))
    fs.claim_new(spark, path)
    ordered.select(*cols).write.mode("overwrite").parquet(path)
    rows = written_rows(spark, path)
    snapshots = sorted(
        ((snapshot_stamp(entry, name), entry) for entry, is_dir in fs.list_dir(spark, root) if is_dir),
        reverse=True,
    )
    snapshots = [(stamp, entry) for stamp, entry in snapshots if stamp is not None]
    deleted = 0
    for _, entry in snapshots[keep:]:
        if fs.remove_owned(spark, f"{root}/{entry}"):
            deleted += 1
    kept = len(snapshots) - deleted
    return spark.createDataFrame([(snap, rows, deleted, kept)], "snapshot string, rows bigint, deleted bigint, kept bigint")
