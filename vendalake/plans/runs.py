"""Runners: each job over the tables of a warehouse folder, as ``fn(spark, tables_dir)``.

A runner reads the tables it needs and applies the job to the whole table:
dashboard ranges span the first to the last stored day, "last N days" scopes
reach back to the first stored day, and ``as_of`` is the midnight after the
last stored event. Limits stay where the job defines them (top-k reports,
capped quick extracts).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.operators import dashboard as D
from vendalake.operators import normalize as NZ
from vendalake.operators import extracts as X
from vendalake.operators import forecast as FC
from vendalake.operators import quality as Q
from vendalake.operators import library as L
from vendalake.operators import statistics as S
from vendalake.operators import payloads as PL
from vendalake.operators import transactions as TX
from vendalake.operators import backups as BK
from vendalake.plans import dashboard as DB
from vendalake.plans import exports as EX
from vendalake.plans import ingest as IG
from vendalake.session import fresh_dir
from vendalake.sources import eventstore, tables
from vendalake.streaming import ingest as SI
from vendalake.streaming import kpis as SK
from vendalake.sources.deliveries import distinct_deliveries, read_deliveries as _read_deliveries


@dataclass(frozen=True)
class WholeTable:
    """Parameters that make a scoped job cover every stored day."""

    first_day: dt.date
    last_day: dt.date

    @property
    def as_of(self) -> dt.datetime:
        return dt.datetime.combine(self.last_day + dt.timedelta(days=1), dt.time())

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def hours(self) -> int:
        return self.days * 24

    @classmethod
    def of(cls, ev: DataFrame) -> "WholeTable":
        span = D.table_span(ev)
        if span is None:
            today = dt.date.today()
            return cls(today, today)
        return cls(*span)


def _ev(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, WholeTable]:
    """The event table and its whole-table parameters (read anew on every run)."""
    ev = tables.events(spark, tables_dir)
    return ev, WholeTable.of(ev)


# Dashboard ---------------------------------------------------------------------------

def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.classify_events(tables.events(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.kpi_summary(ev, w.first_day, w.last_day)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.daily_sales(ev, w.first_day, w.last_day)


def daily_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.daily_sales_trend(ev, w.first_day, w.last_day)


def platform_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.platform_performance(ev, w.first_day, w.last_day)


def refunds_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.refunds_by_platform(ev, w.first_day, w.last_day)


def refund_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.refund_rate_by_product(ev, w.first_day, w.last_day)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.cohort_retention(tables.events(spark, tables_dir))


def platform_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.platform_share(ev, w.first_day, w.last_day)


def top_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.top_selling_products(ev, w.first_day, w.last_day)


def top_abandoned_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.top_abandoned_products(ev, w.first_day, w.last_day)


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.abandoned_carts(ev, w.first_day, w.last_day)


def utm_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.utm_performance(ev, w.first_day, w.last_day)


def daily_platform_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.daily_platform_kpis(tables.events(spark, tables_dir))


def ticket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.ticket_quantiles(ev, w.first_day, w.last_day)


def unrecovered_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return D.unrecovered_carts(ev, w.first_day, w.last_day)


# Library statistics --------------------------------------------------------------------

def enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.enrich_events(tables.events(spark, tables_dir))


def general_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.general_stats(tables.events(spark, tables_dir))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.product_performance(tables.events(spark, tables_dir))


def customer_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.customer_ltv(tables.events(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.customer_cohorts(tables.events(spark, tables_dir))


def sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return L.sales_anomalies(ev, w.as_of)


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.hourly_activity(tables.events(spark, tables_dir))


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.event_type_counts(tables.events(spark, tables_dir))


# Statistics export -------------------------------------------------------------------

def flag_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.flag_statuses(tables.events(spark, tables_dir))


def platform_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return S.platform_stats(ev, w.as_of, w.days)


def payment_method_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return S.payment_method_stats(ev, w.as_of, w.days)


def daily_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return S.daily_timeline(ev, w.as_of, w.days)


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return S.top_products_by_revenue(ev, w.as_of, w.days)


def top_affiliates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return S.top_affiliates(ev, w.as_of, w.days)


def platform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return S.platform_summary(X.filtered_extract(ev, w.as_of, w.days))


def table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = tables.events(spark, tables_dir)
    return S.table_status(ev, len(X.available_columns(ev.columns)))


# Extracts ----------------------------------------------------------------------------

def select_available(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.select_available(tables.events(spark, tables_dir))


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.filter_events(tables.events(spark, tables_dir))


def filtered_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return X.filtered_extract(ev, w.as_of, w.days)


def scheduled_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return X.scheduled_extract(ev, w.as_of, w.days)


def quick_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return X.quick_extract(ev, w.as_of, hours=w.hours)


def strip_timezones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.strip_timezones(tables.events(spark, tables_dir))


def payload_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.payload_paths(tables.events(spark, tables_dir))


def flatten_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.flatten_payload(tables.events(spark, tables_dir))


# Ingest ------------------------------------------------------------------------------

def _landed(spark: SparkSession, tables_dir: str, platform: str | None = None) -> tuple[DataFrame, NZ.Credentials]:
    landed = tables.deliveries_raw(spark, tables_dir)
    if platform:  # before the copies are removed, so that the scan skips other platforms
        landed = landed.filter(F.col("platform") == platform)
    return distinct_deliveries(landed), NZ.Credentials.from_table(tables.secrets(spark, tables_dir))


def _assessed(spark: SparkSession, tables_dir: str, wide: bool = False, platform: str | None = None) -> DataFrame:
    landed, creds = _landed(spark, tables_dir, platform)
    return NZ.assess(landed, creds, wide=wide, platform=platform)


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_deliveries(spark, tables.table_path(tables_dir, "deliveries"))


def verify_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    creds = NZ.Credentials.from_table(tables.secrets(spark, tables_dir))
    verdicts = NZ.verify_signatures(tables.deliveries_raw(spark, tables_dir), creds)
    return verdicts.dropDuplicates(["delivery_id"])  # after the verdict, so that no body is shuffled


def verify_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    creds = NZ.Credentials.from_table(tables.secrets(spark, tables_dir))
    return NZ.verify_tokens(tables.deliveries_raw(spark, tables_dir), creds).dropDuplicates(["delivery_id"])


def quarantine_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.rejects(_assessed(spark, tables_dir))


def normalize_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.canonical(NZ.accepted(_assessed(spark, tables_dir)))


def normalize_kirvano(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.dialect_rows(_assessed(spark, tables_dir, platform="kirvano"), "kirvano", NZ.KIRVANO_COLUMNS)


def normalize_hubla_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.dialect_rows(_assessed(spark, tables_dir, platform="hubla"), "hubla", NZ.HUBLA_V1_COLUMNS, "v1")


def normalize_hubla_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.dialect_rows(_assessed(spark, tables_dir, platform="hubla"), "hubla", NZ.HUBLA_V2_COLUMNS, "v2")


def normalize_braip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.dialect_rows(_assessed(spark, tables_dir, platform="braip"), "braip", NZ.BRAIP_COLUMNS)


def normalize_cakto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.dialect_rows(_assessed(spark, tables_dir, platform="cakto"), "cakto", NZ.CAKTO_COLUMNS)


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NZ.conform_events(NZ.wide_records(_assessed(spark, tables_dir, wide=True)))


def ingest_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed, creds = _landed(spark, tables_dir)
    out = fresh_dir(spark, "ingest")
    return IG.ingest_deliveries(landed, creds, f"{out}/events", f"{out}/rejects", load_id="batch-0001")


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IG.ingest_reconciliation(_assessed(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IG.reject_summary(NZ.rejects(_assessed(spark, tables_dir)))


# Quality, identity and forecasting -----------------------------------------------------

def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.redelivery_report(tables.events(spark, tables_dir))


def transaction_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.transaction_ledger(tables.events(spark, tables_dir))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TX.product_affinity(tables.events(spark, tables_dir))


def open_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.open_payments(tables.events(spark, tables_dir))


def commission_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.commission_statement(tables.events(spark, tables_dir))


def order_bump_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.order_bump_performance(tables.events(spark, tables_dir))


def approx_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_unique_customers(tables.events(spark, tables_dir))


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.delivery_lag_quantiles(tables.events(spark, tables_dir))


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.customer_identity_groups(tables.events(spark, tables_dir))


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FC.daily_revenue_forecast(tables.events(spark, tables_dir))


# Reports and exports -------------------------------------------------------------------

def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return DB.dashboard_report(ev, w.first_day, w.last_day)


def pdf_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    root = fresh_dir(spark, "pdf-report")
    rows = []
    for name, df in DB.pdf_report(ev, w.first_day, w.last_day).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        rows.append((name, EX.written_rows(spark, f"{root}/{name}")))
    return spark.createDataFrame(rows, EX.RESULT_SCHEMA)


def export_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = tables.events(spark, tables_dir)
    return EX.export_by_platform(X.select_available(ev), fresh_dir(spark, "export-by-platform"))


def excel_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return EX.excel_export(ev, fresh_dir(spark, "excel-export"), w.as_of, w.days)


def scheduled_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return EX.scheduled_export(ev, fresh_dir(spark, "scheduled-export"), w.as_of, w.days, backup=True)


def quick_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return EX.quick_export(ev, fresh_dir(spark, "quick-export"), w.as_of, hours=w.hours)


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = tables.events(spark, tables_dir)
    return EX.export_csv(ev, fresh_dir(spark, "export-csv"))


def export_stats_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return EX.export_stats_bundle(ev, fresh_dir(spark, "stats-bundle"), w.as_of, w.days)


def export_analysis_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = tables.events(spark, tables_dir)
    return EX.export_analysis_bundle(ev, fresh_dir(spark, "analysis-bundle"))


def backup_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev, w = _ev(spark, tables_dir)
    return EX.backup_snapshot(ev, fresh_dir(spark, "backups"), w.as_of)


def rotate_backups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BK.rotate_backups(tables.backup_files(spark, tables_dir))


def scan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_events(spark, tables.table_path(tables_dir, "sales_events"))


# Streaming -----------------------------------------------------------------------------

def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-ingest")
    creds = NZ.Credentials.from_table(tables.secrets(spark, tables_dir))
    landing = tables.stream_source(tables.table_path(tables_dir, "deliveries"))
    SI.stream_ingest(spark, landing, creds, f"{root}/events", f"{root}/rejects", f"{root}/checkpoint")
    return eventstore.read_table(spark, f"{root}/events").drop("event_date", "load_id")


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-rejects")
    creds = NZ.Credentials.from_table(tables.secrets(spark, tables_dir))
    landing = tables.stream_source(tables.table_path(tables_dir, "deliveries"))
    return SI.stream_reject_counts(spark, landing, creds, root, f"{root}/checkpoint")


def stream_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-kpis")
    source = tables.stream_source(tables.table_path(tables_dir, "sales_events"))
    SK.stream_daily_kpis(spark, source, f"{root}/kpis", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/kpis")


def stream_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-customers")
    source = tables.stream_source(tables.table_path(tables_dir, "sales_events"))
    SK.stream_unique_customers(spark, source, f"{root}/customers", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/customers")


def dialect_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.field_coverage(normalize_all(spark, tables_dir))
