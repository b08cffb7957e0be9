"""Data-quality and identity jobs: repeated notifications, customer identities,
approximate distinct customers and notification lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.operators.components import connected_components
from vendalake.operators.extracts import wall_clock, with_payload_times
from vendalake.functions import jsonpath as J
from vendalake.schema import MONEY_SUM
from vendalake.session import ensure_job_settings, work_root

# Columns whose equality (NULL equal to NULL) makes two stored rows copies of one notification.
COPY_KEY = [
    "platform", "event_type", "webhook_id", "transaction_id", "customer_email",
    "product_name", "amount", "status",
]


def redelivery_report(ev: DataFrame) -> DataFrame:
    """Groups of stored rows that repeat one notification, with the excess they add.

    Grouping treats NULL keys as equal; partial aggregation runs before the
    shuffle, so a heavily repeated notification is combined map-side.
    """
    groups = ev.groupBy(*COPY_KEY).agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "first_id", "platform", "event_type", "webhook_id", "amount", "copies",
        "first_created", "last_created",
        (F.col("amount") * (F.col("copies") - 1)).cast(MONEY_SUM).alias("excess_amount"),
    )


def approx_unique_customers(ev: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customer e-mails per platform and month (mergeable sketches)."""
    return ev.groupBy(
        "platform", F.trunc(F.col("created_at").cast("date"), "month").alias("month")
    ).agg(F.approx_count_distinct("customer_email", rsd).cast("double").alias("approx_customers"))


def delivery_lag_quantiles(ev: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seconds between the payload's own time and arrival: p50, p95 and max per platform.

    Rows without a payload time carry a NULL lag, which the aggregates skip;
    filtering them first would make the optimizer copy the whole payload-time
    expression into the filter.
    """
    ensure_job_settings(ev.sparkSession)
    parsed = ev.select("platform", "created_at", J.parse(F.col("raw_data")).alias("v"))
    source = F.when(J.is_object(F.col("v")), wall_clock(F.col("created_text")))
    lag = (
        F.unix_micros(F.col("created_at").cast("timestamp"))
        - F.unix_micros(source.cast("timestamp"))
    ) / F.lit(1_000_000.0)
    q = F.percentile_approx(F.col("lag"), [0.5, 0.95], accuracy)
    return (
        with_payload_times(parsed)
        .select("platform", lag.alias("lag"))
        .groupBy("platform")
        .agg(F.count("lag").alias("events"), q.alias("q"), F.max("lag").alias("max_lag"))
        .filter(F.col("events") > 0)
        .select("platform", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "max_lag")
    )


def identity_links(ev: DataFrame) -> DataFrame:
    """Distinct (email, document) links: e-mail trimmed and lower-cased, document trimmed."""
    email = F.lower(J.strip(F.col("customer_email")))
    doc = J.strip(F.col("customer_document"))
    return (
        ev.select(email.alias("email"), doc.alias("document"))
        .filter((F.col("email") != "") & (F.col("document") != ""))
        .distinct()
    )


def customer_identity_groups(ev: DataFrame) -> DataFrame:
    """Connected components of e-mails linked by shared documents.

    Every document links its e-mails to the smallest of them, as a grouped
    minimum over the distinct links (never a pairwise join of the e-mails
    sharing a document); the components of these star edges are the groups.
    """
    work_root(ev.sparkSession)  # makes sure a checkpoint folder is set
    links = identity_links(ev).checkpoint()
    first = links.groupBy("document").agg(F.min("email").alias("first_email"))
    edges = links.join(first, "document").select("email", "first_email")
    found = connected_components(edges, "email", "first_email")
    labels = (
        links.select("email").distinct()
        .join(found.withColumnRenamed("node", "email"), "email", "left")
        .select("email", F.coalesce("component", "email").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    docs = (
        links.join(labels, "email")
        .groupBy("label")
        .agg(F.count_distinct("document").alias("documents"))
    )
    return (
        labels.join(sizes, "label")
        .join(docs, "label")
        .select("email", F.col("label").alias("group_id"), "group_size", "documents")
    )


def field_coverage(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per platform and canonical column: rows, rows where the field is NULL, and that share.

    A jump in a platform's NULL share after a payload change shows a dialect
    field the normalisation no longer finds. One unpivot and one grouped count;
    the output has platforms x columns rows.
    """
    from vendalake.schema import EVENT_COLUMNS

    cols = columns or [c for c in EVENT_COLUMNS if c not in ("id", "platform", "raw_data", "created_at")]
    flags = events.select(
        "platform", *[F.col(c).isNull().cast("int").alias(c) for c in cols]
    )
    long = flags.unpivot(["platform"], cols, "column", "is_null")
    return long.groupBy("platform", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_null").cast("long").alias("null_rows"),
    ).select(
        "platform", "column", "rows", "null_rows",
        (F.col("null_rows") / F.col("rows")).alias("null_share"),
    )
