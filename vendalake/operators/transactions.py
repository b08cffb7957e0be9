"""Reports that follow transactions and customers across notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalake.functions.taxonomy import is_class
from vendalake.operators.quality import COPY_KEY
from vendalake.schema import MONEY_SUM


def notifications(ev: DataFrame) -> DataFrame:
    """Each notification once: the columns that tell copies apart, with ``id`` and ``created_at`` of its earliest row."""
    first = F.min(F.struct("created_at", "id")).alias("first")
    return ev.groupBy(*COPY_KEY).agg(first).select(*COPY_KEY, "first.created_at", "first.id")


def transaction_ledger(ev: DataFrame) -> DataFrame:
    """One row per platform transaction with its latest state, sold and refunded value.

    A notification delivered again changes nothing. Refunds count without their sign, as platforms send either.
    """
    known = notifications(ev.filter(F.col("transaction_id") != ""))
    latest = F.max(F.struct("created_at", "id", "event_type", "status"))
    value = lambda kind, amount: F.coalesce(F.sum(F.when(is_class(kind), amount)), F.lit(0)).cast(MONEY_SUM)
    return known.groupBy("platform", "transaction_id").agg(
        F.count("*").alias("notifications"),
        F.min("created_at").alias("first_event"),
        latest.alias("latest"),
        value("sale", F.col("amount")).alias("sales_value"),
        value("refund", F.abs("amount")).alias("refunds_value"),
    ).select(
        "platform", "transaction_id", "notifications", "first_event", F.col("latest.created_at").alias("latest_event"),
        F.col("latest.event_type").alias("latest_event_type"), F.col("latest.status").alias("latest_status"), "sales_value", "refunds_value",
    )


def product_affinity(ev: DataFrame) -> DataFrame:
    """Pairs of products that the same customers buy, with their lift over chance.

    Purchases are reduced to distinct (customer, product) first, so a customer adds at most the pairs of products
    that are on sale, however many purchases there are.
    """
    bought = (
        ev.filter(is_class("sale") & (F.col("customer_email") != "") & (F.col("product_name") != ""))
        .select("customer_email", "product_name").distinct()
    )
    customers = bought.agg(F.count_distinct("customer_email")).first()[0]
    buyers = bought.groupBy("product_name").agg(F.count("*").alias("buyers"))
    a = bought.withColumnRenamed("product_name", "product_a")
    b = bought.withColumnRenamed("product_name", "product_b")
    pairs = a.join(b, "customer_email").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("buyers_both"))
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product_name").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"product_{side}")
    lift = F.col("buyers_both") * F.lit(customers) / (F.col("buyers_a") * F.col("buyers_b"))
    return pairs.select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))
