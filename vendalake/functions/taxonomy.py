"""Event classification schemes, held as data and turned into column expressions.

Three schemes exist and disagree on purpose; each query says which it uses.

* Dashboard classes match platform and event type together, case-sensitively.
* Library categories match the event type alone.
* Status buckets are case-insensitive substring tests on the free-text status
  and may overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard classes: platform -> class -> event types (exact text).
DASHBOARD_CLASSES = {
    "kirvano": {
        "sale": ["SALE_APPROVED", "SUBSCRIPTION_RENEWED"],
        "abandon": ["ABANDONED_CART"],
        "refund": ["SALE_REFUNDED"],
    },
    "hubla": {
        "sale": ["NewSale"],
        "abandon": ["CanceledSale"],
        "refund": ["refund_request.accepted"],
    },
    "cakto": {
        "sale": ["purchase_approved", "subscription_renewed"],
        "abandon": ["checkout_abandonment"],
        "refund": ["refund", "chargeback"],
    },
    "braip": {
        "sale": ["SALE_COMPLETE"],
        "abandon": [],
        "refund": ["REFUND", "CHARGEBACK"],
    },
}

# Library categories: event type alone (renewals and SALE_COMPLETE are not conversions).
LIBRARY_CATEGORIES = {
    "conversion": ["SALE_APPROVED", "NewSale", "purchase_approved"],
    "abandonment": ["ABANDONED_CART", "CanceledSale", "checkout_abandonment"],
}

# Status buckets: lower-case substrings searched in the lower-cased status.
STATUS_BUCKETS = {
    "paid": ["paid", "aprovado", "completed"],
    "pending": ["pending", "pendente"],
    "cancelled": ["cancelled", "cancelado", "failed"],
}

PLATFORMS = ["kirvano", "hubla", "braip", "cakto"]


def is_class(cls: str, platform: Column | None = None, event_type: Column | None = None) -> Column:
    """True where (platform, event_type) belongs to dashboard class ``cls``; never NULL."""
    platform = F.col("platform") if platform is None else platform
    event_type = F.col("event_type") if event_type is None else event_type
    tests = [
        (platform == F.lit(p)) & event_type.isin(types[cls])
        for p, types in DASHBOARD_CLASSES.items()
        if types.get(cls)
    ]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def event_class(platform: Column | None = None, event_type: Column | None = None) -> Column:
    """Dashboard class: sale, abandon, refund or other."""
    expr = F.when(is_class("sale", platform, event_type), F.lit("sale"))
    expr = expr.when(is_class("abandon", platform, event_type), F.lit("abandon"))
    expr = expr.when(is_class("refund", platform, event_type), F.lit("refund"))
    return expr.otherwise(F.lit("other"))


def is_category(cat: str, event_type: Column | None = None) -> Column:
    """True where event_type is in library category ``cat``; never NULL."""
    event_type = F.col("event_type") if event_type is None else event_type
    return F.coalesce(event_type.isin(LIBRARY_CATEGORIES[cat]), F.lit(False))


def event_category(event_type: Column | None = None) -> Column:
    """Library category: conversion, abandonment or other."""
    return (
        F.when(is_category("conversion", event_type), F.lit("conversion"))
        .when(is_category("abandonment", event_type), F.lit("abandonment"))
        .otherwise(F.lit("other"))
    )


def status_flag(bucket: str, status: Column | None = None) -> Column:
    """Case-insensitive substring test of status against a bucket; NULL status gives false."""
    status = F.lower(F.col("status") if status is None else status)
    tests = [status.contains(word) for word in STATUS_BUCKETS[bucket]]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def named(column: str | Column) -> Column:
    """Text that is neither NULL nor empty."""
    c = F.col(column) if isinstance(column, str) else column
    return c.isNotNull() & (c != F.lit(""))
