"""Extracts and their column handling: filters, wish-list columns, report cleaning,
payload timestamps and payload flattening."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.functions import jsonpath as J
from vendalake.functions.scopes import bounds_scope, last_scope, platform_filter, to_datetime
from vendalake.session import ensure_job_settings

# Export wish list: 15 basic columns, then 20 optional ones, in output order.
BASIC_COLUMNS = [
    "id", "platform", "event_type", "webhook_id", "transaction_id", "customer_email",
    "customer_name", "customer_document", "product_name", "product_id", "amount",
    "currency", "payment_method", "status", "created_at",
]
OPTIONAL_COLUMNS = [
    "customer_phone", "offer_name", "offer_id", "commission_amount", "affiliate_email",
    "utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content", "sales_link",
    "attendant_name", "attendant_email", "paid_at", "reason", "refund_reason",
    "base_amount", "discount", "payment_method_name", "installments",
]
WISH_LIST = BASIC_COLUMNS + OPTIONAL_COLUMNS

# Columns of the recurring extract, in order.
SCHEDULED_COLUMNS = [
    "id", "platform", "event_type", "webhook_id", "transaction_id", "customer_email",
    "customer_name", "customer_document", "product_name", "product_id", "amount",
    "currency", "payment_method", "status", "commission_amount", "affiliate_email",
    "created_at", "utm_source", "utm_medium",
]

QUICK_COLUMNS = [
    "platform", "event_type", "customer_email", "customer_name", "product_name",
    "amount", "status", "created_at",
]

# Report labels (Portuguese) for the columns that have one; others keep their names.
REPORT_LABELS = {
    "id": "ID",
    "platform": "Plataforma",
    "event_type": "Tipo de Evento",
    "webhook_id": "ID Webhook",
    "transaction_id": "ID Transação",
    "customer_email": "Email do Cliente",
    "customer_name": "Nome do Cliente",
    "customer_document": "Documento",
    "customer_phone": "Telefone",
    "product_name": "Nome do Produto",
    "product_id": "ID Produto",
    "offer_name": "Nome da Oferta",
    "offer_id": "ID Oferta",
    "amount": "Valor",
    "currency": "Moeda",
    "payment_method": "Método de Pagamento",
    "status": "Status",
    "commission_amount": "Comissão",
    "affiliate_email": "Email Afiliado",
    "utm_source": "UTM Source",
    "utm_medium": "UTM Medium",
    "utm_campaign": "UTM Campaign",
    "sales_link": "Link de Vendas",
    "attendant_name": "Nome do Atendente",
    "attendant_email": "Email do Atendente",
    "created_at": "Data de Criação",
    "paid_at": "Data de Pagamento",
    "reason": "Motivo",
    "refund_reason": "Motivo do Reembolso",
}
REPORT_DATE_COLUMNS = ["created_at", "paid_at"]
REPORT_MONEY_COLUMNS = ["amount", "commission_amount"]
# Text the report treats as missing after stripping.
REPORT_NULL_TOKENS = ["None", "nan", "NaN", ""]



def newest_first() -> list[Column]:
    """Newest first, ties by the larger id."""
    return [F.desc("created_at"), F.desc("id")]


def available_columns(columns: list[str], wanted: list[str] | None = None) -> list[str]:
    """The wanted names present in ``columns``, in wish-list order (never raw_data)."""
    present = set(columns)
    return [c for c in (wanted or WISH_LIST) if c in present and c != "raw_data"]


def select_available(ev: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Keep the wish-list columns the table has, in wish-list order."""
    return ev.select(*available_columns(ev.columns, wanted))


def filter_events(
    ev: DataFrame,
    start=None,
    end=None,
    platform: str | None = None,
    event_types: str | list[str] | None = None,
    status: str | None = None,
    min_amount=None,
    max_amount=None,
) -> DataFrame:
    """AND of the optional tests; empty text or list means no test, an amount bound of 0 applies."""
    out = platform_filter(bounds_scope(ev, start, end), platform)
    if event_types:
        types = [event_types] if isinstance(event_types, str) else list(event_types)
        out = out.filter(F.col("event_type").isin(types))
    if status:
        out = out.filter(F.col("status").ilike(f"%{status}%"))
    if min_amount is not None and min_amount != "":
        out = out.filter(F.col("amount") >= F.lit(Decimal(str(min_amount))))
    if max_amount is not None and max_amount != "":
        out = out.filter(F.col("amount") <= F.lit(Decimal(str(max_amount))))
    return out


def filtered_extract(ev: DataFrame, as_of, days: int = 30, start=None, end=None, **filters) -> DataFrame:
    """Exportable columns of the matching events, newest first, no row limit.

    Literal bounds apply only when both ``start`` and ``end`` are given; otherwise
    the last ``days`` before ``as_of`` (``days=0``: all time).
    """
    if start and end:
        scoped = bounds_scope(ev, to_datetime(start), to_datetime(end))
    elif days:
        scoped = last_scope(ev, as_of, days=days)
    else:
        scoped = ev
    matched = filter_events(scoped, **filters)
    return select_available(matched.orderBy(*newest_first()))


def scheduled_extract(ev: DataFrame, as_of, days: int = 7, platform: str | None = None,
                      event_types: list[str] | None = None) -> DataFrame:
    """The last ``days`` of events in 19 fixed columns, newest first."""
    scoped = platform_filter(last_scope(ev, as_of, days=days), platform)
    if event_types:
        scoped = scoped.filter(F.col("event_type").isin(list(event_types)))
    return scoped.orderBy(*newest_first()).select(*SCHEDULED_COLUMNS)


def quick_extract(ev: DataFrame, as_of, hours: int = 24, platform: str | None = None, n: int = 1000) -> DataFrame:
    """The newest ``n`` events of the last ``hours``, eight columns (a top-k, not a sort)."""
    scoped = platform_filter(last_scope(ev, as_of, hours=hours), platform)
    return scoped.orderBy(*newest_first()).limit(n).select(*QUICK_COLUMNS)


def clean_report(df: DataFrame, labels: dict[str, str] | None = None, passthrough: list[str] | None = None) -> DataFrame:
    """Report form: dates and money coerced (junk becomes NULL), text stripped and
    missing-text tokens made NULL, then columns renamed to their labels.
    ``passthrough`` columns are kept as they are."""
    labels = REPORT_LABELS if labels is None else labels
    keep = set(passthrough or [])
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in keep:
            cols.append(c)
            continue
        if name in REPORT_DATE_COLUMNS:
            c = c if types[name] == "timestamp_ntz" else F.try_to_timestamp(c.cast("string")).cast("timestamp_ntz")
        elif name in REPORT_MONEY_COLUMNS:
            c = c if types[name].startswith("decimal") else F.expr(f"try_cast(`{name}` AS decimal(20,2))")
        elif types[name] == "string":
            stripped = J.strip(c)
            c = F.when(stripped.isin(REPORT_NULL_TOKENS), F.lit(None).cast("string")).otherwise(stripped)
        cols.append(c.alias(labels.get(name, name)))
    return df.select(*cols)


# Stamps with date and time separated by T or a space, an optional fraction and
# an optional trailing zone (Z, UTC or an offset), which is dropped.
_STAMP = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z| ?UTC|[+-]\d{2}:\d{2})?\z"


def wall_clock(value: Column) -> Column:
    """Text stamp -> zone-less timestamp with the same wall clock; NULL when not a stamp."""
    stamp = F.concat(
        F.regexp_extract(value, _STAMP, 1),
        F.lit(" "),
        F.regexp_extract(value, _STAMP, 2),
        F.substring(F.regexp_extract(value, _STAMP, 3), 1, 7),
    )
    return F.when(value.rlike(_STAMP), stamp.try_cast("timestamp_ntz"))


def with_payload_times(parsed: DataFrame) -> DataFrame:
    """Add the payload's own creation and payment time text, by platform.

    Needs ``platform`` and the parsed payload ``v``. kirvano: ``created_at``;
    braip: ``transaction.created_at or created_at`` and ``transaction.paid_at``;
    cakto (fields under ``data`` when non-empty): ``createdAt or created_at``
    and ``paidAt``. The JSON nodes and their types are computed in separate
    projections so each stays small.
    """
    p, v = F.col("platform"), F.col("v")
    keep = [F.col(c) for c in parsed.columns]
    s1 = parsed.select(
        "*",
        F.when(p == "braip", J.node(v, "transaction", "created_at")).alias("_b1"),
        F.when(p == "braip", J.node(v, "created_at")).alias("_b2"),
        F.when(p == "cakto", J.node(v, "data")).alias("_cd"),
    )
    s2 = s1.select("*", J.kind(F.col("_b1")).alias("_b1k"), J.kind(F.col("_cd")).alias("_cdk"))
    s3 = s2.select(
        "*",
        J.truthy_of(F.col("_b1"), F.col("_b1k")).alias("_b1t"),
        F.when(p == "cakto", F.when(J.truthy_of(F.col("_cd"), F.col("_cdk")), F.col("_cd")).otherwise(v)).alias("_d"),
    )
    s4 = s3.select(
        "*",
        J.node(F.col("_d"), "createdAt").alias("_c1"),
        J.node(F.col("_d"), "created_at").alias("_c2"),
        J.node(F.col("_d"), "paidAt").alias("_c3"),
    )
    s5 = s4.select("*", J.kind(F.col("_c1")).alias("_c1k"))
    created = (
        F.when(p == "kirvano", F.try_variant_get(v, "$.created_at", "string"))
        .when(p == "braip", F.coalesce(F.when(F.col("_b1t"), J.text(F.col("_b1"))), J.text(F.col("_b2"))))
        .when(
            p == "cakto",
            F.coalesce(F.when(J.truthy_of(F.col("_c1"), F.col("_c1k")), J.text(F.col("_c1"))), J.text(F.col("_c2"))),
        )
    )
    paid = (
        F.when(p == "braip", F.try_variant_get(v, "$.transaction.paid_at", "string"))
        .when(p == "cakto", J.text(F.col("_c3")))
    )
    return s5.select(*keep, created.alias("created_text"), paid.alias("paid_text"))


def strip_timezones(ev: DataFrame) -> DataFrame:
    """The payload's own creation and payment times as zone-less wall-clock timestamps."""
    ensure_job_settings(ev.sparkSession)
    parsed = ev.select("id", "platform", J.parse(F.col("raw_data")).alias("v"))
    timed = with_payload_times(parsed)
    obj = J.is_object(F.col("v"))
    return timed.select(
        "id",
        "platform",
        F.when(obj, wall_clock(F.col("created_text"))).alias("source_created_at"),
        F.when(obj, wall_clock(F.col("paid_text"))).alias("paid_at"),
    )


def _entries(value: Column, keys: Column) -> Column:
    """The fields of a JSON object as (keys from the root, value)."""
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.transform(fields, lambda f: F.struct(F.concat(keys, F.array(f["key"])).alias("keys"), f["value"].alias("value")))


def payload_leaves(ev: DataFrame) -> DataFrame:
    """(platform, keys, path, json_type, first) for every leaf of every object payload.

    Objects are opened within their row, one level per step; scalars, null, arrays and
    empty objects are leaves. ``first`` is false where a row has the dotted path already: a key may
    contain a point.
    """
    ensure_job_settings(ev.sparkSession)
    parsed = ev.select("platform", "raw_data", J.parse(F.col("raw_data")).alias("v")).filter(J.is_object(F.col("v")))
    root = F.array().cast("array<string>")
    opened = lambda leaves: F.flatten(F.transform(
        leaves, lambda x: F.when(J.is_nonempty_object(x["value"]), _entries(x["value"], x["keys"])).otherwise(F.array(x))
    ))
    # A payload is nested no deeper than it has opening braces.
    steps = F.sequence(F.lit(1), F.length("raw_data") - F.length(F.replace("raw_data", F.lit("{"), F.lit(""))))
    leaves = F.aggregate(
        steps, _entries(F.col("v"), root),
        lambda leaves, _: F.when(F.exists(leaves, lambda x: J.is_nonempty_object(x["value"])), opened(leaves)).otherwise(leaves),
    )
    rows = parsed.select("platform", leaves.alias("leaves"))
    rows = rows.select("platform", "leaves", F.transform("leaves", lambda x: F.array_join(x["keys"], ".")).alias("paths"))
    value = F.col("leaf.value")
    return rows.select("platform", "paths", F.posexplode("leaves").alias("place", "leaf")).select(
        "platform", "leaf.keys", F.get("paths", F.col("place")).alias("path"),
        F.when(J.is_null(value), F.lit("null"))
        .when(J.is_object(value), F.lit("object"))
        .when(J.is_array(value), F.lit("array"))
        .when(J.is_string(value), F.lit("string"))
        .when(J.is_boolean(value), F.lit("boolean"))
        .otherwise(F.lit("number")).alias("json_type"),
        (F.array_position("paths", F.get("paths", F.col("place"))) == F.col("place") + 1).alias("first"),
    )


def payload_paths(ev: DataFrame) -> DataFrame:
    """Per (platform, leaf path): rows containing it and the JSON types seen there."""
    return payload_leaves(ev).groupBy("platform", "path").agg(
        F.count_if("first").alias("rows_present"), F.array_sort(F.collect_set("json_type")).alias("json_types")
    )


def column_names(paths: list[tuple], prefix: str) -> list[str]:
    """A name for each path. Names that differ in case only, or come from keys with points, get a number from the second on."""
    seen: dict[str, int] = {}
    names = []
    for path in paths:
        name = prefix + ".".join(map(str, path))
        seen[name.lower()] = number = seen.get(name.lower(), 0) + 1
        while number > 1 and f"{name}_{number}".lower() in seen:
            number += 1
        names.append(name if number == 1 else f"{name}_{number}")
        seen.setdefault(names[-1].lower(), 1)
    return names


#: Columns that flattening makes at most; a payload with data in its keys would make any number.
MOST_COLUMNS = 5_000


def flatten_payload(ev: DataFrame, paths: list | None = None, prefix: str = "raw.") -> DataFrame:
    """Replace raw_data by one text column per leaf path (``raw.<path>``); arrays stay whole.

    Without ``paths`` the leaf paths are discovered with one distributed
    aggregate; only the distinct path names reach the driver, and more than
    :data:`MOST_COLUMNS` of them are an error. Names that clash get a number (:func:`column_names`).
    """
    if paths is None:
        found = payload_leaves(ev).select("keys").distinct().limit(MOST_COLUMNS + 1).collect()
        if len(found) > MOST_COLUMNS:
            raise ValueError(f"payloads have more than {MOST_COLUMNS} paths; name those to keep")
        paths = sorted(tuple(r["keys"]) for r in found)
    paths = [tuple(p.split(".")) if isinstance(p, str) else tuple(p) for p in paths]
    ensure_job_settings(ev.sparkSession)
    v = J.parse(F.col("raw_data"))
    keep = [F.col(c) for c in ev.columns if c != "raw_data"]
    flat = [J.text(J.node(v, *p)).alias(name) for p, name in zip(paths, column_names(paths, prefix))]
    return ev.select(*keep, *flat)
