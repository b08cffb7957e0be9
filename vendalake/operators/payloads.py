"""Reports on what events keep only in their payloads: open charges, commissions and order bumps.

Each report reduces a payload to the few values it needs within the row, so that no payload is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.functions import jsonpath as J
from vendalake.functions import money as M
from vendalake.functions.scopes import DateLike, bounds_scope
from vendalake.functions.taxonomy import is_class, named, status_flag
from vendalake.operators.extracts import wall_clock
from vendalake.operators.quality import COPY_KEY
from vendalake.schema import MONEY_SUM
from vendalake.session import ensure_job_settings

#: Charge blocks by platform: the keys of the code (the first one with text counts), of the link and of the expiry.
CHARGES = {
    "kirvano": {"payment": (["digitable_line", "barcode"], "link", "expires_at")},
    "cakto": {
        "boleto": (["barcode"], "boletoUrl", "expirationDate"),
        "pix": (["qrCode"], None, "expirationDate"),
        "picpay": (["qrCode"], "paymentURL", "expirationDate"),
    },
}


def with_fields_root(ev: DataFrame) -> DataFrame:
    """``ev`` with ``root``, the payload object that holds the fields; NULL if there is none.

    Cakto nests its fields in ``data``, unless that is empty.
    """
    ensure_job_settings(ev.sparkSession)
    parsed = ev.withColumn("root", J.parse(F.col("raw_data")))
    data = J.node(F.col("root"), "data")
    nested = F.when((F.col("platform") == "cakto") & J.is_nonempty_object(data), data)
    return parsed.withColumn("root", F.when(J.is_object(F.col("root")), F.coalesce(nested, F.col("root"))))


def earliest_copy(ev: DataFrame, *values: str) -> DataFrame:
    """Each notification once, with ``created_at``, ``id`` and ``values`` of its earliest stored row."""
    first = F.min_by(F.struct("created_at", "id", *values), F.struct("created_at", "id")).alias("first")
    return ev.groupBy(*COPY_KEY).agg(first).select(*COPY_KEY, "first.*")


def _items(value: Column) -> Column:
    """The elements of a JSON list; NULL for anything else."""
    return F.try_variant_get(value, "$", "array<variant>")


def _charge(kind: str, codes: list[str], url: str | None, expiry: str) -> Column:
    block = J.node(F.col("root"), kind)
    text = lambda key: J.text(J.node(block, key))
    *preferred, last = codes
    return F.when(J.is_nonempty_object(block), F.struct(
        F.lit(kind).alias("kind"),
        F.coalesce(*[F.when(text(key) != "", text(key)) for key in preferred], text(last)).alias("code"),
        (text(url) if url else F.lit(None).cast("string")).alias("url"),
        wall_clock(text(expiry)).alias("expires_at"),
    ))


def open_payments(ev: DataFrame) -> DataFrame:
    """Charges that still wait for payment, one row each, with code, link and expiry.

    Abandoned carts are left out, and so are transactions with a sale. A notification stored several times
    counts once. Expired charges stay in.
    """
    sold = ev.filter(is_class("sale") & F.col("transaction_id").isNotNull()).select("platform", "transaction_id").distinct()
    waiting = with_fields_root(ev.filter(F.col("platform").isin(*CHARGES) & status_flag("pending") & ~is_class("abandon")))
    charges = F.array_compact(F.array(*[
        F.when(F.col("platform") == platform, _charge(kind, *keys)) for platform, kinds in CHARGES.items() for kind, keys in kinds.items()
    ]))
    once = earliest_copy(waiting.withColumn("charges", charges), "charges")
    unpaid = once.join(sold, ["platform", "transaction_id"], "left_anti")
    return unpaid.select("*", F.inline("charges")).select(
        "id", "kind", "platform", "customer_email", "product_name", "amount", "code", "url", "expires_at"
    )


def _commission(recipient: Column, value: Column) -> Column:
    """(recipient, value) of a commission; NULL without a named recipient or a value that can be stored."""
    amount = M.to_money(M.node_number(value, J.kind(value))[0])
    known = J.is_string(recipient) & (J.text(recipient) != "") & amount.isNotNull()
    return F.when(known, F.struct(J.text(recipient).alias("recipient"), amount.alias("value")))


def commission_statement(ev: DataFrame) -> DataFrame:
    """Per month, platform and recipient: sales with a commission, and what was earned and reversed.

    All entries of a payload's commission list count. A notification stored several times counts once, and a
    refund in its own month.
    """
    settled = ev.filter(F.col("platform").isin("cakto", "braip") & (is_class("sale") | is_class("refund")))
    listed = F.transform(_items(J.node(F.col("root"), "commissions")), lambda x: _commission(J.node(x, "user"), J.node(x, "totalAmount")))
    affiliate = J.node(F.col("root"), "affiliate")
    single = F.array(_commission(J.node(affiliate, "email"), J.node(affiliate, "commission_amount")))
    entries = F.array_compact(F.when(F.col("platform") == "cakto", listed).otherwise(single))
    once = earliest_copy(with_fields_root(settled).withColumn("entries", entries), "entries")
    each = once.select("platform", "event_type", "created_at", "entries", F.posexplode("entries").alias("at", "entry")).select(
        F.trunc("created_at", "month").alias("month"), "platform", "entry.*", is_class("sale").alias("sale"),
        (F.array_position(F.col("entries.recipient"), F.col("entry.recipient")) == F.col("at") + 1).alias("first"),
    )
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("value"))), F.lit(0)).cast(MONEY_SUM)
    return each.groupBy("month", "platform", "recipient").agg(
        F.count_if(F.col("sale") & F.col("first")).alias("sales"), total(F.col("sale")).alias("earned"), total(~F.col("sale")).alias("reversed")
    )


def order_bump_performance(ev: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """How often buyers of a main product take each order bump, and what the bumps bring in.

    An order's first product is its main one. Every order also gives a row without a bump, so that one pass over
    the payloads counts both the orders and the bumps.
    """
    orders = with_fields_root(bounds_scope(ev, start, end).filter((F.col("platform") == "kirvano") & is_class("sale")))
    listed = orders.select(_items(J.node(F.col("root"), "products")).alias("products"))

    def bump(item: Column) -> Column:
        price = J.node(item, "price")
        sent = F.when(J.is_string(price), M.brl_clean(J.text(price), thousands=True)).when(J.is_number(price), J.text(price))
        return F.struct(J.text(J.node(item, "name")).alias("name"), M.to_money(M.text_number(sent)[0]).alias("price"))

    is_bump = lambda item: F.coalesce(F.try_variant_get(J.node(item, "is_order_bump"), "$", "boolean") & J.is_boolean(J.node(item, "is_order_bump")), F.lit(False))
    later = F.filter(F.slice("products", 2, F.greatest(F.size("products"), F.lit(1))), is_bump)
    taken = F.filter(F.transform(later, bump), lambda x: named(x["name"]))
    main = J.text(J.node(F.get("products", F.lit(0)), "name"))
    found = listed.select(main.alias("main_product"), taken.alias("bumps")).filter(named("main_product"))
    no_bump = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("decimal(10,2)").alias("price")))
    rows = found.select("main_product", "bumps", F.posexplode(F.concat(no_bump, "bumps")).alias("at", "bump")).select(
        "main_product", F.col("bump.name").alias("bump_product"), "bump.price",
        ((F.col("at") == 0) | (F.array_position(F.col("bumps.name"), F.col("bump.name")) == F.col("at"))).alias("first"),
    )
    counted = rows.groupBy("main_product", "bump_product").agg(
        F.count_if("first").alias("bump_orders"), F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_SUM).alias("bump_value")
    )
    orders_of = F.max(F.when(F.col("bump_product").isNull(), F.col("bump_orders"))).over(Window.partitionBy("main_product"))
    return counted.withColumn("main_orders", orders_of).filter(F.col("bump_product").isNotNull()).select(
        "main_product", "bump_product", "main_orders", "bump_orders", (F.col("bump_orders") / F.col("main_orders")).alias("attach_rate"), "bump_value"
    )
