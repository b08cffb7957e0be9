"""Further columns of stored events, read from their payloads.

The event table keeps 23 columns; exports also offer phone, offer, campaign, payment and
refund details where the platform sends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.functions import jsonpath as J
from vendalake.functions import money as M
from vendalake.operators.extracts import wall_clock
from vendalake.schema import WIDE_SCHEMA
from vendalake.session import ensure_job_settings

#: Text columns by platform, as the keys that lead to them. Cakto's are looked up in its ``data`` block, if any.
TEXT_PATHS = {
    "kirvano": {
        "customer_phone": ("customer", "phone_number"), "offer_id": ("products", 0, "offer_id"), "offer_name": ("products", 0, "offer_name"),
        "utm_campaign": ("utm", "utm_campaign"), "utm_term": ("utm", "utm_term"), "utm_content": ("utm", "utm_content"),
    },
    "braip": {"customer_phone": ("customer", "phone"), "utm_campaign": ("utm_campaign",)},
    "cakto": {
        "customer_phone": ("customer", "phone"), "offer_id": ("offer", "id"), "offer_name": ("offer", "name"),
        "payment_method_name": ("paymentMethodName",), "reason": ("reason",), "refund_reason": ("refund_reason",),
    },
}
PAID = {"braip": ("transaction", "paid_at"), "cakto": ("paidAt",)}
INSTALLMENTS = {"braip": ("transaction", "installments"), "cakto": ("installments",)}


def _by_platform(paths: dict[str, tuple], read) -> Column:
    out = F.lit(None)
    for platform, keys in paths.items():
        out = F.when(F.col("platform") == platform, read(J.node(F.col("_root"), *keys))).otherwise(out)
    return out


def _whole(value: Column) -> Column:
    """A whole number that was sent as a number or as digits."""
    digits = F.when(J.is_string(value), J.text(value))
    number = F.when(J.is_number(value), F.try_variant_get(value, "$", M.EXACT))
    return F.coalesce(
        F.when(digits.rlike(r"^\d+\z"), digits.try_cast("int")), F.when(number == F.floor(number), number.try_cast("int"))
    )


def _money(value: Column) -> Column:
    """Cents of a number or numeric text, 0 for anything else."""
    exact, approximate = M.node_number(value, J.kind(value))
    return F.when(M.fits(exact, approximate), M.to_money(F.coalesce(exact, F.lit(0).cast(M.EXACT))))


def widen_events(events: DataFrame) -> DataFrame:
    """``events`` with the columns of ``WIDE_SCHEMA`` read from ``raw_data``, in place of any they have.

    Columns that a platform doesn't send are NULL, and so are those of payloads that are no JSON object.
    """
    ensure_job_settings(events.sparkSession)
    own = [c for c in events.columns if c not in WIDE_SCHEMA.names]
    parsed = events.select(*own, J.parse(F.col("raw_data")).alias("_v"))
    parsed = parsed.select(*own, F.when(J.is_object(F.col("_v")), F.col("_v")).alias("_v"), J.node(F.col("_v"), "data").alias("_data"))
    data = F.when((F.col("platform") == "cakto") & J.is_nonempty_object(F.col("_data")), F.col("_data"))
    rooted = parsed.select(*own, F.coalesce(data, F.col("_v")).alias("_root"))
    read = {c: {p: paths[c] for p, paths in TEXT_PATHS.items() if c in paths} for c in WIDE_SCHEMA.names}
    columns = {c: _by_platform(paths, J.text) for c, paths in read.items() if paths}
    cakto = (F.col("platform") == "cakto") & F.col("_root").isNotNull()
    columns |= {
        "paid_at": wall_clock(_by_platform(PAID, J.text)),
        "installments": _by_platform(INSTALLMENTS, _whole),
        "base_amount": F.when(cakto, _money(J.node(F.col("_root"), "baseAmount"))),
        "discount": F.when(cakto, _money(J.node(F.col("_root"), "discount"))),
    }
    return rooted.select(*own, *[columns[f.name].cast(f.dataType).alias(f.name) for f in WIDE_SCHEMA])
