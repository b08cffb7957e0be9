"""Authentication, quarantine and normalisation of raw webhook deliveries.

One pass over the deliveries computes, for every row, the authentication
verdicts, the first reject reason (if any) and the canonical fields of its
platform's dialect. Accepted rows become canonical events; the rest become
rejects. Everything is a narrow projection (no shuffle): the body is parsed
once into a VARIANT, the JSON nodes each dialect reads are extracted once, and
their JSON types are computed once, in separate projection stages so each
stage stays small enough for whole-stage code generation.

Dialects (paths from the payload root unless noted):

* kirvano: first element of ``products`` is the main product; Brazilian price text.
* hubla: ``version`` 2.0.0 reads ``user``/``payer``/``subscription``/``invoice``
  blocks (first present block wins); 1.0.0 or no version reads the flat
  ``event`` object; any other version keeps only identifiers.
* braip: nested blocks with flat fallbacks; the amount depends on its JSON type.
* cakto: fields under ``data`` when it is a non-empty object, else the root;
  the amount is derived from ``amount``, ``baseAmount - discount`` or ``total``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalake.functions import jsonpath as J
from vendalake.functions import money as M
from vendalake.functions.crypto import hmac_sha256_hex
from vendalake.functions.taxonomy import PLATFORMS
from vendalake.schema import EVENT_COLUMNS, TEXT_LIMITS
from vendalake.session import ensure_job_settings

SIGNED_PLATFORMS = ["kirvano", "hubla", "braip"]

# A numeric braip amount above this is taken to be in cents (1000 stays 1000.00, 1001 becomes 10.01).
BRAIP_CENTS_ABOVE = 1000

# Reject reasons, in the order they are tested (first match wins).
REASONS = [
    "unknown_platform", "bad_signature", "bad_token", "malformed_json",
    "bad_secret", "bad_shape", "out_of_range",
]


@dataclass(frozen=True)
class Credentials:
    """Per-platform webhook credentials (a fixed, tiny configuration table)."""

    signing: dict[str, str | None]
    url_token: str | None
    payload_secret: str | None

    @classmethod
    def from_rows(cls, rows) -> "Credentials":
        by = {r["platform"]: r for r in rows}
        cakto = by.get("cakto")
        return cls(
            signing={p: (by[p]["signing_secret"] if p in by else None) for p in SIGNED_PLATFORMS},
            url_token=cakto["url_token"] if cakto else None,
            payload_secret=cakto["payload_secret"] if cakto else None,
        )

    @classmethod
    def from_table(cls, secrets: DataFrame) -> "Credentials":
        """Collect the credentials of the known platforms; other rows of the table are not read."""
        return cls.from_rows(secrets.filter(F.col("platform").isin(*SIGNED_PLATFORMS, "cakto")).distinct().collect())


# JSON nodes each dialect reads: (column, base, keys). Base "v" is the payload
# root, "d" cakto's field root (``data`` when non-empty, else the root).
NODES: dict[str, list[tuple[str, str, tuple]]] = {
    "kirvano": [
        ("k_event", "v", ("event",)),
        ("k_checkout_id", "v", ("checkout_id",)),
        ("k_sale_id", "v", ("sale_id",)),
        ("k_customer", "v", ("customer",)),
        ("k_cust_email", "v", ("customer", "email")),
        ("k_cust_name", "v", ("customer", "name")),
        ("k_cust_document", "v", ("customer", "document")),
        ("k_cust_phone", "v", ("customer", "phone_number")),
        ("k_payment", "v", ("payment",)),
        ("k_utm", "v", ("utm",)),
        ("k_utm_source", "v", ("utm", "utm_source")),
        ("k_utm_medium", "v", ("utm", "utm_medium")),
        ("k_utm_campaign", "v", ("utm", "utm_campaign")),
        ("k_products", "v", ("products",)),
        ("k_prod_id", "v", ("products", 0, "id")),
        ("k_prod_name", "v", ("products", 0, "name")),
        ("k_offer_id", "v", ("products", 0, "offer_id")),
        ("k_offer_name", "v", ("products", 0, "offer_name")),
        ("k_total_price", "v", ("total_price",)),
        ("k_payment_method", "v", ("payment_method",)),
        ("k_status", "v", ("status",)),
        ("k_created_at", "v", ("created_at",)),
    ],
    "hubla": [
        ("h_type", "v", ("type",)),
        ("h_id", "v", ("id",)),
        ("h_version", "v", ("version",)),
        ("h_event", "v", ("event",)),
        ("h_user_email", "v", ("event", "userEmail")),
        ("h_user_name", "v", ("event", "userName")),
        ("h_user_document", "v", ("event", "userDocument")),
        ("h_user_phone", "v", ("event", "userPhone")),
        ("h_group_id", "v", ("event", "groupId")),
        ("h_group_name", "v", ("event", "groupName")),
        ("h_transaction_id", "v", ("event", "transactionId")),
        ("h_total_amount", "v", ("event", "totalAmount")),
        ("h_payment_method", "v", ("event", "paymentMethod")),
        ("h_utm_source", "v", ("event", "utm", "source")),
        ("h_utm_medium", "v", ("event", "utm", "medium")),
        ("h_sub", "v", ("event", "subscription")),
        ("h_sub_id", "v", ("event", "subscription", "id")),
        ("h_sub_pm", "v", ("event", "subscription", "paymentMethod")),
        ("h_sub_status", "v", ("event", "subscription", "status")),
        ("h_sub_payer", "v", ("event", "subscription", "payer")),
        ("h_sub_payer_email", "v", ("event", "subscription", "payer", "email")),
        ("h_sub_payer_first", "v", ("event", "subscription", "payer", "firstName")),
        ("h_sub_payer_last", "v", ("event", "subscription", "payer", "lastName")),
        ("h_payer", "v", ("event", "payer")),
        ("h_payer_email", "v", ("event", "payer", "email")),
        ("h_payer_first", "v", ("event", "payer", "firstName")),
        ("h_payer_last", "v", ("event", "payer", "lastName")),
        ("h_payer_document", "v", ("event", "payer", "document")),
        ("h_user", "v", ("event", "user")),
        ("h_user2_email", "v", ("event", "user", "email")),
        ("h_user2_first", "v", ("event", "user", "firstName")),
        ("h_user2_last", "v", ("event", "user", "lastName")),
        ("h_user2_document", "v", ("event", "user", "document")),
        ("h_invoice", "v", ("event", "invoice")),
        ("h_inv_id", "v", ("event", "invoice", "id")),
        ("h_inv_pm", "v", ("event", "invoice", "paymentMethod")),
        ("h_inv_status", "v", ("event", "invoice", "status")),
        ("h_inv_currency", "v", ("event", "invoice", "currency")),
        ("h_inv_amount", "v", ("event", "invoice", "amount")),
        ("h_total_cents", "v", ("event", "invoice", "amount", "totalCents")),
        ("h_product", "v", ("event", "product")),
        ("h_prod_id", "v", ("event", "product", "id")),
        ("h_prod_name", "v", ("event", "product", "name")),
    ],
    "braip": [
        ("b_event", "v", ("event",)),
        ("b_type", "v", ("type",)),
        ("b_tx", "v", ("transaction",)),
        ("b_tx_id", "v", ("transaction", "id")),
        ("b_transaction_id", "v", ("transaction_id",)),
        ("b_customer", "v", ("customer",)),
        ("b_cust_email", "v", ("customer", "email")),
        ("b_customer_email", "v", ("customer_email",)),
        ("b_cust_name", "v", ("customer", "name")),
        ("b_customer_name", "v", ("customer_name",)),
        ("b_cust_document", "v", ("customer", "document")),
        ("b_cust_cpf", "v", ("customer", "cpf")),
        ("b_cust_phone", "v", ("customer", "phone")),
        ("b_product", "v", ("product",)),
        ("b_prod_name", "v", ("product", "name")),
        ("b_product_name", "v", ("product_name",)),
        ("b_prod_id", "v", ("product", "id")),
        ("b_product_id", "v", ("product_id",)),
        ("b_tx_pm", "v", ("transaction", "payment_method")),
        ("b_pm", "v", ("payment_method",)),
        ("b_tx_status", "v", ("transaction", "status")),
        ("b_status", "v", ("status",)),
        ("b_tx_value", "v", ("transaction", "value")),
        ("b_tx_installments", "v", ("transaction", "installments")),
        ("b_tx_created", "v", ("transaction", "created_at")),
        ("b_created", "v", ("created_at",)),
        ("b_tx_paid", "v", ("transaction", "paid_at")),
        ("b_currency", "v", ("currency",)),
        ("b_affiliate", "v", ("affiliate",)),
        ("b_aff_comm", "v", ("affiliate", "commission_amount")),
        ("b_aff_email", "v", ("affiliate", "email")),
        ("b_utm_source", "v", ("utm_source",)),
        ("b_utm_medium", "v", ("utm_medium",)),
        ("b_utm_campaign", "v", ("utm_campaign",)),
        ("b_sales_link", "v", ("sales_link",)),
        ("b_att_name", "v", ("attendant_name",)),
        ("b_att_email", "v", ("attendant_email",)),
    ],
    "cakto": [
        ("c_event", "v", ("event",)),
        ("c_type", "v", ("type",)),
        ("c_event_type", "v", ("event_type",)),
        ("c_secret", "v", ("secret",)),
        ("c_id", "d", ("id",)),
        ("c_transaction_id", "d", ("transaction_id",)),
        ("c_customer", "d", ("customer",)),
        ("c_cust_email", "d", ("customer", "email")),
        ("c_email", "d", ("email",)),
        ("c_cust_name", "d", ("customer", "name")),
        ("c_customer_name", "d", ("customer_name",)),
        ("c_cust_docnumber", "d", ("customer", "docNumber")),
        ("c_cust_document", "d", ("customer", "document")),
        ("c_document", "d", ("document",)),
        ("c_cust_phone", "d", ("customer", "phone")),
        ("c_product", "d", ("product",)),
        ("c_prod_name", "d", ("product", "name")),
        ("c_product_name", "d", ("product_name",)),
        ("c_prod_id", "d", ("product", "id")),
        ("c_product_id", "d", ("product_id",)),
        ("c_pm", "d", ("paymentMethod",)),
        ("c_payment_method", "d", ("payment_method",)),
        ("c_payment_type", "d", ("payment_type",)),
        ("c_pm_name", "d", ("paymentMethodName",)),
        ("c_installments", "d", ("installments",)),
        ("c_status", "d", ("status",)),
        ("c_currency", "d", ("currency",)),
        ("c_amount", "d", ("amount",)),
        ("c_base", "d", ("baseAmount",)),
        ("c_discount", "d", ("discount",)),
        ("c_total", "d", ("total",)),
        ("c_commissions", "d", ("commissions",)),
        ("c_comm0_total", "d", ("commissions", 0, "totalAmount")),
        ("c_comm0_user", "d", ("commissions", 0, "user")),
        ("c_commission_amount", "d", ("commission_amount",)),
        ("c_commission", "d", ("commission",)),
        ("c_affiliate", "d", ("affiliate",)),
        ("c_affiliate_email", "d", ("affiliate_email",)),
        ("c_checkout_url", "d", ("checkoutUrl",)),
        ("c_sales_link", "d", ("sales_link",)),
        ("c_offer", "d", ("offer",)),
        ("c_offer_id", "d", ("offer", "id")),
        ("c_offer_name", "d", ("offer", "name")),
        ("c_card", "d", ("card",)),
        ("c_boleto", "d", ("boleto",)),
        ("c_pix", "d", ("pix",)),
        ("c_picpay", "d", ("picpay",)),
        ("c_utm_source", "d", ("utm_source",)),
        ("c_utm_medium", "d", ("utm_medium",)),
        ("c_att_name", "d", ("attendant_name",)),
        ("c_att_email", "d", ("attendant_email",)),
        ("c_created_at", "d", ("createdAt",)),
        ("c_created_at2", "d", ("created_at",)),
        ("c_paid_at", "d", ("paidAt",)),
        ("c_reason", "d", ("reason",)),
        ("c_refund_reason", "d", ("refund_reason",)),
    ],
}

# Canonical text fields and money fields produced by every dialect.
TEXT_FIELDS = [
    "event_type", "webhook_id", "customer_email", "customer_name", "customer_document",
    "product_name", "product_id", "transaction_id", "currency", "payment_method", "status",
    "affiliate_email", "utm_source", "utm_medium", "sales_link", "attendant_name", "attendant_email",
]
MONEY_FIELDS = ["amount", "commission_amount"]

# Extra fields kept by the wide records (dropped by conform_events).
WIDE_FIELDS = [
    "customer_phone", "offer_id", "offer_name", "utm_campaign", "installments",
    "payment_method_name", "reason", "refund_reason", "source_created_at", "paid_at",
    "products_count", "commissions_count",
]


class Nodes:
    """Accessors over the staged node columns: value, JSON type and truthiness.

    It records which nodes need a JSON type or a truthiness test, so the
    staging computes those columns only for nodes that use them, and reuses
    the column objects it hands out (each one costs a call into the JVM).
    """

    def __init__(self) -> None:
        self.need_obj: set[str] = set()
        self.need_present: set[str] = set()
        self.need_var: set[str] = set()
        self.need_text: set[str] = set()
        self.need_kind: set[str] = set()
        self.need_truth: set[str] = set()
        self.need_number: set[str] = set()
        self._cols: dict[tuple[str, str], Column] = {}

    def _col(self, kind: str, name: str, make) -> Column:
        key = (kind, name)
        if key not in self._cols:
            self._cols[key] = make()
        return self._cols[key]

    def v(self, name: str) -> Column:
        self.need_var.add(name)
        return self._col("v", name, lambda: F.col(name))

    def k(self, name: str) -> Column:
        self.need_var.add(name)
        self.need_kind.add(name)
        return self._col("k", name, lambda: F.col(f"{name}__k"))

    def present(self, name: str) -> Column:
        """The key exists (even holding null)."""
        self.need_present.add(name)
        return self._col("p", name, lambda: F.col(f"{name}__p"))

    def null(self, name: str) -> Column:
        return self._col("null", name, lambda: self.k(name) == F.lit("VOID"))

    def obj(self, name: str) -> Column:
        """The value is a JSON object (tested without copying or describing it)."""
        self.need_obj.add(name)
        return self._col("o", name, lambda: F.col(f"{name}__o"))

    def arr(self, name: str) -> Column:
        return self._col("arr", name, lambda: F.coalesce(self.k(name).startswith("ARRAY"), F.lit(False)))

    def string(self, name: str) -> Column:
        return self._col("str", name, lambda: F.coalesce(self.k(name) == F.lit("STRING"), F.lit(False)))

    def truthy(self, name: str) -> Column:
        self.need_var.add(name)
        self.need_kind.add(name)
        self.need_truth.add(name)
        return self._col("t", name, lambda: F.coalesce(F.col(f"{name}__t"), F.lit(False)))

    def text(self, name: str) -> Column:
        """The node as text, extracted straight from the payload (no VARIANT copy)."""
        self.need_text.add(name)
        return self._col("s", name, lambda: F.col(f"{name}__s"))

    def bad_block(self, name: str) -> Column:
        return self._col("bad", name, lambda: self.present(name) & ~self.obj(name))

    def or_text(self, *names: str, default: str | None = None) -> Column:
        """``a or b or ...`` as text; with ``default`` the literal is the last operand."""
        def make() -> Column:
            if default is not None:
                return F.coalesce(*[F.when(self.truthy(n), self.text(n)) for n in names], F.lit(default))
            *head, last = names
            return F.coalesce(*[F.when(self.truthy(n), self.text(n)) for n in head], self.text(last))

        return self._col("or", "|".join(names) + f"|{default}", make)

    def number(self, name: str) -> tuple[Column, Column]:
        """(exact, double) of a numeric node, from the numbers stage."""
        self.need_var.add(name)
        self.need_kind.add(name)
        self.need_number.add(name)
        return (self._col("nd", name, lambda: F.col(f"{name}__nd")),
                self._col("nf", name, lambda: F.col(f"{name}__nf")))


N = Nodes()


def _when_wide(wide: bool, make) -> dict[str, Column]:
    """Extra fields of the wide records, built only when they are asked for."""
    return make() if wide else {}


def _money(prefix: str, dec: Column, dbl: Column) -> dict[str, Column]:
    """Raw (exact, double) money of a dialect; rounding and range checks run in a later stage."""
    return {f"_{prefix}_dec": dec, f"_{prefix}_dbl": dbl}


def _kirvano(wide: bool = True, thousands: bool = False) -> dict[str, Column]:
    price = M.brl_clean(N.text("k_total_price"))
    if thousands:
        # Only JSON text carries separators; a JSON number keeps its decimal point.
        price = F.when(N.string("k_total_price"), M.brl_clean(N.text("k_total_price"), thousands=True)).otherwise(price)
    dec, dbl = M.text_number(price)
    use = N.truthy("k_total_price")
    products_bad = N.present("k_products") & (N.null("k_products") | (N.truthy("k_products") & ~N.arr("k_products")))
    return {
        "event_type": F.when(N.present("k_event"), N.text("k_event")).otherwise(F.lit("webhook_received")),
        "webhook_id": N.text("k_checkout_id"),
        "transaction_id": N.text("k_sale_id"),
        "customer_email": N.text("k_cust_email"),
        "customer_name": N.text("k_cust_name"),
        "customer_document": N.text("k_cust_document"),
        "product_id": N.text("k_prod_id"),
        "product_name": N.text("k_prod_name"),
        **_money("amount", F.when(use, dec), F.when(use, dbl)),
        "currency": F.lit("BRL"),
        "payment_method": N.text("k_payment_method"),
        "status": N.text("k_status"),
        "utm_source": N.text("k_utm_source"),
        "utm_medium": N.text("k_utm_medium"),
        "products_count": F.coalesce(J.array_len(N.v("k_products")), F.lit(0)),
        "_bad_shape": N.bad_block("k_customer") | N.bad_block("k_payment") | N.bad_block("k_utm") | products_bad,
        **_when_wide(wide, lambda: {
            "customer_phone": N.text("k_cust_phone"),
            "offer_id": N.text("k_offer_id"),
            "offer_name": N.text("k_offer_name"),
            "utm_campaign": N.text("k_utm_campaign"),
            "source_created_at": N.text("k_created_at"),
        }),
    }


def _hubla_version() -> Column:
    """v2 for version exactly "2.0.0", v1 for "1.0.0" or no version, else other."""
    ver = N.text("h_version")
    is_str = N.string("h_version")
    return (
        F.when(is_str & (ver == "2.0.0"), F.lit("v2"))
        .when(~N.present("h_version") | (is_str & (ver == "1.0.0")), F.lit("v1"))
        .otherwise(F.lit("other"))
    )


def _name_of(first: str, last: str) -> Column:
    joined = F.concat(F.coalesce(N.text(first), F.lit("")), F.lit(" "), F.coalesce(N.text(last), F.lit("")))
    return J.strip(joined)


def _hubla(wide: bool = True, thousands: bool = False) -> dict[str, Column]:
    version = F.col("hubla_version")
    v1, v2 = version == "v1", version == "v2"
    sub_payer, payer, user = N.present("h_sub_payer"), N.present("h_payer"), N.present("h_user")
    sub, invoice = N.present("h_sub"), N.present("h_invoice")
    email = (F.when(sub_payer, N.text("h_sub_payer_email")).when(payer, N.text("h_payer_email"))
             .when(user, N.text("h_user2_email")))
    name = (F.when(sub_payer, _name_of("h_sub_payer_first", "h_sub_payer_last"))
            .when(payer, _name_of("h_payer_first", "h_payer_last"))
            .when(user, _name_of("h_user2_first", "h_user2_last")))
    document = F.when(payer, N.text("h_payer_document")).when(user, N.text("h_user2_document"))
    tc_dec, tc_dbl = N.number("h_total_cents")
    tc_numeric = N.k("h_total_cents").isin(J.NUMERIC_KINDS) | N.k("h_total_cents").startswith("DECIMAL")
    use_cents = N.obj("h_inv_amount") & F.coalesce(tc_numeric, F.lit(False)) & (tc_dbl != 0)
    v2_dec = F.when(use_cents, tc_dec / 100)
    v2_dbl = F.when(use_cents, tc_dbl / 100)
    v1_dec, v1_dbl = N.number("h_total_amount")

    def pick(v1_expr: Column, v2_expr: Column | None = None) -> Column:
        out = F.when(v1, v1_expr)
        return out.when(v2, v2_expr) if v2_expr is not None else out

    tc_text_bad = N.string("h_total_cents") & (N.text("h_total_cents") != F.lit(""))
    return {
        "event_type": F.when(N.truthy("h_type"), N.text("h_type")).otherwise(F.lit("unknown")),
        "webhook_id": N.text("h_id"),
        "customer_email": pick(N.text("h_user_email"), email),
        "customer_name": pick(N.text("h_user_name"), name),
        "customer_document": pick(N.text("h_user_document"), document),
        "product_id": pick(N.text("h_group_id"), N.text("h_prod_id")),
        "product_name": pick(N.text("h_group_name"), N.text("h_prod_name")),
        "transaction_id": pick(
            N.text("h_transaction_id"),
            F.when(sub, N.text("h_sub_id")).when(invoice, N.text("h_inv_id")),
        ),
        **_money("amount", F.when(v2, v2_dec).when(v1, v1_dec), F.when(v2, v2_dbl).when(v1, v1_dbl)),
        "currency": F.when(v2 & N.present("h_inv_currency"), N.text("h_inv_currency")).otherwise(F.lit("BRL")),
        "payment_method": pick(
            N.text("h_payment_method"),
            F.when(sub, N.text("h_sub_pm")).when(invoice, N.text("h_inv_pm")),
        ),
        "status": F.when(v2, F.when(sub, N.text("h_sub_status")).when(invoice, N.text("h_inv_status"))),
        "utm_source": pick(N.text("h_utm_source")),
        "utm_medium": pick(N.text("h_utm_medium")),
        "_bad_shape": (
            N.string("h_event")
            | (v2 & N.obj("h_inv_amount") & tc_text_bad)
            | (~N.truthy("h_type") & N.obj("h_event") & (N.k("h_event") != F.lit("OBJECT<>")))
        ),
        **_when_wide(wide, lambda: {
            "customer_phone": pick(N.text("h_user_phone")),
        }),
    }


def _braip(wide: bool = True, thousands: bool = False) -> dict[str, Column]:
    value_k = N.k("b_tx_value")
    s_dec, s_dbl = M.text_number(M.brl_clean(N.text("b_tx_value"), drop_nbsp=False, thousands=thousands))
    n_dec = F.try_variant_get(N.v("b_tx_value"), "$", M.EXACT)
    n_dbl = F.try_variant_get(N.v("b_tx_value"), "$", "double")
    numeric = value_k.isin(J.NUMERIC_KINDS) | value_k.startswith("DECIMAL")
    cents = n_dbl > BRAIP_CENTS_ABOVE
    dec = F.when(value_k == "STRING", s_dec).when(numeric, F.when(cents, n_dec / 100).otherwise(n_dec))
    dbl = F.when(value_k == "STRING", s_dbl).when(numeric, F.when(cents, n_dbl / 100).otherwise(n_dbl))
    c_dec, c_dbl = N.number("b_aff_comm")
    tx_id = N.or_text("b_tx_id", "b_transaction_id")
    return {
        "event_type": N.or_text("b_event", "b_type", default="webhook"),
        "webhook_id": tx_id,
        "transaction_id": tx_id,
        "customer_email": N.or_text("b_cust_email", "b_customer_email"),
        "customer_name": N.or_text("b_cust_name", "b_customer_name"),
        "customer_document": N.or_text("b_cust_document", "b_cust_cpf"),
        "product_name": N.or_text("b_prod_name", "b_product_name"),
        "product_id": N.or_text("b_prod_id", "b_product_id"),
        "payment_method": N.or_text("b_tx_pm", "b_pm"),
        "status": N.or_text("b_tx_status", "b_status"),
        **_money("amount", dec, dbl),
        "currency": F.when(N.present("b_currency"), N.text("b_currency")).otherwise(F.lit("BRL")),
        **_money("commission", c_dec, c_dbl),
        "affiliate_email": N.text("b_aff_email"),
        "utm_source": N.text("b_utm_source"),
        "utm_medium": N.text("b_utm_medium"),
        "sales_link": N.text("b_sales_link"),
        "attendant_name": N.text("b_att_name"),
        "attendant_email": N.text("b_att_email"),
        "_bad_shape": N.bad_block("b_tx") | N.bad_block("b_customer") | N.bad_block("b_product") | N.bad_block("b_affiliate"),
        **_when_wide(wide, lambda: {
            "customer_phone": N.text("b_cust_phone"),
            "utm_campaign": N.text("b_utm_campaign"),
            "installments": N.text("b_tx_installments"),
            "source_created_at": N.or_text("b_tx_created", "b_created"),
            "paid_at": N.text("b_tx_paid"),
        }),
    }


def _cakto(wide: bool = True, thousands: bool = False) -> dict[str, Column]:
    def f(name: str) -> tuple[Column, Column]:
        dec, dbl = N.number(name)
        return F.coalesce(dec, F.lit(0).cast(M.EXACT)), F.coalesce(dbl, F.lit(0.0))

    amt_dec, amt_dbl = f("c_amount")
    base_dec, base_dbl = f("c_base")
    disc_dec, disc_dbl = f("c_discount")
    tot_dec, tot_dbl = f("c_total")
    given = N.present("c_amount") & ~N.null("c_amount")
    first_dec = F.when(given, amt_dec).when(base_dbl > 0, base_dec - disc_dec)
    first_dbl = F.when(given, amt_dbl).when(base_dbl > 0, base_dbl - disc_dbl)
    fallback = first_dbl.isNull() | (first_dbl == 0)
    comm = [f("c_comm0_total"), f("c_commission_amount"), f("c_commission")]
    comm_dec = F.coalesce(*[F.when(dbl != 0, dec) for dec, dbl in comm], F.lit(0).cast(M.EXACT))
    comm_dbl = F.coalesce(*[F.when(dbl != 0, dbl) for _, dbl in comm], F.lit(0.0))
    blocks = ["c_customer", "c_product", "c_offer", "c_card", "c_boleto", "c_pix", "c_picpay"]
    bad = F.col("cakto_data_bad")
    for b in blocks:
        bad = bad | N.bad_block(b)
    return {
        "event_type": N.or_text("c_event", "c_type", "c_event_type", default="webhook"),
        "webhook_id": N.text("c_id"),
        "transaction_id": N.or_text("c_id", "c_transaction_id"),
        "customer_email": N.or_text("c_cust_email", "c_email"),
        "customer_name": N.or_text("c_cust_name", "c_customer_name"),
        "customer_document": N.or_text("c_cust_docnumber", "c_cust_document", "c_document"),
        "product_name": N.or_text("c_prod_name", "c_product_name"),
        "product_id": N.or_text("c_prod_id", "c_product_id"),
        "payment_method": N.or_text("c_pm", "c_payment_method", "c_payment_type"),
        "status": N.text("c_status"),
        "currency": F.when(N.present("c_currency"), N.text("c_currency")).otherwise(F.lit("BRL")),
        **_money("amount", F.when(fallback, tot_dec).otherwise(first_dec), F.when(fallback, tot_dbl).otherwise(first_dbl)),
        **_money("commission", comm_dec, comm_dbl),
        "affiliate_email": N.or_text("c_affiliate", "c_comm0_user", "c_affiliate_email"),
        "sales_link": N.or_text("c_checkout_url", "c_sales_link"),
        "utm_source": N.text("c_utm_source"),
        "utm_medium": N.text("c_utm_medium"),
        "attendant_name": N.text("c_att_name"),
        "attendant_email": N.text("c_att_email"),
        "_bad_shape": bad,
        **_when_wide(wide, lambda: {
            "customer_phone": N.text("c_cust_phone"),
            "offer_id": N.text("c_offer_id"),
            "offer_name": N.text("c_offer_name"),
            "installments": N.text("c_installments"),
            "payment_method_name": N.text("c_pm_name"),
            "reason": N.text("c_reason"),
            "refund_reason": N.text("c_refund_reason"),
            "source_created_at": N.or_text("c_created_at", "c_created_at2"),
            "paid_at": N.text("c_paid_at"),
            "commissions_count": F.coalesce(J.array_len(N.v("c_commissions")), F.lit(0)),
        }),
    }


DIALECTS = {"kirvano": _kirvano, "hubla": _hubla, "braip": _braip, "cakto": _cakto}

_SECRET_FIELD = r'("secret"\s*:\s*)(?:"(?:[^"\\]|\\.)*"|[-+.\w]+)'


def mask_secret(platform: Column, body: Column, parsed: Column, is_object: Column, live: str | None = None) -> Column:
    """Cakto bodies with the value of the top-level key ``secret``, of whatever type, replaced by ``***``.

    The text stays as sent where the key occurs once. An object that has it elsewhere too is written anew from its
    parsed values. In a body that is no object every such field is masked, and bodies landed under any other
    platform text lose the configured secret ``live``.
    """
    other = F.replace(body, F.lit(json.dumps(live)), F.lit('"***"')) if live else body
    secret = J.node(parsed, "secret")
    replaced = F.regexp_replace(body, _SECRET_FIELD, '$1"***"')
    once = (F.length(F.replace(body, F.lit('"secret"'), F.lit(""))) == F.length(body) - 8) & body.rlike(r'"secret"\s*:\s*[^\s{\[]')
    escaped = body.rlike(r"\\u00[4-7]")  # a letter of a key may be written as its number
    anew = F.to_json(F.transform_values(
        F.try_variant_get(parsed, "$", "map<string,variant>"),
        lambda key, value: F.when(key == "secret", F.parse_json(F.lit('"***"'))).otherwise(value),
    ))
    masked = (
        F.when(~F.coalesce(is_object, F.lit(False)), replaced)
        .when(secret.isNull(), body)
        .when(once & ~escaped, replaced)
        .otherwise(anew)
    )
    return F.when(platform == "cakto", masked).otherwise(other)


def _signature_ok(creds: Credentials) -> Column:
    out = None
    for p in SIGNED_PLATFORMS:
        key = creds.signing.get(p)
        ok = F.lit(True) if key is None else F.coalesce(F.col("signature") == hmac_sha256_hex(F.col("body"), key), F.lit(False))
        out = F.when(F.col("platform") == p, ok) if out is None else out.when(F.col("platform") == p, ok)
    return out


def _token_ok(creds: Credentials) -> Column:
    if creds.url_token is None:
        return F.lit(True)
    return F.coalesce(F.col("token") == F.lit(creds.url_token), F.lit(False))


def _secret_ok(creds: Credentials) -> Column:
    if creds.payload_secret is None:
        return F.lit(True)
    return F.coalesce(N.string("c_secret") & (N.text("c_secret") == F.lit(creds.payload_secret)), F.lit(False))


def _is_object_body() -> Column:
    """The body is one JSON object (and nothing after it)."""
    trimmed = F.btrim(F.col("body"), F.lit(" \t\n\r"))
    return F.col("v").isNotNull() & trimmed.startswith("{") & trimmed.endswith("}")


_BASE = ["delivery_id", "platform", "received_at", "body", "signature", "token"]

_NUMERIC_SQL = " OR ".join([f"{{k}} = '{t}'" for t in J.NUMERIC_KINDS] + ["startswith({k}, 'DECIMAL')"])


class SqlStage(list):
    """A projection stage given as SQL expression text."""


def _truthy_sql(name: str) -> str:
    """SQL text of ``J.truthy_of`` for node column ``name`` and its type column."""
    x, k = f"`{name}`", f"`{name}__k`"
    return (
        f"coalesce(CASE WHEN {x} IS NULL OR {k} = 'VOID' THEN false "
        f"WHEN {k} = 'STRING' THEN try_variant_get({x}, '$', 'string') <> '' "
        f"WHEN {k} = 'BOOLEAN' THEN try_variant_get({x}, '$', 'boolean') "
        f"WHEN {_NUMERIC_SQL.format(k=k)} THEN try_variant_get({x}, '$', 'double') <> 0 "
        f"WHEN startswith({k}, 'ARRAY') THEN coalesce(array_size(try_variant_get({x}, '$', 'array<variant>')), 0) > 0 "
        f"WHEN startswith({k}, 'OBJECT') THEN {k} <> 'OBJECT<>' "
        f"ELSE true END, false)"
    )
_STAGE_CACHE: dict[tuple, list[list[Column]]] = {}


def _stage_columns(creds: Credentials, wide: bool, thousands: bool, platforms: tuple[str, ...]) -> list[list[Column]]:
    """The column lists of the assessment stages for deliveries of ``platforms`` (built once per session and credentials).

    Building these expressions takes thousands of calls into the JVM, so they
    are reused by every assessment of the session (streaming micro-batches
    included).
    """
    platform = F.col("platform")
    base = _BASE
    data = J.node(F.col("v"), "data")
    data_k = J.kind(data)
    data_truthy = J.truthy_of(data, data_k)
    rooted = [
        *base,
        "v",
        mask_secret(platform, F.col("body"), F.col("v"), _is_object_body(), creds.payload_secret).alias("raw_data"),
        _is_object_body().alias("is_object"),
        ((platform == "cakto") & F.coalesce(data_truthy, F.lit(False))).alias("under_data"),
        F.when(
            platform == "cakto",
            F.coalesce(data_truthy & ~data_k.startswith("OBJECT"), F.lit(False)),
        ).alias("cakto_data_bad"),
    ]
    names = [name for p in platforms for name, _, _ in NODES[p]]
    # Build the dialect expressions first: they record which nodes need a type
    # or a truthiness column, so the stages below compute only those.
    N.__init__()
    fields = {p: DIALECTS[p](wide, thousands) for p in platforms}
    version = _hubla_version() if "hubla" in platforms else F.lit(None).cast("string")
    secret_ok = _secret_ok(creds) if "cakto" in platforms else F.lit(None).cast("boolean")
    # The three node stages are SQL text: one call into the JVM per stage
    # instead of several per column.
    node_sql = []

    def get(root: str, keys: tuple, target: str) -> str:
        # Cakto fields live under ``data`` when it is a non-empty object, else at the root.
        direct = f"try_variant_get(v, \"{J.path_of(*keys)}\", '{target}')"
        if root == "v":
            return direct
        nested = f"try_variant_get(v, \"{J.path_of('data', *keys)}\", '{target}')"
        return f"CASE WHEN under_data THEN {nested} ELSE {direct} END"

    for plat in platforms:
        for name, root, keys in NODES[plat]:
            is_obj = f"{get(root, keys, 'struct<>')} IS NOT NULL"
            if name in N.need_obj:
                node_sql.append(f"coalesce(platform = '{plat}' AND {is_obj}, false) AS `{name}__o`")
            if name in N.need_present:
                # An object is present; anything else is extracted (small) to tell absent from present.
                present = f"({is_obj} OR {get(root, keys, 'variant')} IS NOT NULL)"
                node_sql.append(f"coalesce(platform = '{plat}' AND {present}, false) AS `{name}__p`")
            if name in N.need_var:
                node_sql.append(f"CASE WHEN platform = '{plat}' THEN {get(root, keys, 'variant')} END AS `{name}`")
            if name in N.need_text:
                node_sql.append(f"CASE WHEN platform = '{plat}' THEN {get(root, keys, 'string')} END AS `{name}__s`")
    nodes = SqlStage([*base, "raw_data", "is_object", "cakto_data_bad", *node_sql])
    kinds = SqlStage(["*", *[f"schema_of_variant(`{n}`) AS `{n}__k`" for n in names if n in N.need_kind]])
    truth_sql = SqlStage(["*", *[f"{_truthy_sql(n)} AS `{n}__t`" for n in names if n in N.need_truth]])
    truth = [
        "*",
        *[c.alias(f"{n}__n{t}") for n in names if n in N.need_number
          for t, c in zip("df", M.node_number(F.col(n), F.col(f"{n}__k")))],
        version.alias("hubla_version"),
    ]
    money_raw = ["_amount_dec", "_amount_dbl", "_commission_dec", "_commission_dbl"]
    all_fields = TEXT_FIELDS + ["products_count"] + ([f for f in WIDE_FIELDS if f != "products_count"] if wide else []) + ["_bad_shape"]

    def routed(field: str) -> Column:
        out = None
        for p in platforms:
            expr = fields[p].get(field)
            if expr is None:
                continue
            out = F.when(platform == p, expr) if out is None else out.when(platform == p, expr)
        if out is None:
            out = F.lit(None)
        if field.endswith("_dec"):
            return out.cast(M.EXACT)
        if field.endswith("_dbl"):
            return out.cast("double")
        if field == "_bad_shape":
            return out.cast("boolean")
        if field in ("products_count", "commissions_count"):
            return out.cast("int")
        return out.cast("string")

    # Raw money per platform, materialised once before rounding and range checks.
    money = ["*", *[routed(f).alias(f) for f in money_raw]]
    decided = [
        *base,
        "raw_data",
        "is_object",
        "hubla_version",
        _signature_ok(creds).alias("signature_ok"),
        F.when(platform == "cakto", _token_ok(creds)).alias("token_ok"),
        F.when(platform == "cakto", secret_ok).alias("secret_ok"),
        *[routed(f).alias(f) for f in all_fields],
        M.to_money(F.col("_amount_dec")).alias("amount"),
        M.to_money(F.col("_commission_dec")).alias("commission_amount"),
        (M.fits(F.col("_amount_dec"), F.col("_amount_dbl"))
         & M.fits(F.col("_commission_dec"), F.col("_commission_dbl"))).alias("_fits"),
    ]
    too_long = F.lit(False)
    for col, limit in TEXT_LIMITS.items():
        if limit is not None and col in TEXT_FIELDS:
            too_long = too_long | F.coalesce(F.length(F.col(col)) > limit, F.lit(False))
    reason = (
        F.when(~platform.isin(PLATFORMS) | platform.isNull(), F.lit("unknown_platform"))
        .when(platform.isin(SIGNED_PLATFORMS) & ~F.col("signature_ok"), F.lit("bad_signature"))
        .when((platform == "cakto") & ~F.col("token_ok"), F.lit("bad_token"))
        .when(~F.col("is_object"), F.lit("malformed_json"))
        .when((platform == "cakto") & ~F.col("secret_ok"), F.lit("bad_secret"))
        .when(F.coalesce(F.col("_bad_shape"), F.lit(False)), F.lit("bad_shape"))
        .when(too_long | ~F.coalesce(F.col("_fits"), F.lit(True)), F.lit("out_of_range"))
    )
    final = ["*", reason.alias("reject_reason")]
    return [rooted, nodes, kinds, truth_sql, truth, money, decided, final]


def assess(dl: DataFrame, creds: Credentials, materialize: bool = False, wide: bool = False,
           thousands: bool = False, platform: str | None = None) -> DataFrame:
    """Every delivery with its verdicts, first reject reason and canonical fields.

    Narrow stages only: parse, extract nodes, type them, decide. Input rows
    must already be distinct per delivery_id.

    ``thousands`` reads points that group the thousands of a Brazilian price text
    as such (``R$ 1.234,56`` is 1234.56); by default such prices are NULL and
    ``R$ 1.234`` is 1.23, as the stored history was read.

    ``wide`` adds the extra payload fields of the wide records (phone, offer,
    campaign, payment times, ...), which the canonical table does not keep.

    ``platform`` keeps the deliveries of one platform and reads its fields only.

    The result passes through a generator of one row each. The optimizer moves no
    filter on generated columns below it; otherwise it would copy the field
    expressions into every consumer's filter, evaluate them twice and generate
    methods too large to compile.

    With ``materialize`` the result is persisted instead (memory, then disk), for jobs
    that write both accepted events and rejects and should parse each body once. The
    caller unpersists it.
    """
    spark = dl.sparkSession
    ensure_job_settings(spark)
    platforms = (platform,) if platform else tuple(PLATFORMS)
    key = (
        spark.sparkContext.applicationId, wide, thousands, platforms, creds.url_token, creds.payload_secret, tuple(sorted(creds.signing.items())),
    )
    if key not in _STAGE_CACHE:
        _STAGE_CACHE[key] = _stage_columns(creds, wide, thousands, platforms)
    if platform:
        dl = dl.filter(F.col("platform") == platform)
    out = dl.select(*_BASE, J.parse(F.col("body")).alias("v"))
    for cols in _STAGE_CACHE[key]:
        out = out.selectExpr(*cols) if isinstance(cols, SqlStage) else out.select(*cols)
    if materialize:
        return out.persist(StorageLevel.MEMORY_AND_DISK)
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def accepted(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("reject_reason").isNull())


def canonical(assessed_ok: DataFrame) -> DataFrame:
    """Accepted rows in the 23 canonical columns (id = delivery_id, created_at = received_at)."""
    cols = {
        "id": F.col("delivery_id"),
        "created_at": F.col("received_at"),
        "raw_data": F.col("raw_data"),
        "platform": F.col("platform"),
    }
    return assessed_ok.select(*[(cols.get(c, F.col(c))).alias(c) for c in EVENT_COLUMNS])


def rejects(assessed: DataFrame) -> DataFrame:
    """Rejected deliveries with their reason; cakto secrets masked in the body."""
    return assessed.filter(F.col("reject_reason").isNotNull()).select(
        "delivery_id", "platform", "received_at", F.col("reject_reason").alias("reason"),
        F.col("raw_data").alias("body"),
    )


def verify_signatures(dl: DataFrame, creds: Credentials) -> DataFrame:
    """signature_ok for every delivery of a signing platform (kirvano, hubla, braip)."""
    return dl.filter(F.col("platform").isin(SIGNED_PLATFORMS)).select(
        "delivery_id", "platform", _signature_ok(creds).alias("signature_ok")
    )


def verify_tokens(dl: DataFrame, creds: Credentials) -> DataFrame:
    """token_ok and secret_ok for every cakto delivery."""
    ensure_job_settings(dl.sparkSession)
    cakto = dl.filter(F.col("platform") == "cakto")
    v = J.parse(F.col("body"))
    secret = J.node(v, "secret")
    if creds.payload_secret is None:
        secret_ok = F.lit(True)
    else:
        trimmed = F.btrim(F.col("body"), F.lit(" \t\n\r"))
        one_object = J.is_object(v) & trimmed.startswith("{") & trimmed.endswith("}")
        secret_ok = F.coalesce(
            one_object & J.is_string(secret) & (J.text(secret) == F.lit(creds.payload_secret)),
            F.lit(False),
        )
    return cakto.select("delivery_id", _token_ok(creds).alias("token_ok"), secret_ok.alias("secret_ok"))


# Per-dialect projections --------------------------------------------------------------

KIRVANO_COLUMNS = [
    "event_type", "webhook_id", "transaction_id", "customer_email", "customer_name",
    "customer_document", "product_id", "product_name", "amount", "currency", "payment_method",
    "status", "utm_source", "utm_medium", "products_count",
]
HUBLA_V1_COLUMNS = [
    "event_type", "webhook_id", "customer_email", "customer_name", "customer_document",
    "product_id", "product_name", "transaction_id", "amount", "currency", "payment_method",
    "status", "utm_source", "utm_medium",
]
HUBLA_V2_COLUMNS = [
    "event_type", "webhook_id", "customer_email", "customer_name", "customer_document",
    "transaction_id", "payment_method", "status", "currency", "amount", "product_id", "product_name",
]
BRAIP_COLUMNS = [
    "event_type", "webhook_id", "transaction_id", "customer_email", "customer_name",
    "customer_document", "product_name", "product_id", "payment_method", "status", "amount",
    "currency", "commission_amount", "affiliate_email", "utm_source", "utm_medium", "sales_link",
    "attendant_name", "attendant_email",
]
CAKTO_COLUMNS = [
    "event_type", "webhook_id", "transaction_id", "customer_email", "customer_name",
    "customer_document", "product_name", "product_id", "payment_method", "status", "currency",
    "amount", "commission_amount", "affiliate_email", "sales_link",
]


def dialect_rows(assessed: DataFrame, platform: str, columns: list[str], hubla_version: str | None = None) -> DataFrame:
    """Accepted rows of one dialect in that dialect's columns."""
    rows = accepted(assessed).filter(F.col("platform") == platform)
    if hubla_version == "v2":
        rows = rows.filter(F.col("hubla_version") == "v2")
    elif hubla_version == "v1":
        rows = rows.filter(F.col("hubla_version") != "v2")
    return rows.select("delivery_id", *columns)


def wide_records(assessed: DataFrame) -> DataFrame:
    """Accepted rows with every extracted field, canonical and extra (a wide record).

    Needs an assessment made with ``wide=True``.
    """
    ok = accepted(assessed)
    return ok.select(
        F.col("delivery_id").alias("id"), "platform",
        *TEXT_FIELDS, *MONEY_FIELDS, *WIDE_FIELDS,
        "raw_data", F.col("received_at").alias("created_at"),
    )


def conform_events(wide: DataFrame) -> DataFrame:
    """Project any wide record onto the 23 canonical columns.

    Text fields become text (objects as JSON), unparseable money becomes NULL,
    missing fields are NULL, and when ``raw_data`` is missing or not text the
    whole record is serialised into it.
    """
    types = dict(wide.dtypes)
    out = []
    for c in EVENT_COLUMNS:
        if c not in types:
            if c == "raw_data":
                out.append(F.to_json(F.struct(*[F.col(x) for x in wide.columns])).alias(c))
            else:
                out.append(F.lit(None).cast("bigint" if c == "id" else "timestamp_ntz" if c == "created_at" else "decimal(10,2)" if c in MONEY_FIELDS else "string").alias(c))
            continue
        t = types[c]
        col = F.col(c)
        if c in MONEY_FIELDS:
            col = col.try_cast("decimal(10,2)")
        elif c == "id":
            col = col.try_cast("bigint")
        elif c == "created_at":
            col = col.try_cast("timestamp_ntz")
        elif c == "raw_data" and t != "string":
            col = F.to_json(F.struct(*[F.col(x) for x in wide.columns]))
        elif t.startswith(("struct", "map", "array")):
            col = F.to_json(col)
        elif t == "variant":
            col = J.text(col)
        else:
            col = col.cast("string")
        out.append(col.alias(c))
    return wide.select(*out)
