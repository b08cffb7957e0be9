"""Table schemas: the canonical event table, deliveries, rejects, credentials."""

from __future__ import annotations

from pyspark.sql import types as T

# The canonical event table, 23 columns in table order.
EVENT_COLUMNS = [
    "id", "platform", "event_type", "webhook_id", "customer_email", "customer_name",
    "customer_document", "product_name", "product_id", "transaction_id", "amount",
    "currency", "payment_method", "status", "commission_amount", "affiliate_email",
    "utm_source", "utm_medium", "sales_link", "attendant_name", "attendant_email",
    "raw_data", "created_at",
]

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.LongType() if name == "id"
            else MONEY if name in ("amount", "commission_amount")
            else T.TimestampNTZType() if name == "created_at"
            else T.StringType(),
        )
        for name in EVENT_COLUMNS
    ]
)

# Further columns that the stored table may have, read from the payloads.
WIDE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("customer_phone", "offer_name", "offer_id", "utm_campaign", "utm_term", "utm_content")]
    + [T.StructField("paid_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in ("reason", "refund_reason")]
    + [T.StructField(c, MONEY) for c in ("base_amount", "discount")]
    + [T.StructField("payment_method_name", T.StringType()), T.StructField("installments", T.IntegerType())]
)

# Column length limits of the stored table (None: unlimited text).
TEXT_LIMITS = {
    "platform": 50,
    "event_type": 100,
    "webhook_id": 255,
    "customer_email": 255,
    "customer_name": 255,
    "customer_document": 50,
    "product_name": 255,
    "product_id": 100,
    "transaction_id": 255,
    "currency": 10,
    "payment_method": 100,
    "status": 50,
    "affiliate_email": 255,
    "utm_source": 255,
    "utm_medium": 255,
    "sales_link": None,
    "attendant_name": 255,
    "attendant_email": 255,
}

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("signature", T.StringType()),
        T.StructField("token", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SECRETS_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("signing_secret", T.StringType()),
        T.StructField("url_token", T.StringType()),
        T.StructField("payload_secret", T.StringType()),
    ]
)

BACKUP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("created_time", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)
