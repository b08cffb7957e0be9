"""Body checks, masked secrets and further payload columns on payloads made up for these tests."""

import datetime as dt
import json
from decimal import Decimal

from vendalake.operators.normalize import Credentials, accepted, assess, canonical, rejects, verify_tokens
from vendalake.operators.widen import widen_events
from vendalake.schema import DELIVERY_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, WIDE_SCHEMA
from vendalake.sources import eventstore

AT = dt.datetime(2025, 5, 1, 9)
CREDS = Credentials(signing={}, url_token=None, payload_secret="made-up")


def cakto(spark, bodies):
    return spark.createDataFrame([(i, "cakto", AT, b, None, None) for i, b in enumerate(bodies)], DELIVERY_SCHEMA)


def test_text_behind_an_object_is_malformed(spark):
    bodies = ['{"secret":"made-up"},"end of payload"]}', '{"secret":"made-up"}', '{"secret":"made-up"} {}', '{"secret":"made-up"},1,{}']
    landed = cakto(spark, bodies)
    assert {r.delivery_id: r.reason for r in rejects(assess(landed, CREDS)).collect()} == dict.fromkeys([0, 2, 3], "malformed_json")
    assert {r.delivery_id: r.secret_ok for r in verify_tokens(landed, CREDS).collect()} == {0: False, 1: True, 2: False, 3: False}


def test_only_the_top_level_secret_is_masked(spark):
    open_creds = Credentials(signing={}, url_token=None, payload_secret=None)
    bodies = [
        '{"secret": "a\\"b", "x": 1}', '{"data": {"secret": "inner", "id": "t"}}', '{"data": {"secret": "inner", "id": "t"}, "secret": "outer"}',
        '{"secret": 12.5, "note": "é"}', '{"secret": {"a": ["b"]}}', '{"\\u0073ecret": "outer", "data": {"secret": "inner"}}', '{"kind": "secret"}',
    ]
    want = [{"secret": "***", "x": 1}, {"data": {"secret": "inner", "id": "t"}}, {"data": {"secret": "inner", "id": "t"}, "secret": "***"},
            {"secret": "***", "note": "é"}, {"secret": "***"}, {"secret": "***", "data": {"secret": "inner"}}, {"kind": "secret"}]
    got = canonical(accepted(assess(cakto(spark, bodies), open_creds))).collect()
    assert {r.id: json.loads(r.raw_data) for r in got} == dict(enumerate(want))


PAYLOADS = [
    ("kirvano", {"customer": {"phone_number": "+55 11"}, "products": [{"offer_id": 7, "offer_name": " Offer "}, {"offer_name": "bump"}],
                 "utm": {"utm_campaign": "c", "utm_term": "", "utm_content": None}},
     {"customer_phone": "+55 11", "offer_id": "7", "offer_name": " Offer ", "utm_campaign": "c", "utm_term": ""}),
    ("braip", {"customer": {"phone": 119}, "transaction": {"installments": "12", "paid_at": "2025-04-01 10:11:12"}, "utm_campaign": "x"},
     {"customer_phone": "119", "installments": 12, "paid_at": dt.datetime(2025, 4, 1, 10, 11, 12), "utm_campaign": "x"}),
    ("cakto", {"data": {"customer": {"phone": "1"}, "offer": {"id": "o", "name": "n"}, "paymentMethodName": "Pix", "installments": 3, "reason": "r",
                        "refund_reason": "late", "baseAmount": "10.005", "discount": 1e9, "paidAt": "2025-04-01T10:11:12.5Z"}, "reason": "outside"},
     {"customer_phone": "1", "offer_id": "o", "offer_name": "n", "payment_method_name": "Pix", "installments": 3, "reason": "r",
      "refund_reason": "late", "base_amount": Decimal("10.00"), "paid_at": dt.datetime(2025, 4, 1, 10, 11, 12, 500000)}),
    ("cakto", {"data": {}, "installments": 2.5, "customer": "text", "baseAmount": "many"}, {"base_amount": Decimal("0.00"), "discount": Decimal("0.00")}),
    ("Cakto", {"reason": "r"}, {}), ("hubla", {"customer": {"phone": "1"}}, {}), ("braip", [1], {}),
]


def stored(spark, payloads):
    rows = [{"id": i, "platform": p, "raw_data": json.dumps(x), "created_at": AT} for i, (p, x, _) in enumerate(payloads)]
    rows.append({"id": len(rows), "platform": "cakto", "raw_data": None, "created_at": AT})
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)


def values(df):
    return {r.id: {k: v for k, v in r.asDict().items() if k in WIDE_SCHEMA.names and v is not None} for r in df.collect()}


def test_payload_columns(spark):
    wide = widen_events(stored(spark, PAYLOADS))
    assert wide.columns == [*EVENT_COLUMNS, *WIDE_SCHEMA.names]
    assert values(wide) == {**{i: want for i, (_, _, want) in enumerate(PAYLOADS)}, len(PAYLOADS): {}}
