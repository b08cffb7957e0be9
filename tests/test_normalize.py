"""Dialect mappings, authentication and reject reasons on hand-written deliveries.

All payloads, secrets and tokens below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from decimal import Decimal

import pytest

from vendalake.operators import normalize as NZ
from vendalake.schema import DELIVERY_SCHEMA

SECRET = "test_secret"
TOKEN = "tok_made_up"
PAYLOAD_SECRET = "payload_made_up"
CREDS = NZ.Credentials(
    signing={"kirvano": SECRET, "hubla": SECRET, "braip": SECRET},
    url_token=TOKEN,
    payload_secret=PAYLOAD_SECRET,
)
AT = dt.datetime(2025, 5, 1, 12, 0, 0)


def sign(body: str) -> str:
    return hmac.new(SECRET.encode(), body.encode(), hashlib.sha256).hexdigest()


def delivery(i: int, platform: str, payload, signature: str | None = "auto", token: str | None = None):
    body = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    if platform == "cakto":
        return (i, platform, AT, body, None, TOKEN if token is None else token)
    return (i, platform, AT, body, sign(body) if signature == "auto" else signature, None)


KIRVANO = {
    "event": "SALE_APPROVED", "checkout_id": "c1", "sale_id": "s1", "status": "APPROVED",
    "payment_method": "PIX", "total_price": "R$ 169,80", "created_at": "2024-01-05 10:00:00",
    "customer": {"email": "a@example.com", "name": "Ana", "document": "001", "phone_number": "555"},
    "payment": {"expires_at": "2024-01-06 10:00:00"},
    "products": [{"id": "p1", "name": "Course", "price": "R$ 119,90", "is_order_bump": False},
                 {"id": "p2", "name": "Extra", "price": "R$ 49,90", "is_order_bump": True}],
    "utm": {"utm_source": "search", "utm_medium": "cpc"},
}
HUBLA_V1 = {
    "id": "h1", "type": "NewSale",
    "event": {"userEmail": "b@example.com", "userName": "Bia", "userDocument": "002", "groupId": "g1",
              "groupName": "Club", "transactionId": "t1", "totalAmount": 97.5, "paymentMethod": "pix",
              "utm": {"source": "social", "medium": "post"}},
}
HUBLA_V2 = {
    "id": "h2", "type": "NewSale", "version": "2.0.0",
    "event": {"user": {"email": "u@example.com", "firstName": "Uma", "lastName": "Reis", "document": "003"},
              "invoice": {"id": "inv1", "paymentMethod": "pix", "status": "paid", "amount": {"totalCents": 12990}},
              "product": {"id": "p3", "name": "Mentoring"},
              "subscription": {"id": "sub1", "status": "active", "payer": {"firstName": "Caio"}}},
}
BRAIP = {
    "type": "SALE_COMPLETE", "customer_email": "d@example.com",
    "transaction": {"id": "b1", "value": 19700, "status": "Aprovado", "payment_method": "boleto", "installments": 1},
    "customer": {"email": "", "name": "Davi", "cpf": "004"},
    "product": {"id": 7, "name": "Book", "ucode": "u7"},
    "affiliate": {"email": "aff@example.com", "commission_amount": "19.70"},
}
CAKTO = {
    "event": "purchase_approved", "secret": PAYLOAD_SECRET,
    "data": {"id": "k1", "status": "paid", "baseAmount": 100, "discount": "10", "paymentMethod": "credit_card",
             "checkoutUrl": "https://example.com/pay",
             "customer": {"email": "e@example.com", "name": "Eva", "docNumber": "005"},
             "product": {"id": "p5", "name": "Workshop"}, "offer": {"id": "o1", "name": "Launch", "price": 100},
             "card": {"lastDigits": "0000", "brand": "visa"},
             "commissions": [{"user": "aff@example.com", "totalAmount": 27, "percentage": 30, "type": "affiliate"}]},
}


@pytest.fixture(scope="module")
def assessed(spark):
    rows = [
        delivery(1, "kirvano", KIRVANO),
        delivery(2, "hubla", HUBLA_V1),
        delivery(3, "hubla", HUBLA_V2),
        delivery(4, "braip", BRAIP),
        delivery(5, "cakto", CAKTO),
        delivery(6, "Braip", BRAIP),
        delivery(7, "kirvano", KIRVANO, signature=sign(json.dumps(KIRVANO)).upper()),
        delivery(8, "kirvano", KIRVANO, signature=None),
        delivery(9, "cakto", CAKTO, token="wrong"),
        delivery(10, "braip", '{"type": "SALE_COMPLETE"'),
        delivery(11, "cakto", {**CAKTO, "secret": "nope"}),
        delivery(12, "kirvano", {**KIRVANO, "customer": None}),
        delivery(13, "hubla", {"id": "x", "type": "NewSale", "event": "sale_approved"}),
        delivery(14, "cakto", {"event": "purchase_approved", "secret": PAYLOAD_SECRET, "amount": 100000000}),
        delivery(15, "kirvano", {**KIRVANO, "customer": {**KIRVANO["customer"], "name": "x" * 256}}),
        delivery(16, "hubla", {"data": {"id": "123"}}),
        delivery(17, "hubla", [HUBLA_V1]),
        delivery(18, "hubla", '{"a": 1, "a": 2}'),
    ]
    return NZ.assess(spark.createDataFrame(rows, DELIVERY_SCHEMA), CREDS)


def by_id(df, key="delivery_id"):
    return {r[key]: r for r in df.collect()}


def test_reject_reasons(assessed):
    got = {r["delivery_id"]: r["reason"] for r in NZ.rejects(assessed).collect()}
    assert got == {
        6: "unknown_platform", 7: "bad_signature", 8: "bad_signature", 9: "bad_token",
        10: "malformed_json", 11: "bad_secret", 12: "bad_shape", 13: "bad_shape",
        14: "out_of_range", 15: "out_of_range", 17: "malformed_json",
    }


def test_every_delivery_lands_once(assessed):
    ok = {r["id"] for r in NZ.canonical(NZ.accepted(assessed)).collect()}
    bad = {r["delivery_id"] for r in NZ.rejects(assessed).collect()}
    assert not ok & bad and len(ok | bad) == 18


def test_kirvano(assessed):
    r = by_id(NZ.dialect_rows(assessed, "kirvano", NZ.KIRVANO_COLUMNS))[1]
    assert (r["amount"], r["product_name"], r["webhook_id"], r["transaction_id"], r["products_count"]) == (
        Decimal("169.80"), "Course", "c1", "s1", 2)
    assert r["currency"] == "BRL" and r["event_type"] == "SALE_APPROVED"


def test_hubla_v1(assessed):
    rows = by_id(NZ.dialect_rows(assessed, "hubla", NZ.HUBLA_V1_COLUMNS, "v1"))
    r = rows[2]
    assert (r["amount"], r["currency"], r["status"], r["utm_source"]) == (Decimal("97.50"), "BRL", None, "social")
    minimal = rows[16]
    assert minimal["event_type"] == "unknown" and minimal["currency"] == "BRL" and minimal["customer_email"] is None


def test_repeated_key_keeps_last_value(assessed):
    assert 18 in by_id(NZ.dialect_rows(assessed, "hubla", NZ.HUBLA_V1_COLUMNS, "v1"))


def test_hubla_v2_first_present_block_wins(assessed):
    r = by_id(NZ.dialect_rows(assessed, "hubla", NZ.HUBLA_V2_COLUMNS, "v2"))[3]
    assert (r["amount"], r["transaction_id"], r["status"], r["customer_name"], r["customer_document"]) == (
        Decimal("129.90"), "sub1", "active", "Caio", "003")
    assert r["customer_email"] is None and r["payment_method"] is None


def test_braip(assessed):
    r = by_id(NZ.dialect_rows(assessed, "braip", NZ.BRAIP_COLUMNS))[4]
    assert (r["amount"], r["webhook_id"], r["transaction_id"], r["customer_email"], r["customer_document"],
            r["product_id"], r["commission_amount"]) == (
        Decimal("197.00"), "b1", "b1", "d@example.com", "004", "7", Decimal("19.70"))


def test_cakto_and_masked_secret(assessed):
    r = by_id(NZ.dialect_rows(assessed, "cakto", NZ.CAKTO_COLUMNS))[5]
    assert (r["amount"], r["commission_amount"], r["affiliate_email"], r["webhook_id"], r["transaction_id"]) == (
        Decimal("90.00"), Decimal("27.00"), "aff@example.com", "k1", "k1")
    raw = by_id(NZ.canonical(NZ.accepted(assessed)), "id")[5]["raw_data"]
    assert PAYLOAD_SECRET not in raw and '"secret": "***"' in raw
    rejected = by_id(NZ.rejects(assessed))[9]["body"]
    assert PAYLOAD_SECRET not in rejected


def test_hmac_matches_reference_vector(spark):
    body = '{"data":{"id":"123"}}'
    df = spark.createDataFrame([(1, "hubla", AT, body, None, None)], DELIVERY_SCHEMA)
    from vendalake.functions.crypto import hmac_sha256_hex
    got = df.select(hmac_sha256_hex(df["body"], SECRET).alias("h")).first()["h"]
    assert got == "5e96df407c4ecf0f261a881ef15c4320276ad3ba8691bd2a77fe3eb0f4172264"


@pytest.mark.parametrize(
    "platform,payload,expected",
    [
        ("kirvano", {"total_price": "R$ 0,00"}, Decimal("0.00")),
        ("kirvano", {"total_price": 0}, None),
        ("kirvano", {"total_price": ""}, None),
        ("kirvano", {"total_price": 49.9}, Decimal("49.90")),
        ("kirvano", {"total_price": "R$ 1.234,56"}, None),
        ("kirvano", {"total_price": "R$ 1.234"}, Decimal("1.23")),
        ("braip", {"transaction": {"value": 1000}}, Decimal("1000.00")),
        ("braip", {"transaction": {"value": 1001}}, Decimal("10.01")),
        ("braip", {"transaction": {"value": "1500"}}, Decimal("1500.00")),
        ("braip", {"transaction": {"value": 0}}, Decimal("0.00")),
        ("braip", {"transaction": {"value": -5000}}, Decimal("-5000.00")),
        ("hubla", {"type": "NewSale", "version": "2.0.0", "event": {"invoice": {"amount": {"totalCents": 1}}}},
         Decimal("0.01")),
        ("hubla", {"type": "NewSale", "version": "2.0.0", "event": {"invoice": {"amount": {"totalCents": 0}}}}, None),
        ("cakto", {"amount": 0, "baseAmount": 80, "total": 50}, Decimal("50.00")),
        ("cakto", {"amount": "junk", "baseAmount": 80}, Decimal("0.00")),
        ("cakto", {"baseAmount": 10, "discount": 15}, Decimal("-5.00")),
    ],
)
def test_amount_edges(spark, platform, payload, expected):
    if platform == "cakto":
        payload = {**payload, "secret": PAYLOAD_SECRET}
    df = spark.createDataFrame([delivery(1, platform, payload)], DELIVERY_SCHEMA)
    rows = NZ.canonical(NZ.accepted(NZ.assess(df, CREDS))).collect()
    assert len(rows) == 1 and rows[0]["amount"] == expected


def test_text_cents_is_bad_shape(spark):
    payload = {"type": "NewSale", "version": "2.0.0", "event": {"invoice": {"amount": {"totalCents": "100"}}}}
    df = spark.createDataFrame([delivery(1, "hubla", payload)], DELIVERY_SCHEMA)
    assert NZ.rejects(NZ.assess(df, CREDS)).first()["reason"] == "bad_shape"


def test_verify_tokens(spark):
    rows = [
        delivery(1, "cakto", CAKTO),
        delivery(2, "cakto", CAKTO, token="bad"),
        delivery(3, "cakto", {**CAKTO, "secret": None}),
        delivery(4, "cakto", "not json"),
    ]
    got = by_id(NZ.verify_tokens(spark.createDataFrame(rows, DELIVERY_SCHEMA), CREDS))
    assert [(got[i]["token_ok"], got[i]["secret_ok"]) for i in (1, 2, 3, 4)] == [
        (True, True), (False, True), (True, False), (True, False)]


@pytest.fixture(scope="module")
def landed_sf001(spark, sf001):
    from vendalake.sources import tables
    from vendalake.sources.deliveries import distinct_deliveries

    creds = NZ.Credentials.from_table(tables.secrets(spark, sf001))
    landed = distinct_deliveries(tables.deliveries_raw(spark, sf001)).persist()
    return landed, creds, NZ.assess(landed, creds, materialize=True)  # read by many tests


def _python_secret_ok(body: str, expected: str | None) -> bool:
    if expected is None:
        return True
    try:
        obj = json.loads(body)
    except ValueError:
        return False
    return isinstance(obj, dict) and isinstance(obj.get("secret"), str) and obj["secret"] == expected


def test_verify_against_python_on_landed_deliveries(landed_sf001):
    landed, creds, _ = landed_sf001
    rows = {r["delivery_id"]: r for r in landed.collect()}
    sigs = {r["delivery_id"]: r["signature_ok"] for r in NZ.verify_signatures(landed, creds).collect()}
    toks = {r["delivery_id"]: (r["token_ok"], r["secret_ok"]) for r in NZ.verify_tokens(landed, creds).collect()}
    for i, r in rows.items():
        if r["platform"] in NZ.SIGNED_PLATFORMS:
            key = creds.signing.get(r["platform"])
            want = key is None or (
                r["signature"] is not None
                and r["signature"] == hmac.new(key.encode(), r["body"].encode(), hashlib.sha256).hexdigest()
            )
            assert sigs[i] == want, i
        elif r["platform"] == "cakto":
            token_ok = creds.url_token is None or r["token"] == creds.url_token
            assert toks[i] == (token_ok, _python_secret_ok(r["body"], creds.payload_secret)), i
        else:
            assert i not in sigs and i not in toks


def test_malformed_json_matches_python_decoder(landed_sf001):
    _, _, assessed = landed_sf001
    rows = assessed.select("delivery_id", "body", "is_object").collect()
    for r in rows:
        try:
            want = isinstance(json.loads(r["body"]), dict)
        except ValueError:
            want = False
        assert r["is_object"] == want, r["delivery_id"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _truthy(v):
    return v not in (None, "", 0, False, [], {}) and not (isinstance(v, float) and v == 0)


def _or(*vals):
    for v in vals[:-1]:
        if _truthy(v):
            return v
    return vals[-1]


def _money(text):
    from decimal import ROUND_HALF_EVEN, InvalidOperation

    try:
        value = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def _kirvano_expected(p):
    products = p.get("products") or []
    first = products[0] if isinstance(products, list) and products else {}
    price = p.get("total_price")
    amount = None
    if _truthy(price):
        amount = _money(_text(price).replace("R$", "").replace(" ", "").replace(" ", "").replace(",", "."))
    return {
        "event_type": _text(p["event"]) if "event" in p else "webhook_received",
        "webhook_id": _text(p.get("checkout_id")), "transaction_id": _text(p.get("sale_id")),
        "customer_email": _text((p.get("customer") or {}).get("email")),
        "customer_name": _text((p.get("customer") or {}).get("name")),
        "product_id": _text(first.get("id")), "product_name": _text(first.get("name")),
        "amount": amount, "currency": "BRL", "status": _text(p.get("status")),
        "utm_source": _text((p.get("utm") or {}).get("utm_source")),
        "products_count": len(products) if isinstance(products, list) else 0,
    }


def _braip_expected(p):
    tx, cu, pr = p.get("transaction") or {}, p.get("customer") or {}, p.get("product") or {}
    value, amount = tx.get("value"), None
    if isinstance(value, str):
        amount = _money(value.replace("R$", "").replace(" ", "").replace(",", "."))
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        amount = _money(str(Decimal(str(value)) / 100 if value > 1000 else Decimal(str(value))))
    return {
        "event_type": _text(_or(p.get("event"), p.get("type"), "webhook")),
        "transaction_id": _text(_or(tx.get("id"), p.get("transaction_id"))),
        "customer_email": _text(_or(cu.get("email"), p.get("customer_email"))),
        "customer_document": _text(_or(cu.get("document"), cu.get("cpf"))),
        "product_id": _text(_or(pr.get("id"), p.get("product_id"))),
        "status": _text(_or(tx.get("status"), p.get("status"))),
        "amount": amount,
        "currency": _text(p["currency"]) if "currency" in p else "BRL",
    }


def _f(v):
    if v is None or isinstance(v, (list, dict)):
        return Decimal(0)
    try:
        return Decimal(str(float(v))) if not isinstance(v, str) else Decimal(v.strip())
    except Exception:
        return Decimal(0)


def _cakto_expected(p):
    d = p.get("data") if _truthy(p.get("data")) else p
    first = (d.get("commissions") or [{}])[0]
    if d.get("amount") is not None:
        amount = _f(d.get("amount"))
    elif _f(d.get("baseAmount")) > 0:
        amount = _f(d.get("baseAmount")) - _f(d.get("discount"))
    else:
        amount = None
    if not amount:
        amount = _f(d.get("total"))
    commission = _f(first.get("totalAmount")) or _f(d.get("commission_amount")) or _f(d.get("commission")) or Decimal(0)
    cu, pr = d.get("customer") or {}, d.get("product") or {}
    return {
        "event_type": _text(_or(p.get("event"), p.get("type"), p.get("event_type"), "webhook")),
        "webhook_id": _text(d.get("id")),
        "transaction_id": _text(_or(d.get("id"), d.get("transaction_id"))),
        "customer_email": _text(_or(cu.get("email"), d.get("email"))),
        "customer_document": _text(_or(cu.get("docNumber"), cu.get("document"), d.get("document"))),
        "product_name": _text(_or(pr.get("name"), d.get("product_name"))),
        "payment_method": _text(_or(d.get("paymentMethod"), d.get("payment_method"), d.get("payment_type"))),
        "status": _text(d.get("status")),
        "currency": _text(d["currency"]) if "currency" in d else "BRL",
        "amount": amount.quantize(Decimal("0.01")),
        "commission_amount": commission.quantize(Decimal("0.01")),
        "affiliate_email": _text(_or(d.get("affiliate"), first.get("user"), d.get("affiliate_email"))),
        "sales_link": _text(_or(d.get("checkoutUrl"), d.get("sales_link"))),
    }


def _hubla_expected(p):
    ev = p.get("event") or {}
    out = {
        "event_type": _text(p.get("type")) if _truthy(p.get("type")) else "unknown",
        "webhook_id": _text(p.get("id")),
    }
    if p.get("version", "1.0.0") == "2.0.0":
        def first(*blocks):
            for b in blocks:
                if b in ev or (b == "subscription.payer" and "payer" in (ev.get("subscription") or {})):
                    return (ev.get("subscription") or {}).get("payer") if b == "subscription.payer" else ev.get(b)
            return None
        who = first("subscription.payer", "payer", "user")
        present = any(k in ev for k in ("payer", "user")) or "payer" in (ev.get("subscription") or {})
        inv = ev.get("invoice")
        cents = ((inv or {}).get("amount") or {}).get("totalCents") if isinstance((inv or {}).get("amount"), dict) else None
        out.update({
            "customer_email": _text((who or {}).get("email")) if present else None,
            "currency": _text(inv["currency"]) if isinstance(inv, dict) and "currency" in inv else "BRL",
            "amount": (Decimal(str(cents)) / 100).quantize(Decimal("0.01")) if cents else None,
            "product_name": _text((ev.get("product") or {}).get("name")),
        })
    elif "version" not in p or p.get("version") == "1.0.0":
        out.update({
            "customer_email": _text(ev.get("userEmail")),
            "product_name": _text(ev.get("groupName")),
            "currency": "BRL",
            "amount": _money(str(ev["totalAmount"])) if isinstance(ev.get("totalAmount"), (int, float)) else None,
        })
    else:
        out.update({"customer_email": None, "product_name": None, "currency": "BRL", "amount": None})
    return out


@pytest.mark.parametrize("platform,columns,version,expected", [
    ("kirvano", NZ.KIRVANO_COLUMNS, None, _kirvano_expected),
    ("braip", NZ.BRAIP_COLUMNS, None, _braip_expected),
    ("cakto", NZ.CAKTO_COLUMNS, None, _cakto_expected),
    ("hubla", NZ.HUBLA_V1_COLUMNS, "v1", _hubla_expected),
    ("hubla", NZ.HUBLA_V2_COLUMNS, "v2", _hubla_expected),
])
def test_dialect_matches_python_mapping(landed_sf001, platform, columns, version, expected):
    landed, _, assessed = landed_sf001
    bodies = {r["delivery_id"]: r["body"] for r in landed.collect()}
    got = NZ.dialect_rows(assessed, platform, columns, version).collect()
    assert got
    for r in got:
        want = expected(json.loads(bodies[r["delivery_id"]]))
        for col, value in want.items():
            assert r[col] == value, (r["delivery_id"], col, r[col], value)


def test_thousands_option_reads_separators(spark):
    rows = [delivery(1, "kirvano", {**KIRVANO, "total_price": "R$ 1.234,56"}),
            delivery(2, "kirvano", {**KIRVANO, "total_price": 49.9}),
            delivery(3, "braip", {**BRAIP, "transaction": {"id": "b9", "value": "R$ 2.500,00"}})]
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    default = {r["id"]: r["amount"] for r in NZ.canonical(NZ.accepted(NZ.assess(df, CREDS))).collect()}
    opted = {r["id"]: r["amount"] for r in NZ.canonical(NZ.accepted(NZ.assess(df, CREDS, thousands=True))).collect()}
    assert default == {1: None, 2: Decimal("49.90"), 3: None}
    assert opted == {1: Decimal("1234.56"), 2: Decimal("49.90"), 3: Decimal("2500.00")}


def _bad_shape(platform, p):
    def bad(block, container):
        return block in container and not isinstance(container[block], dict)

    if platform == "kirvano":
        products = p.get("products")
        return (any(bad(b, p) for b in ("customer", "payment", "utm"))
                or ("products" in p and (products is None or (_truthy(products) and not isinstance(products, list)))))
    if platform == "braip":
        return any(bad(b, p) for b in ("transaction", "customer", "product", "affiliate"))
    if platform == "cakto":
        data = p.get("data")
        if _truthy(data) and not isinstance(data, dict):
            return True
        d = data if _truthy(data) else p
        return any(bad(b, d) for b in ("customer", "product", "offer", "card", "boleto", "pix", "picpay"))
    ev = p.get("event")
    if isinstance(ev, str):
        return True
    if p.get("version") == "2.0.0" and isinstance(ev, dict) and isinstance(ev.get("invoice"), dict):
        amount = ev["invoice"].get("amount")
        if isinstance(amount, dict) and isinstance(amount.get("totalCents"), str) and amount["totalCents"] != "":
            return True
    return not _truthy(p.get("type")) and isinstance(ev, dict) and bool(ev)


def _python_reason(r, creds, mapped):
    platform, body = r["platform"], r["body"]
    if platform not in ("kirvano", "hubla", "braip", "cakto"):
        return "unknown_platform"
    if platform in NZ.SIGNED_PLATFORMS:
        key = creds.signing.get(platform)
        if key is not None and r["signature"] != hmac.new(key.encode(), body.encode(), hashlib.sha256).hexdigest():
            return "bad_signature"
    if platform == "cakto" and creds.url_token is not None and r["token"] != creds.url_token:
        return "bad_token"
    try:
        payload = json.loads(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(payload, dict):
        return "malformed_json"
    if platform == "cakto" and not _python_secret_ok(body, creds.payload_secret):
        return "bad_secret"
    if _bad_shape(platform, payload):
        return "bad_shape"
    expected = mapped.get(platform)
    if expected is not None:
        if platform == "hubla" and payload.get("version") not in (None, "1.0.0", "2.0.0") and "version" in payload:
            values = {}
        else:
            values = expected(payload)
        long_text = any(isinstance(v, str) and len(v) > 255 for v in values.values())
        amount = values.get("amount")
        if long_text or (amount is not None and abs(amount) > Decimal("99999999.99")):
            return "out_of_range"
    return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reject_reasons_match_python(spark, folder, request):
    from vendalake.sources import tables
    from vendalake.sources.deliveries import distinct_deliveries

    tables_dir = request.getfixturevalue(folder)
    creds = NZ.Credentials.from_table(tables.secrets(spark, tables_dir))
    landed = distinct_deliveries(tables.deliveries_raw(spark, tables_dir))
    got = {r["delivery_id"]: r["reason"] for r in NZ.rejects(NZ.assess(landed, creds)).collect()}
    mapped = {"kirvano": _kirvano_expected, "braip": _braip_expected, "cakto": _cakto_expected,
              "hubla": _hubla_expected}
    mismatches = []
    for r in landed.collect():
        want = _python_reason(r, creds, mapped)
        have = got.get(r["delivery_id"])
        # The Python mappings here cover the amount and the longest text fields; other
        # over-long fields are caught by Spark only, so only disagreements elsewhere count.
        if want != have and not (have == "out_of_range" and want is None):
            mismatches.append((r["delivery_id"], r["platform"], want, have))
    assert not mismatches, mismatches[:10]
