"""Reports and repairs that read payloads, against rows worked out by hand. All events are made up."""

import datetime as dt
import json
from decimal import Decimal as D

from vendalake.operators import payloads as P
from vendalake.plans.repair import repair_table, restored_amounts
from vendalake.schema import EVENT_COLUMNS, EVENT_SCHEMA
from vendalake.sources import eventstore

DAY = dt.datetime(2025, 3, 31, 12)


def events(spark, rows):
    for i, r in enumerate(rows):
        r.setdefault("id", i)
        r.setdefault("created_at", DAY + dt.timedelta(hours=i))
        if isinstance(r.get("raw_data"), (dict, list)):
            r["raw_data"] = json.dumps(r["raw_data"])
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_open_payments(spark):
    slip = {"payment": {"digitable_line": "", "barcode": "123", "link": "l", "expires_at": "2025-04-01 10:00:00"}}
    pix = {"data": {"pix": {"qrCode": " q ", "expirationDate": "2025-04-01T10:00:00-03:00"}, "boleto": {}, "picpay": {"paymentURL": "u"}}}
    kirvano = {"platform": "kirvano", "event_type": "BANK_SLIP_GENERATED", "status": "PENDING", "raw_data": slip}
    cakto = {"platform": "cakto", "event_type": "pix_gerado", "status": "pendente", "raw_data": pix}
    ev = events(spark, [
        {**kirvano, "transaction_id": "a"}, {**kirvano, "transaction_id": "a", "raw_data": {"payment": {"barcode": "later copy"}}},
        {**kirvano, "transaction_id": "sold"}, {"platform": "kirvano", "event_type": "SALE_APPROVED", "transaction_id": "sold"},
        {**cakto, "transaction_id": "sold", "amount": D("5.00")}, {**kirvano, "event_type": "ABANDONED_CART"}, {**kirvano, "platform": "Kirvano"},
        {**kirvano, "raw_data": "[]"}, {**kirvano, "webhook_id": "w", "raw_data": None}, {**kirvano, "status": None},
        {**kirvano, "webhook_id": "x", "raw_data": {"payment": {"digitable_line": "9", "barcode": "1", "expires_at": "soon"}}},
        {"platform": "kirvano", "event_type": "SALE_APPROVED"},
    ])
    ten = dt.datetime(2025, 4, 1, 10)
    assert rows_of(P.open_payments(ev)) == sorted([
        (0, "payment", "kirvano", None, None, None, "123", "l", ten),
        (4, "pix", "cakto", None, None, D("5.00"), " q ", None, ten),
        (4, "picpay", "cakto", None, None, D("5.00"), None, "u", None),
        (10, "payment", "kirvano", None, None, None, "9", None, None),
    ], key=repr)


def test_commission_statement(spark):
    shares = [{"user": "a", "totalAmount": "10.005"}, {"user": "b", "totalAmount": 1}, {"user": "a", "totalAmount": 2.5}, "text", None,
              {"user": "", "totalAmount": 1}, {"user": 7, "totalAmount": 1}, {"user": "c", "totalAmount": "many"}, {"user": "c", "totalAmount": 1e9}]
    sale = {"platform": "cakto", "event_type": "purchase_approved", "raw_data": {"data": {"commissions": shares}}}
    ev = events(spark, [
        {**sale, "webhook_id": "1"}, {**sale, "webhook_id": "1"}, {**sale, "webhook_id": "2", "raw_data": {"commissions": shares[1:2]}},
        {**sale, "event_type": "refund", "created_at": dt.datetime(2025, 4, 1)}, {**sale, "event_type": "pix_gerado"},
        {"platform": "braip", "event_type": "SALE_COMPLETE", "raw_data": {"affiliate": {"email": "a", "commission_amount": "198.50"}}},
        {"platform": "braip", "event_type": "SALE_COMPLETE", "webhook_id": "3", "raw_data": {"affiliate": None}},
        {**sale, "webhook_id": "4", "raw_data": {"data": {"commissions": {"user": "a"}}}}, {**sale, "webhook_id": "5", "raw_data": None},
    ])
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    assert rows_of(P.commission_statement(ev)) == sorted([
        (march, "cakto", "a", 1, D("12.50"), D("0.00")), (march, "cakto", "b", 2, D("2.00"), D("0.00")),
        (april, "cakto", "a", 0, D("0.00"), D("12.50")), (april, "cakto", "b", 0, D("0.00"), D("1.00")),
        (march, "braip", "a", 1, D("198.50"), D("0.00")),
    ], key=repr)


def test_order_bumps(spark):
    main, kit = {"name": "Main", "price": "R$ 1.497,00"}, {"name": "Kit", "price": "R$ 1.047,50", "is_order_bump": True}
    order = lambda *products: {"platform": "kirvano", "event_type": "SALE_APPROVED", "raw_data": {"products": list(products)}}
    ev = events(spark, [
        order(main), order(main, kit, {**kit, "price": 2}), order(main, kit, {**kit, "name": "Book", "price": "free"}),
        order(main, {**kit, "is_order_bump": "true"}, {**kit, "name": ""}), order({"price": 1}, kit), order(), order({**main, "is_order_bump": True}),
        {**order(main, kit), "event_type": "ABANDONED_CART"}, {**order(main), "raw_data": {"products": {"name": "Main"}}}, {**order(), "raw_data": None},
    ])
    assert rows_of(P.order_bump_performance(ev)) == [("Main", "Book", 5, 1, 0.2, D("0.00")), ("Main", "Kit", 5, 2, 0.4, D("2097.00"))]
    assert rows_of(P.order_bump_performance(ev, end=DAY + dt.timedelta(hours=1))) == [("Main", "Kit", 2, 1, 0.5, D("1049.50"))]


def test_repaired_amounts(spark, scratch_dir):
    price = lambda text, **more: {"platform": "kirvano", "raw_data": {"total_price": text}, **more}
    ev = events(spark, [
        price("R$ 1.497,00"), price("1.497"), price("R$ 49,90", amount=D("1.00")), price("49.90"), price("0"), price("12.34,5"),
        price("R$ 123.456.789,00"), price("R$ -2.000.000,5"), price("1.497,00", platform="Kirvano"), price(1.497),
        {"platform": "braip", "raw_data": {"transaction": {"value": "R$ 2.500,00"}}}, {"platform": "braip", "raw_data": "[1]"}, {"platform": "cakto"},
    ])
    want = {0: D("1497.00"), 1: D("1497.00"), 3: D("49.90"), 7: D("-2000000.50"), 9: D("1.50"), 10: D("2500.00")}
    assert {r.id: r.amount for r in restored_amounts(ev).collect()} == want
    table = f"{scratch_dir}/events"
    eventstore.write_load(ev, table, "first")
    assert {r.id: r.amount for r in repair_table(spark, table).collect()} == want
    stored = rows_of(eventstore.read_table(spark, table).select(*EVENT_COLUMNS))
    at, key = EVENT_COLUMNS.index("amount"), EVENT_COLUMNS.index("id")
    assert stored == sorted([(*r[:at], want.get(r[key], r[at]), *r[at + 1:]) for r in map(tuple, ev.collect())], key=repr)
    assert repair_table(spark, table).isEmpty()
