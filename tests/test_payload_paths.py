"""Leaf paths of payloads made up for these tests."""

import datetime as dt
import json

from vendalake.operators import extracts as X
from vendalake.plans import exports
from vendalake.schema import EVENT_COLUMNS, EVENT_SCHEMA

QUOTED = """it's "quoted\""""
PAYLOADS = [
    {"id": 1, "ID": "x", "a.b": 2, "a": {"b": "three", "c": {"d": {"e": None}}}, "list": [{"in": 1}], "none": {}},
    {"id": "y", "a": 5, QUOTED: {"k": True}},
    [1], "text",
]


def stored(spark):
    rows = [{"id": i, "platform": "braip", "raw_data": json.dumps(p), "created_at": dt.datetime(2025, 1, 1)} for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_COLUMNS) for r in rows], EVENT_SCHEMA)


def test_paths_with_their_types(spark):
    got = {r.path: (r.rows_present, r.json_types) for r in X.payload_paths(stored(spark)).collect()}
    assert got == {
        "id": (2, ["number", "string"]), "ID": (1, ["string"]), "a.b": (1, ["number", "string"]), "a.c.d.e": (1, ["null"]), "a": (1, ["number"]),
        "list": (1, ["array"]), "none": (1, ["object"]), f"{QUOTED}.k": (1, ["boolean"]),
    }


def test_clashing_names_are_written(spark, scratch_dir):
    written = {r.dataset: r.row_count for r in exports.export_analysis_bundle(stored(spark), scratch_dir).collect()}
    assert written["detail"] == len(PAYLOADS)
    detail = {r.id: r.asDict() for r in spark.read.parquet(f"{scratch_dir}/detail").collect()}
    one = {k: v for k, v in detail[0].items() if k.startswith("raw.") and v is not None}
    assert one == {
        "raw.ID": "x", "raw.id_2": "1", "raw.a": '{"b":"three","c":{"d":{"e":null}}}', "raw.a.b": "three", "raw.a.b_2": "2",
        "raw.list": '[{"in":1}]', "raw.none": "{}",
    }
    assert detail[1][f"raw.{QUOTED}.k"] == "true"
