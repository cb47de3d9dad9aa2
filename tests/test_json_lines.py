"""JSON line validation, flattening and field kinds against a plain-Python reading."""

import json

import pytest

from clicktrail.sources import json_lines

SHAPE = json_lines.EVENT_SHAPE


def py_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


ALLOWED = {"string": {"string"}, "boolean": {"boolean"}, "integer": {"integer"},
           "date": {"string", "integer"}, "any": None}


def py_fits(obj, shape):
    for name, spec in shape.items():
        if name not in obj or obj[name] is None:
            continue
        value = obj[name]
        if isinstance(spec, dict):
            if not isinstance(value, dict) or not py_fits(value, spec):
                return False
        elif ALLOWED[spec] is not None and py_kind(value) not in ALLOWED[spec]:
            return False
    return True


def py_reason(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    ident = obj.get("_id")
    if not (isinstance(ident, dict) and isinstance(ident.get("$binary"), str) and ident["$binary"]):
        return "no_id"
    return None if py_fits(obj, SHAPE) else "bad_type"


# Made-up lines covering each reason and the allowed variations.
EXTRA_LINES = [
    '{"_id": {"$binary": "a", "$type": "03"}}',
    '{"_id": {"$binary": "a"}, "Type": {"Value": "2"}}',
    '{"_id": {"$binary": "a"}, "Type": {"Value": 2.5}}',
    '{"_id": {"$binary": "a"}, "IsReferral": "true"}',
    '{"_id": {"$binary": "a"}, "CreateDate": {"$date": 1552606200123}}',
    '{"_id": {"$binary": "a"}, "CreateDate": {"$date": true}}',
    '{"_id": {"$binary": "a"}, "Agent": {"OS": "Linux"}}',
    '{"_id": {"$binary": "a"}, "Agent": null, "Parameters": {"x": [1, 2]}, "Extra": 1}',
    '{"_id": {"$binary": ""}}',
    '{"_id": "abc"}',
    '{}',
    "null",
    "[1, 2]",
    '"text"',
    "",
    "[",
    '{"_id": {"$binary": "a"}} trailing',
    '{"_id": {"$binary": "a"}',
    '{"_id": {"$binary": "a", "$binary": "b"}, "Url": "/1", "Url": "/2", "Parameters": {"x": 1, "x": 2}}',
    '{"_id": null, "_id": {"$binary": "a"}, "Parameters": 1, "Parameters": [2]}',
    '{"_id": {"$binary": "a"}, "_id": {"$binary": ""}}',
    '{"_id": {"$binary": "caf\\u00e9"}, "Url": "https://x.example/ü"}',
]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/event_json.parquet")
    extra = spark.createDataFrame(
        [("extra.json", i + 1, b) for i, b in enumerate(EXTRA_LINES)], "file_name string, line_no long, body string"
    )
    return stored.unionByName(extra)


def test_reasons_match_python(spark, lines):
    got = {(r.file_name, r.line_no): r.reason for r in json_lines.parse_lines(lines).select("file_name", "line_no", "reason").collect()}
    want = {(r.file_name, r.line_no): py_reason(r.body) for r in lines.collect()}
    assert got == want
    assert {v for v in got.values()} >= {None, "malformed", "not_object", "no_id", "bad_type"}


def test_flattened_values_match_python(spark, lines):
    rows = json_lines.json_scan(lines).collect()
    bodies = {(r.file_name, r.line_no): json.loads(r.body) for r in lines.collect() if py_reason(r.body) is None}
    assert len(rows) == len(bodies)
    for r in rows:
        obj = bodies[(r.file_name, r.line_no)]
        assert r["_id_binary"] == obj["_id"]["$binary"]
        assert r["Url"] == obj.get("Url")
        agent = obj.get("Agent") or {}
        assert r["Agent_OS_Family"] == (agent.get("OS") or {}).get("Family")
        created = (obj.get("CreateDate") or {}).get("$date")
        assert r["CreateDate_date"] == (None if created is None else str(created))
        params = obj.get("Parameters")
        assert (None if r["Parameters"] is None else json.loads(r["Parameters"])) == params
        tv = (obj.get("Type") or {}).get("Value")
        assert r["Type_Value"] == tv


def test_field_kinds_match_python(spark, lines):
    counts = {}
    for r in lines.collect():
        try:
            obj = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue

        def walk(o, shape, prefix):
            for name, spec in shape.items():
                path = prefix + name
                kind = py_kind(o[name]) if name in o else "missing"
                counts[(path, kind)] = counts.get((path, kind), 0) + 1
                if isinstance(spec, dict) and isinstance(o.get(name), dict):
                    walk(o[name], spec, path + ".")

        walk(obj, SHAPE, "")
        for name, value in obj.items():
            if name not in SHAPE:
                key = (name, py_kind(value))
                counts[key] = counts.get(key, 0) + 1
    got = {(r.path, r.kind): r.n_lines for r in json_lines.field_kinds(lines).collect()}
    assert got == counts


def test_text_after_the_object_is_malformed(spark):
    good = '{"_id": {"$binary": "x", "$type": "03"}}'
    bodies = [good + end for end in ("]", "] trailing", "],[1", "}", '},"w":{', ",1", " x")]
    rows = spark.createDataFrame([(b,) for b in [good, f" {good} ", *bodies]], "body string")
    got = [r.reason for r in json_lines.parse_lines(rows).select("reason").collect()]
    assert got == [None, None] + ["malformed"] * len(bodies)


def test_parameters_keep_their_json_text(spark):
    values = ['"abc"', '"0"', "0", "[1,2]", '{"b":1,"a":"x"}', "true", "null"]
    rows = [("f", i, f'{{"_id": {{"$binary": "x", "$type": "03"}}, "Parameters": {v}}}') for i, v in enumerate(values)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, body string")
    got = [r.Parameters for r in json_lines.json_scan(lines).orderBy("line_no").collect()]
    assert got == [*values[:-1], None]
