"""Landed JSON Lines: validation, quarantine, flattening and a field-kind drift report.

Each line is parsed once into Spark's VARIANT type, so validation and flattening run as
JVM-side expressions with a declared schema and no inference pass. A line is an event when
it is one JSON object with a non-empty string ``_id.$binary`` and every known field has an
allowed JSON kind; other lines go to quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.schemas import RAW_EVENT_SCHEMA
from clicktrail.session import split_large_methods

_ID = {"$binary": "string", "$type": "string"}
_DATE = {"$date": "date"}
# The nested export shape: each field's allowed JSON kind ("date" = string or integer;
# "any" = any JSON value); a dict is an object with the listed fields.
EVENT_SHAPE = {
    "_id": _ID,
    "CustomerId": _ID,
    "UserId": _ID,
    "ItemId": _ID,
    "Type": {"Name": "string", "Value": "integer"},
    "Url": "string",
    "UrlRaw": "string",
    "IsReferral": "boolean",
    "CreateDate": _DATE,
    "IP": "string",
    "IsProcessedIp": "boolean",
    "LastClickDate": _DATE,
    "Parameters": "any",
    "Agent": {
        "Device": {"Family": "string", "IsSpider": "boolean"},
        "OS": {"Family": "string"},
        "Browser": {"Family": "string", "Major": "string", "Minor": "string", "Patch": "string"},
    },
    "IsDirect": "boolean",
    "Referrer": "string",
}
ALLOWED_KINDS = {
    "string": {"string"},
    "boolean": {"boolean"},
    "integer": {"integer"},
    "date": {"string", "integer"},
    "object": {"object"},
}
REASONS = ("malformed", "not_object", "no_id", "bad_type")


def _declared_paths(shape=EVENT_SHAPE, prefix=()):
    """(path segments, expected kind) for every declared field, parents before children."""
    for name, spec in shape.items():
        segs = (*prefix, name)
        if isinstance(spec, dict):
            yield segs, "object"
            yield from _declared_paths(spec, segs)
        else:
            yield segs, spec


DECLARED_PATHS = list(_declared_paths())


def _json_path(segs) -> str:
    return "$" + "".join(f'["{s}"]' for s in segs)


def _sub(v: Column, segs) -> Column:
    return F.variant_get(v, _json_path(segs), "variant")


def _kind_of_schema(s: Column) -> Column:
    return (
        F.when(s.isNull(), F.lit("missing"))
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | s.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
        .otherwise("number")
    )


def variant_kind(value: Column) -> Column:
    """JSON kind of a variant: string, integer, number, boolean, object, array or null;
    ``missing`` when the value is absent (SQL null)."""
    return _kind_of_schema(F.schema_of_variant(value))


def _path_kinds(pv: Column) -> Column:
    """Array with the JSON kind of every declared path, in ``DECLARED_PATHS`` order."""
    schemas = F.array(*[F.schema_of_variant(_sub(pv, segs)) for segs, _ in DECLARED_PATHS])
    return F.transform(schemas, _kind_of_schema)


def _allowed(expected: str) -> str:
    if expected == "any":
        return "*"
    return "|" + "|".join(sorted(ALLOWED_KINDS[expected] | {"null", "missing"})) + "|"


def parse_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v`` (the parsed line), ``_kinds`` (kind per declared path) and ``reason``
    (null for a good event line).

    Of a key that an object has twice the last value counts. Spark takes such objects only with a
    setting of the session, which this turns on.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    split_large_methods(lines.sparkSession)
    text = F.col(body)
    # One value and nothing after it: a closing bracket in the text would end one of the two
    # wrappings early.
    single = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    )
    # Generated once per line: a generator output cannot be inlined into later projections
    # or filters, so the text is parsed once however many fields are read from it.
    parsed = lines.select("*", F.explode(F.array(F.when(single, F.try_parse_json(text)))).alias("_v"))
    pv = F.col("_v")
    parsed = parsed.select("*", F.explode(F.array(_path_kinds(pv))).alias("_kinds"))
    allowed = F.array(*[F.lit(_allowed(exp)) for _, exp in DECLARED_PATHS])
    fits = F.zip_with(
        F.col("_kinds"),
        allowed,
        lambda k, a: (a == "*") | (F.instr(a, F.concat(F.lit("|"), k, F.lit("|"))) > 0),
    )
    id_index = DECLARED_PATHS.index((("_id", "$binary"), "string"))
    id_value = F.variant_get(pv, _json_path(("_id", "$binary")), "string")
    id_ok = (F.col("_kinds")[id_index] == "string") & (F.length(id_value) > 0)
    reason = (
        F.when(pv.isNull(), "malformed")
        .when(variant_kind(pv) != "object", "not_object")
        .when(~id_ok, "no_id")
        .when(~F.forall(fits, lambda b: b), "bad_type")
    )
    return parsed.withColumn("reason", reason)


def _flat_field(pv: Column, name: str, dtype) -> Column:
    segs = tuple(name.split("_")) if not name.startswith("_id_") else ("_id", name[4:])
    if name == "Parameters":
        # The value's own JSON text, keys in the order the client sent them.
        value = _sub(pv, ("Parameters",))
        text = F.get_json_object(F.col("body"), "$.Parameters")
        first = F.to_json(F.try_parse_json(text)).eqNullSafe(F.to_json(value))  # of a repeated field, the last counts
        kind = F.schema_of_variant(value)
        return F.when(kind != "VOID", F.when((kind == "STRING") | ~first, F.to_json(value)).otherwise(text))
    mapping = {
        "_id_binary": ("_id", "$binary"),
        "_id_type": ("_id", "$type"),
        "CreateDate_date": ("CreateDate", "$date"),
        "LastClickDate_date": ("LastClickDate", "$date"),
    }
    if name in mapping:
        segs = mapping[name]
    elif name.endswith("_binary") or name.endswith("_type"):
        head, leaf = name.rsplit("_", 1)
        segs = (head, f"${leaf}")
    return F.variant_get(pv, _json_path(segs), dtype.simpleString())


def flatten_events(parsed: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Good lines as raw_events columns: field B of object A becomes column A_B, ``$`` dropped."""
    pv = F.col("_v")
    good = parsed.where(F.col("reason").isNull())
    return good.select(
        *keep, *[_flat_field(pv, f.name, f.dataType).alias(f.name) for f in RAW_EVENT_SCHEMA.fields]
    )


def quarantine(parsed: DataFrame, keep=("file_name", "line_no", "body")) -> DataFrame:
    """Bad lines, unchanged, with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def json_scan(lines: DataFrame) -> DataFrame:
    """Landed lines parsed into raw_events columns; one row per good line."""
    return flatten_events(parse_lines(lines))


def field_kinds(lines: DataFrame, body: str = "body") -> DataFrame:
    """For every event field, how many object lines carry it as each JSON kind.

    Declared paths report ``missing`` when absent under a present object parent; a nested
    path whose parent is absent or not an object reports nothing. Top-level fields outside
    the declared shape are reported under their own names.
    """
    parsed = parse_lines(lines, body)
    objects = parsed.where(variant_kind(F.col("_v")) == "object")
    pv = F.col("_v")
    kinds = F.col("_kinds")
    index = {segs: i for i, (segs, _) in enumerate(DECLARED_PATHS)}
    entries = []
    for i, (segs, _) in enumerate(DECLARED_PATHS):
        parent_ok = F.lit(True) if len(segs) == 1 else kinds[index[segs[:-1]]] == "object"
        entry = F.struct(F.lit(".".join(segs)).alias("path"), kinds[i].alias("kind"))
        entries.append(F.when(parent_ok, entry))
    declared_top = [segs[0] for segs, _ in DECLARED_PATHS if len(segs) == 1]
    top_map = F.try_variant_get(pv, "$", "map<string,variant>")
    unknown = F.transform(
        F.map_entries(F.map_filter(top_map, lambda k, _: ~k.isin(*declared_top))),
        lambda e: F.struct(e["key"].alias("path"), variant_kind(e["value"]).alias("kind")),
    )
    all_entries = F.concat(F.filter(F.array(*entries), lambda e: e.isNotNull()), unknown)
    exploded = objects.select(F.explode(all_entries).alias("e"))
    return exploded.groupBy(F.col("e.path").alias("path"), F.col("e.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
