"""Ingest jobs for landed JSON Lines files (``event_json`` with ``landed_files``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.extract import duckdb_flat_select
from clicktrail.schemas import INGEST_COLUMNS
from clicktrail.sources import json_lines
from clicktrail.sources.tables import read_table


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_json").select("file_name", "line_no", "body")


def daily_batch_scan(spark: SparkSession, root: str, dates: Iterable[str] | None = None) -> DataFrame:
    """Landed lines of the files whose batch date is in ``dates`` (default: every date)."""
    files = read_table(spark, root, "landed_files").select(
        "file_name", F.col("batch_date").cast("date").alias("batch_date")
    )
    if dates is not None:
        files = files.where(F.col("batch_date").isin([F.lit(d).cast("date") for d in dates]))
    return landed_lines(spark, root).join(files, "file_name", "inner").select(
        "file_name", "line_no", "body", "batch_date"
    )


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Good landed lines parsed into raw_events columns."""
    return json_lines.json_scan(landed_lines(spark, root))


def ingest_event_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest every landed line: good ones are stored as flat events by batch date (bad ones
    in the quarantine) and returned as stored."""
    from clicktrail.plans import daily
    from clicktrail.session import scratch_path

    layout = daily.Layout(out or scratch_path(spark, "ingest"))
    daily.ingest_stage(landed_lines(spark, root), read_table(spark, root, "landed_files"), layout)
    return daily.read_ingested(spark, layout)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line that is not a valid event, with the reason."""
    return json_lines.quarantine(json_lines.parse_lines(landed_lines(spark, root)))


def json_field_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Lines per (field path, JSON kind) among landed lines that are one JSON object."""
    return json_lines.field_kinds(landed_lines(spark, root))


# Reference SQL (DuckDB): every landed line of a listed file with the file's batch date.
DAILY_BATCH_SCAN_SQL = (
    "SELECT e.file_name, e.line_no, e.body, CAST(l.batch_date AS DATE) AS batch_date "
    "FROM event_json e JOIN landed_files l ON e.file_name = l.file_name"
)


def _pointer(segs) -> str:
    return "/" + "/".join(s.replace("~", "~0").replace("/", "~1") for s in segs)


def _duck_kind(pointer_sql: str) -> str:
    t = f"json_type(body, {pointer_sql})"
    return (
        f"CASE {t} WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN "
        "'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN "
        "'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'missing' END"
    )


def _duck_reasons() -> str:
    checks = []
    for segs, expected in json_lines.DECLARED_PATHS:
        if expected == "any":
            continue
        allowed = sorted(json_lines.ALLOWED_KINDS[expected] | {"null", "missing"})
        kinds = ", ".join(f"'{k}'" for k in allowed)
        checks.append(f"{_duck_kind(repr(_pointer(segs)))} IN ({kinds})")
    id_ptr = repr(_pointer(("_id", "$binary")))
    return (
        "SELECT file_name, line_no, body, CASE WHEN NOT json_valid(body) THEN 'malformed' "
        "WHEN json_type(body) <> 'OBJECT' THEN 'not_object' WHEN coalesce(json_type(body, "
        f"{id_ptr}), '') <> 'VARCHAR' OR json_extract_string(body, {id_ptr}) = '' THEN 'no_id' "
        f"WHEN NOT ({' AND '.join(checks)}) THEN 'bad_type' END AS reason FROM event_json"
    )


def _duck_raw_columns(with_parameters: bool = False) -> str:
    cols = []
    for f in json_lines.RAW_EVENT_SCHEMA.fields:
        name = f.name
        if name == "Parameters":
            if with_parameters:
                cols.append(
                    "CASE WHEN coalesce(json_type(body, '/Parameters'), 'NULL') = 'NULL' THEN NULL "
                    "ELSE CAST(json_extract(body, '/Parameters') AS VARCHAR) END AS Parameters"
                )
            continue
        mapping = {
            "_id_binary": ("_id", "$binary"), "_id_type": ("_id", "$type"),
            "CreateDate_date": ("CreateDate", "$date"), "LastClickDate_date": ("LastClickDate", "$date"),
        }
        if name in mapping:
            segs = mapping[name]
        elif name.endswith("_binary") or name.endswith("_type"):
            head, leaf = name.rsplit("_", 1)
            segs = (head, f"${leaf}")
        else:
            segs = tuple(name.split("_"))
        ptr = repr(_pointer(segs))
        if f.dataType.simpleString() == "string":
            cols.append(f"json_extract_string(body, {ptr}) AS {name}")
        else:
            cols.append(f"CAST(json_extract(body, {ptr}) AS {f.dataType.simpleString().upper()}) AS {name}")
    return ", ".join(cols)


# Reference SQL (DuckDB): every landed line that is not a valid event, with its reason.
QUARANTINED_LINES_SQL = f"SELECT * FROM ({_duck_reasons()}) WHERE reason IS NOT NULL"

# Reference SQL (DuckDB): every good landed line as a flat event (UTC) with file and line.
INGEST_EVENT_JSON_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(c for c in INGEST_COLUMNS if c not in ("file_name", "line_no"))
    + " FROM ("
    + duckdb_flat_select(
        f"(SELECT r.file_name, r.line_no, {_duck_raw_columns()}, l.batch_date FROM "
        f"({_duck_reasons()}) r LEFT JOIN landed_files l ON r.file_name = l.file_name "
        "WHERE r.reason IS NULL)",
        ", file_name AS file_name, line_no AS line_no",
    )
    + ")"
)


def _duck_field_kinds() -> str:
    rows = []
    for segs, _ in json_lines.DECLARED_PATHS:
        kind = _duck_kind(repr(_pointer(segs)))
        parent_ok = "TRUE" if len(segs) == 1 else f"json_type(body, {_pointer(segs[:-1])!r}) = 'OBJECT'"
        rows.append(f"SELECT '{'.'.join(segs)}' AS path, {kind} AS kind FROM objects WHERE {parent_ok}")
    declared_top = ", ".join(f"'{segs[0]}'" for segs, _ in json_lines.DECLARED_PATHS if len(segs) == 1)
    unknown = (
        "SELECT key AS path, "
        + _duck_kind("'/' || replace(replace(key, '~', '~0'), '/', '~1')")
        + f" AS kind FROM (SELECT body, unnest(json_keys(body)) AS key FROM objects) "
        f"WHERE key NOT IN ({declared_top})"
    )
    return (
        "WITH objects AS (SELECT body FROM event_json WHERE json_valid(body) AND json_type(body) "
        "= 'OBJECT') SELECT path, kind, count(*) AS n_lines FROM ("
        + " UNION ALL ".join(rows + [unknown])
        + ") GROUP BY ALL"
    )


# Reference SQL (DuckDB): lines per (field path, JSON kind) among object lines.
JSON_FIELD_KINDS_SQL = _duck_field_kinds()

# Reference SQL (DuckDB): good landed lines as raw_events columns with file and line.
JSON_SCAN_SQL = (
    f"SELECT file_name, line_no, {_duck_raw_columns(with_parameters=True)} FROM "
    f"({_duck_reasons()}) WHERE reason IS NULL"
)
