"""Extract stage: landed event records become the typed flat event table.

One row in, one row out. Everything here is a projection, so the stage is a single
narrow map over the scan with no shuffle, and Catalyst prunes the columns a caller drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.times import calendar_fields, parse_event_time
from clicktrail.schemas import FLAT_SCHEMA, RAW_DATE_COLUMNS, RAW_TO_FLAT
from clicktrail.session import split_large_methods


def _blank_to_null(name: str, dtype: T.DataType):
    col = F.col(name)
    return F.nullif(col, F.lit("")) if isinstance(dtype, T.StringType) else col


def extract_events(raw: DataFrame, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten landed records (raw_events layout) into the 30 flat columns.

    Empty strings become null in every text column; other text is kept exactly. Dates are
    parsed to UTC instants (see :func:`clicktrail.functions.parse_event_time`) and ``date``,
    ``weekday`` and ``hour`` are derived in ``tz``. ``batch_date`` is copied. Columns named in
    ``keep`` (for example ``file_name``) are carried along after the flat columns.
    """
    split_large_methods(raw.sparkSession)
    raw_types = {f.name: f.dataType for f in raw.schema.fields}
    exprs = {}
    for field in FLAT_SCHEMA.fields:
        name = field.name
        if name in RAW_TO_FLAT:
            src = RAW_TO_FLAT[name]
            exprs[name] = _blank_to_null(src, raw_types[src]).cast(field.dataType)
        elif name in RAW_DATE_COLUMNS:
            exprs[name] = parse_event_time(RAW_DATE_COLUMNS[name])
    exprs["batch_date"] = F.col("batch_date").cast("date")
    with_times = raw.select(*[e.alias(n) for n, e in exprs.items()], *keep)
    calendar = calendar_fields(F.col("create_date"), tz)
    return with_times.select(
        *[calendar[c].alias(c) if c in calendar else F.col(c) for c in FLAT_SCHEMA.fieldNames()],
        *keep,
    )


def duckdb_instant(t: str) -> str:
    """DuckDB expression for the UTC instant of date text ``t`` (same rules as Spark side)."""
    iso = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"
    suffix = rf"regexp_extract({t}, '(Z|[+-]\d{{2}}:\d{{2}})$', 1)"
    off_h = f"TRY_CAST(substr({suffix}, 2, 2) AS INT)"
    off_m = f"TRY_CAST(substr({suffix}, 5, 2) AS INT)"
    offset = (
        f"CASE WHEN {suffix} = 'Z' THEN 0 WHEN {off_h} <= 23 AND {off_m} <= 59 THEN "
        f"(CASE WHEN substr({suffix}, 1, 1) = '-' THEN -1 ELSE 1 END) * ({off_h} * 60 + {off_m}) END"
    )
    day = f"TRY_CAST(substr({t}, 1, 10) AS DATE)"
    hh, mi, ss = (f"TRY_CAST(substr({t}, {p}, 2) AS BIGINT)" for p in (12, 15, 18))
    frac = (
        rf"TRY_CAST(rpad(coalesce(nullif(regexp_extract({t}, '\.(\d+)', 1), ''), '0'), 6, '0')[1:6] AS BIGINT)"
    )
    wall = (
        f"CAST({day} AS TIMESTAMP) + to_microseconds({hh} * 3600000000 + {mi} * 60000000 "
        f"+ {ss} * 1000000 + {frac})"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{iso}') THEN "
        f"CASE WHEN {day} IS NOT NULL AND {hh} <= 23 AND {mi} <= 59 AND {ss} <= 59 "
        f"AND ({offset}) IS NOT NULL THEN {wall} - to_minutes(({offset})::BIGINT) END "
        rf"WHEN regexp_full_match({t}, '\d{{1,15}}') THEN make_timestamp(TRY_CAST({t} AS BIGINT) * 1000) "
        rf"""WHEN regexp_full_match({t}, '\{{\s*"\$numberLong"\s*:\s*"\d{{1,15}}"\s*\}}') """
        rf"THEN make_timestamp(TRY_CAST(regexp_extract({t}, '(\d{{1,15}})', 1) AS BIGINT) * 1000) END"
    )


def duckdb_flat_select(source: str, extra: str = "") -> str:
    cols = []
    raw_types = {"Type_Value", "IsReferral", "IsProcessedIp", "Agent_Device_IsSpider", "IsDirect"}
    for field in FLAT_SCHEMA.fields:
        n = field.name
        if n in RAW_TO_FLAT:
            src = RAW_TO_FLAT[n]
            cols.append(f"{src} AS {n}" if src in raw_types else f"nullif({src}, '') AS {n}")
        elif n in RAW_DATE_COLUMNS:
            cols.append(f"{duckdb_instant(f'nullif({RAW_DATE_COLUMNS[n]}, {chr(39)}{chr(39)})')} AS {n}")
    inner = f"SELECT {', '.join(cols)}, CAST(batch_date AS DATE) AS batch_date{extra} FROM {source}"
    outer = []
    for n in FLAT_SCHEMA.fieldNames():
        if n == "date":
            outer.append("CAST(create_date AS DATE) AS date")
        elif n == "weekday":
            outer.append("CAST(dayofweek(create_date) + 1 AS INT) AS weekday")
        elif n == "hour":
            outer.append("CAST(hour(create_date) AS INT) AS hour")
        else:
            outer.append(n)
    extra_cols = "".join(f", {c.split(' AS ')[-1].strip()}" for c in extra.split(",") if c.strip())
    return f"SELECT {', '.join(outer)}{extra_cols} FROM ({inner})"


# Reference SQL (DuckDB) for the flat table in UTC over a ``raw_events`` view.
EXTRACT_EVENTS_SQL = duckdb_flat_select("raw_events")


def with_flat(sql: str) -> str:
    """Prefix DuckDB reference SQL with a ``flat`` relation holding the extracted events."""
    return f"WITH flat AS ({EXTRACT_EVENTS_SQL}) {sql}"
