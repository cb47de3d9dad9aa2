"""Data-quality checks on landed records: repeats, defects, type names, files and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.times import parse_event_time
from clicktrail.functions.urls import url_host
from clicktrail.operators.encoding import duckdb_host
from clicktrail.operators.extract import duckdb_flat_select, duckdb_instant, with_flat
from clicktrail.schemas import FLAT_COLUMNS, RAW_EVENT_COLUMNS


def event_quality_report(flat: DataFrame, raw_create_text: str = "CreateDate_date") -> DataFrame:
    """Per batch date, counts of anonymous, tenantless, badly or un-timed, late, early and
    repeated rows. ``flat`` must carry the raw create-date text column."""
    date, batch = F.col("date"), F.col("batch_date")
    agg = flat.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("user_binary").isNull(), 1)).alias("anonymous"),
        F.count(F.when(F.col("customer_binary").isNull(), 1)).alias("no_customer"),
        F.count(
            F.when(F.col("create_date").isNull() & F.col(raw_create_text).isNotNull(), 1)
        ).alias("bad_time"),
        F.count(F.when(F.col(raw_create_text).isNull(), 1)).alias("no_time"),
        F.count(F.when(date < batch, 1)).alias("late"),
        F.count(F.when(date > batch, 1)).alias("early"),
        F.count_distinct("id_binary").alias("_distinct"),
    )
    return agg.select(
        "batch_date", "n_rows", "anonymous", "no_customer", "bad_time", "no_time", "late",
        "early", (F.col("n_rows") - F.col("_distinct")).alias("repeats"),
    )


def duplicate_events_report(raw: DataFrame) -> DataFrame:
    """Events recorded more than once: copies, files, first and last batch, and whether all
    copies agree on every field other than the batch date and file."""
    content = F.struct(*[F.col(c) for c in RAW_EVENT_COLUMNS])
    per_id = raw.groupBy(F.col("_id_binary").alias("id_binary")).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return per_id.where(F.col("n_copies") > 1).select(
        "id_binary", "n_copies", "n_files",
        F.col("first_batch").cast("date").alias("first_batch"),
        F.col("last_batch").cast("date").alias("last_batch"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"),
    )


def dedupe_events(flat: DataFrame) -> DataFrame:
    """One row per event id: all its fields from the copy in the earliest batch, and of that
    batch from the file that comes first by name. ``flat`` carries ``file_name`` too.

    Copies of one event are few, so grouping by id spreads evenly; ``min`` of a struct led by
    batch and file keeps the first copy in one partial aggregation.
    """
    rest = [c for c in FLAT_COLUMNS if c not in ("id_binary", "batch_date")]
    earliest = F.min(F.struct("batch_date", "file_name", *rest)).alias("_e")
    kept = flat.groupBy("id_binary").agg(earliest)
    return kept.select(
        *[F.col("id_binary") if c == "id_binary" else F.col(f"_e.{c}").alias(c) for c in FLAT_COLUMNS]
    )


def type_name_consistency(raw: DataFrame, event_types: DataFrame) -> DataFrame:
    """Type names as sent, per (code, name), against the canonical name of the code."""
    pairs = raw.groupBy(
        F.col("Type_Value").alias("type_value"), F.col("Type_Name").alias("type_name")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    canon = event_types.select(
        F.col("type_value").alias("_code"), F.col("type_name").alias("canonical_name")
    )
    joined = pairs.join(canon, pairs["type_value"] == canon["_code"], "left")
    matches = F.coalesce(F.col("type_name") == F.col("canonical_name"), F.lit(False))
    return joined.select(
        "type_value", "type_name", "canonical_name", matches.alias("matches"), "n_rows"
    )


def landing_delay_report(landed: DataFrame) -> DataFrame:
    """Per batch date: files, files 24 hours or more late, the latest delay and records."""
    end_micros = (F.unix_date("batch_date").cast("bigint") + 1) * 86_400_000_000
    delay_micros = F.unix_micros("landed_at") - end_micros
    agg = landed.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(delay_micros >= 86_400_000_000, 1)).alias("n_late"),
        F.max(delay_micros).alias("_max_delay"),
        F.sum("n_records").alias("declared_records"),
    )
    return agg.select(
        F.col("batch_date").cast("date").alias("batch_date"),
        "n_files",
        "n_late",
        (F.col("_max_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        F.col("declared_records").cast("bigint").alias("declared_records"),
    )


def file_completeness_check(
    landed: DataFrame, raw: DataFrame, lines: DataFrame
) -> DataFrame:
    """Each file's declared record count against the records and lines actually present."""
    found = (
        raw.select("file_name")
        .unionByName(lines.select("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("found"))
    )
    listed = landed.select(
        "file_name",
        F.col("batch_date").cast("date").alias("batch_date"),
        F.col("n_records").alias("declared"),
        F.lit(True).alias("_listed"),
    )
    both = listed.join(found, "file_name", "full_outer")
    found_n = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("declared").isNull(), "undeclared")
        .when(found_n == F.col("declared"), "ok")
        .when(found_n < F.col("declared"), "short")
        .otherwise("extra")
    )
    return both.select(
        "file_name", "batch_date", F.col("declared").cast("bigint").alias("declared"),
        found_n.alias("found"), status.alias("status"),
    )


def distinct_customers(raw: DataFrame) -> DataFrame:
    """The distinct tenant ids as landed, compared exactly; null is one row."""
    return raw.select(F.col("CustomerId_binary").alias("customer_binary")).distinct()


def parse_event_times(raw: DataFrame) -> DataFrame:
    """Every distinct date text of the landed records with the UTC instant it denotes."""
    texts = (
        raw.select(F.col("CreateDate_date").alias("date_text"))
        .unionByName(raw.select(F.col("LastClickDate_date").alias("date_text")))
        .where(F.col("date_text").isNotNull())
        .distinct()
    )
    return texts.select("date_text", parse_event_time(F.col("date_text")).alias("instant"))


def referrer_hosts(raw: DataFrame) -> DataFrame:
    """Every distinct referrer text with its lower-case host (null when it has none)."""
    refs = raw.select(F.col("Referrer").alias("referrer")).where(F.col("referrer").isNotNull())
    return refs.distinct().select("referrer", url_host(F.col("referrer")).alias("host"))


_HOST_SQL = duckdb_host("Referrer")

# Reference SQL (DuckDB) for the checks above.
EVENT_QUALITY_REPORT_SQL = (
    f"WITH flat AS ({duckdb_flat_select('raw_events', ', CreateDate_date AS raw_create_text')}) "
    "SELECT batch_date, count(*) AS n_rows, count(*) FILTER (WHERE user_binary IS NULL) AS "
    "anonymous, count(*) FILTER (WHERE customer_binary IS NULL) AS no_customer, count(*) "
    "FILTER (WHERE create_date IS NULL AND raw_create_text IS NOT NULL) AS bad_time, count(*) "
    "FILTER (WHERE raw_create_text IS NULL) AS no_time, count(*) FILTER (WHERE date < "
    "batch_date) AS late, count(*) FILTER (WHERE date > batch_date) AS early, count(*) - "
    "count(DISTINCT id_binary) AS repeats FROM flat GROUP BY ALL"
)
DUPLICATE_EVENTS_REPORT_SQL = (
    "SELECT _id_binary AS id_binary, count(*) AS n_copies, count(DISTINCT file_name) AS "
    "n_files, CAST(min(batch_date) AS DATE) AS first_batch, CAST(max(batch_date) AS DATE) AS "
    "last_batch, count(DISTINCT ("
    + ", ".join(RAW_EVENT_COLUMNS)
    + ")) = 1 AS same_content FROM raw_events GROUP BY _id_binary HAVING count(*) > 1"
)
TYPE_NAME_CONSISTENCY_SQL = (
    "SELECT p.type_value, p.type_name, t.type_name AS canonical_name, coalesce(p.type_name = "
    "t.type_name, false) AS matches, p.n_rows FROM (SELECT Type_Value AS type_value, Type_Name "
    "AS type_name, count(*) AS n_rows FROM raw_events GROUP BY ALL) p LEFT JOIN event_types t "
    "ON p.type_value = t.type_value"
)
LANDING_DELAY_REPORT_SQL = (
    "SELECT CAST(batch_date AS DATE) AS batch_date, count(*) AS n_files, count(*) FILTER (WHERE "
    "epoch_us(landed_at) - epoch_us(CAST(batch_date AS DATE) + 1) >= 86400000000) AS n_late, "
    "max(epoch_us(landed_at) - epoch_us(CAST(batch_date AS DATE) + 1)) / 3600000000.0 AS "
    "max_delay_hours, CAST(sum(n_records) AS BIGINT) AS declared_records FROM landed_files "
    "GROUP BY ALL"
)
FILE_COMPLETENESS_CHECK_SQL = (
    "WITH found AS (SELECT file_name, count(*) AS found FROM (SELECT file_name FROM raw_events "
    "UNION ALL SELECT file_name FROM event_json) GROUP BY ALL) SELECT coalesce(l.file_name, "
    "f.file_name) AS file_name, CAST(l.batch_date AS DATE) AS batch_date, l.n_records AS "
    "declared, coalesce(f.found, 0) AS found, CASE WHEN l.file_name IS NULL THEN 'unlisted' "
    "WHEN l.n_records IS NULL THEN 'undeclared' WHEN coalesce(f.found, 0) = l.n_records THEN "
    "'ok' WHEN coalesce(f.found, 0) < l.n_records THEN 'short' ELSE 'extra' END AS status "
    "FROM landed_files l FULL OUTER JOIN found f ON l.file_name = f.file_name"
)
DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT CustomerId_binary AS customer_binary FROM raw_events"
PARSE_EVENT_TIMES_SQL = (
    f"SELECT date_text, {duckdb_instant('date_text')} AS instant FROM (SELECT CreateDate_date "
    "AS date_text FROM raw_events UNION SELECT LastClickDate_date FROM raw_events) WHERE "
    "date_text IS NOT NULL"
)
REFERRER_HOSTS_SQL = (
    f"SELECT DISTINCT Referrer AS referrer, {_HOST_SQL} AS host FROM raw_events WHERE Referrer "
    "IS NOT NULL"
)
DEDUPE_ALL_SQL = (
    f"WITH flat AS ({duckdb_flat_select('raw_events', ', file_name')}), deduped AS (SELECT * EXCLUDE (r, file_name) FROM "
    "(SELECT *, row_number() OVER (PARTITION BY id_binary ORDER BY batch_date, file_name) AS r FROM flat) WHERE r = 1)"
)
DEDUPE_EVENTS_SQL = f"{DEDUPE_ALL_SQL} SELECT * FROM deduped"

# Reference SQL (DuckDB): the merged tables' final content equals counts over distinct events.
UPSERT_DAILY_CUSTOMER_STATS_SQL = (
    f"{DEDUPE_ALL_SQL} SELECT customer_binary, date, count(*) AS n_events, count(*) FILTER (WHERE url IS NOT "
    "NULL) AS n_views, count(DISTINCT user_binary) AS n_users FROM deduped GROUP BY ALL"
)
UPSERT_JOURNEY_STATE_SQL = with_flat(
    "SELECT customer_binary, user_binary, min(create_date) AS first_seen, max(create_date) AS "
    "last_seen, count(*) AS n_events, count(url) AS n_views, count(url) FILTER (WHERE "
    "type_value = 5) AS n_purchase_views, any_value(first_type) AS first_type, max(batch_date) "
    "AS last_batch FROM (SELECT *, first_value(type_value) OVER (PARTITION BY customer_binary, "
    "user_binary ORDER BY create_date NULLS LAST, id_binary NULLS LAST ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND UNBOUNDED FOLLOWING) AS first_type FROM (SELECT * FROM (SELECT *, "
    "row_number() OVER (PARTITION BY id_binary ORDER BY batch_date) AS r FROM flat WHERE "
    "user_binary IS NOT NULL) WHERE r = 1)) GROUP BY customer_binary, user_binary"
)
