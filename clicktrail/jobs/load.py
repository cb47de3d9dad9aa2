"""Load-stage and stage-run jobs. Outputs go to a fresh folder under the checkpoint root
unless ``out`` names a deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.jobs.ingest import INGEST_EVENT_JSON_SQL, landed_lines
from clicktrail.jobs.transform import flat_events
from clicktrail.operators.extract import EXTRACT_EVENTS_SQL, with_flat
from clicktrail.operators import export, features, quality
from clicktrail.operators.reports import multi_customer_users
from clicktrail.plans import daily, erasure, incremental
from clicktrail.plans.daily import read_flat
from clicktrail.schemas import EXPORT_COLUMNS, FEATURE_SCHEMA, FLAT_SCHEMA
from clicktrail.session import materialize, scratch_path
from clicktrail.sources.csv_files import read_csv, write_csv
from clicktrail.sources.json_files import read_event_files
from clicktrail.sources.tables import read_raw_events, read_table


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    return out or scratch_path(spark, purpose)


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """Journey features over all landed records as one batch, stored once."""
    return materialize(features.journey_features(flat_events(spark, root)).features, "features")


def extract_events(spark: SparkSession, root: str, out: str | None = None, tz: str = "UTC") -> DataFrame:
    """Store the flat table by batch date and return it as stored."""
    layout = daily.Layout(_out(spark, out, "extract"))
    daily.extract_stage(read_raw_events(spark, root), layout, None, tz)
    return read_flat(spark, layout.flat)


def extract_json_files(
    spark: SparkSession, folder: str, dates=None, out: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Read the daily JSON files of ``folder`` (all, or those of ``dates``), store the flat table by
    batch date and return it as stored."""
    layout = daily.Layout(_out(spark, out, "extract"))
    daily.extract_stage(read_event_files(spark, folder, dates), layout, None, tz)
    return read_flat(spark, layout.flat)


def events_csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the flat table as CSV with a header and read it back with its schema."""
    path = _out(spark, out, "events-csv")
    write_csv(flat_events(spark, root), path)
    return read_csv(spark, path, FLAT_SCHEMA)


def features_csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table as CSV with a header and read it back with its schema."""
    path = _out(spark, out, "features-csv")
    write_csv(features.journey_features(flat_events(spark, root)).features, path)
    return read_csv(spark, path, FEATURE_SCHEMA)


def dedupe_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One copy per event, attributed to its earliest batch, stored by batch date."""
    path = _out(spark, out, "deduped")
    deduped = quality.dedupe_events(flat_events(spark, root, keep=("file_name",)))
    deduped.write.mode("overwrite").partitionBy("batch_date").parquet(path)
    return read_flat(spark, path)


def number_customers(spark: SparkSession, root: str) -> DataFrame:
    """Export number of each customer with feature rows (null customer is 0)."""
    flat = flat_events(spark, root).where(F.col("user_binary").isNotNull())
    return export.number_customers(flat).select("customer_binary", "customer_no")


def customer_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one sorted CSV folder per customer number; return the manifest."""
    feats = stored_features(spark, root)
    numbers = export.number_customers(feats)
    return export.write_customer_export(feats, numbers, _out(spark, out, "export"))


def export_file_contents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the export and read every written row back with its customer number and position."""
    path = _out(spark, out, "export")
    feats = stored_features(spark, root)
    export.write_customer_export(feats, export.number_customers(feats), path)
    return export.export_file_contents(spark, path)


def largest_customer(feats: DataFrame) -> str | None:
    """The customer with the most feature rows (ties by id), a natural slice to inspect."""
    top = (
        feats.groupBy("customer_binary")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last("customer_binary"))
        .limit(1)
        .collect()
    )
    return top[0]["customer_binary"] if top else None


def features_by_customer(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Journey features over all landed records, stored with a folder for each customer, so that a
    filter on the customer reads only its files."""
    path = _out(spark, out, "features-by-customer")
    built = features.journey_features(flat_events(spark, root)).features.hint("rebalance", "customer_binary")
    built.write.mode("overwrite").partitionBy("customer_binary").parquet(path)
    return spark.read.schema(FEATURE_SCHEMA).parquet(path).select(*FEATURE_SCHEMA.fieldNames())


def customer_slice(spark: SparkSession, root: str, customer: str | None = ..., out: str | None = None) -> DataFrame:
    """One customer's exported rows in export order (default: the largest customer)."""
    feats = features_by_customer(spark, root, out)
    if customer is ...:
        customer = largest_customer(feats)
    return export.customer_slice(feats, customer)


def latest_batch_date(raw: DataFrame):
    row = raw.agg(F.max(F.col("batch_date").cast("date")).alias("d")).collect()[0]
    return row["d"]


def daily_run(
    spark: SparkSession, root: str, day=None, out: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Run extract, transform and load for one batch date (default: the latest)."""
    raw = read_raw_events(spark, root)
    day = day or latest_batch_date(raw)
    return daily.daily_run(spark, raw, daily.Layout(_out(spark, out, "daily")), day, tz)


def backfill_range(
    spark: SparkSession, root: str, first=None, last=None, out: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Run the daily job for every batch date in a range, resuming after a stop."""
    raw = read_raw_events(spark, root)
    return daily.backfill(spark, raw, daily.Layout(_out(spark, out, "backfill")), first, last, tz=tz)


def backfill_interrupted(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A drill for restarts: stop a backfill partway, start it again, and count what its files hold.

    The first half of the dates finish. The next one gets its flat events and features, but only the
    morning's rows are exported; then the backfill starts anew. ``finished_in`` is the run (1 or 2)
    that finished a date.
    """
    raw, layout = read_raw_events(spark, root), daily.Layout(_out(spark, out, "backfill"))
    days = daily.batch_dates(raw)
    half = len(days) // 2
    if half:
        daily.backfill(spark, raw, layout, last=days[half - 1])
    first_run = daily.finished_dates(spark, layout)
    for day in days[half : half + 1]:
        daily.extract_stage(raw, layout, [day])
        daily.transform_stage(spark, layout, [day])
        morning = daily.read_features(spark, layout).where((F.col("batch_date") == F.lit(day)) & (F.col("hour") < 12))
        daily.export_days(layout, morning, export.number_customers(morning, ["batch_date"]), [day])
    customers = daily.backfill(spark, raw, layout).drop("n_rows")
    exported = daily.read_exports(spark, layout, days).groupBy("batch_date", "customer_no").agg(F.count("*").alias("n_rows"))
    finished_in = F.when(F.col("batch_date").isin([F.lit(d) for d in first_run]), 1).otherwise(2)
    rows = exported.join(customers, ["batch_date", "customer_no"], "left").withColumn("finished_in", finished_in)
    return rows.select("batch_date", "customer_no", "customer_binary", "n_rows", "finished_in")


def erase_visitors(
    spark: SparkSession, root: str, visitors: DataFrame | None = None, out: str | None = None
) -> DataFrame:
    """Run every batch date, then erase ``visitors`` (by default those seen at several customers) from
    all that was stored; returns the rows erased and left by date and table."""
    layout = daily.Layout(_out(spark, out, "erasure"))
    daily.backfill(spark, read_raw_events(spark, root), layout)
    if visitors is None:
        visitors = multi_customer_users(daily.read_flat(spark, layout.flat))
    return erasure.erase_visitors(spark, layout, visitors)


def full_run_local_time(
    spark: SparkSession, root: str, tz: str = "Europe/Berlin", out: str | None = None
) -> DataFrame:
    """From landed JSON lines to the per-customer export, day by day, with weekdays and hours in
    the zone ``tz``; returns every exported row as its file holds it."""
    layout = daily.Layout(_out(spark, out, "full-run"))
    daily.ingest_stage(landed_lines(spark, root), read_table(spark, root, "landed_files"), layout, tz)
    return daily.read_exports(spark, layout, daily.run_ingested(spark, layout))


def batch_journey_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Journey features of every batch date, each batch with its own vocabulary."""
    layout = daily.Layout(_out(spark, out, "batches"))
    daily.extract_stage(read_raw_events(spark, root), layout, None)
    daily.transform_stage(spark, layout, None)
    return daily.batch_features(spark, layout)


def upsert_daily_customer_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge every batch in date order into per-customer, per-event-date traffic."""
    store = incremental.MergeStore(_out(spark, out, "daily-stats"))
    incremental.merge_batches(
        spark, store, flat_events(spark, root, keep=("file_name",)), incremental.merge_daily_customer_stats
    )
    return incremental.read_daily_customer_stats(spark, store)


def upsert_journey_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge every batch in date order into the cumulative per-journey state."""
    store = incremental.MergeStore(_out(spark, out, "journey-state"))
    flat = flat_events(spark, root, keep=("file_name",))
    incremental.merge_batches(spark, store, flat, incremental.merge_journey_state)
    return incremental.read_journey_state(spark, store)


_FEATURES_SQL = features.JOURNEY_FEATURES_SQL

# Reference SQL (DuckDB) for the load-stage jobs over all landed records as one batch.
EXTRACT_EVENTS_JOB_SQL = EXTRACT_EVENTS_SQL
EVENTS_CSV_SINK_SQL = EXTRACT_EVENTS_SQL
FEATURES_CSV_SINK_SQL = _FEATURES_SQL
DEDUPE_EVENTS_JOB_SQL = quality.DEDUPE_EVENTS_SQL
NUMBER_CUSTOMERS_SQL = export.number_customers_sql(
    with_flat("SELECT customer_binary FROM flat WHERE user_binary IS NOT NULL")
)
CUSTOMER_EXPORT_SQL = export.customer_export_sql(_FEATURES_SQL)
EXPORT_FILE_CONTENTS_SQL = export.export_file_contents_sql(_FEATURES_SQL)
CUSTOMER_SLICE_SQL = export.largest_customer_slice_sql(_FEATURES_SQL)

BATCH_JOURNEY_FEATURES_SQL = features.BATCH_JOURNEY_FEATURES_SQL
DAILY_RUN_SQL = export.batch_manifest_sql(
    features.BATCH_JOURNEY_FEATURES_SQL,
    "batch_date = (SELECT max(CAST(batch_date AS DATE)) FROM raw_events)",
)
BACKFILL_RANGE_SQL = export.batch_manifest_sql(features.BATCH_JOURNEY_FEATURES_SQL)
BACKFILL_INTERRUPTED_SQL = (
    "SELECT *, CAST(CASE WHEN batch_date IN (SELECT d FROM (SELECT d, row_number() OVER (ORDER BY d) AS r, count(*) OVER () AS n FROM "
    "(SELECT DISTINCT CAST(batch_date AS DATE) AS d FROM raw_events)) WHERE r <= n // 2) THEN 1 ELSE 2 END AS INT) AS finished_in "
    f"FROM ({BACKFILL_RANGE_SQL})"
)

# Reference SQL (DuckDB): features of every ingested batch in Berlin time, numbered by customer.
_BERLIN_EVENTS_SQL = (
    "SELECT * REPLACE (CAST(local_at AS DATE) AS date, CAST(dayofweek(local_at) + 1 AS INT) AS weekday, CAST(hour(local_at) AS INT) AS "
    f"hour) FROM (SELECT *, create_date AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin' AS local_at FROM ({INGEST_EVENT_JSON_SQL})) "
    "WHERE batch_date IS NOT NULL"
)
FULL_RUN_LOCAL_TIME_SQL = (
    "SELECT batch_date, CAST(CASE WHEN customer_binary IS NULL THEN 0 ELSE dense_rank() OVER (PARTITION BY batch_date, "
    f"customer_binary IS NULL ORDER BY customer_binary) END AS INT) AS customer_no, {', '.join(EXPORT_COLUMNS)} FROM ("
    + features.BATCH_JOURNEY_FEATURES_SQL.replace(EXTRACT_EVENTS_SQL, _BERLIN_EVENTS_SQL)
    + ")"
)
