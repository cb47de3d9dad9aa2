"""The daily extract-transform-load run and backfills over a range of batch dates.

Every stage stores its output by ``batch_date`` under one output root:

- ``flat/``        the flat event table (dynamic partition overwrite: a rerun replaces only
  the dates it covers);
- ``vocabulary/``  each batch's fitted label vocabulary;
- ``features/``    the journey features of each batch;
- ``export/batch_date=<d>/customer_no=<n>/``  the per-customer CSV export, each day's
  folder replaced as a whole;
- ``manifest/``    the customers written per day;
- ``finished/``    one marker per finished date, so a stopped backfill resumes without
  redoing finished dates and redoes an unfinished one completely.

Batches never share vocabularies, journeys or customer numbers: ``batch_date`` is part of
every grouping key. Several dates are therefore computed and written in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from clicktrail.operators.export import EXPORT_SCHEMA, MANIFEST_COLUMNS, number_customers, write_customer_export
from clicktrail.operators.extract import extract_events
from clicktrail.operators.features import journey_features
from clicktrail.schemas import EXPORT_COLUMNS, FEATURE_COLUMNS, FEATURE_SCHEMA, FLAT_SCHEMA, INGEST_COLUMNS, INGEST_SCHEMA
from clicktrail.sources import json_lines
from clicktrail.sources.csv_files import CSV_OPTIONS

MANIFEST_SCHEMA = "batch_date date, customer_no int, customer_binary string, n_rows bigint"
#: What the folder names of an export tell.
EXPORT_KEYS = [T.StructField("batch_date", T.DateType()), T.StructField("customer_no", T.IntegerType())]
QUARANTINE_SCHEMA = "file_name string, line_no bigint, body string, reason string, batch_date date"


class Layout:
    """Folder layout of one deployment's stage outputs."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.flat = f"{self.root}/flat"
        self.vocabulary = f"{self.root}/vocabulary"
        self.features = f"{self.root}/features"
        self.export = f"{self.root}/export"
        self.manifest = f"{self.root}/manifest"
        self.finished = f"{self.root}/finished"
        self.ingested = f"{self.root}/ingested"
        self.quarantine = f"{self.root}/quarantine"
        self.ingests = f"{self.root}/ingests"

    def export_day(self, day: dt.date) -> str:
        return f"{self.export}/batch_date={day.isoformat()}"


def _dates(days: Iterable) -> list[dt.date]:
    return sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})


def _in(days: Sequence[dt.date] | None):
    """Filter on the batch dates ``days``; ``None`` keeps every date."""
    if days is None:
        return F.lit(True)
    return F.col("batch_date").isin([F.lit(d) for d in days])


def write_by_day(df: DataFrame, path: str) -> None:
    """Replace the dates that ``df`` holds. Rows are gathered by date first, large dates in
    several tasks, so a date has about as many files as its size needs."""
    (
        df.hint("rebalance", "batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(path)
    )


def extract_stage(
    raw: DataFrame, layout: Layout, days: Sequence[dt.date] | None, tz: str = "UTC"
) -> None:
    """Store the flat events of the batches ``days`` (all when None), replacing only the
    dates written."""
    write_by_day(extract_events(raw.where(_in(days)), tz), layout.flat)


def ingest_stage(lines: DataFrame, landed: DataFrame, layout: Layout, tz: str = "UTC") -> None:
    """Validate landed JSON lines once; store good ones as flat events and bad ones in the
    quarantine, both by batch date.

    Re-ingesting a file replaces its rows and no others: every row carries the number of its
    ingest, and the last one that finished for a file is the one that counts. A run that
    stopped before it was logged leaves nothing that is read. Lines of files missing from
    ``landed`` get a null batch date, a partition of its own.
    """
    spark = lines.sparkSession
    files = landed.select("file_name", F.col("batch_date").cast("date").alias("batch_date"))
    past = _ingests(spark, layout).agg(F.max("ingest")).first()[0]
    # A run that stopped may have used the next number already, hence the random part.
    number = F.lit(((past or 0) >> 32) + 1 << 32 | secrets.randbits(32))

    def store(rows: DataFrame, path: str) -> None:
        rows = rows.withColumn("ingest", number).hint("rebalance", "batch_date")
        rows.write.mode("append").partitionBy("batch_date").parquet(path)

    # Parsed once, read by both writes.
    parsed = json_lines.parse_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        raw = json_lines.flatten_events(parsed).join(files, "file_name", "left")
        store(extract_events(raw, tz, keep=("file_name", "line_no")).select(*INGEST_COLUMNS), layout.ingested)
        store(json_lines.quarantine(parsed).join(files, "file_name", "left"), layout.quarantine)
    finally:
        parsed.unpersist()
    done = lines.select("file_name").distinct().withColumn("ingest", number)
    done.write.mode("append").parquet(layout.ingests)


def _ingests(spark: SparkSession, layout: Layout) -> DataFrame:
    """The finished ingests of each file."""
    return _read(spark, layout.ingests, T.StructType.fromDDL("file_name string, ingest bigint"))


def _current(spark: SparkSession, layout: Layout, path: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("ingest", T.LongType())])).parquet(path)
    last = _ingests(spark, layout).groupBy("file_name").agg(F.max("ingest").alias("ingest"))
    return rows.join(last, ["file_name", "ingest"], "left_semi").drop("ingest")


def read_ingested(spark: SparkSession, layout: Layout) -> DataFrame:
    """The good events of every file's last ingest."""
    return _current(spark, layout, layout.ingested, INGEST_SCHEMA).select(*INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, layout: Layout) -> DataFrame:
    """The bad lines of every file's last ingest, with the reason."""
    return _current(spark, layout, layout.quarantine, T.StructType.fromDDL(QUARANTINE_SCHEMA))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table; no rows where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """Flat events stored by batch date, in column order."""
    return _read(spark, path, FLAT_SCHEMA).select(*FLAT_SCHEMA.fieldNames())


def read_features(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored features of all batches; no rows where no event had a visitor."""
    return _read(spark, layout.features, T.StructType([*FEATURE_SCHEMA.fields, T.StructField("batch_date", T.DateType())]))


def transform_stage(spark: SparkSession, layout: Layout, days: Sequence[dt.date] | None) -> None:
    """Fit each batch's vocabulary and store it with the batch's journey features (all stored
    batches when ``days`` is None)."""
    flat = read_flat(spark, layout.flat).where(_in(days))

    def store(vocab: DataFrame) -> DataFrame:
        write_by_day(vocab, layout.vocabulary)
        return spark.read.schema(vocab.schema).parquet(layout.vocabulary).where(_in(days))

    result = journey_features(flat, group_cols=["batch_date"], store_vocabulary=store)
    write_by_day(result.features, layout.features)


def load_stage(spark: SparkSession, layout: Layout, days: Sequence[dt.date]) -> None:
    """Number each day's customers, export them per customer and store the manifest."""
    features = read_features(spark, layout).where(_in(days))
    export_days(layout, features, number_customers(features, ["batch_date"]), days)


def export_days(layout: Layout, features: DataFrame, numbers: DataFrame, days: Sequence[dt.date]) -> None:
    """Replace the exports of ``days`` and their manifest. ``numbers`` has the customer numbers of
    each date.

    The folder of each day is emptied first, so that no customer of an earlier run stays; then one
    write fills them all, sharing the rows out to tasks whatever the size of a day.
    """
    if not days:
        return
    features = features.where(_in(days))
    nothing = numbers.where(F.lit(False)).select("customer_no", "customer_binary")
    for day in days:
        nothing.write.mode("overwrite").partitionBy("customer_no").csv(layout.export_day(day))
    manifest = write_customer_export(features, numbers, layout.export, group_cols=["batch_date"])
    write_by_day(manifest.select(*MANIFEST_COLUMNS, "batch_date"), layout.manifest)


def finished_dates(spark: SparkSession, layout: Layout) -> set[dt.date]:
    """Dates whose run completed, from the finished markers (a small table)."""
    try:
        rows = spark.read.parquet(layout.finished).select("batch_date").distinct().collect()
    except AnalysisException:  # nothing finished yet
        return set()
    return {r["batch_date"] for r in rows}


def _mark_finished(spark: SparkSession, layout: Layout, days: Sequence[dt.date]) -> None:
    marks = spark.createDataFrame([(d,) for d in days], "batch_date date").withColumn(
        "finished_at", F.current_timestamp()
    )
    write_by_day(marks, layout.finished)


def run_days(
    spark: SparkSession, raw: DataFrame, layout: Layout, days: Iterable, tz: str = "UTC"
) -> None:
    """Extract, transform and load the batches ``days``, then mark them finished."""
    days = _dates(days)
    if not days:
        return
    extract_stage(raw, layout, days, tz)
    _run_extracted(spark, layout, days)


def _run_extracted(spark: SparkSession, layout: Layout, days: Sequence[dt.date]) -> None:
    """Transform and load batches whose flat events are stored, then mark them finished."""
    transform_stage(spark, layout, days)
    load_stage(spark, layout, days)
    _mark_finished(spark, layout, days)


def run_ingested(spark: SparkSession, layout: Layout) -> list[dt.date]:
    """Transform and load every batch date that has ingested events, each by itself, and return
    the dates. Lines of files that are not listed belong to no batch and stay out."""
    events = read_ingested(spark, layout).where("batch_date is not null").select(*FLAT_SCHEMA.fieldNames())
    days = [r["batch_date"] for r in events.select("batch_date").distinct().sort("batch_date").collect()]
    if days:
        write_by_day(events, layout.flat)
        _run_extracted(spark, layout, days)
    return days


def read_exports(spark: SparkSession, layout: Layout, days: Sequence[dt.date]) -> DataFrame:
    """Every row in the export files of ``days``, with its batch date and customer number."""
    if not days:
        return spark.createDataFrame([], T.StructType([*EXPORT_KEYS, *EXPORT_SCHEMA.fields]))
    schema = T.StructType([*EXPORT_SCHEMA.fields, *EXPORT_KEYS])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).csv(layout.export)
    return rows.where(_in(days)).select(*[f.name for f in EXPORT_KEYS], *EXPORT_COLUMNS)


def read_manifest(spark: SparkSession, layout: Layout, days: Iterable) -> DataFrame:
    days = _dates(days)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(layout.manifest).where(_in(days))
    return manifest.select("batch_date", *MANIFEST_COLUMNS)


def daily_run(spark: SparkSession, raw: DataFrame, layout: Layout, day, tz: str = "UTC") -> DataFrame:
    """Run one batch date end to end and return its manifest (no rows if it has no data)."""
    if day is None:  # the latest date of a table without rows
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    day = _dates([day])[0]
    if raw.where(F.col("batch_date") == F.lit(day)).limit(1).count() == 0:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    run_days(spark, raw, layout, [day], tz)
    return read_manifest(spark, layout, [day])


def batch_dates(raw: DataFrame, first=None, last=None) -> list[dt.date]:
    """The batch dates with data in ``[first, last]``, in ascending order."""
    present = raw.select(F.col("batch_date").cast("date").alias("batch_date")).distinct()
    if first is not None:
        present = present.where(F.col("batch_date") >= F.lit(_dates([first])[0]))
    if last is not None:
        present = present.where(F.col("batch_date") <= F.lit(_dates([last])[0]))
    return sorted(r["batch_date"] for r in present.collect())


def backfill(
    spark: SparkSession,
    raw: DataFrame,
    layout: Layout,
    first=None,
    last=None,
    days_per_run: int = 7,
    tz: str = "UTC",
) -> DataFrame:
    """Run every batch date with data in ``[first, last]``, skipping dates already finished.

    The landed records are read and extracted once for all these dates. Dates are then processed
    ``days_per_run`` at a time (each still its own batch) and marked finished per group. After a
    stop, every date not marked is redone whole, from its landed records.
    Returns the union of the per-date manifests.
    """
    days = batch_dates(raw, first, last)
    done = finished_dates(spark, layout)
    todo = [d for d in days if d not in done]
    if todo:
        extract_stage(raw, layout, todo, tz)
    for i in range(0, len(todo), days_per_run):
        _run_extracted(spark, layout, todo[i : i + days_per_run])
    if not days:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return read_manifest(spark, layout, days)


def batch_features(spark: SparkSession, layout: Layout, days: Iterable | None = None) -> DataFrame:
    """The stored journey features of ``days`` (all when None), with their batch date first."""
    features = read_features(spark, layout).where(_in(None if days is None else _dates(days)))
    return features.select("batch_date", *FEATURE_COLUMNS)
