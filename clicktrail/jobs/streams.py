"""Streaming jobs run to completion over what has landed (``availableNow``).

Each starts its queries with checkpoints under the output folder, waits until every landed
file is processed, and returns the sink as a batch DataFrame. Run again with the same
``out`` and only files that landed since are processed. ``max_files`` bounds the files of one
micro-batch; without it, their size does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.jobs.ingest import INGEST_EVENT_JSON_SQL
from clicktrail.operators.extract import EXTRACT_EVENTS_SQL
from clicktrail.plans.daily import read_flat
from clicktrail.schemas import INGEST_SCHEMA
from clicktrail.session import scratch_path, shuffle_partitions
from clicktrail.sources.tables import read_table
from clicktrail.streaming import counts
from clicktrail.streaming.extract import start_extract
from clicktrail.streaming.ingest import start_ingest
from clicktrail.streaming.sources import (
    LINES_SCHEMA,
    RAW_STREAM_SCHEMA,
    file_stream,
    table_stream,
)
from clicktrail.streaming.windows import start_windowed_views, windowed_views


def _records(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    return table_stream(spark, root, "raw_events", RAW_STREAM_SCHEMA, max_files)


def stream_extract_events(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Extract landed records continuously into the flat table by batch date."""
    out = out or scratch_path(spark, "stream-extract")
    start_extract(_records(spark, root, max_files), f"{out}/flat", f"{out}/checkpoint").awaitTermination()
    return read_flat(spark, f"{out}/flat")


def _running(spark, root, out, purpose, keys_and_aggs, max_files):
    out = out or scratch_path(spark, purpose)
    keys, aggs = keys_and_aggs
    query = counts.start_running_counts(
        _records(spark, root, max_files), keys, aggs, f"{out}/counts", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return counts.current_counts(spark, f"{out}/counts", keys)


def stream_hourly_funnel(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Hourly product, cart and purchase views kept current as records stream in."""
    return _running(spark, root, out, "stream-hourly", counts.hourly_funnel_aggregates(), max_files)


def stream_journey_totals(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Journey view totals kept current as records stream in."""
    return _running(spark, root, out, "stream-journeys", counts.journey_total_aggregates(), max_files)


def stream_ingest_event_json(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Validate and flatten landed JSON lines continuously, quarantining bad lines."""
    out = out or scratch_path(spark, "stream-ingest")
    lines = table_stream(spark, root, "event_json", LINES_SCHEMA, max_files)
    landed = read_table(spark, root, "landed_files")
    queries = start_ingest(lines, landed, f"{out}/flat", f"{out}/quarantine", f"{out}/checkpoint")
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(INGEST_SCHEMA).parquet(f"{out}/flat").select(*INGEST_SCHEMA.fieldNames())


def stream_hourly_windows(
    spark: SparkSession, landing: str, out: str | None = None, lateness: str = "6 hours", max_files: int = 1
) -> DataFrame:
    """Closed one-hour view windows per customer over records landing under ``landing``,
    ``max_files`` landed files per micro-batch in arrival order.

    Only counts of open windows are kept between micro-batches. They are few, so a partition of them
    for each core will do; every further one would only add files to each micro-batch.
    """
    out = out or scratch_path(spark, "stream-windows")
    session = spark.newSession()  # the number of partitions is a setting of the session
    session.conf.set("spark.sql.shuffle.partitions", min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism))
    records = file_stream(session, landing, RAW_STREAM_SCHEMA, max_files_per_trigger=max_files)
    start_windowed_views(records, f"{out}/windows", f"{out}/checkpoint", lateness).awaitTermination()
    return spark.read.schema(windowed_views(records, lateness).schema).parquet(f"{out}/windows")


# Reference SQL (DuckDB): the stream's final content is the flat table of every record.
STREAM_EXTRACT_EVENTS_SQL = EXTRACT_EVENTS_SQL
STREAM_INGEST_EVENT_JSON_SQL = INGEST_EVENT_JSON_SQL
