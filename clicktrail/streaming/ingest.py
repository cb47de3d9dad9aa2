"""Continuous ingest of landed JSON lines: good lines to the flat table, bad ones to
quarantine, each through its own exactly-once file sink and checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators.extract import extract_events
from clicktrail.schemas import INGEST_COLUMNS
from clicktrail.sources import json_lines

FLAT_WITH_LINE = ["file_name", "line_no"]


def start_ingest(
    lines: DataFrame,
    landed: DataFrame,
    events_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    tz: str = "UTC",
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two queries; ``landed`` (landed_files) is a static lookup of batch dates."""
    parsed = json_lines.parse_lines(lines)
    files = landed.select("file_name", F.col("batch_date").cast("date").alias("batch_date"))
    raw = json_lines.flatten_events(parsed).join(files, "file_name", "left")
    events = extract_events(raw, tz, keep=tuple(FLAT_WITH_LINE)).select(*INGEST_COLUMNS)
    bad = json_lines.quarantine(parsed)
    trig = trigger or {"availableNow": True}
    good_q = (
        events.writeStream.format("parquet")
        .partitionBy("batch_date")
        .option("checkpointLocation", f"{checkpoint}/events")
        .trigger(**trig)
        .start(events_sink)
    )
    bad_q = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trig)
        .start(quarantine_sink)
    )
    return good_q, bad_q
