"""Continuous extract: landed records to the flat table, exactly once.

The file sink commits each micro-batch in its metadata log together with the checkpointed
source offsets, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators.extract import extract_events


def start_extract(
    records: DataFrame, sink: str, checkpoint: str, tz: str = "UTC", trigger: dict | None = None
) -> StreamingQuery:
    """Append extracted rows of a stream of landed records to ``sink`` by batch date."""
    writer = (
        extract_events(records, tz)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("batch_date")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(sink)
