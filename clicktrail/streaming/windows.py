"""Views per customer in one-hour event-time windows, closed after a lateness allowance.

The watermark trails the latest event time seen by ``lateness``; a window is emitted once,
when the watermark passes its end, and events arriving for a window already closed are
dropped. State is kept only for open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.times import EPOCH_TEXT
from clicktrail.operators.extract import extract_events


def windowed_views(records: DataFrame, lateness: str = "6 hours", size: str = "1 hour", tz: str = "UTC") -> DataFrame:
    """Streaming views per (customer, event-time window) with a watermark on event time."""
    views = extract_events(records, tz).where(
        F.col("url").isNotNull() & F.col("create_date").isNotNull()
    )
    epoch = F.lit(EPOCH_TEXT).cast("timestamp_ntz")
    # Watermarks need an instant type; go through epoch microseconds so the session time
    # zone plays no part, and come back the same way.
    timed = views.withColumn(
        "event_time", F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("create_date")))
    )
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy("customer_binary", F.window("event_time", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_views"))
    )
    return counted.select(
        "customer_binary",
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), epoch).alias("window_start"),
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.end")), epoch).alias("window_end"),
        "n_views",
    )


def start_windowed_views(
    records: DataFrame, sink: str, checkpoint: str, lateness: str = "6 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Append each closed window's count to ``sink``."""
    return (
        windowed_views(records, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(sink)
    )
