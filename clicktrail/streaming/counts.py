"""Running counts kept as streaming state and published as a table by key.

The aggregation state lives in the query's checkpoint, so counts survive restarts. Each
micro-batch emits only the keys whose counts changed; they are stored under ``updates`` with the
number of the micro-batch, which replaces them when it is retried. Every few micro-batches the
table as it stands is stored whole, under ``whole``, so reading it takes the last whole copy and
the few updates since, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators.extract import extract_events
from clicktrail.operators.features import HOUR_KEYS, JOURNEY_KEYS, funnel_counts
from clicktrail.schemas import DEFAULT_FUNNEL

#: Number of the micro-batch, in the folder names of both parts.
BATCH = "micro_batch"


def _store(rows: DataFrame, part: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{part}/{BATCH}={batch_id}")


def start_running_counts(
    records: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence,
    path: str,
    checkpoint: str,
    tz: str = "UTC",
    trigger: dict | None = None,
    whole_every: int = 20,
) -> StreamingQuery:
    """Keep ``aggregates`` per ``keys`` over extracted records in the table at ``path``, which is
    stored whole after every ``whole_every`` micro-batches."""
    counts = extract_events(records, tz).groupBy(*keys).agg(*aggregates)
    spark = records.sparkSession
    for part in ("whole", "updates"):  # a table without rows, until some come
        spark.createDataFrame([], counts.schema).write.mode("ignore").parquet(f"{path}/{part}/{BATCH}=-1")

    def update(changed: DataFrame, batch_id: int) -> None:
        _store(changed, f"{path}/updates", batch_id)
        if batch_id % whole_every == whole_every - 1:
            _store(current_counts(changed.sparkSession, path, keys), f"{path}/whole", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_counts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest counts of every key (keys may be null; null is a key of its own)."""
    whole, updates = (spark.read.parquet(f"{path}/{part}") for part in ("whole", "updates"))
    last = whole.select(BATCH).distinct().agg(F.max(BATCH)).first()[0]
    last = -1 if last is None else last
    rows = whole.where(F.col(BATCH) == last).unionByName(updates.where(F.col(BATCH) > last))
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def hourly_funnel_aggregates(funnel: Mapping[str, int] = DEFAULT_FUNNEL):
    return HOUR_KEYS, funnel_counts(funnel, "hour", page=False)


def journey_total_aggregates(funnel: Mapping[str, int] = DEFAULT_FUNNEL):
    return JOURNEY_KEYS, funnel_counts(funnel, "journey")
