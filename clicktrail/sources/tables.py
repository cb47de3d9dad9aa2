"""Access to the stored tables of one deployment: ``<root>/<name>.parquet``.

Parquet keeps filters and column selections pushed into the scan; callers select only the
columns they use so the reader prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.schemas import LANDED_EVENT_SCHEMA

TABLES = ("raw_events", "event_json", "landed_files", "event_types", "saved_vocab")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def widen(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as a few large row groups is read by a few tasks, which then also run
    every per-row expression up to the first shuffle. Large tables already split into many
    more partitions than cores and are left alone. Filters and column selections still reach
    the scan: Catalyst pushes them below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of the deployment rooted at ``root``."""
    return widen(spark.read.parquet(table_path(root, name)))


def read_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed event records with their batch date and file, as stored by the exporter."""
    return widen(spark.read.schema(LANDED_EVENT_SCHEMA).parquet(table_path(root, "raw_events")))
