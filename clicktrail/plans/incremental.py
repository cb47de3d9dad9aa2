"""Merging daily batches into stored keyed tables without double counting.

Each store keeps under its root:

- ``events/attempt=<attempt>/``: the events that each attempt at a merge added, by event ``date``;
- ``replaced/attempt=<attempt>/``: copies that an attempt found to be outdated, because it brought
  one of an earlier batch;
- ``log/``: one row per committed batch, written last; it is the commit point and names the
  attempt (and version of the state) that counts;
- the keyed table itself (``stats/`` by event date, or ``state/<attempt>/`` versions).

A batch already in the log is skipped, so re-merging it changes nothing. A merge that stopped
before its log row is done again in a new attempt; what the old one left is never read. Of an
event's copies that of the earliest batch counts, and within a batch that of the first file.
Batches may come in any order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from clicktrail.operators.features import earliest_event
from clicktrail.operators.joins import join_on_keys
from clicktrail.session import Scratch

STATS_COLUMNS = ["customer_binary", "date", "n_events", "n_views", "n_users"]
STATE_COLUMNS = [
    "customer_binary", "user_binary", "first_seen", "last_seen", "n_events", "n_views",
    "n_purchase_views", "first_type", "last_batch",
]
STATE_SCHEMA = (
    "customer_binary string, user_binary string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_events bigint, "
    "n_views bigint, n_purchase_views bigint, first_type bigint, last_batch date"
)
LOG_SCHEMA = "merged_in date, number int, attempt string"
REPLACED_SCHEMA = T.StructType([T.StructField("id_binary", T.StringType()), T.StructField("batch_date", T.DateType())])


class MergeStore:
    """Folders of one merged table."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.events = f"{self.root}/events"
        self.replaced = f"{self.root}/replaced"
        self.log = f"{self.root}/log"
        self.stats = f"{self.root}/stats"
        self.state = f"{self.root}/state"

    def committed(self, spark: SparkSession) -> list[Row]:
        """Committed batches in the order of their commits (one small row each)."""
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(self.log)
        except AnalysisException:  # nothing merged yet
            return []
        return log.orderBy("number").collect()

    def commit(self, spark: SparkSession, batch: dt.date, attempt: str) -> None:
        row = (batch, len(self.committed(spark)) + 1, attempt)
        spark.createDataFrame([row], LOG_SCHEMA).write.mode("append").parquet(self.log)

    def read(self, spark: SparkSession, path: str, attempts: list[str], schema: T.StructType) -> DataFrame:
        """The rows that ``attempts`` stored under ``path``."""
        whole = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
        try:
            rows = spark.read.schema(whole).parquet(path)
        except AnalysisException:  # nothing stored there yet
            return spark.createDataFrame([], schema)
        return rows.where(F.col("attempt").isin(attempts)).select(*schema.fieldNames())

    def current_events(self, spark: SparkSession, attempts: list[str], schema: T.StructType) -> DataFrame:
        """One copy of every event that ``attempts`` merged."""
        gone = self.read(spark, self.replaced, attempts, REPLACED_SCHEMA).select("id_binary", "batch_date")
        return self.read(spark, self.events, attempts, schema).join(gone, ["id_binary", "batch_date"], "left_anti")


def _date_filter(dates: list) -> F.Column:
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin([F.lit(d) for d in known]) if known else F.lit(False)
    return cond | F.col("date").isNull() if None in dates else cond


def _store_events(
    spark: SparkSession, store: MergeStore, batch: DataFrame, batch_date: dt.date, replace: bool = True
) -> tuple[str, list]:
    """Store the events of ``batch`` that have no copy of an earlier batch yet (without ``replace``:
    none at all); return the attempt that holds them and the event dates that change.

    ``batch`` has ``id_binary``, ``batch_date``, ``date`` and ``file_name``. Copies may differ in their
    date, so ids are looked up among all merged events; only ids and dates of those are read.
    """
    attempt = f"{batch_date.isoformat()}-{uuid.uuid4().hex}"
    scratch = Scratch(spark, "merge")
    rest = [c for c in batch.columns if c not in ("id_binary", "file_name")]
    copies = batch.groupBy("id_binary").agg(F.min(F.struct("file_name", *rest)).alias("_copy"))
    copies = copies.select("id_binary", *[f"_copy.{c}" for c in rest])
    merged = store.current_events(spark, [r.attempt for r in store.committed(spark)], copies.schema)
    merged = merged.select("id_binary", F.col("batch_date").alias("_old_batch"), F.col("date").alias("_old_date"))
    found = scratch.store(join_on_keys(copies, merged, ["id_binary"], "left"), "found")
    fresh = found.where("_old_batch IS NULL OR _old_batch > batch_date" if replace else "_old_batch IS NULL")
    outdated = fresh.where("_old_batch IS NOT NULL")
    dates = [r[0] for r in fresh.select("date").union(outdated.select("_old_date")).distinct().collect()]
    fresh.select(*copies.columns).hint("rebalance", "date").write.partitionBy("date").parquet(f"{store.events}/attempt={attempt}")
    old = outdated.select("id_binary", F.col("_old_batch").alias("batch_date"))
    old.write.parquet(f"{store.replaced}/attempt={attempt}")
    scratch.drop()
    return attempt, dates


def merge_daily_customer_stats(
    spark: SparkSession, store: MergeStore, flat_batch: DataFrame, batch_date: dt.date
) -> None:
    """Merge one batch into per-(customer, event date) traffic; late events update old dates."""
    committed = store.committed(spark)
    if batch_date in [r.merged_in for r in committed]:
        return
    batch = flat_batch.select("id_binary", "customer_binary", "date", "user_binary", "url", "batch_date", "file_name")
    attempt, dates = _store_events(spark, store, batch, batch_date)
    events = T.StructType([f for f in batch.schema.fields if f.name != "file_name"])
    counted = store.current_events(spark, [*(r.attempt for r in committed), attempt], events)
    # One row for each date, so that a date whose last event went is replaced too.
    marks = spark.createDataFrame([(d,) for d in dates], "date date")
    counted = counted.where(_date_filter(dates)).unionByName(marks, allowMissingColumns=True)
    # The store holds each event once, so only visitors need a distinct count.
    stats = counted.groupBy("customer_binary", "date").agg(
        F.count("batch_date").alias("n_events"),
        F.count("url").alias("n_views"),
        F.count_distinct("user_binary").alias("n_users"),
    )
    (
        stats.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(store.stats)
    )
    store.commit(spark, batch_date, attempt)


def read_daily_customer_stats(spark: SparkSession, store: MergeStore) -> DataFrame:
    schema = "customer_binary string, n_events bigint, n_views bigint, n_users bigint, date date"
    if not store.committed(spark):
        return spark.createDataFrame([], schema).select(*STATS_COLUMNS)
    return spark.read.schema(schema).parquet(store.stats).where("n_events > 0").select(*STATS_COLUMNS)


def _add(a: str, b: str) -> F.Column:
    return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))


def merge_journey_state(
    spark: SparkSession, store: MergeStore, flat_batch: DataFrame, batch_date: dt.date
) -> None:
    """Merge one batch's new events into the cumulative per-journey state.

    An event that any batch has merged is not new: a state can't give back what a copy added.
    """
    committed = store.committed(spark)
    if batch_date in [r.merged_in for r in committed]:
        return
    cols = ["id_binary", "customer_binary", "user_binary", "create_date", "url", "type_value", "date", "batch_date"]
    known = flat_batch.where(F.col("user_binary").isNotNull()).select(*cols, "file_name")
    attempt, _ = _store_events(spark, store, known, batch_date, replace=False)
    fresh = store.read(spark, store.events, [attempt], known.select(*cols).schema)
    keys = ["customer_binary", "user_binary"]
    delta = fresh.groupBy(*keys).agg(
        F.min("create_date").alias("d_first_seen"),
        F.max("create_date").alias("d_last_seen"),
        F.count(F.lit(1)).alias("d_n_events"),
        F.count("url").alias("d_n_views"),
        F.count(F.when(F.col("type_value") == 5, F.col("url"))).alias("d_n_purchase_views"),
        earliest_event().alias("d_first"),
    )
    if not committed:
        merged = delta.select(
            *keys,
            F.col("d_first_seen").alias("first_seen"),
            F.col("d_last_seen").alias("last_seen"),
            F.col("d_n_events").alias("n_events"),
            F.col("d_n_views").alias("n_views"),
            F.col("d_n_purchase_views").alias("n_purchase_views"),
            F.col("d_first").alias("first"),
            F.lit(batch_date).alias("last_batch"),
        )
    else:
        old = spark.read.parquet(f"{store.state}/{committed[-1].attempt}")
        both = join_on_keys(old, delta, keys, "full_outer")
        merged = both.select(
            *keys,
            F.least("first_seen", "d_first_seen").alias("first_seen"),
            F.greatest("last_seen", "d_last_seen").alias("last_seen"),
            _add("n_events", "d_n_events").alias("n_events"),
            _add("n_views", "d_n_views").alias("n_views"),
            _add("n_purchase_views", "d_n_purchase_views").alias("n_purchase_views"),
            F.least("first", "d_first").alias("first"),
            F.greatest("last_batch", F.when(F.col("d_n_events").isNotNull(), F.lit(batch_date))).alias("last_batch"),
        )
    merged.write.parquet(f"{store.state}/{attempt}")
    store.commit(spark, batch_date, attempt)


def read_journey_state(spark: SparkSession, store: MergeStore) -> DataFrame:
    committed = store.committed(spark)
    if not committed:
        return spark.createDataFrame([], STATE_SCHEMA)
    state = spark.read.parquet(f"{store.state}/{committed[-1].attempt}")
    return state.select(
        *STATE_COLUMNS[:7], F.col("first.type_value").alias("first_type"), "last_batch"
    )


def merge_batches(spark, store, flat: DataFrame, merge_one, batches=None) -> None:
    """Merge the batches of ``flat``, which carries ``file_name``, one after another: ``batches``, or
    all in order of their dates."""
    if batches is None:
        batches = sorted(r["batch_date"] for r in flat.select("batch_date").distinct().collect())
    for day in batches:
        merge_one(spark, store, flat.where(F.col("batch_date") == F.lit(day)), day)
