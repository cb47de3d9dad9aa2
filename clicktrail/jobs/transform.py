"""Transform-stage jobs over the stored tables of a deployment rooted at ``root``.

Each reads ``raw_events`` (and ``saved_vocab`` where named), extracts it in UTC and returns
the result lazily; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import encoding, features
from clicktrail.operators.extract import extract_events
from clicktrail.plans import daily
from clicktrail.session import scratch_path
from clicktrail.sources.tables import read_raw_events, read_table


def flat_events(spark: SparkSession, root: str, tz: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """The flat event table over every landed record, followed by the landed columns ``keep``."""
    return extract_events(read_raw_events(spark, root), tz, keep)


def hourly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Product, cart and purchase views per customer, visitor and hour of day."""
    return features.hourly_funnel(flat_events(spark, root))


def hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Views of any type per customer, visitor and hour of day."""
    return features.hourly_page_views(flat_events(spark, root))


def journey_totals(spark: SparkSession, root: str) -> DataFrame:
    """Page, product, cart and purchase views per customer and visitor."""
    return features.journey_totals(flat_events(spark, root))


def first_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Type code of each journey's earliest event."""
    return features.first_event_type(flat_events(spark, root))


def pivot_event_types(spark: SparkSession, root: str) -> DataFrame:
    """One column of view counts per type code, per hour group."""
    return features.pivot_event_types(flat_events(spark, root))


def category_labels(spark: SparkSession, root: str) -> DataFrame:
    """The four labels of every event, missing ones as '0'."""
    return encoding.category_labels(flat_events(spark, root))


def fit_category_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the frequency vocabulary of the four labels over every landed record, store it as
    a table (``out``, or a fresh folder under the checkpoint root) and return it as stored."""
    path = out or scratch_path(spark, "vocabulary")
    vocab = encoding.fit_category_index(flat_events(spark, root)).select(*encoding.VOCAB_COLUMNS)
    vocab.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Labels of every event encoded with a vocabulary fitted on all landed records."""
    return encoding.encode_categories(flat_events(spark, root))


def encode_with_saved_vocab(spark: SparkSession, root: str) -> DataFrame:
    """Labels of every event encoded with the stored vocabulary."""
    return encoding.encode_with_saved_vocab(
        flat_events(spark, root), read_table(spark, root, "saved_vocab")
    )


def vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored vocabulary against a fresh fit: labels new, gone and moved."""
    fresh = encoding.fit_category_index(flat_events(spark, root))
    return encoding.vocabulary_drift(fresh, read_table(spark, root, "saved_vocab"))


def unseen_label_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per label column, rows whose label the stored vocabulary lacks."""
    return encoding.unseen_label_rate(
        flat_events(spark, root), read_table(spark, root, "saved_vocab")
    )


def journey_features(
    spark: SparkSession, root: str, out: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """The flagship feature table over all landed records taken as one batch.

    Stored under ``out`` (or a fresh folder under the checkpoint root): ``features`` by
    ``batch_date``, and ``vocabulary``, which later batches can be encoded with.
    """
    layout = daily.Layout(out or scratch_path(spark, "journey-features"))

    def store(vocabulary: DataFrame) -> DataFrame:
        vocabulary.write.mode("overwrite").parquet(layout.vocabulary)
        return spark.read.schema(vocabulary.schema).parquet(layout.vocabulary)

    built = features.journey_features(flat_events(spark, root, tz), keep=["batch_date"], store_vocabulary=store)
    rows = built.features.hint("rebalance", "batch_date")
    rows.write.mode("overwrite").partitionBy("batch_date").parquet(layout.features)
    return daily.read_features(spark, layout).drop("batch_date")


def journey_features_saved_vocab(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with labels encoded by the stored vocabulary."""
    saved = encoding.saved_vocabulary(read_table(spark, root, "saved_vocab"))
    return features.journey_features(flat_events(spark, root), vocabulary=saved).features


def attach_hourly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per event with a visitor, its hour group's product, cart and purchase views."""
    return features.attach_hourly_funnel(flat_events(spark, root))


def attach_hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Per event with a visitor, its hour group's page views."""
    return features.attach_hourly_page_views(flat_events(spark, root))


def attach_journey(spark: SparkSession, root: str) -> DataFrame:
    """Per event with a visitor, its journey's view totals and first event type."""
    return features.attach_journey(flat_events(spark, root))
