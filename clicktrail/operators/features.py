"""Hourly and whole-journey funnel counts, and the journey feature table.

An *hour group* is (customer, visitor, hour of day) and a *journey* is (customer, visitor)
over the batch; a null customer or hour is a group of its own. A *view* is an event with a
URL. Every count here is a partial aggregation, so a visitor holding a tenth of all events
still adds only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.labels import label_columns
from clicktrail.operators.encoding import (
    encode_labels,
    label_counts,
    labeled_duckdb_sql,
    rank_vocabulary,
)
from clicktrail.operators.extract import with_flat
from clicktrail.operators.joins import join_on_keys, join_sized_keys
from clicktrail.schemas import DEFAULT_FUNNEL, EVENT_TYPE_CODES, FEATURE_SCHEMA, LABEL_COLUMNS
from clicktrail.session import materialize, shuffle_partitions

HOUR_KEYS = ["customer_binary", "user_binary", "hour"]
JOURNEY_KEYS = ["customer_binary", "user_binary"]


def _is_type(code: int) -> Column:
    return F.col("type_value") == F.lit(code)


def funnel_counts(funnel: Mapping[str, int], suffix: str, page: bool = True) -> list[Column]:
    """Count of views, and of views of each funnel step's type code."""
    out = [F.count("url").alias(f"page_views_{suffix}")] if page else []
    out += [
        F.count(F.when(_is_type(code), F.col("url"))).alias(f"{step}_views_{suffix}")
        for step, code in funnel.items()
    ]
    return out


def earliest_event() -> Column:
    """Smallest (create_date, id_binary) with nulls last in both, carrying the type code."""
    return F.min(
        F.struct(
            F.col("create_date").isNull().alias("no_time"),
            F.col("create_date").alias("time"),
            F.col("id_binary").isNull().alias("no_id"),
            F.col("id_binary").alias("id"),
            F.col("type_value").alias("type_value"),
        )
    )


def hourly_funnel(flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL) -> DataFrame:
    """Product, cart and purchase views per hour group; 0 when a step never occurs."""
    return flat.groupBy(*HOUR_KEYS).agg(*funnel_counts(funnel, "hour", page=False))


def hourly_page_views(flat: DataFrame) -> DataFrame:
    """Views of any type per hour group."""
    return flat.groupBy(*HOUR_KEYS).agg(F.count("url").alias("page_views_hour"))


def journey_totals(flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL) -> DataFrame:
    """Page, product, cart and purchase views per journey: the sum over its hour groups."""
    return flat.groupBy(*JOURNEY_KEYS).agg(*funnel_counts(funnel, "journey"))


def first_event_type(flat: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Type code of each journey's earliest event (by time, then id; nulls last), per group."""
    # Rows are sorted by these keys; the most selective one comes first, so it settles most comparisons.
    return flat.groupBy("user_binary", "customer_binary", *group_cols).agg(earliest_event().alias("_first")).select(
        *group_cols, *JOURNEY_KEYS, F.col("_first.type_value").alias("firstviewtypeloghour")
    )


def pivot_event_types(flat: DataFrame, codes: Sequence[int] = EVENT_TYPE_CODES) -> DataFrame:
    """Per hour group, one column of view counts per type code.

    A cell is null when the group has no event of that code, and otherwise counts the
    group's views of that code, which may be 0. Other codes still form their group.
    """
    pivoted = flat.groupBy(*HOUR_KEYS).pivot("type_value", list(codes)).agg(F.count("url"))
    return pivoted.select(
        *HOUR_KEYS, *[F.col(str(c)).cast("bigint").alias(f"type_{c}") for c in codes]
    )


COMBO_KEYS = ["customer_binary", "user_binary", "hour", "weekday", *LABEL_COLUMNS]


def event_combos(
    flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Events collapsed to one row per distinct (customer, visitor, hour, weekday, labels).

    All counts of the feature table are additive over these rows: the event count ``n`` and the
    view counts per funnel step. All are plain numbers, so Spark aggregates them by hash.
    """
    labels = label_columns()
    events = flat.select(
        *group_cols,
        "customer_binary",
        "user_binary",
        "hour",
        "weekday",
        *[labels[c].alias(c) for c in LABEL_COLUMNS],
        "url",
        "type_value",
    )
    return events.groupBy(*group_cols, *COMBO_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        *funnel_counts(funnel, "c"),
    )


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int, partitions: int) -> DataFrame:
    """Emit each row ``count_col`` times, spreading large counts over many tasks.

    A row's count is cut into pieces of at most ``chunk_rows``; pieces are hash-spread over
    ``partitions`` tasks before they are expanded, so no task expands more than its share.
    """
    n = F.col(count_col).cast("bigint")
    pieces = df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk_rows)))
    ).withColumn("_m", F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("_piece") * chunk_rows))
    spread = pieces.repartition(partitions, *[F.col(c) for c in df.columns], F.col("_piece"))
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_m")))).drop(
        count_col, "_piece", "_m", "_i"
    )


@dataclass
class FeatureTables:
    """The feature rows and the vocabulary that encoded them."""

    features: DataFrame
    vocabulary: DataFrame


def journey_features(
    flat: DataFrame,
    vocabulary: DataFrame | None = None,
    funnel: Mapping[str, int] = DEFAULT_FUNNEL,
    group_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
    chunk_rows: int = 1_000_000,
    store_vocabulary=None,
) -> FeatureTables:
    """Per event with a visitor: encoded labels plus hourly and journey view counts by type.

    ``group_cols`` (for example ``batch_date``) split the input into independent batches: each
    gets its own vocabulary, hour groups and journeys. Columns in ``keep`` are carried along
    without splitting anything. Without ``vocabulary`` the labels are
    refitted on all rows of the batch, anonymous ones included. ``store_vocabulary``, if
    given, is called with the fitted vocabulary and returns its stored copy. ``chunk_rows`` bounds
    how many rows one task expands from a single combination.

    Plan: events collapse to distinct label/time combinations (one shuffle of partial
    aggregates), hour groups and journeys are summed from those, attached back to the
    combinations, encoded, and only then expanded to one row per event. A second pass over the
    events finds the earliest one of each journey.
    """
    spark = flat.sparkSession
    combos = materialize(event_combos(flat, funnel, [*group_cols, *keep]), "event-combos")
    if vocabulary is None:
        fitted = rank_vocabulary(label_counts(combos, group_cols, weight="n"), group_cols)
        vocabulary = (
            store_vocabulary(fitted) if store_vocabulary else materialize(fitted, "vocabulary")
        )
    steps = list(funnel)
    known = combos.where(F.col("user_binary").isNotNull())
    hourly = known.groupBy(*group_cols, *HOUR_KEYS).agg(
        F.sum("page_views_c").alias("page_views_hour"),
        *[F.sum(f"{s}_views_c").alias(f"{s}_views_hour") for s in steps],
    )
    journeys = hourly.groupBy(*group_cols, *JOURNEY_KEYS).agg(
        F.sum("page_views_hour").alias("page_views_journey"),
        *[F.sum(f"{s}_views_hour").alias(f"{s}_views_journey") for s in steps],
    )
    journey_keys = ["user_binary", "customer_binary", *group_cols]
    journeys = join_on_keys(journeys, first_event_type(_with_visitor(flat), group_cols), journey_keys)
    groups = join_on_keys(hourly, journeys, journey_keys).select(
        *group_cols,
        *HOUR_KEYS,
        "page_views_hour",
        *[f"{s}_views_hour" for s in steps],
        "page_views_journey",
        *[f"{s}_views_journey" for s in steps],
        "firstviewtypeloghour",
    )
    rows = join_on_keys(
        known.select(*group_cols, *keep, *COMBO_KEYS, "n"), groups, [*journey_keys, "hour"]
    )
    encoded = encode_labels(rows, vocabulary, group_cols=group_cols)
    expanded = repeat_rows(encoded, "n", chunk_rows, shuffle_partitions(spark))
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_SCHEMA.fields]
    return FeatureTables(expanded.select(*group_cols, *keep, *columns), vocabulary)


def _duck_counts(suffix: str, page: bool = True) -> str:
    parts = [f"count(url) AS page_views_{suffix}"] if page else []
    parts += [
        f"count(CASE WHEN type_value = {code} THEN url END) AS {step}_views_{suffix}"
        for step, code in DEFAULT_FUNNEL.items()
    ]
    return ", ".join(parts)


# Reference SQL (DuckDB) for the hour-group and journey counts over the flat table.
HOURLY_FUNNEL_SQL = with_flat(
    f"SELECT customer_binary, user_binary, hour, {_duck_counts('hour', page=False)} "
    "FROM flat GROUP BY ALL"
)
HOURLY_PAGE_VIEWS_SQL = with_flat(
    "SELECT customer_binary, user_binary, hour, count(url) AS page_views_hour FROM flat GROUP BY ALL"
)
JOURNEY_TOTALS_SQL = with_flat(
    f"SELECT customer_binary, user_binary, {_duck_counts('journey')} FROM flat GROUP BY ALL"
)
FIRST_EVENT_TYPE_SQL = with_flat(
    "SELECT customer_binary, user_binary, type_value AS firstviewtypeloghour FROM ("
    "SELECT *, row_number() OVER (PARTITION BY customer_binary, user_binary ORDER BY "
    "create_date NULLS LAST, id_binary NULLS LAST) AS r FROM flat) WHERE r = 1"
)
PIVOT_EVENT_TYPES_SQL = with_flat(
    "SELECT customer_binary, user_binary, hour, "
    + ", ".join(
        f"CASE WHEN count(*) FILTER (WHERE type_value = {c}) > 0 THEN "
        f"count(url) FILTER (WHERE type_value = {c}) END AS type_{c}"
        for c in EVENT_TYPE_CODES
    )
    + " FROM flat GROUP BY ALL"
)


def _duck_features(vocab_cte: str, lookup: str) -> str:
    h = "PARTITION BY customer_binary, user_binary, hour"
    j = "PARTITION BY customer_binary, user_binary"
    counts = []
    for scope, w in (("hour", h), ("journey", j)):
        counts.append(f"count(url) OVER ({w}) AS page_views_{scope}")
        counts += [
            f"count(CASE WHEN type_value = {code} THEN url END) OVER ({w}) AS {step}_views_{scope}"
            for step, code in DEFAULT_FUNNEL.items()
        ]
    return with_flat(
        f", labeled AS ({labeled_duckdb_sql()}), {vocab_cte}, "
        "counted AS (SELECT *, "
        + ", ".join(counts)
        + f", first_value(type_value) OVER ({j} ORDER BY create_date NULLS LAST, id_binary NULLS "
        "LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS firstviewtypeloghour "
        "FROM labeled) SELECT customer_binary, user_binary, "
        + ", ".join(lookup.format(c=c) + f" AS {c}" for c in LABEL_COLUMNS)
        + ", weekday, hour, page_views_hour, product_views_hour, cart_views_hour, "
        "purchase_views_hour, page_views_journey, product_views_journey, cart_views_journey, "
        "purchase_views_journey, firstviewtypeloghour FROM counted l WHERE user_binary IS NOT NULL"
    )


# Reference SQL (DuckDB): the journey feature table, vocabulary refitted on all rows.
JOURNEY_FEATURES_SQL = _duck_features(
    "counts AS (SELECT column_name, label, count(*) AS n FROM labeled UNPIVOT (label FOR "
    "column_name IN (device, os, browser, referral_label)) GROUP BY ALL), vocab AS (SELECT "
    "column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, "
    "label) - 1 AS DOUBLE) AS label_index FROM counts)",
    "(SELECT label_index FROM vocab v WHERE v.column_name = '{c}' AND v.label = l.{c})",
)

# Reference SQL (DuckDB): the journey feature table encoded with the stored vocabulary.
JOURNEY_FEATURES_SAVED_VOCAB_SQL = _duck_features(
    "saved AS (SELECT DISTINCT column_name, label, label_index FROM saved_vocab), "
    "saved_size AS (SELECT column_name, count(*) AS k FROM saved GROUP BY column_name)",
    "CAST(coalesce((SELECT label_index FROM saved s WHERE s.column_name = '{c}' AND s.label = "
    "l.{c}), (SELECT k FROM saved_size z WHERE z.column_name = '{c}')) AS DOUBLE)",
)


def _with_visitor(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("user_binary").isNotNull())


def _attach(flat: DataFrame, keys: Sequence[str], *measures: Column) -> DataFrame:
    """Every event with a visitor, by its id, with the measures of its group."""
    known = _with_visitor(flat)
    counts = materialize(known.groupBy(*keys).agg(*measures, F.count(F.lit(1)).alias("_rows")), "groups")
    return join_sized_keys(known.select("id_binary", *keys), counts, keys, "_rows")


def attach_hourly_funnel(flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL) -> DataFrame:
    """Per event with a visitor, its hour group's product, cart and purchase views."""
    return _attach(flat, HOUR_KEYS, *funnel_counts(funnel, "hour", page=False))


def attach_hourly_page_views(flat: DataFrame) -> DataFrame:
    """Per event with a visitor, its hour group's views of any type."""
    return _attach(flat, HOUR_KEYS, F.count("url").alias("page_views_hour"))


def attach_journey(flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL) -> DataFrame:
    """Per event with a visitor, its journey's view totals and first event type."""
    events = _attach(flat, JOURNEY_KEYS, *funnel_counts(funnel, "journey"), earliest_event().alias("_first"))
    return events.withColumn("firstviewtypeloghour", F.col("_first.type_value")).drop("_first")


# Reference SQL (DuckDB): per event with a visitor, its group's counts (windows over groups).
ATTACH_HOURLY_FUNNEL_SQL = with_flat(
    "SELECT id_binary, customer_binary, user_binary, hour, "
    + ", ".join(
        f"count(CASE WHEN type_value = {code} THEN url END) OVER h AS {step}_views_hour"
        for step, code in DEFAULT_FUNNEL.items()
    )
    + " FROM flat WHERE user_binary IS NOT NULL "
    "WINDOW h AS (PARTITION BY customer_binary, user_binary, hour)"
)
ATTACH_HOURLY_PAGE_VIEWS_SQL = with_flat(
    "SELECT id_binary, customer_binary, user_binary, hour, count(url) OVER (PARTITION BY customer_binary, "
    "user_binary, hour) AS page_views_hour FROM flat WHERE user_binary IS NOT NULL"
)
ATTACH_JOURNEY_SQL = with_flat(
    "SELECT id_binary, customer_binary, user_binary, count(url) OVER j AS page_views_journey, "
    + ", ".join(
        f"count(CASE WHEN type_value = {code} THEN url END) OVER j AS {step}_views_journey"
        for step, code in DEFAULT_FUNNEL.items()
    )
    + ", first_value(type_value) OVER (j ORDER BY create_date NULLS LAST, id_binary NULLS LAST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS firstviewtypeloghour "
    "FROM flat WHERE user_binary IS NOT NULL WINDOW j AS (PARTITION BY customer_binary, user_binary)"
)


def _duck_batch_features() -> str:
    """DuckDB: journey features per batch date, each batch with its own vocabulary."""
    b = "batch_date"
    h = f"PARTITION BY {b}, customer_binary, user_binary, hour"
    j = f"PARTITION BY {b}, customer_binary, user_binary"
    counts = []
    for scope, w in (("hour", h), ("journey", j)):
        counts.append(f"count(url) OVER ({w}) AS page_views_{scope}")
        counts += [
            f"count(CASE WHEN type_value = {code} THEN url END) OVER ({w}) AS {step}_views_{scope}"
            for step, code in DEFAULT_FUNNEL.items()
        ]
    lookups = ", ".join(
        f"(SELECT label_index FROM vocab v WHERE v.{b} = l.{b} AND v.column_name = '{c}' "
        f"AND v.label = l.{c}) AS {c}"
        for c in LABEL_COLUMNS
    )
    return with_flat(
        f", labeled AS ({labeled_duckdb_sql()}), "
        f"counts AS (SELECT {b}, column_name, label, count(*) AS n FROM labeled UNPIVOT (label "
        "FOR column_name IN (device, os, browser, referral_label)) GROUP BY ALL), "
        f"vocab AS (SELECT {b}, column_name, label, CAST(row_number() OVER (PARTITION BY {b}, "
        "column_name ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index FROM counts), "
        "counted AS (SELECT *, "
        + ", ".join(counts)
        + f", first_value(type_value) OVER ({j} ORDER BY create_date NULLS LAST, id_binary NULLS "
        "LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS firstviewtypeloghour "
        f"FROM labeled) SELECT {b}, customer_binary, user_binary, {lookups}, weekday, hour, "
        "page_views_hour, product_views_hour, cart_views_hour, purchase_views_hour, "
        "page_views_journey, product_views_journey, cart_views_journey, purchase_views_journey, "
        "firstviewtypeloghour FROM counted l WHERE user_binary IS NOT NULL"
    )


# Reference SQL (DuckDB): features of every batch date computed separately.
BATCH_JOURNEY_FEATURES_SQL = _duck_batch_features()
