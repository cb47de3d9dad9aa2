"""What visitors do over time at a shop: visits, open carts, the source of purchases, returns.

A very active visitor may hold a large part of all events, so no step sorts a visitor's events in
one task. Events are first summed up by *slot*, a fixed stretch of time, and only slots, of which
a year has a bounded number, are put in order for each visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.times import EPOCH_TEXT
from clicktrail.functions.urls import url_host
from clicktrail.operators.encoding import duckdb_host
from clicktrail.operators.features import JOURNEY_KEYS
from clicktrail.operators.joins import join_hot_keys, join_on_keys
from clicktrail.operators.quality import DEDUPE_ALL_SQL
from clicktrail.schemas import DEFAULT_FUNNEL

CART, PURCHASE = DEFAULT_FUNNEL["cart"], DEFAULT_FUNNEL["purchase"]


def known_visitors(events: DataFrame) -> DataFrame:
    """Events that have a visitor and a time."""
    return events.where(F.col("user_binary").isNotNull() & F.col("create_date").isNotNull())


def time_slot(minutes: int) -> Column:
    """Microsecond at which the ``minutes`` long slot of ``create_date`` starts."""
    at = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), F.col("create_date"))
    return at - F.pmod(at, F.lit(minutes * 60_000_000))


def _earliest(value: Column, when: Column | None = None) -> Column:
    """``value`` of the earliest event (by time, then id, nulls last), as a struct to compare."""
    event = F.struct("create_date", F.col("id_binary").isNull().alias("no_id"), "id_binary", value.alias("value"))
    return F.min(event if when is None else F.when(when, event))


def number_visits(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``session_no``, the visit that each of a visitor's slots belongs to, from 1 by time.

    Slots are ``gap_minutes`` long and have the times of their first and last event.
    """
    by_time = Window.partitionBy(*JOURNEY_KEYS).orderBy("slot")
    gap = F.col("started_at") - F.lag("ended_at").over(by_time) > F.make_dt_interval(mins=F.lit(gap_minutes))
    slots = slots.withColumn("opens", F.coalesce(gap, F.lit(True)).cast("bigint"))
    return slots.withColumn("session_no", F.sum("opens").over(by_time)).drop("opens")


def visit_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each visitor to each customer, numbered from 1 by time.

    A visit ends when more than ``gap_minutes`` pass without an event. Slots are as long as that
    gap, so no visit ends inside one and a visit is a run of whole slots.
    """
    view = F.col("url").isNotNull()
    views = {"page": view} | {step: view & (F.col("type_value") == code) for step, code in DEFAULT_FUNNEL.items()}
    slots = known_visitors(events).groupBy(*JOURNEY_KEYS, time_slot(gap_minutes).alias("slot")).agg(
        F.min("create_date").alias("started_at"),
        F.max("create_date").alias("ended_at"),
        F.count("*").alias("n_events"),
        *[F.count_if(is_view).alias(f"{step}_views") for step, is_view in views.items()],
        _earliest(F.col("url"), view).alias("entry"),
        _earliest(F.col("referrer")).alias("first"),
    )
    slots = number_visits(slots, gap_minutes)
    visits = slots.groupBy(*JOURNEY_KEYS, "session_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(n).alias(n) for n in ("n_events", *(f"{step}_views" for step in views))],
        F.min("entry").alias("entry"),
        F.min("first").alias("first"),
    )
    return visits.select(
        *[c for c in visits.columns if c not in ("entry", "first")],
        F.col("entry.value").alias("entry_url"),
        url_host(F.col("first.value")).alias("entry_host"),
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products put in the cart after the visitor's last purchase at the customer, if any.

    A purchase clears the whole cart.
    """
    events = known_visitors(events)
    bought = events.where(F.col("type_value") == PURCHASE).groupBy(*JOURNEY_KEYS)
    carts = events.where(F.col("type_value") == CART).select(*JOURNEY_KEYS, "item_binary", "create_date")
    carts = join_hot_keys(carts, bought.agg(F.max("create_date").alias("bought_at")), JOURNEY_KEYS, "left")
    left = carts.where(F.col("bought_at").isNull() | (F.col("create_date") > F.col("bought_at")))
    return left.groupBy(*JOURNEY_KEYS, "item_binary").agg(
        F.count("*").alias("n_cart_events"), F.max("create_date").alias("last_cart_at")
    )


def purchase_attribution(events: DataFrame, slot_minutes: int = 60) -> DataFrame:
    """Each purchase with the last outside site that led its visitor to the customer before.

    Such a touch is an event whose referrer has another host than its own URL. The latest one
    is looked up in the purchase's own slot, and otherwise carried over from earlier slots.
    """
    host = url_host(F.col("referrer"))
    outside = host.isNotNull() & ~host.eqNullSafe(url_host(F.col("url")))
    touch = F.when(outside, F.struct("create_date", "id_binary", host.alias("host")))
    events = known_visitors(events).select(
        "id_binary", *JOURNEY_KEYS, "create_date", "type_value", time_slot(slot_minutes).alias("slot"), touch.alias("touch")
    )
    events = events.where(F.col("touch").isNotNull() | (F.col("type_value") == PURCHASE))
    keys = [*JOURNEY_KEYS, "slot"]
    before = Window.partitionBy(*JOURNEY_KEYS).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*keys).agg(F.max("touch").alias("last"))
    carried = carried.select(*keys, F.max("last").over(before).alias("carried"))
    # Events at the very time of a purchase count, hence a range and not rows.
    so_far = Window.partitionBy(*keys).orderBy("create_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    bought = events.withColumn("own", F.max("touch").over(so_far)).where(F.col("type_value") == PURCHASE)
    found = join_on_keys(bought, carried, keys).withColumn("from", F.coalesce("own", "carried"))
    return found.select(
        "id_binary",
        *JOURNEY_KEYS,
        F.col("create_date").alias("purchased_at"),
        F.col("from.host").alias("host"),
        F.col("from.create_date").alias("touched_at"),
    )


def weekly_retention(flat: DataFrame) -> DataFrame:
    """How many of the visitors first seen in a week (from Sunday) come back in later weeks."""
    seen = flat.where(F.col("user_binary").isNotNull() & F.col("date").isNotNull())
    week = F.date_sub("date", F.dayofweek("date") - 1)
    weeks = seen.select(*JOURNEY_KEYS, week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy(*JOURNEY_KEYS))
    weeks = weeks.withColumn("cohort_week", first)
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = weeks.groupBy("customer_binary", "cohort_week", later).agg(F.count("*").alias("n_users"))
    cohort = Window.partitionBy("customer_binary", "cohort_week")
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(cohort)
    return counts.withColumn("share", F.col("n_users") / size)


_EVENTS = f"{DEDUPE_ALL_SQL}, known AS (SELECT * FROM deduped WHERE user_binary IS NOT NULL AND create_date IS NOT NULL)"
_BY_VISITOR = "PARTITION BY customer_binary, user_binary ORDER BY create_date, id_binary"

# Reference SQL (DuckDB): visits from the gaps between single events.
VISITS_SQL = f"""{_EVENTS}, gaps AS (
    SELECT *, create_date - lag(create_date) OVER ({_BY_VISITOR}) > INTERVAL 30 MINUTE AS opens FROM known
), visits AS (
    SELECT *, 1 + coalesce(sum(opens::INT) OVER ({_BY_VISITOR}), 0) AS session_no FROM gaps
)"""
VISIT_SESSIONS_SQL = f"""{VISITS_SQL}
SELECT customer_binary, user_binary, session_no::BIGINT AS session_no, min(create_date) AS started_at,
    max(create_date) AS ended_at, count(*) AS n_events, count(url) AS page_views,
    count(url) FILTER (type_value = 2) AS product_views, count(url) FILTER (type_value = 4) AS cart_views,
    count(url) FILTER (type_value = 5) AS purchase_views,
    first(url ORDER BY create_date, id_binary) FILTER (url IS NOT NULL) AS entry_url,
    first({duckdb_host('referrer')} ORDER BY create_date, id_binary) AS entry_host
FROM visits GROUP BY ALL"""

# Reference SQL (DuckDB): cart events with no purchase at or after them.
ABANDONED_CARTS_SQL = f"""{_EVENTS}
SELECT customer_binary, user_binary, item_binary, count(*) AS n_cart_events, max(create_date) AS last_cart_at
FROM known c WHERE type_value = 4 AND NOT EXISTS (
    SELECT 1 FROM known p WHERE p.type_value = 5 AND p.user_binary = c.user_binary
    AND p.customer_binary IS NOT DISTINCT FROM c.customer_binary AND p.create_date >= c.create_date
) GROUP BY ALL"""

# Reference SQL (DuckDB): every purchase joined to all earlier touches, of which the last stays.
PURCHASE_ATTRIBUTION_SQL = f"""{_EVENTS}, touches AS (
    SELECT *, {duckdb_host('referrer')} AS host FROM known
    WHERE host IS NOT NULL AND host IS DISTINCT FROM {duckdb_host('url')}
)
SELECT p.id_binary, p.customer_binary, p.user_binary, p.create_date AS purchased_at, t.host, t.create_date AS touched_at
FROM known p LEFT JOIN touches t ON t.user_binary = p.user_binary
    AND t.customer_binary IS NOT DISTINCT FROM p.customer_binary AND t.create_date <= p.create_date
WHERE p.type_value = 5
QUALIFY row_number() OVER (PARTITION BY p.id_binary ORDER BY t.create_date DESC NULLS LAST, t.id_binary DESC NULLS LAST) = 1"""

# Reference SQL (DuckDB): distinct visitors by cohort and week.
WEEKLY_RETENTION_SQL = f"""{_EVENTS}, weeks AS (
    SELECT customer_binary, user_binary, (date - dayofweek(date)::INT)::DATE AS week FROM flat
    WHERE user_binary IS NOT NULL AND date IS NOT NULL
), cohorts AS (SELECT *, min(week) OVER (PARTITION BY customer_binary, user_binary) AS cohort_week FROM weeks),
counts AS (
    SELECT customer_binary, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
        count(DISTINCT user_binary) AS n_users FROM cohorts GROUP BY ALL
)
SELECT *, n_users / first_value(n_users) OVER (PARTITION BY customer_binary, cohort_week ORDER BY weeks_later) AS share
FROM counts"""
