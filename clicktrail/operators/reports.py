"""Traffic reports over the flat event table.

All are single aggregations, so Spark combines map-side before the shuffle and a customer
holding a third of the rows adds one partial row per task. Distinct counts use Spark's
two-level plan (deduplicate on group and value, then count), which also spreads a hot group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.labels import fill_label
from clicktrail.functions.urls import url_host
from clicktrail.operators.encoding import duckdb_host
from clicktrail.operators.extract import with_flat
from clicktrail.operators.features import JOURNEY_KEYS, funnel_counts, journey_totals
from clicktrail.operators.joins import join_on_keys
from clicktrail.schemas import DEFAULT_FUNNEL



def _view():
    return F.col("url").isNotNull()


def _has_user():
    return F.col("user_binary").isNotNull()


def _distinct(col, when=None):
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(F.when(when, c) if when is not None else c)


def anonymous_event_share(flat: DataFrame) -> DataFrame:
    """Per customer, events without a visitor; they never reach the feature table."""
    anon = F.col("user_binary").isNull()
    agg = flat.groupBy("customer_binary").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(anon, 1)).alias("n_anonymous"),
        F.count(F.when(anon & _view(), 1)).alias("n_anonymous_views"),
    )
    return agg.withColumn("share", (F.col("n_anonymous") / F.col("n_events")).cast("double"))


def browser_version_mix(flat: DataFrame) -> DataFrame:
    """Events and visitors per browser family and major version (versions are text)."""
    return flat.groupBy("browser_family", "browser_major").agg(
        F.count(F.lit(1)).alias("n_events"), _distinct("user_binary").alias("n_users")
    )


def customer_daily_traffic(flat: DataFrame) -> DataFrame:
    """Per customer and event date: rows, distinct events, views, visitors, spider events."""
    return flat.groupBy("customer_binary", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct("id_binary").alias("n_events"),
        _distinct("id_binary", _view()).alias("n_views"),
        _distinct("user_binary").alias("n_users"),
        _distinct("id_binary", F.col("device_is_spider")).alias("n_spider_events"),
    )


def customer_funnel_summary(flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL) -> DataFrame:
    """Per customer, journeys that reached each funnel step, each step counted on its own."""
    journeys = journey_totals(flat.where(_has_user()), funnel)
    return journeys.groupBy("customer_binary").agg(
        F.count(F.lit(1)).alias("journeys"),
        *[
            F.count(F.when(F.col(f"{step}_views_journey") > 0, 1)).alias(f"with_{step}")
            for step in funnel
        ],
    )


def device_os_browser_mix(flat: DataFrame) -> DataFrame:
    """Per customer, the share of its events from each device, OS and browser combination."""
    labeled = flat.select(
        "customer_binary",
        fill_label(F.col("device_family")).alias("device"),
        fill_label(F.col("os_family")).alias("os"),
        fill_label(F.col("browser_family")).alias("browser"),
    )
    mix = labeled.groupBy("customer_binary", "device", "os", "browser").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    totals = mix.groupBy("customer_binary").agg(F.sum("n_events").alias("_total"))
    joined = join_on_keys(mix, totals, ["customer_binary"])
    return joined.select(
        "customer_binary",
        "device",
        "os",
        "browser",
        "n_events",
        (F.col("n_events") / F.col("_total")).cast("double").alias("share"),
    )


def hourly_active_users(flat: DataFrame) -> DataFrame:
    """Distinct visitors, and distinct viewing visitors, per customer and hour of day."""
    return flat.where(_has_user()).groupBy("customer_binary", "hour").agg(
        _distinct("user_binary").alias("n_users"),
        _distinct("user_binary", _view()).alias("n_viewing_users"),
    )


def ip_daily_activity(flat: DataFrame) -> DataFrame:
    """Per event date and client IP: distinct events, visitors and customers."""
    return flat.where(F.col("ip").isNotNull()).groupBy("date", "ip").agg(
        _distinct("id_binary").alias("n_events"),
        _distinct("user_binary").alias("n_users"),
        _distinct("customer_binary").alias("n_customers"),
    )


def item_view_counts(flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL) -> DataFrame:
    """Per customer and product: views of each funnel step and distinct visitors."""
    counts = [
        F.count(F.when(_view() & (F.col("type_value") == code), 1)).alias(f"{step}_views")
        for step, code in funnel.items()
    ]
    return flat.where(F.col("item_binary").isNotNull()).groupBy(
        "customer_binary", "item_binary"
    ).agg(*counts, _distinct("user_binary").alias("n_users"))


def journey_summary(flat: DataFrame) -> DataFrame:
    """Per journey: time span, rows, views and spread over hours, days and batches."""
    return flat.where(_has_user()).groupBy(*JOURNEY_KEYS).agg(
        F.min("create_date").alias("first_seen"),
        F.max("create_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("url").alias("n_views"),
        _distinct("hour").alias("n_hours"),
        _distinct("date").alias("n_days"),
        _distinct("batch_date").alias("n_batches"),
    )


def multi_customer_users(flat: DataFrame) -> DataFrame:
    """Visitors seen at two or more customers, with their customers, rows and events."""
    known = flat.where(_has_user() & F.col("customer_binary").isNotNull())
    per_user = known.groupBy("user_binary").agg(
        _distinct("customer_binary").alias("n_customers"),
        F.count(F.lit(1)).alias("n_rows"),
        _distinct("id_binary").alias("n_events"),
    )
    return per_user.where(F.col("n_customers") >= 2)


def referral_direct_breakdown(flat: DataFrame) -> DataFrame:
    """Per customer and the client's referral and direct flags: events, and those with a host."""
    return flat.groupBy("customer_binary", "is_referral", "is_direct").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(url_host(F.col("referrer"))).alias("n_with_host"),
    )


def spider_traffic_share(flat: DataFrame) -> DataFrame:
    """Per customer, events from clients flagged as spiders (null counts as not a spider)."""
    agg = flat.groupBy("customer_binary").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("device_is_spider"), 1)).alias("n_spider"),
    )
    return agg.withColumn("share", (F.col("n_spider") / F.col("n_events")).cast("double"))


def top_referrer_hosts(flat: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """Per customer, the ``k`` hosts that sent most events (ties by host bytes), ranked from 1.

    Hosts are counted per customer, then ranked in two steps: within (customer, hash bucket
    of host) and then among the at most ``k`` survivors of each bucket, so a customer with a
    huge tail of hosts never lands in one task.
    """
    hosts = flat.select("customer_binary", url_host(F.col("referrer")).alias("host")).where(
        F.col("host").isNotNull()
    )
    counts = hosts.groupBy("customer_binary", "host").agg(F.count(F.lit(1)).alias("n_events"))
    order = [F.desc("n_events"), F.asc("host")]
    bucket = F.pmod(F.xxhash64("host"), F.lit(buckets))
    local = Window.partitionBy("customer_binary", "_bucket").orderBy(*order)
    survivors = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
    )
    ranked = survivors.withColumn(
        "rank", F.row_number().over(Window.partitionBy("customer_binary").orderBy(*order))
    )
    return ranked.where(F.col("rank") <= k).select(
        "customer_binary", F.col("rank").cast("int").alias("rank"), "host", "n_events"
    )


def weekday_hour_profile(flat: DataFrame, funnel: Mapping[str, int] = DEFAULT_FUNNEL) -> DataFrame:
    """Per customer, weekday and hour: views, split by funnel step."""
    agg = flat.groupBy("customer_binary", "weekday", "hour").agg(*funnel_counts(funnel, "x"))
    return agg.select(
        "customer_binary",
        "weekday",
        "hour",
        F.col("page_views_x").alias("page_views"),
        *[F.col(f"{step}_views_x").alias(f"{step}_views") for step in funnel],
    )


def late_events_report(flat: DataFrame) -> DataFrame:
    """Rows per batch date by days between event date and batch date (negative: early)."""
    dated = flat.where(F.col("date").isNotNull()).withColumn(
        "lag_days", F.datediff("batch_date", "date").cast("int")
    )
    return dated.groupBy("batch_date", "lag_days").agg(
        F.count(F.lit(1)).alias("n_rows"), _distinct("id_binary").alias("n_events")
    )


_HOST_SQL = duckdb_host("referrer")

# Reference SQL (DuckDB) for each report above, over the flat table.
ANONYMOUS_EVENT_SHARE_SQL = with_flat(
    "SELECT customer_binary, count(*) AS n_events, count(*) FILTER (WHERE user_binary IS NULL) "
    "AS n_anonymous, count(*) FILTER (WHERE user_binary IS NULL AND url IS NOT NULL) AS "
    "n_anonymous_views, n_anonymous / n_events AS share FROM flat GROUP BY ALL"
)
BROWSER_VERSION_MIX_SQL = with_flat(
    "SELECT browser_family, browser_major, count(*) AS n_events, count(DISTINCT user_binary) "
    "AS n_users FROM flat GROUP BY ALL"
)
CUSTOMER_DAILY_TRAFFIC_SQL = with_flat(
    "SELECT customer_binary, date, count(*) AS n_rows, count(DISTINCT id_binary) AS n_events, "
    "count(DISTINCT id_binary) FILTER (WHERE url IS NOT NULL) AS n_views, count(DISTINCT "
    "user_binary) AS n_users, count(DISTINCT id_binary) FILTER (WHERE device_is_spider) AS "
    "n_spider_events FROM flat GROUP BY ALL"
)
CUSTOMER_FUNNEL_SUMMARY_SQL = with_flat(
    "SELECT customer_binary, count(*) AS journeys, count(*) FILTER (WHERE p > 0) AS "
    "with_product, count(*) FILTER (WHERE c > 0) AS with_cart, count(*) FILTER (WHERE b > 0) "
    "AS with_purchase FROM (SELECT customer_binary, user_binary, count(CASE WHEN type_value = 2 "
    "THEN url END) AS p, count(CASE WHEN type_value = 4 THEN url END) AS c, count(CASE WHEN "
    "type_value = 5 THEN url END) AS b FROM flat WHERE user_binary IS NOT NULL GROUP BY ALL) "
    "GROUP BY ALL"
)
DEVICE_OS_BROWSER_MIX_SQL = with_flat(
    "SELECT customer_binary, coalesce(device_family, '0') AS device, coalesce(os_family, '0') "
    "AS os, coalesce(browser_family, '0') AS browser, count(*) AS n_events, count(*) / sum("
    "count(*)) OVER (PARTITION BY customer_binary) AS share FROM flat GROUP BY 1, 2, 3, 4"
)
HOURLY_ACTIVE_USERS_SQL = with_flat(
    "SELECT customer_binary, hour, count(DISTINCT user_binary) AS n_users, count(DISTINCT "
    "user_binary) FILTER (WHERE url IS NOT NULL) AS n_viewing_users FROM flat WHERE "
    "user_binary IS NOT NULL GROUP BY ALL"
)
IP_DAILY_ACTIVITY_SQL = with_flat(
    "SELECT date, ip, count(DISTINCT id_binary) AS n_events, count(DISTINCT user_binary) AS "
    "n_users, count(DISTINCT customer_binary) AS n_customers FROM flat WHERE ip IS NOT NULL "
    "GROUP BY ALL"
)
ITEM_VIEW_COUNTS_SQL = with_flat(
    "SELECT customer_binary, item_binary, count(*) FILTER (WHERE url IS NOT NULL AND "
    "type_value = 2) AS product_views, count(*) FILTER (WHERE url IS NOT NULL AND type_value "
    "= 4) AS cart_views, count(*) FILTER (WHERE url IS NOT NULL AND type_value = 5) AS "
    "purchase_views, count(DISTINCT user_binary) AS n_users FROM flat WHERE item_binary IS "
    "NOT NULL GROUP BY ALL"
)
JOURNEY_SUMMARY_SQL = with_flat(
    "SELECT customer_binary, user_binary, min(create_date) AS first_seen, max(create_date) AS "
    "last_seen, count(*) AS n_rows, count(url) AS n_views, count(DISTINCT hour) AS n_hours, "
    "count(DISTINCT date) AS n_days, count(DISTINCT batch_date) AS n_batches FROM flat WHERE "
    "user_binary IS NOT NULL GROUP BY ALL"
)
MULTI_CUSTOMER_USERS_SQL = with_flat(
    "SELECT user_binary, count(DISTINCT customer_binary) AS n_customers, count(*) AS n_rows, "
    "count(DISTINCT id_binary) AS n_events FROM flat WHERE user_binary IS NOT NULL AND "
    "customer_binary IS NOT NULL GROUP BY ALL HAVING count(DISTINCT customer_binary) >= 2"
)
REFERRAL_DIRECT_BREAKDOWN_SQL = with_flat(
    f"SELECT customer_binary, is_referral, is_direct, count(*) AS n_events, count({_HOST_SQL}) "
    "AS n_with_host FROM flat GROUP BY ALL"
)
SPIDER_TRAFFIC_SHARE_SQL = with_flat(
    "SELECT customer_binary, count(*) AS n_events, count(*) FILTER (WHERE device_is_spider) "
    "AS n_spider, n_spider / n_events AS share FROM flat GROUP BY ALL"
)
TOP_REFERRER_HOSTS_SQL = with_flat(
    "SELECT customer_binary, CAST(rank AS INT) AS rank, host, n_events FROM (SELECT *, "
    "row_number() OVER (PARTITION BY customer_binary ORDER BY n_events DESC, host) AS rank "
    f"FROM (SELECT customer_binary, {_HOST_SQL} AS host, count(*) AS n_events FROM flat "
    "GROUP BY ALL) WHERE host IS NOT NULL) WHERE rank <= 10"
)
WEEKDAY_HOUR_PROFILE_SQL = with_flat(
    "SELECT customer_binary, weekday, hour, count(url) AS page_views, count(CASE WHEN "
    "type_value = 2 THEN url END) AS product_views, count(CASE WHEN type_value = 4 THEN url "
    "END) AS cart_views, count(CASE WHEN type_value = 5 THEN url END) AS purchase_views FROM "
    "flat GROUP BY ALL"
)
LATE_EVENTS_REPORT_SQL = with_flat(
    "SELECT batch_date, CAST(batch_date - date AS INT) AS lag_days, count(*) AS n_rows, "
    "count(DISTINCT id_binary) AS n_events FROM flat WHERE date IS NOT NULL GROUP BY ALL"
)
