"""Traffic and quality report jobs over the stored tables rooted at ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.jobs.transform import flat_events
from clicktrail.operators import approx, quality, reports
from clicktrail.operators.extract import extract_events, with_flat
from clicktrail.sources.tables import read_raw_events, read_table


def anonymous_event_share(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, events that carry no visitor."""
    return reports.anonymous_event_share(flat_events(spark, root))


def browser_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Events and visitors per browser family and major version."""
    return reports.browser_version_mix(flat_events(spark, root))


def customer_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic per customer by event date."""
    return reports.customer_daily_traffic(flat_events(spark, root))


def customer_funnel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, journeys reaching a product, cart and purchase view."""
    return reports.customer_funnel_summary(flat_events(spark, root))


def device_os_browser_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the share of events per device, OS and browser combination."""
    return reports.device_os_browser_mix(flat_events(spark, root))


def hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active visitors per customer and hour of day."""
    return reports.hourly_active_users(flat_events(spark, root))


def ip_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events, visitors and customers per event date and client IP."""
    return reports.ip_daily_activity(flat_events(spark, root))


def item_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Funnel views and visitors per customer and product."""
    return reports.item_view_counts(flat_events(spark, root))


def journey_summary(spark: SparkSession, root: str) -> DataFrame:
    """Time span, size and spread of each journey."""
    return reports.journey_summary(flat_events(spark, root))


def multi_customer_users(spark: SparkSession, root: str) -> DataFrame:
    """Visitors seen at more than one customer."""
    return reports.multi_customer_users(flat_events(spark, root))


def referral_direct_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Events per customer by referral and direct flags."""
    return reports.referral_direct_breakdown(flat_events(spark, root))


def spider_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the share of events from spiders."""
    return reports.spider_traffic_share(flat_events(spark, root))


def top_referrer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the ten referrer hosts sending most events."""
    return reports.top_referrer_hosts(flat_events(spark, root))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, views by weekday and hour split by funnel step."""
    return reports.weekday_hour_profile(flat_events(spark, root))


def late_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch date by days between event date and batch date."""
    return reports.late_events_report(flat_events(spark, root))


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date, counts of each kind of defect among landed records."""
    flat = extract_events(read_raw_events(spark, root), keep=("CreateDate_date",))
    return quality.event_quality_report(flat)


def duplicate_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Events recorded more than once, with their copies, files and batches."""
    return quality.duplicate_events_report(read_raw_events(spark, root))


def type_name_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Type names as sent against the canonical names of their codes."""
    return quality.type_name_consistency(
        read_raw_events(spark, root), read_table(spark, root, "event_types")
    )


def landing_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date, files landed and how late the last one arrived."""
    return quality.landing_delay_report(read_table(spark, root, "landed_files"))


def file_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared record counts of landed files against the records present."""
    return quality.file_completeness_check(
        read_table(spark, root, "landed_files"),
        read_raw_events(spark, root),
        read_table(spark, root, "event_json"),
    )


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """The distinct tenants present in the landed records."""
    return quality.distinct_customers(read_raw_events(spark, root))


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct exported date text with its UTC instant."""
    return quality.parse_event_times(read_raw_events(spark, root))


def referrer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct referrer with its lower-case host."""
    return quality.referrer_hosts(read_raw_events(spark, root))


def calendar_columns(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Local date, weekday and hour of every event in the zone ``tz``."""
    return flat_events(spark, root, tz).select("id_binary", "create_date", "date", "weekday", "hour")


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per customer and event date."""
    return approx.approx_distinct_users(flat_events(spark, root))


def approx_journey_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, approximate median, 90th and 99th percentile journey sizes."""
    return approx.approx_journey_size_quantiles(flat_events(spark, root))


def approx_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated rows per category label from a count-min sketch."""
    return approx.approx_label_counts(flat_events(spark, root))


def approx_top_referrer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter referrer hosts with estimated counts."""
    return approx.approx_top_referrer_hosts(flat_events(spark, root))


# Reference SQL (DuckDB): calendar fields in UTC.
CALENDAR_COLUMNS_SQL = with_flat("SELECT id_binary, create_date, date, weekday, hour FROM flat")
