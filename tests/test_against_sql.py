"""Jobs compared row for row with independent DuckDB reference SQL over the stored tables."""

import os

import pytest

from clicktrail.jobs import ingest, load, reports, streams, transform
from clicktrail.operators import encoding, features, quality
from clicktrail.operators import reports as report_ops
from clicktrail.operators.extract import EXTRACT_EVENTS_SQL
from tests.compare import assert_same_as_sql

CASES = [
    (transform.flat_events, EXTRACT_EVENTS_SQL),
    (transform.hourly_funnel, features.HOURLY_FUNNEL_SQL),
    (transform.hourly_page_views, features.HOURLY_PAGE_VIEWS_SQL),
    (transform.journey_totals, features.JOURNEY_TOTALS_SQL),
    (transform.first_event_type, features.FIRST_EVENT_TYPE_SQL),
    (transform.pivot_event_types, features.PIVOT_EVENT_TYPES_SQL),
    (transform.category_labels, encoding.CATEGORY_LABELS_SQL),
    (transform.fit_category_index, encoding.FIT_CATEGORY_INDEX_SQL),
    (transform.encode_categories, encoding.ENCODE_CATEGORIES_SQL),
    (transform.encode_with_saved_vocab, encoding.ENCODE_WITH_SAVED_VOCAB_SQL),
    (transform.vocabulary_drift, encoding.VOCABULARY_DRIFT_SQL),
    (transform.unseen_label_rate, encoding.UNSEEN_LABEL_RATE_SQL),
    (transform.attach_hourly_funnel, features.ATTACH_HOURLY_FUNNEL_SQL),
    (transform.attach_hourly_page_views, features.ATTACH_HOURLY_PAGE_VIEWS_SQL),
    (transform.attach_journey, features.ATTACH_JOURNEY_SQL),
    (transform.journey_features, features.JOURNEY_FEATURES_SQL),
    (transform.journey_features_saved_vocab, features.JOURNEY_FEATURES_SAVED_VOCAB_SQL),
    (load.dedupe_events, quality.DEDUPE_EVENTS_SQL),
    (reports.distinct_customers, quality.DISTINCT_CUSTOMERS_SQL),
    (reports.parse_event_times, quality.PARSE_EVENT_TIMES_SQL),
    (reports.referrer_hosts, quality.REFERRER_HOSTS_SQL),
    (reports.event_quality_report, quality.EVENT_QUALITY_REPORT_SQL),
    (reports.duplicate_events_report, quality.DUPLICATE_EVENTS_REPORT_SQL),
    (reports.type_name_consistency, quality.TYPE_NAME_CONSISTENCY_SQL),
    (reports.landing_delay_report, quality.LANDING_DELAY_REPORT_SQL),
    (reports.file_completeness_check, quality.FILE_COMPLETENESS_CHECK_SQL),
    (reports.anonymous_event_share, report_ops.ANONYMOUS_EVENT_SHARE_SQL),
    (reports.browser_version_mix, report_ops.BROWSER_VERSION_MIX_SQL),
    (reports.customer_daily_traffic, report_ops.CUSTOMER_DAILY_TRAFFIC_SQL),
    (reports.customer_funnel_summary, report_ops.CUSTOMER_FUNNEL_SUMMARY_SQL),
    (reports.device_os_browser_mix, report_ops.DEVICE_OS_BROWSER_MIX_SQL),
    (reports.hourly_active_users, report_ops.HOURLY_ACTIVE_USERS_SQL),
    (reports.ip_daily_activity, report_ops.IP_DAILY_ACTIVITY_SQL),
    (reports.item_view_counts, report_ops.ITEM_VIEW_COUNTS_SQL),
    (reports.journey_summary, report_ops.JOURNEY_SUMMARY_SQL),
    (reports.multi_customer_users, report_ops.MULTI_CUSTOMER_USERS_SQL),
    (reports.referral_direct_breakdown, report_ops.REFERRAL_DIRECT_BREAKDOWN_SQL),
    (reports.spider_traffic_share, report_ops.SPIDER_TRAFFIC_SHARE_SQL),
    (reports.top_referrer_hosts, report_ops.TOP_REFERRER_HOSTS_SQL),
    (reports.weekday_hour_profile, report_ops.WEEKDAY_HOUR_PROFILE_SQL),
    (reports.late_events_report, report_ops.LATE_EVENTS_REPORT_SQL),
    (ingest.daily_batch_scan, ingest.DAILY_BATCH_SCAN_SQL),
    (ingest.json_scan, ingest.JSON_SCAN_SQL),
    (ingest.quarantined_lines, ingest.QUARANTINED_LINES_SQL),
    (ingest.ingest_event_json, ingest.INGEST_EVENT_JSON_SQL),
    (ingest.json_field_kinds, ingest.JSON_FIELD_KINDS_SQL),
    (reports.calendar_columns, reports.CALENDAR_COLUMNS_SQL),
    (load.extract_events, load.EXTRACT_EVENTS_JOB_SQL),
    (load.events_csv_sink, load.EVENTS_CSV_SINK_SQL),
    (load.features_csv_sink, load.FEATURES_CSV_SINK_SQL),
    (load.number_customers, load.NUMBER_CUSTOMERS_SQL),
    (load.customer_export, load.CUSTOMER_EXPORT_SQL),
    (load.export_file_contents, load.EXPORT_FILE_CONTENTS_SQL),
    (load.customer_slice, load.CUSTOMER_SLICE_SQL),
    (load.batch_journey_features, load.BATCH_JOURNEY_FEATURES_SQL),
    (load.daily_run, load.DAILY_RUN_SQL),
    (load.backfill_interrupted, load.BACKFILL_INTERRUPTED_SQL),
    (load.full_run_local_time, load.FULL_RUN_LOCAL_TIME_SQL),
    (streams.stream_extract_events, streams.STREAM_EXTRACT_EVENTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_as_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (transform.flat_events, EXTRACT_EVENTS_SQL),
        (transform.journey_features, features.JOURNEY_FEATURES_SQL),
        (transform.journey_features_saved_vocab, features.JOURNEY_FEATURES_SAVED_VOCAB_SQL),
        (transform.pivot_event_types, features.PIVOT_EVENT_TYPES_SQL),
        (reports.duplicate_events_report, quality.DUPLICATE_EVENTS_REPORT_SQL),
        (reports.event_quality_report, quality.EVENT_QUALITY_REPORT_SQL),
        (reports.top_referrer_hosts, report_ops.TOP_REFERRER_HOSTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_odd_tables_match_sql(spark, job, sql):
    """The odd copy of the tables carries nulls, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_as_sql(job(spark, odd), odd, sql)
