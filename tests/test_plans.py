"""Physical plans: pushed-down scans, no Python in the hot path, one pass over events."""

from clicktrail.jobs import reports, transform
from clicktrail.operators.extract import extract_events
from clicktrail.operators.features import event_combos
from clicktrail.sources.tables import read_raw_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_its_columns(spark, sf001):
    plan = _plan(reports.spider_traffic_share(spark, sf001))
    assert "ReadSchema: struct<CustomerId_binary:string,Agent_Device_IsSpider:boolean>" in plan


def test_batch_filter_reaches_the_scan(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    raw = read_raw_events(spark, sf001)
    day = raw.where(F.col("batch_date") == F.lit(dt.date(2026, 3, 5)))
    plan = _plan(extract_events(day))
    assert "PushedFilters: [IsNotNull(batch_date), EqualTo(batch_date,2026-03-05)]" in plan


def test_stored_flat_table_takes_visitor_filters(spark, sf001, out_dir):
    from clicktrail.operators.reports import multi_customer_users

    path = f"{out_dir}/flat"
    extract_events(read_raw_events(spark, sf001)).write.parquet(path)
    plan = _plan(multi_customer_users(spark.read.parquet(path)))
    assert "IsNotNull(user_binary)" in plan.split("PushedFilters:")[1]


def test_feature_pass_over_events_is_jvm_only(spark, sf001):
    combos = event_combos(extract_events(read_raw_events(spark, sf001)))
    plan = _plan(combos)
    assert "Python" not in plan and "ArrowEval" not in plan
    # Events are shuffled once, as partial aggregates keyed by the combination.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_flagship_has_no_python_evaluation(spark, sf001):
    plan = _plan(transform.journey_features(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
