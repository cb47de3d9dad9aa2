"""Daily runs, reruns and resumable backfills over stored tables."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clicktrail.jobs import transform
from clicktrail.jobs.transform import flat_events
from clicktrail.operators.export import number_customers
from clicktrail.operators.features import journey_features
from clicktrail.plans import daily, erasure
from clicktrail.schemas import EXPORT_COLUMNS, FEATURE_SCHEMA
from clicktrail.session import materialize
from clicktrail.sources.tables import read_raw_events


def _files(folder):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(folder, "**", "*"), recursive=True) if os.path.isfile(p)}


def test_daily_run_is_repeatable_and_isolated(spark, sf0001, out_dir):
    raw = read_raw_events(spark, sf0001)
    days = sorted(r[0] for r in raw.select("batch_date").distinct().collect())
    layout = daily.Layout(out_dir)
    other = days[0]
    daily.daily_run(spark, raw, layout, other)
    untouched = _files(f"{out_dir}/flat/batch_date={other}") | _files(layout.export_day(other))
    first = sorted(map(tuple, daily.daily_run(spark, raw, layout, days[-1]).collect()), key=str)
    again = sorted(map(tuple, daily.daily_run(spark, raw, layout, days[-1]).collect()), key=str)
    assert first == again and first
    assert _files(f"{out_dir}/flat/batch_date={other}") | _files(layout.export_day(other)) == untouched
    feats = spark.read.parquet(layout.features).where(F.col("batch_date") == F.lit(days[-1]))
    assert sum(r[3] for r in first) == feats.count()
    assert daily.daily_run(spark, raw, layout, dt.date(1999, 1, 1)).count() == 0


def test_batches_equal_separate_runs(spark, sf0001, out_dir):
    raw = read_raw_events(spark, sf0001)
    days = sorted(r[0] for r in raw.select("batch_date").distinct().collect())[:3]
    layout = daily.Layout(out_dir)
    daily.extract_stage(raw, layout, days)
    daily.transform_stage(spark, layout, days)
    together = daily.batch_features(spark, layout, days)
    flat = flat_events(spark, sf0001)
    for day in days:
        alone = journey_features(flat.where(F.col("batch_date") == F.lit(day))).features
        got = together.where(F.col("batch_date") == F.lit(day)).drop("batch_date")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str)


def test_backfill_resumes_after_a_stop(spark, sf0001, tmp_path):
    raw = read_raw_events(spark, sf0001)
    days = sorted(r[0] for r in raw.select("batch_date").distinct().collect())[:5]
    whole = daily.backfill(spark, raw, daily.Layout(str(tmp_path / "whole")), days[0], days[-1], days_per_run=5)
    stopped = daily.Layout(str(tmp_path / "stopped"))
    daily.run_days(spark, raw, stopped, days[:2])
    daily.extract_stage(raw, stopped, days[2:4])  # stopped before its transform and load
    assert daily.finished_dates(spark, stopped) == set(days[:2])
    resumed = daily.backfill(spark, raw, stopped, days[0], days[-1], days_per_run=2)
    assert daily.finished_dates(spark, stopped) == set(days)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_backfill_reads_the_landed_records_once(spark, sf0001, out_dir, monkeypatch):
    raw = read_raw_events(spark, sf0001)
    days = daily.batch_dates(raw)[:3]
    extracted, extract = [], daily.extract_stage
    monkeypatch.setattr(daily, "extract_stage", lambda raw, layout, days, tz: extracted.append(days) or extract(raw, layout, days, tz))
    manifest = daily.backfill(spark, raw, daily.Layout(out_dir), days[0], days[-1], days_per_run=2)
    assert extracted == [days]
    assert {r.batch_date for r in manifest.collect()} == set(days)


def test_days_are_exported_by_one_write_that_leaves_no_earlier_customer(spark, out_dir, monkeypatch):
    layout, days = daily.Layout(out_dir), [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    schema = StructType([*FEATURE_SCHEMA.fields, StructField("batch_date", DateType())])
    writes, write = [], daily.write_customer_export
    monkeypatch.setattr(daily, "write_customer_export", lambda *args, **options: writes.append(args[2]) or write(*args, **options))

    def export(rows, days):
        """Made-up features, (day, customer) each."""
        features = [(c, "u", *[0.0] * 4, *[1] * 11, day) for day, c in rows]
        stored = materialize(spark.createDataFrame(features, schema), "features")
        daily.export_days(layout, stored, number_customers(stored, ["batch_date"]), days)
        return Counter((r.batch_date, r.customer_no, r.customer_binary) for r in daily.read_exports(spark, layout, days_stored).collect())

    a, b, c = days_stored = days
    first = export([(a, "x"), (a, "y"), (a, "y"), (b, "y"), (b, None), (c, "z")], days)
    assert first == Counter({(a, 1, "x"): 1, (a, 2, "y"): 2, (b, 1, "y"): 1, (b, 0, None): 1, (c, 1, "z"): 1})
    assert len(writes) == 1
    # The first day comes again with one customer, the second with none.
    assert export([(a, "y")], [a, b]) == Counter({(a, 1, "y"): 1, (c, 1, "z"): 1})


def test_ingest_stores_and_reingest_replaces(spark, sf0001, out_dir):
    from clicktrail.jobs.ingest import quarantined_lines
    from clicktrail.sources.tables import read_table

    layout = daily.Layout(out_dir)
    lines = read_table(spark, sf0001, "event_json")
    landed = read_table(spark, sf0001, "landed_files")
    daily.ingest_stage(lines, landed, layout)
    first = sorted(map(tuple, daily.read_ingested(spark, layout).collect()), key=str)
    daily.ingest_stage(lines, landed, layout)
    again = sorted(map(tuple, daily.read_ingested(spark, layout).collect()), key=str)
    assert first == again and len(first) > 0
    stored_bad = daily.read_quarantine(spark, layout)
    assert stored_bad.count() == quarantined_lines(spark, sf0001).count()
    assert stored_bad.where("reason IS NULL").count() == 0


def test_reingest_leaves_other_files_alone(spark, out_dir):
    """Made-up lines of two files of one day; the second file comes again, wholly bad."""
    layout = daily.Layout(out_dir)
    landed = spark.createDataFrame([("a.json", "2026-03-30"), ("b.json", "2026-03-30")], "file_name string, batch_date string")
    good = '{"_id": {"$binary": "%s", "$type": "03"}}'

    def ingest(rows):
        lines = spark.createDataFrame(rows, "file_name string, line_no bigint, body string")
        daily.ingest_stage(lines, landed, layout)
        events = {(r.file_name, r.id_binary) for r in daily.read_ingested(spark, layout).collect()}
        return events, {(r.file_name, r.body) for r in daily.read_quarantine(spark, layout).collect()}

    first = ingest([("a.json", 1, good % "a1"), ("a.json", 2, "["), ("b.json", 1, good % "b1")])
    assert first == ({("a.json", "a1"), ("b.json", "b1")}, {("a.json", "[")})
    assert ingest([("b.json", 1, "{")]) == ({("a.json", "a1")}, {("a.json", "["), ("b.json", "{")})
    assert ingest([("b.json", 1, good % "b2")]) == ({("a.json", "a1"), ("b.json", "b2")}, {("a.json", "[")})


def test_batch_without_visitors_has_an_empty_manifest(spark, sf0001, out_dir):
    from clicktrail.sources.tables import read_raw_events

    raw = read_raw_events(spark, sf0001).where("UserId_binary is null")
    day = raw.agg({"batch_date": "min"}).first()[0]
    assert daily.daily_run(spark, raw, daily.Layout(out_dir), day).collect() == []


def test_journey_features_are_stored_by_batch_date(spark, sf0001, out_dir):
    rows = transform.journey_features(spark, sf0001, out=out_dir)
    stored = spark.read.parquet(f"{out_dir}/features")
    batches = transform.flat_events(spark, sf0001).where("user_binary is not null").groupBy("batch_date").count()
    assert rows.count() == stored.count()
    assert sorted(stored.groupBy("batch_date").count().collect()) == sorted(batches.collect())
    assert spark.read.parquet(f"{out_dir}/vocabulary").where("label_index = 0").count() == 4


def test_erased_visitors_are_gone_from_every_table(spark, sf0001, out_dir):
    raw = read_raw_events(spark, sf0001)
    days = sorted(r[0] for r in raw.select("batch_date").distinct().collect())[:3]
    layout = daily.Layout(out_dir)
    daily.run_days(spark, raw, layout, days)
    flat, rows = daily.read_flat(spark, layout.flat), lambda df: Counter(map(tuple, df.collect()))
    # Everyone of the first date, so that only its anonymous events stay.
    gone = flat.where(F.col("batch_date") == F.lit(days[0])).select("user_binary")
    names = {r[0] for r in gone.distinct().collect() if r[0]}
    features = daily.batch_features(spark, layout)
    stays = ~F.coalesce(F.col("user_binary").isin(list(names)), F.lit(False))
    want_flat, want_features = rows(flat.where(stays)), rows(features.where(stays))
    manifest = {r[:2]: r[2] for r in map(tuple, daily.read_manifest(spark, layout, days).collect())}
    numbered = features.where(stays).select("batch_date", "customer_binary", *EXPORT_COLUMNS)
    numbers = {(r[0], r[2]): r[1] for r in ((*k, v) for k, v in manifest.items())}
    want_export = Counter((r[0], numbers[r[0], r[1]], *r[2:]) for r in map(tuple, numbered.collect()))
    n_flat = sum(rows(flat).values())

    report = {tuple(r)[:2]: tuple(r)[2:] for r in erasure.erase_visitors(spark, layout, gone).collect()}
    assert rows(daily.read_flat(spark, layout.flat)) == want_flat
    assert rows(daily.batch_features(spark, layout)) == want_features
    assert rows(daily.read_exports(spark, layout, days)) == want_export
    assert set(report) == {(d, t) for d in days for t in ("flat", "features", "export")}
    assert report[days[0], "features"][1] == 0 == report[days[0], "export"][1] and report[days[0], "flat"][1] > 0
    assert all(report[d, "features"] == report[d, "export"] for d in days)
    assert sum(report[d, "flat"][1] for d in days) == n_flat - sum(report[d, "flat"][0] for d in days) == sum(want_flat.values())
    left = daily.read_manifest(spark, layout, days).collect()
    assert all(manifest[r.batch_date, r.customer_no] == r.customer_binary for r in left)
    assert sum(r.n_rows for r in left) == sum(want_export.values())

    gone = spark.createDataFrame([(name,) for name in names], "user_binary string")
    again = erasure.erase_visitors(spark, layout, gone).collect()
    assert all(r.n_erased == 0 and r.n_left == report[r.batch_date, r.stored_table][1] for r in again)


def test_a_stopped_erasure_is_completed_by_the_next(spark, sf0001, tmp_path, monkeypatch):
    raw = read_raw_events(spark, sf0001)
    days = daily.batch_dates(raw)[:1]
    layout = daily.Layout(str(tmp_path))
    daily.run_days(spark, raw, layout, days)
    gone = daily.read_flat(spark, layout.flat).select("user_binary").where("user_binary < 'V'").distinct().localCheckpoint()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(daily, "export_days", stop)
        erasure.erase_visitors(spark, layout, gone)
    report = {r.stored_table: r for r in erasure.erase_visitors(spark, layout, gone).collect()}
    assert report["export"].n_erased == report["flat"].n_erased > 0
    assert report["export"].n_left == report["features"].n_left == daily.read_exports(spark, layout, days).count() > 0
