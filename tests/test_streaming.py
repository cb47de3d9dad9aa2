"""Streams end with exactly the batch result, across restarts and new files."""

import os

from pyspark.sql import functions as F

from clicktrail.jobs import streams, transform
from clicktrail.streaming import counts
from clicktrail.streaming.extract import start_extract
from clicktrail.streaming.sources import RAW_STREAM_SCHEMA, file_stream


def _landing(spark, sf0001, folder, parts):
    raw = spark.read.parquet(f"{sf0001}/raw_events.parquet")
    days = sorted(r[0] for r in raw.select("batch_date").distinct().collect())
    cut = [days[i * len(days) // parts] for i in range(1, parts)] + [None]
    lo = None
    for i, hi in enumerate(cut):
        part = raw
        if lo is not None:
            part = part.where(F.col("batch_date") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("batch_date") < F.lit(hi))
        yield i, part.coalesce(1), f"{folder}/landing/{i:03d}"
        lo = hi


def test_extract_stream_restarts_without_loss_or_repeat(spark, sf0001, out_dir):
    out = f"{out_dir}/out"
    for i, part, path in _landing(spark, sf0001, out_dir, 3):
        part.write.parquet(path)
        if i == 1:
            continue  # two files land before the next run
        source = file_stream(spark, f"{out_dir}/landing/*", RAW_STREAM_SCHEMA, 1)
        start_extract(source, f"{out}/flat", f"{out}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{out}/flat").select(*transform.flat_events(spark, sf0001).columns)
    want = transform.flat_events(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_running_counts_match_batch(spark, sf0001, out_dir):
    keys, aggs = counts.journey_total_aggregates()
    for i, part, path in _landing(spark, sf0001, out_dir, 2):
        part.write.parquet(path)
        source = file_stream(spark, f"{out_dir}/landing/*", RAW_STREAM_SCHEMA, 1)
        counts.start_running_counts(
            source, keys, aggs, f"{out_dir}/counts", f"{out_dir}/checkpoint", whole_every=2
        ).awaitTermination()
    assert os.path.exists(f"{out_dir}/counts/whole/{counts.BATCH}=1")
    got = counts.current_counts(spark, f"{out_dir}/counts", keys)
    want = transform.journey_totals(spark, sf0001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_ingest_stream_matches_batch(spark, sf0001, out_dir):
    from clicktrail.jobs import ingest

    got = streams.stream_ingest_event_json(spark, sf0001, out=out_dir)
    want = ingest.ingest_event_json(spark, sf0001).select(*got.columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantine.count() == ingest.quarantined_lines(spark, sf0001).count()
