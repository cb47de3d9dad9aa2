"""Merging batches: late events, redeliveries, re-merges and interrupted merges."""

import datetime as dt

from pyspark.sql import types as T

from clicktrail.operators.quality import dedupe_events
from clicktrail.plans import incremental
from clicktrail.schemas import FLAT_SCHEMA

B1, B2, B3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def _flat(spark, rows):
    full = []
    for eid, cust, user, day, url, tv, batch, *file in rows:
        r = {f.name: None for f in FLAT_SCHEMA.fields}
        ts = None if day is None else dt.datetime.combine(day, dt.time(10)) + dt.timedelta(minutes=len(full))
        r.update(id_binary=eid, customer_binary=cust, user_binary=user, date=day, url=url,
                 type_value=tv, create_date=ts, batch_date=batch)
        full.append(r | {"file_name": file[0] if file else f"{batch}/1"})
    return spark.createDataFrame(full, T.StructType([*FLAT_SCHEMA.fields, T.StructField("file_name", T.StringType())]))


# Made-up events for the test: (id, customer, visitor, date, url, type, batch).
ROWS = [
    ("a", "C", "u1", D1, "/x", 2, B1),
    ("a", "C", "u1", D1, "/x", 2, B1),   # repeated in its own batch
    ("b", "C", "u2", D1, None, 1, B1),
    ("a", "C", "u1", D1, "/x", 2, B2),   # redelivered next day
    ("c", "C", "u1", D1, "/y", 5, B2),   # late event for an earlier date
    ("d", None, "u3", D2, "/z", 5, B2),
    ("e", "C", None, None, "/w", 1, B3),  # no time, no visitor
]


def _stats(spark, root, order):
    store = incremental.MergeStore(root)
    flat = _flat(spark, ROWS)
    incremental.merge_batches(spark, store, flat, incremental.merge_daily_customer_stats, order)
    return sorted(map(tuple, incremental.read_daily_customer_stats(spark, store).collect()), key=str)


def test_daily_stats(spark, tmp_path):
    got = _stats(spark, str(tmp_path / "a"), [B1, B2, B3])
    want = sorted([("C", D1, 3, 2, 2), (None, D2, 1, 1, 1), ("C", None, 1, 1, 0)], key=str)
    assert got == want
    assert _stats(spark, str(tmp_path / "b"), [B3, B2, B1]) == want


def test_remerge_and_interrupted_merge(spark, tmp_path):
    root = str(tmp_path / "s")
    store = incremental.MergeStore(root)
    flat = _flat(spark, ROWS)
    from pyspark.sql import functions as F

    def batch(d):
        return flat.where(F.col("batch_date") == F.lit(d))

    incremental.merge_daily_customer_stats(spark, store, batch(B1), B1)
    # An interrupted merge of B2: its events are stored but it never commits.
    cols = ["id_binary", "customer_binary", "date", "user_binary", "url", "batch_date", "file_name"]
    incremental._store_events(spark, store, batch(B2).select(*cols), B2)
    incremental.merge_daily_customer_stats(spark, store, batch(B2), B2)
    incremental.merge_daily_customer_stats(spark, store, batch(B2), B2)
    incremental.merge_daily_customer_stats(spark, store, batch(B3), B3)
    got = sorted(map(tuple, incremental.read_daily_customer_stats(spark, store).collect()), key=str)
    assert got == _stats(spark, str(tmp_path / "ref"), [B1, B2, B3])


def test_journey_state(spark, tmp_path):
    store = incremental.MergeStore(str(tmp_path / "j"))
    flat = _flat(spark, ROWS)
    incremental.merge_batches(spark, store, flat, incremental.merge_journey_state, [B1, B2, B3])
    incremental.merge_batches(spark, store, flat, incremental.merge_journey_state, [B2])
    got = {(r[0], r[1]): r for r in incremental.read_journey_state(spark, store).collect()}
    u1 = got[("C", "u1")]
    assert (u1["n_events"], u1["n_views"], u1["n_purchase_views"], u1["first_type"], u1["last_batch"]) == (2, 2, 1, 2, B2)
    assert got[("C", "u2")]["last_batch"] == B1 and got[(None, "u3")]["n_purchase_views"] == 1
    assert len(got) == 3


def test_stopped_merge_that_another_batch_overtakes(spark, tmp_path, monkeypatch):
    """Batch 1 stops before its commit, batch 2 brings the same event, batch 1 runs again."""
    flat = _flat(spark, ROWS)
    for merge, read in (
        (incremental.merge_daily_customer_stats, incremental.read_daily_customer_stats),
        (incremental.merge_journey_state, incremental.read_journey_state),
    ):
        results = []
        for name, stops in (("whole", False), ("stopped", True)):
            store = incremental.MergeStore(str(tmp_path / merge.__name__ / name))
            if stops:
                with monkeypatch.context() as m:
                    m.setattr(store, "commit", lambda *_: None)
                    incremental.merge_batches(spark, store, flat, merge, [B1])
            incremental.merge_batches(spark, store, flat, merge, [B3, B2, B1])
            results.append(sorted(map(tuple, read(spark, store).collect()), key=str))
        assert results[0] == results[1]
        assert sum(r[2] if merge is incremental.merge_daily_customer_stats else r[4] for r in results[0]) in (5, 4)


def test_copies_that_differ_count_by_batch_and_file(spark, tmp_path):
    """Whatever the order of the batches, the stats are those of the first copy of each event."""
    rows = [
        ("a", "C", "u1", D2, "/x", 2, B2), ("a", "D", "u2", D1, None, 2, B1, "b"), ("a", "E", "u3", D1, None, 2, B1, "c"),
        ("b", "C", "u1", D2, "/x", 2, B3), ("b", "C", "u1", D1, "/x", 2, B2),
    ]
    flat = _flat(spark, rows)
    first = dedupe_events(flat).select("id_binary", "customer_binary", "date", "batch_date").collect()
    assert sorted(map(tuple, first)) == [("a", "D", D1, B1), ("b", "C", D1, B2)]
    for name, order in (("rising", [B1, B2, B3]), ("falling", [B3, B2, B1]), ("mixed", [B2, B3, B1])):
        store = incremental.MergeStore(str(tmp_path / name))
        incremental.merge_batches(spark, store, flat, incremental.merge_daily_customer_stats, order)
        got = sorted(map(tuple, incremental.read_daily_customer_stats(spark, store).collect()))
        assert got == [("C", D1, 1, 1, 1), ("D", D1, 1, 0, 1)]
