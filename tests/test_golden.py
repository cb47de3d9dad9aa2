"""The hand-worked batch: features, export numbering and export order."""

import csv
import glob
import os

from clicktrail.operators import export
from clicktrail.operators.features import journey_features
from clicktrail.schemas import EXPORT_COLUMNS
from tests.golden import EXPECTED, EXPORT_ORDER, golden_flat


def test_golden_features(spark):
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    got = sorted((tuple(r) for r in journey_features(golden_flat(spark)).features.collect()), key=key)
    want = sorted(EXPECTED.values(), key=key)
    assert got == want


def test_golden_vocabulary_ties_break_by_bytes(spark):
    vocab = journey_features(golden_flat(spark)).vocabulary
    index = {(r["column_name"], r["label"]): r["label_index"] for r in vocab.collect()}
    assert index[("os", "Windows")] == 0.0 and index[("os", "iOS")] == 1.0
    assert index[("browser", "Chrome")] == 0.0 and index[("browser", "Safari")] == 1.0
    assert index[("device", "0")] == 2.0 and index[("referral_label", "0")] == 0.0


def _read_folder(folder):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, newline="", encoding="utf-8") as f:
            reader = csv.reader(f)
            header = next(reader)
            assert header == EXPORT_COLUMNS
            rows.extend(reader)
    return rows


def test_golden_export_files(spark, out_dir):
    feats = journey_features(golden_flat(spark)).features
    numbers = export.number_customers(feats)
    manifest = export.write_customer_export(feats, numbers, out_dir, max_records_per_file=1)
    got = {r["customer_no"]: (r["customer_binary"], r["n_rows"]) for r in manifest.collect()}
    assert got == {1: ("A", 4), 2: ("B", 2), 0: (None, 1)}
    by_id = {eid: vals for eid, vals in EXPECTED.items()}
    for no, order in EXPORT_ORDER.items():
        rows = _read_folder(os.path.join(out_dir, f"customer_no={no}"))
        want = [by_id[e] for e in order]
        assert [float(r[1]) for r in rows] == [w[2] for w in want]
        assert [int(r[6]) for r in rows] == [w[7] for w in want]
        assert [float(r[4]) for r in rows] == [w[5] for w in want]
    for path in glob.glob(os.path.join(out_dir, "*", "*.csv")):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        assert "u1" not in text and "u2" not in text and "user_binary" not in text


def test_export_file_contents_positions(spark, out_dir):
    feats = journey_features(golden_flat(spark)).features
    export.write_customer_export(feats, export.number_customers(feats), out_dir)
    back = export.export_file_contents(spark, out_dir).collect()
    assert len(back) == 7
    per_customer = {}
    for r in back:
        per_customer.setdefault(r["customer_no"], []).append(r["position"])
    assert {k: sorted(v) for k, v in per_customer.items()} == {1: [1, 2, 3, 4], 2: [1, 2], 0: [1]}
    first_a = [r for r in back if r["customer_no"] == 1 and r["position"] == 1][0]
    assert (first_a["hour"], first_a["referral_label"]) == (2, 0.0)


def test_export_replaces_folder_and_keeps_odd_keys(spark, out_dir):
    feats = journey_features(golden_flat(spark)).features
    export.write_customer_export(feats, export.number_customers(feats), out_dir)
    # Made-up customer keys with the characters base64 ids may hold.
    from pyspark.sql import functions as F

    odd = feats.where(F.col("customer_binary") == "A").withColumn(
        "customer_binary", F.lit("ab/cd+ef==")
    )
    export.write_customer_export(odd, export.number_customers(odd), out_dir)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out_dir, "customer_no=*")))
    assert folders == ["customer_no=1"]
    rows = _read_folder(os.path.join(out_dir, "customer_no=1"))
    assert {r[0] for r in rows} == {"ab/cd+ef=="}


def test_customer_slice_order(spark):
    feats = journey_features(golden_flat(spark)).features
    rows = export.customer_slice(feats, "A").collect()
    assert [r["position"] for r in rows] == [1, 2, 3, 4]
    assert [(r["hour"], r["device"], r["referral_label"]) for r in sorted(rows, key=lambda r: r["position"])] == [
        (2, 1.0, 0.0), (2, 1.0, 1.0), (10, 0.0, 1.0), (10, 1.0, 0.0)
    ]
    assert len(export.customer_slice(feats, None).collect()) == 1


def test_hot_customer_is_written_by_many_tasks_in_order(spark, out_dir):
    import random

    from clicktrail.schemas import FEATURE_SCHEMA

    rnd = random.Random(5)
    rows = []
    # Made-up feature rows: customer "H" holds a third of them.
    for i in range(3000):
        cust = "H" if i % 3 == 0 else f"c{i % 50}"
        rows.append((cust, f"u{i % 97}", float(rnd.randint(0, 5)), 0.0, 1.0, float(rnd.randint(0, 3)),
                     rnd.randint(1, 7), rnd.randint(0, 23), 1, 0, 0, 0, 2, 1, 0, 0, rnd.choice([None, 2])))
    feats = spark.createDataFrame(rows, FEATURE_SCHEMA)
    numbers = export.number_customers(feats)
    # At this size adaptive execution would merge every slice into one task; keep the slices.
    key_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key_conf)
    spark.conf.set(key_conf, "false")
    try:
        export.write_customer_export(feats, numbers, out_dir)
    finally:
        spark.conf.set(key_conf, before)
    hot_no = [r["customer_no"] for r in numbers.collect() if r["customer_binary"] == "H"][0]
    folder = os.path.join(out_dir, f"customer_no={hot_no}")
    files = sorted(glob.glob(os.path.join(folder, "*.csv")))
    assert len(files) > 1
    got = _read_folder(folder)
    assert len(got) == 1000

    def key(r):
        vals = [r[EXPORT_COLUMNS.index(c)] for c in ("weekday", "hour", "device", "os", "browser", "referral_label")]
        return tuple(float(v) for v in vals)

    assert [key(r) for r in got] == sorted(key(r) for r in got)
