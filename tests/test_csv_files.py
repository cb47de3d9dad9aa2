"""CSV round trips keep every value, null and non-null, exactly."""

import datetime as dt

from pyspark.sql import functions as F

from clicktrail.schemas import FEATURE_SCHEMA, FLAT_SCHEMA
from clicktrail.sources.csv_files import read_csv, write_csv
from tests.golden import golden_flat


def _row(**values):
    row = {f.name: None for f in FLAT_SCHEMA.fields}
    row.update(values)
    return row


def test_flat_values_survive(spark, out_dir):
    # Made-up text with the characters that break naive CSV handling.
    nasty = [
        "a,b", 'say "hi"', "two\nlines", "  padded  ", "crlf\r\nend", "naïve café ü 日本",
        "x" * 5000, "\"leading quote", "trailing backslash\\", ",", '"',
    ]
    rows = [
        _row(id_binary=f"id{i}", url=v, referrer=v, device_family=v, type_value=i,
             create_date=dt.datetime(2026, 3, 2, 1, 2, 3, 456789), is_referral=i % 2 == 0,
             date=dt.date(2026, 3, 2), weekday=2, hour=1, batch_date=dt.date(2026, 3, 2))
        for i, v in enumerate(nasty)
    ]
    rows.append(_row(id_binary="nulls", batch_date=dt.date(2026, 3, 2)))
    df = spark.createDataFrame(rows, FLAT_SCHEMA)
    write_csv(df, out_dir)
    back = read_csv(spark, out_dir, FLAT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_features_survive_and_overwrite(spark, out_dir):
    from clicktrail.operators.features import journey_features

    feats = journey_features(golden_flat(spark)).features
    write_csv(feats.limit(2), out_dir)
    write_csv(feats, out_dir)
    back = read_csv(spark, out_dir, FEATURE_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, feats.collect()), key=str)


def test_a_large_table_gets_several_files(spark, out_dir):
    rows = spark.range(250_000).coalesce(1)
    write_csv(rows, out_dir)
    files = spark.read.text(out_dir).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(n for _, n in files) <= 100_001
    assert read_csv(spark, out_dir, rows.schema).distinct().count() == 250_000
