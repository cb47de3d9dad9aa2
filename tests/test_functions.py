"""Scalar expressions: URL hosts against Python's URL parser, event times and calendars."""

import datetime as dt
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.functions import calendar_fields, parse_event_time, search_term, url_host
from clicktrail.operators.extract import extract_events
from clicktrail.schemas import LANDED_EVENT_SCHEMA

# Made-up referrer URLs for the test; the credentials in them are invented.
HOST_CASES = [
    ("https://WWW.Example.COM/a?b=1", "www.example.com"),
    ("http://u:p@shop.example.com:8080/x", "shop.example.com"),
    ("https://example.com?x=a@b", "example.com"),
    ("android-app://com.example.app", "com.example.app"),
    ("//cdn.example.net/x", "cdn.example.net"),
    ("example.com/path", None),
    ("0", None),
    ("mailto:a@example.com", None),
    ("http:///x", None),
    ("", None),
    (None, None),
    ("http://example.com/a b", "example.com"),
    ("http://example.com/100%", "example.com"),
    (" http://example.com/", "example.com"),
    ("http://example.com/?a=b|c", "example.com"),
    ("http://my_shop.example.com/", "my_shop.example.com"),
    ("http://münchen.example/", "münchen.example"),
    ("http://MÜNCHEN.example/", "münchen.example"),
    ("http://[2001:DB8::1]:80/", "2001:db8::1"),
    ("http://[bad/", None),
    ("http://a@b@host.example:1/", "host.example"),
]


def test_url_host_cases(spark):
    df = spark.createDataFrame([(u,) for u, _ in HOST_CASES], "u string")
    got = [r[0] for r in df.select(url_host("u")).collect()]
    assert got == [h for _, h in HOST_CASES]


def test_url_host_agrees_with_python_parser(spark, sf001):
    refs = spark.read.parquet(f"{sf001}/raw_events.parquet").select("Referrer").distinct()
    rows = refs.select("Referrer", url_host("Referrer").alias("h")).collect()
    checked = 0
    for ref, host in rows:
        if ref is None:
            continue
        try:
            expected = urlparse(ref).hostname
        except ValueError:
            continue
        assert host == (expected or None), ref
        checked += 1
    assert checked > 50


# Made-up exported date texts for the test, valid and corrupted.
TIME_CASES = [
    ("2019-03-14T23:30:00.123Z", dt.datetime(2019, 3, 14, 23, 30, 0, 123000)),
    ("2019-03-14T20:30:00.123-03:00", dt.datetime(2019, 3, 14, 23, 30, 0, 123000)),
    ("2019-03-15T05:00:00.123+05:30", dt.datetime(2019, 3, 14, 23, 30, 0, 123000)),
    ("1552606200123", dt.datetime(2019, 3, 14, 23, 30, 0, 123000)),
    ('{"$numberLong": "1552606200123"}', dt.datetime(2019, 3, 14, 23, 30, 0, 123000)),
    ("2019-03-14T23:30:00Z", dt.datetime(2019, 3, 14, 23, 30)),
    ("2019-03-14T23:30:00.5Z", dt.datetime(2019, 3, 14, 23, 30, 0, 500000)),
    ("junk", None),
    ("", None),
    (None, None),
    ("2026-13-45T99:00:00Z", None),
    ("0000-00-00T00:00:00Z", None),
    ("2019-02-29T00:00:00Z", None),
    ("2019-03-14T23:30:60Z", None),
    ("2019-03-14 23:30:00Z", None),
    ("2019-03-14T23:30:00", None),
]


def test_parse_event_time_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [e for _, e in TIME_CASES]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2019-03-14T20:30:00.123-03:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(parse_event_time("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2019, 3, 14, 23, 30, 0, 123000)


@pytest.mark.parametrize(
    "tz,expected",
    [("UTC", (dt.date(2019, 3, 17), 1, 1)), ("America/Sao_Paulo", (dt.date(2019, 3, 16), 7, 22))],
)
def test_calendar_in_zone(spark, tz, expected):
    df = spark.createDataFrame([("2019-03-17T01:30:00Z",), (None,)], "t string")
    cal = calendar_fields(parse_event_time("t"), tz)
    rows = df.select(cal["date"], cal["weekday"], cal["hour"]).collect()
    assert tuple(rows[0]) == expected
    assert tuple(rows[1]) == (None, None, None)


def test_calendar_applies_daylight_saving(spark):
    # New York moves from UTC-5 to UTC-4 on 2019-03-10.
    df = spark.createDataFrame([("2019-03-10T06:30:00Z",), ("2019-03-10T07:30:00Z",)], "t string")
    cal = calendar_fields(parse_event_time("t"), "America/New_York")
    assert [r[0] for r in df.select(cal["hour"]).collect()] == [1, 3]


def test_empty_text_is_null_in_flat_table(spark):
    from clicktrail.operators.extract import extract_events
    from clicktrail.schemas import RAW_EVENT_SCHEMA

    row = {f.name: None for f in RAW_EVENT_SCHEMA.fields}
    row.update(_id_binary="id-1", Url="", Agent_Device_Family="", CreateDate_date="")
    raw = spark.createDataFrame([row], RAW_EVENT_SCHEMA).withColumn(
        "batch_date", F.lit(dt.date(2026, 3, 2))
    )
    flat = extract_events(raw).collect()[0]
    assert flat["url"] is None and flat["device_family"] is None and flat["create_date"] is None


def test_event_times_without_digit_limits(spark):
    texts = {
        "1552606200123000": "+" + str(np.datetime64(1552606200123000, "ms")).replace("T", " ").removesuffix(".000"),
        "0001552606200123": "2019-03-14 23:30:00.123",
        "2019-03-14T23:30:00.1234567890123Z": "2019-03-14 23:30:00.123456",
        "2019-03-14T23:30:00Z\n": None,
        "1552606200123\n": None,
        "9" * 30: None,
        "9223372036854775807": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.p for r in rows.select("t", parse_event_time("t").cast("string").alias("p")).collect()}
    assert got == texts


def test_search_terms_of_urls(spark):
    """Made-up URLs with several parameters, odd escapes and none at all."""
    cases = {
        "http://s/search?q=Red+Shoes": "red shoes",
        "http://s/search?x=1&q=%C3%89t%C3%A9%20%09+2#q=no": "\u00e9t\u00e9 2",
        "http://s/?q=a&q=b": "a",
        "http://s/?qq=a&Q=b": None,
        "http://s/?q=100%": "100%",
        "http://s/?q=%zz1": "%zz1",
        "http://s/?q=%FF": None,
        "http://s/?q=%C3x%A9": None,
        "http://s/?q=%EF%BF%BD": "\ufffd",
        "http://s/?q=++": None,
        "http://s/#?q=a": "a",
        "http://s/q=a": None,
        None: None,
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", search_term("url").alias("term")).collect()
    assert {r.url: r.term for r in rows} == cases


def test_fractions_and_offsets_are_read_by_their_place(spark):
    cases = [("2019-03-14T23:30:00.1234567+05:30", dt.datetime(2019, 3, 14, 18, 0, 0, 123456)),
             ("2019-03-14T23:30:00.12345678Z", dt.datetime(2019, 3, 14, 23, 30, 0, 123456)),
             ("2019-03-14T23:30:00-00:30", dt.datetime(2019, 3, 15)), ("2019-03-14T23:30:00+24:00", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string").coalesce(1)
    assert [r[0] for r in df.select(parse_event_time("t")).collect()] == [e for _, e in cases]


def test_extraction_runs_in_methods_that_the_jvm_compiles(spark):
    raw = spark.createDataFrame([], LANDED_EVENT_SCHEMA)
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    extract_events(raw)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
