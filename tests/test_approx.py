"""Approximate queries stay within their stated error against exact counts."""

from clicktrail.jobs import reports
from clicktrail.operators.encoding import CATEGORY_LABELS_SQL
from clicktrail.operators.extract import with_flat
from clicktrail.operators.reports import _HOST_SQL
from tests.compare import duckdb_rows


def test_distinct_users(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_users(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, with_flat(
        "SELECT customer_binary, date, count(DISTINCT user_binary) FROM flat "
        "WHERE user_binary IS NOT NULL GROUP BY ALL"))
    exact = {(r[0], r[1]): r[2] for r in rows}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.10 * v + 2 for k, v in exact.items())


def test_label_counts(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in reports.approx_label_counts(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"SELECT column_name, label, count(*) FROM ({CATEGORY_LABELS_SQL}) "
                          "UNPIVOT (label FOR column_name IN (device, os, browser, referral_label)) GROUP BY ALL")
    exact = {(r[0], r[1]): r[2] for r in rows}
    total = sum(v for (c, _), v in exact.items() if c == "device")
    assert set(got) == set(exact)
    assert all(v <= got[k] <= v + 0.001 * total for k, v in exact.items())


def test_top_referrer_hosts(spark, sf001):
    got = {r[0]: r[1] for r in reports.approx_top_referrer_hosts(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, with_flat(
        f"SELECT {_HOST_SQL} h, count(*) FROM flat WHERE {_HOST_SQL} IS NOT NULL GROUP BY ALL"))
    exact = dict(rows)
    total = sum(exact.values())
    assert all(h in got for h, n in exact.items() if n >= 0.01 * total)
    assert all(exact.get(h, 0) >= 0.005 * total for h in got)
    assert all(abs(got[h] - exact[h]) <= 0.005 * total for h in got)


def test_journey_size_quantiles(spark, sf001):
    rows = reports.approx_journey_size_quantiles(spark, sf001).collect()
    _, ex = duckdb_rows(sf001, with_flat(
        "SELECT customer_binary, list(pv ORDER BY pv) FROM (SELECT customer_binary, user_binary, "
        "count(url) pv FROM flat WHERE user_binary IS NOT NULL GROUP BY ALL) GROUP BY ALL"))
    lists = {r[0]: r[1] for r in ex}
    assert {r[0] for r in rows} == set(lists)
    for r in rows:
        s = lists[r[0]]
        n = len(s)
        assert r["n_journeys"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert any(s[i] == v and abs(i + 1 - q * n) <= 0.01 * n + 1 for i in range(n))
