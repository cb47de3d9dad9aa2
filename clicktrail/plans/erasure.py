"""Erasing visitors from everything that the daily runs have stored.

Exports hold no visitor id. They are written again from the features that are left, under the
customer numbers they had, so every other row stays as it was. The features are replaced first,
then the exports and last the flat events, which tell the dates to work on: a run that stops
still finds the visitors there when it starts again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.extract import with_flat
from clicktrail.plans import daily
from clicktrail.session import Scratch

ERASURE_SCHEMA = "batch_date date, stored_table string, n_erased bigint, n_left bigint"


def _empty(table: DataFrame, path: str, days: Sequence[dt.date]) -> None:
    """Replace ``days`` of a stored table by no rows. A write by date can't, as no row names them."""
    for day in days:
        table.where(F.lit(False)).drop("batch_date").write.mode("overwrite").parquet(f"{path}/batch_date={day.isoformat()}")


def _by_day(rows: DataFrame) -> dict[dt.date, int]:
    return {r["batch_date"]: r["count"] for r in rows.groupBy("batch_date").count().collect()}


def erase_visitors(spark: SparkSession, layout: daily.Layout, visitors: DataFrame) -> DataFrame:
    """Remove the rows of ``visitors`` (column ``user_binary``) from the flat events, features and
    exports of every finished date.

    Returns for each date and table how many rows went and how many are left. Only dates with
    rows of theirs are written again. Asking again removes nothing more.
    """
    scratch = Scratch(spark, "erasure")
    visitors = scratch.store(visitors.select("user_binary").where("user_binary IS NOT NULL").distinct(), "visitors")
    days = sorted(daily.finished_dates(spark, layout))
    exported = _by_day(daily.read_exports(spark, layout, days))
    features, flat = daily.read_features(spark, layout), daily.read_flat(spark, layout.flat)
    report, counts = [], {}
    for name, rows in (("features", features), ("flat", flat)):
        before, found = _by_day(rows), _by_day(rows.join(visitors, "user_binary", "left_semi"))
        report += [(day, name, found.get(day, 0), before.get(day, 0) - found.get(day, 0)) for day in days]
        counts[name] = before, found
    touched = [day for day in days if any(found.get(day) for _, found in counts.values())]

    def erase(name: str, rows: DataFrame, path: str) -> None:
        """The rows left are read from the folders that they replace: a write by date puts its
        files in place only when all are complete."""
        before, found = counts[name]
        these = [day for day in touched if found.get(day)]
        if these:
            rest = rows.where(F.col("batch_date").isin(these)).join(visitors, "user_binary", "left_anti")
            daily.write_by_day(rest.select(*rows.columns), path)
            _empty(rows, path, [day for day in these if before[day] == found[day]])

    erase("features", features, layout.features)
    if touched:
        manifest = scratch.store(daily.read_manifest(spark, layout, touched), "manifest")
        numbers = manifest.select("batch_date", "customer_binary", "customer_no")
        daily.export_days(layout, daily.read_features(spark, layout), numbers, touched)
        left = {r["batch_date"] for r in daily.read_features(spark, layout).select("batch_date").distinct().collect()}
        _empty(manifest, layout.manifest, [day for day in touched if day not in left])
    erase("flat", flat, layout.flat)
    now = exported | dict.fromkeys(touched, 0) | _by_day(daily.read_exports(spark, layout, touched))
    report += [(day, "export", exported.get(day, 0) - now.get(day, 0), now.get(day, 0)) for day in days]
    scratch.drop()
    return spark.createDataFrame(report, ERASURE_SCHEMA)


# Reference SQL (DuckDB): rows by batch date and stored table, and how many of them belong to
# visitors seen at more than one customer.
ERASE_SHARED_VISITORS_SQL = with_flat(
    ", gone AS (SELECT user_binary FROM flat WHERE user_binary IS NOT NULL AND customer_binary IS NOT NULL GROUP BY ALL "
    "HAVING count(DISTINCT customer_binary) > 1), marked AS (SELECT batch_date, user_binary, user_binary IS NOT NULL AND "
    "user_binary IN (SELECT user_binary FROM gone) AS erased FROM flat) SELECT batch_date, stored_table, count(*) FILTER "
    "(erased AND (stored_table = 'flat' OR user_binary IS NOT NULL)) AS n_erased, count(*) FILTER (NOT erased AND "
    "(stored_table = 'flat' OR user_binary IS NOT NULL)) AS n_left FROM marked, (VALUES ('flat'), ('features'), ('export')) "
    "t(stored_table) GROUP BY ALL"
)
