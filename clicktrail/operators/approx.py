"""Approximate counts with bounded memory per task.

- distinct visitors: HyperLogLog++ (``approx_count_distinct``);
- journey size quantiles: ``percentile_approx`` (a rank error of ``1/accuracy``);
- label counts: a count-min sketch built from Spark aggregates: ``depth`` hash rows of
  ``width`` counters, so the counter table never exceeds ``4 * depth * width`` rows however
  many labels exist, and each estimate overshoots by at most ``e/width`` of all rows with
  probability ``1 - exp(-depth)``;
- heavy-hitter hosts: each task keeps only the hosts above ``1/capacity`` of its rows, so the
  merged counts undershoot by at most ``1/capacity`` of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.urls import url_host
from clicktrail.operators.encoding import category_labels
from clicktrail.operators.features import journey_totals
from clicktrail.schemas import LABEL_COLUMNS


def approx_distinct_users(flat: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors per customer and event date."""
    return flat.where(F.col("user_binary").isNotNull()).groupBy("customer_binary", "date").agg(
        F.approx_count_distinct("user_binary", rsd).cast("bigint").alias("users_approx")
    )


def approx_journey_size_quantiles(
    flat: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per customer, approximate quantiles of page views per visitor journey."""
    journeys = journey_totals(flat.where(F.col("user_binary").isNotNull()))
    est = F.percentile_approx("page_views_journey", list(quantiles), accuracy)
    agg = journeys.groupBy("customer_binary").agg(
        F.count(F.lit(1)).alias("n_journeys"), est.alias("_q")
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select(
        "customer_binary",
        "n_journeys",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)],
    )


def sketch_buckets(value: F.Column, depth: int, width: int) -> F.Column:
    """The ``depth`` counter positions of a value, one per hash row."""
    return F.array(
        *[F.pmod(F.xxhash64(F.lit(f"row-{i}"), value), F.lit(width)) for i in range(depth)]
    )


def approx_label_counts(
    flat: DataFrame, epsilon: float = 0.0005, depth: int = 8, columns=LABEL_COLUMNS
) -> DataFrame:
    """Estimated rows per (column_name, label): never below the true count, and above it by
    at most ``epsilon`` of all rows with probability ``1 - exp(-depth)``."""
    width = math.ceil(math.e / epsilon)
    long = category_labels(flat, keep=()).unpivot([], list(columns), "column_name", "label")
    cells = long.select(
        "column_name",
        F.posexplode(sketch_buckets(F.col("label"), depth, width)).alias("row", "bucket"),
    )
    counters = cells.groupBy("column_name", "row", "bucket").agg(
        F.count(F.lit(1)).alias("counter")
    )
    labels = long.distinct()
    probes = labels.select(
        "column_name",
        "label",
        F.posexplode(sketch_buckets(F.col("label"), depth, width)).alias("row", "bucket"),
    )
    # The counter table is bounded by len(columns) * depth * width rows, whatever the data.
    hits = probes.join(F.broadcast(counters), ["column_name", "row", "bucket"], "inner")
    return hits.groupBy("column_name", "label").agg(F.min("counter").cast("bigint").alias("est_n"))


def approx_top_referrer_hosts(
    flat: DataFrame, report_share: float = 0.0075, tracked: int = 10_000
) -> DataFrame:
    """Hosts above ``report_share`` of all rows with a host, with estimated counts.

    Spark's frequent-items sketch tracks ``tracked`` hosts; its counts are off by at most
    ``3.5 / tracked`` of all rows. With the defaults every host above 1% is reported, none
    below 0.5%, and each estimate is within 0.1% of the total.
    """
    hosts = flat.select(url_host(F.col("referrer")).alias("host")).where("host is not null")
    most = int(1 / report_share) + 1
    sketch = hosts.agg(
        F.expr(f"approx_top_k(host, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    found = sketch.select("n", F.inline("top"))
    return found.where(F.col("count") >= F.col("n") * report_share).select(
        F.col("item").alias("host"), F.col("count").alias("est_events")
    )
