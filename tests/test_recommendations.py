"""Recommended products: which are allowed, and how many are then looked at."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from clicktrail.operators import recommendations


def test_own_history_counts(spark, tmp_path):
    """Made-up visitors who like either even or odd products; a new one has seen one of each kind."""
    rows = [("s", f"u{i}", f"{j:02}") for i in range(200) for j in range(i % 2, 40, 2) if (i * 7 + j * 3) % 5]
    events = spark.createDataFrame(rows, "customer_binary string, user_binary string, item_binary string")
    path = str(tmp_path / "model")
    recommendations.fit_recommendations(events, path)
    new = spark.createDataFrame([("s", "even", "02"), ("s", "even", "04"), ("s", "odd", "03"), (None, "x", "03")], events.schema)
    got = defaultdict(set)
    for r in recommendations.recommend(new, path).collect():
        got[r.user_binary].add(int(r.item_binary) % 2)
    assert got == {"even": {0}, "odd": {1}}
    recommendations.fit_recommendations(events.limit(0), path)
    assert recommendations.recommend(new.limit(0), path).count() == 0
