"""Purchase predictions: who purchased against SQL, and how good the probabilities are."""

import datetime as dt
import os

import numpy as np
import pytest
from clicktrail.operators import purchases
from tests.compare import assert_same_as_sql


def ranked_right(bought, value):
    """Share of pairs of a buyer and another in which the buyer has the higher value."""
    above = value[bought][:, None] - value[~bought]
    return ((above > 0) + (above == 0) / 2).mean()


def test_without_purchases_or_events(spark, tmp_path):
    at = dt.datetime(2026, 3, 20)
    rows = [("s", f"u{i}", at - dt.timedelta(days=i + 1), 2) for i in range(20)]
    events = spark.createDataFrame(rows, "customer_binary string, user_binary string, create_date timestamp_ntz, type_value long")
    model = purchases.fit_purchases(events, at, str(tmp_path / "one"))
    assert all(0 < r.probability < 0.5 and not r.purchased for r in purchases.score_purchases(events, at, model).collect())
    model = purchases.fit_purchases(events.limit(0), at, str(tmp_path / "two"))
    assert purchases.score_purchases(events.limit(0), at, model).count() == 0
