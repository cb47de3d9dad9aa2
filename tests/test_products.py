"""Related products against reference SQL that lists every pair, and for a visitor of very many."""

import os

import pytest
from pyspark.sql import functions as F

from clicktrail.jobs.transform import flat_events
from clicktrail.operators.products import RELATED_PRODUCTS_SQL, related_products
from tests.compare import assert_same_as_sql


@pytest.mark.parametrize("folder, many", [("sf0.01", 500), ("sf0.01", 3), ("odd", 20)])
def test_related_products_match_sql(spark, folder, many):
    """Whichever visitors count as busy, the result is the same."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_as_sql(related_products(flat_events(spark, root), many=many), root, RELATED_PRODUCTS_SQL)


def test_a_visitor_of_very_many_products_counts_like_any_other(spark):
    """50,000 products of one visitor make 2.5 billion pairs; two of them share another visitor."""
    item = F.format_string("%06d", "id")
    events = spark.range(50_000).select(F.lit("shop").alias("customer_binary"), F.lit("busy").alias("user_binary"), item.alias("item_binary"))
    others = spark.createDataFrame([("shop", "u", "000500"), ("shop", "u", "040000"), ("shop", "v", "x")], events.schema)
    found = related_products(events.union(others))
    assert found.count() == 500_000
    rows = found.where("item_binary IN ('000003', '000500')").sort("item_binary", "rank").collect()
    first = [f"{i:06}" for i in range(11) if i != 3]
    assert [(r.related_item, r.n_users) for r in rows[:10]] == [(i, 1) for i in first]
    assert [(r.related_item, r.n_users) for r in rows[10:]] == [("040000", 2), *((f"{i:06}", 1) for i in range(9))]
