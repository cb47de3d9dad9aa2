"""Skew-safe building blocks against their simple equivalents."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.operators.encoding import encode_labels, rank_vocabulary
from clicktrail.operators.export import number_customers
from clicktrail.operators.features import repeat_rows
from clicktrail.operators.joins import join_on_keys, join_sized_keys
from clicktrail.operators.ranking import row_numbers


def test_row_numbers_equal_window(spark):
    rnd = random.Random(7)
    # Made-up rows for the test: random groups (some null) and ordering values.
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 50), f"k{i}") for i in range(3000)]
    # One group holds most rows, as a hot customer would.
    rows += [("hot", rnd.randint(0, 50), f"h{i}") for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(5)
    order = [F.desc("v"), F.asc("k")]
    got = row_numbers(df, order, ["g"], "rn").collect()
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_row_numbers_with_ties_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(100)], "v int")
    rows = sorted(row_numbers(df, [F.asc("v")], name="rn").collect(), key=lambda r: r["rn"])
    assert [r["rn"] for r in rows] == list(range(1, 101))
    assert [r["v"] for r in rows] == sorted(r["v"] for r in rows)


def test_labels_are_looked_up_per_group(spark):
    """A label that the vocabulary of its group lacks gets the number of labels there."""
    vocab = spark.createDataFrame(
        [("a", "device", "x", 90, 0.0), ("a", "device", "y", 1, 1.0), (None, "device", "y", 5, 0.0), ("a", "os", "y", 5, 0.0)],
        "g string, column_name string, label string, n long, label_index double",
    )
    rows = [("a", "x")] * 50 + [("a", "y"), ("a", "z"), (None, "y"), (None, "x"), ("b", "x")]
    got = encode_labels(spark.createDataFrame(rows, "g string, device string"), vocab, ["device"], ["g"]).collect()
    want = [("a", 0.0)] * 50 + [("a", 1.0), ("a", 2.0), (None, 0.0), (None, 1.0), ("b", 0.0)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    whole = encode_labels(spark.createDataFrame(rows, "g string, device string"), vocab.where("g = 'a'").drop("g"), ["device"])
    assert {r["device"] for r in whole.collect()} == {0.0, 1.0, 2.0}


def test_repeat_rows_keeps_multiplicity(spark):
    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, n long")
    out = repeat_rows(df, "n", chunk_rows=2, partitions=4).groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in out} == {"a": 7, "b": 1, "c": 3}


def test_join_on_keys_matches_nulls(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    right = spark.createDataFrame([(None, 10), ("x", 20), ("y", 30)], "k string, b int")
    got = sorted((tuple(r) for r in join_on_keys(left, right, ["k"]).collect()), key=str)
    assert got == sorted([(None, 1, 10), ("x", 2, 20)], key=str)
    full = join_on_keys(left, right, ["k"], "full_outer").collect()
    assert sorted(r["k"] or "" for r in full) == ["", "x", "y"]


def test_ties_and_null_groups_are_ranked(spark):
    counts = spark.createDataFrame(
        [("a", "os", "y", 3), ("a", "os", "x", 3), ("a", "os", "Z", 3), ("a", "os", "w", 9), (None, "os", "x", 1), (None, "os", "é", 1)],
        "g string, column_name string, label string, n long",
    )
    ranks = {(r["g"], r["label"]): r["label_index"] for r in rank_vocabulary(counts, ["g"]).collect()}
    assert ranks == {("a", "w"): 0, ("a", "Z"): 1, ("a", "x"): 2, ("a", "y"): 3, (None, "x"): 0, (None, "é"): 1}
    shops = spark.createDataFrame([("a", "q"), ("a", None), ("a", "Q"), (None, "q"), ("a", "q")], "g string, customer_binary string")
    assert {tuple(r) for r in number_customers(shops, ["g"]).collect()} == {("a", "Q", 1), ("a", "q", 2), ("a", None, 0), (None, "q", 1)}


def test_flagship_exact_when_rows_are_expanded_in_pieces(spark, sf001):
    from clicktrail.jobs.transform import flat_events
    from clicktrail.operators.features import JOURNEY_FEATURES_SQL, journey_features
    from tests.compare import assert_same_as_sql

    result = journey_features(flat_events(spark, sf001), chunk_rows=2)
    assert_same_as_sql(result.features, sf001, JOURNEY_FEATURES_SQL)


def test_hot_visitor_expands_evenly(spark):
    from pyspark.sql import functions as F

    # Made-up counts: one visitor's combination holds a third of all rows.
    groups = spark.createDataFrame(
        [("hot", 30_000)] + [(f"v{i}", 10) for i in range(6_000)], "k string, n long"
    )
    out = repeat_rows(groups, "n", chunk_rows=1_000, partitions=8)
    sizes = [r["c"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()]
    assert sum(sizes) == 90_000
    assert max(sizes) <= 2 * (sum(sizes) / 8)


def test_frequent_keys_are_shared_out_by_their_size(spark):
    """A key with half of all rows is joined by several tasks, a rare one by one."""
    keys = ["a"] * 4000 + [None] * 2000 + [f"k{i}" for i in range(2000)]
    left = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    right = left.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        rows = join_sized_keys(left, right, ["key"], "n").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    last = {k: i for i, k in enumerate(keys)}
    assert len(rows) == 8000 and all(r["last"] == last[r["key"]] for r in rows)
    tasks = lambda key: len({r["task"] for r in rows if r["key"] == key})
    assert tasks("a") > 1 and tasks(None) > 1 and tasks("k7") == 1
    assert join_sized_keys(left, right.limit(0), ["key"], "n").count() == 0
    assert join_sized_keys(left, right.limit(0), ["key"], "n", "left").count() == 8000
