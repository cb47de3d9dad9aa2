"""Products that a visitor has not seen yet and is likely to look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.features import JOURNEY_KEYS
from clicktrail.operators.joins import join_on_keys, join_sized_keys
from clicktrail.operators.products import related_products, seen_items
from clicktrail.operators.ranking import row_numbers
from clicktrail.session import Scratch

#: Related products kept for each product, and how many visitors without common interests are
#: imagined for each product, so that few common visitors prove little.
RELATED, DOUBT = 20, 20.0
_SHOP = "customer_binary"
MODEL_SCHEMA = (
    "customer_binary string, item_binary string, place bigint, n_users bigint, share double, "
    "related array<struct<item_binary: string, share: double, gain: double>>"
)


def fit_recommendations(events: DataFrame, path: str) -> None:
    """Learn from ``events`` which products are popular and which go together, and store it at ``path``.

    A row for each customer's product has its ``place`` by popularity, its visitors and their
    ``share`` of the customer's, and the products that its visitors look at more than others do:
    ``gain`` is how much likelier one of them does.
    """
    scratch = Scratch(events.sparkSession, "recommendations")
    seen = scratch.store(seen_items(events), "seen")
    visitors = seen.select(*JOURNEY_KEYS).distinct().groupBy(_SHOP).agg(F.count("*").alias("n_visitors"))
    items = join_on_keys(seen.groupBy(_SHOP, "item_binary").agg(F.count("*").alias("n_users")), visitors, [_SHOP])
    items = items.withColumn("share", F.col("n_users") / F.col("n_visitors")).drop("n_visitors")
    items = scratch.store(row_numbers(items, [F.desc("n_users"), F.col("item_binary")], [_SHOP], "place"), "items")

    pairs = related_products(seen, k=RELATED).select(_SHOP, "item_binary", "related_item", F.col("n_users").alias("n_shared"))
    pairs = join_on_keys(pairs, items.select(_SHOP, "item_binary", "n_users"), [_SHOP, "item_binary"])
    other = items.select(_SHOP, F.col("item_binary").alias("related_item"), "share")
    pairs = join_on_keys(pairs, other, [_SHOP, "related_item"])
    gain = (F.col("n_shared") - F.col("n_users") * F.col("share")) / (F.col("n_users") + DOUBT)
    pairs = pairs.withColumn("gain", gain).where("gain > 0")
    related = F.collect_list(F.struct(F.col("related_item").alias("item_binary"), "share", "gain")).alias("related")
    model = join_on_keys(items, pairs.groupBy(_SHOP, "item_binary").agg(related), [_SHOP, "item_binary"], "left")
    model.select(_SHOP, "item_binary", "place", "n_users", "share", "related").write.mode("overwrite").parquet(path)
    scratch.drop("seen", "items")


def recommend(events: DataFrame, path: str, k: int = 10) -> DataFrame:
    """The ``k`` products likeliest to be looked at next by each visitor of ``events``, by the model at
    ``path``; all that the visitor has not seen, if there are fewer.

    A product's score is its share of the customer's visitors, plus what the visitor's own products
    add to it on average. Candidates are products related to those, and as many popular ones as
    leave ``k`` unseen; so the work grows with what visitors have seen.
    """
    spark = events.sparkSession
    scratch = Scratch(spark, "recommended")
    model = spark.read.schema(MODEL_SCHEMA).parquet(path)
    seen = scratch.store(seen_items(events), "seen")
    visitors = scratch.store(seen.groupBy(*JOURNEY_KEYS).agg(F.count("*").alias("n")), "visitors")

    places = F.explode(F.sequence(F.lit(1), F.col("n") + k)).alias("place")
    asked = scratch.store(visitors.select(*JOURNEY_KEYS, places), "asked")
    sizes = asked.groupBy(_SHOP, "place").agg(F.count("*").alias("rows"))
    popular = scratch.store(join_on_keys(model.select(_SHOP, "item_binary", "place", "share"), sizes, [_SHOP, "place"]), "popular")
    popular = join_sized_keys(asked, popular, [_SHOP, "place"], "rows")

    # The model may stem from other events, so a product's visitors are counted anew.
    sizes = seen.groupBy(_SHOP, "item_binary").agg(F.count("*").alias("rows"))
    own = scratch.store(join_on_keys(sizes, model.select(_SHOP, "item_binary", "related"), [_SHOP, "item_binary"]), "own")
    own = join_sized_keys(seen, own, [_SHOP, "item_binary"], "rows")
    own = own.select(*JOURNEY_KEYS, F.explode("related").alias("other")).select(*JOURNEY_KEYS, "other.*")

    zero, no = F.lit(0.0), F.lit(False)
    candidates = (
        popular.select(*JOURNEY_KEYS, "item_binary", "share", zero.alias("gain"), no.alias("known"))
        .union(own.select(*JOURNEY_KEYS, "item_binary", "share", "gain", no))
        .union(seen.select(*JOURNEY_KEYS, "item_binary", zero, zero, F.lit(True)))
        .groupBy(*JOURNEY_KEYS, "item_binary")
        .agg(F.max("share").alias("share"), F.sum("gain").alias("gain"), F.bool_or("known").alias("known"))
        .where("NOT known")
    )
    candidates = join_on_keys(candidates, visitors, JOURNEY_KEYS)
    order = Window.partitionBy(*JOURNEY_KEYS).orderBy(F.desc(F.col("share") + F.col("gain") / F.col("n")), "item_binary")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*JOURNEY_KEYS, "rank", "item_binary")
