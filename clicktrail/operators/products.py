"""Products that the same visitors look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.extract import with_flat
from clicktrail.operators.features import JOURNEY_KEYS
from clicktrail.operators.joins import join_on_keys, join_sized_keys
from clicktrail.session import Scratch

_SHOP = "customer_binary"


def seen_items(events: DataFrame) -> DataFrame:
    """Each visitor's products at each customer, once."""
    known = events.where(F.col("user_binary").isNotNull() & F.col("item_binary").isNotNull())
    return known.select(*JOURNEY_KEYS, "item_binary").distinct()


def related_products(events: DataFrame, k: int = 10, many: int = 500) -> DataFrame:
    """For each customer's product, the ``k`` others seen by the most of its visitors.

    Equal numbers go by the other product's id. Pairs are listed only for visitors with up to
    ``many`` products, so their number grows with the events and not with the square of a
    visitor's products. The others count just as much, but by *kind*: products with exactly the
    same busy visitors have the same number of them in common with any other product, so kinds
    are compared instead, and only the first few products of a kind can get a rank through them.
    """
    scratch = Scratch(events.sparkSession, "related-products")
    seen = scratch.store(seen_items(events), "seen")
    sizes = scratch.store(seen.groupBy(*JOURNEY_KEYS).agg(F.count("*").alias("n"), F.count("*").alias("n_items")), "sizes")
    seen = scratch.store(join_sized_keys(seen, sizes, JOURNEY_KEYS, "n"), "sized")

    few = seen.where(F.col("n_items") <= many).drop("n_items")
    others = few.withColumnRenamed("item_binary", "related_item")
    pairs = join_on_keys(few, others, JOURNEY_KEYS).where("item_binary < related_item")
    pairs = pairs.groupBy(_SHOP, "item_binary", "related_item").agg(F.count("*").alias("n_users"))

    busy = seen.where(F.col("n_items") > many).drop("n_items")
    kinds = scratch.store(_kinds(busy), "kinds")
    shared = scratch.store(_shared_visitors(busy, kinds, many), "shared")
    own, other = (kinds.select(_SHOP, F.col("item_binary").alias(i), F.col("kind").alias(n)) for i, n in (("item_binary", "kind"), ("related_item", "other")))
    pairs = join_on_keys(join_on_keys(pairs, own, [_SHOP, "item_binary"], "left"), other, [_SHOP, "related_item"], "left")
    pairs = join_on_keys(pairs, shared, [_SHOP, "kind", "other"], "left")
    total = (F.col("n_users") + F.coalesce("n_shared", F.lit(0))).alias("n_users")
    pairs = pairs.select(_SHOP, F.explode(F.array(
        F.struct("item_binary", "related_item", total),
        F.struct(F.col("related_item").alias("item_binary"), F.col("item_binary").alias("related_item"), total),
    )).alias("pair")).select(_SHOP, "pair.*")

    through_kinds = join_on_keys(kinds, _first_of_kinds(kinds, shared, k + 1), [_SHOP, "kind"]).where("item_binary != related_item")
    through_kinds = through_kinds.select(_SHOP, "item_binary", "related_item", F.col("n_shared").alias("n_users"))
    # A pair may come both ways; the way through single visitors then has the whole number.
    found = pairs.unionByName(through_kinds).groupBy(_SHOP, "item_binary", "related_item").agg(F.max("n_users").alias("n_users"))
    order = Window.partitionBy(_SHOP, "item_binary").orderBy(F.desc("n_users"), "related_item")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(_SHOP, "item_binary", "rank", "related_item", "n_users")


def _kinds(busy: DataFrame) -> DataFrame:
    """The kind of each product that busy visitors have seen: a checksum of who they are.

    Sums of two hashes and the count stand for the set of visitors, so it is never gathered.
    """
    part = lambda seed: F.sum(F.xxhash64(F.lit(seed), "user_binary").cast("decimal(20,0)")).cast("string")
    return busy.groupBy(_SHOP, "item_binary").agg(F.concat_ws(" ", F.count("*").cast("string"), part(1), part(2)).alias("kind"))


def _shared_visitors(busy: DataFrame, kinds: DataFrame, many: int) -> DataFrame:
    """``n_shared``: busy visitors that two kinds of products have in common, for those with any.

    A visitor's kinds are compared in blocks of about ``many``, each of which may be another task.
    """
    touched = join_on_keys(busy, kinds, [_SHOP, "item_binary"]).select(*JOURNEY_KEYS, "kind").distinct()
    blocks = touched.groupBy(*JOURNEY_KEYS).agg(F.ceil(F.count("*") / many).cast("int").alias("blocks"))
    touched = join_on_keys(touched, blocks, JOURNEY_KEYS)
    left = touched.withColumn("block", F.pmod(F.xxhash64("kind"), F.col("blocks")).cast("int")).drop("blocks")
    right = touched.select(*JOURNEY_KEYS, F.col("kind").alias("other"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    both = join_on_keys(left, right, [*JOURNEY_KEYS, "block"])
    return both.groupBy(_SHOP, "kind", "other").agg(F.count("*").alias("n_shared"))


def _first_of_kinds(kinds: DataFrame, shared: DataFrame, k: int) -> DataFrame:
    """For each kind, the ``k`` products with the most busy visitors in common with it."""
    by_id = Window.partitionBy(_SHOP, "kind").orderBy("item_binary")
    first = kinds.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
    first = first.select(_SHOP, F.col("kind").alias("other"), F.col("item_binary").alias("related_item"))
    order = Window.partitionBy(_SHOP, "kind").orderBy(F.desc("n_shared"), "related_item")
    ranked = join_on_keys(shared, first, [_SHOP, "other"]).withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= k).select(_SHOP, "kind", "related_item", "n_shared")


# Reference SQL (DuckDB): every pair of products of every visitor, counted and ranked.
RELATED_PRODUCTS_SQL = with_flat(
    ", seen AS (SELECT DISTINCT customer_binary, user_binary, item_binary FROM flat WHERE user_binary IS NOT NULL AND "
    "item_binary IS NOT NULL) SELECT a.customer_binary, a.item_binary, CAST(row_number() OVER (PARTITION BY a.customer_binary, "
    "a.item_binary ORDER BY count(*) DESC, b.item_binary) AS INT) AS rank, b.item_binary AS related_item, count(*) AS n_users "
    "FROM seen a JOIN seen b ON a.user_binary = b.user_binary AND a.customer_binary IS NOT DISTINCT FROM b.customer_binary "
    "AND a.item_binary <> b.item_binary GROUP BY a.customer_binary, a.item_binary, b.item_binary QUALIFY rank <= 10"
)
