"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root`` (the smallest id reachable) of every id that has a link.

    ``links`` has two columns of one type, in any direction, repeats allowed. Alternating
    star contractions join every id to its smallest neighbour until nothing changes; the
    number of steps grows with the logarithm of the longest chain. The result is the stored
    table ``components`` of ``scratch``.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    step, before = 0, None
    links = scratch.store(links, "links-0")
    while True:
        step += 1
        links = scratch.store(_small_star(_large_star(links)), f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("u"), "v").union(links).distinct()
    stored = scratch.store(roots.select(F.col("u").alias("node"), F.col("v").alias("root")), "components")
    scratch.drop(f"links-{step}")
    return stored


def _large_star(links: DataFrame) -> DataFrame:
    """Each larger neighbour of an id is linked to the smallest id around it."""
    both = links.union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    # Every link is seen from its smaller end, whose larger neighbour moves to ``low``.
    return (
        links.join(lowest.withColumnRenamed("u", "v"), "v")
        .select("u", F.col("low").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """An id and its smaller neighbours are linked to the smallest of them."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).where("u != v").distinct()
