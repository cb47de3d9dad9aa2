"""Joins whose keys may be null.

A null customer or hour is a group of its own, so the attach steps match nulls to nulls.
Spark plans ``<=>`` keys as ordinary hash keys, so these stay shuffle or broadcast equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import shuffle_partitions


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality; the result carries one copy of each key."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")))
    return joined.drop(*[f"_r_{k}" for k in keys])


def join_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", spread: int = 16
) -> DataFrame:
    """:func:`join_on_keys` for a ``left`` of which one key may hold a large part.

    ``right`` has one row per key, which is repeated ``spread`` times; each row of ``left`` meets
    one of them, by a hash of its values (so that a task that runs again makes the same choice).
    The rows of a key are thus shared out to as many tasks.
    """
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(spread)).cast("int"))
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return join_on_keys(salted, copies, [*keys, "_salt"], how).drop("_salt")


def join_sized_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows: str, how: str = "inner"
) -> DataFrame:
    """:func:`join_on_keys` that shares out frequent keys by their measured size.

    ``right`` has one row per key, and its column ``rows`` says how many rows of ``left`` have
    that key; the result leaves it out. A key with more rows than an even share of one task is
    joined by as many tasks as it holds shares. There are fewer such keys than tasks, so their
    list is broadcast whatever the size of the tables. Which task gets a row follows from its
    values, so a task that runs again makes the same choice. ``right`` is read three times:
    store it first if it is costly.
    """
    share = right.agg(F.sum(rows)).scalar() / shuffle_partitions(left.sparkSession)
    right = right.withColumn("_shares", F.greatest(F.ceil(F.col(rows) / share), F.lit(1)).cast("int")).drop(rows)
    large = right.where("_shares > 1").select(*keys, "_shares")
    dealt = join_on_keys(left, F.broadcast(large), keys, "left")
    salt = F.pmod(F.xxhash64(*left.columns), F.coalesce("_shares", F.lit(1))).cast("int")
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))).drop("_shares")
    return join_on_keys(dealt.withColumn("_salt", salt).drop("_shares"), copies, [*keys, "_salt"], how).drop("_salt")
