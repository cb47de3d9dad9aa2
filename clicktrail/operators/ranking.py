"""Row numbering over groups of any size.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group ``g`` to one task, and with
no ``g`` it sends the whole table to one task. Vocabularies, customer lists and one customer's
export can be that large, so :func:`row_numbers` numbers rows with a range-partitioned sort
instead: every task sorts one slice, and a small table of per-slice counts turns local
positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import materialize

_ID, _SLICE, _POS, _N, _FIRST, _BEFORE = (
    "_rn_id", "_rn_slice", "_rn_pos", "_rn_n", "_rn_first", "_rn_before",
)
_POS_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    """Join condition matching nulls to nulls on every column of ``cols``."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``partition_by`` group in ``order_by`` order.

    Rows tied on every ordering key take consecutive numbers in an unspecified order. No group
    is ever gathered into a single task: the sort is range-partitioned on the group and
    ordering keys, and the sorted slices are stored once so both passes see the same rows.
    """
    keys = [F.col(c) for c in partition_by] + list(order_by)
    tagged = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ID, F.monotonically_increasing_id()),
        "row-numbers",
    )
    tagged = tagged.select(
        "*",
        F.shiftright(F.col(_ID), _POS_BITS).alias(_SLICE),
        F.col(_ID).bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias(_POS),
    ).drop(_ID)
    # One row per (slice, group): at most slices + groups rows.
    stats = tagged.groupBy(_SLICE, *partition_by).agg(
        F.count(F.lit(1)).alias(_N), F.min(_POS).alias(_FIRST)
    )
    earlier = Window.partitionBy(*partition_by).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))
    stats = stats.select(
        F.col(_SLICE).alias("_s_slice"),
        *[F.col(c).alias(f"_s_{c}") for c in partition_by],
        _FIRST,
        _BEFORE,
    )
    cond = tagged[_SLICE] == stats["_s_slice"]
    for c in partition_by:
        cond = cond & tagged[c].eqNullSafe(stats[f"_s_{c}"])
    joined = tagged.join(stats, cond, "inner")
    number = (F.col(_BEFORE) + F.col(_POS) - F.col(_FIRST) + 1).cast("bigint")
    return joined.select(*df.columns, number.alias(name))
