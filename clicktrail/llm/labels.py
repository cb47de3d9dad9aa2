"""Labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that is kept from training; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """``docs`` that have a 0 or 1 in column ``label`` of ``labels``, with it as ``label``.

    Of labels that repeat an id the highest counts. ``most`` bounds about how many rows are
    returned: an even share of all, chosen by a hash of the id.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    if most is not None:
        share = most / max(known.count(), most)
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.drop("label").join(known, "doc_id")
