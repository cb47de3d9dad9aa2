"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sound() -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    checks = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    return F.coalesce(checks, F.lit(False))


def common_length(rows: DataFrame) -> int:
    """The length that most sound vectors have; 0 if there is none."""
    sizes = rows.where(_sound()).groupBy(F.size("embedding").alias("n")).count()
    most = sizes.orderBy(F.desc("count"), "n").first()
    return most.n if most else 0


def usable(length: int) -> Column:
    """Whether ``embedding`` can be compared: not null, without null or non-finite parts, not
    zero, and of the given length. Never null itself."""
    return _sound() & (F.coalesce(F.size("embedding"), F.lit(-1)) == length)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow column of equally long lists, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else vectors.combine_chunks().flatten().to_numpy()
    return flat.astype(float).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # squares of very large or small parts stay finite
    return x / np.sqrt((x**2).sum(1, keepdims=True))
