"""Whitened embeddings: uncorrelated components of equal variance.

Entries are first rounded down to whole steps, so their sums are exact at any number of rows.
Every partition adds up its own part of the covariance, around the exact mean; the parts of one
matrix row meet in one task, and only the finished matrix reaches the driver, whose size is the
square of the vectors' length. The projection goes to all tasks in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm import eigen
from clicktrail.llm.sums import added

#: Steps in one unit of an entry, and the most steps that an entry may have.
STEPS, MOST = 64, 2.0**31
#: Components whose share of the variance is no more than this are rounding errors.
NOTHING = 1e-13


@dataclass
class Whitening:
    """The fit: number of vectors, exact sums of their steps, and components as rows.

    ``explained`` is each component's share of the whole variance.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``steps`` less their mean. The whole part of the mean is taken off first, exactly."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (steps - whole) - rest / max(self.n, 1)

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.components.T / np.sqrt(self.values)

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Sum of the squares of ``n * steps - sums``, exact for numbers of any size."""
        furthest = self.n * int(np.abs(steps).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        if furthest**2 * max(steps.shape[1], 1) < 2**63:
            return pa.array(((self.n * steps - self.sums) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        far = ((self.n * steps.astype(object) - self.sums.astype(object)) ** 2).sum(1)
        return pa.array([Decimal(int(x)) if x < 10**38 else None for x in far], pa.decimal128(38, 0))


def _finite() -> Column:
    """Whether ``embedding`` is not null and all its entries are numbers of a usable size."""
    entry = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < MOST / STEPS)
    return F.coalesce(F.forall("embedding", entry), F.lit(False))


def _steps(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(vectors), -1)


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    return added(vectors.select("embedding"), lambda batch: measure(_steps(batch.column("embedding"))), kind)


def fit(rows: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening]:
    """The rows of ``rows`` that take part, and the whitening fitted on all of them.

    Vectors that are null or hold null or non-finite entries take no part, nor those with an
    entry of 2**25 or more, nor those of another length than most have. There are as many
    components as the vectors have dimensions in which they differ, ``components`` at most.
    """
    sizes = rows.where(_finite()).groupBy(F.size("embedding").alias("length")).count()
    most = sizes.where("length > 0").orderBy(F.desc("count"), "length").first()
    length, n = (most["length"], most["count"]) if most else (0, 0)
    vectors = rows.where(_finite() & (F.size("embedding") == length))
    model = Whitening(n, np.zeros(length, np.int64), np.zeros(0), np.zeros((0, length)), np.zeros(0))
    if n:
        model.sums = _added(vectors, lambda x: x.sum(0)[:, None], "bigint")[:, 0]

        def products(steps: np.ndarray) -> np.ndarray:
            x = model.centred(steps)
            return x.T @ x

        covariance = _added(vectors, products) / n
        values, found = eigen.leading(covariance, components)
        real = values > NOTHING * np.trace(covariance)
        model.values, model.components = values[real], found[real]
        model.explained = model.values / np.trace(covariance) if real.any() else np.zeros(0)
    if len(model.values):

        def whitened_products(steps: np.ndarray) -> np.ndarray:
            x = model.whiten(steps)
            return x.T @ x

        spread = _added(vectors, whitened_products) / n
        model.identity_error = float(np.abs(spread - np.eye(len(spread))).max())
    return vectors, model


def whitened(rows: DataFrame, components: int = 32) -> DataFrame:
    """``vec_id``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` of every
    vector that takes part.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are not read. Repeated rows and null
    ids count and stay like any other row. ``deviation`` is the squared distance from the mean in
    exact steps, times ``n`` squared. ``whitened`` and ``explained`` have one entry for each component,
    the largest first; both are empty if all vectors are equal. ``identity_error`` measures how far
    the covariance of what is returned is from the identity. An empty table gives no rows.
    """
    vectors, model = fit(rows, components)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column("embedding"))
                values = shared.value.whiten(steps)
                ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                columns = [batch.column("vec_id"), shared.value.deviations(steps), pa.ListArray.from_arrays(ends, values.ravel())]
                yield pa.record_batch(columns, ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    found = vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    return found.select(
        "vec_id",
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
