"""Sums of matrices over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def added(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> np.ndarray | None:
    """The sum over all batches of ``measure``, a matrix of a fixed size with entries of ``kind``
    (``double`` or ``bigint``); None for a table without rows.

    Each partition sends one matrix, row by row, and a task adds up the rows of one number.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(batch)
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["row", "parts"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for row, parts in zip(batch.column("row").to_pylist(), batch.column("parts")):
                own = parts.values.to_numpy()
                total[row] = total[row] + own if row in total else own
        if total:
            yield pa.record_batch([pa.array(total, pa.int32()), pa.array([v.tolist() for v in total.values()])], ["row", "parts"])

    schema = f"row int, parts array<{kind}>"
    found = rows.mapInArrow(part, schema).repartition("row").mapInArrow(whole, schema).collect()
    return np.array([r.parts for r in sorted(found, key=lambda r: r.row)]) if found else None
