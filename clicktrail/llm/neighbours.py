"""Approximate nearest neighbours through learned partitions.

A neighbour graph over a sample of the vectors is cut into balanced parts with few neighbours
apart, and a small classifier learns to tell a vector's part, and the parts of its neighbours,
from the vector alone. It places every vector in its most probable part and sends each query to
as many of the most probable parts as the sample's own neighbours need. There the exact
distances decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.vectors import common_length, matrix, usable
from clicktrail.session import Scratch

#: Candidates and queries that are compared at once.
BLOCK, QUERIES = 4000, 1000


def nearest(x: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` rows nearest to each row of ``x``, the row itself left out."""
    squares, out = (x**2).sum(1), []
    for at in range(0, len(x), 500):
        far = squares - 2 * x[at : at + 500] @ x.T
        far[np.arange(len(far)), at + np.arange(len(far))] = np.inf
        out.append(np.argpartition(far, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, levels: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into ``2**levels`` parts of equal size.

    Each cut halves a part at the median of a smooth vector: a random one that is averaged over
    neighbours until only the graph's slowest variation is left, so neighbours get like values.
    """
    part = np.zeros(len(graph), np.int64)
    for _ in range(levels):
        value = rng.normal(size=len(graph))
        same = part[graph] == part[:, None]
        for _ in range(60):
            around = value + (value[graph] * same).sum(1)
            np.add.at(around, graph[same], np.repeat(value, same.sum(1)))
            for p in range(part.max() + 1):
                around[part == p] -= around[part == p].mean()
            value = around / np.abs(around).max()
        halves = part.copy()
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            upper = own[np.argsort(value[own], kind="stable")[len(own) // 2 :]]
            halves[own] = 2 * p
            halves[upper] += 1
        part = halves
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the log-odds of each part."""

    mean: np.ndarray
    scale: float
    layers: list[np.ndarray]
    probes: int

    def parts(self, x: np.ndarray) -> np.ndarray:
        """Parts of each row of ``x``, the most probable first."""
        hidden = np.maximum(np.c_[(x - self.mean) / self.scale, np.ones(len(x))] @ self.layers[0], 0)
        return np.argsort(-(np.c_[hidden, np.ones(len(x))] @ self.layers[1]), axis=1, kind="stable")


def fit(vectors: DataFrame, most: int = 4000, per_part: int = 250, found: float = 0.95, k: int = 10) -> Router:
    """Learn parts from at most about ``most`` vectors, ``per_part`` to a part.

    The number of parts a query visits is the smallest that holds a share of ``found`` of the
    neighbours in the half of the sample that the classifier has not seen.
    """
    share = most / max(vectors.count(), most)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    x = np.array([r.embedding for r in sample.select("embedding").collect()], float)
    rng = np.random.default_rng(1)
    x = np.unique(x, axis=0) if len(x) else np.zeros((0, 1))
    x = x[rng.permutation(len(x))]
    levels = round(np.log2(max(len(x) / per_part, 1)))
    mean, scale = (x.mean(0), float(x.std()) or 1.0) if len(x) else (np.zeros(1), 1.0)
    if not levels:
        return Router(mean, scale, [np.zeros((len(mean) + 1, 1)), np.zeros((2, 1))], 1)
    graph = nearest(x, k)
    part, n = balanced_parts(graph, levels, rng), 2**levels
    goal = 0.5 * np.eye(n)[part] + 0.5 * np.eye(n)[part[graph]].mean(1)
    seen = len(x) * 4 // 5
    layers = train(np.c_[(x - mean) / scale, np.ones(len(x))][:seen], goal[:seen], 128, rng)
    router = Router(mean, scale, layers, n)
    order = router.parts(x)
    place = np.argsort(order, axis=1)  # how soon a query visits each part
    visits = place[seen:][np.arange(len(x) - seen)[:, None], order[graph[seen:], 0]]
    router.probes = int(np.quantile(visits, found, method="higher")) + 1
    return router


def train(x: np.ndarray, goal: np.ndarray, hidden: int, rng: np.random.Generator, steps: int = 300) -> list[np.ndarray]:
    """Weights of both layers that bring the parts' probabilities close to ``goal`` (Adam)."""
    layers = [rng.normal(size=(x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros((hidden + 1, goal.shape[1]))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    for step in range(1, steps + 1):
        h = np.maximum(x @ layers[0], 0)
        h1 = np.c_[h, np.ones(len(h))]
        odds = h1 @ layers[1]
        p = np.exp(odds - odds.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - goal) / len(x)
        slopes = [x.T @ ((error @ layers[1][:-1].T) * (h > 0)) + 1e-4 * layers[0], h1.T @ error + 1e-4 * layers[1]]
        for i, slope in enumerate(slopes):
            m, v = moments[i]
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            moments[i] = m, v
            layers[i] = layers[i] - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return layers


def closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` other ids whose ``rows`` are nearest to each query, by exact distance, then by id."""
    rows = rows.sort_values("vec_id")
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["embedding"])
    starts = np.unique(ids, return_index=True)[1]
    squares, out = (x**2).sum(1), []
    for at in range(0, len(queries), 100):
        some = queries.iloc[at : at + 100]
        q = np.stack(some["embedding_"])
        far = squares - 2 * q @ x.T
        far[some["query_id"].to_numpy()[:, None] == ids] = np.inf
        least = far if len(starts) == len(ids) else np.minimum.reduceat(far, starts, axis=1)
        kth = np.partition(least, min(k, len(starts)) - 1, axis=1)[:, min(k, len(starts)) - 1]
        # Rounding may swap neighbours: all that could be among the nearest are measured anew.
        slack = 1e-9 * (squares.max() + (q**2).sum(1))
        for query, own, row, most in zip(some["query_id"], q, far, kth + slack):
            near = np.flatnonzero((row <= most) & (row < np.inf))
            score = np.sqrt(((x[near] - own) ** 2).sum(1))
            best = np.lexsort((ids[near], score))
            best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the Euclidean distance in double precision; of equally near vectors the smaller
    id comes first. A vector is no neighbour of a query with its own id. Vectors that are null,
    zero, of another length, or hold null or non-finite parts take no part, nor do rows without
    an id. Rows that repeat an id take one place at most, that of the nearest vector, and as
    queries they share one list.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "neighbours")
    length = common_length(vectors)
    good = lambda rows: rows.where(usable(length) & F.col("vec_id").isNotNull()).select("vec_id", "embedding").distinct()
    double = F.col("embedding").cast("array<double>")
    vectors = scratch.store(good(vectors), "distinct").withColumn("embedding", double)
    queries = good(queries).withColumn("embedding", double)
    router = fit(vectors, k=k)
    shared = spark.sparkContext.broadcast(router)

    @F.arrow_udf("array<int>")
    def parts(x: pa.Array) -> pa.Array:
        return pa.array(list(shared.value.parts(matrix(x)).astype(np.int32)), pa.list_(pa.int32()))

    placed = scratch.store(vectors.withColumn("part", parts("embedding")[0]), "placed")
    scratch.drop("distinct")
    sent = queries.withColumn("part", F.explode(F.slice(parts("embedding"), 1, router.probes)))
    sent = scratch.store(sent.toDF("query_id", "embedding_", "part_"), "sent")
    # Large parts are split into blocks; every block of queries meets every block of its part.
    sizes = placed.groupBy("part").agg(F.count("*").alias("rows"))
    asked = sent.groupBy("part_").agg(F.count("*").alias("queries"))
    sizes = sizes.join(asked, F.col("part") == F.col("part_")).drop("part_")
    last = lambda n, most: F.floor((F.col(n) - 1) / most).cast("int")
    own = lambda column, n, most: F.pmod(F.xxhash64(column), last(n, most) + 1).cast("int")
    every = lambda n, most: F.explode(F.sequence(F.lit(0), last(n, most)))
    sizes = F.broadcast(sizes)  # one row for each part of the router
    left = placed.join(sizes, "part").select(
        "part", own("vec_id", "rows", BLOCK).alias("i"), every("queries", QUERIES).alias("j"), "vec_id", "embedding"
    )
    right = sent.join(sizes.withColumnRenamed("part", "part_"), "part_").select(
        "part_", every("rows", BLOCK).alias("i_"), own("query_id", "queries", QUERIES).alias("j_"), "query_id", "embedding_"
    )

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return closest(queries, rows, k)

    found = left.groupBy("part", "i", "j").cogroup(right.groupBy("part_", "i_", "j_"))
    found = found.applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
