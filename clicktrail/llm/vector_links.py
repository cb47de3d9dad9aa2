"""Near-duplicate embeddings by sorted projection passes.

In every pass each vector gets a key of random hyperplane hashes, one after another. Vectors at a
small angle agree on most hashes, so in the order of the keys they often stand close. Each vector
is compared with a bounded window of neighbours, and the pairs that are close enough are united
over all passes. The denser the vectors lie, the more passes that takes: a sample is compared
with all vectors, and passes are added until its links are found. The passes find which vectors
belong together; inside each group all links are then counted, in blocks and mostly without
comparing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.graph import components
from clicktrail.llm.vectors import common_length, matrix, unit, usable
from clicktrail.session import Scratch, shuffle_partitions

#: Passes made at a time, hashes in a key, neighbours compared on either side.
PASSES, HASHES, WINDOW = 16, 32, 24
#: Vectors of a group that are compared with as many others at once.
BLOCK = 1000
#: Vectors that are compared with all others to measure how many links the passes find.
SAMPLE = 4000


def hashed(dimensions: int, seed: int):
    planes = np.random.default_rng(seed).normal(size=(dimensions, PASSES * HASHES))

    @F.arrow_udf("array<bigint>")
    def keys(vectors: pa.Array) -> pa.Array:
        bits = (matrix(vectors) @ planes > 0).reshape(len(vectors), PASSES, HASHES)
        keys = bits @ (1 << np.arange(HASHES, dtype=np.int64)[::-1])
        return pa.array(list(keys), pa.list_(pa.int64()))

    return keys


def forest(nodes: np.ndarray, x: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that unite the rows of ``x`` within a window whose cosine is at least ``least``."""
    root = list(range(len(nodes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    out = []
    for step in range(1, min(WINDOW, len(nodes) - 1) + 1):
        for i in np.flatnonzero(np.einsum("ij,ij->i", x[:-step], x[step:]) >= least).tolist():
            a, b = find(i), find(i + step)
            if a != b:
                root[b] = a
                out.append((int(nodes[i]), int(nodes[i + step])))
    return out


def pass_links(vectors: DataFrame, least: float, scratch: Scratch, seed: int) -> DataFrame:
    """Links (``a``, ``b``) found by comparing neighbours in the order of each pass's keys.

    Windows that reach over the end of a partition are compared in a second step, from the
    first and last rows of every partition.
    """
    first = vectors.select(F.size("embedding")).first()
    keys = hashed(first[0] if first else 1, seed)("embedding")
    placed = vectors.select("node", "embedding", F.posexplode(keys).alias("pass", "key"))
    parts = shuffle_partitions(vectors.sparkSession)
    ordered = placed.repartitionByRange(parts, "pass", "key", "node").sortWithinPartitions("pass", "key", "node")
    fields = "a bigint, b bigint, border int, pass int, key bigint, node bigint, embedding array<double>"
    names = [f.split()[0] for f in fields.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.float64())]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, head = TaskContext.get().partitionId(), None, True
        for batch in batches:
            own = pa.table(batch.columns, names=batch.schema.names)
            rows = own if held is None else pa.concat_tables([held, own])
            which, nodes = rows["pass"].to_numpy(), rows["node"].to_numpy()
            x = unit(matrix(rows["embedding"]))
            out = []
            for p in np.unique(which):
                of = which == p
                out += [(a, b, None, None, None, None, None) for a, b in forest(nodes[of], x[of], least)]
            if head:
                out += border(rows.slice(0, WINDOW), part - 1)
                head = False
            held = rows.slice(max(0, len(rows) - WINDOW))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds], names)
        if held is not None:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*border(held, part)), kinds)], names)

    def border(rows: pa.Table, number: int) -> list[tuple]:
        return [(None, None, number, r["pass"], r["key"], r["node"], r["embedding"]) for r in rows.to_pylist()]

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in rows.sort_values(["pass", "key", "node"]).groupby("pass"):
            out += forest(own["node"].to_numpy(), unit(np.stack(own["embedding"])), least)
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    found = scratch.store(ordered.mapInArrow(compare, fields), "passes")
    borders = found.where("border is not null").groupBy("border").applyInPandas(across, "a bigint, b bigint")
    return found.where("a is not null").select("a", "b").union(borders).distinct()


def share_found(vectors: DataFrame, roots: DataFrame, least: float) -> float:
    """Share of the links of a sample of ``vectors`` whose ends have one root.

    Every sampled vector is compared with all others. It weighs the less the more links it has,
    so that large groups, which are easy to find, don't hide lost pairs. 1 without any link.
    """
    rooted = vectors.join(roots, "node", "left").select("node", "embedding", F.coalesce("root", "node").alias("root"))
    sample = rooted.orderBy("node").limit(SAMPLE).collect()  # nodes are hashes
    if not sample:
        return 1.0
    own = np.array([r.root for r in sample])
    shared = vectors.sparkSession.sparkContext.broadcast((unit(np.array([r.embedding for r in sample])), own))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, own = shared.value
        linked, together = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.slice(at, BLOCK)
                near = unit(matrix(rows["embedding"])) @ x.T >= least
                linked += near.sum(0)
                together += (near & (rows["root"].to_numpy()[:, None] == own)).sum(0)
        yield pa.record_batch([pa.array(np.arange(len(x))), pa.array(linked), pa.array(together)], ["i", "linked", "together"])

    counts = rooted.select("embedding", "root").mapInArrow(compare, "i bigint, linked bigint, together bigint")
    counts = counts.groupBy("i").agg(F.sum("linked").alias("n"), F.sum("together").alias("found")).where("n > 1")
    # Each vector is linked to itself, which is no link to find.
    sums = counts.agg(F.sum((F.col("found") - 1) / (F.col("n") - 1) / F.col("n")), F.sum(1 / F.col("n"))).first()
    return sums[0] / sums[1] if sums[1] else 1.0


def groups(vectors: DataFrame, least: float, recall: float) -> DataFrame:
    """``node`` and ``root`` of all vectors with links, by as many passes as ``recall`` needs."""
    roots = before = None
    seed = 5
    while True:
        scratch = Scratch(vectors.sparkSession, "vector-passes")
        links = pass_links(vectors, least, scratch, seed)
        roots = components(links if roots is None else links.union(roots), scratch)
        scratch.drop("passes")
        if before:
            before.drop()
        if share_found(vectors, roots, least) >= recall:
            return roots
        before, seed = scratch, seed + 1


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``node`` and ``n``: the vectors whose cosine with it is at least ``least``, itself included.

    ``members`` has ``root`` (the group), ``node``, ``embedding`` and ``copies``. Vectors within
    half the angle from the middle of their group are all linked to each other and only
    counted. The others are compared with the whole group, block by block.
    """
    size = members.select(F.size("embedding")).first()
    middle = members.groupBy("root").agg(
        F.array(*(F.avg(F.col("unit")[i]) for i in range(size[0] if size else 1))).alias("middle"), F.count("*").alias("size")
    )

    @F.arrow_udf("double")
    def angle(vectors: pa.Array, middles: pa.Array) -> pa.Array:
        x, m = matrix(vectors), matrix(middles)
        norm = np.maximum(np.sqrt((m**2).sum(1)), 1e-300)
        return pa.array(np.arccos(np.clip((x * m).sum(1) / norm, -1, 1)))

    near = angle("unit", "middle") < np.arccos(least) / 2 - 1e-6
    placed = members.join(middle, "root").withColumn("near", near)
    inner = placed.where("near").groupBy("root").agg(F.sum("copies").alias("n"))
    counted = placed.where("near").join(inner, "root").select("node", "n")

    edge = placed.where("not near").groupBy("root").agg(F.count("*").alias("edge"))
    blocks = lambda n: F.sequence(F.lit(0), F.floor((F.col(n) - 1) / BLOCK).cast("int"))
    own = lambda n: F.pmod(F.xxhash64("node"), F.floor((F.col(n) - 1) / BLOCK) + 1).cast("int")
    loose = placed.join(edge, "root")
    rows = loose.select("root", own("size").alias("i"), F.explode(blocks("edge")).alias("j"), "node", "unit", "copies", "near")
    others = loose.where("not near").select("root", F.explode(blocks("size")).alias("i"), own("edge").alias("j"), "node", "unit", "copies")
    others = others.toDF("root_", "i_", "j_", "node_", "unit_", "copies_")

    def compare(rows: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or others.empty:
            return pd.DataFrame({"node": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")})
        linked = np.stack(rows["unit"]) @ np.stack(others["unit_"]).T >= least
        near = rows["near"].to_numpy()
        return pd.DataFrame({
            "node": np.r_[rows["node"].to_numpy()[near], others["node_"].to_numpy()],
            "n": np.r_[linked[near] @ others["copies_"].to_numpy(), rows["copies"].to_numpy() @ linked],
        })

    grid = rows.groupBy("root", "i", "j").cogroup(others.groupBy("root_", "i_", "j_"))
    return counted.union(grid.applyInPandas(compare, "node bigint, n bigint")).groupBy("node").agg(F.sum("n").alias("n"))


def near_duplicates(rows: DataFrame, least: float = 0.95, recall: float = 0.99) -> DataFrame:
    """One row per row of ``rows``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``least``, as far as the
    passes put them in one group; ``component_id`` is the smallest ``vec_id`` reachable by
    links, and ``kept`` marks the vector that has it. Passes are added until they have found a
    share of ``recall`` of the links of a sample. Equal vectors are compared once and
    counted as often as they occur. Vectors that are null, zero, of another length, or hold
    null or non-finite parts link with nothing. Other columns are not read.
    """
    scratch = Scratch(rows.sparkSession, "vector-links")
    node = F.xxhash64(F.col("embedding").cast("array<double>"))
    length = common_length(rows)
    named = scratch.store(rows.where(usable(length)).select("vec_id", node.alias("node"), F.col("embedding").cast("array<double>")), "named")
    distinct = named.groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    distinct = scratch.store(distinct, "distinct")
    roots = groups(distinct, least, recall)

    @F.arrow_udf("array<double>")
    def scaled(vectors: pa.Array) -> pa.Array:
        return pa.array(list(unit(matrix(vectors))) if len(vectors) else [], pa.list_(pa.float64()))

    members = scratch.store(distinct.join(roots, "node").withColumn("unit", scaled("embedding")), "members")
    links = scratch.store(count_links(members, least), "links")
    grouped = (
        distinct.select("node", "copies").join(roots, "node", "left").join(links, "node", "left")
        .select("node", F.coalesce("root", "node").alias("root"), (F.coalesce("n", "copies") - 1).alias("n_links"))
    )
    found = named.select("vec_id", "node").join(grouped, "node")
    first = found.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = found.join(first, "root").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(length)).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return found.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
