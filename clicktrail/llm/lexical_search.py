"""Ranked search for words, exact, through ball trees over sparse term weights.

A document is a vector of one weight for each term, and a query the sum of some of them. The
terms of the queries are all that can count, so vectors hold only those. Every task builds trees
over blocks of its documents. A node knows the mean of its documents and how far they lie from
it, which bounds the score of each of them; nodes are visited from the highest bound down,
until no bound reaches the worst score that is still among the best.

Scores are those of BM25, in whole numbers: the same on every machine and in every order.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import Scratch

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c not in range(123, 128) else 32 for c in range(256))
#: Bytes of text whose words are counted at once, and of term weights in one tree.
CHUNK, BLOCK = 1 << 20, 48_000_000
#: Documents in a leaf, and groups of terms whose distances are bounded apart. Neighbouring terms
#: come from the same query, and a bound is closest for a query that has its group's terms.
LEAF, GROUPS = 16, 256
#: Bounds are sums of up to some million positive numbers in double precision. This much more
#: covers their rounding.
SLACK = 1e-9


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a text, by its bytes."""
    data, counts, at = (text or "").encode().translate(FOLDED), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


@dataclass
class Queries:
    """Some queries: their ids and terms, with numbers for the terms and a weight for each."""

    ids: list
    terms: list[np.ndarray]
    numbers: dict[bytes, int]
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, rows: list) -> Queries:
        numbers: dict[bytes, int] = {}
        terms = [np.array(sorted(numbers.setdefault(bytes(t), len(numbers)) for t in r.terms), int) for r in rows]
        return cls([r.item_id for r in rows], terms, numbers)


class Tree:
    """A ball tree over the rows of ``weights``, which it brings into its own order."""

    def __init__(self, weights: np.ndarray, group: np.ndarray):
        self.order = np.arange(len(weights))
        self.nodes = [(0, len(weights))]
        self.children: list[int] = []  # the first of two, or 0 for a leaf
        near = weights.astype(np.float32)
        for first, last in self.nodes:  # grows on the way
            rows = self.order[first:last]
            if last - first <= LEAF:
                self.children.append(0)
                continue
            x = near[rows]
            one = x[np.argmax(((x - x[0]) ** 2).sum(1))]
            other = x[np.argmax(((x - one) ** 2).sum(1))]
            middle = (last - first) // 2
            self.order[first:last] = rows[np.argpartition(x @ (other - one), middle)]
            self.children.append(len(self.nodes))
            self.nodes += [(first, first + middle), (first + middle, last)]
        self.weights = weights[self.order]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        self.centres = np.zeros((len(self.nodes), weights.shape[1]))
        self.radii = np.zeros((len(self.nodes), len(starts)))
        for i, (first, last) in enumerate(self.nodes):
            x = self.weights[first:last]
            self.centres[i] = x.mean(0)
            self.radii[i] = np.sqrt(np.add.reduceat((x - self.centres[i]) ** 2, starts, axis=1).max(0))

    def bounds(self, terms: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The most that a document of each node can score for a query: its terms' weights at the
        centre, and for each group of terms the radius times the length of the query there."""
        own, count = np.unique(group[terms], return_counts=True)
        most = self.centres[:, terms].sum(1) + self.radii[:, own] @ np.sqrt(count)
        return most * (1 + SLACK) + SLACK

    def search(self, terms: np.ndarray, group: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best`` with the documents of this tree that belong there: pairs of negative score
        and id, at most ``k``, in rising order."""
        bounds = self.bounds(terms, group)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            least = -best[-1][0] if len(best) == k else 1
            if -bound < least:
                break
            if child := self.children[node]:
                for i in (child, child + 1):
                    if bounds[i] >= least:
                        heapq.heappush(waiting, (-bounds[i], i))
                continue
            first, last = self.nodes[node]
            scores = self.weights[first:last][:, terms].sum(1)
            good = np.flatnonzero(scores >= least)
            if len(good):
                found = zip((-scores[good]).tolist(), ids[self.order[first:last][good]].tolist())
                best = heapq.nsmallest(k, [*best, *found])
        return best


def _profiles(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id``, number of all terms, and the queries' terms with their counts, of every
    document that has a term."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found = term_counts(text.as_py())
                own = found.keys() & numbers.keys()
                sizes.append(found.total())
                terms.append([numbers[t] for t in own])
                counts.append([found[t] for t in own])
            lists = pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), *lists], ["doc_id", "size", "terms", "counts"])

    rows = docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, size bigint, terms array<int>, counts array<bigint>")
    return rows.where("size > 0")


def _best(profiles: DataFrame, queries: Queries, n: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of every task for each query."""
    width = len(queries.weights)
    group = np.arange(width) * min(GROUPS, width) // width
    shared = profiles.sparkSession.sparkContext.broadcast((queries, group))
    most = max(BLOCK // (8 * width), LEAF)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, group = shared.value
        best: list[list] = [[] for _ in queries.ids]
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                rows = batch.slice(at, most)
                terms, counts = rows.column("terms"), rows.column("counts")
                row, term = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy())), terms.flatten().to_numpy()
                often = counts.flatten().to_numpy()
                norm = np.array([10 + 90 * size * n // length for size in rows.column("size").to_pylist()])
                weights = np.zeros((len(terms), width), np.int64)
                weights[row, term] = queries.weights[term] * (10**9 * often // (1000 * often + 8 * norm[row]))
                ids = rows.column("doc_id").fill_null(NO_ID).to_numpy()
                tree = Tree(weights, group)
                best = [tree.search(own, group, ids, b, k) if len(own) else b for own, b in zip(queries.terms, best)]
        found = [(i, None if d == NO_ID else d, -s) for i, b in enumerate(best) for s, d in b]
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])

    return profiles.mapInArrow(search, "query int, doc_id bigint, score bigint")


#: Stands for a missing id, which comes after all others.
NO_ID = 2**63 - 1


def search(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are not read.
    Terms are runs of letters, digits and all characters beyond ASCII, with A-Z in lower case.
    Scores are above 0; equal ones go by ``doc_id``, rows without one last. Rows that repeat an
    item's id are one query, as are those without one; rows that repeat a document's id each
    take a rank. Texts without terms, null ones too, neither count nor are found. All documents
    are searched for ``block`` items at a time.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexical-search")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), batch.column("text")):
                if own := list(term_counts(text.as_py())):
                    yield pa.record_batch([pa.array([item.as_py()] * len(own), item.type), pa.array(own, pa.binary())], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    asked = items.select("item_id", "text").mapInArrow(terms, f"item_id {kind}, term binary")
    asked = scratch.store(asked.groupBy("item_id").agg(F.collect_set("term").alias("terms")), "items")
    found, rows = [], asked.toLocalIterator(prefetchPartitions=False)
    while held := [r for _, r in zip(range(block), rows)]:
        queries = Queries.of(held)
        profiles = scratch.store(_profiles(docs, queries), f"profiles-{len(found)}")
        n, length = profiles.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not n:
            break
        spread = dict(profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        queries.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * spread.get(t, 0) + 1))) for t in range(len(queries.numbers))])
        ranks = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = _best(profiles, queries, n, length, k).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {kind}")
        found.append(scratch.store(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), f"found-{len(found)}"))
        scratch.drop(f"profiles-{len(found) - 1}")
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for part in found:
        result = result.union(part)
    return result


#: Reference SQL (DuckDB): the ten best documents of every row of ``benchmark``.
BEST_DOCUMENTS_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
counts AS (SELECT doc_id, term, count(*) AS tf FROM found GROUP BY ALL),
sizes AS (SELECT doc_id, count(*) AS n FROM found GROUP BY doc_id),
whole AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS length FROM sizes),
norms AS (SELECT doc_id, 10 + (90 * n * docs) // length AS m FROM sizes, whole),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, whole GROUP BY term),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
