"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint sums up the word shingles of a text in 64 bits; texts that share most shingles
differ in few of them. Pairs within a radius of ``r`` differing bits are found through
``2**(r + 1) - 1`` bit masks. Every bit position has a code of ``r + 1`` bits, and a mask keeps
the positions whose code has an odd overlap with the mask's number. For any ``r`` positions some
number overlaps evenly with all their codes, so some mask hides every differing bit: each pair
within the radius is equal under at least one mask.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.graph import components
from clicktrail.operators.joins import join_hot_keys
from clicktrail.session import Scratch

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def simhash(text: str | None, words: int) -> int:
    """SimHash of one text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z count as a-z and ASCII white space parts words. A text of fewer words is one shingle;
    one without words has the fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    n = max(1, len(tokens) - words + 1)
    starts, stops = np.r_[0, ends[: n - 1] + 1].tolist(), ends[-n:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], stops[at : at + BLOCK])],
            "<u8",
        )
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """Fingerprint (bigint, its bits read as unsigned) of a text column; null counts as empty."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """The bits that each table keeps, as signed 64-bit integers."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = [
        sum(1 << i for i, code in enumerate(codes) if (code & number).bit_count() % 2)
        for number in range(1, 2 ** (radius + 1))
    ]
    return [signed(m) for m in masks]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fingerprint`` values within the radius.

    Fingerprints that are equal to another under some mask are candidates. They are not
    compared pair by pair: two are within an even radius exactly if some value lies within
    half of it from both. Each candidate goes to all values that near, which then link the
    at most 1 + 64 (for two bits) fingerprints that meet there. So a group of copies of any
    size costs as much for each of its members as a small one.
    """
    if radius < 0 or radius % 2:
        raise ValueError("the radius must be an even number of bits")
    keys = F.explode(F.array(*(
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(covering_masks(radius))
    )))
    tables = distinct.select("fingerprint", keys.alias("t")).select("fingerprint", "t.table", "t.key")
    shared = tables.groupBy("table", "key").count().where("count > 1").drop("count")
    candidates = tables.join(shared, ["table", "key"], "left_semi").select("fingerprint").distinct()
    flips = [
        signed(sum(1 << i for i in bits))
        for n in range(radius // 2 + 1)
        for bits in combinations(range(BITS), n)
    ]
    near = F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("fingerprint").bitwiseXOR(flip))
    meeting = (
        candidates.select("fingerprint", F.explode(near).alias("at"))
        .groupBy("at").agg(F.collect_set("fingerprint").alias("met"))
        .where(F.size("met") > 1)
    )
    return meeting.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b").distinct()


def grouped(docs: DataFrame, scratch: Scratch, words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id``, ``text_hash`` and ``fingerprint``; and each ``fingerprint`` with its
    group ``root`` and the ``first`` of its rows. Copies meet only as partial minimums."""
    columns = ["doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), words).alias("fingerprint")]
    prints = scratch.store(docs.select(*columns), "prints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = scratch.store(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct")
    roots = components(link_fingerprints(distinct.select("fingerprint"), radius), scratch)
    named = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return prints, named.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` has 16 hexadecimal digits. Documents are linked if their fingerprints
    differ in at most ``radius`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    by links, the document's own included. Null and empty texts have the fingerprint zero and
    are linked like others; a null ``doc_id`` is no component's id unless it has no other.
    Rows that repeat an id each get their own fingerprint. Other columns are not read.
    """
    rows, named = grouped(docs, Scratch(docs.sparkSession, "simhash"), words, radius)
    first = named.groupBy("root").agg(F.min("first").alias("first"))
    ids = join_hot_keys(named.select("fingerprint", "root"), first, ["root"])
    ids = ids.select("fingerprint", F.col("first.doc_id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return join_hot_keys(rows, ids, ["fingerprint"]).select("doc_id", digits, "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest
    ``doc_id`` (a row without an id only if no other has one). Columns stay as they are."""
    _, named = grouped(docs, Scratch(docs.sparkSession, "simhash"), words, radius)
    key = lambda doc_id, text_hash: F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("none")), text_hash)
    kept = named.groupBy("root").agg(F.min("first").alias("first"))
    kept = kept.select(key(F.col("first.doc_id"), F.col("first.text_hash")).alias("_row"))
    marked = docs.withColumn("_row", key(F.col("doc_id"), F.xxhash64("text")))
    return marked.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
