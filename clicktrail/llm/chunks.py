"""Substring deduplication by content-defined chunks.

A gear hash rolls over the bytes of each text and ends a chunk after a word wherever its value
is low, so chunk borders depend only on the few bytes before them: text inserted further up
moves no border below it, and two copies of a passage are cut alike. Where white space is far,
as in Chinese, Japanese or Thai, a chunk may end after any character. From each chunk on, the
run of chunks that is just long enough for a passage is known by its digest, and runs that an
earlier document has too are removed. Short phrases that many texts share make no such run,
however many of them follow each other.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.joins import join_sized_keys
from clicktrail.session import Scratch

#: Bytes that decide whether a chunk ends; bits of the gear hash.
WINDOW = 16
#: A stretch without any border, such as one character repeated, is cut after so many bytes.
LONGEST = 512
#: Bytes after white space from which on a chunk may end inside a word; few words are longer.
UNSPACED = 48
#: Bytes that count as a word in such long stretches: three Chinese, Japanese or Thai characters.
WORD = 9
NO_ID = 2**63 - 1


@lru_cache(maxsize=1)
def gear() -> np.ndarray:
    """A fixed random 16-bit value for each byte."""
    return np.random.default_rng(7).integers(0, 1 << WINDOW, 256, np.uint16)


def borders(data: bytes, words: int) -> np.ndarray:
    """Where the chunks of a text end. A chunk has ``words`` words on average.

    The gear hash ``h = 2 h + gear[byte]`` keeps as many bits as its window has bytes. It is
    computed at all positions at once by joining windows of doubling size.
    """
    b = np.frombuffer(data, np.uint8)
    h = gear()[b]
    size = 1
    while size < WINDOW:
        h[size:] += h[:-size] << np.uint16(size)
        size *= 2
    blank = (b == 32) | ((b >= 9) & (b <= 13))
    ends = np.flatnonzero(blank[:-1] & ~blank[1:] & (h[:-1] < (1 << WINDOW) // words)) + 1
    ends = np.r_[ends, len(b)]
    spaces = np.r_[-1, np.flatnonzero(blank), len(b)]
    unspaced = np.flatnonzero(np.diff(spaces) > UNSPACED + 1)
    if len(unspaced):
        inside = np.concatenate([np.arange(spaces[i] + 1 + UNSPACED, spaces[i + 1]) for i in unspaced])
        inside = inside[(b[inside] & 0xC0) != 0x80]  # where a character starts
        ends = np.union1d(ends, inside[h[inside - 1] < (1 << WINDOW) // (3 * words)])
    long = np.flatnonzero(np.diff(ends, prepend=0) > LONGEST)
    if len(long):
        begins = np.r_[0, ends[:-1]]
        forced = np.concatenate([np.arange(begins[i] + LONGEST, ends[i], LONGEST) for i in long])
        for back in range(3):  # not inside a character
            forced -= (b[forced] & 0xC0) == 0x80
        ends = np.union1d(ends, forced)
    return ends


def word_ninths(data: bytes, at: np.ndarray) -> np.ndarray:
    """Ninths of words before each of the rising places ``at``. Stretches too long for a word count by
    their bytes."""
    b = np.frombuffer(data, np.uint8)
    spaces = np.r_[-1, np.flatnonzero((b == 32) | ((b >= 9) & (b <= 13))), len(b)]
    begins, sizes = spaces[:-1] + 1, np.diff(spaces) - 1
    long = sizes > UNSPACED
    count = WORD * np.searchsorted(begins[(sizes > 0) & ~long], at)
    if long.any():
        begins, sizes = begins[long], sizes[long]
        last = np.searchsorted(begins, at, "right") - 1
        inside = np.cumsum(np.r_[0, sizes])[last] + np.minimum(at - begins[last], sizes[last])
        count = count + np.where(last >= 0, inside, 0)
    return count


def runs(data: bytes, words: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and 64-bit digest of the shortest run of at least ``least`` words from each chunk
    on, and of the shortest one that ends with the text."""
    stops = np.r_[0, borders(data, words)]
    before = word_ninths(data, stops)
    last = np.searchsorted(before, before[:-1] + WORD * least)
    first = np.flatnonzero(last < len(stops))
    last = last[first]
    if len(first) and last[-1] < len(stops) - 1:
        first, last = np.r_[first, first[-1]], np.r_[last, len(stops) - 1]
    begins, ends = stops[first], stops[last]
    found = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
    return begins, ends, np.array(found, np.uint64).view(np.int64)


def run_digests(words: int, least: int):
    @F.arrow_udf("array<bigint>")
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            data = (text.as_py() or "").encode()
            out.append(np.unique(runs(data, words, least)[2]) if data else np.zeros(0, np.int64))
        ends = np.cumsum([0, *map(len, out)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(out) if out else np.zeros(0, np.int64))

    return found


def cut(text: str, known: np.ndarray, words: int, least: int) -> tuple[str, int]:
    """``text`` without the runs in ``known`` and those it has had before, and how many characters
    went."""
    data = text.encode()
    begins, ends, own = runs(data, words, least)
    _, first, same = np.unique(own, return_index=True, return_inverse=True)
    gone = np.isin(own, known) | (begins >= ends[first[same]])  # a run may overlap its own copy
    kept, at = [], 0
    for a, b in zip(begins[gone].tolist(), ends[gone].tolist()):
        kept.append(data[at : max(a, at)])
        at = max(b, at)
    left = b"".join([*kept, data[at:]]).decode()
    return left, len(text) - len(left)


def without_repeats(docs: DataFrame, words: int = 4, least: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_removed``, the characters cut.

    A passage of ``least`` words or more stays in the document with the smallest ``doc_id``
    that has it, at its first place, and goes everywhere else (up to a few words at either
    end, as cuts fall between chunks of ``words`` words on average). In text without spaces
    every nine bytes, or three Chinese, Japanese or Thai characters, count as a word. A document that only
    repeats others has an empty text left. Null texts stay null. Rows with the same id count
    as one document when it comes to which copy stays, as do rows without an id, which come
    last. Other columns stay as they are; an ``n_removed`` column is replaced.
    """
    # Rows without an id are told apart by their text, so that none gathers the runs of all.
    owner = F.coalesce("doc_id", F.lit(NO_ID)).alias("_owner")
    which = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0).alias("_which")
    found = docs.select(owner, which, F.explode(run_digests(words, least)(F.col("text"))).alias("digest"))
    shared = found.groupBy("digest").agg(F.min("_owner").alias("first"), F.max("_owner").alias("last"), F.count("*").alias("n"))
    scratch = Scratch(docs.sparkSession, "chunks")
    shared = scratch.store(shared.where("first < last").drop("last"), "shared")
    repeats = join_sized_keys(found, shared, ["digest"], "n").where("_owner > first")
    known = scratch.store(repeats.groupBy("_owner", "_which").agg(F.collect_set("digest").alias("_known")), "known")
    scratch.drop("shared")

    @F.arrow_udf("struct<text: string, n_removed: bigint>")
    def shorten(texts: pa.Array, known: pa.Array) -> pa.Array:
        rows = []
        for text, chunks in zip(texts, known):
            text, seen = text.as_py(), chunks.values
            seen = np.zeros(0, np.int64) if seen is None else seen.to_numpy()
            left, n = cut(text, seen, words, least) if text else (text, 0)
            rows.append({"text": left, "n_removed": n})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_removed", pa.int64())]))

    joined = docs.select("*", owner, which).join(known, ["_owner", "_which"], "left")
    left = joined.withColumn("_left", shorten("text", "_known"))
    return left.withColumns({"text": F.col("_left.text"), "n_removed": F.col("_left.n_removed")}).drop(
        "_owner", "_which", "_known", "_left"
    )
