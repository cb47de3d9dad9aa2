"""Sampling a corpus so that its sources, languages and topics have target shares of tokens.

Iterative proportional fitting scales the token weights of each combination of the three until
every marginal meets its target. A document is then kept with a probability in proportion to
the weight of its combination.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.bpe import blocks, transducer
from clicktrail.llm.sums import added
from clicktrail.session import Scratch

#: Everything that given targets don't name shares one class, and so do nulls.
OTHER = "other"
DIMENSIONS = ("source", "lang", "topic")
#: Topics; numbers under which words are counted, and under which languages are.
TOPICS, PROFILE, LANGUAGES = 8, 256, 64
#: Letters of a word that count, and a multiplier for each.
LETTERS = 24
#: 1 for a byte of a word, 2 for the first of a three-byte character, 0 for others.
KINDS = np.array([1 if chr(c).isalnum() and c < 128 or 0x80 <= c < 0xE0 else 2 if 0xE0 <= c < 0xF0 else 0 for c in range(256)], np.uint8)
TURNS = np.random.default_rng(3).integers(1, 1 << 31, LETTERS, np.uint32) * 2 + 1


def profiles(texts: pa.Array) -> list[bytes]:
    """How often each text has words of each of 256 numbers: square roots, the highest made 255.

    Every two neighbouring characters of three bytes, as in Chinese, Japanese or Thai, are a word.
    """
    whole = [(t or "").encode() for t in texts.to_pylist()]
    b = np.frombuffer(b" ".join([*whole, b""]).lower(), np.uint8)
    kinds = KINDS[b]
    edges = np.flatnonzero(np.diff(kinds == 1, prepend=False, append=False))
    opens, sizes = edges[::2], edges[1::2] - edges[::2]
    numbers, left = np.zeros(len(opens), np.uint32), np.arange(len(opens))
    for place in range(LETTERS):  # the letter at this place of every word that has one
        left = left[sizes[left] > place]
        numbers[left] += b[opens[left] + place] * TURNS[place]
    signs = np.flatnonzero(kinds == 2)
    if len(signs) > 1:
        codes = b[signs + 1].astype(np.uint32) * 256 + b[signs + 2]
        next_to = np.flatnonzero(np.diff(signs) == 3)
        numbers = np.r_[numbers, codes[next_to] * TURNS[0] + codes[next_to + 1] * TURNS[1]]
        opens = np.r_[opens, signs[next_to]]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in whole]), opens, "right")
    cells = text * PROFILE + (numbers * np.uint32(2654435769) >> np.uint32(24))
    counts = np.sqrt(np.bincount(cells, minlength=len(whole) * PROFILE).reshape(-1, PROFILE))
    return [row.tobytes() for row in np.round(255 * counts / np.maximum(counts.max(1, initial=1, keepdims=True), 1)).astype(np.uint8)]


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def matrix(profiles: pa.Array) -> np.ndarray:
    """Profiles as unit vectors, read from the column's buffer, where they follow one another."""
    if not len(profiles):
        return np.zeros((0, PROFILE))
    first = int(np.frombuffer(profiles.buffers()[1], "<i4")[profiles.offset])
    return unit(np.frombuffer(profiles.buffers()[2], np.uint8)[first : first + PROFILE * len(profiles)].reshape(-1, PROFILE).astype(np.float32))


@dataclass
class Topics:
    """Mean word profile of each language, and the topics' centres around it."""

    means: np.ndarray
    centres: np.ndarray

    def directions(self, profiles: pa.Array, languages: pa.Array) -> np.ndarray:
        """How texts differ from others of their language."""
        return unit(matrix(profiles) - self.means[languages.to_numpy()])

    def nearest(self, x: np.ndarray) -> np.ndarray:
        return np.argmax(x @ self.centres.T, axis=1)


def fit_topics(described: DataFrame, rounds: int = 8) -> Topics:
    """Groups of texts with similar words within their language, by k-means over all rows.

    ``described`` has ``_profile`` and ``_language``. Each round adds up the texts of every group.
    """
    rows = described.select("_profile", "_language")
    topics = Topics(np.zeros((LANGUAGES, PROFILE)), np.zeros((TOPICS, PROFILE)))

    def sums(of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
        """For each of ``n`` groups the sum of its rows, and their number at the end."""

        def measure(batch: pa.RecordBatch) -> np.ndarray:
            x, group = of(batch)
            chosen = np.arange(n)[:, None] == group
            return np.c_[chosen @ x, chosen.sum(1)]

        found = added(rows, measure)
        return np.zeros((n, PROFILE + 1)) if found is None else found

    totals = sums(lambda b: (matrix(b.column("_profile")), b.column("_language").to_numpy()), LANGUAGES)
    topics.means = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
    # The first centres are far from each other, among the texts with the lowest hashes.
    first = rows.distinct().orderBy(F.xxhash64("_profile", "_language"), "_profile", "_language").limit(50 * TOPICS).toArrow().combine_chunks()
    if not len(first):
        return topics
    first = first.to_batches()[0]
    x = topics.directions(first.column("_profile"), first.column("_language"))
    for k in range(TOPICS):
        topics.centres[k] = x[np.argmin((x @ topics.centres[:k].T).max(1, initial=-1))]
    for _ in range(rounds):

        def grouped(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            x = topics.directions(batch.column("_profile"), batch.column("_language"))
            return x, topics.nearest(x)

        totals = sums(grouped, TOPICS)
        topics.centres = np.where(totals[:, -1:] > 0, unit(totals[:, :-1]), topics.centres)
    return topics


def with_topic(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``topic`` (``t0`` on) and ``n_tokens``, counted with ``vocabulary``. Texts are read
    once and stored with what was found."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n: bigint, profile: binary>")
    def described(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for block in blocks(texts):
            counts.append(np.diff(transducer(shared.value).encode(block).offsets.to_numpy()))
            found += profiles(block)
        counts = np.concatenate(counts or [np.zeros(0)])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.binary())], ["n", "profile"])

    language = F.pmod(F.xxhash64(F.coalesce("lang", F.lit(OTHER))), F.lit(LANGUAGES)).cast("int")
    found = docs.drop("topic", "n_tokens").withColumn("_found", described("text"))
    found = found.withColumns({"n_tokens": F.col("_found.n"), "_profile": F.col("_found.profile"), "_language": language})
    found = Scratch(spark, "mixing").store(found.drop("_found"), "described")
    topics = spark.sparkContext.broadcast(fit_topics(found))

    @F.arrow_udf("string")
    def topic(profiles: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.array([f"t{k}" for k in topics.value.nearest(topics.value.directions(profiles, languages))], pa.string())

    return found.withColumn("topic", topic("_profile", "_language")).drop("_profile", "_language")


def flattened(tokens: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Target shares that favour small classes: each class's tokens to ``power``, normed."""
    weights = tokens**power
    return weights / max(weights.sum(), 1e-300)


def class_of(dimension: str, targets: Mapping[str, float] | None) -> Column:
    """The class of a row's value: itself, or ``other`` if it is null or ``targets`` lack it."""
    value = F.coalesce(dimension, F.lit(OTHER))
    return F.when(value.isin(*targets), value).otherwise(OTHER) if targets else value


def rake(
    tokens: np.ndarray, classes: list[np.ndarray], targets: list[np.ndarray], share: float, rounds: int = 500
) -> np.ndarray:
    """Probability of each cell of ``tokens`` with which every dimension has its target shares
    of the ``share`` of all tokens that is kept.

    ``classes`` has each cell's class number in every dimension, ``targets`` the share of each
    class. Only combinations that occur need a cell.

    No cell can give more than it has: what is missing then comes from the others of its
    class, in proportion, as far as they reach. Classes without tokens leave their target to
    the others.
    """
    fitted = tokens * share
    sums = lambda of, cells, target: np.bincount(of, cells, len(target))
    goals = [np.where(sums(of, tokens, target) > 0, target, 0.0) for of, target in zip(classes, targets)]
    goals = [g / max(g.sum(), 1e-300) * fitted.sum() for g in goals]
    for _ in range(rounds):
        before = fitted
        for of, goal in zip(classes, goals):
            now = sums(of, fitted, goal)
            factor = np.divide(goal, now, out=np.ones_like(goal), where=now > 0)
            fitted = np.minimum(fitted * factor[of], tokens)
        if np.abs(fitted - before).max(initial=0) <= 1e-9 * tokens.sum():
            break
    return np.divide(fitted, tokens, out=np.full_like(fitted, share), where=tokens > 0)


def mixed(
    docs: DataFrame,
    vocabulary: str,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``kept``; columns of these names are
    replaced. ``vocabulary`` is the JSON of the tokenizer whose tokens count.

    ``targets`` names shares of tokens by dimension (source, lang, topic) and value; what is
    not named shares the class ``other``, and so do nulls. Without targets for a dimension
    every value is a class, and small ones are raised by flattening the present shares. About ``share`` of all tokens is
    kept. Texts without tokens are kept like others of their combination. The choice depends only on
    ``seed``, ``doc_id`` and the text, so rows that repeat share one fate.
    """
    described = with_topic(docs, vocabulary)
    targets = {d: dict((targets or {}).get(d) or {}) for d in DIMENSIONS}
    classes = {f"_{d}": class_of(d, targets[d]) for d in DIMENSIONS}
    totals = described.groupBy(*(c.alias(d) for d, c in classes.items())).agg(F.sum("n_tokens").alias("n"))
    cells = totals.toArrow().sort_by([(c, "ascending") for c in classes])
    tokens = cells["n"].to_numpy().astype(float)
    places, shares = [], []
    for d in DIMENSIONS:
        values, place = np.unique(np.array(cells[f"_{d}"].to_pylist(), object), return_inverse=True)
        places.append(place)
        given = np.array([targets[d].get(v, 0.0) for v in values], float)
        shares.append(given if targets[d] else flattened(np.bincount(place, tokens, len(values))))
    chances = pa.array(rake(tokens, places, shares, share), pa.float64())
    # One row for each combination of classes that occurs.
    table = docs.sparkSession.createDataFrame(cells.drop(["n"]).append_column("probability", chances))
    marked = described.drop("probability", "kept").withColumns(classes)
    chance = (F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64) + 0.5
    return (
        marked.join(F.broadcast(table), list(classes), "left")
        .withColumn("kept", chance < F.col("probability"))
        .drop(*classes)
    )
