"""Document quality by kernel ridge regression on text statistics.

Random Fourier features turn a Gaussian kernel over a few statistics of each text into plain
linear regression. Its normal equations are sums over rows, so every partition adds up its own
and only those sums meet. The scores are then calibrated to probabilities by isotonic
regression on labelled documents that the weights have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.labels import labelled
from clicktrail.session import Scratch

#: What ``statistics`` measures, in order.
STATISTICS = [
    "log_chars", "log_words", "word_length", "distinct_words", "repeated_next_word", "log_lines",
    "distinct_lines", "line_end_marks", "letters", "capitals", "digits", "blanks", "sentence_marks",
    "commas", "other_marks", "brackets", "letter_spread",
]
#: Random features; partitions of the labelled rows, each of which sends one matrix; bins of
#: the scores for calibration.
FEATURES, PARTS, BINS = 300, 16, 200
FOLDS = 5


def statistics(text: str | None) -> list[float]:
    """Numbers that describe how a text is written; all defined for an empty or null text."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    n = max(len(data), 1)
    counts = np.bincount(data, minlength=256) / n
    words, lines = text.split(), text.split("\n")
    w = max(len(words), 1)
    spread = counts[counts > 0]
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    marks = lambda s: sum(counts[ord(c)] for c in s)
    return [
        np.log1p(len(text)), np.log1p(len(words)), len(text) / w if words else 0.0, len(set(words)) / w,
        sum(map(eq, words, words[1:])) / w, np.log1p(len(lines)), len(set(lines)) / len(lines),
        sum(line[-1:] in ".!?" for line in lines if line) / len(lines), letters, counts[65:91].sum(),
        counts[48:58].sum(), marks(" \t\n\r"), marks(".!?"), marks(",;:"),
        marks("#$%&*+/<=>@\\^_|~"), marks("()[]{}\"'"), -(spread * np.log(spread)).sum(),
    ]


@dataclass
class Model:
    """Scales of the statistics, random features, their weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    turn: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        scaled = np.clip((x - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.turn + self.shift) * np.sqrt(2 / len(self.shift))
        return np.c_[waves, np.ones(len(x))]

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.expand(x) @ self.weights, self.steps, self.levels)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return docs.select("doc_id", measured("text").alias("statistics"))


def matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step curve closest to means ``y`` of ``n`` rows at rising ``x``: neighbours
    that fall are pooled until none does."""
    pools: list[list[float]] = []
    for a, mean, size in zip(x, y, n):
        pools.append([a, a, mean, size])
        while len(pools) > 1 and pools[-2][2] >= pools[-1][2]:
            _, end, m1, n1 = pools.pop()
            start, _, m0, n0 = pools.pop()
            pools.append([start, end, (m0 * n0 + m1 * n1) / (n0 + n1), n0 + n1])
    steps = np.array([[p[0], p[1]] for p in pools]).ravel()
    return steps, np.repeat([p[2] for p in pools], 2)


def fit(stats: DataFrame, labels: DataFrame, ridge: float = 1e-3) -> Model:
    """Train on all labelled rows of ``stats``: ``FOLDS - 1`` parts of them for the weights, the
    other for the calibration. Without labelled rows every document scores 0.5."""
    known = labelled(stats, labels, "quality").select("label", "statistics", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"))
    known = known.repartition(PARTS)
    width = len(STATISTICS)

    def sums(measure):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                fold = batch.column("fold").to_numpy()
                total = total + measure(matrix(batch.column("statistics")), batch.column("label").to_numpy(), fold)
            if not isinstance(total, int):
                yield pa.record_batch([pa.array([total.ravel().astype(float)])], ["sums"])
        rows = known.mapInArrow(add, "sums array<double>").collect()
        return np.sum([r.sums for r in rows], axis=0) if rows else None

    moments = sums(lambda x, y, fold: np.array([x.sum(0), (x**2).sum(0), np.full(width, len(x))]))
    rng = np.random.default_rng(11)
    turn, shift = rng.normal(0, 1 / np.sqrt(width), (width, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES)
    model = Model(np.zeros(width), np.ones(width), turn, shift, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    if moments is None:
        return model
    total, squares, n = moments.reshape(3, width)
    model.mean = total / n
    model.scale = np.sqrt(np.maximum(squares / n - model.mean**2, 0)) + 1e-6

    def normal(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        z, y = model.expand(x[fold > 0]), y[fold > 0]
        return np.c_[z.T @ z, z.T @ y]

    equations = sums(normal).reshape(FEATURES + 1, -1)
    size = max(equations[-1, -2], 1)
    model.weights = np.linalg.solve(equations[:, :-1] + ridge * size * np.eye(FEATURES + 1) / FEATURES, equations[:, -1])

    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def binned(x: np.ndarray, y: np.ndarray, fold: np.ndarray) -> np.ndarray:
        at = np.clip(np.digitize(model.expand(x[fold == 0]) @ model.weights, edges) - 1, 0, BINS - 1)
        y = y[fold == 0]
        return np.array([np.bincount(at, minlength=BINS), np.bincount(at, y, minlength=BINS)])

    n, good = sums(binned).reshape(2, BINS)
    if n.sum():
        middle, some = (edges[1:] + edges[:-1]) / 2, n > 0
        model.steps, model.levels = isotonic(middle[some], good[some] / n[some], n[some])
    return model


def score(stats: DataFrame, model: Model) -> DataFrame:
    """``stats`` with ``score``, the probability of good quality."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(rows: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(matrix(rows)))

    return stats.withColumn("score", scores("statistics"))


def document_scores(docs: DataFrame, labels: DataFrame, training) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, null and empty texts included.

    ``labels`` has ``doc_id`` and ``quality``; only rows where the column ``training`` holds
    are learned from. Texts are read once, into a stored table of their statistics.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    stats = scratch.store(with_statistics(docs), "statistics")
    return score(stats, fit(stats.where(training), labels)).select("doc_id", "score")
