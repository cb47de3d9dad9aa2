"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but it is sentences that offend. Each sentence gets a
probability from its words and their beginnings (so that inflected forms count together), and a document is toxic if any of its sentences is: the sentences'
scores are combined by noisy-or. Trained that way on document labels, the model also says which
sentences offend.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.bpe import blocks
from clicktrail.llm.labels import labelled

SENTENCE_END = re.compile(r"[.!?\n\u0964\u0965\u3002\uff01\uff0e\uff1f\uff61]+")
#: Scripts written without spaces between words: Thai to Tibetan, Burmese, Khmer, Japanese, Chinese.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: Letters of the word beginnings that are features besides the words, and of the pieces that
#: stand for words where no spaces do.
STEMS, PIECES = range(4, 8), range(2, 7)


LETTERS = re.compile(r"[^\W\d_]+")


@cache
def special_letters() -> tuple[re.Pattern, re.Pattern]:
    """Finds marks and scripts without spaces; and words where there are any: letters with their
    marks, or a run without spaces."""
    marks = "".join(chr(c) for c in range(0x300, 0x20000) if unicodedata.category(chr(c))[0] == "M")
    return re.compile(f"[{UNSPACED}{marks}]"), re.compile(f"[{UNSPACED}]+|(?:[^\\W\\d_{UNSPACED}]+[{marks}]*)+")


def word_pattern(text: str) -> re.Pattern:
    """What finds the words of a text. Most need only the plain pattern, which is much faster."""
    try:
        text.encode("latin-1")
        return LETTERS
    except UnicodeEncodeError:
        special, words = special_letters()
        return words if special.search(text) else LETTERS


@cache
def unspaced() -> re.Pattern:
    return re.compile(f"[{UNSPACED}]")


#: Words whose features a worker remembers.
REMEMBERED = 500_000


def features(word: str) -> list[str]:
    """A word and its beginnings, which end in ``*``, or all short pieces of a run without spaces."""
    if unspaced().match(word):
        return list({word[i : i + n] for n in PIECES for i in range(len(word) - n + 1)})
    return [word, *(f"{word[:n]}*" for n in STEMS if n <= len(word))]


class Known(dict):
    """The known features of each word, looked up when first seen."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = tuple(self.numbers[f] for f in features(word) if f in self.numbers)
        self[word] = found
        return found


@dataclass
class Model:
    """``weights`` of the features ``names``; ``base`` is the log-odds of a sentence without any."""

    names: list[str]
    weights: list[float]
    base: float
    known: Known = field(init=False, repr=False)

    def __post_init__(self):
        self.known = Known({name: i for i, name in enumerate(self.names)})

    def __reduce__(self):
        return Model, (self.names, self.weights, self.base)

    def sentences(self, text: str) -> tuple[int, list[tuple[int, list[int]]]]:
        """How many sentences a text has, and number and known features of those with any."""
        n, found = 0, []
        text = text.lower()
        pattern = word_pattern(text)
        for sentence in SENTENCE_END.split(text):
            words = pattern.findall(sentence)
            if words:
                known = [f for fs in map(self.known.__getitem__, words) if fs for f in fs]
                if known:
                    found.append((n, known))
                n += 1
        return n, found

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the numbers of its offending sentences."""
        n, known = self.sentences(text or "")
        found = [(at, self.base + sum(self.weights[f] for f in fs)) for at, fs in known]
        quiet = (n - len(found)) * np.logaddexp(0, self.base)
        quiet += sum(np.logaddexp(0, odds) for _, odds in found)
        return float(-np.expm1(-quiet)), [at for at, odds in found if odds > 0]


def fit(docs: DataFrame, labels: DataFrame, most: int = 20_000, words: int = 2_000) -> Model:
    """Train on at most about ``most`` labelled rows of ``docs`` (their whole texts).

    The ``words`` words and word beginnings whose documents are most often toxic beyond their
    share are the features. Without labelled documents of both kinds every score is near zero.
    """
    sample = labelled(docs.select("doc_id", "text"), labels, "toxic", most).where("text is not null")
    sample = sample.select("label", "text")
    total, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    if not total or not toxic or toxic == total:
        return Model([], [], -20.0)
    rate = toxic / total

    @F.arrow_udf("array<string>")
    def words_of(texts: pa.Array) -> pa.Array:
        def words(text: str) -> set[str]:
            return set(word_pattern(text).findall(text))

        kind = pa.list_(pa.string())
        found = [pa.array([list(words(t.lower())) for t in block.to_pylist()], kind) for block in blocks(texts)]
        return pa.concat_arrays(found) if found else pa.array([], kind)

    @F.arrow_udf("array<string>")
    def names_of(words: pa.Array) -> pa.Array:
        return pa.array([features(w.as_py()) for w in words], pa.list_(pa.string()))

    by_word = sample.select("label", F.explode(words_of("text")).alias("word")).groupBy("word")
    by_word = by_word.agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    counts = by_word.select("n", "toxic", F.explode(names_of("word")).alias("name")).groupBy("name")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surprise = (F.col("toxic") - rate * F.col("n")) / F.sqrt(rate * F.col("n") + 1)
    top = counts.where("toxic >= 2").select("name", surprise.alias("z")).where("z > 1")
    vocabulary = sorted(r.name for r in top.orderBy(F.desc("z"), "name").limit(words).collect())
    reader = Model(vocabulary, [0.0] * len(vocabulary), 0.0)

    @F.arrow_udf("struct<n: int, sentence: array<int>, feature: array<int>>")
    def hits(texts: pa.Array) -> pa.Array:
        numbers, found = pa.list_(pa.int32()), [[], [], []]
        for text in texts:
            n, known = reader.sentences(text.as_py())
            sentence = np.repeat(np.array([at for at, _ in known], np.int32), [len(fs) for _, fs in known])
            feature = np.array([f for _, fs in known for f in fs], np.int32)
            for column, own in zip(found, (n, sentence, feature)):
                column.append(own)
        return pa.StructArray.from_arrays([pa.array(found[0], pa.int32()), *(pa.array(f, numbers) for f in found[1:])], ["n", "sentence", "feature"])

    # Arrow's columns take a few bytes for each hit, rows of Python objects a hundred.
    rows = sample.select("label", hits("text").alias("f")).select("label", "f.*").toArrow().combine_chunks()
    label, n, sentence, feature = (rows[c].combine_chunks() for c in ("label", "n", "sentence", "feature"))
    doc = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(sentence.offsets.to_numpy()))
    found = np.array([doc, sentence.flatten().to_numpy(), feature.flatten().to_numpy()])
    weights, base = train(label.to_numpy().astype(float), n.to_numpy(), found, len(vocabulary))
    used = [(name, float(x)) for name, x in zip(vocabulary, weights) if abs(x) > 0.02]
    return Model([name for name, _ in used], [x for _, x in used], base)


def train(
    labels: np.ndarray, sentences: np.ndarray, hits: np.ndarray, words: int,
    steps: int = 400, rate: float = 0.1, penalty: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Weights and base of the noisy-or model: gradient ascent (Adam) on the log-likelihood.

    ``hits`` has rows of documents, their sentences and features; ``sentences`` counts each document's. The
    penalty keeps features that occur a few times from being believed.
    """
    doc, sentence, word = hits
    keys, at = np.unique(doc * (np.int64(sentences.max(initial=0)) + 1) + sentence, return_inverse=True)
    owner = keys // (sentences.max(initial=0) + 1)
    rest = sentences - np.bincount(owner, minlength=len(labels))
    x = np.r_[np.zeros(words), -6.0]
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        odds = x[-1] + np.bincount(at, x[word], minlength=len(keys))
        quiet = np.bincount(owner, np.logaddexp(0, odds), minlength=len(labels)) + rest * np.logaddexp(0, x[-1])
        # d log P(label) / d odds = p * (1 - label / P(toxic))
        pull = np.where(labels > 0, 1 / np.maximum(np.expm1(np.minimum(quiet, 500)), 1e-9), -1.0)
        p = 1 / (1 + np.exp(-odds))
        by_sentence = pull[owner] * p
        slope = np.r_[
            np.bincount(word, by_sentence[at], minlength=words) - penalty * x[:-1],
            by_sentence.sum() + (pull * rest).sum() / (1 + np.exp(-x[-1])),
        ]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        x = x + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return x[:-1], float(x[-1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, and ``offending``, the numbers
    (from 0) of the sentences that make it so. Null and empty texts score 0. Columns of these
    names are replaced; nothing but ``text`` is read. Rows that repeat score alike."""
    weights = docs.sparkSession.sparkContext.broadcast(model)  # at most the model's words

    @F.arrow_udf("struct<score: double, offending: array<int>>")
    def scores(texts: pa.Array) -> pa.Array:
        rows = [weights.value.score(t.as_py()) for t in texts]
        kinds = [("score", pa.float64()), ("offending", pa.list_(pa.int32()))]
        return pa.array([{"score": s, "offending": o} for s, o in rows], pa.struct(kinds))

    scored = docs.withColumn("_toxic", scores("text"))
    return scored.withColumns({"score": F.col("_toxic.score"), "offending": F.col("_toxic.offending")}).drop("_toxic")
