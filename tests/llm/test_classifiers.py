"""Held-out accuracy on the stored documents, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import quality, queries, toxicity

ODD = [(1, None, 1), (2, "", 2), (3, "word " * 200_000, 3), (3, "word", 3), (None, "no id.", 4)]


def accuracy(scored, labels, label):
    known = scored.join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull())
    return known.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()


@pytest.fixture(scope="module")
def larger(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def test_held_out_quality(spark, larger):
    by = dict(map(tuple, accuracy(queries.quality_scores(spark, larger), spark.read.parquet(f"{larger}/labels.parquet"), "quality")))
    assert by[0] > 0.95 and by[1] > 0.95


def test_held_out_toxicity(spark, larger):
    by = dict(map(tuple, accuracy(queries.toxicity_scores(spark, larger), spark.read.parquet(f"{larger}/labels.parquet"), "toxic")))
    assert by[0] > 0.98 and by[1] > 0.65


def test_offending_sentences_are_found(spark):
    """Made-up documents in which only sentences with the word "zorg" offend."""
    rows = [(i, f"Calm words here {i % 7}. " * 3 + ("You zorg there. " if i % 4 == 0 else "More calm. ") + "The end.", int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text"))
    for row in toxicity.score(docs, model).collect():
        assert (row.score > 0.7) == bool(row.toxic) and row.offending == [3] * row.toxic


@pytest.mark.parametrize(
    "word, calm, rest",
    [("ज़ोर्गी", "यह एक {} वाक्य है। और यह भी।", "शांत"), ("ซอร์กี้", "วันนี้อากาศ{}ดีมาก\nพรุ่งนี้ก็ดี", "แจ่มใส"), ("佐尔格", "今天{}很好。明天也好。", "天气")],
)
def test_toxic_words_of_any_script_are_learned(spark, word, calm, rest):
    """Hindi, Thai and Chinese with a toxic word made up for the test."""
    rows = [(i, calm.format(word if i % 4 == 0 else rest) * (1 + i % 3), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.drop("text"))
    assert all((r.score > 0.7) == bool(r.toxic) and (0 in r.offending) == bool(r.toxic) for r in toxicity.score(docs, model).collect())


def test_document_scores_join_their_sentences():
    """Noisy-or: a text is quiet if each of its sentences is."""
    model = toxicity.Model(["bad", "awful*"], [3.0, 1.5], -4.0)
    odds = [-4.0, 3.0 - 4.0, 1.5 - 4.0, 2 * 3.0 + 1.5 - 4.0]
    quiet = np.prod([1 - 1 / (1 + np.exp(-x)) for x in odds])
    score, offending = model.score("Fine. A bad one! awfully fine?\nBad bad awfulness.")
    assert np.isclose(score, 1 - quiet) and offending == [3]


def test_weights_solve_the_normal_equations_of_all_rows(spark):
    """Sums over partitions against a direct solution."""
    rng = np.random.default_rng(2)
    texts = [" ".join("x" * rng.integers(1, 9) for _ in range(rng.integers(1, 40))) + "." * int(rng.integers(0, 9)) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, int(len(t) > 90)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    stats = quality.with_statistics(docs)
    model = quality.fit(stats, docs.drop("text"))
    known = stats.join(docs, "doc_id").where(F.pmod(F.xxhash64("doc_id"), F.lit(quality.FOLDS)) > 0).toPandas()
    z, y = model.expand(np.array(known["statistics"].tolist())), known["quality"].to_numpy(float)
    size = quality.FEATURES + 1
    want = np.linalg.solve(z.T @ z + 1e-3 * len(z) * np.eye(size) / quality.FEATURES, z.T @ y)
    assert np.allclose(z @ model.weights, z @ want, atol=1e-6)


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, None, None), (2, 1, 0), (2, 0, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        scores = quality.document_scores(docs, known, F.lit(True)).collect()
        scores += toxicity.score(docs, toxicity.fit(docs, known)).collect()
        assert len(scores) == 2 * len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert quality.document_scores(docs.limit(0), labels, F.lit(True)).count() == 0
