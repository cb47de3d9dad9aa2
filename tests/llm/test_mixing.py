import os

import numpy as np
import pytest

from clicktrail.llm import mixing


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_raking_meets_every_marginal():
    tokens = np.random.default_rng(0).integers(1000, 2000, (3, 4)).astype(float)
    targets = [np.array([0.3, 0.3, 0.4]), np.array([0.2, 0.3, 0.25, 0.25])]
    places = list(np.indices(tokens.shape).reshape(2, -1))
    kept = mixing.rake(tokens.ravel(), places, targets, 0.3).reshape(tokens.shape) * tokens
    for axis, target in enumerate(targets):
        assert np.allclose(kept.sum(axis=1 - axis) / kept.sum(), target, atol=1e-6)
    assert np.isclose(kept.sum(), 0.3 * tokens.sum())


def test_sample_has_the_target_shares(spark, vocabulary):
    rows = [(i, f"text {i} " * 20, "big" if i % 10 else "small", None if i % 50 == 0 else "en", "t") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    kept = mixing.mixed(docs, vocabulary, {"source": {"big": 0.8, "small": 0.2}, "lang": {"en": 1.0, "other": 0.02}, "topic": {}}, share=0.3).where("kept")
    share = kept.where("source = 'small'").count() / kept.count()
    assert abs(share - 0.2) < 0.03 and kept.where("lang is null").count()


def test_each_of_many_small_sources_is_raised(spark, vocabulary):
    sizes = [12] * 200 + [3] * 100
    rows = [(i, "the same few words", f"s{i}", "en") for i, n in enumerate(sizes) for _ in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    chance = {r.source: r.probability for r in mixing.mixed(docs, vocabulary).collect()}
    assert len(chance) == 300
    assert all(np.isclose(chance[f"s{i}"] / chance["s0"], 4**0.3, atol=1e-6) for i in range(200, 300))


def test_odd_rows(spark, vocabulary):
    kinds = "doc_id long, text string, source string, lang string, kept string"
    odd = spark.createDataFrame([(None, None, None, None, "x"), (1, "", "a", "other", "x"), (1, "", "a", "other", "x")], kinds)
    rows = mixing.mixed(odd, vocabulary).collect()
    assert len(rows) == 3 and all(r.kept in (True, False) for r in rows)
    assert mixing.mixed(odd.limit(0), vocabulary).count() == 0


def test_languages_without_spaces_get_their_share(spark, vocabulary):
    """Random characters made up for the test; every language has half as many as English."""
    rng, rows = np.random.default_rng(5), []
    for lang, first, last, n in (("en", 97, 123, 1200), ("zh", 0x4E00, 0x9000, 300), ("th", 0xE01, 0xE2F, 300), ("ja", 0x3042, 0x3094, 300)):
        for _ in range(n):
            text = "".join(map(chr, rng.integers(first, last, 120)))
            rows.append((len(rows), " ".join(text[i : i + 6] for i in range(0, 120, 6)) if lang == "en" else text, "s", lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixing.mixed(docs, vocabulary, {"lang": dict.fromkeys(("en", "zh", "th", "ja"), 0.25)}, share=0.3).where("kept")
    tokens = dict(kept.groupBy("lang").agg({"n_tokens": "sum"}).collect())
    assert all(0.17 < n / sum(tokens.values()) < 0.33 for n in tokens.values()) and len(tokens) == 4


def test_topics_follow_words_and_not_languages(spark, vocabulary):
    """Texts of two languages on one of two subjects each, with words made up for the test."""
    rng, rows = np.random.default_rng(6), []
    for i in range(400):
        lang, subject = i % 2, i // 2 % 2
        common = [f"l{lang}w{rng.integers(30)}" for _ in range(60)]
        own = [f"l{lang}s{subject}x{rng.integers(12)}" for _ in range(40)]
        rows.append((i, " ".join(rng.permutation(common + own)), f"{subject}", f"{lang}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    counts = mixing.mixed(docs, vocabulary).groupBy("lang", "source", "topic").count().collect()
    for lang in "01":
        by_topic = {}
        for r in counts:
            if r.lang == lang:
                by_topic.setdefault(r.topic, {})[r.source] = r["count"]
        assert sum(max(c.values()) for c in by_topic.values()) > 180  # a topic has one subject
