import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktrail.llm import bpe

TEXTS = [
    None, "", " ", "  two  spaces ", "line\n\n break \t tab", "don't it's we'll", "naïve café – “quoted”",
    "<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "a" * 6000, " " * 700 + "x", "-=" * 3000, "漢字かな交じり文" * 40,
    "\x1c odd \x85 white space ", "🙂🙃 é", "1234567 ½ Ⅳ",
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_and_text_equal_the_library(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = bpe.encode_documents(docs, vocabulary)
    rows = encoded.withColumn("back", bpe.decode(F.col("ids"), spark, vocabulary)).collect()
    library = Tokenizer.from_str(vocabulary)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.back) == (ids, len(ids), row.text or "")
    assert len(rows) == len(TEXTS)


def test_ids_that_are_no_text_decode_like_the_library(vocabulary):
    library, own, rng = Tokenizer.from_str(vocabulary), bpe.transducer(vocabulary), np.random.default_rng(0)
    for _ in range(200):
        ids = rng.integers(0, 50257, 30).astype("<i4")
        assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_streaming_equals_merging_the_whole_word(monkeypatch):
    """With random merge lists, tokens emitted before the end of a word never change."""
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 3)
    for seed in range(60):
        rng = random.Random(seed)
        tokens, merges = [b"a", b"b", b"c"], []
        while len(merges) < 12:
            pair = rng.choice(tokens), rng.choice(tokens)
            if sum(map(len, pair)) < 7 and b"".join(pair) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        own = bpe.Transducer(merges, {t: i for i, t in enumerate(tokens)}, {})
        for _ in range(20):
            word = np.array([rng.choice(b"abc") for _ in range(rng.randint(1, 150))], np.uint8)
            assert own.stream(word).tolist() == own.merge(word, np.array([len(word)]))[0].tolist()


def test_empty_batch(vocabulary):
    assert bpe.transducer(vocabulary).encode(pa.array([], pa.string())).to_pylist() == []
