import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicktrail.llm import token_files


@pytest.mark.parametrize("n", [1, 5, 1023, 1024, 1025, 300_001])
def test_frames_round_trip(n):
    ids = (np.random.default_rng(n).pareto(0.6, n) % 40_000).astype(np.uint32)
    table = token_files.Frequencies.of(np.bincount(ids))
    assert (table.decode(table.encode(ids), n) == ids).all()


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = ["b b", None, "", "same", "same", "long text " * 30_000]
    ids = [5, 1, None, 3, 3, 2]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, ids string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    token_files.write(docs, vocabulary, f"file://{tmp_path}/out", files=3)
    kinds = "doc_id bigint, start bigint, ids array<int>"
    rows = token_files.read(spark, f"file://{tmp_path}/out", kinds, lambda d, start, ids: (d, start, ids)).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, 5]
    library, start = Tokenizer.from_str(vocabulary), 0
    for row, text in zip(rows, ["", "", texts[5], "same", "same", "b b"]):
        assert row.ids == [*library.encode(text).ids, 0] and row.start == start
        start += len(row.ids)
    path = next(p for p in (tmp_path / "out").glob("*.tokens") if p.stat().st_size > 500)
    path.write_bytes(path.read_bytes()[:20] + b"damage" + path.read_bytes()[26:])
    table = token_files.Frequencies(np.fromfile(tmp_path / "out" / "frequencies.u32", "<u4"))
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_documents(str(path), table))


def test_empty_table(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        token_files.write(spark.createDataFrame([], "doc_id long, text string"), f.read(), str(tmp_path / "out"))
    rows = token_files.read(spark, str(tmp_path / "out"), "doc_id bigint", lambda *row: row[:1])
    assert rows.collect() == []
