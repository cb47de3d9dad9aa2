import os

import duckdb
import numpy as np
import pytest

from clicktrail.llm import lexical_search


def reference(documents, benchmark):
    """Rows of the reference SQL over two relations of DuckDB."""
    con = duckdb.connect()
    con.register("documents", documents) if not isinstance(documents, str) else con.sql(f"CREATE VIEW documents AS FROM '{documents}'")
    con.register("benchmark", benchmark) if not isinstance(benchmark, str) else con.sql(f"CREATE VIEW benchmark AS FROM '{benchmark}'")
    return sorted(con.sql(lexical_search.BEST_DOCUMENTS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tables_equal_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, items = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "benchmark"))
    got = lexical_search.search(docs.repartition(5), items)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == reference(f"{path}/documents.parquet", f"{path}/benchmark.parquet")


def test_ties_long_texts_and_blocks(spark):
    long = "A1 " * 500_000 + "rare"
    texts = ["one two", "One,TWO!", "one", None, "", " .,", "é one", "É one", long, *["two one"] * 30, "𝒳 x-y", "two\x00two"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, item_id string").repartition(4)
    asked = [(1, "ONE one two"), (2, "é"), (3, "rare a1"), (4, None), (5, "unknown"), (6, "𝒳 y"), (1, "x"), (7, "--")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    got = sorted(map(tuple, lexical_search.search(docs, items, block=2).collect()))
    assert got == reference(docs.toPandas(), items.toPandas())
    assert {r[0] for r in got} == {1, 2, 3, 6} and [r[2] for r in got if r[0] == 2] == [6]


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (6, "b"), (7, "c"), (8, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).sort("rank").collect()] == [(None, 1, 5), (None, 2, 5), (None, 3, None)]
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_no_document_exceeds_the_bound_of_its_node():
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 10**9, (300, 40)) * (rng.random((300, 40)) < 0.2)
    group = np.arange(40) // 7
    tree = lexical_search.Tree(weights, group)
    for terms in (np.array([3]), np.array([0, 1, 2, 9, 38]), np.arange(40)):
        bounds = tree.bounds(terms, group)
        for bound, (first, last) in zip(bounds, tree.nodes):
            assert weights[tree.order[first:last]][:, terms].sum(1).max() <= bound
        best = tree.search(terms, group, np.arange(300), [], 10)
        scores = weights[:, terms].sum(1)
        assert best == sorted(zip((-scores).tolist(), range(300)))[:10]
