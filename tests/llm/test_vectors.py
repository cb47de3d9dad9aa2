import numpy as np
import pytest

from clicktrail.llm import neighbours, vector_links

ODD = [(9000, None), (9001, [0.0] * 16), (9002, [None] + [1.0] * 15), (9003, [float("nan")] * 16), (9004, [1.0])]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    alone = rng.normal(size=(600, 16))
    near = np.repeat(rng.normal(size=(6, 16)), 60, 0) + rng.normal(size=(360, 16)) * 0.12
    loose = np.repeat(rng.normal(size=(2, 16)), 60, 0) + rng.normal(size=(120, 16)) * 0.28
    return np.concatenate([alone, near, loose, np.repeat(alone[:2], 40, 0)])


def table(spark, x):
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + ODD
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_links_equal_brute_force(spark, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(linked))
    for _ in range(40):
        root = np.array([root[row].min() for row in linked])
    rows = {r.vec_id: r for r in vector_links.near_duplicates(table(spark, vectors)).collect()}
    assert len(rows) == len(vectors) + len(ODD)
    found = [rows[i].component_id == root[i] and rows[i].n_links == linked[i].sum() - 1 for i in range(len(root))]
    assert np.mean(found) > 0.97
    for i, _ in ODD:
        assert tuple(rows[i]) == (i, 0, i, True)


def test_neighbours_are_found(spark, vectors):
    rows = table(spark, vectors)
    got = neighbours.search(rows, rows.where("vec_id % 10 = 0"), k=5).collect()
    hits = total = 0
    for i in range(0, len(vectors), 10):
        far = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        far[i] = np.inf
        own = sorted((r for r in got if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(far[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(far)), far))[:5].tolist()))
        total += 5
    assert hits / total >= 0.9


def test_passes_are_added_until_pairs_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PASSES", 2)
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    topic = unit(0.7**0.5 * unit(rng.normal(size=(1, 64))) + 0.3**0.5 * unit(rng.normal(size=(3000, 64))))
    pairs = unit(topic[:500] + 0.29 * unit(rng.normal(size=(500, 64))))  # cosine 0.96
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.r_[topic, pairs])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in vector_links.near_duplicates(rows).collect()}
    assert np.mean([got[3000 + i] == got[i] for i in range(500)]) > 0.97


def test_repeated_rows_take_one_place(spark, vectors):
    rows = table(spark, vectors)
    once = neighbours.search(rows, rows.where("vec_id % 50 = 0"), k=5)
    twice = rows.union(rows)
    got = neighbours.search(twice, twice.where("vec_id % 50 = 0"), k=5)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, once.collect()))
    moved = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.2]), (2, [1.0, 0.3]), (3, [0.0, 1.0])]
    some = spark.createDataFrame(moved, "vec_id long, embedding array<double>")
    assert [r.vec_id for r in neighbours.search(some, some.where("vec_id = 1"), k=2).sort("rank").collect()] == [2, 3]


def test_few_or_no_vectors(spark):
    some = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in neighbours.search(some, some.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert neighbours.search(some.limit(0), some.limit(0)).count() == 0 == vector_links.near_duplicates(some.limit(0)).count()
