import numpy as np
import pytest

from clicktrail.llm import eigen, whitening

CHAIN = np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
MATRICES = {
    "equal values": np.kron(np.eye(4), [[2.0, 1.0], [1.0, 3.0]]),
    "pairs of nearly equal values": CHAIN,
    "zero": np.zeros((5, 5)),
    "one row": np.array([[3.0]]),
    "falling": np.diag([4.0, 3.0, 2.0, 1.0]) + 0.1,
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenvectors_equal_a_dense_solver(name):
    matrix = MATRICES[name]
    values, vectors = eigen.leading(matrix, 32)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1], abs=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12
    assert np.abs(vectors @ vectors.T - np.eye(len(matrix))).max() < 1e-12


def test_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 6)) * [1, 0.8, 0.6, 0.4, 0.2, 0] + 0.5
    x = np.r_[x, np.repeat(x[:1], 200, 0), np.zeros((1, 6))]
    odd = [(None, x[3].tolist(), "a"), (900, None, "b"), (901, [], "c"), (902, [None] + [1.0] * 5, "d"), (903, [float("inf")] * 6, None)]
    rows = [(i, v.tolist(), str(i)) for i, v in enumerate(x)] + odd + [(904, [1.0], "e"), (905, [1e300] * 6, "f")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(7)
    got = {r.vec_id: r for r in whitening.whitened(table, components=4).collect()}
    assert set(got) == {None, *range(len(x))}
    steps = np.floor(64 * np.r_[x, x[3:4]]).astype(int)
    n, sums = len(steps), steps.sum(0)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    for i, own in enumerate(steps[:-1]):
        row = got[i]
        assert row.n == n and int(row.deviation) == int(((n * own - sums) ** 2).sum())
        want = (own - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(row.whitened) == pytest.approx(np.abs(want), abs=1e-9)
        assert row.explained == pytest.approx(values[::-1][:4] / values.sum()) and row.identity_error < 1e-9
    assert got[None].whitened == got[3].whitened


def test_no_more_components_than_dimensions_that_differ(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [2.0, 2.0, 3.0]), (3, [4.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert [len(r.whitened) for r in whitening.whitened(table).collect()] == [1, 1, 1]
    assert [r.whitened for r in whitening.whitened(table.where("vec_id = 1")).collect()] == [[]]
    assert whitening.whitened(table.limit(0)).count() == 0


def test_deviations_beyond_64_bits_are_exact():
    model = whitening.Whitening(10**10, np.array([7]), np.ones(1), np.ones((1, 1)), np.ones(1))
    assert [int(d) for d in model.deviations(np.array([[3]])).to_pylist()] == [(3 * 10**10 - 7) ** 2]
