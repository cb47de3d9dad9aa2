"""Leading eigenvectors of a symmetric matrix, by tridiagonal form.

The matrix is a bounded summary (one row for each dimension of the data), so this runs where
the summary is. The three steps are those of the classic dense solvers: reflections make the
matrix tridiagonal, bisection on the number of negative pivots finds the eigenvalues that are
asked for, and inverse iteration finds their vectors.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the matrix's norm count as one cluster, whose vectors
#: inverse iteration alone doesn't keep at right angles.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections of an equivalent tridiagonal matrix.

    The reflection ``k`` acts on the entries after ``k`` and is its unit normal, or zero.
    """
    a, normals = np.array(matrix, float), []
    for k in range(len(a) - 2):
        normal = a[k + 1 :, k].copy()
        size = np.linalg.norm(normal)
        normal[0] += np.copysign(size, normal[0])
        if size:
            normal /= np.linalg.norm(normal)
            rest = a[k + 1 :, k + 1 :]
            p = rest @ normal
            p -= (normal @ p) * normal
            rest -= 2 * (np.outer(normal, p) + np.outer(p, normal))
            a[k + 1, k] = -np.copysign(size, a[k + 1, k])
        normals.append(normal)
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are less than each value of ``at``."""
    least = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float(np.max(off**2, initial=0)))
    pivot, count = np.ones(len(at)), np.zeros(len(at), int)
    for d, square in zip(diagonal, np.r_[0, off**2]):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.r_[0, np.abs(off)] + np.r_[np.abs(off), 0]
    low, high = np.full(k, np.min(diagonal - reach)), np.full(k, np.max(diagonal + reach))
    high += np.finfo(float).eps * np.maximum(np.abs(low), np.abs(high)) * 4
    place = len(diagonal) - 1 - np.arange(k)  # of each in rising order
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = below(diagonal, off, middle) > place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, value: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - value) x = right by elimination with row exchanges; pivots are at least ``least``."""
    n, right = len(diagonal), right.tolist()
    main, upper = (diagonal - value).tolist(), [*off.tolist(), 0.0]
    lower, second = off.tolist(), [0.0] * n
    for i in range(n - 1):
        if abs(lower[i]) > abs(main[i]):
            main[i], lower[i] = lower[i], main[i]
            upper[i], main[i + 1] = main[i + 1], upper[i]
            second[i], upper[i + 1] = upper[i + 1], 0.0
            right[i], right[i + 1] = right[i + 1], right[i]
        elif abs(main[i]) < least:
            main[i] = least
        factor = lower[i] / main[i]
        main[i + 1] -= factor * upper[i]
        upper[i + 1] -= factor * second[i]
        right[i + 1] -= factor * right[i]
    if abs(main[-1]) < least:
        main[-1] = least
    for i in reversed(range(n)):
        if i + 1 < n:
            right[i] -= upper[i] * right[i + 1]
        if i + 2 < n:
            right[i] -= second[i] * right[i + 2]
        right[i] /= main[i]
    return np.array(right)


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Fewer if the matrix has fewer rows. Vectors of equal eigenvalues are some orthonormal base
    of their space.
    """
    k = min(k, len(matrix))
    if not k:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, off, normals = tridiagonal(matrix)
    values = largest_values(diagonal, off, k)
    norm = max(np.max(np.abs(diagonal)), np.max(np.abs(off), initial=0.0)) or 1.0
    rng, vectors, first = np.random.default_rng(5), np.zeros((k, len(matrix))), 0
    for j in range(k):
        if j and values[j - 1] - values[j] > CLUSTER * norm:
            first = j
        x = rng.normal(size=len(matrix))
        for _ in range(4):
            x = _solve(diagonal, off, values[j], x / np.linalg.norm(x), np.finfo(float).eps * norm)
            for _ in range(2):  # a second time for what rounding left of the first
                x /= np.linalg.norm(x)
                x -= vectors[first:j].T @ (vectors[first:j] @ x)
        vectors[j] = x / np.linalg.norm(x)
    for i in reversed(range(len(normals))):
        vectors[:, i + 1 :] -= 2 * np.outer(vectors[:, i + 1 :] @ normals[i], normals[i])
    return values, vectors
