"""Singular values and right singular vectors of a square matrix, by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal, differential quotient-difference sweeps
with shifts find each singular value to high relative accuracy, and a factorisation that is
twisted where the vector is largest gives the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v.x) has no entry but the first."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, entries above it, right): matrix = left . bidiagonal . right.T with orthogonal sides."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for k in range(size - 1):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < size - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step with a shift: the new q and e, and the differences d."""
    new_q, new_e, d = [], [], [q[0] - shift]
    for i, off in enumerate(e):
        new_q.append(d[-1] + off)
        ratio = q[i + 1] / new_q[-1] if new_q[-1] else float("inf")
        new_e.append(off * ratio)
        d.append(d[-1] * ratio - shift)
    return [*new_q, d[-1]], new_e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix without zeros on its diagonal,
    largest first.

    Without a shift, the sum of 1/d is that of the inverse squares. Its inverse is a Newton step
    towards the smallest square that never passes it, and serves as the next shift.
    """
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS * EPS * (shifted + q[-1]) or q[-1] <= EPS * EPS * shifted:
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        q, e, d = _sweep(q, e, 0.0)
        shift = 0.0 if min(d) <= 0 else (1 - 1e-12) / sum(1 / x for x in d)
        while shift > EPS * shifted:
            new_q, new_e, d = _sweep(q, e, shift)
            if min(d) >= 0:
                q, e, shifted = new_q, new_e, shifted + shift
                break
            shift /= 2
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, square: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for one squared singular value."""
    size, d, low = len(diagonal), diagonal ** 2, above / diagonal[:-1]
    down, up, s, p = np.empty(size - 1), np.empty(size - 1), np.empty(size), np.empty(size)
    tiny = EPS * EPS * d.max()
    s[0], p[-1] = -square, d[-1] - square
    for i in range(size - 1):
        pivot = d[i] + s[i] or tiny
        down[i] = low[i] * d[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - square
    for i in range(size - 2, -1, -1):
        ratio = d[i] / (d[i] * low[i] ** 2 + p[i + 1] or tiny)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - square
    twist = int(np.argmin(np.abs(s + p + square)))
    z = np.zeros(size)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def _separate(matrix: np.ndarray, squares: np.ndarray, vectors: np.ndarray) -> None:
    """Vectors of nearly equal values may lean towards each other: find those anew by inverse
    iteration, each at right angles to the ones before it."""
    square, rng = matrix.T @ matrix, np.random.default_rng(0)
    for i in range(1, len(squares)):
        near = np.nonzero(squares[:i] - squares[i] <= 1e-3 * squares[i])[0]
        if len(near) and np.abs(vectors[:, near].T @ vectors[:, i]).max() > 4 * EPS:
            solve = np.linalg.inv(square - squares[i] * (1 + 4 * EPS) * np.eye(len(square)))
            z = rng.standard_normal(len(square))
            for _ in range(4):
                z = solve @ (z / np.linalg.norm(z))
                for _ in range(2):
                    z -= vectors[:, near] @ (vectors[:, near].T @ z)
                    z /= np.linalg.norm(z)
            vectors[:, i] = z


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` squared singular values, falling, and a column of unit length for
    each. Values that are zero but for rounding are left out."""
    size = len(matrix)
    norm = np.linalg.norm(matrix)
    if not norm:
        return np.empty(0), np.empty((size, 0))
    diagonal, above, right = bidiagonalize(matrix)
    diagonal = np.where(np.abs(diagonal) < EPS * norm, EPS * norm, diagonal)
    squares = squared_singular_values(diagonal, above)[:count]
    squares = squares[squares > (size * EPS * norm) ** 2]
    vectors = np.stack([twisted_vector(diagonal, above, square) for square in squares], 1)
    _separate(np.diag(diagonal) + np.diag(above, 1), squares, vectors)
    return squares, right @ vectors
