"""Whitening against a dense eigenvalue solver, and the solver on matrices that are hard for it."""

import math

import numpy as np
import pytest

from pasalista.llm import whitening
from pasalista.llm.singular import right_singular_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(5)


def reference(vectors):
    """The contract of ``whiten`` with whole matrices: rows on the grid, n, sums, eigenvalues."""
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(0)
    return x, len(distinct), distinct.sum(0), np.linalg.eigh(centred.T @ centred / len(distinct))


def test_equals_a_dense_solver(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 24)) * np.linspace(2, .2, 24)).tolist()
    vectors += vectors[:50] + [vectors[0]] * 30
    odd = [(9001, None), (9002, []), (9003, [1.0, None] * 12), (9004, [math.nan] * 24), (9005, [math.inf] * 24), (9006, [1.0] * 3)]
    ids = [None, 7, 7, *range(10, 10 + len(vectors) - 3)]
    out = whitening.whiten(table(spark, list(zip(ids, vectors)) + odd)).collect()
    x, n, sums, (values, axes) = reference(vectors)
    assert len(out) == 16 * len(vectors) and {r.n for r in out} == {n}
    first = {r.component: r for r in out if r.vec_id == 20}
    at = ids.index(20)
    for k in range(1, 17):
        value, axis = values[-k], axes[:, -k]
        want = (x[at] - sums / n) @ axis / math.sqrt(value)
        assert abs(first[k].whitened) == pytest.approx(abs(want), rel=1e-9, abs=1e-9)
        assert first[k].explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert first[k].deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[at], sums))
        assert first[k].identity_error < 1e-9
    assert sum(r.vec_id is None for r in out) == 16 and sum(r.vec_id == 7 for r in out) == 32


def test_fewer_directions_than_asked_and_huge_entries(spark):
    flat = [(i, [float(i % 5), 2.0 * (i % 5), 3.0]) for i in range(20)]
    assert {r.component for r in whitening.whiten(table(spark, flat)).collect()} == {1}
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0])] * 3)).count() == 0
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0
    assert whitening.whiten(table(spark, flat).limit(0)).count() == 0
    huge = whitening.whiten(table(spark, [(1, [3e38, 0.0]), (2, [-3e38, 1.0]), (3, [1.0, 0.0])])).collect()
    assert {r.vec_id for r in huge} == {1, 2, 3} and all(r.deviation is None for r in huge if r.vec_id < 3)


@pytest.mark.parametrize("matrix", [
    np.diag([3.0] * 20 + [1.0] * 20), np.diag(np.logspace(0, -9, 40)), np.vander(np.linspace(0, 1, 12)), np.ones((6, 6)), np.zeros((4, 4)),
    np.array([[-2.0]])], ids=["equal values", "graded", "nearly singular", "rank one", "zero", "one entry"])
def test_singular_vectors_of_hard_matrices(matrix):
    turned = matrix @ np.linalg.qr(np.random.default_rng(2).standard_normal(matrix.shape))[0]
    squares, vectors = right_singular_vectors(turned, 16)
    want = np.linalg.svd(turned)[1][:len(squares)] ** 2
    top = max(want, default=1)
    assert len(squares) == min(16, np.linalg.matrix_rank(turned)) and squares == pytest.approx(want, rel=1e-6, abs=1e-14 * top)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-10)
    assert np.allclose(turned.T @ turned @ vectors, vectors * squares, atol=1e-12 * top)
