"""Whitening against numpy's dense eigenvalues."""

import math

import numpy as np
import pytest

from tagloom.llm import queries, whitening


def check(rows, vectors, most=4):
    """``rows`` (of the job) against a plain computation over ``vectors`` {vec_id: list}."""
    x = {k: [math.floor(256 * float(c)) for c in v] for k, v in vectors.items()
         if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted({tuple(v) for v in x.values()}), dtype=float)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    matrix = centred.T @ centred / n
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:most], directions[:, ::-1][:, :most]
    assert len(rows) == len(x) * len(values)
    signs = {}
    for r in rows:
        c = r.component - 1
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * v - int(s)) ** 2 for v, s in zip(x[r.vec_id], sums, strict=True))
        assert r.explained == pytest.approx(values[c] / np.trace(matrix), rel=1e-9)
        want = (np.array(x[r.vec_id]) - sums / n) @ directions[:, c] / math.sqrt(values[c])
        if abs(want) > 1e-3:
            assert signs.setdefault(c, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-7)


def test_job_equals_dense_eigenvectors(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    check(queries.whitened_embeddings(spark, odd_dir).collect(), {r.vec_id: r.embedding for r in table})


def test_unusable_and_repeated_vectors(spark):
    rng = np.random.default_rng(2)
    good = {i: v for i, v in enumerate(rng.normal(size=(40, 6)).tolist())}
    good |= {100 + i: good[0] for i in range(200)}
    bad = {300: None, 301: [], 302: [1.0, None, 1.0, 1.0, 1.0, 1.0], 303: [float("nan")] * 6,
           304: [float("inf")] * 6, 305: [1.0], 306: [1e30] * 6}
    rows = [(i, v, "x") for i, v in (good | bad).items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    check(whitening.whiten(table, "vec_id", "embedding").collect(), good)
    assert whitening.whiten(table.limit(0), "vec_id", "embedding").collect() == []
    assert whitening.whiten(table.where("vec_id >= 100 and vec_id < 300"), "vec_id", "embedding").collect() == []
    flat = spark.createDataFrame([(i, [float(i), 0.0, 2.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(flat, "vec_id", "embedding").collect()} == {1}


def test_no_component_is_missed():
    rng = np.random.default_rng(3)
    for size in [1, 2, 5, 40, 120]:
        for spread in ["even", "equal", "steep", "close"]:
            values = {"even": np.arange(1.0, size + 1), "equal": np.ones(size), "steep": 10.0 ** -np.arange(size),
                      "close": 5 + 1e-9 * np.arange(size)}[spread]
            turned = np.linalg.qr(rng.normal(size=(size, size)))[0]
            matrix = turned * values @ turned.T
            matrix = (matrix + matrix.T) / 2
            found, vectors = whitening.main_components(matrix, 4)
            assert found == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], rel=1e-9), (size, spread)
            assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * values.max()
            assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_inertia_counts_equal_dense_eigenvalues():
    rng = np.random.default_rng(4)
    for size in [1, 3, 30]:
        half = rng.normal(size=(size, size))
        matrix = half @ half.T
        values = np.linalg.eigvalsh(matrix)
        for value in [-1.0, 0.5, *(values[:-1] + values[1:]) / 2, values[-1] + 1]:
            assert whitening.count_above(value, *whitening.tridiagonal(matrix)) == (values > value).sum()
