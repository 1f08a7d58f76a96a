"""Whitening against the library's own eigenvectors, on made-up vectors with odd ones among them."""

import numpy as np
import pytest

from memberstar.llm import whitening


def grid(v):
    return np.floor(64 * np.asarray(v, "f4").astype(float)).astype(int) + 1_000_000


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    spread = rng.normal(size=(12, 12)) * np.geomspace(3, 0.2, 12)
    return {i: (rng.normal(size=12) @ spread.T).astype("f4").tolist() for i in range(400)}


def test_components_have_unit_covariance(spark, vectors):
    odd = [(900, None), (901, [None] + [1.0] * 11), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0, 2.0]), (905, []), (906, [3e38] * 12)]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *odd, (0, vectors[0])]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string").repartition(5)
    fit = whitening.fit_whitening(table, components=9)
    got = whitening.whiten(table, fit).collect()
    x = np.array([grid(v) for v in [*vectors.values(), vectors[0]]])
    n, total = len(x), x.sum(0)
    assert len(got) == n == fit.n and [int(s) for s in fit.sums] == total.tolist()
    values, found = np.linalg.eigh(np.cov(x.T, bias=True))
    values, found = values[::-1][:9], found[:, ::-1][:, :9]
    assert fit.explained == pytest.approx(values / np.trace(np.cov(x.T, bias=True)), rel=1e-10)
    assert np.abs(np.abs((fit.scaled * np.sqrt(values)).T @ found) - np.eye(9)).max() < 1e-9
    white = np.array([r.whitened for r in got])
    assert np.abs(white.T @ white / n - np.eye(9)).max() < 1e-9 and fit.identity_error < 1e-9
    for r in got:
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(grid(vectors[r.vec_id]), total))


def test_spectra_with_equal_and_missing_directions():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.r_[np.full(12, 5.0), np.full(28, 1.0)], np.r_[9.0, np.geomspace(1, 1e-6, 30), np.zeros(9)], np.r_[1.0, np.zeros(39)], np.ones(40)):
        v = turn * values @ turn.T
        found, vectors = whitening.strongest_components((v + v.T) / 2, 32)
        wanted = np.sort(values[values > 1e-9])[::-1][:32]
        assert found == pytest.approx(wanted, rel=1e-6) and np.abs(vectors.T @ vectors - np.eye(len(wanted))).max() < 1e-12
        assert whitening.positive_eigenvalues((v + v.T) / 2 - 0.5 * np.eye(40)) == (values > 0.5).sum()


def test_large_entries_are_multiplied_exactly():
    d = np.array([[1 << 40, 3], [-(1 << 33), 7]])
    assert whitening.exact_products(d).tolist() == [[(1 << 80) + (1 << 66), (3 << 40) - (7 << 33)], [(3 << 40) - (7 << 33), 58]]


def test_few_vectors(spark, vectors):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    fit = whitening.fit_whitening(table)
    assert {(r.deviation, len(r.whitened)) for r in whitening.whiten(table, fit).collect()} == {(0, 0)}
    assert whitening.fit_whitening(table.limit(0)) is None
