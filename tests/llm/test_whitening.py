"""Whitened components against an eigendecomposition of the covariance in one process."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from adtrail.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, x string, id string, n int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "a", "b", 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def quantise(vector):
    return [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in vector]


def check(found, vectors, components):
    """``vectors`` are the sound ones by id; ``found`` holds all components of each."""
    x = {i: quantise(v) for i, v in vectors.items()}
    distinct = sorted(set(map(tuple, x.values())))
    n, sums = len(distinct), [sum(d) for d in zip(*distinct)]
    centred = np.array([[float(Fraction(a * n - s, n)) for a, s in zip(v, sums)] for v in distinct])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    rank = min(components, int((values > 1e-10 * values[0]).sum()))
    rows = {(r["vec_id"], r["component"]): r for r in found.collect()}
    assert len(rows) == found.count() == len(x) * rank
    for c in range(rank):
        signs = set()
        for i, v in x.items():
            row = rows[i, c + 1]
            dev = [n * a - s for a, s in zip(v, sums)]
            expected = float(np.array(dev) / n @ axes[:, c]) / values[c] ** 0.5
            assert row["n"] == n and row["deviation"] == sum(d * d for d in dev)
            assert abs(row["whitened"]) == pytest.approx(abs(expected), abs=1e-7)
            assert row["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
            assert row["identity_error"] < 1e-9
            if abs(expected) > 1e-3:
                signs.add(np.sign(row["whitened"] * expected))
        assert len(signs) == 1


def test_matches_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 20)) * np.geomspace(5, 0.3, 20) + rng.normal(size=20)
    vectors = [*vectors, *[vectors[0]] * 50]  # many copies of one vector
    check(whitened_components(table(spark, vectors)), dict(enumerate(vectors)), 16)


def test_constant_and_dependent_entries_have_no_component(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(-50, 50, (60, 3)) / 4
    vectors = np.column_stack([a, a[:, 0] + a[:, 1], np.full(60, 7.0)])
    check(whitened_components(table(spark, vectors)), dict(enumerate(vectors)), 16)


def test_small_variance_far_from_zero(spark):
    """One entry hardly varies, around a mean that is a million times its spread."""
    rng = np.random.default_rng(3)
    vectors = np.column_stack([rng.normal(size=200) * 100, 15000 + rng.integers(0, 3, 200) / 64])
    check(whitened_components(table(spark, vectors)), dict(enumerate(vectors)), 2)


def test_unsound_vectors_take_no_part(spark):
    vectors = [[1, 2], [3, 1], [0, 5], None, [], [1, None], [float("nan"), 1], [float("inf"), 0], [1e38, 0], [1, 2, 3], [1, 2]]
    check(whitened_components(table(spark, vectors)), {i: vectors[i] for i in (0, 1, 2, 10)}, 16)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_tell_apart(spark, vectors):
    found = whitened_components(table(spark, vectors))
    assert found.columns[:3] == ["vec_id", "component", "n"] and found.count() == 0
