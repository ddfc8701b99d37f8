"""Whitening against numpy on whole matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mercata.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, cells string, copies string, weight string, whitened string"


def table(spark, vectors):
    rows = [(i, v, "c", "c", "w", "x") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def vectors():
    draws = np.random.RandomState(4)
    different = (draws.normal(size=(300, 6)) @ draws.normal(size=(6, 6)) + 3).astype(np.float32)
    hot = different[0]
    return [*enumerate(v.tolist() for v in different), *((1000 + i, hot.tolist()) for i in range(250))]


def reference(vectors, weights=None):
    """Mean, covariance and exact deviations of the grid cells."""
    cells = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(np.int64) + 1_000_000
    mean = np.average(cells, axis=0, weights=weights)
    centred = cells - mean
    weights = np.ones(len(cells)) if weights is None else weights
    return cells, mean, (centred * weights[:, None]).T @ centred / weights.sum()


def test_copies_weigh_as_many_rows(spark, vectors):
    odd = [(5000, None), (5001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (5002, [math.nan] * 6), (5003, [math.inf] + [0.0] * 5),
           (None, vectors[0][1]), (7, vectors[7][1])]
    usable = [*vectors, *odd[-2:]]
    found = whiten_vectors(table(spark, [*vectors, *odd]), components=4).collect()
    cells, mean, covariance = reference(usable)
    assert sorted(str(r["vec_id"]) for r in found) == sorted(str(i) for i, _ in usable)
    by_id = {r["vec_id"]: r for r in found}

    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    count, sums = len(usable), cells.sum(axis=0)
    for (i, _), own in zip(usable, cells):
        assert by_id[i]["n"] == count
        assert int(by_id[i]["deviation"]) == sum((count * int(x) - int(s)) ** 2 for x, s in zip(own, sums))
    assert np.allclose(found[0]["explained"], values[:4] / values.sum(), rtol=1e-9)
    assert found[0]["identity_error"] < 1e-9
    points = np.array([r["whitened"] for r in found])
    assert np.allclose(points.T @ points / count, np.eye(4), atol=1e-9)
    # Up to the sign, a projection on an eigenvector of the covariance.
    axes = np.linalg.lstsq(cells - mean, np.array([by_id[i]["whitened"] for i, _ in usable]), rcond=None)[0]
    assert np.allclose(covariance @ axes, axes * values[:4], atol=1e-6)


def test_equal_vectors_may_weigh_one_together(spark, vectors):
    found = whiten_vectors(table(spark, vectors), components=3, count_copies=False).collect()
    _, _, covariance = reference(vectors[:300])
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert len(found) == 550 and found[0]["n"] == 300
    assert np.allclose(found[0]["explained"], values[:3] / values.sum(), rtol=1e-9)


def test_large_counts_stay_exact(spark):
    vectors = [(0, [3e7, 1.0]), (1, [-3e7, 2.0]), (2, [5.0, 3.0])]
    found = {r["vec_id"]: int(r["deviation"]) for r in whiten_vectors(table(spark, vectors)).collect()}
    cells, _, _ = reference(vectors)
    assert found == {i: sum((3 * int(x) - int(s)) ** 2 for x, s in zip(own, cells.sum(axis=0))) for i, own in enumerate(cells)}
    assert max(found.values()) > 2 ** 63


def test_components_without_variance_and_no_vectors(spark):
    alone = whiten_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["whitened"], r["explained"], int(r["deviation"])) for r in alone] == [([None, None], [None, None], 0)] * 2
    line = whiten_vectors(table(spark, [(1, [1.0, 2.0]), (2, [2.0, 2.0])])).collect()
    assert {abs(r["whitened"][0]) for r in line} == {1.0} and {r["whitened"][1] for r in line} == {None}
    assert line[0]["identity_error"] < 1e-12
    assert whiten_vectors(table(spark, [(1, None)])).collect() == []
    with pytest.raises(ValueError):
        whiten_vectors(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))
