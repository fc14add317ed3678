"""Whitening against a plain eigendecomposition over small tables."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from playerlens.llm.queries import whitened_embeddings
from playerlens.llm.whitening import fit, identity_error, usable_vectors, whitened

NAN, INF = float("nan"), float("inf")


def plain_rows(vectors, k=4):
    """The expected rows by (id, component), signs aside."""
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in vectors.items()}
    distinct = np.array(sorted(set(map(tuple, x.values()))), dtype=float)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    e, axes = np.linalg.eigh(covariance)
    e, axes = e[::-1], axes[:, ::-1]
    return {(i, c + 1): (n, sum((n * a - int(s)) ** 2 for a, s in zip(v, sums)), abs((v - sums / n) @ axes[:, c]) / math.sqrt(e[c]), e[c] / e.sum())
            for i, v in x.items() for c in range(min(k, len(e)))}


def written(spark, tmp_path, rows):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, component int, x string")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return whitened_embeddings(spark, str(tmp_path)).collect()


def test_equals_a_plain_decomposition(spark, tmp_path):
    rng = np.random.default_rng(3)
    mix = rng.normal(size=(12, 12)) * np.geomspace(1, 0.02, 12)
    vectors = {i: (rng.normal(size=12) @ mix + 2).tolist() for i in range(500)}
    vectors |= {1000 + i: vectors[7] for i in range(300)}  # one vector that many rows share
    odd = [(2000, None), (2001, []), (2002, [1.0] * 11 + [None]), (2003, [NAN] * 12), (2004, [INF] * 12), (2005, [1.0] * 3)]
    found = written(spark, tmp_path, [*vectors.items(), *odd])
    expected = plain_rows(vectors)
    assert {(r.vec_id, r.component) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        n, deviation, size, explained = expected[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert math.isclose(abs(r.whitened), size, rel_tol=1e-8, abs_tol=1e-8) and math.isclose(r.explained, explained, rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_directions_without_variance(spark, tmp_path):
    """Three distinct vectors spread in two directions only."""
    rows = [(1, [1.0, 0.0, 0.0, 5.0, 0.0]), (2, [0.0, 2.0, 0.0, 5.0, 0.0]), (3, [0.0, 0.0, 4.0, 5.0, 0.0]), (None, [0.0, 0.0, 4.0, 5.0, 0.0])]
    found = written(spark, tmp_path, rows)
    expected = plain_rows({i or 0: v for i, v in rows})
    for r in found:
        assert (r.whitened is None) == (r.component > 2) and r.identity_error < 1e-9
        if r.component <= 2:
            assert math.isclose(abs(r.whitened), expected[r.vec_id or 0, r.component][2], rel_tol=1e-8, abs_tol=1e-8)


def test_nearly_dependent_dimensions(spark):
    """A covariance matrix squares this condition number of 1e7; the R factor keeps the small direction."""
    rng = np.random.default_rng(5)
    first, second = rng.normal(size=(2, 400))
    table = spark.createDataFrame([([float(a), float(a + 1e-7 * b)],) for a, b in zip(first, second)], "v array<double>").repartition(3)
    model = fit(table, "v")
    x = np.stack([first, first + 1e-7 * second], axis=1)
    expected = np.linalg.svd(x - x.mean(axis=0), compute_uv=False) ** 2 / 400
    assert np.allclose(model.variances[0], expected[0], rtol=1e-12)


def test_one_vector_and_none(spark, tmp_path):
    found = written(spark, tmp_path / "one", [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(1, 0, None, None)] * 4
    assert written(spark, tmp_path / "none", [(1, None)]) == []
    assert written(spark, tmp_path / "empty", []) == []
