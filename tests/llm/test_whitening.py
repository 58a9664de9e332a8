"""Whitening against numpy on small vectors that the tests make up."""

import numpy as np
import pytest

from tarmac.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<double>, component string, x int"


def check(spark, vectors, components=16):
    rows = [(number, None if vector is None else [float(c) for c in vector], "other", 0) for number, vector in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [float("nan")] * len(vectors[0])), (903, [None] * len(vectors[0])), (904, [1.0])]
    found = whiten(spark.createDataFrame([*rows, *((*row, None, None) for row in odd)], SCHEMA), components).toPandas()
    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    count, centre = len(fit), fit.mean(0)
    values, directions = np.linalg.eigh((fit - centre).T @ (fit - centre) / count)
    values, directions = values[::-1], directions[:, ::-1]
    size = min(components, int((values > 1e-9 * values[0]).sum())) if values[0] > 0 else 0
    assert len(found) == len(vectors) * size
    if not size:
        return
    table = found.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(len(vectors), size)
    expected = (x - centre) @ directions[:, :size] / np.sqrt(values[:size])
    signs = np.sign((table * expected).sum(0))
    assert np.abs(table - expected * signs).max() < 1e-6
    assert np.allclose(found.sort_values(["vec_id", "component"])["explained"][:size], values[:size] / values.sum())
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {count}
    exact = [sum((count * int(a) - int(b)) ** 2 for a, b in zip(row, fit.sum(0))) for row in x]
    assert found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == exact


@pytest.mark.parametrize("components", [3, 16])
def test_components_equal_numpy(spark, components):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 12)) * np.geomspace(1, 200, 12) @ draw.normal(size=(12, 12))
    vectors[200:260] = vectors[0]
    check(spark, vectors.tolist(), components)


def test_directions_without_variance_are_left_out(spark):
    draw = np.random.default_rng(5)
    narrow = draw.integers(-50, 50, size=(100, 3)).astype(float)
    check(spark, np.hstack([narrow, narrow[:, :2], np.ones((100, 2))]).tolist())
    check(spark, draw.normal(size=(4, 9)).tolist())


def test_equal_or_no_vectors_have_no_components(spark):
    check(spark, [[1.0, 2.0]] * 5)
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
