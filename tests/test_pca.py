"""Feature importance against an eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from custsight.operators.pca import pca_importance


@pytest.mark.parametrize("components", [1, 2, 9])
def test_importance_equals_that_of_an_eigendecomposition(spark, components):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4))
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    top = np.argsort(values)[::-1][:components]
    expected = (vectors[:, top] ** 2 * values[top]).sum(axis=1) / values[top].sum()
    points = spark.createDataFrame([([float(v) for v in row],) for row in x], "features array<double>")
    found = {r.feature: r.importance for r in pca_importance(points, list("abcd"), components).collect()}
    assert found == pytest.approx(dict(zip("abcd", expected)))
