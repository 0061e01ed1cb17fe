"""DBSCAN against a brute-force computation on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from custsight.operators.dbscan import dbscan


def brute(x, eps, m, keys):
    n = len(x)
    nb = ((x[:, None] - x[None]) ** 2).sum(-1) <= eps * eps * (1 + 1e-12)
    core = nb.sum(1) >= m
    lab = -np.ones(n, int)
    comp = 0
    for i in range(n):
        if core[i] and lab[i] < 0:
            stack, lab[i] = [i], comp
            while stack:
                j = stack.pop()
                for k in np.nonzero(nb[j] & core)[0]:
                    if lab[k] < 0:
                        lab[k] = comp
                        stack.append(k)
            comp += 1
    first = [min(keys[i] for i in range(n) if lab[i] == c and core[i]) for c in range(comp)]
    remap = {c: r for r, c in enumerate(sorted(range(comp), key=lambda c: first[c]))}
    out = np.array([remap[lab[i]] if core[i] else -1 for i in range(n)])
    for i in range(n):
        if not core[i]:
            near = [out[k] for k in np.nonzero(nb[i] & core)[0]]
            out[i] = min(near) if near else -1
    return out


def test_matches_brute_force_with_duplicates_and_noise(spark):
    rng = np.random.default_rng(4)
    blobs = [rng.normal(c, 0.15, (60, 3)) for c in ([0, 0, 0], [2, 2, 0], [0, 3, 3])]
    noise = rng.uniform(-3, 5, (25, 3))
    dup = np.repeat(blobs[0][:3], 4, axis=0)  # repeated identical points
    pts = np.vstack(blobs + [noise, dup]) * np.array([20000, 300, 5]) + np.array([50000, 500, 15])
    rows = [(i, float(p[0]), int(round(p[1] * 10)), int(round(p[2] * 10)), i % 7)
            for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "row_id long, Income double, Expenses bigint, "
                                     "TotalNumPurchases bigint, Recency bigint").repartition(4)
    got = {r["row_id"]: r["Cluster"] for r in dbscan(df, eps=0.5, min_samples=5).collect()}
    x = np.array([[r[1], r[2], r[3]] for r in rows], dtype=float)
    x = (x - x.mean(0)) / x.std(0)
    keys = [(r[0], r[1], r[2], r[3]) for r in rows]
    want = brute(x, 0.5, 5, keys)
    assert [got[i] for i in range(len(rows))] == want.tolist()
    assert -1 in want and want.max() >= 2


def test_thousands_of_rows_in_one_cell(spark):
    # Two crowds of equal spending, each in a cell of its own, and a customer far from both.
    rows = [(i, 1000.0 + i % 7, 50, 5) for i in range(4000)] + [(i, 9000.0 + i % 7, 90, 9) for i in range(4000, 7000)]
    df = spark.createDataFrame([*rows, (7000, 5000.0, 10, 70)],
                               "row_id long, Income double, Expenses bigint, TotalNumPurchases bigint")
    got = {(r.Cluster, r["count"]) for r in dbscan(df).groupBy("Cluster").count().collect()}
    assert got == {(0, 4000), (1, 3000), (-1, 1)}


def test_too_many_columns_are_refused(spark):
    df = spark.createDataFrame([(1, 1, 1, 1, 1)], "row_id long, a long, b long, c long, d long")
    with pytest.raises(ValueError):
        dbscan(df, cols=("a", "b", "c", "d"))
