"""Manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from custsight.llm.manifest import build_manifest, check_rows, row_digest

SCHEMA = "doc_id long, lang string, n int, text string, leaf string, tree string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_text(row) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4])


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 2])) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(found: list[list[str]], at: int) -> list[tuple[bool, str]]:
    path = []
    for level in found[:-1]:
        path.append((at % 2 == 1, level[at ^ 1] if at ^ 1 < len(level) else ""))
        at //= 2
    return path


def expected(rows, changed) -> list[tuple]:
    """(id, leaf, subroot, root, proof, folded root) of every row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for own in groups.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, digest(row_text(r))))
    trees = {g: levels([digest(row_text(r)) for r in groups[g]]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    found = []
    for i, g in enumerate(names):
        for at, row in enumerate(groups[g]):
            path = siblings(trees[g], at) + siblings(top, i)
            node = digest(row_text(changed(row)))
            for left, other in path:
                node = digest(other + node if left else node + other)
            found.append((row[0], digest(row_text(row)), trees[g][-1][0], top[-1][0],
                          digest("".join(d for _, d in path)), node))
    return sorted(found, key=str)


def manifest_rows(df, height, changed=None):
    def of(n):
        return row_digest(F.col("doc_id"), F.col("lang"), n, F.col("text"))

    again = None if changed is None else F.when(changed, of(F.col("n") + 1))
    rows = check_rows(build_manifest(df, of(F.col("n")), changed=again, height=height)).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in rows)
    return sorted((tuple(r)[:6] for r in rows), key=str)


@pytest.mark.parametrize("height", [2, 12])
def test_equals_plain_tree(spark, height):
    langs = ["en"] * 11 + ["de"] * 5 + ["é", None, None, "x"]
    rows = [(i * 37 % 101, lang, None if i % 6 == 0 else i, f"tëxt {i}" * (i % 3), "a", "b")
            for i, lang in enumerate(langs)]
    # A row without an id, two equal rows, one id with two texts, a null text and a very long one.
    rows += [(None, "en", 1, "x", "a", "b"), rows[1], rows[1], (rows[1][0], "en", 2, "other", "a", "b"),
             (500, "de", 3, None, "a", "b"), (501, "de", 3, "é" * 300_000, "a", "b")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert manifest_rows(df, height) == expected(rows, lambda r: r)

    def altered(row):
        return (*row[:2], row[2] + 1, *row[3:]) if row[0] and row[0] % 3 == 0 and row[2] is not None else row

    assert manifest_rows(df, height, F.col("doc_id") % 3 == 0) == expected(rows, altered)


def test_one_row_and_no_row(spark):
    rows = [(1, None, 1, "", "a", "b")]
    df = spark.createDataFrame(rows, SCHEMA)
    (row,) = manifest_rows(df, 12)
    assert row[1] == row[2] == row[3] == row[5] and row[4] == digest("")
    assert manifest_rows(df.limit(0), 12) == []
