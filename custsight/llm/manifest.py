"""A Merkle manifest: one digest that vouches for every row of a data set.

Rows become leaves, leaves of one group form a binary hash tree in key order, and the
groups' roots form the tree above them.  A row is proved by the siblings on
its way to the root, without reading any other row.

The tree is persistent.  Only leaves are stored row by row; they fall into aligned
blocks of 4,096, and every block keeps the path from its own root to the top.
A changed leaf makes a version of the tree: its ancestors are copied within its block,
all other nodes are shared, and the copy goes on along the block's path.  So a
version costs one digest a level, and versions never wait for each other.  Trees
above the blocks are built the same way from block roots, level by level in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custsight.workspace import materialize, ship_package

#: Levels of the tree inside a block, which so holds up to 4,096 nodes.
BLOCK_HEIGHT = 12


class Manifest(NamedTuple):
    """``leaves``: id, tree, pos, size, leaf, changed; ``blocks``: tree, pos, path, subroot, root.

    ``height`` is the number of levels inside a block.
    """
    leaves: DataFrame
    blocks: DataFrame
    height: int


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes, so that no two rows read alike."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """All levels of a block, its own nodes first, in a tree that has ``size`` nodes on that level."""
    levels = [digests]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> Iterator[str]:
    """The way from node ``at`` to the block's root: each sibling after its side, or = where there is none."""
    for level in levels[:-1]:
        if at % 2:
            yield "<" + level[at - 1]
        else:
            yield ">" + level[at + 1] if at + 1 < len(level) else "="
        at //= 2


def _copy_ancestors(leaf: str, path: list[str]) -> str:
    """The root of the version in which ``leaf`` stands at the start of ``path``."""
    return reduce(lambda node, step: _digest(step[1:] + node if step[0] == "<" else node + step[1:]), path, leaf)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``pos``, their place in their tree from 0, and ``size``, the rows of that tree.

    Rows are sorted over all partitions, so a tree may be spread over many of them.  Only one
    number for each tree and partition is summed up in order.
    """
    rows = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
            .withColumn("at", F.monotonically_increasing_id()))
    rows = materialize(rows, "manifest-order").withColumn("part", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return (rows.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def _block(height: int) -> Column:
    return F.shiftright("pos", height).alias("block")


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The nodes (tree, pos, size, node) one block level up."""
    def root(key: tuple, block: pa.Table) -> pa.Table:
        block, size = block.sort_by("pos"), block["size"][0].as_py()
        top = _levels(block["node"].to_pylist(), size, height)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()],
                         "size": [-(-size >> height)], "node": [top]})

    rows = nodes.select("tree", _block(height), "pos", "size", "node").groupBy("tree", "block")
    return materialize(rows.applyInArrow(root, "tree string, pos long, size long, node string"), "manifest-nodes")


def _block_levels_up(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the block levels above them, up to one node a tree."""
    found = [nodes]
    while (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        found.append(_block_roots(found[-1], height))
    return found


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """(tree, pos, path, subroot, root) of ``nodes``, from those of the blocks that they form."""
    def extend(block: pa.Table, parent: pa.Table) -> pa.Table:
        block, parent = block.sort_by("pos"), parent.to_pylist()[0]
        levels = _levels(block["node"].to_pylist(), block["size"][0].as_py(), height)
        rest = [parent["path"]] if parent["path"] else []
        paths = [" ".join([*_siblings(levels, at), *rest]) for at in range(len(block))]
        return pa.table({"tree": block["tree"], "pos": block["pos"], "path": pa.array(paths, pa.string()),
                         "subroot": pa.array([parent["subroot"]] * len(block), pa.string()),
                         "root": pa.array([parent["root"]] * len(block), pa.string())})

    rows = nodes.select("tree", _block(height), "pos", "size", "node").groupBy("tree", "block").cogroup(
        above.groupBy("tree", "pos"))
    found = rows.applyInArrow(extend, "tree string, pos long, path string, subroot string, root string")
    return materialize(found, "manifest-paths")


def build_manifest(rows: DataFrame, leaf: Column, order: str = "doc_id", group: str = "lang",
                   changed: Column | None = None, height: int = BLOCK_HEIGHT) -> Manifest:
    """The manifest of ``rows``, whose digests are ``leaf``.

    Each value of ``group`` has a tree of its rows by ascending ``order``, and the trees'
    roots, by group, form the top.  Nulls come first in both.  Rows that share a key stand
    in order of their digests, so the manifest doesn't depend on how rows are stored.
    An odd node at the end of a level is hashed alone.  ``changed`` is the digest of the same row as
    found later, or null where it has not been read again.  Other columns are ignored, and an
    empty table has no root.
    """
    ship_package(rows.sparkSession)
    text = F.col(group).cast("string")
    changed = F.lit(None).cast("string") if changed is None else changed
    leaves = rows.select(F.col(order).alias("id"), F.coalesce(F.concat(F.lit("="), text), F.lit("")).alias("tree"),
                         leaf.alias("leaf"), changed.alias("changed"))
    leaves = _numbered(materialize(leaves, "manifest-leaves"), "id", "leaf")
    groups = _block_levels_up(leaves.withColumn("node", F.col("leaf")), height)
    # The groups' roots are the leaves of one more tree, named by their groups.
    tops = _numbered(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), "group")
    tops = materialize(tops, "manifest-groups")
    upper = _block_levels_up(tops, height)
    node = F.col("node")
    paths = upper[-1].select("tree", "pos", F.lit("").alias("path"), node.alias("subroot"), node.alias("root"))
    for nodes in reversed(upper[:-1]):
        paths = _paths(nodes, paths, height)
    # One row a group: its own root and the way from there to the top.
    paths = (tops.join(paths.select("pos", "path", "root"), "pos")
             .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), "path",
                     node.alias("subroot"), "root"))
    for nodes in reversed(groups[1:-1]):
        paths = _paths(nodes, paths, height)
    return Manifest(leaves, paths, height)


def check_rows(manifest: Manifest) -> DataFrame:
    """Proof and version of every leaf of a manifest.

    Returns id, leaf, ``subroot`` (root of its group), ``root``, ``proof_sha256`` (digest of
    its siblings up to the root), ``folded_root`` (the root of the version with the changed
    leaf, or with the same leaf where none is given) and whether that is ``verified`` as the root.
    """
    leaves, blocks, height = manifest
    ship_package(leaves.sparkSession)

    def check(block: pa.Table, parent: pa.Table) -> pa.Table:
        block, parent = block.sort_by("pos"), parent.to_pylist()[0]
        own, above = block["leaf"].to_pylist(), parent["path"].split()
        levels = _levels(own, block["size"][0].as_py(), height)
        proofs, roots = [], []
        for at, (leaf, changed) in enumerate(zip(own, block["changed"].to_pylist())):
            path = [*_siblings(levels, at), *above]
            proofs.append(_digest("".join(step[1:] for step in path)))
            roots.append(_copy_ancestors(changed or leaf, path))
        return pa.table({"id": block["id"], "leaf": block["leaf"],
                         "subroot": pa.array([parent["subroot"]] * len(own), pa.string()),
                         "root": pa.array([parent["root"]] * len(own), pa.string()),
                         "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})

    id_type = leaves.schema["id"].dataType.simpleString()
    rows = leaves.select("tree", _block(height), "pos", "size", "id", "leaf", "changed").groupBy("tree", "block").cogroup(
        blocks.groupBy("tree", "pos"))
    checked = rows.applyInArrow(check, f"id {id_type}, leaf string, subroot string, root string, "
                                       "proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
