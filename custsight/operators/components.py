"""Connected components of an edge table, as rounds of joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custsight.workspace import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    A round gives every node the smallest label among its neighbours, then lets
    it adopt its label's own label, so labels travel far in few rounds.  Rounds
    go on until no label changes.  Minimums are combined before the shuffle, so
    a node with very many edges stays cheap, and each round is checkpointed to
    shared storage, so a lost executor repeats one round at most.
    """
    shared_dir(edges.sparkSession)
    both = (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .where("a <> b").distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = step.join(jump, "component", "left").select(
            "node", "old", F.least("component", "further").alias("component")).checkpoint()
        labels = step.select("node", "component")
        if step.where("old <> component").isEmpty():
            return labels
