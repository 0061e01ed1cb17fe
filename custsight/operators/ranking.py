"""Global ordering without a single-partition window.

Rows are range-partitioned on the sort key (equal keys always share a
partition), sorted within partitions and checkpointed; one row per partition
of counts gives each partition's offset, and each task numbers its own rows.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custsight.workspace import ship_package


def positions(df: DataFrame, order: list[Column], weight: str | None = None,
              out: str = "_pos") -> DataFrame:
    """Add ``out`` = 1 + total weight (row count by default) of rows ordered before.

    Rows with equal sort keys must be pre-aggregated by the caller (one row
    per key) for ties to share a position.
    """
    spark = df.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = "_w"
    data = df.withColumn(w, F.col(weight) if weight else F.lit(1).cast("long"))
    ranged = (data.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint())
    totals = ranged.groupBy(F.spark_partition_id().alias("pid")).agg(F.sum(w).alias("n")).collect()
    sizes = {r["pid"]: r["n"] for r in totals}
    offsets, run = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = run
        run += sizes[pid]
    cols = ranged.columns

    def number(batches):
        before = offsets.get(TaskContext.get().partitionId(), 0)
        for pdf in batches:
            counts = pdf[w].to_numpy().astype(np.int64)
            cum = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64) + before
            before += int(counts.sum())
            res = pdf.copy()
            res[out] = cum + 1
            yield res

    schema = T.StructType(list(ranged.schema.fields) + [T.StructField(out, T.LongType())])
    return ranged.mapInPandas(number, schema).drop(w).select(*[c for c in cols if c != w], out)
