"""Tables that a stream adds to, one folder for each micro-batch.

A batch writes only its own rows, to ``<table>/<batch id>-<time>``, so its cost
doesn't grow with what is there already.  A batch replayed after a failure adds
a later folder, and readers take the latest complete folder of each batch:
nothing is lost or counted twice, and nothing is overwritten.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.parquet(f"{table}/{batch_id:012d}-{time.time_ns()}")


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of all complete batches, or of those below ``before``; None if there are none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(path(table)):
        return None
    latest = {}
    for name in sorted(status.getPath().getName() for status in store.listStatus(path(table))):
        batch = int(name.split("-")[0])
        if (before is None or batch < before) and store.exists(path(f"{table}/{name}/_SUCCESS")):
            latest[batch] = f"{table}/{name}"
    return spark.read.parquet(*latest.values()) if latest else None
