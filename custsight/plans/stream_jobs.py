"""Streaming jobs run to completion over what the source folder holds now.

Each call uses a fresh working folder under the shared folder unless one is
given; passing the same ``workdir`` again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custsight.streaming import purchase_stream, upload_stream
from custsight.workspace import new_path


def _source(spark: SparkSession, base: str, table: str, glob: str | None) -> tuple[str, str | None]:
    """(folder, file pattern) to watch: the table's own folder, or ``base`` if it is one file there."""
    if glob:
        return base, glob
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{table}.parquet")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path.toString(), None) if store.getFileStatus(path).isDirectory() else (base, f"{table}.parquet")


def stream_customer_uploads(spark: SparkSession, base: str, workdir: str | None = None,
                            glob: str | None = None) -> DataFrame:
    root = workdir or new_path(spark, "stream-uploads")
    source, glob = _source(spark, base, "customer_uploads", glob)
    q = upload_stream.start(spark, source, f"{root}/table", f"{root}/checkpoint",
                            f"{root}/quarantine", glob=glob)
    q.awaitTermination()
    return upload_stream.read_table(spark, f"{root}/table")


def stream_purchase_rollup(spark: SparkSession, base: str, workdir: str | None = None,
                           glob: str | None = None) -> DataFrame:
    root = workdir or new_path(spark, "stream-rollup")
    source, glob = _source(spark, base, "purchases", glob)
    q = purchase_stream.start_rollup(spark, source, f"{root}/table", f"{root}/checkpoint", glob=glob)
    q.awaitTermination()
    return purchase_stream.read_rollup(spark, f"{root}/table")


def stream_monthly_spend(spark: SparkSession, base: str, workdir: str | None = None,
                         glob: str | None = None) -> DataFrame:
    root = workdir or new_path(spark, "stream-monthly")
    source, glob = _source(spark, base, "purchases", glob)
    q = purchase_stream.start_monthly(spark, source, f"{root}/table", f"{root}/late",
                                      f"{root}/closed", f"{root}/checkpoint", glob=glob)
    q.awaitTermination()
    return purchase_stream.read_monthly(spark, f"{root}/table")
