"""Shared storage for intermediate tables.

Jobs cut long lineages by writing a table to the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage visible to every
executor.  Without the setting, a folder in the session's warehouse takes its
place, which executors share too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, by default one in its warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/custsight-work"
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder."""
    return f"{shared_dir(spark)}/custsight/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as parquet and read it back, cutting its lineage.

    A lost executor after this point recomputes from the written files rather
    than from the whole upstream plan.
    """
    spark = df.sparkSession
    target = path or new_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Arrow-batched Python in tasks (k-means rounds, silhouette,
    per-key forecasts, ranking) need the package on every executor.  When it
    is not installed there, a zip of it is placed in the shared folder and
    registered with ``addPyFile``, which distributes it to all executors.
    """
    import os
    import zipfile

    import custsight

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(custsight.__file__))
    fd, local = tempfile.mkstemp(suffix=".zip", prefix="custsight-")
    os.close(fd)
    try:
        with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        target = f"{shared_dir(spark)}/custsight/pkg-{uuid.uuid4().hex[:12]}.zip"
        jvm = sc._jvm
        dest = jvm.org.apache.hadoop.fs.Path(target)
        fs = dest.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(False, True, jvm.org.apache.hadoop.fs.Path(local), dest)
        sc.addPyFile(target)
    finally:
        os.remove(local)
    _SHIPPED.add(sc.applicationId)
