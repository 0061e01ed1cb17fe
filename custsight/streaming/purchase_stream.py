"""Streaming rollups of the purchase log.

* :func:`start_rollup` keeps the per-customer spend rollup.  Resent copies are
  dropped by a streaming ``dropDuplicates`` on ``purchase_id`` whose state
  (all ids seen) lives in the checkpoint, so a copy arriving batches later is
  still ignored.  Each batch writes its per-customer partial sums; reading the
  table adds them up and computes Recency against the latest purchase day overall.
* :func:`start_monthly` keeps monthly spend per category.  A row recorded
  more than ``lateness_days`` after its purchase is late: it goes to a side
  output and is never counted.  On-time rows are deduplicated the same way and
  summed per batch; a month is closed, and appended to the closed-months table,
  once the stream (read in recorded_at order) has passed the month's end plus the
  lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custsight.operators import purchases
from custsight.streaming.batches import read_batches, write_batch

PURCHASE_SCHEMA = ("purchase_id bigint, customer_id bigint, purchased_at timestamp, "
                   "recorded_at timestamp, channel string, is_deal boolean, category string, "
                   "quantity int, amount double, campaign_id int, store_code string, note string")
LATENESS_DAYS = 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark, source_dir, glob, files_per_batch, cols, recursive=False):
    reader = spark.readStream.schema(PURCHASE_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(*cols)


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # Seen purchase ids grow with the log: keep them in RocksDB (on local disk,
    # checkpointed) rather than on the heap, unless the session chose a store.
    # A query keeps the settings it starts with, so the session gets its own back.
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE, None):
        return writer.start()
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE)


def start_rollup(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
                 glob: str | None = None, files_per_batch: int | None = None,
                 available_now: bool = True, recursive: bool = False):
    rows = _source(spark, source_dir, glob, files_per_batch, purchases.ROLLUP_INPUT, recursive)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(purchases.partial_rollup(batch), table, batch_id)

    return _run(rows.dropDuplicates(["purchase_id"]), add_batch, checkpoint, available_now)


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """One row per customer over all batches so far; no rows before the first."""
    partial = read_batches(spark, table)
    if partial is None:
        partial = purchases.partial_rollup(spark.createDataFrame([], PURCHASE_SCHEMA))
    return purchases.finish_rollup(purchases.merge_partial_rollups(partial))


def is_late(days: int = LATENESS_DAYS):
    """Whether a row is recorded too long after its purchase; without both times it isn't."""
    late = F.col("recorded_at") > F.col("purchased_at") + F.make_interval(days=F.lit(days))
    return F.coalesce(late, F.lit(False))


def start_monthly(spark: SparkSession, source_dir: str, table: str, late_table: str,
                  closed_table: str, checkpoint: str, glob: str | None = None,
                  files_per_batch: int | None = None, lateness_days: int = LATENESS_DAYS,
                  available_now: bool = True, recursive: bool = False):
    # Late rows are kept with all their columns.
    rows = _source(spark, source_dir, glob, files_per_batch, ["*"], recursive)
    # Until when a batch has read the log, which decides what months are closed.
    progress = f"{table}-progress"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            late = is_late(lateness_days)
            write_batch(batch.where(late), late_table, batch_id)
            write_batch(purchases.category_month_totals(batch.where(~late)), table, batch_id)
            write_batch(batch.agg(F.max("recorded_at").alias("until")), progress, batch_id)
        finally:
            batch.unpersist()
        before = read_batches(spark, progress, before=batch_id)
        earlier = None if before is None else before.agg(F.max("until")).first()[0]
        until = read_batches(spark, progress).agg(F.max("until")).first()[0]
        # The months that became final in this batch: none can get on-time rows any more.
        final_at = F.date_add(F.last_day("ds"), lateness_days + 1).cast("timestamp")
        closed = read_monthly(spark, table).where(final_at <= F.lit(until))
        if earlier is not None:
            closed = closed.where(final_at > F.lit(earlier))
        write_batch(closed, closed_table, batch_id)

    return _run(rows.dropDuplicates(["purchase_id"]), add_batch, checkpoint, available_now)


def read_monthly(spark: SparkSession, table: str) -> DataFrame:
    """(category, ds, amount, purchases) over all batches so far; no rows before the first."""
    partial = read_batches(spark, table)
    if partial is None:
        partial = purchases.category_month_totals(spark.createDataFrame([], PURCHASE_SCHEMA))
    return partial.groupBy("category", "ds").agg(
        F.sum("amount").alias("amount"), F.sum("purchases").cast("bigint").alias("purchases"))
