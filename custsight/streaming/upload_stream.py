"""Streaming ingest of uploaded export lines into a customer table keyed by ID.

Micro-batches hold whole files (the source delivers each file's lines
together).  Each batch is parsed with the batch parser, its rejected lines go
to the quarantine table, and of its accepted rows the latest of each ID by
(uploaded_at, upload_id, line_no) are written.  Reading the table merges the
batches the same way.  That merge is associative, commutative and idempotent,
so the table equals the batch merge over all lines whatever the arrival order, and
a file arriving after a later-stamped one cannot override it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custsight.sources import uploads
from custsight.streaming.batches import read_batches, write_batch

UPLOAD_SCHEMA = ("upload_id bigint, file_name string, uploaded_at timestamp, "
                 "line_no int, line string")


def start(spark: SparkSession, source_dir: str, table: str, checkpoint: str,
          quarantine: str, glob: str | None = None, files_per_batch: int | None = None,
          available_now: bool = True, recursive: bool = False):
    """Start the ingest stream; returns the StreamingQuery."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.parquet(source_dir)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = uploads.parse_uploads(batch).persist()
        try:
            write_batch(uploads.rejected_lines(parsed), quarantine, batch_id)
            write_batch(uploads.merge_by_id(uploads.accepted_rows(parsed)), table, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest row of every ID over all batches so far; no rows before the first."""
    rows = read_batches(spark, table)
    if rows is None:
        rows = uploads.accepted_rows(uploads.parse_uploads(spark.createDataFrame([], UPLOAD_SCHEMA)))
    return uploads.merge_by_id(rows)
