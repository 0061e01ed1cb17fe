"""Streaming jobs: stopping and restarting from the checkpoint loses and repeats nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from custsight.streaming import purchase_stream, upload_stream
from custsight.streaming.batches import read_batches, write_batch


def _write(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_a_replayed_batch_counts_once(spark, tmp_path):
    table = str(tmp_path / "table")
    assert read_batches(spark, table) is None
    for batch, n in [(0, 5), (1, 7), (1, 3)]:
        write_batch(spark.range(n), table, batch)
    os.makedirs(f"{table}/{2:012d}-1")  # a batch that hasn't ended
    assert read_batches(spark, table).count() == 8
    assert read_batches(spark, table, before=1).count() == 5


def test_tables_before_the_first_batch_are_empty(spark, tmp_path):
    table = str(tmp_path / "none")
    for read in (purchase_stream.read_rollup, purchase_stream.read_monthly, upload_stream.read_table):
        assert read(spark, table).count() == 0
