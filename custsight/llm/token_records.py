"""Token ids as length-delimited binary records, with an index for reading them in any order.

A record is: its length (8 bytes), a masked checksum of those bytes (4), the
payload, and a masked checksum of the payload (4), all little-endian.  The
payload is one byte that tells the width of an id (2 or 4 bytes) and then the ids.
Checksums are CRC-32, rotated right by 15 bits plus a constant, so that files which
themselves hold checksums don't weaken them.

Every task writes files of its own under new names and reports each record to
the index.  The index is committed last and names only files of tasks that
ended well, so repeated or lost tasks can't damage a data set.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from custsight.llm.tokens import encoder
from custsight.workspace import ship_package

_HEAD = struct.Struct("<QI")
_TAIL = struct.Struct("<I")
_MASK = 0xA282EAD8
#: Bytes between wanted records up to which they are read in one go.
_GAP = 1 << 16
_READ = 8 << 20


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    """One record holding ``ids``."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return length + _TAIL.pack(masked_checksum(length)) + payload + _TAIL.pack(masked_checksum(payload))


def unframe(record: bytes) -> np.ndarray:
    """The ids of one record; ValueError if a checksum or the length doesn't fit."""
    length, check = _HEAD.unpack_from(record)
    if check != masked_checksum(record[:8]) or len(record) != _HEAD.size + length + _TAIL.size:
        raise ValueError("damaged record length")
    payload = record[_HEAD.size:-_TAIL.size]
    if _TAIL.unpack(record[-_TAIL.size:])[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    return np.frombuffer(payload, dtype=f"<u{payload[0]}", offset=1).astype("<u4")


def write_token_records(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    Returns the index, also kept as ``folder``/index: doc_id, ``shard`` (number of
    the file in doc_id order), ``file``, ``offset`` and ``size`` of the record in bytes,
    ``shard_start`` (ids before it in its file) and ``n_tokens``.  Each document ends
    with ``end_id``; null and empty texts have just that.  Null ids come first, rows
    that share an id follow each other, and an empty table has an empty index.
    ``folder`` must be storage that all executors share.
    """
    ship_package(docs.sparkSession)
    if "://" not in folder and ":/" not in folder:
        folder = f"file://{folder}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = encoder(tokenizer_path), np.array([end_id], dtype="<u4")
        shard = TaskContext.get().partitionId()
        name = f"records-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
        store, path = fs.FileSystem.from_uri(folder)
        out, at, before = None, 0, 0
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}")
            rows = []
            for text in batch["text"]:
                ids = np.r_[tokens.encode(text), end]
                record = frame(ids)
                out.write(record)
                rows.append((shard, name, at, len(record), before, len(ids)))
                at, before = at + len(record), before + len(ids)
            found = pd.DataFrame(rows, columns=["shard", "file", "offset", "size", "shard_start", "n_tokens"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found
        if out is not None:
            out.close()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, shard int, file string, offset long, size long, "
              "shard_start long, n_tokens long")
    rows = (docs.select("doc_id", "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", F.xxhash64("text")))
    rows.mapInPandas(write, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """The index rows with their ``ids`` (binary, little-endian unsigned 32-bit), read from the files.

    ``index`` may be any selection of the index in any order; the default is all of it.
    Checksums are verified, and a damaged record fails the job.
    """
    ship_package(spark)
    if "://" not in folder and ":/" not in folder:
        folder = f"file://{folder}"
    index = spark.read.parquet(f"{folder}/index") if index is None else index

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            batch = batch.sort_values(["file", "offset"], ignore_index=True)
            ends = batch["offset"] + batch["size"]
            apart = (batch["file"] != batch["file"].shift()) | (batch["offset"] > ends.shift() + _GAP)
            for _, run in batch.groupby(apart.cumsum()):
                with store.open_input_file(f"{path}/{run['file'].iloc[0]}") as file:
                    # Long runs are read piece by piece, a record is never split.
                    first = run["offset"].iloc[0]
                    for _, part in run.groupby((run["offset"] - first) // _READ):
                        start = int(part["offset"].iloc[0])
                        data = file.read_at(int((part["offset"] + part["size"]).max()) - start, start)
                        yield part.assign(ids=[unframe(data[o - start:o - start + n]).tobytes()
                                               for o, n in zip(part["offset"], part["size"])])

    schema = StructType([*index.schema.fields, StructField("ids", BinaryType())])
    return index.mapInPandas(read, schema)


def with_global_start(index: DataFrame) -> DataFrame:
    """Index rows with ``start``, the ids of all documents before each one.

    Only one number a file is summed up in order.
    """
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return index.join(before, "shard").withColumn("start", F.col("before") + F.col("shard_start"))
