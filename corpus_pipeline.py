"""Prepare a document corpus for training, as stages that are written and read in turn.

``run(spark, base)`` takes ``base``/documents.parquet through all stages: poor
texts go, lines that many documents share are cut, near-duplicates are reduced to one
document, documents with benchmark passages go, and what stays is packed into
token sequences.  Each stage's result is a table of its own in shared storage, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custsight.llm import decontaminate, line_dedup, packing, quality, simhash
from custsight.llm.corpus_jobs import PACK_END, PACK_TOKENIZER
from custsight.llm.tokens import tokenizer_file
from custsight.sources.tables import read_table
from custsight.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines found in ten or more of them; n_chars follows the new text."""
    return line_dedup.drop_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return decontaminate.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of the token sequences, ids included."""
    return packing.pack_documents(docs, tokenizer_file(PACK_TOKENIZER), PACK_END)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base`` and return the packed pieces."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), f"corpus-{name}")
    return docs
