"""Corpus jobs: each applies one operator to the whole tables of a data folder.

A job takes (spark, base), where ``base`` holds ``documents.parquet`` and the
other tables it names, and returns one row per document or finding, with
checksums in place of long texts and token arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custsight.llm import (
    alignment, decontaminate, domain_score, html_text, language, line_dedup, manifest, packing, pii, quality,
    secrets, simhash, token_records,
)
from custsight.llm.tokens import tokenizer_file
from custsight.sources.tables import read_table
from custsight.workspace import new_path

PACK_TOKENIZER, PACK_END = "word_bpe_49k.json", 2
RECORD_TOKENIZER, RECORD_END = "byte_bpe_50k.json", 0
PIECE_TOKENIZER = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's word counts and whether the quality rules keep it."""
    judged = quality.judge_quality(read_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and a digest of the rest."""
    rows = line_dedup.drop_shared_lines(read_table(spark, base, "documents"), counts=True)
    return rows.select("row.doc_id", "n_lines", "n_dropped", F.sha2("row.text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that appear in documents, with their place and number of edits."""
    return decontaminate.find_benchmark_passages(read_table(spark, base, "documents"),
                                                 read_table(spark, base, "benchmark"))


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, one row per piece."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"),
                                    tokenizer_file(PACK_TOKENIZER, tokenizer_dir), PACK_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_record_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records, read them back and return a checksum per document."""
    folder = new_path(spark, "token-records")
    index = token_records.write_token_records(
        read_table(spark, base, "documents"), tokenizer_file(RECORD_TOKENIZER, tokenizer_dir), RECORD_END, folder)
    # Starts are worked out on the index, so that the ids themselves aren't shuffled.
    rows = token_records.read_token_records(spark, folder, token_records.with_global_start(index))
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return pii.summarize(pii.find_personal_data(read_table(spark, base, "documents")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out fifth."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def domain_scores(spark: SparkSession, base: str) -> DataFrame:
    """How close every document is to the documents labelled good and not toxic."""
    good = read_table(spark, base, "labels").where("quality = 1 and toxic = 0")
    return domain_score.score_domain(read_table(spark, base, "documents"), good)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = html_text.extract_main_text(read_table(spark, base, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The Merkle proof of every document, and a check of a copy in which some rows were altered.

    The copy is a rehearsal: one more character is claimed for about a seventh of the documents,
    and exactly those rows must fail.
    """
    def digest(n_chars: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, digest(F.col("n_chars") + 1))
    tree = manifest.build_manifest(read_table(spark, base, "documents"), digest(F.col("n_chars")), changed=altered)
    return manifest.check_rows(tree).withColumnRenamed("id", "doc_id")


def token_alignment(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common those links are in the corpus."""
    found, _ = alignment.align_tokenizers(
        read_table(spark, base, "documents"), tokenizer_file(RECORD_TOKENIZER, tokenizer_dir),
        tokenizer_file(PIECE_TOKENIZER, tokenizer_dir))
    return found


def secret_findings(spark: SparkSession, base: str) -> DataFrame:
    """Passwords, tokens and keys in every document: counts by format and the places of all findings."""
    return secrets.find_secrets(read_table(spark, base, "documents"))
