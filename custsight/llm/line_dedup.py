"""Dropping lines that many documents share, with DataFrame functions only.

Lines are compared by a normalised key.  Keys are hashed, the documents holding
each hash are counted, and lines over the limit go from every document.  Only
hashes and line numbers are shuffled for the count; a document's text meets the
numbers of its dropped lines once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.workspace import materialize

#: Join keys that the rows of one line are spread over.
SPREAD = 32
_SPACE = " \t\n\v\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What lines are compared by: no ASCII white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


def _text_lines() -> Column:
    return F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """The other lines joined again, in time that grows with their number and not with its square."""
    def joined(own: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), dropped)
        return F.array_join(F.transform(places, lambda at: F.get(own, at)), "\n")

    # The array of one element names the lines, so that they are split once.
    return F.get(F.transform(F.array(lines), joined), F.lit(0))


def _document_key(docs: DataFrame) -> list[Column]:
    """Equal for rows with the same doc_id and text, which lose the same lines."""
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
            F.xxhash64("text", F.lit(1)).alias("key")]


def shared_line_numbers(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """(id, key, dropped): for each document with shared lines their positions, from 0.

    A line is shared when its key has at least ``min_chars`` characters and is in
    at least ``min_docs`` rows of ``docs``.  Repeated rows count each.
    """
    key = F.col("line.key")
    lines = F.transform(_text_lines(), lambda line, at: F.struct(at.alias("at"), line_key(line).alias("key")))
    # A select of its own hashes each text once; beside explode it would be once a line.
    lines = (docs.select(*_document_key(docs), lines.alias("lines"))
             .select("id", "key", F.explode("lines").alias("line"))
             .where(F.length(key) >= min_chars)
             .select("id", "key", F.col("line.at").alias("at"), F.unhex(F.md5(key)).alias("hash")))
    own = lines.groupBy("id", "key", "hash").agg(F.collect_set("at").alias("places"), F.count("at").alias("n"))
    # Equal rows fall together above; each line of a row has one place, so n / places is how many rows there are.
    own = own.withColumn("rows", F.expr("n div size(places)"))
    own = materialize(own.select("id", "key", "hash", "places", "rows"), "line-hashes")
    shared = own.groupBy("hash").agg(F.sum("rows").alias("docs")).where(F.col("docs") >= min_docs)
    # A line may be in a third of all documents, so its rows are spread over several join keys.
    shared = shared.select("hash", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    own = own.withColumn("part", F.pmod("key", F.lit(SPREAD)).cast("int"))
    return (own.join(shared, ["hash", "part"]).groupBy("id", "key")
            .agg(F.flatten(F.collect_list("places")).alias("dropped")))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      counts: bool = False) -> DataFrame:
    """``docs`` with the shared lines gone from ``text`` and the other lines joined again.

    Columns keep their names and order; null texts become empty, and an ``n_chars``
    column follows the new text.  A document that
    loses all lines has an empty text.  With ``counts`` the result is (row,
    n_lines, n_dropped) instead: the row as a struct, its lines before dropping and
    how many went.
    """
    shared = shared_line_numbers(docs, min_docs, min_chars)
    rows = docs.select(*_document_key(docs), F.struct(*docs.columns).alias("row"))
    rows = rows.join(shared, ["id", "key"], "left")
    lines = F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n", -1)
    kept = F.when(F.col("dropped").isNull(), F.coalesce(F.col("row.text"), F.lit(""))).otherwise(
        _without(lines, F.col("dropped")))
    rows = rows.withColumn("n_lines", F.size(lines).cast("long")).withColumn(
        "row", F.col("row").withField("text", kept))
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("row", F.col("row").withField("n_chars", length))
    if not counts:
        return rows.select("row.*")
    return rows.select("row", "n_lines",
                       F.size(F.coalesce("dropped", F.array().cast("array<int>"))).cast("long").alias("n_dropped"))
