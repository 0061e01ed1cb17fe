"""Every version of each customer's uploaded profile, with the period in which it held.

A version starts with the first upload that shows it and ends where the next one starts.
Files may arrive late, so a version also keeps when it was ``seen`` again unchanged: a row
stamped between two such uploads splits the version, and its second part
starts with the later upload.  This is all that a repair needs; the files of the past aren't read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custsight.sources.uploads import OUTPUT_COLUMNS

#: The customer columns that make up a version.
VERSION_COLUMNS = [c for c, _ in OUTPUT_COLUMNS if c not in ("ID", "Z_CostContact", "Z_Revenue")]
HISTORY_COLUMNS = ["ID", "valid_from", "valid_to", "upload_id", "line_no", *VERSION_COLUMNS]


def _sightings(rows: DataFrame) -> DataFrame:
    """(ID, uploaded_at, upload_id, line_no, profile): what counts of each customer at each time.

    Of several rows it is the one from the largest upload_id, then line_no.  Rows meet in
    partial aggregates first, so an ID sends at most one row for each upload time.
    """
    line = F.struct("upload_id", "line_no")
    return (rows.groupBy("ID", "uploaded_at")
            .agg(F.max(line).alias("line"), F.max_by(F.struct(*VERSION_COLUMNS), line).alias("profile"))
            .select("ID", "uploaded_at", "line.*", "profile"))


def build_history(rows: DataFrame) -> DataFrame:
    """The versions of all customers in ``rows``, the accepted rows of uploads in any order.

    Returns HISTORY_COLUMNS and ``seen``, the uploads that show the version.  ``valid_to`` is null for
    the latest version.  Nulls equal each other, and values that return after a change are a new version.
    """
    own = Window.partitionBy("ID")
    in_time = own.orderBy("uploaded_at")
    changed = ~F.lag("profile").over(in_time).eqNullSafe(F.col("profile"))
    numbered = (_sightings(rows).withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(in_time)))
    # Rows of an ID are together already, so neither step below shuffles again.
    versions = numbered.groupBy("ID", "version").agg(
        F.sort_array(F.collect_list(F.struct("uploaded_at", "upload_id", "line_no"))).alias("seen"),
        F.first("profile").alias("profile"))
    first = F.get("seen", F.lit(0))
    versions = versions.select("ID", first["uploaded_at"].alias("valid_from"), first["upload_id"].alias("upload_id"),
                               first["line_no"].alias("line_no"), "profile.*", "seen")
    ends = F.lead("valid_from").over(own.orderBy("valid_from"))
    return versions.withColumn("valid_to", ends).select(*HISTORY_COLUMNS, "seen")


def update_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` with further accepted ``rows``; the same as building it from all rows at once.

    Only customers in ``rows`` are worked on.  Rows that the history already knows change nothing.
    """
    touched = rows.select("ID").distinct()
    seen = (history.join(touched, "ID", "left_semi").select("ID", F.explode("seen").alias("s"), *VERSION_COLUMNS)
            .select("ID", "s.*", *VERSION_COLUMNS))
    rebuilt = build_history(seen.unionByName(rows.select(*seen.columns)))
    return history.join(touched, "ID", "left_anti").unionByName(rebuilt)


def profiles_at(history: DataFrame, moment: dt.datetime | None = None) -> DataFrame:
    """The customer table as it stood at ``moment``, by default the latest one."""
    if moment is None:
        return history.where("valid_to is null")
    moment = F.lit(moment).cast(history.schema["valid_from"].dataType)
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
