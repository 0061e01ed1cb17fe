"""Cleaning the raw customer table into the twelve-column profile.

Order matters and follows the product's definition:

1. required columns are checked and every enrolment date must parse;
2. tenure is anchored on the latest enrolment date of the *whole* input;
3. totals and recodes are derived, and the twelve profile columns projected;
4. equal profiles merge (the smallest ID is kept as ``row_id``);
5. rows with any missing profile value are dropped;
6. rows with a z-score above 3 in any numerical column are dropped, with
   statistics taken over the rows that survived step 5.

Whole-table statistics are single-row aggregates joined back by broadcast, never
unpartitioned windows, so no step funnels every row through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.columns import (
    ACCEPTED_COLUMNS, EDUCATION_GROUPS, KID_COLUMNS, MARITAL_GROUPS, MNT_COLUMNS,
    NUMERICAL_COLUMNS, PROFILE_COLUMNS, PURCHASE_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS,
)
from custsight.errors import InvalidDatesError, MissingColumnsError
from custsight.functions.dates import parse_day_month_year
from custsight.functions.derived import recode, row_sum
from custsight.workspace import materialize, new_path

OUTLIER_THRESHOLD = 3.0
# Z-scores of exactly 3 come out as 2.9999999999999996 or 3.0000000000000004
# depending on summation order; the slack keeps them on the "stays" side.
OUTLIER_SLACK = 1e-9


def missing_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``df`` (case-sensitive), in schema order."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)


def enrolment_date(df: DataFrame, col: str = "Dt_Customer") -> Column:
    """The enrolment date as a DATE, whether stored as text or already a date."""
    dtype = dict(df.dtypes)[col]
    if dtype == "date":
        return F.col(col)
    if dtype == "timestamp":
        return F.to_date(F.col(col))
    return parse_day_month_year(F.col(col))


def parse_enrolment_dates(df: DataFrame, col: str = "Dt_Customer") -> DataFrame:
    """``ID``, the raw text and ``enrolled_on``, null where the text is not a date."""
    return df.select("ID", F.col(col).cast("string").alias(col),
                     enrolment_date(df, col).alias("enrolled_on"))


def invalid_enrolment_dates(df: DataFrame, col: str = "Dt_Customer") -> DataFrame:
    """Rows whose enrolment date is missing or invalid: ``ID`` and the raw text."""
    return df.filter(enrolment_date(df, col).isNull()).select(
        "ID", F.col(col).cast("string").alias(col))


def latest_date(df: DataFrame, col: str = "Dt_Customer") -> DataFrame:
    """One-row table holding the latest valid enrolment date as ``_anchor``."""
    return df.agg(F.max(enrolment_date(df, col)).alias("_anchor"))


def with_tenure(df: DataFrame, col: str = "Dt_Customer", anchor=None,
                out: str = "Days_is_client") -> DataFrame:
    """Add tenure in days up to ``anchor`` (default: latest date of ``df``).

    The anchor is a one-row aggregate attached by broadcast join, or a literal
    when the caller already computed it.
    """
    day = enrolment_date(df, col)
    if anchor is None:
        joined = df.crossJoin(F.broadcast(latest_date(df, col)))
        return joined.withColumn(out, F.datediff(F.col("_anchor"), day).cast("bigint")).drop("_anchor")
    return df.withColumn(out, F.datediff(F.lit(anchor), day).cast("bigint"))


def tenure_days(df: DataFrame, col: str = "Dt_Customer") -> DataFrame:
    """``ID`` and ``Days_is_client`` for every row; null when the date is invalid."""
    return with_tenure(df, col).select("ID", "Days_is_client")


def recode_marital_status(df: DataFrame) -> DataFrame:
    return df.select("ID", "Marital_Status",
                     recode("Marital_Status", MARITAL_GROUPS).alias("Marital_Status_group"))


def recode_education(df: DataFrame) -> DataFrame:
    return df.select("ID", "Education",
                     recode("Education", EDUCATION_GROUPS).alias("Education_group"))


def total_kids(df: DataFrame) -> DataFrame:
    return df.select("ID", row_sum(KID_COLUMNS).cast("bigint").alias("Kids"))


def total_expenses(df: DataFrame) -> DataFrame:
    return df.select("ID", row_sum(MNT_COLUMNS).cast("bigint").alias("Expenses"))


def total_accepted_campaigns(df: DataFrame) -> DataFrame:
    return df.select("ID", row_sum(ACCEPTED_COLUMNS).cast("bigint").alias("TotalAcceptedCmp"))


def total_purchases(df: DataFrame) -> DataFrame:
    return df.select("ID", row_sum(PURCHASE_COLUMNS).cast("bigint").alias("TotalNumPurchases"))


def select_profile(df: DataFrame, anchor=None, col: str = "Dt_Customer") -> DataFrame:
    """Derive and project ``row_id`` plus the twelve profile columns, in order.

    ``anchor`` is the tenure reference date; by default the latest enrolment
    date over all rows of ``df``.
    """
    check_required_columns(df)
    df = with_tenure(df, col, anchor)
    return df.select(
        F.col("ID").cast("bigint").alias("row_id"),
        recode("Education", EDUCATION_GROUPS).alias("Education"),
        recode("Marital_Status", MARITAL_GROUPS).alias("Marital_Status"),
        F.col("Income").cast("double").alias("Income"),
        row_sum(KID_COLUMNS).cast("bigint").alias("Kids"),
        F.col("Days_is_client"),
        F.col("Recency").cast("bigint").alias("Recency"),
        row_sum(MNT_COLUMNS).cast("bigint").alias("Expenses"),
        row_sum(PURCHASE_COLUMNS).cast("bigint").alias("TotalNumPurchases"),
        row_sum(ACCEPTED_COLUMNS).cast("bigint").alias("TotalAcceptedCmp"),
        F.col("Complain").cast("int").alias("Complain"),
        F.col("Response").cast("int").alias("Response"),
        enrolment_date(df, col).alias("Dt_Customer"),
    )


def dedupe_profiles(profile: DataFrame) -> DataFrame:
    """One row per distinct profile; ``row_id`` is the smallest merged ID.

    A single hash aggregation with map-side partial ``min``: duplicate-heavy
    profiles collapse before the shuffle.
    """
    return (profile.groupBy(*PROFILE_COLUMNS)
            .agg(F.min("row_id").alias("row_id"))
            .select("row_id", *PROFILE_COLUMNS))


def drop_incomplete(profile: DataFrame) -> DataFrame:
    """Drop rows with a null in any profile column; empty strings are kept."""
    return profile.na.drop("any", subset=PROFILE_COLUMNS)


def column_stats(df: DataFrame, cols) -> DataFrame:
    """One row with mean, population std, min and max of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_std_{c}"),
                 F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    return df.agg(*aggs)


def _stat_names(cols):
    return [f"_{s}_{c}" for c in cols for s in ("mean", "std", "min", "max")]


def zscore_expr(c: str) -> Column:
    """z of ``c`` given the joined ``_mean_/_std_/_min_/_max_`` columns.

    A constant column (min = max) has no z: ``stddev_pop`` of a constant can
    be a tiny non-zero number, so the test is on the range, not the std.
    """
    return F.when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_std_{c}")))


def with_zscores(df: DataFrame, cols=NUMERICAL_COLUMNS, prefix: str = "z_") -> DataFrame:
    """Add ``z_<col>`` population z-scores computed over all rows of ``df``."""
    stats = column_stats(df, cols)
    joined = df.crossJoin(F.broadcast(stats))
    return joined.select(*df.columns, *[zscore_expr(c).alias(prefix + c) for c in cols])


def zscore_columns(profile: DataFrame, cols=NUMERICAL_COLUMNS) -> DataFrame:
    return with_zscores(profile, cols)


def filter_outliers(profile: DataFrame, cols=NUMERICAL_COLUMNS,
                    threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Keep rows whose |z| is at most ``threshold`` in every column, in one pass.

    A null z (constant column) never removes a row.
    """
    stats = column_stats(profile, cols)
    joined = profile.crossJoin(F.broadcast(stats))
    flagged = [F.coalesce(F.abs(zscore_expr(c)) > F.lit(threshold + OUTLIER_SLACK), F.lit(False))
               for c in cols]
    any_outlier = flagged[0]
    for f in flagged[1:]:
        any_outlier = any_outlier | f
    return joined.filter(~any_outlier).select(*profile.columns)


def validate_dates(df: DataFrame, col: str = "Dt_Customer"):
    """Fail on any missing or invalid enrolment date; return the latest valid date.

    One aggregate pass reads only ``ID`` and the date column.  The error
    carries the count and the path of a table with all of these rows.
    """
    day = enrolment_date(df, col)
    row = df.agg(F.count_if(day.isNull()).alias("bad"), F.max(day).alias("anchor")).first()
    if row["bad"]:
        path = new_path(df.sparkSession, "invalid-dates")
        df.filter(day.isNull()).write.parquet(path)
        raise InvalidDatesError(col, row["bad"], path)
    return row["anchor"]


def prepare_customers(raw: DataFrame) -> DataFrame:
    """The whole cleaning stage: raw customer rows to the clean profile.

    Raises :class:`MissingColumnsError` or :class:`InvalidDatesError` before
    producing any row.  The deduplicated, complete rows are written to the
    shared folder; the returned outlier filter over them is lazy.
    """
    check_required_columns(raw)
    anchor = validate_dates(raw)
    profile = select_profile(raw, anchor)
    # Written once: the z statistics and the row filter both read it, so the
    # deduplicating shuffle runs a single time.
    complete = materialize(drop_incomplete(dedupe_profiles(profile)), "complete-profile")
    return filter_outliers(complete)


def validation_report(df: DataFrame, col: str = "Dt_Customer") -> DataFrame:
    """The four input checks as ``(check, observed, ok)`` rows.

    columns: missing required names; rows: row count; classes: distinct
    non-null Response values; months: distinct months of valid dates.
    """
    spark = df.sparkSession
    missing = missing_columns(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs.append(F.count_distinct("Response").alias("classes") if "Response" in df.columns
                else F.lit(0).alias("classes"))
    aggs.append(F.count_distinct(F.trunc(enrolment_date(df, col), "month")).alias("months")
                if col in df.columns else F.lit(0).alias("months"))
    counts = df.agg(*aggs)
    missing_text = ",".join(missing)

    def check(name, observed, ok):
        return F.struct(F.lit(name).alias("check"), observed.cast("string").alias("observed"),
                        ok.alias("ok"))

    return counts.select(F.inline(F.array(
        check("columns", F.lit(missing_text), F.lit(not missing)),
        check("rows", F.col("rows"), F.col("rows") >= 1),
        check("classes", F.col("classes"), F.col("classes") >= 2),
        check("months", F.col("months"), F.col("months") >= 2),
    )))


def typed_raw(df: DataFrame) -> DataFrame:
    """Cast the known raw columns to their schema types, leaving others alone."""
    types = dict(RAW_SCHEMA)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types and c != "Dt_Customer"
                       else F.col(c) for c in df.columns])
