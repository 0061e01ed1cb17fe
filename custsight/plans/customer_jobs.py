"""Jobs over the customer table: checks, cleaning steps and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custsight.columns import NUMERICAL_COLUMNS
from custsight.operators import cleaning, profiling, segment_stats
from custsight.sources.delimited import write_delimited, read_delimited
from custsight.sources.tables import read_table
from custsight.workspace import materialize, new_path


def customers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_records")


def clean_profile(spark: SparkSession, base: str) -> DataFrame:
    """The clean profile of the customer table as input to later jobs.

    The deduplicated, complete rows are already written by the cleaning
    stage; the outlier filter over them is a narrow scan, so the result is
    not written again.
    """
    return cleaning.prepare_customers(customers(spark, base))


def prepare_customers(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Clean the customer table and write the profile table (parquet)."""
    clean = cleaning.prepare_customers(customers(spark, base))
    return materialize(clean, "clean-profile", output)


def validate_customer_table(spark, base):
    return cleaning.validation_report(customers(spark, base))


def invalid_enrolment_dates(spark, base):
    return cleaning.invalid_enrolment_dates(customers(spark, base))


def parse_enrolment_date(spark, base):
    return cleaning.parse_enrolment_dates(customers(spark, base))


def tenure_days(spark, base):
    return cleaning.tenure_days(customers(spark, base))


def recode_marital_status(spark, base):
    return cleaning.recode_marital_status(customers(spark, base))


def recode_education(spark, base):
    return cleaning.recode_education(customers(spark, base))


def total_kids(spark, base):
    return cleaning.total_kids(customers(spark, base))


def total_expenses(spark, base):
    return cleaning.total_expenses(customers(spark, base))


def total_accepted_campaigns(spark, base):
    return cleaning.total_accepted_campaigns(customers(spark, base))


def total_purchases(spark, base):
    return cleaning.total_purchases(customers(spark, base))


def select_profile_columns(spark, base):
    return cleaning.select_profile(customers(spark, base))


def dedupe_profiles(spark, base):
    return cleaning.dedupe_profiles(select_profile_columns(spark, base))


def drop_incomplete_profiles(spark, base):
    return cleaning.drop_incomplete(dedupe_profiles(spark, base))


def zscore_columns(spark, base):
    complete = materialize(drop_incomplete_profiles(spark, base), "complete-profile")
    return cleaning.zscore_columns(complete)


def filter_outliers(spark, base):
    complete = materialize(drop_incomplete_profiles(spark, base), "complete-profile")
    return cleaning.filter_outliers(complete)


def column_roles(spark, base):
    return profiling.column_roles(clean_profile(spark, base))


def profile_customers(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Describe the clean profile and write the statistics table with row labels."""
    stats = profiling.describe(clean_profile(spark, base))
    target = output or new_path(spark, "statistics")
    write_delimited(stats, target)
    return read_delimited(spark, target, "statistic string, column string, value double")


def approx_describe(spark, base):
    return profiling.approx_describe(clean_profile(spark, base))


def histograms(spark, base):
    return profiling.histograms(clean_profile(spark, base), NUMERICAL_COLUMNS)


def value_counts(spark, base):
    clean = clean_profile(spark, base)
    roles = profiling.column_roles(clean)
    cols = ["Education"] + [c for c in profiling.role_columns(roles) if c != "Education"]
    return profiling.value_counts(clean, cols)


def box_stats(spark, base):
    return profiling.box_stats(clean_profile(spark, base), ["Expenses"])


def approx_box_stats(spark, base):
    return profiling.box_stats(clean_profile(spark, base), ["Expenses"], approx=True)


def export_correlation(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Pearson matrix of the nine numeric columns, written with a header and row labels."""
    matrix = profiling.correlation_matrix(clean_profile(spark, base))
    target = output or new_path(spark, "correlation")
    write_delimited(matrix, target)
    return read_delimited(spark, target, matrix.schema)


def response_rate(spark, base):
    return segment_stats.response_rate(clean_profile(spark, base))


def potential_customers(spark, base):
    return segment_stats.potential_customers(clean_profile(spark, base))


def segment_summary(spark, base):
    return segment_stats.segment_summary(clean_profile(spark, base))
