"""Monthly spend series and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custsight.operators import forecast as fc
from custsight.operators.purchases import monthly_category_spend as category_spend
from custsight.plans.customer_jobs import clean_profile
from custsight.sources.tables import read_table
from custsight.workspace import materialize, new_path


def monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    return fc.monthly_totals(clean_profile(spark, base))


def monthly_totals_by_education(spark: SparkSession, base: str) -> DataFrame:
    return fc.monthly_totals(clean_profile(spark, base), keys=["Education"],
                             count_col="customers")


def future_dates(spark: SparkSession, base: str) -> DataFrame:
    return fc.future_dates(monthly_totals(spark, base))


def linear_spend_forecast(spark: SparkSession, base: str) -> DataFrame:
    series = materialize(monthly_totals(spark, base), "monthly")
    fc.require_history(series)
    return fc.linear_forecast(series)


def actual_vs_forecast(spark: SparkSession, base: str) -> DataFrame:
    series = materialize(monthly_totals(spark, base), "monthly")
    fc.require_history(series)
    return fc.actual_vs_forecast(series, fc.linear_forecast(series))


def forecast_tail(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_tail(linear_spend_forecast(spark, base))


def forecast_endpoint(spark: SparkSession, base: str) -> DataFrame:
    return fc.forecast_endpoint(linear_spend_forecast(spark, base))


def forecast_spend(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Trend x seasonality forecast of enrolment-cohort spend, written out."""
    series = materialize(monthly_totals(spark, base), "monthly")
    fc.require_history(series)
    return materialize(fc.trend_forecast(series), "forecast", output)


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Error and band coverage of the spend forecast on the last six months of history."""
    return materialize(fc.forecast_accuracy(materialize(monthly_totals(spark, base), "monthly")), "accuracy")


def _keyed_forecast(series: DataFrame, keys, value_type: str, name: str,
                    output: str | None) -> DataFrame:
    series = materialize(series, name + "-series")
    short = fc.short_history(series, keys)
    # Side report: keys with too little history to forecast.
    short.write.mode("overwrite").parquet((output + "_short") if output else new_path(
        series.sparkSession, name + "-short-history"))
    return materialize(fc.trend_forecast(series, keys, value_type=value_type), name, output)


def forecast_spend_by_education(spark: SparkSession, base: str,
                                output: str | None = None) -> DataFrame:
    series = fc.monthly_totals(clean_profile(spark, base), keys=["Education"])
    return _keyed_forecast(series, ["Education"], "bigint", "forecast-education", output)


def monthly_category_spend(spark: SparkSession, base: str) -> DataFrame:
    return category_spend(read_table(spark, base, "purchases"))


def forecast_category_spend(spark: SparkSession, base: str,
                            output: str | None = None) -> DataFrame:
    series = monthly_category_spend(spark, base).selectExpr("category", "ds", "amount AS y")
    return _keyed_forecast(series, ["category"], "double", "forecast-category", output)
