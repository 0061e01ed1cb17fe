"""Jobs over the purchase log and the campaign contact log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custsight.operators import campaigns, purchases, retention
from custsight.sources.tables import read_table
from custsight.workspace import materialize


def dedupe_purchases(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The purchase log without resent copies, written as a table."""
    deduped = purchases.dedupe_purchases(read_table(spark, base, "purchases"))
    return materialize(deduped, "purchases-deduped", output)


def customer_spend_rollup(spark: SparkSession, base: str) -> DataFrame:
    return purchases.customer_spend_rollup(read_table(spark, base, "purchases"))


def campaign_acceptance_flags(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.campaign_acceptance_flags(read_table(spark, base, "campaign_contacts"),
                                               read_table(spark, base, "campaigns"))


def campaign_response_rates(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.campaign_response_rates(read_table(spark, base, "campaign_contacts"),
                                             read_table(spark, base, "campaigns"))


def campaign_roi(spark: SparkSession, base: str) -> DataFrame:
    """Cost, revenue, profit and return of each campaign from the contact log."""
    return campaigns.campaign_roi(read_table(spark, base, "campaign_contacts"),
                                  read_table(spark, base, "campaigns"))


def campaign_spend_effect(spark: SparkSession, base: str) -> DataFrame:
    """Spend before and during each campaign, of contacted customers and of all others."""
    return campaigns.campaign_spend_effect(*(read_table(spark, base, name)
                                             for name in ("purchases", "campaign_contacts", "campaigns")))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each enrolment cohort that buys in every later month."""
    return retention.cohort_retention(read_table(spark, base, "customer_records"),
                                      read_table(spark, base, "purchases"))
