"""How many customers of each enrolment cohort buy again in later months.

The months in which a customer bought are bits of a number, 64 months each.  The purchase log is so
reduced to a row or two for each buyer before it meets the customer table, however often they buy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.operators.cleaning import enrolment_date

_WORD = 64


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def purchase_months(purchases: DataFrame) -> DataFrame:
    """(customer_id, word, bits): bit i stands for a purchase in month ``64 * word + i``, counted from year 0.

    Rows with a negative amount are returns and don't count.  Resent rows set the same bit again.
    """
    month = _month_number(F.col("purchased_at"))
    bought = purchases.where("amount is null or amount >= 0").select("customer_id", month.alias("month"))
    return (bought.groupBy("customer_id", F.floor(F.col("month") / _WORD).alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, month % {_WORD}))").alias("bits")))


def enrolment_cohorts(customers: DataFrame) -> DataFrame:
    """(ID, cohort): the month of each customer's earliest valid enrolment date."""
    day = enrolment_date(customers, "Dt_Customer")
    return (customers.select("ID", day.alias("day")).where("day is not null").groupBy("ID")
            .agg(F.to_date(F.trunc(F.min("day"), "month")).alias("cohort")))


def cohort_retention(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """(cohort, month, customers, active, rate) for every month of the log from the cohort's own on.

    Months in which nobody of a cohort bought are there with 0.
    """
    cohorts = enrolment_cohorts(customers)
    sizes = cohorts.groupBy("cohort").agg(F.count("ID").alias("customers"))
    span = purchases.agg(*(F.to_date(F.trunc(end("purchased_at"), "month")).alias(name)
                           for end, name in ((F.min, "first"), (F.max, "last"))))
    start = F.greatest("cohort", "first")
    months = F.when(start <= F.col("last"), F.sequence(start, F.col("last"), F.expr("interval 1 month")))
    grid = sizes.crossJoin(F.broadcast(span)).select("cohort", "customers", F.explode(months).alias("month"))
    held = F.filter(F.sequence(F.lit(0), F.lit(_WORD - 1)), lambda i: F.col("bits").bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), i)) != 0)
    active = (cohorts.join(purchase_months(purchases), F.col("ID") == F.col("customer_id"))
              .select("cohort", "word", F.explode(held).alias("bit"))
              .groupBy("cohort", (F.col("word") * _WORD + F.col("bit")).alias("number"))
              .agg(F.count("bit").alias("active")))
    found = grid.withColumn("number", _month_number(F.col("month")).cast("long")).join(
        active, ["cohort", "number"], "left")
    bought = F.coalesce("active", F.lit(0))
    return found.select("cohort", "month", "customers", bought.alias("active"),
                        (bought / F.col("customers")).alias("rate"))
