"""Cleaning stage: hand-computed cases for each step and boundary."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from custsight.errors import InvalidDatesError, MissingColumnsError
from custsight.functions.dates import parse_day_month_year
from custsight.operators import cleaning
from tests.helpers import customers


def test_day_month_year_parsing(spark):
    df = spark.createDataFrame([(s,) for s in ["04-09-2012", "4-9-2012", "31-02-2013", "2012-09-04",
                                              "04-09-12", "15/03/2023", None, "004-09-2012",
                                              " 4-9-2012"]], "s string")
    got = [r[0] for r in df.select(parse_day_month_year("s")).collect()]
    assert got[:2] == [dt.date(2012, 9, 4)] * 2
    assert got[2:] == [None] * 7


def test_missing_columns_are_all_named(spark):
    df = customers(spark, [{}]).drop("Income", "Education")
    with pytest.raises(MissingColumnsError) as err:
        cleaning.prepare_customers(df)
    assert err.value.missing == ["Education", "Income"]


def test_invalid_dates_fail_the_job(spark):
    df = customers(spark, [{"ID": 1, "Dt_Customer": "31-02-2013"}, {"ID": 2, "Dt_Customer": None},
                           {"ID": 3, "Dt_Customer": "2012-09-04"}, {"ID": 4, "Dt_Customer": "04-09-12"},
                           {"ID": 5}])
    with pytest.raises(InvalidDatesError) as err:
        cleaning.prepare_customers(df)
    assert err.value.count == 4
    assert sorted(r.ID for r in spark.read.parquet(err.value.path).collect()) == [1, 2, 3, 4]
    listed = cleaning.invalid_enrolment_dates(df).collect()
    assert sorted(r["ID"] for r in listed) == [1, 2, 3, 4]


def test_tenure_anchor_uses_rows_dropped_later(spark):
    df = customers(spark, [{"ID": 1, "Dt_Customer": "01-06-2014"},
                           {"ID": 2, "Dt_Customer": "11-06-2014", "Income": None}])
    prof = cleaning.select_profile(df).collect()
    days = {r["row_id"]: r["Days_is_client"] for r in prof}
    assert days == {1: 10, 2: 0}
    kept = cleaning.drop_incomplete(cleaning.dedupe_profiles(cleaning.select_profile(df))).collect()
    assert [(r["row_id"], r["Days_is_client"]) for r in kept] == [(1, 10)]


def test_recodes_are_exact_matches(spark):
    df = customers(spark, [{"ID": 1, "Marital_Status": "YOLO", "Education": "2n Cycle"},
                           {"ID": 2, "Marital_Status": "married", "Education": "Other"},
                           {"ID": 3, "Marital_Status": "Together ", "Education": "graduation"}])
    m = {r["ID"]: r["Marital_Status_group"] for r in cleaning.recode_marital_status(df).collect()}
    e = {r["ID"]: r["Education_group"] for r in cleaning.recode_education(df).collect()}
    assert m == {1: "Single", 2: "married", 3: "Together "}
    assert e == {1: "Graduate", 2: "Other", 3: "graduation"}


def test_null_term_makes_total_null_and_row_dropped(spark):
    df = customers(spark, [{"ID": 1, "MntFruits": None}, {"ID": 2}])
    exp = {r["ID"]: r["Expenses"] for r in cleaning.total_expenses(df).collect()}
    assert exp == {1: None, 2: 15}
    kept = cleaning.drop_incomplete(cleaning.select_profile(df)).collect()
    assert [r["row_id"] for r in kept] == [2]


def test_equal_profiles_merge_keeping_smallest_id(spark):
    df = customers(spark, [{"ID": 2, "Kidhome": 0, "Teenhome": 1},
                           {"ID": 1, "Kidhome": 1, "Teenhome": 0}])
    out = cleaning.dedupe_profiles(cleaning.select_profile(df)).collect()
    assert [(r["row_id"], r["Kids"]) for r in out] == [(1, 1)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
@pytest.mark.parametrize("order", [0, 1])
def test_z_of_exactly_three_is_kept(spark, partitions, order):
    values = [0] * 9 + [10]
    if order:
        values = values[::-1]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "row_id long, Income double")
    df = df.repartition(partitions)
    kept = cleaning.filter_outliers(df, ["Income"]).count()
    assert kept == 10
    z = cleaning.zscore_columns(df, ["Income"]).agg(F.max("z_Income")).first()[0]
    assert math.isclose(z, 3.0, rel_tol=1e-12)


def test_z_above_three_is_dropped(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0] * 10 + [11])],
                               "row_id long, Income double")
    assert cleaning.filter_outliers(df, ["Income"]).count() == 10


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_constant_column_flags_nothing(spark, partitions):
    df = spark.range(1000).select(F.col("id").alias("row_id"), F.lit(0.1).alias("Income"))
    df = df.repartition(partitions)
    assert cleaning.filter_outliers(df, ["Income"]).count() == 1000
    z = cleaning.zscore_columns(df, ["Income"]).where(F.col("z_Income").isNotNull()).count()
    assert z == 0


def test_validation_report(spark):
    df = customers(spark, [{"ID": 1, "Response": 0, "Dt_Customer": "01-06-2014"},
                           {"ID": 2, "Response": 0, "Dt_Customer": "02-06-2014"}])
    rows = {r["check"]: (r["observed"], r["ok"]) for r in cleaning.validation_report(df).collect()}
    assert rows == {"columns": ("", True), "rows": ("2", True), "classes": ("1", False),
                    "months": ("1", False)}
    missing = cleaning.validation_report(df.drop("Income", "Education")).collect()
    assert [r["observed"] for r in missing if r["check"] == "columns"] == ["Education,Income"]


def test_odd_rows_fail_on_missing_dates_but_steps_run(spark, data_root):
    import os

    from custsight.sources.tables import read_table
    raw = read_table(spark, os.path.join(data_root, "odd"), "customer_records")
    with pytest.raises(InvalidDatesError):
        cleaning.prepare_customers(raw)
    # The individual steps still run and keep every row.
    n = raw.count()
    assert cleaning.select_profile(raw).count() == n
    assert cleaning.invalid_enrolment_dates(raw).count() >= 1


def test_prepare_customers_counts(spark, sf0001):
    from custsight.plans.customer_jobs import clean_profile
    clean = clean_profile(spark, sf0001)
    n = clean.count()
    assert n > 0
    assert clean.select(*clean.columns[1:]).distinct().count() == n
    assert clean.where(F.col("Income").isNull()).count() == 0
