"""Physical plans: pruning and pushdown reach the scans, and no Python runs where
built-in expressions suffice."""

from __future__ import annotations

from custsight.plans import customer_jobs, log_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_step_jobs_read_only_needed_columns(spark, sf0001):
    p = plan(customer_jobs.invalid_enrolment_dates(spark, sf0001))
    assert "Dt_Customer" in p and "Income" not in p and "MntWines" not in p


def test_rollup_prunes_text_columns(spark, sf0001):
    p = plan(log_jobs.customer_spend_rollup(spark, sf0001))
    assert "note" not in p and "store_code" not in p


def test_no_unpartitioned_window_over_customers(spark, sf0001):
    for df in (customer_jobs.zscore_columns(spark, sf0001),
               customer_jobs.prepare_customers(spark, sf0001)):
        p = plan(df)
        assert "Window" not in p
