"""Every job with a fully determined result matches its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from custsight.plans import (
    customer_jobs, forecast_jobs, log_jobs, reference_sql, stream_jobs,
)
from tests.compare import assert_same, duck

MODULES = [customer_jobs, forecast_jobs, log_jobs, stream_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql.REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    expected = duck(reference_sql.REFERENCE_SQL[name], sf001)
    assert_same(job(name)(spark, sf001), expected)


# Jobs that do not require a valid clean profile also run on the table copy
# with nulls, repeated rows and repeated keys.
ODD_SAFE = ["invalid_enrolment_dates", "parse_enrolment_date", "tenure_days", "recode_marital_status",
            "recode_education", "total_kids", "total_expenses", "total_accepted_campaigns",
            "total_purchases", "select_profile_columns", "dedupe_profiles",
            "drop_incomplete_profiles", "zscore_columns", "filter_outliers", "validate_customer_table",
            "dedupe_purchases", "monthly_category_spend", "customer_spend_rollup",
            "campaign_acceptance_flags", "campaign_response_rates", "campaign_roi",
            "campaign_spend_effect", "cohort_retention"]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os
    base = os.path.join(data_root, "odd")
    assert_same(job(name)(spark, base), duck(reference_sql.REFERENCE_SQL[name], base))
