"""Results do not depend on row order or partition count."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from custsight.operators import cleaning

values = st.lists(st.integers(min_value=-50, max_value=50), min_size=2, max_size=40)


def _frame(spark, xs, partitions, reverse):
    rows = [(i, float(x)) for i, x in enumerate(xs)]
    if reverse:
        rows = rows[::-1]
    return spark.createDataFrame(rows, "row_id long, Income double").repartition(partitions)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(xs=values, partitions=st.integers(min_value=1, max_value=5), reverse=st.booleans())
def test_outlier_filter_is_layout_independent(spark, xs, partitions, reverse):
    base = sorted(r["row_id"] for r in cleaning.filter_outliers(_frame(spark, xs, 1, False),
                                                                ["Income"]).collect())
    other = sorted(r["row_id"] for r in cleaning.filter_outliers(
        _frame(spark, xs, partitions, reverse), ["Income"]).collect())
    assert base == other
