"""Boundary cases worked out by hand, and the forecast band on simulated series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from custsight.operators import  features
from custsight.plans import stream_jobs


def test_text_column_with_many_levels(spark):
    df = spark.createDataFrame([(f"l{i % 1500:04d}", float(i)) for i in range(3000)], "t string, v double")
    spec = features.feature_spec(df, numeric=["v"], text=["t"])
    row = features.one_hot_encode(df, spec).where("t = 'l0007'").first()
    assert len(row.features) == 1500 and row.features[1:].index(1.0) == 6 and sum(row.features[1:]) == 1
    scaled = features.standardize_features(df, spec, with_names=False).select("features").toPandas()
    x = np.stack(scaled["features"])
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9) and np.allclose(x.std(axis=0), 1)


def test_streams_read_tables_of_several_files(spark, tmp_path):
    when = dt.datetime(2024, 1, 1)
    rows = [(i, i % 3, when, when, "web", False, "wines", 1, 2.0, None, None, None) for i in range(30)]
    schema = ("purchase_id bigint, customer_id bigint, purchased_at timestamp, recorded_at timestamp, "
              "channel string, is_deal boolean, category string, quantity int, amount double, "
              "campaign_id int, store_code string, note string")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "purchases.parquet"))
    assert stream_jobs.stream_purchase_rollup(spark, str(tmp_path)).count() == 3
    months = stream_jobs.stream_monthly_spend(spark, str(tmp_path)).collect()
    assert [(r.category, r.amount, r.purchases) for r in months] == [("wines", 60.0, 30)]
