"""A response model that can be saved and applied to customers it has not seen.

The encoder is fixed when the model is fitted: levels, means and deviations come from the customers
learned from.  So a customer's score depends on their own profile and on nobody else who is scored.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custsight.columns import PROFILE_COLUMNS
from custsight.operators import classify, forest
from custsight.operators.features import FeatureSpec, standardize_features

#: The profile columns that a score is made from.
INPUT_COLUMNS = [c for c in PROFILE_COLUMNS if c not in ("Response", "Dt_Customer")]


class ResponseModel(NamedTuple):
    """Feature levels, their scaling (one row, see feature_scaling) and the forest."""
    spec: FeatureSpec
    scaling: DataFrame
    forest: forest.Forest


def save_model(model: ResponseModel, path: str) -> None:
    """Write the model to the new folder ``path``, which must be shared storage."""
    spec = json.dumps([model.spec.names, model.spec.numeric, model.spec.levels])
    model.scaling.withColumn("spec", F.lit(spec)).write.parquet(f"{path}/encoder")
    forest.save(model.forest, f"{path}/forest")


def load_model(spark: SparkSession, path: str) -> ResponseModel:
    encoder = spark.read.parquet(f"{path}/encoder")
    names, numeric, levels = json.loads(encoder.first()["spec"])
    return ResponseModel(FeatureSpec(names, numeric, levels), encoder.drop("spec"),
                         forest.load(spark, f"{path}/forest"))


def score(profiles: DataFrame, model: ResponseModel) -> DataFrame:
    """``profiles`` with ``Churn_Probability``, the estimate that Response is 1.

    Their own Response may be null.  A text level that the model doesn't know counts as none of its levels.
    """
    points = standardize_features(profiles, model.spec, with_names=False, scaling=model.scaling)
    return classify.score(points, model.forest).drop("features")
