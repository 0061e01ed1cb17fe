"""Feature importance from a principal component analysis.

MLlib's ``PCA`` builds the covariance matrix with a distributed tree
aggregation (a d x d Gramian, independent of the row count) and decomposes it
on the driver.  importance(f) = sum over components of explained-variance
ratio x loading(f)^2, normalised to sum to 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pca_importance(points: DataFrame, names: list[str], components: int = 2) -> DataFrame:
    """(feature, importance) from the ``features`` array column of ``points``."""
    spark = points.sparkSession
    vec = points.select(array_to_vector(F.col("features")).alias("v"))
    k = min(components, len(names))
    model = PCA(k=k, inputCol="v", outputCol="pc").fit(vec)
    loadings = model.pc.toArray()
    ratios = model.explainedVariance.toArray()
    weights = (loadings ** 2 * ratios[None, :]).sum(axis=1)
    total = float(weights.sum())
    imp = weights / total if total > 0 else np.full(len(names), 1.0 / len(names))
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)],
                                 "feature string, importance double")
