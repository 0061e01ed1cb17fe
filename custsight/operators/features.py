"""Encoded and standardised feature vectors for segmentation and scoring.

Features are a fixed list of numeric profile columns followed by 0/1 dummies
for each text level except the first in code-point order.  One count per level
gives the levels and all of their scaling statistics.  Levels live in one constant
array a column, so a column with thousands of them is no wider a plan than one
with three.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.columns import NUMERIC_PROFILE_COLUMNS, PROFILE_COLUMNS, TEXT_PROFILE_COLUMNS


@dataclass(frozen=True)
class FeatureSpec:
    """Names and defining values of the encoded features."""
    names: list
    numeric: list
    levels: dict  # text column -> [(level, share of rows), ...] without the first level


def text_levels(df: DataFrame, col: str) -> list[tuple[str, float]]:
    """Sorted non-null levels of ``col``, each with its share of the rows that have one."""
    rows = df.select(col).where(F.col(col).isNotNull()).groupBy(col).count().collect()
    total = sum(r["count"] for r in rows)
    # Python orders str by code point, the order the encoding promises.
    return sorted((r[0], r["count"] / total) for r in rows)


def feature_spec(df: DataFrame, numeric=NUMERIC_PROFILE_COLUMNS,
                 text=TEXT_PROFILE_COLUMNS) -> FeatureSpec:
    levels = {col: text_levels(df, col)[1:] for col in text}
    names = list(numeric) + [f"{c}_{level}" for c in text for level, _ in levels[c]]
    return FeatureSpec(names, list(numeric), levels)


def _constant(values, kind: str) -> Column:
    """A constant column from plain Python values."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def _dummies(spec: FeatureSpec, scaled: bool) -> list[Column]:
    """One array of 0/1 features a text column, optionally centred and scaled."""
    found = []
    for col, levels in spec.levels.items():
        rows = [{"level": level, "p": p, "s": (p * (1 - p)) ** 0.5} for level, p in levels]

        found.append(F.transform(_constant(rows, "array<struct<level:string,p:double,s:double>>"),
                                 _dummy(F.col(col), scaled)))
    return found


def _dummy(value: Column, scaled: bool):
    def feature(level: Column) -> Column:
        own = (value == level["level"]).cast("double")
        return F.coalesce((own - level["p"]) / level["s"], F.lit(0.0)) if scaled else own

    return feature


def _names(spec: FeatureSpec) -> Column:
    return _constant(spec.names, "array<string>").alias("feature_names")


def one_hot_encode(df: DataFrame, spec: FeatureSpec | None = None,
                   keep=None) -> DataFrame:
    """Profile rows plus ``feature_names`` and raw ``features`` (array<double>)."""
    spec = spec or feature_spec(df)
    keep = keep if keep is not None else df.columns
    numeric = F.array(*[F.col(c).cast("double") for c in spec.numeric])
    return df.select(*keep, _names(spec), F.concat(numeric, *_dummies(spec, scaled=False)).alias("features"))


def feature_scaling(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row with mean, population std and whether it is constant, for each numeric feature."""
    aggs = [F.lit(0).alias("_none")]
    for i, c in enumerate(spec.numeric):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}"),
                 (F.min(x) == F.max(x)).alias(f"_k{i}")]
    return df.agg(*aggs)


def standardize_features(df: DataFrame, spec: FeatureSpec | None = None,
                         keep=None, with_names: bool = True, scaling: DataFrame | None = None) -> DataFrame:
    """Profile rows plus ``feature_names`` and standardised ``features``.

    Each feature becomes (x - mean) / population std, or 0 when constant.  ``scaling`` holds the
    numeric features' statistics, by default those of ``df``.  Text levels that ``spec`` doesn't
    have count as none of its levels.
    """
    spec = spec or feature_spec(df)
    keep = keep if keep is not None else df.columns
    scaled = [F.when(F.col(f"_k{i}"), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col(c).cast("double") - F.col(f"_m{i}"), F.col(f"_s{i}")), F.lit(0.0)))
        for i, c in enumerate(spec.numeric)]
    joined = df.crossJoin(F.broadcast(feature_scaling(df, spec) if scaling is None else scaling))
    features = F.concat(F.array(*scaled).cast("array<double>"), *_dummies(spec, scaled=True))
    return joined.select(*keep, *([_names(spec)] if with_names else []), features.alias("features"))


def profile_keep(df: DataFrame):
    """``row_id`` and the profile columns present in ``df``."""
    return [c for c in ["row_id"] + PROFILE_COLUMNS if c in df.columns]
