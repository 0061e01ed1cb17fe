"""Jobs over the clean profile that encode features and fit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custsight.operators import classify, features, profiling, response_model, segment_stats, segmentation
from custsight.operators.cleaning import latest_date, select_profile
from custsight.operators.dbscan import dbscan
from custsight.operators.pca import pca_importance as pca_rank
from custsight.plans.customer_jobs import clean_profile, customers
from custsight.plans.upload_jobs import merge_customer_uploads
from custsight.sources.tables import read_table
from custsight.workspace import materialize, new_path

# Restarts used by the dashboard-style jobs; the sweep keeps the full 10.
RESTARTS = 10


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_profile(spark, base)
    return features.one_hot_encode(clean, keep=features.profile_keep(clean))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_profile(spark, base)
    return features.standardize_features(clean, keep=features.profile_keep(clean))


def segment_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Inertia and silhouette for k = 2..10 on one persisted feature table."""
    points, _ = segmentation.feature_points(clean_profile(spark, base))
    curve, _ = segmentation.sweep(points, restarts=RESTARTS)
    return curve


def segment_customers(spark: SparkSession, base: str, k: int | None = None,
                      output: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Clean profile plus Cluster (k by best silhouette unless given), written out.

    ``columns`` picks the profile columns to segment by, all by default.
    """
    segmented, _, _ = segmentation.segment(clean_profile(spark, base), k, restarts=RESTARTS, columns=columns)
    return materialize(segmented, "segmented", output)


def dbscan_segments(spark: SparkSession, base: str) -> DataFrame:
    return dbscan(clean_profile(spark, base))


def pca_importance(spark: SparkSession, base: str) -> DataFrame:
    points, spec = segmentation.feature_points(clean_profile(spark, base))
    return pca_rank(points, spec.names)


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return classify.holdout_split(clean_profile(spark, base))


def response_points(clean: DataFrame):
    """Clean rows with standardised features excluding Response, plus is_test."""
    from custsight.columns import NUMERIC_PROFILE_COLUMNS
    numeric = [c for c in NUMERIC_PROFILE_COLUMNS if c != "Response"]
    points, spec = segmentation.feature_points(clean, numeric=numeric, persist=False)
    split = segmentation.spread(classify.holdout_split(points))
    return materialize(split, "response-points"), spec


def score_response(clean: DataFrame, **params):
    """(feature rows with is_test and Churn_Probability, holdout report) of a forest trained on the other rows."""
    classify.require_classes(clean)
    points, _ = response_points(clean)
    return score_points(points, **params)


def score_points(points: DataFrame, **params):
    """Train on the non-test rows of ``points``, score all of them and report on the test rows."""
    model = classify.train_forest(points.filter(~F.col("is_test")), **params)
    scored = classify.score(points, model)
    test = scored.filter("is_test").withColumn("prediction", (F.col("Churn_Probability") > 0.5).cast("int"))
    return scored, classify.classification_report(test)


def predict_response(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Score every clean customer; the holdout report is written beside the table."""
    clean = clean_profile(spark, base)
    scored, report = score_response(clean)
    keep = features.profile_keep(clean) + ["is_test"]
    out = materialize(scored.select(*keep, "Churn_Probability"), "scored", output)
    materialize(report, "holdout-report", (output + "_report") if output else None)
    return out


def score_customers(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_profile(spark, base)
    scored, _ = score_response(clean)
    return scored.select(*features.profile_keep(clean), "Churn_Probability")


def response_probability_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Clean customers by predicted response probability, in twenty equal bins."""
    return profiling.histograms(predict_response(spark, base), ["Churn_Probability"]).drop("column")


def segment_response_lift(spark: SparkSession, base: str) -> DataFrame:
    """Response rate of each segment against the overall rate."""
    return segment_stats.response_lift(segment_customers(spark, base))


def score_new_customers(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Score customers known only from uploads and mark those worth contacting in the last campaign.

    The response model is learned from the customer table and saved.  Customers with a
    missing profile value can't be scored; they are written beside the table with the names of the
    missing columns.
    """
    known, clean = customers(spark, base), clean_profile(spark, base)
    classify.require_classes(clean)
    points, spec = response_points(clean)
    forest = classify.train_forest(points.where(~F.col("is_test")))
    folder = new_path(spark, "response-model")
    response_model.save_model(response_model.ResponseModel(spec, features.feature_scaling(clean, spec), forest), folder)
    added = merge_customer_uploads(spark, base).join(known.select("ID").distinct(), "ID", "left_anti")
    # Tenure counts to the day that it counts to for the customers learned from.
    profile = select_profile(added, anchor=latest_date(known).first()[0])
    profile = profile.withColumn("missing", F.array_compact(F.array(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in response_model.INPUT_COLUMNS])))
    profile = materialize(profile, "new-customers")
    target = output or new_path(spark, "new-customers-scored")
    (profile.where("size(missing) > 0").select(F.col("row_id").alias("ID"), "missing")
     .write.mode("overwrite").parquet(target + "_unscored"))
    scored = response_model.score(profile.where("size(missing) = 0"), response_model.load_model(spark, folder))
    offer = read_table(spark, base, "campaigns").orderBy(F.desc("launched_on"), F.desc("campaign_id")).limit(1)
    profit = F.col("Churn_Probability") * F.col("revenue_per_accept") - F.col("cost_per_contact")
    scored = (scored.crossJoin(F.broadcast(offer.select("revenue_per_accept", "cost_per_contact")))
              .select(F.col("row_id").alias("ID"), *response_model.INPUT_COLUMNS, "Churn_Probability",
                      profit.alias("expected_profit"), (profit > 0).alias("contact")))
    return materialize(scored, "new-customers-scored", target)
