"""Model jobs: the tap model the feature table exists for, its scores and evaluation, the
position-bias fit, offer affinities and user segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carousel_analytics import schemas
from carousel_analytics.operators import models
from carousel_analytics.operators.joins import replicate
from carousel_analytics.plans.features import weighted_features
from carousel_analytics.sources.tables import read_sources


def _compact(spark: SparkSession, tables_dir: str, pivot: str) -> DataFrame:
    return weighted_features(*read_sources(spark, tables_dir, "prints", "taps", "pays"), pivot)


def run_tap_model_coefficients(
    spark: SparkSession, tables_dir: str, train_pivot: str = "2025-04-01"
) -> DataFrame:
    """Unpenalised logistic regression of the tap label on the history measures."""
    coefs = models.fit_tap_model(_compact(spark, tables_dir, train_pivot))
    return models.coefficient_table(spark, coefs)


def run_tap_model_scores(
    spark: SparkSession, tables_dir: str, train_pivot: str = "2025-04-01", score_pivot: str = "2025-04-15"
) -> DataFrame:
    """A later pivot's feature rows scored by the model of an earlier pivot."""
    coefs = models.fit_tap_model(_compact(spark, tables_dir, train_pivot))
    scored = _compact(spark, tables_dir, score_pivot)
    return replicate(scored, "weight").select(
        *schemas.FEATURE_COLUMNS, models.tap_probability(coefs).alias("p_tap")
    )


def run_tap_model_evaluation(
    spark: SparkSession, tables_dir: str, train_pivot: str = "2025-04-01", score_pivot: str = "2025-04-15"
) -> DataFrame:
    """ROC AUC, log loss and base rate of the tap model on a later pivot."""
    coefs = models.fit_tap_model(_compact(spark, tables_dir, train_pivot))
    scored = _compact(spark, tables_dir, score_pivot).withColumn("p_tap", models.tap_probability(coefs))
    return models.evaluate_scores(scored, weight="weight")


def run_position_bias_em(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot examination and offer attractiveness of a position-based tap model."""
    return models.position_bias(*read_sources(spark, tables_dir, "prints", "taps"))


def run_offer_affinity_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top untapped offers per user from an implicit ALS model of tap counts."""
    return models.offer_affinity(*read_sources(spark, tables_dir, "taps", "prints"))


def run_user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segments of users by k-means on their activity."""
    return models.user_segments(*read_sources(spark, tables_dir, "prints", "taps", "pays"))
