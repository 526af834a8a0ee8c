"""Queries for the scoring model's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.functions.categories import DEFAULT_CATEGORY, matches_category
from starboard.jobs.training import show_preview
from starboard.operators.features import (
    FEATURES,
    REVIEW_STATISTICS,
    USER_FEATURES,
    category_features,
    correlations,
    enrich_businesses,
    feature_skew,
    preview,
)
from starboard.schemas import BUSINESS
from starboard.sources.warehouse import Warehouse
from starboard.workspace import materialize


def enriched_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add review statistics to each business row, using a penalty rating if it has no reviews."""
    warehouse = Warehouse(spark, data_dir)
    enriched = materialize(
        enrich_businesses(warehouse.businesses(), warehouse.reviews())
    )
    show_preview(enriched, "line_no")
    return enriched.select("line_no", *BUSINESS.names, *REVIEW_STATISTICS)


def preview_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five enriched businesses in ingestion order."""
    warehouse = Warehouse(spark, data_dir)
    return preview(enrich_businesses(warehouse.businesses(), warehouse.reviews()))


def global_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global aggregates added to every feature row during training and scoring."""
    return Warehouse(spark, data_dir).features().scalars()


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine features and the label used to train the scoring model."""
    training = Warehouse(spark, data_dir).features().training()
    return training.select("line_no", "business_id", *FEATURES, "label")


def scoring_features(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the nine scoring-time features for the businesses in a category."""
    scoring = category_features(
        Warehouse(spark, data_dir).core_tables(), matches_category(category)
    )
    return scoring.select("line_no", "business_id", *FEATURES)


def feature_gap_train_vs_score(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Measure the training-serving skew of each feature."""
    return feature_skew(
        Warehouse(spark, data_dir).features(), matches_category(category)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the non-constant training features and label; the features have target leakage."""
    non_constant_features = [name for name in FEATURES if name not in USER_FEATURES]
    return correlations(
        Warehouse(spark, data_dir).features().training(),
        [*non_constant_features, "label"],
    )
