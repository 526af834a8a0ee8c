"""Queries that train, test and apply the sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starboard.models import sentiment
from starboard.models.evaluation import is_held_out
from starboard.models.persistence import load_or_fit
from starboard.models.sentiment import Forest
from starboard.sources.warehouse import Warehouse


def _model(
    warehouse: Warehouse, model_path: str | None, forest: Forest
) -> PipelineModel:
    """Load the saved sentiment model, or fit one if none matches the reviews and settings."""
    return load_or_fit(
        warehouse.spark,
        model_path or f"{warehouse.results_folder()}/models/sentiment_model",
        f"{warehouse.fingerprint('reviews')} {forest}",
        lambda: sentiment.fit_sentiment_model(warehouse.reviews_to_tokenize(), forest),
    )


def review_star_classifier(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    forest: Forest = Forest(),
) -> DataFrame:
    """Fit and save the sentiment model, and predict every review's stars from its text."""
    warehouse = Warehouse(spark, data_dir)
    model = _model(warehouse, model_path, forest)
    predictions = sentiment.predict_stars(model, warehouse.reviews_to_tokenize())
    return predictions.select("line_no", "review_id", "stars", "predicted_stars")


def review_star_probabilities(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    forest: Forest = Forest(),
) -> DataFrame:
    """Return the predicted probability of each star rating for every review."""
    warehouse = Warehouse(spark, data_dir)
    model = _model(warehouse, model_path, forest)
    probabilities = sentiment.star_probabilities(model, warehouse.reviews_to_tokenize())
    return probabilities.select(
        "line_no", "class_stars", "stars", "probability", "predicted"
    )


def classifier_confusion(
    spark: SparkSession, data_dir: str, forest: Forest = Forest()
) -> DataFrame:
    """Compute the sentiment model's confusion matrix on a 20% holdout set."""
    reviews = Warehouse(spark, data_dir).reviews_to_tokenize()
    train = reviews.filter(~is_held_out())
    test = reviews.filter(is_held_out())
    return sentiment.confusion_matrix(train, test, forest)


def tip_sentiment(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    forest: Forest = Forest(),
) -> DataFrame:
    """Rate businesses from their tips, which have no stars, using the model trained on reviews."""
    warehouse = Warehouse(spark, data_dir)
    return sentiment.rate_by_tips(
        _model(warehouse, model_path, forest), warehouse.table("tips")
    )
