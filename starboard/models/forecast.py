"""Forecast a business's average stars for a year using only its reviews from prior years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, year, zeroifnull

from starboard.models.score import Boosting, fit_score_model, predict
from starboard.operators import ratings
from starboard.operators.history import yearly_totals
from starboard.workspace import materialize

HISTORY_FEATURES = (
    "prior_reviews",
    "prior_stars",
    "prior_rating",
    "prior_spread",
    "last_stars",
    "years_idle",
)

# Yearly averages often come from one review, so use few trees and large leaves to limit overfitting.
FORECAST_BOOSTING = Boosting(trees=25, depth=3, min_leaf_rows=30)


def build_forecast_dataset(dated_reviews: DataFrame) -> DataFrame:
    """Build ``HISTORY_FEATURES`` and ``actual_stars`` for each business and year after its first."""
    business_window = Window.partitionBy("business_id").orderBy("year")
    history_df = yearly_totals(dated_reviews).select(
        "business_id",
        "year",
        ratings.avg_stars().alias("actual_stars"),
        lag(ratings.avg_stars()).over(business_window).alias("last_stars"),
        (col("year") - lag("year").over(business_window)).alias("years_idle"),
        *ratings.running_totals_exprs(
            business_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    return history_df.filter(col("last_stars").isNotNull()).select(
        "business_id",
        "year",
        "actual_stars",
        "last_stars",
        "years_idle",
        col("reviews").alias("prior_reviews"),
        ratings.avg_stars().alias("prior_stars"),
        ratings.weighted_rating().alias("prior_rating"),
        zeroifnull(ratings.rating_spread()).alias("prior_spread"),
    )


def forecast_latest_year(
    dated_reviews: DataFrame, config: Boosting = FORECAST_BOOSTING
) -> DataFrame:
    """Train on all prior years and return predictions and actuals for the latest year.

    Falls back to ``prior_rating`` when there is no training data.
    """
    features_df = materialize(build_forecast_dataset(dated_reviews))
    latest_year = dated_reviews.agg(F.max(year("date"))).first()[0]
    train_df = features_df.filter(col("year") < latest_year).withColumn(
        "label", col("actual_stars")
    )
    test_df = features_df.filter(col("year") == latest_year)
    if train_df.isEmpty():
        forecast_df = test_df.withColumn("prediction", col("prior_rating"))
    else:
        forecast_df = predict(
            fit_score_model(train_df, config, HISTORY_FEATURES), test_df
        )
    return forecast_df.select(
        "business_id", "actual_stars", "prior_rating", "prediction"
    )
