"""Queries on business ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starboard.functions.text import text_length
from starboard.operators import activity, raters, ratings, sketches
from starboard.operators.histograms import histogram, quantiles
from starboard.sources.warehouse import Warehouse


def business_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-business weighted rating, standard deviation and text length from raw reviews."""
    return ratings.compute_review_statistics(
        Warehouse(spark, data_dir).table("reviews")
    )


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Build histograms of review ratings and reported business ratings."""
    warehouse = Warehouse(spark, data_dir)
    reviews = warehouse.reviews().select(lit("reviews").alias("source"), "stars")
    businesses = warehouse.businesses().select(
        lit("businesses").alias("source"), "stars"
    )
    return histogram(reviews.union(businesses), "stars", bins, ["source"])


def business_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, tips and check-ins into one row per business."""
    warehouse = Warehouse(spark, data_dir)
    tips = warehouse.table("tips")
    checkins = warehouse.table("checkins")
    return activity.engagement(
        warehouse.listings(), warehouse.reviews(), tips, checkins
    )


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings adjusted for each reviewer's rating bias."""
    return raters.compute_bias_adjusted_ratings(Warehouse(spark, data_dir).reviews())


def approx_rating_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reviewed business's rating percentile across all categories."""
    weighted_ratings = ratings.compute_weighted_ratings(
        Warehouse(spark, data_dir).reviews()
    )
    return sketches.with_percentile(weighted_ratings, "weighted_rating")


def approx_text_length_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate review length quantiles per rating to show which ratings the weighting favours."""
    lengths = (
        Warehouse(spark, data_dir)
        .reviews()
        .withColumn("text_length", text_length("text"))
    )
    return quantiles(lengths, "text_length", percents, ["stars"]).withColumnRenamed(
        "n", "reviews"
    )
