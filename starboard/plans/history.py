"""Queries for rating history and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starboard.functions.dates import EXPORT_FORMATS
from starboard.models.forecast import forecast_latest_year
from starboard.operators import history
from starboard.sources.warehouse import Warehouse


def rating_by_year(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Compute mean stars per calendar year for reviews whose date matches one of ``formats``."""
    return history.rating_by_year(
        Warehouse(spark, data_dir).reviews(), formats
    ).orderBy("year")


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating trend in stars per year."""
    return history.rating_trends(Warehouse(spark, data_dir).dated_reviews())


def year_end_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-end snapshots of each business's review features."""
    return history.year_end_history(Warehouse(spark, data_dir).dated_reviews())


def rating_before_each_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a business's point-in-time weighted rating just before each of its reviews."""
    return history.rating_before_each_review(Warehouse(spark, data_dir).dated_reviews())


def next_year_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each business's rating in the latest year from its earlier reviews."""
    return forecast_latest_year(Warehouse(spark, data_dir).dated_reviews())
