"""Queries that return cleaned versions of the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starboard.functions.dates import COMMON_FORMATS, EXPORT_FORMATS
from starboard.operators import cleaning
from starboard.sources.warehouse import Warehouse


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored businesses, filling missing categories with ``Unknown``."""
    return Warehouse(spark, data_dir).businesses()


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews that have all six fields."""
    return Warehouse(spark, data_dir).reviews()


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored users without imputing missing values."""
    return Warehouse(spark, data_dir).users()


def clean_tips(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    any_iso: bool = False,
    formats: Sequence[str] = EXPORT_FORMATS,
) -> DataFrame:
    """Return all stored tips with parsed dates and a flag for parse failures."""
    return cleaning.clean_tips(
        Warehouse(spark, data_dir).table("tips"), strict, any_iso, formats
    )


def normalize_dates(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = COMMON_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Parse review and tip dates as timestamps and report the matching format, if any."""
    warehouse = Warehouse(spark, data_dir)
    reviews, tips = (
        warehouse.table(name).select(lit(name).alias("source"), "business_id", "date")
        for name in ("reviews", "tips")
    )
    dates = cleaning.normalize_dates(reviews.union(tips), formats, strict)
    return dates.select(
        "source", "business_id", "raw_date", "date_format", "date", "bad_date"
    )


def checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits in each stored check-in list."""
    return cleaning.count_checkins(Warehouse(spark, data_dir).table("checkins"))
