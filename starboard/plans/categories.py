"""Queries for category matching and per-category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.functions.categories import DEFAULT_CATEGORY, matches_category
from starboard.operators import categories, matching, sketches
from starboard.operators.cleaning import explode_checkins
from starboard.operators.skew import tiled_join
from starboard.sources.warehouse import Warehouse


def filter_category(
    spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Return the business rows matching a user-supplied category pattern."""
    return Warehouse(spark, data_dir).businesses().filter(matches_category(category))


def match_category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business rows matching each request, and log invalid patterns."""
    warehouse = Warehouse(spark, data_dir)
    requests = warehouse.table("category_requests")
    businesses = warehouse.businesses().select("line_no", "business_id", "categories")
    matches = matching.match_categories(businesses, requests).drop("categories")
    request_matches = tiled_join(matches, matching.with_patterns(requests), "pattern")
    return request_matches.select("request_id", "line_no", "business_id")


def invalid_category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests skipped because their category is not a valid regular expression."""
    return matching.invalid_requests(
        Warehouse(spark, data_dir).table("category_requests")
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, review coverage and ratings of each rankable category."""
    warehouse = Warehouse(spark, data_dir)
    return categories.summary(warehouse.listings(), warehouse.reviews())


def top_ten_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses per category by weighted rating."""
    warehouse = Warehouse(spark, data_dir)
    return categories.top_rated(warehouse.businesses(), warehouse.reviews())


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's start-of-year top ten against its other listings over that year."""
    warehouse = Warehouse(spark, data_dir)
    return categories.backtest(warehouse.listings(), warehouse.dated_reviews())


def trending_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses per category by review volume growth in the latest year."""
    warehouse = Warehouse(spark, data_dir)
    return categories.trending(warehouse.listings(), warehouse.dated_reviews())


def category_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of weighted ratings for each category."""
    warehouse = Warehouse(spark, data_dir)
    return categories.rating_histograms(warehouse.listings(), warehouse.reviews())


def category_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's yearly rating and its year-over-year change."""
    warehouse = Warehouse(spark, data_dir)
    return categories.rating_by_year(warehouse.listings(), warehouse.dated_reviews())


def category_stars_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of stars on review count for each category."""
    return categories.fit_stars_by_category(Warehouse(spark, data_dir).listings())


def checkin_hours_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's check-ins by weekday and hour."""
    warehouse = Warehouse(spark, data_dir)
    return categories.busy_hours(
        warehouse.listings(), explode_checkins(warehouse.table("checkins"))
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct reviewer count, per year and across all years."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_category_audience(
        warehouse.listings(), warehouse.dated_reviews()
    )
