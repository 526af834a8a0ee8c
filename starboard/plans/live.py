"""Queries that update a streaming table with all available input and return its current state.

When rerun with the same ``folder``, a query resumes from its checkpoint and reads only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.functions.categories import DEFAULT_CATEGORY
from starboard.models.persistence import load_model, save_model
from starboard.models.sentiment import fit_sentiment_model
from starboard.sources.archive import restore_lines
from starboard.sources.warehouse import Warehouse
from starboard.storage import (
    get_current_version,
    get_next_version_path,
    require_current_path,
)
from starboard.streaming.activity import ReviewBursts, WeeklyActivity
from starboard.streaming.edits import EditedRatings
from starboard.streaming.ratings import BusinessRatings, CategoryTopList, MonthlyRatings
from starboard.streaming.raw_reviews import (
    DeduplicatedReviews,
    ReviewSentiment,
    read_line_stream,
)
from starboard.workspace import new_scratch_path


def _stream_exported_review_lines(warehouse: Warehouse, folder: str) -> DataFrame:
    """Stream the archived review file, restoring it once per streaming table."""
    spark = warehouse.spark
    source_dir = f"{folder}/export"
    if not get_current_version(spark, source_dir):
        restore_lines(
            warehouse.export_lines("review"), get_next_version_path(spark, source_dir)
        )
    return read_line_stream(spark, require_current_path(spark, source_dir))


def stream_ingest_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean and deduplicate the stream of exported reviews."""
    table = DeduplicatedReviews(
        spark, folder or new_scratch_path(spark, "review-intake")
    )
    return table.catch_up(
        _stream_exported_review_lines(Warehouse(spark, data_dir), table.folder)
    )


def stream_review_sentiment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the exported review stream with a saved sentiment model trained on stored reviews."""
    warehouse = Warehouse(spark, data_dir)
    folder = folder or new_scratch_path(spark, "sentiment")
    model_path = f"{folder}/model"
    if not get_current_version(spark, model_path):
        save_model(
            spark, fit_sentiment_model(warehouse.reviews_to_tokenize()), model_path
        )
    table = ReviewSentiment(spark, folder, load_model(spark, model_path))
    return table.catch_up(_stream_exported_review_lines(warehouse, folder))


def stream_business_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each business's weighted rating and review features."""
    table = BusinessRatings(
        spark, folder or new_scratch_path(spark, "business-ratings")
    )
    return table.catch_up(Warehouse(spark, data_dir).stream("reviews"))


def stream_ratings_with_edits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update business ratings, treating edited reviews as upserts."""
    table = EditedRatings(spark, folder or new_scratch_path(spark, "edited-ratings"))
    return table.catch_up(Warehouse(spark, data_dir).stream("reviews"))


def stream_monthly_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each calendar month's rating, including late-arriving reviews."""
    table = MonthlyRatings(spark, folder or new_scratch_path(spark, "monthly-ratings"))
    return table.catch_up(Warehouse(spark, data_dir).stream("reviews"))


def stream_category_top_ten(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    category: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Incrementally update a category's ten highest-rated businesses."""
    warehouse = Warehouse(spark, data_dir)
    folder = folder or new_scratch_path(spark, "top-ten")
    table = CategoryTopList(spark, folder, warehouse.listings(), category)
    return table.catch_up(warehouse.stream("reviews"))


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate weekly activity per business from the review, tip and check-in streams."""
    table = WeeklyActivity(spark, folder or new_scratch_path(spark, "weekly-activity"))
    return table.catch_up(
        *map(Warehouse(spark, data_dir).stream, ("reviews", "tips", "checkins"))
    )


def stream_review_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect bursts of three or more reviews per business, using a 24-hour session gap."""
    table = ReviewBursts(spark, folder or new_scratch_path(spark, "review-bursts"))
    return table.catch_up(Warehouse(spark, data_dir).stream("reviews"))
