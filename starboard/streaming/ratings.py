"""Streaming ratings per business and per month, and a top-N ranking for a category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starboard.functions.categories import matches_category
from starboard.functions.dates import month_start
from starboard.functions.numbers import ranking_key
from starboard.operators import ratings
from starboard.operators.cleaning import clean_reviews, with_valid_date
from starboard.operators.ranking import TOP_COUNT, top_businesses
from starboard.sources.keyed_table import KeyedTable
from starboard.streaming.live_table import UpsertedTable
from starboard.workspace import stage_as_parquet

_TOP_LIST_SCHEMA = (
    "rank int, business_id string, name string, reviews bigint, weighted_rating double"
)


class BusinessRatings(UpsertedTable):
    """Review features per business. The state holds one row of running totals per business."""

    schema = f"business_id string, {ratings.TOTALS_SCHEMA}"
    key = ("business_id",)

    def prepare(self, reviews: DataFrame) -> DataFrame:
        return ratings.aggregate_business_totals(clean_reviews(reviews))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "business_id", "reviews", *ratings.review_feature_exprs()
        )


class MonthlyRatings(UpsertedTable):
    """Ratings per calendar month, updated no matter how late a review arrives."""

    schema = f"month_start date, {ratings.TOTALS_SCHEMA}"
    key = ("month_start",)

    def prepare(self, reviews: DataFrame) -> DataFrame:
        valid_df = with_valid_date(clean_reviews(reviews))
        return ratings.aggregate_review_totals(
            valid_df, month_start(col("date")).alias("month_start")
        )

    def read(self) -> DataFrame:
        metric_exprs = (ratings.avg_stars(), ratings.weighted_rating())
        return self.table.read().select("month_start", "reviews", *metric_exprs)


class CategoryTopList(BusinessRatings):
    """The top-rated listings in a category.

    Ratings can fall as well as rise, so the ranking is recomputed from the stored totals after
    each batch. Listings are joined after aggregation, so heavily reviewed businesses cause no skew.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame,
        category: str,
        count: int = TOP_COUNT,
    ):
        super().__init__(spark, folder)
        self._candidates = stage_as_parquet(
            listings.filter(matches_category(category)), "candidates"
        )
        self._count = count
        self._top_list = KeyedTable(
            spark, f"{folder}/top_list", _TOP_LIST_SCHEMA, ["rank"], partitions=1
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        super().store(batch_df, batch_label)
        if not self._top_list.has(batch_label):
            ratings_df = self.table.read().select(
                "business_id", "reviews", ratings.weighted_rating()
            )
            candidates_df = self._candidates.join(ratings_df, "business_id")
            top_df = top_businesses(
                candidates_df, ranking_key("weighted_rating"), self._count
            )
            self._top_list.replace(top_df, batch_label)

    def read(self) -> DataFrame:
        return self._top_list.read()
