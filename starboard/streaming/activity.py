"""Streaming weekly activity counts and review burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starboard.operators import activity
from starboard.operators.cleaning import clean_reviews, with_valid_date
from starboard.streaming.live_table import UpsertedTable
from starboard.workspace import cached


class WeeklyActivity(UpsertedTable):
    """Weekly review, tip and check-in counts per business, aggregated from three streams."""

    schema = "business_id string, week_start date, reviews bigint, tips bigint, checkins bigint"
    key = ("business_id", "week_start")

    def prepare(
        self, reviews: DataFrame, tips: DataFrame, checkins: DataFrame
    ) -> DataFrame:
        return activity.weekly_activity(clean_reviews(reviews), tips, checkins)

    def read(self) -> DataFrame:
        return self.table.read()


class ReviewBursts(UpsertedTable):
    """Review bursts per business, detected by sessionizing reviews with a 24-hour gap.

    Spark's session windows would need a watermark to emit results. Instead, all sessions are
    stored, including short ones, because a late review can extend any session or merge two.
    """

    schema = (
        "business_id string, first_at timestamp_ntz, last_at timestamp_ntz, "
        "reviews bigint, stars_sum double"
    )
    key = ("business_id", "first_at")

    def prepare(self, reviews: DataFrame) -> DataFrame:
        return with_valid_date(clean_reviews(reviews)).select(
            "business_id", "date", "stars"
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.table.has(batch_label):
            return
        with (
            cached(activity.daily_runs(batch_df)) as incoming_df,
            cached(
                self.table.read(incoming_df.select("business_id").distinct())
            ) as existing_df,
        ):
            merged_df = activity.merge_runs(existing_df.unionByName(incoming_df))
            old_counts_df = existing_df.select(
                *self.key, col("reviews").alias("reviews_before")
            )
            changes_df = (
                merged_df.join(old_counts_df, list(self.key), "full")
                .filter(~col("reviews").eqNullSafe(col("reviews_before")))
                .withColumn("absorbed", col("reviews").isNull())
            )
            self.table.upsert(changes_df, batch_label, removed="absorbed")

    def read(self) -> DataFrame:
        return activity.find_bursts(self.table.read())
