"""Business activity metrics that combine reviews, tips and check-ins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starboard.functions.dates import SECONDS_PER_DAY, epoch_seconds, week_start
from starboard.operators import ratings
from starboard.operators.cleaning import (
    count_checkins,
    explode_checkins,
    with_valid_date,
)

ACTIVITY_KINDS = ("reviews", "tips", "checkins")
MIN_BURST_REVIEWS = 3


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Count the entries across all check-in lists of each business as ``checkin_count``."""
    grouped = count_checkins(checkins).groupBy("business_id")
    return grouped.agg(F.sum("checkin_count").alias("checkin_count"))


def engagement(
    listings: DataFrame, reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Return engagement metrics per listing. Sources are pre-aggregated to avoid join fan-out."""
    review_totals = (
        ratings.aggregate_review_totals(reviews, "business_id", "user_id")
        .groupBy("business_id")
        .agg(count("*").alias("reviewers"), *ratings.merge_totals_exprs())
    )
    tip_counts = tips.groupBy("business_id").agg(count("*").alias("tips"))
    checkin_counts = checkin_totals(checkins).withColumnRenamed(
        "checkin_count", "checkins"
    )
    count_cols = ["reviews", "reviewers", "tips", "checkins"]
    return (
        listings.join(review_totals, "business_id", "left")
        .join(tip_counts, "business_id", "left")
        .join(checkin_counts, "business_id", "left")
        .select("business_id", "name", *count_cols, ratings.weighted_rating())
        .fillna(0, subset=count_cols)
    )


def weekly_activity(
    reviews: DataFrame, tips: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Count events per business and week from batch or streaming inputs with unparsed dates."""
    sources = (
        with_valid_date(reviews),
        with_valid_date(tips),
        explode_checkins(checkins),
    )
    events = [
        df.select("business_id", "date", lit(kind).alias("kind"))
        for kind, df in zip(ACTIVITY_KINDS, sources)
    ]
    return (
        reduce(DataFrame.union, events)
        .filter(col("business_id").isNotNull())
        .groupBy("business_id", week_start(col("date")).alias("week_start"))
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in ACTIVITY_KINDS))
    )


def daily_runs(dated_reviews: DataFrame) -> DataFrame:
    """Aggregate reviews into one run per business and calendar day, spanning under 24 hours."""
    grouped = dated_reviews.groupBy(
        "business_id", col("date").cast("date").alias("day")
    )
    return grouped.agg(
        F.min("date").alias("first_at"),
        F.max("date").alias("last_at"),
        count("*").alias("reviews"),
        F.sum("stars").alias("stars_sum"),
    ).drop("day")


def merge_runs(runs: DataFrame) -> DataFrame:
    """Sessionize each business's runs, merging those that overlap or are at most 24 hours apart.

    Starting from daily runs limits the window to one row per day, regardless of review volume.
    """
    window = Window.partitionBy("business_id").orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = epoch_seconds(col("first_at")) - epoch_seconds(previous_end)
    return (
        runs.withColumn("after_pause", gap_seconds > SECONDS_PER_DAY)
        .withColumn("run", count_if("after_pause").over(window))
        .groupBy("business_id", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reviews").alias("reviews"),
            F.sum("stars_sum").alias("stars_sum"),
        )
        .drop("run")
    )


def find_bursts(runs: DataFrame, min_reviews: int = MIN_BURST_REVIEWS) -> DataFrame:
    """Return the runs that have at least ``min_reviews`` reviews, with their average stars."""
    bursts = runs.filter(col("reviews") >= min_reviews)
    return bursts.withColumn("avg_stars", col("stars_sum") / col("reviews")).drop(
        "stars_sum"
    )
