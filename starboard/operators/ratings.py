"""Rating statistics, all derived from one set of mergeable totals.

Reviews are aggregated map-side, so text is never shuffled and popular businesses cause no skew.
Totals from separate years, deliveries or micro-batches can be merged into overall totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from starboard.functions.numbers import nan_to_null
from starboard.functions.text import review_weight, text_length

# Maps each totals column to its data type and merge function.
_TOTALS_SPEC = {
    "reviews": ("bigint", F.sum),
    "stars_given": ("bigint", F.sum),
    "stars_sum": ("double", F.sum),
    "stars_squares": ("double", F.sum),
    "stars_low": ("double", F.min),
    "stars_high": ("double", F.max),
    "texts_given": ("bigint", F.sum),
    "length_sum": ("bigint", F.sum),
    "weight_sum": ("bigint", F.sum),
    "weighted_stars": ("double", F.sum),
}

TOTALS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, (data_type, _) in _TOTALS_SPEC.items()
)


def aggregate_review_totals(reviews: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate reviews into mergeable totals per group. Stars and text may be missing."""
    stars = nan_to_null("stars")
    weight = review_weight("text")
    return reviews.groupBy(*group_cols).agg(
        count("*").alias("reviews"),
        count(stars).alias("stars_given"),
        F.sum(stars).alias("stars_sum"),
        F.sum(stars * stars).alias("stars_squares"),
        F.min(stars).alias("stars_low"),
        F.max(stars).alias("stars_high"),
        count("text").alias("texts_given"),
        F.sum(text_length("text")).alias("length_sum"),
        F.sum(weight).alias("weight_sum"),
        F.sum(stars * weight).alias("weighted_stars"),
    )


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that merge several rows of totals into one."""
    return [merge_fn(name).alias(name) for name, (_, merge_fn) in _TOTALS_SPEC.items()]


def running_totals_exprs(window: WindowSpec) -> list[Column]:
    """Return expressions that merge totals over a window frame."""
    return [
        merge_fn(name).over(window).alias(name)
        for name, (_, merge_fn) in _TOTALS_SPEC.items()
    ]


def weighted_rating() -> Column:
    """Return mean stars weighted by text length. Unrated reviews add only to the denominator."""
    weighted_stars = coalesce("weighted_stars", lit(0.0))
    return try_divide(weighted_stars, "weight_sum").alias("weighted_rating")


def avg_stars() -> Column:
    """Return the unweighted mean star rating."""
    return try_divide("stars_sum", "stars_given").alias("avg_stars")


def rating_spread() -> Column:
    """Return the sample standard deviation of stars.

    The result is null for fewer than two ratings, and exactly 0 if all ratings are equal.
    """
    n = col("stars_given").cast("double")
    total = col("stars_sum")
    variance = try_divide(n * col("stars_squares") - total * total, n * (n - 1))
    has_variance = col("stars_low") < col("stars_high")
    stddev = when(has_variance, sqrt(greatest(variance, lit(0.0)))).when(n > 1, 0.0)
    return stddev.alias("std_dev_of_ratings")


def avg_text_length() -> Column:
    """Return the mean length of non-null texts."""
    return try_divide("length_sum", "texts_given").alias("avg_text_length")


def avg_text_length_filled() -> Column:
    """Return the mean text length, treating null text as length 0."""
    total_length = coalesce("length_sum", lit(0))
    return try_divide(total_length, "reviews").alias("avg_text_length_filled")


def review_feature_exprs() -> list[Column]:
    """Return the score model's three review features, with 0 where undefined."""
    return [
        weighted_rating(),
        coalesce(rating_spread(), lit(0.0)).alias("std_dev_of_ratings"),
        coalesce(avg_text_length(), lit(0.0)).alias("review_text_avg_length"),
    ]


def aggregate_business_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate review totals for each non-null ``business_id``."""
    return aggregate_review_totals(
        reviews.filter(col("business_id").isNotNull()), "business_id"
    )


def compute_review_statistics(reviews: DataFrame) -> DataFrame:
    """Compute the weighted rating, rating standard deviation and mean text lengths per business."""
    return aggregate_business_totals(reviews).select(
        "business_id",
        "reviews",
        weighted_rating(),
        rating_spread(),
        avg_text_length(),
        avg_text_length_filled(),
    )


def compute_weighted_ratings(reviews: DataFrame) -> DataFrame:
    """Compute ``weighted_rating`` for each reviewed business."""
    return aggregate_business_totals(reviews).select("business_id", weighted_rating())
