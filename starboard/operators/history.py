"""Rating history and trends, computed from reviews with a parsed ``date`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from starboard.functions.dates import EXPORT_FORMATS, epoch_seconds
from starboard.functions.numbers import zero_if_negligible
from starboard.functions.text import review_weight
from starboard.operators import ratings
from starboard.operators.cleaning import with_valid_date
from starboard.operators.ordering import running_max, add_prior_sums
from starboard.operators.skew import scalar
from starboard.workspace import materialize

# Inclusive upper bound of each lateness band, in seconds; anything later is "longer".
LATENESS_BANDS = {"on_time": 0, "hour": 3_600, "day": 86_400, "month": 2_592_000}


def yearly_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate review totals by ``business_id`` and ``year``."""
    return ratings.aggregate_review_totals(
        reviews, "business_id", F.year("date").alias("year")
    )


def rating_by_year(
    reviews: DataFrame, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Compute review count and average stars per year, parsing string dates with ``formats``."""
    if dict(reviews.dtypes)["date"] == "string":
        reviews = with_valid_date(reviews, formats)
    grouped = reviews.groupBy(F.year("date").alias("year"))
    return grouped.agg(count("*").alias("reviews"), avg("stars").alias("avg_stars"))


def rating_trends(reviews: DataFrame) -> DataFrame:
    """Compute the slope of stars on year for each business reviewed in two or more years."""
    year = F.year("date")
    slope = zero_if_negligible(regr_slope("stars", year))
    return (
        reviews.groupBy("business_id")
        .agg(
            count("*").alias("reviews"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            slope.alias("stars_per_year"),
        )
        .filter(col("first_year") < col("last_year"))
    )


def year_end_history(reviews: DataFrame) -> DataFrame:
    """Snapshot each business's review features at every year end since its first review."""
    yearly = materialize(yearly_totals(reviews))
    window = Window.partitionBy("business_id").orderBy("year")
    running_totals = yearly.select(
        "business_id",
        col("year").alias("since"),
        (lead("year").over(window) - 1).alias("until"),
        *ratings.running_totals_exprs(window),
    )
    end_year = coalesce("until", scalar(yearly, F.max("year")))
    return running_totals.withColumn("until", end_year).select(
        "business_id",
        explode(sequence("since", "until")).alias("year"),
        "reviews",
        *ratings.review_feature_exprs(),
    )


def rating_before_each_review(reviews: DataFrame) -> DataFrame:
    """Compute the business's point-in-time review count and weighted rating before each review."""
    weight = review_weight("text")
    output_cols = ("line_no", "business_id", "stars")
    metrics = reviews.select(
        *output_cols,
        epoch_seconds(col("date")).alias("second"),
        lit(1).alias("reviews"),
        weight.alias("weight"),
        (col("stars") * weight).alias("weighted_stars"),
    )
    totals = add_prior_sums(
        metrics, "business_id", "second", ["reviews", "weight", "weighted_stars"]
    )
    rating = try_divide("prior_weighted_stars", "prior_weight")
    return totals.select(*output_cols, "prior_reviews", rating.alias("prior_rating"))


def lateness_bands(reviews: DataFrame) -> DataFrame:
    """Count reviews per lateness band, relative to the maximum event time seen on arrival."""
    arrivals = reviews.select("line_no", epoch_seconds(col("date")).alias("second"))
    lateness = col("newest") - col("second")
    bands = [when(lateness <= limit, name) for name, limit in LATENESS_BANDS.items()]
    return (
        running_max(arrivals, "second", "line_no", "newest")
        .groupBy(coalesce(*bands, lit("longer")).alias("band"))
        .agg(count("*").alias("reviews"), F.max(lateness).alias("max_late_seconds"))
    )
