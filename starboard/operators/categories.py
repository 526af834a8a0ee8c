"""Per-category reports, computed for all categories at once.

Activity is always aggregated per business before it is joined to the listings and exploded by
category. This prevents skewed tasks, whether from a high-volume business or from a category
that covers half of all listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    hour,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starboard.functions.categories import labels
from starboard.functions.dates import iso_weekday
from starboard.functions.numbers import ranking_key, rescale, zero_if_negligible
from starboard.operators import ratings
from starboard.operators.cleaning import deduplicate_by_id
from starboard.operators.features import penalty_rating
from starboard.operators.histograms import histogram
from starboard.operators.history import yearly_totals
from starboard.operators.ordering import top_n_per_group
from starboard.operators.ranking import SCORE_BINS, TOP_COUNT, top_businesses
from starboard.operators.regression import fit_least_squares
from starboard.operators.skew import scalar
from starboard.workspace import materialize


def explode_categories(listings: DataFrame) -> DataFrame:
    """Explode ``categories`` into one row per ``category``."""
    return listings.withColumn("category", explode(labels("categories"))).drop(
        "categories"
    )


def join_categories(activity: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner join activity to listings and explode by category, splitting each list only once."""
    category_lookup = listings.select(
        "business_id", labels("categories").alias("_labels")
    )
    joined = activity.join(category_lookup, "business_id")
    return joined.withColumn("category", explode("_labels")).drop("_labels")


def summary(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize the business count, review coverage and ratings of each category."""
    totals = listings.join(
        ratings.aggregate_business_totals(reviews), "business_id", "left"
    )
    grouped = explode_categories(totals).groupBy("category")
    return grouped.agg(
        F.count("*").alias("businesses"),
        count_if(col("reviews").isNull()).alias("unreviewed"),
        avg("stars").alias("avg_stars"),
        F.max("review_count").alias("max_review_count"),
        *ratings.merge_totals_exprs(),
    ).select(
        "category",
        "businesses",
        "unreviewed",
        coalesce("reviews", lit(0)).alias("reviews"),
        "avg_stars",
        "max_review_count",
        ratings.weighted_rating(),
    )


def top_rated(
    businesses: DataFrame, reviews: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return each category's top listings by weighted rating, with a per-category ``score``."""
    rating = coalesce("weighted_rating", scalar(businesses, penalty_rating()))
    rated = (
        deduplicate_by_id(businesses, "business_id")
        .join(ratings.compute_weighted_ratings(reviews), "business_id", "left")
        .withColumn("weighted_rating", ranking_key(rating))
    )
    exploded = explode_categories(materialize(rated))
    bounds = exploded.groupBy("category").agg(
        F.min("weighted_rating").alias("low"), F.max("weighted_rating").alias("high")
    )
    score = rescale(col("weighted_rating"), col("low"), col("high")).alias("score")
    output_cols = ("business_id", "name", "stars", "review_count", "weighted_rating")
    top = top_businesses(exploded, "weighted_rating", count, ["category"])
    return top.join(bounds, "category").select("category", "rank", *output_cols, score)


def rating_histograms(
    listings: DataFrame, reviews: DataFrame, bins: int = SCORE_BINS
) -> DataFrame:
    """Build a histogram of the weighted ratings of reviewed listings in each category."""
    rated = join_categories(ratings.compute_weighted_ratings(reviews), listings)
    return histogram(rated, "weighted_rating", bins, ["category"])


def rating_by_year(listings: DataFrame, dated_reviews: DataFrame) -> DataFrame:
    """Compute average stars per category and year, with the year-over-year change."""
    yearly = (
        join_categories(yearly_totals(dated_reviews), listings)
        .groupBy("category", "year")
        .agg(*ratings.merge_totals_exprs())
        .select("category", "year", "reviews", ratings.avg_stars())
    )
    prior_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_change = col("avg_stars") - F.max("avg_stars").over(prior_year_window)
    return yearly.withColumn("stars_change", yoy_change)


def trending(
    listings: DataFrame, dated_reviews: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return each category's top listings by review count growth in the latest year."""
    yearly = materialize(
        yearly_totals(dated_reviews).select(
            "business_id", "year", "reviews", ratings.avg_stars()
        )
    )
    years_ago = col("age")
    growth = (
        yearly.withColumn("age", scalar(yearly, F.max("year")) - col("year"))
        .filter(years_ago <= 1)
        .groupBy("business_id")
        .agg(
            F.sum(when(years_ago == 0, col("reviews")).otherwise(0)).alias(
                "recent_reviews"
            ),
            F.sum(when(years_ago == 1, col("reviews")).otherwise(0)).alias(
                "earlier_reviews"
            ),
            F.max(when(years_ago == 0, col("avg_stars"))).alias("recent_stars"),
        )
        .withColumn("gain", col("recent_reviews") - col("earlier_reviews"))
        .filter(col("gain") > 0)
    )
    order_by = [desc("gain"), desc("recent_reviews"), "business_id"]
    output_cols = (
        "business_id",
        "recent_reviews",
        "earlier_reviews",
        "gain",
        "recent_stars",
    )
    top = top_n_per_group(
        join_categories(growth, listings), order_by, count, ["category"]
    )
    return top.select("category", "rank", *output_cols)


def _yearly_backtest_stats(yearly: DataFrame) -> DataFrame:
    """Pair each business's prior cumulative stats with its reviews in each later active year."""
    window = Window.partitionBy("business_id").orderBy("year")
    rating = F.sum("weighted_stars").over(window) / F.sum("weight_sum").over(window)
    snapshots = yearly.select(
        "business_id",
        col("year").alias("as_of"),
        ranking_key(rating).alias("rating"),
        F.sum("reviews").over(window).alias("earlier_reviews"),
        lead(struct("year", "reviews", "stars_sum")).over(window).alias("next"),
    )
    # Forward-fill to the business's next review year. Distinct years are few enough to collect.
    active_years = lit([year for (year,) in yearly.select("year").distinct().collect()])
    fill_years = F.filter(
        active_years.cast("array<int>"),
        lambda year: (year > col("as_of")) & (year <= coalesce("next.year", year)),
    )
    filled = snapshots.withColumn("year", explode(fill_years))
    return filled.withColumn("then", when(col("year") == col("next.year"), col("next")))


def backtest(
    listings: DataFrame, dated_reviews: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Compare reviews of previously top-rated listings with the rest, per category and year."""
    listings = materialize(listings.select("business_id", "categories"))
    yearly = materialize(
        yearly_totals(dated_reviews).join(listings, "business_id", "left_semi")
    )
    candidates = join_categories(_yearly_backtest_stats(yearly), listings)
    keys = ["category", "year"]
    order_by = [desc("rating"), desc("earlier_reviews"), "business_id"]
    top = top_n_per_group(candidates, order_by, count, keys)

    def build_aggs(prefix: str) -> list[Column]:
        reviews = coalesce(F.sum("then.reviews"), lit(0)).alias(f"{prefix}_reviews")
        return [reviews, zeroifnull(F.sum("then.stars_sum")).alias(f"{prefix}_sum")]

    totals = candidates.groupBy(*keys).agg(
        F.count("*").alias("candidates"), *build_aggs("all")
    )
    rest_reviews = col("all_reviews") - col("top_reviews")
    return totals.join(top.groupBy(*keys).agg(*build_aggs("top")), keys).select(
        *keys,
        "candidates",
        "top_reviews",
        rest_reviews.alias("rest_reviews"),
        try_divide("top_sum", "top_reviews").alias("top_stars"),
        try_divide(col("all_sum") - col("top_sum"), rest_reviews).alias("rest_stars"),
    )


def fit_stars_by_category(listings: DataFrame) -> DataFrame:
    """Fit a linear regression of listing ``stars`` on ``review_count`` for each category."""
    fits = fit_least_squares(
        explode_categories(listings), "review_count", "stars", ["category"]
    )
    coefficients = [
        zero_if_negligible(col(name)).alias(name) for name in ("slope", "intercept")
    ]
    return fits.select("category", "n", *coefficients, "mse")


def busy_hours(listings: DataFrame, visits: DataFrame) -> DataFrame:
    """Count visits per category, weekday and hour, with their ``share`` of the category total."""
    timestamp = col("date")
    hourly = visits.groupBy(
        "business_id",
        iso_weekday(timestamp).alias("weekday"),
        hour(timestamp).alias("hour"),
    ).count()
    counts = (
        join_categories(hourly, listings)
        .groupBy("category", "weekday", "hour")
        .agg(F.sum("count").alias("visits"))
    )
    category_total = F.sum("visits").over(Window.partitionBy("category"))
    return counts.withColumn("share", col("visits") / category_total)
