"""The score model's nine features, computed for training and for scoring.

Training uses a business's weighted review rating as both a feature and the label. Scoring uses
the listing's ``stars`` instead and normalizes its review count within its category.
``feature_skew`` and ``correlations`` measure the resulting training-serving skew and leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from starboard.functions.numbers import ZERO_TOLERANCE
from starboard.operators.ratings import compute_review_statistics
from starboard.operators.skew import (
    skew_lookup_join,
    prefilter_by_keys,
    scalar,
    with_aggregates,
)
from starboard.schemas import CoreTables
from starboard.workspace import materialize

# The score model's inputs, in feature vector order.
FEATURES = (
    "business_review_count",
    "average_business_rating",
    "normalized_review_count",
    "rating_deviation",
    "rating_review_interaction",
    "std_dev_of_ratings",
    "review_text_avg_length",
    "user_review_count",
    "user_average_rating",
)
USER_FEATURES = FEATURES[-2:]
REVIEW_STATISTICS = ("weighted_rating", "std_dev_of_ratings", "review_text_avg_length")

_SAME_FEATURE_TOLERANCE = 1e-9


def penalty_rating() -> Column:
    """Return the fallback rating aggregate for unreviewed businesses: minimum stars minus one."""
    return F.min("stars") - 1


def enrich_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add review statistics to every business row, ignoring reviews with no matching business."""
    joined = skew_lookup_join(
        businesses, compute_review_statistics(reviews), "business_id"
    )
    penalty = scalar(businesses, penalty_rating())
    return joined.select(
        *businesses.columns,
        coalesce("weighted_rating", penalty).alias("weighted_rating"),
        coalesce("std_dev_of_ratings", lit(0.0)).alias("std_dev_of_ratings"),
        coalesce("avg_text_length", lit(0.0)).alias("review_text_avg_length"),
        coalesce("avg_text_length_filled", lit(0.0)).alias("avg_text_length_filled"),
    )


def preview(
    enriched: DataFrame, order_by: str = "line_no", count: int = 5
) -> DataFrame:
    """Return the first ``count`` enriched businesses for spot-checking the join."""
    output_cols = ("business_id", "stars", "review_count", *REVIEW_STATISTICS)
    return enriched.orderBy(order_by).limit(count).select(*output_cols)


class BusinessFeatures:
    """Builds feature tables from a set of cleaned tables, scanning the reviews only once."""

    def __init__(self, tables: CoreTables):
        self.enriched = materialize(
            enrich_businesses(tables.businesses, tables.reviews)
        )
        self._user_means = tables.users.agg(
            avg("review_count"), avg("average_stars")
        ).first()
        self._whole = self.scalars().first()

    def scalars(self) -> DataFrame:
        """Return a single row of the global statistics shared by all feature rows."""
        return self.enriched.agg(
            penalty_rating().alias("penalty_rating"),
            avg("stars").alias("mean_stars"),
            F.max("review_count").alias("max_review_count"),
            avg("weighted_rating").alias("mean_weighted_rating"),
        ).withColumns(dict(zip(USER_FEATURES, map(_double_literal, self._user_means))))

    def training(self) -> DataFrame:
        """Return every business row with its training features and ``label``."""
        labelled = self.enriched.withColumn("label", col("weighted_rating"))
        return labelled.withColumns(
            self._features(
                rating=col("weighted_rating"),
                mean_rating=_double_literal(self._whole.mean_weighted_rating),
                peak_count=_double_literal(self._whole.max_review_count),
                text_length=col("review_text_avg_length"),
            )
        )

    def scoring(self, category_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add scoring features to ``category_df``, the rows of ``enriched`` in one category.

        If ``by`` is given, each group is treated as a separate category.
        """
        features = self._features(
            rating=col("stars"),
            mean_rating=_double_literal(self._whole.mean_stars),
            peak_count=col("_peak"),
            text_length=col("avg_text_length_filled"),
        )
        with_max_count = with_aggregates(category_df, by, _peak=F.max("review_count"))
        return with_max_count.withColumns(features).drop("_peak")

    def _features(
        self,
        rating: Column,
        mean_rating: Column,
        peak_count: Column,
        text_length: Column,
    ) -> dict[str, Column]:
        count = col("review_count").cast("double")
        ratio = try_divide(count, peak_count)
        deviation = rating - mean_rating
        stddev = col("std_dev_of_ratings")
        user_means = map(_double_literal, self._user_means)
        exprs = (
            count,
            rating,
            ratio,
            deviation,
            deviation * ratio,
            stddev,
            text_length,
            *user_means,
        )
        # Adding 0.0 normalizes any -0.0 from the multiplication to 0.0.
        return {
            name: coalesce(expr + 0.0, lit(0.0)) for name, expr in zip(FEATURES, exprs)
        }


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


def category_features(tables: CoreTables, predicate: Column) -> DataFrame:
    """Compute scoring features for one category, prefiltering reviews to aggregate less data."""
    reviews = prefilter_by_keys(
        tables.reviews, tables.businesses.filter(predicate), "business_id"
    )
    features = BusinessFeatures(tables._replace(reviews=reviews))
    return features.scoring(features.enriched.filter(predicate))


def feature_skew(features: BusinessFeatures, predicate: Column) -> DataFrame:
    """Measure training-serving skew per feature for the businesses matching ``predicate``."""
    training_df = (
        features.training().filter(predicate).withColumn("_trained", struct(*FEATURES))
    )
    pairs = [
        struct(
            lit(name).alias("feature"),
            col("_trained")[name].alias("training"),
            col(name).alias("scoring"),
        )
        for name in FEATURES
    ]
    abs_diff = F.abs(col("training") - col("scoring"))
    differs = abs_diff > _SAME_FEATURE_TOLERANCE
    return (
        features.scoring(training_df)
        .select(inline(array(*pairs)))
        .groupBy("feature")
        .agg(
            F.count("*").alias("businesses"),
            avg("training").alias("mean_training"),
            avg("scoring").alias("mean_scoring"),
            avg(when(differs, abs_diff).otherwise(0.0)).alias("mean_abs_gap"),
            count_if(differs).alias("differing"),
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The result is null if either column is constant within floating-point tolerance.
    """
    pairs = ", ".join(
        f"'{a}', '{b}', `{a}`, `{b}`" for a, b in combinations(sorted(columns), 2)
    )
    num_pairs = len(columns) * (len(columns) - 1) // 2
    # An all-null row makes every pair appear even for empty input, without affecting the results.
    null_row = df.sparkSession.range(1).select(
        *(_double_literal(None).alias(c) for c in columns)
    )
    unpivoted = (
        df.select(*columns)
        .union(null_row)
        .selectExpr(f"stack({num_pairs}, {pairs}) AS (column_a, column_b, a, b)")
    )
    a = when(col("b").isNotNull(), col("a"))
    b = when(col("a").isNotNull(), col("b"))
    both_vary = least(F.max(a) - F.min(a), F.max(b) - F.min(b)) > ZERO_TOLERANCE
    correlation = try_divide(covar_pop(a, b), sqrt(covar_pop(a, a) * covar_pop(b, b)))
    return unpivoted.groupBy("column_a", "column_b").agg(
        F.count(a).alias("n"), when(both_vary, correlation).alias("correlation")
    )
