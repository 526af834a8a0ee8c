"""User rating bias and bias-adjusted business ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from starboard.operators import ratings
from starboard.operators.skew import SALT_COLUMN, HotKeys, with_aggregates
from starboard.workspace import materialize, num_partitions_for_rows

_PAIRS_PER_TASK = 25_000


def aggregate_by_user_and_business(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews, including redelivered duplicates, to one row per user and business."""
    totals = ratings.aggregate_review_totals(reviews, "user_id", "business_id")
    return materialize(totals.select("user_id", "business_id", "reviews", "stars_sum"))


def build_rater_profiles(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each user's reported and observed stats, and peer ratings of the same businesses."""
    pairs = with_aggregates(
        aggregate_by_user_and_business(reviews),
        ["business_id"],
        all_reviews=F.sum("reviews"),
        all_stars=F.sum("stars_sum"),
    )
    review_count = col("reviews")
    peer_avg = try_divide(
        col("all_stars") - col("stars_sum"), col("all_reviews") - review_count
    )
    observed_stats = pairs.groupBy("user_id").agg(
        F.sum(review_count).alias("held_count"),
        count("*").alias("businesses"),
        (F.sum("stars_sum") / F.sum(review_count)).alias("held_stars"),
        (
            F.sum(review_count * peer_avg)
            / F.sum(when(peer_avg.isNotNull(), review_count))
        ).alias("peer_stars"),
    )
    reported_stats = profiles.select(
        "user_id",
        col("review_count").alias("stated_count"),
        col("average_stars").alias("stated_stars"),
    )
    return reported_stats.join(observed_stats, "user_id", "left").fillna(
        0, subset=["held_count", "businesses"]
    )


class _PartitionedPairs:
    """Cached user-business pairs, partitioned and sorted by a join key, with hot keys salted.

    Repeated joins then shuffle and sort only the effects side.
    """

    def __init__(self, pairs: DataFrame, key: str):
        self._hot = HotKeys.find(pairs, [key])
        self._on = [key, SALT_COLUMN]
        num_partitions = num_partitions_for_rows(
            pairs.sparkSession, pairs.count(), _PAIRS_PER_TASK
        )
        salted_pairs = self._hot.split(pairs).repartition(num_partitions, *self._on)
        self._pairs = salted_pairs.sortWithinPartitions(*self._on)

    def __enter__(self) -> _PartitionedPairs:
        self._pairs.persist()
        return self

    def __exit__(self, *_) -> None:
        self._pairs.unpersist()

    def with_effects(self, effects: DataFrame) -> DataFrame:
        return self._pairs.join(self._hot.repeat(effects).hint("merge"), self._on)


def compute_bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Model stars as the global mean plus a business effect plus a user effect.

    Each iteration refits the business effects and then the user effects. ``damping`` acts as that
    many zero-effect reviews, shrinking ids with few reviews towards the mean.
    """
    pairs = aggregate_by_user_and_business(reviews)
    global_mean = pairs.agg(F.sum("stars_sum") / F.sum("reviews")).first()[0] or 0.0
    residual = col("stars_sum") - col("reviews") * (global_mean + col("effect"))
    effect = (F.sum(residual) / (F.sum("reviews") + damping)).alias("effect")

    with _PartitionedPairs(pairs, "business_id") as by_business, _PartitionedPairs(
        pairs, "user_id"
    ) as by_user:
        with_user_effects = pairs.withColumn("effect", lit(0.0))
        # Skip the last iteration's user effects, as they would not change any business rating.
        for _ in range(iterations - 1):
            business_effects = with_user_effects.groupBy("business_id").agg(effect)
            user_effects = (
                by_business.with_effects(business_effects)
                .groupBy("user_id")
                .agg(effect)
            )
            with_user_effects = by_user.with_effects(materialize(user_effects))
        return materialize(
            with_user_effects.groupBy("business_id").agg(
                F.sum("reviews").alias("reviews"),
                (F.sum("stars_sum") / F.sum("reviews")).alias("avg_stars"),
                (global_mean + effect).alias("adjusted_rating"),
            )
        )


def count_ratings_by_cluster(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews by user ``cluster`` and stars. Users without a cluster are assigned -1."""
    user_totals = ratings.aggregate_review_totals(reviews, "user_id", "stars")
    return (
        user_totals.join(profiles.select("user_id", "cluster"), "user_id", "left")
        .fillna({"cluster": -1})
        .groupBy("cluster", "stars")
        .agg(count("*").alias("reviewers"), *ratings.merge_totals_exprs())
        .select("cluster", "stars", "reviews", "reviewers", ratings.avg_text_length())
    )
