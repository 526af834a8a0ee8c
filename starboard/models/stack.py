"""Stacked score model built on the business, sentiment, user and check-in base models.

Unlike the plain score model, it never uses the target rating as a feature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from starboard.models.clusters import CLUSTERS, fit_user_model
from starboard.models.lines import fit_business_model, fit_checkin_model
from starboard.models.score import DEFAULT_BOOSTING, Boosting, fit_score_model, predict
from starboard.models.sentiment import (
    DEFAULT_FOREST,
    Forest,
    fit_sentiment_model,
    predict_stars,
)
from starboard.operators import ratings
from starboard.operators.activity import checkin_totals
from starboard.operators.cleaning import count_checkins, deduplicate_by_id
from starboard.operators.ordering import number_rows
from starboard.operators.ranking import best_first
from starboard.operators.skew import skew_lookup_join
from starboard.schemas import CoreTables
from starboard.workspace import run_in_parallel, materialize

CLUSTER_SHARES = tuple(f"cluster_{cluster}_share" for cluster in range(CLUSTERS))
STACK_FEATURES = (
    "stars_from_count",
    "stars_from_text",
    *CLUSTER_SHARES,
    "expected_checkins",
)

_FOLDS = 2


def _predict_out_of_fold(reviews: DataFrame, forest: Forest) -> DataFrame:
    """Predict review stars out of fold, keeping duplicate texts in one fold to avoid leakage."""
    fold_id = pmod(xxhash64("text"), _FOLDS)

    def predict_fold(fold: int) -> DataFrame:
        model = fit_sentiment_model(reviews.filter(fold_id != fold), forest)
        return predict_stars(model, reviews.filter(fold_id == fold))

    return reduce(
        DataFrame.union,
        run_in_parallel(reviews.sparkSession, predict_fold, range(_FOLDS)),
    )


def _review_outputs(reviews: DataFrame, users: DataFrame, forest: Forest) -> DataFrame:
    """Compute each business's weighted rating, text-predicted stars and user cluster shares."""
    business_user_totals = materialize(
        ratings.aggregate_review_totals(
            _predict_out_of_fold(reviews, forest),
            "business_id",
            "user_id",
            "predicted_stars",
        )
    )
    clusters = fit_user_model(users).transform(deduplicate_by_id(users, "user_id"))
    count = col("reviews")
    cluster_shares = [
        (F.sum(when(col("cluster") == cluster, count)) / F.sum(count)).alias(name)
        for cluster, name in enumerate(CLUSTER_SHARES)
    ]
    text_stars = (F.sum(col("predicted_stars") * count) / F.sum(count)).alias(
        "stars_from_text"
    )
    return (
        skew_lookup_join(
            business_user_totals, clusters.select("user_id", "cluster"), "user_id"
        )
        .groupBy("business_id")
        .agg(text_stars, *cluster_shares, *ratings.merge_totals_exprs())
        .select(
            "business_id", "stars_from_text", *CLUSTER_SHARES, ratings.weighted_rating()
        )
    )


def base_outputs(
    tables: CoreTables, checkins: DataFrame, forest: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Return base model outputs per reviewed business, with its weighted rating as ``label``."""
    listings = deduplicate_by_id(tables.businesses, "business_id")
    business_preds = fit_business_model(tables.businesses).model.transform(listings)
    checkin_preds = fit_checkin_model(count_checkins(checkins)).model.transform(
        checkin_totals(checkins)
    )
    return materialize(
        business_preds.withColumnRenamed("prediction", "stars_from_count")
        .join(_review_outputs(tables.reviews, tables.users, forest), "business_id")
        .join(
            checkin_preds.withColumnRenamed("prediction", "expected_checkins"),
            "business_id",
            "left",
        )
        .fillna(0.0, subset=list(STACK_FEATURES))
        .withColumn("label", col("weighted_rating"))
    )


def stacked_ranking(
    outputs: DataFrame, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit the score model on ``base_outputs`` and rank every business by its predicted score."""
    scored = predict(
        fit_score_model(outputs, boosting, STACK_FEATURES), outputs, "stacked_score"
    )
    return number_rows(scored, best_first("stacked_score"), "rank").select(
        "rank",
        "business_id",
        "name",
        *STACK_FEATURES,
        "weighted_rating",
        "stacked_score",
    )
