"""Tests for TF-IDF term weights and the sentiment model. Inline sample texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from starboard.models.persistence import load_model
from starboard.models.sentiment import (
    Forest,
    fit_sentiment_model,
    predict_stars,
    sampling_rates,
    star_probabilities,
)
from starboard.operators.terms import Vocabulary, compute_term_weights
from starboard.plans import ingest_sql, live, sentiment
from starboard.plans.shared_sql import CLEAN_TABLES
from starboard.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows, query_duckdb, settings

SMALL_FOREST = Forest(trees=10)
SUBSAMPLED_FOREST = Forest(max_examples=1_500)


def _accuracy_gain_over_baseline(predictions) -> float:
    accuracy = (predictions.stars == predictions.predicted_stars).mean()
    return accuracy - predictions.stars.value_counts(normalize=True).max()


def test_computes_term_weights_for_short_texts(spark):
    texts = spark.createDataFrame(
        enumerate(["Good good food", "bad food", "a !"]), ["n", "text"]
    )
    vocabulary = Vocabulary.fit(texts)
    assert vocabulary.terms == ("bad", "food", "good")
    assert_rows(
        compute_term_weights(texts, vocabulary, "n").withColumn(
            "weight", F.round("weight", 6)
        ),
        [(0, 1, 0.355432), (0, 2, 0.934702), (1, 0, 0.795961), (1, 1, 0.605349)],
    )


def test_vocabulary_cutoff_breaks_ties_by_code_point_order(spark):
    texts = spark.createDataFrame([("𝐚𝐚 ｚｚ éé zz zz ab",)], "text string")
    assert Vocabulary.fit(texts, size=4).terms == ("ab", "zz", "éé", "ｚｚ")


def test_learns_marker_words_for_arbitrary_star_labels(spark):
    markers = {-1.0: "dreadful", 0.5: "poor", 3.0: "fine", 4.5: "good", 100.0: "superb"}
    reviews = [(stars, f"the soup was {word}") for stars, word in markers.items()] * 20
    model = fit_sentiment_model(
        spark.createDataFrame(reviews, ["stars", "text"]), SMALL_FOREST
    )
    new_reviews = [
        (stars, f"The SOUP was {word.upper()}, zzz") for stars, word in markers.items()
    ]
    predictions = predict_stars(
        model, spark.createDataFrame(new_reviews, ["stars", "text"])
    )
    assert_rows(predictions.drop("text"), zip(markers, markers))


@pytest.mark.parametrize(
    "reviews",
    [[(4.0, "one class"), (4.0, "only")], [(4.0, "")] * 30 + [(1.0, "a !")]],
    ids=["one_class", "no_terms"],
)
def test_predicts_majority_class_for_degenerate_training_data(spark, reviews):
    model = fit_sentiment_model(
        spark.createDataFrame(reviews, ["stars", "text"]), SMALL_FOREST
    )
    texts = spark.createDataFrame([("new",), (None,)], "text string")
    assert_rows(predict_stars(model, texts), [("new", 4.0), (None, 4.0)])
    high_confidence_df = star_probabilities(model, texts).where(
        "predicted AND probability > 0.9"
    )
    assert_rows(
        high_confidence_df.select("text", "class_stars"), [("new", 4.0), (None, 4.0)]
    )


def test_saved_classifier_reproduces_predictions_ignoring_case(
    spark, medium_dir, tmp_path
):
    predictions = sentiment.review_star_classifier(
        spark, medium_dir, str(tmp_path / "model")
    )
    expected_sql = f"WITH {CLEAN_TABLES} SELECT line_no, review_id, stars FROM complete"
    assert_matches_sql(predictions.drop("predicted_stars"), medium_dir, expected_sql)
    assert _accuracy_gain_over_baseline(predictions.toPandas()) > 0.2

    uppercase_df = (
        Warehouse(spark, medium_dir).reviews().withColumn("text", upper("text"))
    )
    reloaded_predictions = predict_stars(
        load_model(spark, str(tmp_path / "model")), uppercase_df
    )
    assert_rows(
        reloaded_predictions.select(*predictions.columns), predictions.collect()
    )


def test_forest_is_deterministic_across_input_and_shuffle_partitions(spark, medium_dir):
    reviews = Warehouse(spark, medium_dir).reviews()
    results = []
    for partitions in (1, 4, 8):
        with settings(spark, {"spark.sql.shuffle.partitions": str(5 * partitions)}):
            model = fit_sentiment_model(reviews.repartition(partitions), SMALL_FOREST)
        results.append(
            predict_stars(model, reviews).select("line_no", "predicted_stars").collect()
        )
    assert results[0] == results[1] == results[2]


def test_sampling_rates_keep_small_classes_and_downsample_large_classes():
    assert sampling_rates([10, 1_000, 4_000], 410) == [1.0, 0.2, 0.05]
    assert sampling_rates([10, 1_000], 2_000) == [1.0, 1.0]


def test_fit_raises_when_max_classes_is_exceeded(spark):
    reviews = spark.createDataFrame(
        [(float(n), "text") for n in range(4)], ["stars", "text"]
    )
    with pytest.raises(ValueError, match="max_classes"):
        fit_sentiment_model(reviews, Forest(max_classes=3))


@pytest.mark.parametrize(
    ("tables", "forest"),
    [
        ("small_dir", Forest()),
        ("medium_dir", Forest()),
        ("medium_dir", SUBSAMPLED_FOREST),
    ],
    ids=["small", "medium", "bounded"],
)
def test_probabilities_are_calibrated_and_agree_with_the_classifier(
    spark, request, tables, forest
):
    data_dir = request.getfixturevalue(tables)
    rows = sentiment.review_star_probabilities(
        spark, data_dir, forest=forest
    ).toPandas()
    probs = rows.pivot(
        index=["line_no", "stars"], columns="class_stars", values="probability"
    )
    stars = probs.index.get_level_values("stars").to_numpy()
    one_hot_labels = stars[:, None] == probs.columns.to_numpy()
    assert len(probs) == Warehouse(spark, data_dir).reviews().count()
    assert np.allclose(probs.sum(axis=1), 1) and one_hot_labels.any(axis=1).all()
    assert np.allclose(probs.mean(), one_hot_labels.mean(axis=0), atol=0.05)
    assert ((probs - one_hot_labels) ** 2).sum(
        axis=1
    ).mean() < 0.85 * one_hot_labels.var(axis=0).sum()

    predictions = sentiment.review_star_classifier(
        spark, data_dir, forest=forest
    ).toPandas()
    top_class = rows[rows.predicted].merge(predictions, validate="1:1")
    assert (
        len(top_class) == len(probs)
        and (top_class.class_stars == top_class.predicted_stars).all()
    )
    assert (
        set(top_class.class_stars) == set(rows.stars)
        and _accuracy_gain_over_baseline(top_class) > 0.2
    )


def test_subsampled_model_generalizes_to_unseen_reviews_and_tips(spark, medium_dir):
    matrix = sentiment.classifier_confusion(
        spark, medium_dir, SUBSAMPLED_FOREST
    ).toPandas()
    correct_count = matrix.reviews[matrix.stars == matrix.predicted_stars].sum()
    assert correct_count > 1.4 * matrix.actual_total.max()
    tip_ratings = sentiment.tip_sentiment(
        spark, medium_dir, forest=SUBSAMPLED_FOREST
    ).toPandas()
    joined = tip_ratings.merge(
        query_duckdb(medium_dir, f"WITH {CLEAN_TABLES} FROM rated").df()
    )
    assert joined.avg_predicted_stars.corr(joined.avg_stars) > 0


def test_holdout_accuracy_beats_majority_class_baseline(spark, medium_dir):
    matrix = sentiment.classifier_confusion(spark, medium_dir).toPandas()
    holdout_sql = f"WITH {CLEAN_TABLES} SELECT stars, count(*) FROM complete WHERE line_no % 5 = 0"
    totals = dict(query_duckdb(medium_dir, f"{holdout_sql} GROUP BY stars").fetchall())
    assert len(matrix) == len(totals) ** 2
    assert matrix.groupby("stars").reviews.sum().to_dict() == totals
    assert list(matrix.actual_total) == [totals[stars] for stars in matrix.stars]
    assert matrix.reviews[matrix.stars == matrix.predicted_stars].sum() > 1.5 * max(
        totals.values()
    )


def test_tip_sentiment_correlates_with_review_ratings(spark, medium_dir):
    tip_ratings = sentiment.tip_sentiment(spark, medium_dir)
    counts_sql = """SELECT business_id, count(*) AS tips FROM tips
                WHERE business_id IS NOT NULL AND text IS NOT NULL GROUP BY business_id"""
    assert_matches_sql(tip_ratings.drop("avg_predicted_stars"), medium_dir, counts_sql)
    joined = tip_ratings.toPandas().merge(
        query_duckdb(medium_dir, f"WITH {CLEAN_TABLES} FROM rated").df()
    )
    assert joined.avg_predicted_stars.between(1, 5).all()
    assert joined.avg_predicted_stars.corr(joined.avg_stars) > 0


def test_streaming_classification_is_idempotent_and_beats_baseline(
    spark, medium_dir, tmp_path
):
    for _ in range(2):
        predictions = live.stream_review_sentiment(spark, medium_dir, str(tmp_path))
    expected_sql = (
        f"SELECT review_id, business_id, stars FROM ({ingest_sql.EXPORTED_REVIEWS})"
    )
    assert_matches_sql(predictions.drop("predicted_stars"), medium_dir, expected_sql)
    assert _accuracy_gain_over_baseline(predictions.toPandas()) > 0.15


@pytest.mark.parametrize(
    "query",
    [
        sentiment.review_star_classifier,
        sentiment.review_star_probabilities,
        sentiment.classifier_confusion,
        sentiment.tip_sentiment,
        live.stream_review_sentiment,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
