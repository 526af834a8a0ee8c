"""Tests against hand-calculated results for five example businesses."""

from __future__ import annotations

import math

import pytest

from starboard.functions.categories import matches_category
from starboard.models.persistence import load_model
from starboard.operators.categories import backtest
from starboard.operators.features import FEATURES
from starboard.plans import categories, features, history, lines, ratings, text, users
from starboard.sources.warehouse import Warehouse
from tests import samples
from tests.support import assert_rows, write_warehouse


def _features_by_id(df):
    return {row.business_id: [row[name] for name in FEATURES] for row in df.collect()}


def _approx(*values):
    return pytest.approx(list(values), abs=1e-6)


def test_training_features(spark, example_dir):
    assert _features_by_id(features.training_features(spark, example_dir)) == {
        "b1": _approx(100, 4.333333, 0.5, 2.146667, 1.073333, 1.414214, 7.5, 30, 3.5),
        "b2": _approx(50, 3.6, 0.25, 1.413333, 0.353333, 1.414214, 2, 30, 3.5),
        "b3": _approx(200, 1, 1, -1.186667, -1.186667, 0, 3, 30, 3.5),
        "b4": _approx(10, 1, 0.05, -1.186667, -0.059333, 0, 0, 30, 3.5),
        "b5": _approx(20, 1, 0.1, -1.186667, -0.118667, 0, 0, 30, 3.5),
    }


def test_scoring_features(spark, example_dir):
    assert _features_by_id(features.scoring_features(spark, example_dir)) == {
        "b1": _approx(100, 4.5, 1, 0.7, 0.7, 1.414214, 7.5, 30, 3.5),
        "b2": _approx(50, 3, 0.5, -0.8, -0.4, 1.414214, 2, 30, 3.5),
        "b5": _approx(20, 4.5, 0.2, 0.7, 0.14, 0, 0, 30, 3.5),
    }


def test_yearly_trend(spark, example_dir):
    expected = [(2020, 2, 3.5), (2021, 3, 8 / 3), (2022, 1, 4.0)]
    assert_rows(history.rating_by_year(spark, example_dir), expected)


def test_business_stars_histogram(spark, example_dir):
    bins = ratings.rating_histogram(spark, example_dir).filter("source = 'businesses'")
    assert [row.n for row in bins.orderBy("bin").collect()] == [1, 1, 0, 0, 3]


def test_business_model_is_saved_and_predicts_new_businesses(
    spark, example_dir, tmp_path
):
    fit = lines.stars_on_review_count_fit(
        spark, example_dir, str(tmp_path / "model")
    ).first()
    assert list(fit) == _approx(5, -0.012604, 4.757877)

    input_df = spark.createDataFrame([(76,), (None,)], "review_count bigint")
    predictions = load_model(spark, str(tmp_path / "model")).transform(input_df)
    assert_rows(predictions, [(76, 3.8), (None, None)])


def test_checkin_model_is_the_identity(spark, small_dir, tmp_path):
    lines.checkin_count_fit(spark, small_dir, str(tmp_path / "model"))
    input_df = spark.createDataFrame([(12,)], "checkin_count bigint")
    assert_rows(
        load_model(spark, str(tmp_path / "model")).transform(input_df), [(12, 12.0)]
    )


def test_category_summary(spark, example_dir):
    summary = categories.category_summary(spark, example_dir)
    assert_rows(
        summary.filter("category IN ('restaurants', 'unknown')"),
        [
            ("restaurants", 3, 1, 4, 4.0, 100, 83 / 20),
            ("unknown", 1, 1, 0, 5.0, 10, None),
        ],
    )


def test_reviewer_profiles(spark, example_dir):
    assert_rows(
        users.reviewer_profiles(spark, example_dir),
        [
            ("u1", 10, 4.0, 2, 2, 3.5, 3.5),
            ("u2", 20, 3.0, 2, 2, 2.0, 5.0),
            ("u3", 60, 3.5, 2, 2, 4.0, 2.0),
        ],
    )


def test_keywords(spark, example_dir):
    keywords = text.business_keywords(spark, example_dir).filter("business_id = 'b1'")
    idf = math.log((1 + 4) / (1 + 1))
    assert_rows(
        keywords.select("rank", "term", "score"),
        [(1, "so", 2 * idf), (2, "food", idf), (3, "great", idf)],
    )


def test_top_terms_for_four_star_reviews(spark, example_dir):
    terms = text.top_terms_by_star(spark, example_dir).filter("stars = 4")
    assert_rows(
        terms,
        [(4.0, 1, "ok", 0.5, 1 / 2 - 1 / 6), (4.0, 2, "orphan", 0.5, 1 / 2 - 1 / 6)],
    )


@pytest.fixture(scope="module")
def busier_dir(tmp_path_factory):
    """Write the example tables with synthetic check-ins and four more reviews in the latest year."""
    extra_ratings = [("b1", 1.0), ("b1", 2.0), ("b5", 4.0), ("b2", 5.0)]
    reviews = [
        (n, "r", "u1", *row, "x", "2022-06-01 00:00:00")
        for n, row in enumerate(extra_ratings, 8)
    ]
    monday = "2021-03-01 08:15:00"
    sunday = "2021-03-07 23:59:59"
    checkins = [
        ("b1", f"{monday}, {monday},noon"),
        ("b2", f"{sunday},{monday}"),
        ("b9", monday),
    ]
    tables = {**samples.EXAMPLE, "reviews": samples.EXAMPLE["reviews"] + reviews}
    return write_warehouse(
        tmp_path_factory.mktemp("busier"), **tables, checkins=checkins
    )


def _filter_restaurants(df):
    return df.filter("category = 'restaurants'").drop("category")


def test_trending_businesses(spark, busier_dir):
    trending = _filter_restaurants(categories.trending_businesses(spark, busier_dir))
    assert_rows(trending, [(1, "b1", 2, 1, 1, 1.5), (2, "b5", 1, 0, 1, 4.0)])


def test_checkin_hours_by_category(spark, busier_dir):
    hours = _filter_restaurants(categories.checkin_hours_by_category(spark, busier_dir))
    assert_rows(hours, [(1, 8, 3, 0.75), (7, 23, 1, 0.25)])


def test_backtest_of_top_ranked_business(spark, busier_dir):
    warehouse = Warehouse(spark, busier_dir)
    yearly_results = _filter_restaurants(
        backtest(warehouse.listings(), warehouse.dated_reviews(), count=1)
    )
    assert_rows(yearly_results, [(2021, 2, 1, 1, 3.0, 4.0), (2022, 2, 2, 1, 1.5, 5.0)])
