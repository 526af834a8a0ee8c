"""Tests that the forecast beats the prior-rating baseline without target-year leakage."""

from __future__ import annotations

from pyspark.sql.functions import year

from starboard.models.forecast import forecast_latest_year
from starboard.plans.history import next_year_rating_forecast
from starboard.plans.shared_sql import CLEAN_TABLES
from starboard.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows

ACTUAL_AND_PRIOR = f"""
WITH {CLEAN_TABLES}
SELECT business_id, avg(stars) FILTER (is_latest) AS actual_stars,
       sum(stars * weight) FILTER (NOT is_latest) / sum(weight) FILTER (NOT is_latest)
           AS prior_rating
FROM (SELECT *, year = max(year) OVER () AS is_latest FROM dated)
GROUP BY business_id HAVING bool_or(is_latest) AND NOT bool_and(is_latest)"""


def test_forecast_has_lower_mse_than_prior_rating(spark, large_dir):
    forecast_df = next_year_rating_forecast(spark, large_dir)
    assert_matches_sql(forecast_df.drop("prediction"), large_dir, ACTUAL_AND_PRIOR)
    rows = forecast_df.toPandas()
    mse = (
        rows[["prediction", "prior_rating"]]
        .sub(rows.actual_stars, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.prediction < 0.9 * mse.prior_rating


def test_forecast_falls_back_to_prior_rating_without_training_data(spark, example_dir):
    reviews_df = (
        Warehouse(spark, example_dir).dated_reviews().where(year("date") < 2022)
    )
    assert_rows(
        forecast_latest_year(reviews_df), [("b1", 3.0, 5.0, 5.0), ("b2", 4.0, 2.0, 2.0)]
    )


def test_empty_tables_return_no_rows(spark, empty_dir):
    assert next_year_rating_forecast(spark, empty_dir).collect() == []
