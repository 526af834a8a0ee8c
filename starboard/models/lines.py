"""Simple linear regression models for businesses and check-ins."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from starboard.functions.numbers import double_sql
from starboard.operators.regression import fit_least_squares
from starboard.workspace import materialize


class LinearFit(NamedTuple):
    """A model that adds ``prediction``, and its summary row from ``fit_least_squares``."""

    model: PipelineModel
    summary: DataFrame


def fit_linear_model(df: DataFrame, feature_col: str, label_col: str) -> LinearFit:
    """Regress ``label_col`` on ``feature_col`` in one pass. Predictions are null if ``df`` is empty."""
    summary = materialize(fit_least_squares(df, feature_col, label_col))
    summary_row = summary.first()
    prediction_sql = f"{double_sql(summary_row.intercept)} + {double_sql(summary_row.slope)} * `{feature_col}`"
    predictor = SQLTransformer(
        statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
    )
    return LinearFit(PipelineModel([predictor]), summary)


def fit_business_model(businesses: DataFrame) -> LinearFit:
    """Fit a model that predicts a business's stars from its review count."""
    return fit_linear_model(businesses, "review_count", "stars")


def fit_checkin_model(checkin_counts: DataFrame) -> LinearFit:
    """Regress the check-in count on itself, which gives the identity unless all counts are equal."""
    return fit_linear_model(checkin_counts, "checkin_count", "checkin_count")
