"""Queries that fit the two simple linear regression models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starboard.models.lines import fit_business_model, fit_checkin_model
from starboard.models.persistence import save_model
from starboard.operators.cleaning import count_checkins
from starboard.sources.warehouse import Warehouse


def stars_on_review_count_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save the business model, a linear regression of stars on review count."""
    regression = fit_business_model(Warehouse(spark, data_dir).businesses())
    save_model(spark, regression.model, model_path)
    return regression.summary.select("n", "slope", "intercept")


def checkin_count_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save the check-in model, which regresses each list's visit count on itself."""
    regression = fit_checkin_model(
        count_checkins(Warehouse(spark, data_dir).table("checkins"))
    )
    save_model(spark, regression.model, model_path)
    return regression.summary.select(
        "n", col("mean_feature").alias("mean_count"), "slope", "intercept"
    )
