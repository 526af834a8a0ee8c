"""Train and save the score model from a raw export or previously processed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starboard.jobs.folders import Folders
from starboard.jobs.ingest import preprocess
from starboard.models.persistence import save_model
from starboard.models.score import DEFAULT_BOOSTING, Boosting, fit_score_model, predict
from starboard.operators.features import BusinessFeatures, preview
from starboard.schemas import CoreTables

logger = logging.getLogger(__name__)


def show_preview(enriched_df: DataFrame, order_col: str) -> None:
    """Log the first five enriched businesses."""
    rows = preview(enriched_df, order_col).collect()
    logger.info(
        "First enriched businesses:\n%s", "\n".join(str(row.asDict()) for row in rows)
    )


def train(
    spark: SparkSession,
    folders: Folders,
    skip_preprocessing: bool = False,
    boosting: Boosting = DEFAULT_BOOSTING,
    check_fields: bool = True,
) -> DataFrame:
    """Fit and save the score model; return every business with its features and ``prediction``.

    The raw export is first cleaned and written to the processed store. Unless ``check_fields`` is
    False, an export missing a declared field is rejected, leaving the tables and model unchanged.
    With ``skip_preprocessing``, the job reads only the processed store and uses its rows as is.
    """
    if skip_preprocessing:
        tables = folders.store(spark).load_all()
        order_col = "business_id"
    else:
        feeds = preprocess(spark, folders, check_fields=check_fields)
        tables = CoreTables(*(feed.clean() for feed in feeds))
        order_col = "position"
    features = BusinessFeatures(tables)
    show_preview(features.enriched, order_col)

    training_df = features.training()
    model = fit_score_model(training_df, boosting)
    save_model(spark, model, folders.score_model)
    return predict(model, training_df)
