"""Save and load fitted models."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from starboard.storage import (
    is_up_to_date,
    mark_committed,
    get_next_version_path,
    write_source_marker,
    require_current_path,
)
from starboard.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, model: PipelineModel, model_dir: str | None = None
) -> str:
    """Save a new model version to ``model_dir`` (default: a new scratch path); return the directory.

    The previous version remains current until the new one is committed.
    """
    model_dir = model_dir or new_scratch_path(spark, "model")
    version_path = get_next_version_path(spark, model_dir)
    model.save(version_path)
    mark_committed(spark, version_path)
    logger.info("Saved the model to %s", version_path)
    return model_dir


def load_or_fit(
    spark: SparkSession,
    model_dir: str,
    source: str,
    fit_fn: Callable[[], PipelineModel],
) -> PipelineModel:
    """Load the model in ``model_dir`` if it was built from ``source``; otherwise fit and save one."""
    if is_up_to_date(spark, model_dir, source):
        logger.info("Reusing the model in %s", model_dir)
        return load_model(spark, model_dir)
    model = fit_fn()
    write_source_marker(spark, save_model(spark, model, model_dir), source)
    return model


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest committed model version."""
    return PipelineModel.load(require_current_path(spark, model_dir))
