"""Evaluate and tune the score model on held-out businesses.

The label is also a training feature, so target leakage makes errors on training features
optimistic. ``serving_prediction`` shows the error with the features available at ranking time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, var_pop

from starboard.models.score import DEFAULT_BOOSTING, Boosting, fit_score_model, predict
from starboard.operators.features import BusinessFeatures
from starboard.operators.skew import scalar
from starboard.workspace import run_in_parallel, create_small_df

_CURVE_SCHEMA = (
    "trees int, train_rows bigint, test_rows bigint, "
    "baseline_mse double, train_mse double, test_mse double"
)
_TRIALS_SCHEMA = "depth int, fold int, test_rows bigint, baseline_mse double, mse double, chosen boolean"


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of rows held out as the test set."""
    return col("line_no") % 5 == 0


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter(col("label").isNotNull())


def _mse(prediction: Column | float) -> Column:
    return avg(F.pow(col("label") - prediction, 2))


def holdout_predictions(
    features: BusinessFeatures, config: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Predict each held-out business twice: from training features and from scoring features."""
    features_df = features.training()
    train_df = features_df.filter(~is_held_out())
    model = fit_score_model(train_df, config)
    predictions = predict(
        model, features.scoring(predict(model, features_df)), "serving_prediction"
    )
    return (
        _filter_labelled(predictions)
        .withColumn("baseline", scalar(train_df, avg("label")))
        .filter(is_held_out() & col("baseline").isNotNull())
        .select(
            "line_no",
            "business_id",
            "label",
            "baseline",
            "prediction",
            "serving_prediction",
        )
    )


def holdout_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of ``holdout_predictions``."""
    prediction_cols = ("baseline", "prediction", "serving_prediction")
    mse_exprs = [_mse(col(name)).alias(f"{name}_mse") for name in prediction_cols]
    return predictions.agg(count("*").alias("test_rows"), *mse_exprs)


def error_curve(
    features_df: DataFrame, config: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Return one model's train and test MSE at each boosting iteration, in one pass per split."""
    spark = features_df.sparkSession
    labelled_df = _filter_labelled(features_df)
    train_df = labelled_df.filter(~is_held_out())
    test_df = labelled_df.filter(is_held_out())
    train_rows, baseline_mse = train_df.agg(count("*"), var_pop("label")).first()
    if train_rows == 0:
        return create_small_df(spark, [], _CURVE_SCHEMA)
    assembler, gbt_model = fit_score_model(train_df, config).stages

    def evaluate_split(split_df: DataFrame) -> list[float]:
        examples = assembler.transform(split_df).withColumn("count", lit(1))
        return list(gbt_model.evaluateEachIteration(examples, "squared"))

    test_rows = test_df.count()
    curves = zip(
        evaluate_split(train_df),
        evaluate_split(test_df) if test_rows else [None] * config.trees,
    )
    rows = [
        (n_trees, train_rows, test_rows, baseline_mse, *mses)
        for n_trees, mses in enumerate(curves, 1)
    ]
    return create_small_df(spark, rows, _CURVE_SCHEMA)


class _Trial(NamedTuple):
    depth: int
    fold: int
    test_rows: int
    baseline_mse: float
    mse: float


def tune_depth(
    features_df: DataFrame,
    depths: Sequence[int] = (2, 3, 5),
    n_folds: int = 3,
    config: Boosting = DEFAULT_BOOSTING,
) -> tuple[DataFrame, PipelineModel]:
    """Cross-validate the tree depth; return the trials and the best model refitted on all rows."""
    spark = features_df.sparkSession
    labelled_df = _filter_labelled(features_df)
    fold_expr = pmod("line_no", n_folds)
    non_empty_folds = sorted(
        row[0] for row in labelled_df.select(fold_expr).distinct().collect()
    )

    def run_trial(params: tuple[int, int]) -> _Trial:
        depth, fold = params
        train_df = labelled_df.filter(fold_expr != fold)
        model = fit_score_model(train_df, replace(config, depth=depth))
        baseline = train_df.agg(avg("label")).first()[0]
        predictions = predict(model, labelled_df.filter(fold_expr == fold))
        metrics = predictions.agg(count("*"), _mse(baseline), _mse(col("prediction")))
        return _Trial(depth, fold, *metrics.first())

    grid = [
        (depth, fold)
        for depth in depths
        for fold in non_empty_folds
        if len(non_empty_folds) > 1
    ]
    trials = run_in_parallel(spark, run_trial, grid)
    best_depth = min(
        sorted({trial.depth for trial in trials}),
        key=lambda depth: fmean(trial.mse for trial in trials if trial.depth == depth),
        default=config.depth,
    )
    trials_df = create_small_df(
        spark, [(*trial, trial.depth == best_depth) for trial in trials], _TRIALS_SCHEMA
    )
    return trials_df, fit_score_model(labelled_df, replace(config, depth=best_depth))
