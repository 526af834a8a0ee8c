"""Sentiment model: a random forest that predicts stars from a text's TF-IDF features.

Shallow trees are biased towards majority classes, so minority classes are upweighted. The forest's
averaged votes are also underconfident. A small logistic regression on the votes corrects for both
effects, calibrating the probabilities to the true class distribution.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    posexplode_outer,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from starboard.functions.numbers import double_sql, double_array_sql
from starboard.models.layout import repartition_evenly
from starboard.operators.terms import VOCABULARY_SIZE, Vocabulary
from starboard.schemas import REVIEW
from starboard.workspace import materialize

logger = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 6_000
# Weights are quantized to multiples of 1 / _WEIGHT_STEPS so their sums are exact in any order.
_WEIGHT_STEPS = 1_024


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Every two extra levels of depth roughly double training time.

    The forest is trained on a hash-based stratified sample of up to roughly ``max_examples``
    reviews; Spark ML uses 4 KB per example. The vocabulary is still built from all reviews. More
    than ``max_classes`` distinct star ratings is treated as invalid input and raises ``ValueError``.
    """

    trees: int = 100
    depth: int = 8
    split_candidates: int = 4
    seed: int = 42
    vocabulary_size: int = VOCABULARY_SIZE
    max_examples: int = 200_000
    max_classes: int = 1_000

    def estimator(self) -> RandomForestClassifier:
        """Build the classifier, which expects ``_tfidf``, ``_class`` and ``_weight`` columns."""
        return RandomForestClassifier(
            featuresCol="_tfidf",
            labelCol="_class",
            weightCol="_weight",
            predictionCol="",
            rawPredictionCol="",
            probabilityCol="_votes",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.split_candidates,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )


DEFAULT_FOREST = Forest()


def class_sizes(reviews: DataFrame, max_classes: int) -> dict[float, int]:
    """Return the review count for each star rating, in ascending order of stars."""
    class_counts = reviews.groupBy("stars").count().take(max_classes + 1)
    if len(class_counts) > max_classes:
        raise ValueError(f"stars has more than {max_classes} values; raise max_classes")
    return dict(sorted(class_counts))


def sampling_rates(class_counts: Sequence[int], max_examples: int) -> list[float]:
    """Return sampling rates that keep small classes whole and downsample the rest to equal size."""
    remaining, quota = max_examples, float("inf")
    for i, size in enumerate(sorted(class_counts)):
        if size * (len(class_counts) - i) > remaining:
            quota = remaining / (len(class_counts) - i)
            break
        remaining -= size
    return [min(1.0, quota / size) for size in class_counts]


def _sample_examples(
    reviews: DataFrame, class_counts: dict[float, int], max_examples: int
) -> DataFrame:
    """Sample texts and add ``_class``, ``_weight`` and ``_stands_for`` (reviews represented per row).

    Sampling and partitioning depend only on the data, so the seeded forest is reproducible.
    """

    def lookup_by_class(values: Iterable[float]) -> Column:
        return expr(f"{double_array_sql(values)}[CAST(_class AS INT)]")

    def quantize(weight: Column) -> Column:
        return ceil(weight * _WEIGHT_STEPS) / _WEIGHT_STEPS

    rate = lookup_by_class(sampling_rates(list(class_counts.values()), max_examples))
    row_hash = xxhash64(
        *(name for name in REVIEW.names if name in reviews.columns)
    ).alias("_draw")
    class_index = expr(
        f"array_position({double_array_sql(class_counts)}, stars) - 1"
    ).cast("double")
    hashed_df = reviews.select(row_hash, class_index.alias("_class"), "text")
    sample_df = hashed_df.filter(shiftrightunsigned("_draw", 11) < rate * 2.0**53)
    examples, _ = repartition_evenly(
        sample_df.groupBy(*sample_df.columns).count(), ["_draw"], _EXAMPLES_PER_TASK
    )

    sample_weight = greatest("count", 1 / rate)
    class_weight = lookup_by_class(
        (max(class_counts.values()) / size) ** 0.5 for size in class_counts.values()
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_counts)}}
    weight_cols = {
        "_stands_for": quantize(sample_weight),
        "_weight": quantize(sample_weight * class_weight),
    }
    return examples.withColumns(weight_cols).withMetadata("_class", label_metadata)


def _class_to_stars_transformer(
    classes: Iterable[float], prediction_sql: str
) -> SQLTransformer:
    columns_sql = (
        f"{double_array_sql(classes)} AS _classes, {prediction_sql} AS predicted_stars"
    )
    return SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")


def fit_sentiment_model(
    reviews: DataFrame, config: Forest = DEFAULT_FOREST
) -> PipelineModel:
    """Fit a model predicting ``stars`` from ``text``, including its vocabulary and term weights."""
    class_counts = class_sizes(reviews, config.max_classes)
    if len(class_counts) < 2:
        logger.warning(
            "The reviews have fewer than two stars values; the model is a constant"
        )
        return PipelineModel(
            [
                _class_to_stars_transformer(
                    class_counts, double_sql(next(iter(class_counts), None))
                )
            ]
        )

    tfidf_stages = Vocabulary.fit(reviews, config.vocabulary_size).stages("_tfidf")
    train_df = PipelineModel(tfidf_stages).transform(
        _sample_examples(reviews, class_counts, config.max_examples)
    )
    train_df = materialize(
        train_df.select("_tfidf", "_class", "_weight", "_stands_for")
    )
    forest_model = config.estimator().fit(train_df)
    calibrator = LogisticRegression(
        featuresCol="_votes",
        labelCol="_class",
        weightCol="_stands_for",
        predictionCol="_predicted_class",
        rawPredictionCol="",
        probabilityCol="_probabilities",
        family="multinomial",
        regParam=1e-3,
        tol=1e-4,
    ).fit(materialize(forest_model.transform(train_df).drop("_tfidf")))
    prediction_sql = f"{double_array_sql(class_counts)}[CAST(_predicted_class AS INT)]"
    return PipelineModel(
        [
            *tfidf_stages,
            forest_model,
            calibrator,
            _class_to_stars_transformer(class_counts, prediction_sql),
        ]
    )


def predict_stars(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add ``predicted_stars`` to a batch or streaming DataFrame with a ``text`` column."""
    return model.transform(texts).select(*texts.columns, "predicted_stars")


def star_probabilities(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Explode each text into one row per ``class_stars``, with its ``probability``.

    ``predicted`` flags each text's most probable class, breaking ties by lowest class.
    """
    scored_df = model.transform(texts)
    is_constant = "_probabilities" not in scored_df.columns
    probabilities = (
        array(lit(1.0)) if is_constant else vector_to_array("_probabilities")
    )
    predicted_index = array_position("_chances", array_max("_chances")) - 1
    exploded_classes = posexplode_outer("_classes").alias("_place", "class_stars")
    return (
        scored_df.withColumn("_chances", probabilities)
        .select(*texts.columns, "_chances", exploded_classes)
        .withColumn("probability", col("_chances")[col("_place")])
        .withColumn("predicted", col("_place") == predicted_index)
        .drop("_chances", "_place")
    )


def confusion_matrix(
    train_df: DataFrame, test_df: DataFrame, config: Forest = DEFAULT_FOREST
) -> DataFrame:
    """Fit on ``train_df`` and count ``test_df`` rows by actual and predicted stars, including zeros."""
    predictions = predict_stars(fit_sentiment_model(train_df, config), test_df)
    counts_by_actual = (
        predictions.groupBy("stars", "predicted_stars")
        .count()
        .groupBy("stars")
        .agg(
            F.sum("count").alias("actual_total"),
            map_from_entries(collect_list(struct("predicted_stars", "count"))).alias(
                "cells"
            ),
        )
    )
    exploded_classes = explode(
        expr(double_array_sql(class_sizes(train_df, config.max_classes)))
    )
    cell_count = zeroifnull(try_element_at("cells", col("predicted_stars")))
    return counts_by_actual.withColumn("predicted_stars", exploded_classes).select(
        "stars", "predicted_stars", "actual_total", cell_count.alias("reviews")
    )


def rate_by_tips(model: PipelineModel, tips: DataFrame) -> DataFrame:
    """Return the tip count and average predicted stars for each business."""
    predictions = predict_stars(model, tips.select("business_id", "text").dropna())
    return predictions.groupBy("business_id").agg(
        count("*").alias("tips"), avg("predicted_stars").alias("avg_predicted_stars")
    )
