"""Tests for the compression-based toxicity classifier, evaluated on unseen texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit, when

from starboard.llm import queries
from starboard.llm.corpus import TOXICITY_FOLD, Corpus
from starboard.llm.toxicity import Training, fit_toxicity_model
from starboard.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    random_text,
)

LABELLED_SCHEMA = "text string, toxic int"

# Made-up insults.
INSULTS = ["zorvatz", "quuxwyt", "vörstruz", "wyxtrus"]


def make_toxic_text(rng, num_words):
    words = random_text(rng, num_words).split() + rng.sample(INSULTS, 3)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [(make_toxic_text(rng, rng.randint(20, 300)), 1) for _ in range(120)]
    rows += [(random_text(rng, rng.randint(20, 300)), 0) for _ in range(700)]
    rows += [(f"harmless {INSULTS[0]} {INSULTS[1]}", 1)] * 300
    return create_small_df(
        spark,
        [*rows, (None, 1), ("", 0), ("unsure", None), ("odd", 7)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(examples)


def collect_predictions(spark, model, texts):
    return [
        row.predicted
        for row in collect_sorted(model.transform(create_documents_df(spark, texts)))
    ]


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts = [make_toxic_text(rng, 150) for _ in range(40)] + [
        random_text(rng, 150) for _ in range(200)
    ]
    assert collect_predictions(spark, model, texts) == [1] * 40 + [0] * 200


def test_detects_toxic_passage_regardless_of_length_case_or_punctuation(spark, model):
    rng = random.Random(3)
    long_text = random_text(rng, 100_000)
    toxic_passage = make_toxic_text(rng, 30)
    texts = [
        long_text,
        f"{long_text} {toxic_passage}",
        toxic_passage.upper().replace(" ", "!!"),
    ]
    assert collect_predictions(spark, model, texts) == [0, 1, 1]


def test_duplicate_examples_do_not_add_benign_words_to_toxic_dictionary(model):
    assert b"harmless" not in model.dictionaries.toxic
    assert all(word.encode() in model.dictionaries.toxic for word in INSULTS)
    assert not any(word.encode() in model.dictionaries.ordinary for word in INSULTS)


def test_fit_is_independent_of_partitioning_and_works_on_small_sample(
    spark, examples, model
):
    assert fit_toxicity_model(examples.repartition(7)) == model
    sampled_model = fit_toxicity_model(
        examples, Training(toxic_bytes=30_000, ordinary_bytes=60_000)
    )
    rng = random.Random(4)
    assert collect_predictions(
        spark, sampled_model, [make_toxic_text(rng, 80), random_text(rng, 80)]
    ) == [1, 0]


def test_handles_edge_cases_duplicates_and_column_conflict(spark, model):
    df = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "score", lit("stale")
    )
    scores = [row.score for row in collect_sorted(model.transform(df))]
    assert all(0 <= score < 0.5 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    )
    assert model.transform(create_documents_df(spark, [])).collect() == []
    assert collect_predictions(spark, model, [None]) == [0]


@pytest.mark.parametrize("rows", [[], [("only kind words", 0)], [("", 0), ("", 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, rows):
    model = fit_toxicity_model(create_small_df(spark, rows, LABELLED_SCHEMA))
    assert collect_predictions(spark, model, [None, "some words"]) == [0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    corpus = Corpus(spark, small_dir)
    flipped_label = when(TOXICITY_FOLD.holds_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    corpus.table("labels").withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.table("documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert Corpus(spark, str(tmp_path)).toxicity_model() == corpus.toxicity_model()


def test_toxicity_scores_meets_held_out_precision_and_recall_targets(spark, large_dir):
    scores_pdf = queries.toxicity_scores(spark, large_dir).toPandas()
    assert (
        scores_pdf.doc_id.is_unique
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        Corpus(spark, large_dir).table("labels").toPandas()
    )
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out_pdf.toxic.sum()
        and true_positives >= 0.95 * held_out_pdf.predicted.sum()
    )
