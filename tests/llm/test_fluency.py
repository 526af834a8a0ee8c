"""Tests for the unigram baseline against reference counts, and for context-mixing model invariants."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from starboard.llm import context_mixing, queries
from starboard.llm.context_mixing import ContextMixingModel
from starboard.llm.corpus import FLUENCY_FOLD, Corpus
from starboard.llm.unigrams import UnigramModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    random_text,
    words_of,
)
from tests.support import assert_rows


def expected_unigram_stats(train_texts, texts):
    def tokenize(text):
        return [*words_of(text, lower=True), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for token_counts in ([counts[token] for token in tokenize(text)] for text in texts):
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, score


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return Corpus(spark, medium_dir).table("documents").select("doc_id", "text")


@pytest.fixture(scope="module")
def model(corpus):
    return ContextMixingModel.fit(FLUENCY_FOLD.training(corpus))


def held_out_score(model, corpus):
    return (
        model.transform(corpus.filter(FLUENCY_FOLD.holds_out()))
        .agg(F.sum("score"))
        .first()[0]
    )


@pytest.mark.parametrize("broadcast_words", [0, 40, 10_000])
def test_unigram_scores_match_for_broadcast_lookup_and_join(spark, broadcast_words):
    rng = random.Random(1)
    train_texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 60, "abC") for _ in range(30))]
    texts = [*train_texts, "unseen words", random_text(rng, 100_000, "abc")]
    df = create_documents_df(spark, texts).withColumn("n_known", lit("stale"))
    unigram_model = UnigramModel.fit(create_documents_df(spark, train_texts))
    scored_df = unigram_model.score(df.union(df), broadcast_words=broadcast_words)
    expected = [
        (n, *stats)
        for n, stats in enumerate(expected_unigram_stats(train_texts, texts))
    ]
    stats_df = scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_rows(stats_df, expected * 2)


def test_windows_do_not_cross_document_boundaries():
    windows, offsets = context_mixing._extract_windows(
        pa.array(["Ab", None, "1234567"])
    )
    window_bytes = [
        window.to_bytes(6, "big").lstrip(b"\xfe") for window in windows.tolist()
    ]
    assert offsets.tolist() == [0, 3, 4, 12]
    assert (
        window_bytes[:5] == [b"a", b"ab", b"ab\xff", b"\xff", b"1"]
        and window_bytes[-1] == b"34567\xff"
    )


def test_window_counts_are_merged_across_batches(monkeypatch):
    monkeypatch.setattr(context_mixing, "_SORTED_BYTES", 500)
    texts = pa.array(EDGE_CASE_TEXTS * 2)
    (counts_batch,) = context_mixing._count_windows(pa.record_batch({"text": texts}))
    expected = Counter(context_mixing._extract_windows(texts)[0].tolist())
    assert list(zip(*counts_batch.to_pydict().values())) == sorted(expected.items())


@pytest.mark.parametrize("context", [b" the ", b"\xfe" * 5, b"qzqzq"])
def test_next_byte_probabilities_sum_to_one(spark, model, context):
    first_window = int.from_bytes(context, "big") << 8
    costs = model._costs(
        spark.range(first_window, first_window + 256).toDF("window")
    ).toArrow()["cost"]
    assert np.exp2(-costs.to_numpy()).sum() == pytest.approx(1, abs=1e-4)


def test_online_learning_and_more_training_data_improve_held_out_score(model, corpus):
    untuned_model = replace(model, parameters=context_mixing._initial_parameters())
    smaller_model = ContextMixingModel.fit(
        FLUENCY_FOLD.training(corpus).filter("doc_id % 2 = 0")
    )
    assert smaller_model.counts.count() < model.counts.count()
    best_score = held_out_score(model, corpus)
    assert best_score > held_out_score(
        untuned_model, corpus
    ) and best_score > held_out_score(smaller_model, corpus)


def single_order_model(model, order):
    """Return a copy of the model that predicts using only the counts for the given context order."""
    parameters = np.zeros_like(model.parameters)
    parameters[order * context_mixing._GATES : (order + 1) * context_mixing._GATES] = 1
    return replace(model, parameters=parameters)


def test_unseen_context_has_no_counts_in_large_model(spark):
    # Synthetic text with over 600,000 distinct windows, none of which contains a digit.
    rng = random.Random(3)
    fitted_model = ContextMixingModel.fit(
        create_documents_df(spark, [random_text(rng, 5_000) for _ in range(26)])
    )
    digits = "".join(rng.choices("0123456789", k=1_001))
    short_row, long_row = collect_sorted(
        single_order_model(fitted_model, 5).transform(
            create_documents_df(spark, [digits[0], digits])
        )
    )
    assert (short_row.score - long_row.score) / math.log10(2) == pytest.approx(
        8 * 1_000
    )


@pytest.mark.parametrize("order", context_mixing.ORDERS)
def test_counts_match_reference_across_regions(spark, monkeypatch, order):
    def iter_bits_with_context(text):
        data = b"\xfe" * order + text.encode() + b"\xff"
        for pos in range(order, len(data)):
            bits = f"{data[pos]:08b}"
            yield from (
                (data[pos - order : pos], bits[:n], int(bits[n])) for n in range(8)
            )

    monkeypatch.setattr(context_mixing, "_WINDOWS_PER_REGION", 16)
    train_text = "abracadabra cadabra arcade"
    text = "cadabra abracadabrx"
    counts = Counter(iter_bits_with_context(train_text))
    probabilities = [
        (counts[(*context, bit)] + 0.2)
        / (counts[(*context, 0)] + counts[(*context, 1)] + 0.4)
        for *context, bit in iter_bits_with_context(text)
    ]
    fitted_model = single_order_model(
        ContextMixingModel.fit(create_documents_df(spark, [train_text])), order
    )
    score = fitted_model.transform(create_documents_df(spark, [text])).first().score
    assert score == pytest.approx(sum(map(math.log10, probabilities)), rel=1e-5)


def test_window_costs_match_for_broadcast_lookup_and_join(model, corpus):
    sample_df = corpus.filter("doc_id % 20 = 0")
    expected = collect_sorted(model.transform(sample_df))
    for limit in (0, 5_000):
        assert (
            collect_sorted(model.transform(sample_df, broadcast_windows=limit))
            == expected
        )


def test_real_text_has_fewer_bits_per_byte_than_shuffled_text(spark, model, corpus):
    text = corpus.filter(FLUENCY_FOLD.holds_out() & (length("text") > 999)).first().text
    shuffled = "".join(random.Random(2).sample(text, len(text)))
    real_row, shuffled_row = collect_sorted(
        model.transform(create_documents_df(spark, [text, shuffled]))
    )
    assert (
        real_row.bits_per_byte < 3
        and shuffled_row.bits_per_byte > 2 * real_row.bits_per_byte
    )


def test_fit_is_independent_of_partitioning(model, corpus):
    repartitioned_model = ContextMixingModel.fit(
        FLUENCY_FOLD.training(corpus).repartition(5)
    )
    assert np.array_equal(repartitioned_model.states.value, model.states.value)
    assert repartitioned_model.counts.toArrow().sort_by(
        "window"
    ) == model.counts.toArrow().sort_by("window")
    assert repartitioned_model.parameters == pytest.approx(model.parameters, abs=1e-6)


def test_handles_edge_cases_duplicates_long_texts_and_column_conflict(spark, model):
    texts = [*EDGE_CASE_TEXTS, "the end " * 700_000]
    df = create_documents_df(spark, texts * 2).withColumn("score", lit("stale"))
    rows = collect_sorted(model.transform(df))
    for text, row, duplicate_row in zip(texts, rows, rows[len(texts) :]):
        bits = row.bits_per_byte * (len((text or "").encode()) + 1)
        assert (
            row.score == duplicate_row.score == pytest.approx(-bits * math.log10(2))
            and row.score < 0
        )


def test_models_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    single_row_df = create_documents_df(spark, ["abc"])
    mixing_model = ContextMixingModel.fit(empty_df)
    unigram_model = UnigramModel.fit(empty_df)
    assert mixing_model.transform(single_row_df).first().bits_per_byte == pytest.approx(
        8
    )
    assert_rows(unigram_model.score(single_row_df), [(0, 2, 0, 0, 0.0)])
    assert unigram_model.score(mixing_model.transform(empty_df)).collect() == []


def test_fluency_scores_has_exact_counts_and_outperforms_baseline(spark, large_dir):
    documents = collect_sorted(Corpus(spark, large_dir).table("documents"))
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in documents]
    train_texts = [
        row.text for row, is_held_out in zip(documents, held_out) if not is_held_out
    ]
    expected = expected_unigram_stats(train_texts, [row.text for row in documents])
    rows = collect_sorted(queries.fluency_scores(spark, large_dir))
    assert [row.held_out for row in rows] == held_out
    for row, stats in zip(rows, expected):
        assert row[2:6] == pytest.approx(stats, rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
