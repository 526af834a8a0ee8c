"""Tests for the repetition rules, using brute-force n-gram counts as the reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starboard.llm import queries
from starboard.llm.repetition import (
    RepetitionRules,
    check_repetition,
    lcp_array,
    suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    get_physical_plan,
    random_text,
    words_of,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def repeated_ngram_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(width)
    }


def expected_base_metrics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_repeated = len(repeated_ngram_positions(words, 3))
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len({*lines}),
        num_repeated,
        failed,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order, levels = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for left, right, prefix_length in zip(order, order[1:], lcp_array(order, levels)):
        assert symbols[left:][:prefix_length] == symbols[right:][:prefix_length]
        assert symbols[left + prefix_length] != symbols[right + prefix_length]


def test_metrics_match_reference_on_edge_case_random_and_duplicate_texts(spark):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices("aab  \n", k=rng.randrange(400))) for _ in range(150)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *EDGE_CASE_TEXTS]
    rules = RepetitionRules(min_repeat=4, max_covered_fraction=0.1, max_repeat=4)
    df = create_documents_df(spark, texts).withColumn("kept", lit("stale"))
    for text, row in zip(
        texts, collect_sorted(check_repetition(df, rules)), strict=True
    ):
        words = words_of(text)
        longest_repeat = row.longest_repeat
        covered_positions = repeated_ngram_positions(words, 4)
        assert tuple(row[name] for name in BASE_COLUMNS) == expected_base_metrics(text)
        assert [n for span in row.repeated_spans for n in range(*span)] == sorted(
            covered_positions
        )
        assert row.covered_fraction == len(covered_positions) / max(len(words), 1)
        assert longest_repeat == 0 or repeated_ngram_positions(words, longest_repeat)
        assert not repeated_ngram_positions(words, longest_repeat + 1)
        assert row.kept == (
            not row.base_failed and row.covered_fraction <= 0.1 and longest_repeat <= 4
        )


def test_each_threshold_rejects_text_that_passes_base_rules(spark):
    rng = random.Random(6)
    short_span = random_text(rng, 20)
    long_span = random_text(rng, 201)
    filler = random_text(rng, 300_000)
    texts = [
        f"{short_span} {random_text(rng, 60)} {short_span}",
        f"{long_span} {filler} {long_span}",
        f"{short_span} {filler}",
    ]
    rows = collect_sorted(check_repetition(create_documents_df(spark, texts)))
    assert [(row.base_failed, row.kept) for row in rows] == [(False, False)] * 2 + [
        (False, True)
    ]
    assert (rows[0].covered_fraction, rows[1].longest_repeat) == (0.4, 201)


def test_handles_empty_input_and_null_text(spark):
    assert check_repetition(create_documents_df(spark, [])).collect() == []
    assert not check_repetition(create_documents_df(spark, [None])).first().kept


def test_repetition_verdicts_covers_all_documents_in_single_pass(spark, medium_dir):
    result_df = queries.repetition_verdicts(spark, medium_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("annotation(") == 1
    )
    documents = collect_sorted(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    actual = [
        tuple(row[name] for name in BASE_COLUMNS) for row in collect_sorted(result_df)
    ]
    assert actual == [expected_base_metrics(row.text) for row in documents]
