"""Tests for the five pipeline stages, individually on synthetic test cases and end to end."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starboard.llm.corpus import Corpus
from starboard.workspace import create_small_df, stage_as_parquet
from tests.llm.support import get_physical_plan, random_text
from tests.llm.test_packing import count_gapless_sequences, ids_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "copy",
    "shuffle_key",
    "node",
    "length",
)


def test_stages_produce_expected_rows_and_preserve_columns(spark, large_dir):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 200, "bkqvxz") for _ in range(40)]
    texts_to_drop = {
        100: f"{random_text(rng, 80, 'bkqvxz')} stupid worthless idiot pathetic moron",
        101: None,
        102: "too short",
        103: "over and over " * 40,
        104: clean_texts[0],
        105: f"{clean_texts[1].upper()} with a new end",
    }
    texts = {**dict(enumerate(clean_texts)), **texts_to_drop}
    rows = [
        (n, text, None, "web" if n % 8 else None, None) for n, text in texts.items()
    ]
    docs_df = create_small_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    input_dtypes, results = docs_df.dtypes, []
    for name, apply in corpus_pipeline.STAGES:
        docs_df = stage_as_parquet(apply(spark, docs_df, large_dir), name)
        results.append(docs_df.collect())
        if name != "packing":
            assert docs_df.dtypes == input_dtypes
            assert all(
                row[5:] == ("own",) * len(CONFLICTING_COLUMNS) for row in results[-1]
            )

    dropped_ids = [
        texts.keys() - {row.doc_id for row in stage_rows} for stage_rows in results[:3]
    ]
    assert dropped_ids == [{100}, {100, 101, 102, 103}, set(texts_to_drop)]
    mixed_rows, packed_rows = results[3:]
    assert {row.doc_id for row in mixed_rows} < set(range(40)) and len(
        {*mixed_rows}
    ) < len(mixed_rows)
    packed_lengths = sorted((row.doc_id, row.length) for row in packed_rows)
    assert packed_lengths == sorted(
        (row.doc_id, len(ids_of(row.text))) for row in mixed_rows
    )


@pytest.mark.parametrize(
    "apply", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_repetitive]
)
def test_filter_runs_in_single_pass_without_shuffle(spark, small_dir, apply):
    plan = get_physical_plan(
        apply(spark, Corpus(spark, small_dir).table("documents"), small_dir)
    )
    assert "Exchange" not in plan and plan.count("annotation(") == 1


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, small_dir, apply):
    assert (
        apply(spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), small_dir).collect()
        == []
    )


def test_packing_stage_preserves_all_tokens(spark, small_dir):
    rng = random.Random(2)
    texts = [random_text(rng, num_words) for num_words in (5, 300, 2_000)]
    docs_df = create_small_df(spark, enumerate(texts), "doc_id long, text string")
    pieces = sorted(corpus_pipeline.pack_sequences(spark, docs_df, small_dir).collect())
    for doc_id, text in enumerate(texts):
        ids = b"".join(row.ids for row in pieces if row.doc_id == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == list(ids_of(text))


def test_cli_output_matches_pipeline_run(spark, small_dir, tmp_path):
    packed_rows = sorted(corpus_pipeline.run(spark, small_dir).collect())
    assert count_gapless_sequences(packed_rows, 2048) > 50
    corpus_pipeline.main([small_dir, f"{tmp_path}/sequences"])
    actual = [
        (row.sequence_id, start, doc_id, row.ids[4 * start : 4 * end])
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    expected = [
        (row.sequence_id, row.offset, row.doc_id, row.ids) for row in packed_rows
    ]
    assert sorted(actual) == sorted(expected)
