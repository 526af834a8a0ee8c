"""Tests for token counts and IDs, using each tokenizer's library on unsplit texts as the reference."""

from __future__ import annotations

import functools
import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starboard.llm import queries, tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    get_physical_plan,
    random_text,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    " ",
    "a",
    "the",
    "'s",
    ".",
    "7",
    "é",
    ",",
    "?",
]
FRAGMENTS += ["<|endoftext|>", "\N{COMBINING ACUTE ACCENT}", "\N{EM SPACE}"]


@functools.cache
def whole_text_encoder(name):
    path = tokens.tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name, texts):
    expected = [whole_text_encoder(name)(text or "") for text in texts]
    encoder = tokens.encoder(tokens.tokenizer_path(name))
    batch = pa.array(texts, pa.string())
    ids, offsets = encoder.ids(batch)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.lengths(batch).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4))
def test_splitting_text_preserves_tokens(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_text_spanning_multiple_batches(name, monkeypatch):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 4_096)
    assert tokens.encoder(tokens.tokenizer_path(name)).cuts.startswith(" \n")
    assert_matches_reference_tokenizer(
        name, [*EDGE_CASE_TEXTS, random_text(random.Random(1), 20_000)]
    )


def test_multiword_token_in_vocabulary_disables_splitting(tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(tokens.tokenizer_path())
    tokenizer.add_tokens(["ad hoc"])
    tokenizer.save(path := str(tmp_path / "extended.json"))
    encoder = tokens.Encoder(path)
    assert encoder.cuts == ""
    assert encoder.lengths(pa.array(["ad hoc", None])).tolist() == [1, 0]


def test_handles_edge_cases_duplicates_and_column_conflict(spark):
    df = create_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "n_tokens", lit("stale")
    )
    counts_df = tokens.count_tokens(df.union(df), tokens.tokenizer_path())
    assert sorted(counts_df.columns) == ["doc_id", "n_bytes", "n_tokens", "text"]
    encode = whole_text_encoder(TOKENIZER_FILES[0])
    expected = [
        (len((text or "").encode()), len(encode(text or "")))
        for text in EDGE_CASE_TEXTS
    ]
    actual = [(row.n_bytes, row.n_tokens) for row in collect_sorted(counts_df)]
    assert actual[::2] == actual[1::2] == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        tokens.count_tokens(
            create_documents_df(spark, []), tokens.tokenizer_path()
        ).collect()
        == []
    )


def test_token_counts_covers_all_documents_in_single_pass(spark, small_dir):
    counts_df = queries.token_counts(spark, small_dir)
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("annotation(") == 1
    )
    documents = collect_sorted(spark.read.parquet(f"{small_dir}/documents.parquet"))
    lengths = [
        len(whole_text_encoder(TOKENIZER_FILES[0])(row.text)) for row in documents
    ]
    actual = [(row.n_tokens, row.over_limit) for row in collect_sorted(counts_df)]
    assert actual == [(length, length > 512) for length in lengths]
