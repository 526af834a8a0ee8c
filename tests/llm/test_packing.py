"""Tests for sequence packing: placement against brute force, and the text-to-sequence round trip."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starboard.llm import queries
from starboard.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    chunk_documents,
    pack,
)
from starboard.llm.tokens import DEFAULT_TOKENIZER, tokenizer_path
from starboard.workspace import create_small_df
from tests import support
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
)
from tests.llm.test_tokens import whole_text_encoder

PIECES_SCHEMA = "doc_id long, piece int, length long"


def ids_of(text):
    return [*whole_text_encoder(DEFAULT_TOKENIZER)(text or ""), 0]


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(lengths):
    def compute_placement_cost(sequence_id, length):
        remaining_gaps = [
            gap - length * (index == sequence_id) for index, gap in enumerate(gaps)
        ]
        return sum(count**2 for gap, count in Counter(remaining_gaps).items() if gap)

    packer, gaps = SumOfSquaresPacker(12), []
    for length in lengths:
        costs = [
            compute_placement_cost(n, length)
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = packer.place(length)
        if costs:
            assert compute_placement_cost(sequence_id, length) == min(costs)
        else:
            gaps.append(12)
        assert offset == 12 - gaps[sequence_id] and length <= gaps[sequence_id]
        gaps[sequence_id] -= length


def test_documents_round_trip_through_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 14, " a" * 15, " a" * 16, " a" * 31]
    packed_df = pack(
        chunk_documents(
            create_documents_df(spark, texts), tokenizer_path(), capacity=16
        ),
        capacity=16,
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    pieces = packed_df.collect()
    restored = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.piece):
        assert row.start == len(restored[row.doc_id]) and (
            row.length == 16 or row.piece == 0
        )
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored == dict(enumerate(map(ids_of, texts)))
    assert count_gapless_sequences(pieces, 16) == len(sequences)


def test_sharded_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(3)
    rows = [(doc_id, 0, rng.randint(1, 70)) for doc_id in range(3_000)]
    pieces_df = create_small_df(spark, rows, PIECES_SCHEMA).withColumn(
        "offset", lit("stale")
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack(pieces_df.repartition(n), 100, 1_000).collect()) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        count_gapless_sequences(single_partition_rows, 100)
        <= 1.01 * sum(row[2] for row in rows) / 100
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    pieces_df = create_small_df(
        spark, [(7, 0, 5)] * 400 + [(None, 0, 10)] * 200, PIECES_SCHEMA
    )
    with support.settings(spark, LARGE_SCALE_SETTINGS):
        packed_rows = pack(pieces_df, 20, pieces_per_shard=150).collect()
    assert len(packed_rows) == 600 and count_gapless_sequences(packed_rows, 20) <= 204
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 200


def test_token_ids_are_not_shuffled_or_sent_to_packer(spark, monkeypatch):
    rows = [(doc_id, 0, 5, bytes([doc_id]) * 20) for doc_id in range(40)]
    pieces_df = create_small_df(spark, rows, f"{PIECES_SCHEMA}, ids binary")
    map_in_arrow = type(pieces_df).mapInArrow
    input_dtypes = set()

    def map_in_arrow_spy(df, *args):
        input_dtypes.update(dtype for _, dtype in df.dtypes)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(pieces_df), "mapInArrow", map_in_arrow_spy)
    packed_df = pack(pieces_df, 20)
    support.assert_rows(packed_df.drop("sequence_id", "offset"), rows)
    assert input_dtypes == {"int", "bigint"}
    assert " Exchange" not in get_physical_plan(
        packed_df
    ) and "Sort" not in get_physical_plan(packed_df)


@pytest.mark.parametrize("changes", [{}, LARGE_SCALE_SETTINGS])
def test_preserves_token_ids_for_duplicate_or_null_keys(spark, changes):
    rows = [
        ((7, None)[n % 2], 0, 1 + n % 3, bytes([n]) * 4 * (1 + n % 3))
        for n in range(60)
    ] * 2
    pieces_df = create_small_df(
        spark, rows, f"{PIECES_SCHEMA}, ids binary"
    ).repartition(3)
    with support.settings(spark, changes):
        packed_df = pack(pieces_df, 10, pieces_per_shard=50)
        packed_rows = packed_df.collect()
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert Counter(row[:4] for row in packed_rows) == Counter(rows)
    assert count_gapless_sequences(packed_rows, 10) <= 27


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(create_small_df(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 20)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(create_documents_df(spark, [])).collect() == []


def test_packed_sequence_count_is_within_two_of_lower_bound(spark, medium_dir):
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    token_ids = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in documents}
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert count_gapless_sequences(pieces, 2048) <= math.ceil(total_tokens / 2048) + 2
