"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

``chunk_documents`` tokenizes and chunks the text, ``pack`` assigns each chunk a sequence and an
offset, and ``assemble_sequences`` concatenates the token ids of each sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starboard.llm import batches, tokens
from starboard.llm.tasks import (
    flat_map_batches,
    temp_column_name,
    release_memory,
    salted_key,
    ensure_library_shipped,
)
from starboard.operators.skew import broadcast_if_small
from starboard.workspace import stage_as_parquet, num_partitions_for_rows

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 40_000

_NO_FIT_COST = np.iinfo(np.int32).max


def chunk_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id``, and split only those that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). The first chunk holds the remainder
    and all later chunks are full. Null or empty text gives one chunk containing only
    ``eos_token_id``. Duplicate rows give duplicate chunks, and other columns are ignored.
    """

    def tokenize_and_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        token_ids, offsets = tokens.encoder(tokenizer).ids(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
            "<u4", copy=False
        )
        num_full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
        chunk_offsets = batches.sizes_to_offsets(num_full_chunks + 1)
        doc_index = batches.segment_ids(chunk_offsets)
        chunk_index = batches.segment_positions(chunk_offsets)
        end = remainder[doc_index] + 1 + chunk_index * capacity
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": chunk_index.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": batches.from_byte_buffer(
                    token_ids, 4 * batches.sizes_to_offsets(length)
                ).cast(pa.binary()),
            }
        )

    rows = documents.select(
        col(id).cast("long").alias("doc_id"), col(text).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return flat_map_batches(rows, tokenize_and_chunk, schema, tokens.BATCH_BYTES)


class SumOfSquaresPacker:
    """Online bin packer that indexes open sequences by their remaining capacity, or gap.

    Each chunk is placed to minimize the sum, over all gap sizes, of the squared number of open
    sequences with that gap. Ties go to the tightest fit. This keeps many gap sizes available, so
    later chunks often fill a sequence exactly. A new sequence is opened only when a chunk fits
    no open one, because with finite input extra sequences may never be filled.
    """

    def __init__(self, capacity: int) -> None:
        self.sequences = 0
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _best_gap(self, length: int) -> int | None:
        old_gap_counts = self._counts[length:]
        new_gap_counts = self._counts[: self._capacity + 1 - length]
        # One count falls and one rises: (a-1)^2 - a^2 + (b+1)^2 - b^2. Full sequences are excluded.
        cost_delta = 2 * (new_gap_counts - old_gap_counts) + 2
        cost_delta[0] -= 1
        remaining = int(np.where(old_gap_counts, cost_delta, _NO_FIT_COST).argmin())
        return length + remaining if old_gap_counts[remaining] else None

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence id and offset."""
        if gap := self._best_gap(length):
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        else:
            sequence_id, gap = self.sequences, self._capacity
            self.sequences += 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Chunks are hash-partitioned into shards of about ``pieces_per_shard``, regardless of source or
    length, and each shard is packed longest first. Ties are broken by id, so input order and
    partitioning do not matter. Every row is assigned once, including duplicates. Existing
    ``sequence_id`` and ``offset`` columns are overwritten and all others are preserved. Empty
    input gives no rows. A length that is null or outside 1 to ``capacity`` raises ``ValueError``.

    The packer reads only the lengths, and its assignments are joined back to the staged rows, so
    memory per shard does not depend on the size of the token ids or other columns.
    """
    row_id_col = temp_column_name()
    shard_col = temp_column_name()
    with_row_ids = chunks.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    chunks = stage_as_parquet(with_row_ids, "pieces")
    valid_count_expr = count_if(col("length").between(1, capacity))
    num_chunks, num_valid = chunks.agg(count("*"), valid_count_expr).first()
    if num_valid < num_chunks:
        raise ValueError(
            f"{num_chunks - num_valid} pieces are not 1 to {capacity} tokens long"
        )

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        current_shard = packer = None
        for batch in record_batches:
            placements = np.empty((2, len(batch)), np.int64)
            rows = zip(
                batch[shard_col].to_numpy().tolist(),
                batch["length"].to_numpy().tolist(),
            )
            for i, (shard_id, length) in enumerate(rows):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = SumOfSquaresPacker(capacity)
                sequence_id, offset = packer.place(length)
                placements[:, i] = (shard_id << 32) + sequence_id, offset
            yield pa.record_batch(
                {
                    row_id_col: batch[row_id_col],
                    "sequence_id": placements[0],
                    "offset": placements[1],
                }
            )

    num_shards = math.ceil(num_chunks / pieces_per_shard) or 1
    shard_expr = pmod(
        xxhash64(salted_key(chunks, "doc_id"), "piece"), lit(num_shards)
    ).cast("int")
    sorted_chunks = (
        chunks.select(
            row_id_col, "doc_id", "piece", "length", shard_expr.alias(shard_col)
        )
        .repartitionById(
            num_partitions_for_rows(chunks.sparkSession, num_shards, 1), shard_col
        )
        .sortWithinPartitions(shard_col, desc("length"), "doc_id", "piece", row_id_col)
        .select(row_id_col, shard_col, "length")
    )
    assignments = ensure_library_shipped(sorted_chunks).mapInArrow(
        pack_partition, f"{row_id_col} long, sequence_id long, offset long"
    )
    return chunks.join(
        broadcast_if_small(stage_as_parquet(assignments, "places")), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )
