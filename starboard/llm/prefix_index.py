"""Build the prefix signature index from exact, corpus-wide shingle frequencies.

Each shingle is shuffled once to a hash bucket for counting. Only shingles that occur in multiple
sets are shuffled back to those sets, where they are sorted by ascending frequency. Both shuffles
use compressed blocks, one per batch and bucket, costing about five bytes per shingle instead of
a full row.

A shingle's token is its bucket id plus 32 more bits of its hash. Token collisions can only
overestimate frequency or similarity, so they add candidates but never cause false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starboard.llm import batches
from starboard.llm.shingles import Similarity, shingle_sets
from starboard.llm.tasks import flat_map_batches
from starboard.workspace import num_partitions_for_rows

SHINGLES_PER_BUCKET = 1_000_000

_SHUFFLE_BLOCK_SCHEMA = "bucket int, nodes binary, tokens binary"
_LOW_BITS = np.uint64(2**32 - 1)
# In the second shuffle, a token's top six bits store the bit length of its frequency.
_LEVEL_SHIFT = np.uint64(58)


def _encode_shuffle_blocks(
    buckets: np.ndarray, nodes: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    """Encode one block per bucket. Node ids are mostly ascending, so their deltas compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    nodes = nodes[order]
    tokens = tokens[order]
    offsets = batches.find_run_offsets(buckets)
    deltas = np.diff(nodes, prepend=0)
    deltas[offsets[:-1]] = nodes[offsets[:-1]]
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_by_bucket(values: np.ndarray) -> pa.Array:
        blocks = [
            compress(values[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(blocks, pa.binary())

    bucket_ids = buckets[offsets[:-1]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "nodes": compress_by_bucket(deltas),
            "tokens": compress_by_bucket(tokens),
        }
    )


def _contents(blocks: pa.Table, token_type: type) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    deltas = [
        np.frombuffer(decompress(block), np.int64)
        for block in blocks["nodes"].to_pylist()
    ]
    tokens = b"".join(map(decompress, blocks["tokens"].to_pylist()))
    nodes = np.concatenate([np.zeros(0, np.int64), *map(np.cumsum, deltas)])
    return nodes, np.frombuffer(tokens, token_type)


def _find_shared_tokens(bucket: int, blocks: pa.Table, num_buckets: int) -> pa.Table:
    """Count one bucket's tokens and re-bucket those that occur more than once by node."""
    nodes, hashes = _contents(blocks, np.uint32)
    sorted_keys = np.sort(
        (hashes.astype(np.uint64) << 32) | np.arange(len(hashes), dtype=np.uint64)
    )
    counts = np.diff(batches.find_run_offsets(sorted_keys >> 32))
    shared_keys = sorted_keys[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    log_frequencies = np.repeat(np.frexp(counts - 1)[1].astype(np.uint64), counts)
    tokens = (
        (log_frequencies << _LEVEL_SHIFT)
        | np.uint64(bucket << 32)
        | (shared_keys >> 32)
    )
    token_nodes = nodes[shared_keys & _LOW_BITS]
    order = np.argsort(token_nodes, kind="stable")
    return pa.table(
        _encode_shuffle_blocks(
            token_nodes[order] % num_buckets, token_nodes[order], tokens[order]
        )
    )


def _build_index_entries(
    blocks: pa.Table, sets: pa.Table, similarity: Similarity
) -> pa.Table:
    """Build the signatures for one bucket's sets, skipping sets with too many unique tokens."""
    token_nodes, tokens = _contents(blocks, np.uint64)
    sets = sets.sort_by("node")
    nodes = sets["node"].to_numpy()
    sizes = sets["size"].to_numpy()
    set_indices = np.searchsorted(nodes, token_nodes)
    shared_counts = np.bincount(set_indices, minlength=len(nodes))
    can_match = shared_counts >= similarity.least_shared(sizes)
    tokens = tokens[can_match[set_indices]]
    set_indices = set_indices[can_match[set_indices]]
    tokens = tokens[np.lexsort((tokens, set_indices))]
    nodes = nodes[can_match]
    sizes = sizes[can_match]
    offsets = batches.sizes_to_offsets(shared_counts[can_match])
    frequencies = 1 << (tokens >> _LEVEL_SHIFT).astype(np.int64)
    set_indices, signatures, max_overlap = similarity.signatures(
        sizes, offsets, tokens, frequencies
    )
    entries = {
        "signature": signatures,
        "node": nodes[set_indices],
        "size": sizes[set_indices],
        "reach": max_overlap,
    }
    return pa.table(entries)


def build_index(
    texts: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    shingles_per_bucket: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Build the prefix index, with columns ``signature``, ``node``, ``size`` and ``reach``.

    Each ``node`` is a distinct shingle set. ``texts`` holds its ``text`` and ``sets`` its ``size``.
    """
    spark = texts.sparkSession
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_shingles / shingles_per_bucket),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = num_partitions_for_rows(spark, num_buckets, 1)

    def bucket_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = shingle_sets(batch["text"], similarity.words)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        yield _encode_shuffle_blocks(
            ((shingles >> 32) * num_buckets) >> 32, nodes, shingles.astype(np.uint32)
        )

    def count_tokens(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
        return _find_shared_tokens(key[0].as_py(), blocks, num_buckets)

    def index_bucket(blocks: pa.Table, bucket_sets: pa.Table) -> pa.Table:
        return _build_index_entries(blocks, bucket_sets, similarity)

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    shared_tokens = group_by_bucket(
        flat_map_batches(texts, bucket_shingles, _SHUFFLE_BLOCK_SCHEMA)
    ).applyInArrow(count_tokens, _SHUFFLE_BLOCK_SCHEMA)
    bucketed_sets = sets.select(
        (col("node") % num_buckets).cast("int").alias("bucket"), "node", "size"
    )
    schema = "signature long, node long, size long, reach long"
    return (
        group_by_bucket(shared_tokens)
        .cogroup(group_by_bucket(bucketed_sets))
        .applyInArrow(index_bucket, schema)
    )
