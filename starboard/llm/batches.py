"""Vectorized operations on text batches, so tasks never loop over bytes or words in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
_ROW_BYTES = 128
_MAX_MEMO_PARTS = 256
_EMPTY_SLOT = np.uint64(2**64 - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_table(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = byte_table(b" \t\n\v\f\r")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on every key."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def alternating_mask(
    take_counts: np.ndarray, skip_counts: np.ndarray | int
) -> np.ndarray:
    """Build a mask of alternating true and false runs with the given lengths."""
    counts = np.column_stack(np.broadcast_arrays(take_counts, skip_counts)).ravel()
    return np.repeat(np.arange(len(counts)) % 2 == 0, counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others; empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the zero-copy inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode byte strings to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def balanced_ranges(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into similarly sized ranges of up to roughly ``target_size``.

    Segments are never split, so a segment larger than ``target_size`` gets its own range.
    """
    total = max(int(offsets[-1]), 1)
    range_size = -(-total // -(-total // target_size))
    oversized = np.flatnonzero(np.diff(offsets) > target_size)
    even_splits = np.searchsorted(offsets, np.arange(0, total, range_size))
    splits = np.unique(
        np.concatenate([even_splits, oversized, oversized + 1, [len(offsets) - 1]])
    ).tolist()
    return zip(splits, splits[1:])


def text_batches(texts: pa.Array, target_size: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Batch whole texts evenly by byte size, adding a per-row overhead so empty texts count."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return (
        texts[start:end]
        for start, end in balanced_ranges(sizes_to_offsets(row_sizes), target_size)
    )


class Words(NamedTuple):
    """The dictionary-encoded words of a text batch, in order."""

    ids: np.ndarray
    """Each word's index in ``distinct``."""
    distinct: pa.LargeBinaryArray
    starts: np.ndarray
    """Each word's start offset in the batch's byte buffer."""
    bounds: np.ndarray
    """Offsets into ``ids`` that delimit each text's words."""


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split texts into words, defined as maximal runs of non-separator bytes."""
    data, offsets = to_byte_buffer(texts)
    in_word = (~separators).take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = from_byte_buffer(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    ids = words.indices.to_numpy()
    return Words(ids, words.dictionary, starts, np.searchsorted(starts, offsets))


class ArrayCache:
    """Per-element cache for the results of an expensive vectorized function.

    Each call stores its new entries as a separate chunk, so the full cache is never copied. Above
    ``capacity`` entries, the newer half of the chunks is evicted; frequent keys tend to come early.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int) -> None:
        self._compute = compute
        self._capacity = capacity
        self._keys: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def __call__(self, distinct: pa.Array) -> pa.Array:
        """Return the value for each key, computing cache misses. Keys must be unique."""
        if (
            sum(map(len, self._keys)) > self._capacity
            or len(self._keys) > _MAX_MEMO_PARTS
        ):
            half = len(self._keys) // 2
            del self._keys[half:], self._values[half:]
        input_indices = pc.index_in(
            pa.chunked_array(self._keys, distinct.type), value_set=distinct
        )
        result_chunks = []
        for offset, values in zip(
            sizes_to_offsets(list(map(len, self._values))), self._values
        ):
            is_requested = input_indices.slice(offset, len(values)).is_valid()
            result_chunks.append(values.filter(is_requested.combine_chunks()))
        hits = input_indices.drop_null().to_numpy()
        result_indices = np.full(len(distinct), -1)
        result_indices[hits] = np.arange(len(hits))
        misses = np.flatnonzero(result_indices < 0)
        if len(misses) or not result_chunks:
            result_indices[misses] = len(hits) + np.arange(len(misses))
            new_keys = distinct.take(misses)
            result_chunks.append(self._compute(new_keys))
            self._keys.append(new_keys)
            self._values.append(result_chunks[-1])
        return pa.concat_arrays(result_chunks).take(result_indices)


class FloatCache:
    """Hash table that caches expensive float32 results for unsigned keys below ``2**64 - 1``.

    Lookup time is independent of cache size, so callers do not need to deduplicate their keys
    first. The entire cache is cleared when it would exceed ``capacity`` keys.
    """

    def __init__(
        self, compute: Callable[[np.ndarray], np.ndarray], capacity: int
    ) -> None:
        bits = (2 * capacity - 1).bit_length()
        self._compute = compute
        self._capacity = capacity
        self._size = 0
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, _EMPTY_SLOT)
        self._values = np.zeros(1 << bits, np.float32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, computing cache misses. Duplicate keys are allowed."""
        slots, misses = self._probe(keys)
        values = self._values.take(slots)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = self._compute(new_keys)
            values[misses] = computed[inverse]
            self._remember(new_keys[: self._capacity], computed[: self._capacity])
        return values

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's current or free slot by linear probing; also return the miss indices."""
        slots = ((keys * _GOLDEN_RATIO) >> self._shift).view(np.int64)
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        misses = []
        while len(pending):
            stored_keys = self._keys.take(slots[pending])
            misses.append(pending[stored_keys == _EMPTY_SLOT])
            pending = pending[
                (stored_keys != _EMPTY_SLOT) & (stored_keys != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) & (len(self._keys) - 1)
        return slots, np.concatenate([pending, *misses])

    def _remember(self, keys: np.ndarray, values: np.ndarray) -> None:
        if self._size + len(keys) > self._capacity:
            self._keys.fill(_EMPTY_SLOT)
            self._size = 0
        self._size += len(keys)
        while len(keys):
            slots = self._probe(keys)[0]
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
