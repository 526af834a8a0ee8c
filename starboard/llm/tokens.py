"""Token counts and token ids that exactly match the underlying tokenizer library's output.

Texts are split at safe boundaries that no token can span. Segments are encoded in batches of
equal byte size, so tokenizer memory usage does not grow with text length. Most segments are
single words, and each worker caches them to avoid encoding the same one twice.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from starboard.llm import batches
from starboard.llm.tasks import annotate, cached_per_stage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 4 << 20

_SEGMENT_CACHE_SIZE = 1_500_000
_BYTES_PER_CALL = 128 << 10
_WORDS_PER_ROW = 50
_LETTERS = batches.byte_table(string.ascii_letters.encode())
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = (
    "It's one of the 12,345 tests.\nA  second\n\n line (naïve), no?! e.g.: -\n end; \n"
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _Tokenizer(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    spellings: list[str]
    token_bytes: np.ndarray | None = None
    """Byte length of each token. Set only if token lengths always sum to the text's byte length."""


def _open(path: str) -> _Tokenizer:
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        token_strings = [piece.replace("▁", " ") for piece in pieces]
        return _Tokenizer(functools.partial(model.encode, num_threads=1), token_strings)

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids for enc in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    vocab_ids = range(model.get_vocab_size())
    token_strings = model.decode_batch(
        [[i] for i in vocab_ids], skip_special_tokens=False
    )
    is_byte_level = isinstance(model.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
    added_tokens = model.get_added_tokens_decoder().values()
    all_plain = all(
        t.content.isascii() and not (t.lstrip or t.rstrip) for t in added_tokens
    )
    if (
        not (is_byte_level and all_plain)
        or model.normalizer
        or model.pre_tokenizer.add_prefix_space
    ):
        return _Tokenizer(encode, token_strings)
    token_bytes = [len(model.id_to_token(i)) for i in vocab_ids]
    return _Tokenizer(encode, token_strings, np.array(token_bytes))


@functools.cache
def _white_space_endings() -> np.ndarray:
    """Build a lookup table from a text's last two bytes to whether it may end in whitespace."""
    lookup = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = char.encode()
        lookup[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return lookup


class Encoder:
    """Tokenizer wrapper that splits its input at safe delimiters before encoding.

    Texts are split before a space or newline that follows non-whitespace, and before punctuation
    that follows an ASCII letter. A delimiter is used only if no vocabulary token spans such a
    boundary and a probe text encodes identically with and without splitting. If no delimiter is
    safe, texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = _open(path)
        candidates = itertools.product((" \n.,;:!?", " \n", " "), ("", "a"))
        safe_candidates = (
            candidate for candidate in candidates if self._is_safe(*candidate)
        )
        self.cuts, self._lead = next(safe_candidates, ("", ""))
        self._continuations = batches.ArrayCache(self._continued, _SEGMENT_CACHE_SIZE)

    def _is_safe(self, delimiters: str, prefix: str) -> bool:
        boundary = re.compile(rf"(?=[{delimiters}])(?:(?<=\S)(?=\s)|(?<=[A-Za-z]))")
        if any(map(boundary.search, self._tokenizer.spellings)):
            return False
        segments = pa.array(boundary.split(_PROBE_TEXT), pa.binary())
        encoded = pa.concat_arrays(
            [self._each(segments[:1]), self._each(segments[1:], prefix)]
        )
        return (
            encoded.flatten()
            == self._each(pa.array([_PROBE_TEXT], pa.binary())).flatten()
        )

    def _each(self, segments: pa.Array, prefix: str = "") -> pa.ListArray:
        """Encode each segment as if it followed ``prefix``, for tokenizers that mark text starts."""
        chunks = []
        for batch in batches.text_batches(segments, _BYTES_PER_CALL):
            prefixed = [prefix + segment for segment in batches.decode_utf8(batch)]
            prefix_ids, *encoded = self._tokenizer.encode([prefix, *prefixed])
            chunks.append(
                pa.array([ids[len(prefix_ids) :] for ids in encoded], _TOKEN_IDS_TYPE)
            )
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()

    def _in_rows(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words (twice as fast), then split the ids per word by byte length."""
        data, offsets = batches.to_byte_buffer(words)
        rows = batches.from_byte_buffer(
            data, np.append(offsets[:-1:_WORDS_PER_ROW], offsets[-1])
        )
        ids = self._each(rows).flatten().to_numpy()
        token_offsets = batches.sizes_to_offsets(self._tokenizer.token_bytes[ids])
        return batches.to_list_array(ids, np.searchsorted(token_offsets, offsets))

    def _continued(self, segments: pa.Array) -> pa.ListArray:
        """Encode continuation segments, i.e. those that do not start a text."""
        if self._tokenizer.token_bytes is None:
            return self._each(segments, self._lead)
        data, offsets = batches.to_byte_buffer(segments)
        ends_in_whitespace = _white_space_endings()[
            data[offsets[1:] - 2], data[offsets[1:] - 1]
        ]
        is_word = batches.WHITE_SPACE[data[offsets[:-1]]] & ~ends_in_whitespace
        chunks = [
            self._each(segments.filter(~is_word)),
            self._in_rows(segments.filter(is_word)),
        ]
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return the flattened segments with each text's offsets into them."""
        data, offsets = batches.to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for delimiter in self.cuts.encode():
            is_boundary[2:-1] |= data[2:] == delimiter
        positions = np.flatnonzero(is_boundary)
        prev_bytes = data[positions - 1]
        after_nonspace = ~_white_space_endings()[data[positions - 2], prev_bytes]
        is_boundary[positions] = _LETTERS[prev_bytes] | (
            after_nonspace & batches.WHITE_SPACE[data[positions]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return batches.from_byte_buffer(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _encoded(
        self, segments: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        """For each batch, yield a lookup table of token id lists and each segment's index in it."""
        is_text_start = np.zeros(len(segments) + 1, bool)
        is_text_start[offsets] = True
        for start, end in batches.balanced_ranges(
            batches.to_byte_buffer(segments)[1], BATCH_BYTES
        ):
            batch = segments[start:end]
            is_first = is_text_start[start:end]
            continuations = batch.filter(~is_first).dictionary_encode()
            indices = np.empty(len(batch), np.int32)
            indices[~is_first] = continuations.indices.to_numpy()
            indices[is_first] = len(continuations.dictionary) + np.arange(
                is_first.sum()
            )
            chunks = [
                self._continuations(continuations.dictionary),
                self._each(batch.filter(is_first)),
            ]
            yield pa.concat_arrays(chunks), indices

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, offsets = self._split(texts)
        counts = [np.zeros(0, np.int32)]
        for lookup, indices in self._encoded(segments, offsets):
            counts.append(lookup.value_lengths().to_numpy()[indices])
        return batches.segment_sums(np.concatenate(counts), offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts with each text's offsets into them."""
        segments, offsets = self._split(texts)
        chunks = [
            lookup.take(indices) for lookup, indices in self._encoded(segments, offsets)
        ]
        encoded = pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()
        counts = batches.segment_sums(encoded.value_lengths().to_numpy(), offsets)
        return encoded.flatten().to_numpy(), batches.sizes_to_offsets(counts)


@cached_per_stage
def encoder(path: str) -> Encoder:
    """Return the per-process encoder for a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file."""
    return Encoder(path)


def count_tokens(
    documents: DataFrame, vocab_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, without a shuffle.

    ``vocab_path`` is the path to a vocabulary file on the executors. No BOS or EOS tokens are
    added; special tokens within a text follow the tokenizer library's default handling. The Python
    worker returns only the counts. Null texts are treated as empty, duplicate rows are preserved,
    empty input gives empty output, and existing columns with either name are replaced.
    """

    def compute_counts(texts: pa.Array) -> pa.StructArray:
        n_bytes = np.diff(batches.to_byte_buffer(texts)[1])
        return batches.to_struct_array(
            n_bytes=n_bytes, n_tokens=encoder(vocab_path).lengths(texts)
        )

    return annotate(
        documents, text, compute_counts, "n_bytes long, n_tokens long", BATCH_BYTES
    )
