"""Repetition quality filters based on a word-level suffix array of each text.

Suffixes with a common prefix are adjacent in the suffix array, so an interval whose longest
common prefix (LCP) is ``n`` words contains every occurrence of one ``n``-word repeat. The deepest
LCP interval containing a suffix gives the longest repeat starting at that position. Maximal
repeats are merged into spans. A text fails if the spans cover too much of it or any repeat is
too long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starboard.llm import batches
from starboard.llm.tasks import annotate

_SYMBOLS = batches.byte_table(b"#*$%&|<>")
_LINE_BREAK = batches.byte_table(b"\n")
_WINDOW_WORDS = 3

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long,
    repeated_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the repetition filter. All lengths are in words.

    The base rules require at least ``min_words``, with at most ``max_window_percent`` of them in
    repeated three-word windows. In addition, repeats of ``min_repeat`` or more may cover at most
    ``max_covered_fraction`` of the text, and none may be longer than ``max_repeat``.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 10
    max_covered_fraction: float = 0.3
    max_repeat: int = 200


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Also returns each suffix's rank by its first 1, 2, 4, ... symbols. Each iteration sorts only
    the suffixes that are still tied; in typical prose, few remain after the second.
    """
    order = np.arange(len(symbols), dtype=np.int32)
    tied, keys = order.copy(), symbols
    ranks, rank_levels = np.empty_like(order), []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        run_offsets = batches.find_run_offsets(keys[key_order])
        run_lengths = np.diff(run_offsets)
        ranks[suffixes] = np.repeat(tied[run_offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        suffixes = order[tied]
        keys = (ranks[suffixes].astype(np.int64) << 32) | ranks[
            suffixes + (1 << len(rank_levels))
        ]
        rank_levels.append(ranks.copy())
    return order, rank_levels


def lcp_array(order: np.ndarray, rank_levels: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix length between each suffix in ``order`` and the next."""
    first_ranks = rank_levels[0][order]
    candidates = np.flatnonzero(first_ranks[:-1] == first_ranks[1:])
    left = order[candidates]
    right = order[candidates + 1]
    for level in reversed(range(len(rank_levels) - 1)):
        matches = np.flatnonzero(
            rank_levels[level].take(left) == rank_levels[level].take(right)
        )
        left[matches] += 1 << level
        right[matches] += 1 << level
    lcp = np.zeros(len(order), np.int32)
    lcp[candidates] = left - order[candidates]
    return lcp


def longest_repeats(words: batches.Words) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word."""
    text_ids = np.arange(len(words.bounds) - 1)
    # Give each text its own symbol range and sentinel so repeats cannot cross text boundaries.
    symbols = batches.segment_ids(words.bounds) * len(words.distinct) + words.ids
    order, rank_levels = suffix_array(
        np.insert(symbols, words.bounds[1:], -1 - text_ids)
    )
    lcp = lcp_array(order, rank_levels)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, 1))
    return np.delete(repeat_lengths, words.bounds[1:] + text_ids)


def repeated_spans(
    repeat_lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping maximal repeats of at least ``min_length``; return span starts and ends."""
    extends_left = (
        np.append(0, repeat_lengths[:-1])[: len(repeat_lengths)] > repeat_lengths
    )
    starts = np.flatnonzero((repeat_lengths >= min_length) & ~extends_left)
    ends = starts + repeat_lengths[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = batches.split_words(texts, _LINE_BREAK)
    data, offsets = batches.to_byte_buffer(lines.distinct)
    has_word = batches.segment_counts(
        batches.WHITE_SPACE.take(data), offsets
    ) < np.diff(offsets)
    is_duplicate = has_word[lines.ids]
    keys = batches.segment_ids(lines.bounds) * len(lines.distinct) + lines.ids
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return batches.segment_counts(is_duplicate, lines.bounds)


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    data, offsets = batches.to_byte_buffer(texts)
    words = batches.split_words(texts)
    n_words = np.diff(words.bounds)
    repeat_lengths = longest_repeats(words)

    starts, ends = repeated_spans(repeat_lengths, _WINDOW_WORDS)
    n_repeat_words = batches.segment_sums(
        ends - starts, np.searchsorted(starts, words.bounds)
    )
    too_repetitive = 100 * n_repeat_words > rules.max_window_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive

    starts, ends = repeated_spans(repeat_lengths, rules.min_repeat)
    span_offsets = np.searchsorted(starts, words.bounds)
    coverage = batches.segment_sums(ends - starts, span_offsets) / np.maximum(
        n_words, 1
    )
    longest = np.maximum.reduceat(np.append(repeat_lengths, 0), words.bounds[:-1]) * (
        n_words > 0
    )
    within_limits = (coverage <= rules.max_covered_fraction) & (
        longest <= rules.max_repeat
    )
    text_starts = words.bounds[batches.segment_ids(span_offsets)]
    spans = batches.to_struct_array(start=starts - text_starts, end=ends - text_starts)

    skip_mask = batches.WHITE_SPACE.take(data) | batches.is_utf8_continuation(data)
    return batches.to_struct_array(
        n_words=n_words,
        word_chars=np.diff(offsets) - batches.segment_counts(skip_mask, offsets),
        n_symbols=batches.segment_counts(_SYMBOLS.take(data), offsets),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=within_limits & ~base_failed,
        covered_fraction=coverage,
        longest_repeat=longest,
        repeated_spans=batches.to_list_array(spans, span_offsets),
    )


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each full text, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Occurrences of a repeat may overlap,
    and the first occurrence also counts. Adds these columns, replacing any with the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in three-word windows that occur more than once;
    - ``repeated_spans`` (word indices, end exclusive), ``covered_fraction``, ``longest_repeat``;
    - ``base_failed`` and ``kept``, evaluated against ``rules``.

    Null or empty texts have no words and therefore fail. Rows are evaluated independently,
    including duplicates.
    """
    return annotate(
        documents,
        text,
        lambda texts: _compute_metrics(texts, rules),
        _METRICS_SCHEMA,
        1 << 20,
    )
