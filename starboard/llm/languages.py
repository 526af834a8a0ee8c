"""Language identification that labels the spans of mixed-language text.

The script of a word narrows its candidates to the languages written in that script. Each candidate
scores the word by its character n-grams, and the Viterbi algorithm finds the best label sequence
for the whole text, with a penalty for every language switch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from starboard.llm import batches
from starboard.llm.tasks import annotate, cached_per_stage, flat_map_batches
from starboard.workspace import stage_as_parquet

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0
MAX_LANGUAGES = 256

# Recognised Unicode scripts. Letters from all other scripts share one fallback script code.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya "
    "Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic "
    "Khmer Mongolian Hiragana Katakana Han"
).split()

_SCRIPT_CODES = len(SCRIPTS) + 2
_MIN_SCRIPT_SHARE = 0.01
_LONGEST_GRAM = 4
_GRAM_BITS = 17
_GRAMS = 1 << _GRAM_BITS
_SCORE_CACHE_SIZE = 6_000_000
_SCORES_PER_BATCH = 1 << 24

# Per-word penalties for a language, in nats: the n-gram penalty cap and the script mismatch cost.
_MAX_WORD_PENALTY = 8.0
_EXCLUSION_PENALTY = 1_000.0

_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"


@functools.cache
def _script_lookup_table() -> np.ndarray:
    """Return an array mapping each code point to its script code, or 0 for non-letters."""
    characters = "".join(map(chr, range(0x40000)))
    scripts = np.zeros(0x110000, np.uint8)
    char_classes = [r"\p{L}", *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in SCRIPTS)]
    for script_code, char_class in enumerate(char_classes, 1):
        for match in regex.finditer(f"{char_class}+", characters, regex.V1):
            scripts[match.start() : match.end()] = script_code
    return scripts


class _LetterSequence(NamedTuple):
    """Lowercase code points of concatenated words, with non-letters encoded as 0 (a boundary)."""

    letters: np.ndarray
    word: np.ndarray
    words: int

    @classmethod
    def of(cls, words: pa.Array) -> _LetterSequence:
        joined = b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""])
        code_points = np.frombuffer(
            joined.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        word_ids = np.minimum(np.cumsum(code_points == ord(" ")) - 1, len(words) - 1)
        return cls(
            code_points * (_script_lookup_table()[code_points] > 0),
            word_ids,
            len(words),
        )

    def scripts(self) -> np.ndarray:
        """Count the letters in each word by script."""
        bins = (self.word * _SCRIPT_CODES + _script_lookup_table()[self.letters])[
            self.letters > 0
        ]
        return np.bincount(bins, minlength=self.words * _SCRIPT_CODES).reshape(
            -1, _SCRIPT_CODES
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hashes per n-gram length, allowing boundaries only at the ends."""
        is_letter = self.letters > 0
        hashes = np.ones(len(self.letters) + 1, np.uint64)
        is_valid = is_letter
        for length in range(1, _LONGEST_GRAM + 1):
            hashes = (hashes[:-1] + self.letters[length - 1 :]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if length == 2:
                is_valid = is_letter[:-1] | is_letter[1:]
            elif length > 2:
                is_valid = is_valid[:-1] & is_letter[length - 2 : -1]
            starts = np.flatnonzero(is_valid)
            yield self.word[starts], (
                hashes[starts] >> np.uint64(64 - _GRAM_BITS)
            ).view(np.int64)


def _count_features(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield n-gram and script counts per language. Script feature IDs follow the n-gram IDs."""
    for language in rows["lang"].unique():
        words = batches.split_words(
            rows["text"].filter(pc.equal(rows["lang"], language))
        )
        sequence, word_counts = _LetterSequence.of(words.distinct), np.bincount(
            words.ids
        ).astype(float)
        ngram_counts = sum(
            np.bincount(hashes, word_counts[word_ids], _GRAMS)
            for word_ids, hashes in sequence.grams()
        )
        counts = np.append(ngram_counts, word_counts @ sequence.scripts()).astype(
            np.int64
        )
        feature_ids = np.flatnonzero(counts)
        labels = pa.repeat(language, len(feature_ids))
        yield pa.record_batch(
            {"lang": labels, "feature": feature_ids, "count": counts[feature_ids]}
        )


@dataclass(frozen=True)
class _Profiles:
    """Per-language n-gram log probabilities and a mask of the scripts each language uses."""

    log_chances: np.ndarray
    writes: np.ndarray

    def describe(self, words: pa.Array) -> pa.FixedSizeListArray:
        """Return each word's letter count, followed by its language scores relative to the best."""
        sequence = _LetterSequence.of(words)
        scores = np.zeros((len(words), len(self.writes)))
        for word_ids, hashes in sequence.grams():
            for language, log_probs in enumerate(self.log_chances):
                scores[:, language] += np.bincount(
                    word_ids, log_probs[hashes], len(words)
                )
        script_counts = sequence.scripts()
        candidates = self.writes.T[script_counts.argmax(axis=1)]
        candidates |= ~candidates.any(axis=1, keepdims=True)
        best_scores = scores.max(
            axis=1, keepdims=True, where=candidates, initial=-np.inf
        )
        # Every letter appears in an n-gram of each length, so the sum overstates the evidence.
        relative_scores = np.maximum(
            (scores - best_scores) / _LONGEST_GRAM, -_MAX_WORD_PENALTY
        )
        table = np.column_stack(
            [
                script_counts.sum(axis=1),
                np.where(candidates, relative_scores, -_EXCLUSION_PENALTY),
            ]
        )
        return pa.FixedSizeListArray.from_arrays(
            table.astype(np.float32).ravel(), table.shape[1]
        )


@cached_per_stage
def _word_score_cache(profiles: Broadcast) -> batches.ArrayCache:
    num_languages = len(profiles.value.writes)
    return batches.ArrayCache(
        profiles.value.describe, _SCORE_CACHE_SIZE // (num_languages + 1)
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximise each text's total word score minus ``penalty`` per switch.

    ``scores`` has a row per label and a column per word. Texts are sorted longest first and
    processed together, one word position at a time, so each step is a single array operation.
    Ties favour keeping the current label, then the lowest label.
    """
    lengths = np.diff(offsets)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = batches.sizes_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    positions = (
        step_offsets[batches.segment_positions(offsets)]
        + rank[batches.segment_ids(offsets)]
    )
    word_order = np.empty_like(positions)
    word_order[positions] = np.arange(len(positions))
    lattice = scores.take(word_order, axis=1)
    step_bounds = step_offsets.tolist()
    for prev_start, start, stop in zip(step_bounds, step_bounds[1:], step_bounds[2:]):
        prev_scores = lattice[:, prev_start : prev_start + stop - start]
        lattice[:, start:stop] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
    lattice = lattice.take(positions, axis=1)

    # Backtrack: a path must have switched to a label after the last word where that label
    # trailed the best score by more than the penalty.
    switch_points = [
        np.flatnonzero(row) for row in lattice - lattice.max(axis=0) < -penalty
    ]
    labels = np.empty(len(positions), np.int32)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        while end > start:
            label = lattice[:, end - 1].argmax()
            num_earlier = switch_points[label].searchsorted(end - 1)
            span_start = (
                max(start, switch_points[label][num_earlier - 1] + 1)
                if num_earlier
                else start
            )
            labels[span_start:end], end = label, span_start
    return labels


def _label_languages(
    texts: pa.Array,
    score_cache: batches.ArrayCache,
    languages: pa.Array,
    penalty: float,
) -> pa.StructArray:
    data, text_offsets = batches.to_byte_buffer(texts)
    words = batches.split_words(texts)
    table = (
        score_cache(words.distinct).flatten().to_numpy().reshape(-1, len(languages) + 1)
    )
    table = np.ascontiguousarray(table.T).take(words.ids, axis=1)
    labels = viterbi(table[1:], words.bounds, penalty)

    span_offsets = np.union1d(batches.find_run_offsets(labels), words.bounds)
    totals = np.array([batches.segment_sums(row, span_offsets) for row in table])
    has_letters = totals[0] > 0
    first_word = span_offsets[:-1][has_letters]
    last_word = span_offsets[1:][has_letters] - 1
    letter_counts = totals[0, has_letters]
    span_scores = totals[1:, has_letters]
    text_ids = np.searchsorted(words.bounds, first_word, "right") - 1
    span_labels = labels[first_word]

    odds = np.exp(span_scores - span_scores.max(axis=0))
    confidence = odds[span_labels, np.arange(len(span_labels))] / odds.sum(axis=0)
    language_weights = np.zeros((len(texts), len(languages)))
    np.add.at(language_weights, (text_ids, span_labels), letter_counts * confidence)
    total_letters = np.bincount(text_ids, letter_counts, len(texts))

    continuation_offsets = np.flatnonzero(batches.is_utf8_continuation(data))

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    span_ends = (
        words.starts[last_word]
        + np.diff(batches.to_byte_buffer(words.distinct)[1])[words.ids[last_word]]
    )
    text_starts = to_code_point_offsets(text_offsets[text_ids])
    spans = batches.to_struct_array(
        start=to_code_point_offsets(words.starts[first_word]) - text_starts,
        end=to_code_point_offsets(span_ends) - text_starts,
        lang=languages.take(span_labels),
    )
    return batches.to_struct_array(
        lang_pred=pc.if_else(
            total_letters > 0,
            languages.take(language_weights.argmax(axis=1)),
            UNDETERMINED,
        ),
        score=language_weights.max(axis=1) / np.maximum(total_letters, 1),
        spans=batches.to_list_array(
            spans, np.searchsorted(text_ids, np.arange(len(text_offsets)))
        ),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: languages in alphabetical order and their profiles (about 0.5 MB each)."""

    languages: tuple[str, ...]
    profiles: Broadcast

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str = "text",
        lang: str = "lang",
        max_languages: int = MAX_LANGUAGES,
    ) -> LanguageIdentifier:
        """Fit n-gram and script profiles on the full text of every labelled document with letters.

        To bound the model size, raise ``ValueError`` if there are more than ``max_languages``
        distinct labels.
        """
        rows = documents.select(
            col(text).alias("text"), col(lang).cast("string").alias("lang")
        )
        schema = "lang string, feature long, count long"
        partial_counts = flat_map_batches(
            rows.dropna(), _count_features, schema, 2 * batches.BATCH_BYTES
        )
        totals = partial_counts.groupBy("lang", "feature").agg(
            F.sum("count").alias("count")
        )
        totals = stage_as_parquet(totals, "profiles")
        language_rows = totals.select("lang").distinct().take(max_languages + 1)
        if len(language_rows) > max_languages:
            raise ValueError(
                f"There are more than {max_languages} languages; raise max_languages"
            )

        languages = sorted(row.lang for row in language_rows)
        table = totals.toArrow()
        counts = np.zeros((len(languages), _GRAMS + _SCRIPT_CODES))
        rows = pc.index_in(table["lang"], value_set=pa.array(languages, pa.string()))
        counts[rows.to_numpy(), table["feature"].to_numpy()] = table["count"].to_numpy()
        feature_groups = np.hsplit(counts, [_GRAMS])
        ngram_freqs, script_freqs = (
            group / group.sum(axis=1, keepdims=True) for group in feature_groups
        )
        # Smooth relative frequencies, not counts, to avoid favouring languages with little text.
        probs = (
            ngram_freqs + 0.01 * ngram_freqs.sum(axis=0) / max(len(languages), 1) + 1e-7
        )
        profiles = _Profiles(
            np.log(probs).astype(np.float32), script_freqs >= _MIN_SCRIPT_SHARE
        )
        return cls(
            tuple(languages), documents.sparkSession.sparkContext.broadcast(profiles)
        )

    def transform(
        self,
        documents: DataFrame,
        text: str = "text",
        switch_penalty: float = SWITCH_PENALTY,
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` to every row, without a shuffle.

        Span offsets are in code points, end exclusive. Each span is weighted by its letter count
        times its confidence. The language with the highest total weight is predicted (the first
        on a tie), and the score is that weight divided by the text's letter count. Null texts and
        texts without letters get ``und``, score 0 and no spans, as do all texts if the model has
        no languages. Existing columns with these three names are overwritten.
        """
        if not self.languages:
            defaults = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            return documents.withColumns(
                {**defaults, "spans": array().cast(_SPANS_TYPE)}
            )
        profiles = self.profiles
        languages = pa.array(self.languages)

        def label_batch(texts: pa.Array) -> pa.StructArray:
            return _label_languages(
                texts, _word_score_cache(profiles), languages, switch_penalty
            )

        batch_bytes = min(batches.BATCH_BYTES, _SCORES_PER_BATCH // len(languages))
        schema = f"lang_pred string, score double, spans {_SPANS_TYPE}"
        return annotate(documents, text, label_batch, schema, batch_bytes)
