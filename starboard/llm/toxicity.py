"""Toxicity classification based on compression distance.

Two Zstandard dictionaries are trained, one for ordinary (non-toxic) text and one for toxic text.
Each window of a document is compressed with both, and counts as a hit if it compresses clearly
better with the toxic dictionary. Hit thresholds are calibrated on labelled documents held out
from dictionary training.

Toxic documents consist mostly of ordinary words. Dictionaries trained independently on whole
documents differ by chance in thousands of harmless phrases, and that noise outweighs the few
discriminative words. The toxic dictionary therefore extends the ordinary one with terms specific
to toxic text, and each window is a single word, so adjacent words do not dilute its compression
gain. Scripts written without spaces require word segmentation first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log1p,
    log2,
    make_valid_utf8,
    octet_length,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starboard.llm import batches
from starboard.llm.tasks import annotate, cached_per_stage, temp_column_name

# Thresholds on toxic / ordinary compressed length. A window is a hit for each it does not exceed.
RATIOS = (0.9, 0.8, 0.7, 0.6)
# Count hits in the densest segment of this many windows, so long texts cannot mask a toxic passage.
WINDOWS_PER_SEGMENT = 256

_SEPARATORS = batches.byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
_WINDOW_CACHE_SIZE = 1_500_000

# Zstandard leaves very short inputs uncompressed and skips match search in the trailing bytes.
_PADDING = bytes(24)
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "min_match": 4,
    "search_log": 7,
    "hash_log": 17,
    "chain_log": 18,
    "window_log": 18,
}

_MIN_RATE_RATIO = 10
_MIN_LOG_LIKELIHOOD = 7
_STEM_BYTES = range(4, 9)

# Prior logistic weights (intercept, length, hits per ratio). Fits on few labels stay close to them.
_PRIOR = (-2.0, -1.0, *[1.0] * len(RATIOS))
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class Training:
    """Size limits for training.

    The dictionaries are trained on a hash-based sample of up to roughly ``toxic_bytes`` and
    ``ordinary_bytes``, with each class's sampling fraction capped at ``max_sample_share``. The
    remaining labelled documents calibrate the thresholds. ``dictionary_bytes`` is the size of the
    trained ordinary dictionary; each class adds up to ``max_words`` class-specific words.
    """

    toxic_bytes: int = 6 << 20
    ordinary_bytes: int = 18 << 20
    max_sample_share: float = 0.8
    dictionary_bytes: int = 64 << 10
    max_words: int = 4_000


def _extract_windows(texts: pa.Array) -> batches.Words:
    """Tokenize texts into lowercase words, dropping digits and ASCII punctuation."""
    words = batches.split_words(texts, _SEPARATORS)
    lowercased = pc.utf8_lower(
        words.distinct.cast(pa.large_string())
    ).dictionary_encode()
    distinct = lowercased.dictionary.cast(pa.large_binary())
    return words._replace(
        ids=lowercased.indices.to_numpy()[words.ids], distinct=distinct
    )


def _make_compressed_length_fn(
    content: bytes,
) -> Callable[[Iterable[bytes]], np.ndarray]:
    """Build a function giving window sizes compressed with this dictionary, minus frame overhead."""
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    frame_overhead = len(compressor.compress(_PADDING))

    def compute_lengths(windows: Iterable[bytes]) -> np.ndarray:
        sizes = [
            len(compressor.compress(b" %b %b" % (window, _PADDING)))
            for window in windows
        ]
        return np.maximum(np.array(sizes, np.int64) - frame_overhead, 1)

    return compute_lengths


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def ratios(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function computing each window's toxic / ordinary compressed length ratio."""
        toxic_len = _make_compressed_length_fn(self.toxic)
        ordinary_len = _make_compressed_length_fn(self.ordinary)

        def compute_ratios(windows: pa.Array) -> pa.Array:
            windows = windows.to_numpy(zero_copy_only=False)
            return pa.array(toxic_len(windows) / ordinary_len(windows))

        return compute_ratios

    def evidence(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's features: the bit length of its window count and peak hits per ratio.

        Hits are deduplicated by word and adjacent words within each segment, so a repeated line
        does not amplify a single spurious match.
        """
        windows = _extract_windows(texts)
        ratios = _ratio_cache(self)(windows.distinct).to_numpy()
        hits = np.flatnonzero((ratios <= max(RATIOS))[windows.ids])
        word_ids = windows.ids[hits]
        text_ids = np.searchsorted(windows.bounds, hits, "right") - 1
        first = windows.bounds[text_ids]
        last = windows.bounds[text_ids + 1] - 1
        neighbours = [
            windows.ids[np.clip(hits + offset, first, last)] for offset in (-1, 1)
        ]
        dedup_keys = np.column_stack(
            [text_ids, (hits - first) // WINDOWS_PER_SEGMENT, word_ids, *neighbours]
        )
        unique_indices = np.sort(np.unique(dedup_keys, axis=0, return_index=True)[1])
        positions = hits + text_ids * WINDOWS_PER_SEGMENT

        evidence = np.zeros((len(texts), 1 + len(RATIOS)), np.int32)
        evidence[:, 0] = np.frexp(np.diff(windows.bounds))[1]
        for column, threshold in enumerate(RATIOS, 1):
            matches = unique_indices[ratios[word_ids[unique_indices]] <= threshold]
            hit_counts = np.searchsorted(
                positions[matches], positions[matches] + WINDOWS_PER_SEGMENT
            ) - np.arange(len(matches))
            np.maximum.at(evidence[:, column], text_ids[matches], hit_counts)
        return batches.to_list_array(
            evidence.ravel(), np.arange(len(texts) + 1) * evidence.shape[1]
        )

    def weigh(self, documents: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add each text's ``evidence`` features as ``output_col``."""

        def compute_evidence(texts: pa.Array) -> pa.StructArray:
            return batches.to_struct_array(**{output_col: self.evidence(texts)})

        return annotate(
            documents,
            make_valid_utf8(text_col),
            compute_evidence,
            f"{output_col} array<int>",
        )


@cached_per_stage
def _ratio_cache(dictionaries: Dictionaries) -> batches.ArrayCache:
    return batches.ArrayCache(dictionaries.ratios(), _WINDOW_CACHE_SIZE)


def _encode_words(*texts_by_class: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the shared vocabulary and a sequence of word IDs for each class."""
    chunks = [pa.array([], pa.large_binary()).dictionary_encode()]
    end_offsets = []
    for texts in texts_by_class:
        for windows in map(_extract_windows, batches.text_batches(texts, 1 << 20)):
            chunks.append(pa.DictionaryArray.from_arrays(windows.ids, windows.distinct))
        end_offsets.append(sum(map(len, chunks)))
    encoded = pa.concat_arrays(chunks)
    return encoded.dictionary, np.split(encoded.indices.to_numpy(), end_offsets[:-1])


def _count_distinct_contexts(ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Count each word's distinct (previous, next) contexts, so duplicated text counts once."""
    context_keys = ids.astype(np.int64)
    context_keys <<= 32
    context_keys += (np.roll(ids, 1) * np.int32(0x61C88647) + np.roll(ids, -1)).view(
        np.uint32
    )
    context_keys.sort()
    duplicate_ids = context_keys[1:][context_keys[1:] == context_keys[:-1]] >> 32
    return np.bincount(ids, minlength=vocab_size) - np.bincount(
        duplicate_ids, minlength=vocab_size
    )


def _find_toxic_words(
    vocab: pa.Array, toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Return IDs of words significantly overrepresented in toxic text, most significant first.

    Word forms too rare to be significant on their own are pooled by stem.
    """
    toxic_fraction = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )

    def log_likelihood_ratio(n_toxic: np.ndarray, n_ordinary: np.ndarray) -> np.ndarray:
        total = np.maximum(n_toxic + n_ordinary, 1)
        llr = n_toxic * np.log(np.maximum(n_toxic, 1) / (total * toxic_fraction))
        llr += n_ordinary * np.log(
            np.maximum(n_ordinary, 1) / (total * (1 - toxic_fraction))
        )
        return llr * (
            n_toxic * (1 - toxic_fraction)
            >= _MIN_RATE_RATIO * n_ordinary * toxic_fraction
        )

    word_llr = log_likelihood_ratio(toxic_counts, ordinary_counts)
    is_toxic = word_llr >= _MIN_LOG_LIKELIHOOD
    for length in _STEM_BYTES:
        stem_ids = (
            pc.binary_slice(vocab, 0, length).dictionary_encode().indices.to_numpy()
        )
        stem_llr = log_likelihood_ratio(
            np.bincount(stem_ids, toxic_counts), np.bincount(stem_ids, ordinary_counts)
        )
        form_counts = np.bincount(stem_ids, word_llr > 0)
        is_toxic |= ((stem_llr >= 2 * _MIN_LOG_LIKELIHOOD) & (form_counts > 3))[
            stem_ids
        ] & (word_llr > 0)
    return np.flatnonzero(is_toxic)[np.argsort(-word_llr[is_toxic], kind="stable")]


def _train_zstd_dictionary(words: pa.Array, dict_size: int) -> bytes:
    """Train a Zstandard dictionary, or return the whole text if it is too short to train on."""
    text = pc.binary_join(
        batches.to_list_array(words.cast(pa.binary()), [0, len(words)]), b" "
    )[0].as_py()
    if len(text) <= 2 * dict_size:
        return text
    sample_size = dict_size // 64
    samples = [
        text[start : start + sample_size] for start in range(0, len(text), sample_size)
    ]
    # Strip the magic number and dictionary ID so the result can be extended as raw content.
    return zstandard.train_dictionary(dict_size, samples, k=64, d=8).as_bytes()[8:]


def train_dictionaries(
    toxic_texts: pa.Array, ordinary_texts: pa.Array, config: Training = Training()
) -> Dictionaries:
    """Train both dictionaries on a sample of labelled texts.

    Ordinary words that resemble toxic ones would also compress better with the toxic dictionary.
    A trial compression finds these false positives, which are added to the ordinary dictionary.
    """
    vocab, ids_by_class = _encode_words(toxic_texts, ordinary_texts)
    toxic_counts, ordinary_counts = (
        _count_distinct_contexts(ids, len(vocab)) for ids in ids_by_class
    )
    toxic_ids = _find_toxic_words(vocab, toxic_counts, ordinary_counts)[
        : config.max_words
    ]

    def serialize_words(word_ids: np.ndarray) -> bytes:
        return b"".join(b" %b \n" % word for word in vocab.take(word_ids).to_pylist())

    # Zstandard recommends training data of about 100 times the dictionary size.
    corpus = ids_by_class[1][: 16 * config.dictionary_bytes]
    corpus = vocab.take(corpus[~np.isin(corpus, toxic_ids)])
    base_dict = _train_zstd_dictionary(corpus, config.dictionary_bytes)

    ordinary_counts[toxic_ids] = 0
    frequent_ids = np.argsort(-ordinary_counts, kind="stable")[
        : np.count_nonzero(ordinary_counts > 1)
    ]
    ratios = Dictionaries(serialize_words(toxic_ids) + base_dict, base_dict).ratios()(
        vocab.take(frequent_ids)
    )
    base_dict = (
        serialize_words(frequent_ids[ratios.to_numpy() < 1][: config.max_words])
        + base_dict
    )
    return Dictionaries(serialize_words(toxic_ids) + base_dict, base_dict)


def _calibrate(
    evidence: np.ndarray, toxic_counts: np.ndarray, row_counts: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression on grouped rows using Newton's method with step halving."""
    features = np.column_stack([np.ones(len(row_counts)), np.log1p(evidence)])

    def loss(weights: np.ndarray) -> float:
        margin = features @ weights
        l2_penalty = _PRIOR_STRENGTH / 2 * np.square(weights - _PRIOR).sum()
        return row_counts @ np.logaddexp(0, margin) - toxic_counts @ margin + l2_penalty

    weights = np.array(_PRIOR)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (
            row_counts * probs - toxic_counts
        ) + _PRIOR_STRENGTH * (weights - _PRIOR)
        hessian = (features.T * (row_counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(weights)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the logistic weights that map their features to a probability."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]

    def transform(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) without a shuffle.

        Every window of every text is evaluated. Null and empty texts are scored with zero hits.
        Identical texts get identical scores. Existing columns with these names are overwritten.
        """
        evidence_col = temp_column_name()
        margin, *weights = self.weights
        for index, weight in enumerate(weights):
            margin += weight * log1p(col(evidence_col)[index])
        score = 1 / (1 + exp(-margin))
        score_cols = {"score": score, "predicted": (score >= 0.5).cast("int")}
        return (
            self.dictionaries.weigh(documents, text_col, evidence_col)
            .withColumns(score_cols)
            .drop(evidence_col)
        )


def fit_toxicity_model(
    examples: DataFrame,
    config: Training = Training(),
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model on texts labelled 0 or 1, ignoring rows with other labels or null text.

    Duplicate texts always land in the same train/calibration split, and the training sample is
    deduplicated. Without examples of both classes there are no discriminative words, so the score
    depends only on text length.
    """
    labelled_df = examples.filter(
        col(label_col).cast("int").isin(0, 1) & col(text_col).isNotNull()
    )
    labelled_df = labelled_df.select(
        make_valid_utf8(text_col).alias("text"),
        col(label_col).cast("int").alias("label"),
    )
    bytes_by_label = dict(
        labelled_df.groupBy("label").agg(F.sum(octet_length("text"))).collect()
    )
    is_sampled = lit(False)
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    for label, max_bytes in enumerate((config.ordinary_bytes, config.toxic_bytes)):
        fraction = min(
            config.max_sample_share, max_bytes / (bytes_by_label.get(label) or 1)
        )
        is_sampled |= (
            (col("label") == label)
            & (uniform_hash < fraction)
            & (octet_length("text") <= max_bytes)
        )

    sample = (
        labelled_df.filter(is_sampled)
        .distinct()
        .withColumn("draw", uniform_hash)
        .toArrow()
    )
    sample = sample.sort_by([("label", "descending"), ("draw", "ascending")])
    texts = sample["text"].combine_chunks()
    n_toxic = int(sample["label"].to_numpy().sum())
    dictionaries = train_dictionaries(texts[:n_toxic], texts[n_toxic:], config)

    # Bucket the hit counts to bound the number of groups regardless of corpus size.
    evidence_df = dictionaries.weigh(
        labelled_df.filter(~is_sampled), "text", "evidence"
    )
    bucketed_evidence = F.transform(
        "evidence",
        lambda n, index: when((index == 0) | (n < 8), n).otherwise(
            F.pow(2, rint(log2(n)))
        ),
    )
    groups = sorted(
        evidence_df.groupBy(bucketed_evidence).agg(F.sum("label"), count("*")).collect()
    )
    table = np.array(
        [
            [*evidence, toxic_count, row_count]
            for evidence, toxic_count, row_count in groups
        ],
        float,
    )
    table = table.reshape(-1, len(RATIOS) + 3)
    return ToxicityModel(
        dictionaries, _calibrate(table[:, :-2], table[:, -2], table[:, -1])
    )
