"""A unigram model with add-one smoothing, used as a baseline for other language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from starboard.llm import batches
from starboard.llm.tasks import annotate, flat_map_batches, temp_column_name
from starboard.workspace import stage_as_parquet

BROADCAST_WORDS = 1 << 18

_MAX_BROADCAST_WORD_BYTES = 32
_BATCH_BYTES = 8 << 20
_SCORE_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double"


def _tokenize(texts: pa.Array) -> batches.Words:
    return batches.split_words(pc.ascii_lower(texts))


def _count(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield word counts for a batch. The empty word is the end-of-sequence (EOS) token."""
    words = _tokenize(rows["text"])
    vocab = pa.concat_arrays([words.distinct.cast(pa.binary()), pa.array([b""])])
    counts = np.append(np.bincount(words.ids, minlength=len(words.distinct)), len(rows))
    yield pa.record_batch({"word": vocab, "count": counts})


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each ``word`` in the training texts, stored in a DataFrame of any size.

    Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token per text. Null
    texts are treated as empty.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, text_col: str = "text") -> UnigramModel:
        """Count the tokens in all texts, without deduplication."""
        texts = documents.select(col(text_col).alias("text"))
        partial_counts = flat_map_batches(
            texts, _count, "word binary, count long", _BATCH_BYTES
        )
        return cls(
            stage_as_parquet(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
                "unigrams",
            )
        )

    def _frequent(self, limit: int) -> pa.Table:
        """Collect up to ``limit`` frequent short words, using a power-of-two count threshold."""
        short_words = self.counts.filter(
            octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
        )
        count_bits = length(F.bin("count"))
        min_bits, running_total = 65, 0
        for bits, n_words in sorted(
            short_words.groupBy(count_bits).count().collect(), reverse=True
        ):
            if (running_total := running_total + n_words) <= limit:
                min_bits = bits
        return short_words.filter(count_bits >= min_bits).toArrow()

    def score(
        self,
        documents: DataFrame,
        text_col: str = "text",
        broadcast_words: int = BROADCAST_WORDS,
    ) -> DataFrame:
        """Replace ``text_col`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        The score is the sum of ``log10((c + 1) / (N + V + 1))`` over the tokens, where ``c`` is
        the token's training count, ``N`` the total training count and ``V`` the vocabulary size.
        Frequent words use a broadcast lookup to avoid hot join keys; the rest are joined. Every
        row is scored, and existing columns with the output names are overwritten.
        """
        eos_count = F.sum(when(octet_length("word") == 0, col("count")))
        total_tokens, vocab_size, eos_count = self.counts.agg(
            F.sum("count"), count("*"), eos_count
        ).first()
        total_tokens, eos_count = total_tokens or 0, eos_count or 0
        broadcast_counts = documents.sparkSession.sparkContext.broadcast(
            self._frequent(broadcast_words)
        )
        row_id_col, rare_words_col, known_col, log_sum_col = (
            temp_column_name() for _ in range(4)
        )

        def score_frequent_words(texts: pa.Array) -> pa.StructArray:
            words = _tokenize(texts)
            lookup = broadcast_counts.value
            indices = pc.index_in(
                words.distinct, value_set=lookup["word"].cast(pa.large_binary())
            )
            counts = lookup["count"].take(indices).fill_null(0).to_numpy()
            is_missing = (counts == 0)[words.ids]
            n_words = np.diff(words.bounds)
            n_missing = batches.segment_counts(is_missing, words.bounds)
            log_sums = batches.segment_sums(
                np.log10(counts + 1)[words.ids], words.bounds
            ) + np.log10(eos_count + 1)
            rare_words = words.distinct.take(words.ids[is_missing])
            return batches.to_struct_array(
                n_tokens=n_words + 1,
                n_known=n_words - n_missing + (eos_count > 0),
                train_tokens=np.full(len(texts), total_tokens),
                base_score=log_sums
                - (n_words + 1) * np.log10(total_tokens + vocab_size + 1),
                **{
                    rare_words_col: batches.to_list_array(
                        rare_words, batches.sizes_to_offsets(n_missing)
                    )
                },
            )

        schema = f"{_SCORE_SCHEMA}, {rare_words_col} array<binary>"
        partial_scores = annotate(
            documents, text_col, score_frequent_words, schema, _BATCH_BYTES
        )
        partial_scores = stage_as_parquet(
            partial_scores.drop(text_col).withColumn(
                row_id_col, monotonically_increasing_id()
            ),
            "scores",
        )
        rare_counts = partial_scores.select(
            row_id_col, explode(rare_words_col).alias("word")
        ).join(self.counts, "word")
        rare_scores = rare_counts.groupBy(row_id_col).agg(
            count("*").alias(known_col),
            F.sum(log10(col("count") + 1)).alias(log_sum_col),
        )
        final_cols = {
            "n_known": col("n_known") + zeroifnull(known_col),
            "base_score": col("base_score") + zeroifnull(log_sum_col),
        }
        return (
            partial_scores.join(rare_scores, row_id_col, "left")
            .withColumns(final_cols)
            .drop(row_id_col, rare_words_col, known_col, log_sum_col)
        )
