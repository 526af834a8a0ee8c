"""Queries that run each operator with production settings on a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from starboard.llm.context_mixing import ContextMixingModel
from starboard.llm.corpus import FLUENCY_FOLD, LANGUAGE_FOLD, TOXICITY_FOLD, Corpus
from starboard.llm.cover_tree import quantize, top_k
from starboard.llm.jaccard import JaccardJoin
from starboard.llm.languages import LanguageIdentifier
from starboard.llm.mixing import mix_sources
from starboard.llm.packing import chunk_documents, pack
from starboard.llm.repetition import check_repetition
from starboard.llm.shingles import Similarity
from starboard.llm.tokens import count_tokens, tokenizer_path
from starboard.llm.unigrams import UnigramModel


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return Corpus(spark, corpus_dir).table("documents").select("doc_id", "text")


def mixed_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(Corpus(spark, corpus_dir).table("documents"))


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        _read_texts(spark, corpus_dir), Similarity(words=3, threshold=0.9)
    ).classes()


def token_counts(spark: SparkSession, corpus_dir: str, limit: int = 512) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than ``limit`` tokens."""
    counts_df = count_tokens(_read_texts(spark, corpus_dir), tokenizer_path()).drop(
        "text"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def nearest_embeddings(spark: SparkSession, corpus_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for every 50th vector, excluding itself."""
    embeddings = Corpus(spark, corpus_dir).table("embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("embedding"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k)


def packing_plan(documents: DataFrame) -> DataFrame:
    """Assign document chunks to packed sequences, replacing their token ids with a checksum."""
    chunks = chunk_documents(documents, tokenizer_path())
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build the plan for packing all documents into 2,048-token sequences."""
    return packing_plan(_read_texts(spark, corpus_dir))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored_df = (
        Corpus(spark, corpus_dir)
        .toxicity_model()
        .transform(_read_texts(spark, corpus_dir))
    )
    return TOXICITY_FOLD.report(scored_df, "score", "predicted")


def repetition_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return check_repetition(_read_texts(spark, corpus_dir)).drop(
        "text", "repeated_spans"
    )


def fluency_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability under the unigram and context-mixing models."""
    texts = _read_texts(spark, corpus_dir)
    train_df = FLUENCY_FOLD.training(texts)
    unigram_model = UnigramModel.fit(train_df)
    scored_df = ContextMixingModel.fit(train_df).transform(
        texts, before_join=unigram_model.score
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return FLUENCY_FOLD.report(scored_df, *metric_cols)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's primary language and count its language spans."""
    train_df = LANGUAGE_FOLD.training(Corpus(spark, corpus_dir).table("documents"))
    predictions_df = LanguageIdentifier.fit(train_df).transform(
        _read_texts(spark, corpus_dir)
    )
    predictions_df = predictions_df.withColumn("n_spans", size("spans"))
    return LANGUAGE_FOLD.report(predictions_df, "lang_pred", "score", "n_spans")
