"""Text analysis queries on reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starboard.operators import similarity, sketches, terms
from starboard.sources.warehouse import Warehouse


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent review terms with their inverse document frequencies."""
    return terms.build_vocabulary_table(
        Warehouse(spark, data_dir).reviews_to_tokenize()
    )


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights over the vocabulary for each review."""
    reviews = Warehouse(spark, data_dir).reviews_to_tokenize()
    vocabulary = terms.Vocabulary.fit(reviews)
    weights = terms.compute_term_weights(reviews, vocabulary, "line_no")
    return weights.select("line_no", vocabulary.term_at(col("term_index")), "weight")


def top_terms_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms for each star rating."""
    reviews = Warehouse(spark, data_dir).reviews_to_tokenize()
    return terms.rank_terms_by_star(reviews, terms.Vocabulary.fit(reviews))


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five keywords for each business from all its reviews."""
    return terms.extract_business_keywords(
        Warehouse(spark, data_dir).reviews_to_tokenize()
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent terms with bounded error, for vocabularies too large to count exactly."""
    return sketches.estimate_frequent_terms(
        Warehouse(spark, data_dir).reviews_to_tokenize()
    )


def approx_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's five approximate nearest neighbours by review text similarity."""
    reviews = Warehouse(spark, data_dir).reviews_to_tokenize()
    return similarity.find_similar_businesses(reviews, terms.Vocabulary.fit(reviews))
