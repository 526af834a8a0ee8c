"""Review vocabulary, TF-IDF weighting and keyword extraction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    get,
    greatest,
    inline,
    inline_outer,
    lit,
    ln,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    split,
    struct,
    unwrap_udt,
    when,
    xxhash64,
)

from starboard.functions.numbers import ranking_key
from starboard.functions.text import terms, terms_sql
from starboard.operators.ordering import top_n_per_group
from starboard.operators.skew import SALT_COLUMN, HotKeys, with_aggregates
from starboard.workspace import num_bounded_partitions, materialize

VOCABULARY_SIZE = 1_000

# Sentinel values: real terms are never empty and never have a negative index. Adding one sentinel
# to each document lets a single pass count both documents and terms.
_EVERY_TEXT, _EVERY_TEXT_INDEX = "", -1

# Approximate bytes of review text per additional distinct term for a business.
_TEXT_BYTES_PER_TERM = 32


def build_vocabulary_table(texts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent terms in ``text`` with counts and inverse document frequencies.

    Code point order breaks ties at the size limit and determines ``term_index``.
    """
    distinct_terms = array_append(array_distinct("all"), _EVERY_TEXT)
    exploded_terms = (
        texts.select(terms("text").alias("all"))
        .select(
            F.size("all").alias("size"),
            concat("all", distinct_terms).alias("all_then_distinct"),
        )
        .select("size", posexplode_outer("all_then_distinct").alias("place", "term"))
    )
    counts = exploded_terms.groupBy("term").agg(
        count_if(col("place") < col("size")).alias("total_count"),
        count_if(col("place") >= col("size")).alias("doc_count"),
    )
    is_term = col("term") != _EVERY_TEXT
    top_terms = counts.orderBy(is_term, desc("total_count"), "term").limit(size + 1)

    # This unpartitioned window covers only the selected terms. The sentinel sorts first.
    term_window = Window.orderBy("term")
    num_documents = first("doc_count").over(term_window)
    return top_terms.select(
        "term",
        (row_number().over(term_window) - 2).alias("term_index"),
        "total_count",
        "doc_count",
        (1 + ln((1 + num_documents) / (1 + col("doc_count")))).alias("idf"),
    ).filter(is_term)


@dataclass(frozen=True)
class Vocabulary:
    """Terms in index order with their inverse document frequencies."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def fit(cls, texts: DataFrame, size: int = VOCABULARY_SIZE) -> Vocabulary:
        """Fit a vocabulary on the ``text`` column."""
        rows = sorted(
            build_vocabulary_table(texts, size).collect(),
            key=lambda row: row.term_index,
        )
        return cls(tuple(row.term for row in rows), tuple(row.idf for row in rows))

    def stages(self, output_col: str) -> list[Transformer]:
        """Return stateless, streaming-safe stages mapping ``text`` to a unit-norm TF-IDF vector."""
        return [
            SQLTransformer(
                statement=f"SELECT *, {terms_sql('text')} AS _terms FROM __THIS__"
            ),
            # Spark rejects an empty vocabulary, so fall back to the sentinel, which never matches.
            CountVectorizerModel.from_vocabulary(
                list(self.terms or [_EVERY_TEXT]),
                inputCol="_terms",
                outputCol="_counts",
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(self.idf or [0.0]),
                inputCol="_counts",
                outputCol="_scaled",
            ),
            Normalizer(inputCol="_scaled", outputCol=output_col),
        ]

    def with_weights(self, texts: DataFrame) -> DataFrame:
        """Add ``weights``: an array of ``term_index`` and ``weight`` for the terms of each text."""
        vectors = PipelineModel(self.stages("_vector")).transform(texts)
        sparse = vectors.select(*texts.columns, unwrap_udt("_vector").alias("_sparse"))
        weights = arrays_zip(
            col("_sparse.indices").alias("term_index"),
            col("_sparse.values").alias("weight"),
        )
        return sparse.select(*texts.columns, weights.alias("weights"))

    def term_at(self, index: Column) -> Column:
        """Look up a vocabulary term by its index."""
        return get(split(lit(" ".join(self.terms)), " "), index).alias("term")


def compute_term_weights(
    reviews: DataFrame, vocabulary: Vocabulary, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``term_index`` and ``weight`` per vocabulary term in each review."""
    weighted = vocabulary.with_weights(reviews.select(*keep_cols, "text"))
    # An inner explode would make Spark recompute every vector to check whether it is empty.
    return weighted.select(*keep_cols, inline_outer("weights")).dropna(
        subset=["term_index"]
    )


def rank_terms_by_star(
    reviews: DataFrame, vocabulary: Vocabulary, top_n: int = 20
) -> DataFrame:
    """Return the top terms per star rating by lift: mean weight minus the mean over all reviews."""
    index = col("term_index")
    sentinel = struct(
        lit(_EVERY_TEXT_INDEX).alias("term_index"), lit(1.0).alias("weight")
    )
    weight_sums = materialize(
        vocabulary.with_weights(reviews.select("stars", "text"))
        .select("stars", inline(array_append("weights", sentinel)))
        .groupBy("stars", index)
        .agg(F.sum("weight").alias("weight"))
    )
    doc_count = F.sum(when(index == _EVERY_TEXT_INDEX, col("weight")))
    total_docs = weight_sums.agg(doc_count).first()[0]
    # One row per vocabulary term, so this is small enough to broadcast.
    global_means = weight_sums.groupBy(index).agg(
        (F.sum("weight") / total_docs).alias("overall")
    )
    lifts = (
        weight_sums.withColumn(
            "mean_weight", col("weight") / doc_count.over(Window.partitionBy("stars"))
        )
        .filter(index != _EVERY_TEXT_INDEX)
        .join(broadcast(global_means), "term_index")
        .withColumn("lift", col("mean_weight") - col("overall"))
    )
    top_terms = top_n_per_group(
        lifts, [ranking_key("lift").desc(), index], top_n, ["stars"]
    )
    return top_terms.select(
        "stars", "rank", vocabulary.term_at(index), "mean_weight", "lift"
    )


@dataclass(frozen=True)
class SaltedBusinessTexts:
    """Review texts split by ``business_id`` and salt into partitions of bounded size.

    Grouping by business, salt and term needs no further shuffle. Only the ``hot`` businesses,
    which have too much text for one partition, have more than one salt.
    """

    rows: DataFrame
    hot: HotKeys
    tasks: int

    @classmethod
    def deal(cls, reviews: DataFrame) -> SaltedBusinessTexts:
        """Salt and repartition reviews based on the text volume of each business."""
        texts = reviews.select("business_id", "text")
        estimated_terms = F.sum(
            greatest(ceil(octet_length("text") / _TEXT_BYTES_PER_TERM), lit(1))
        )
        key_sizes = materialize(
            texts.groupBy(xxhash64("business_id")).agg(estimated_terms.alias("count"))
        )
        num_partitions = num_bounded_partitions(
            reviews.sparkSession, key_sizes.agg(F.sum("count")).first()[0] or 0
        )
        hot_keys = HotKeys.among(key_sizes, ["business_id"], num_partitions)
        # Assign a business's salts to consecutive partitions, since hashing would cause collisions.
        partition_id = (
            pmod(F.hash("business_id"), num_partitions) + col(SALT_COLUMN)
        ) % num_partitions
        return cls(
            hot_keys.split(texts)
            .withColumn(SALT_COLUMN, partition_id)
            .repartitionById(num_partitions, SALT_COLUMN),
            hot_keys,
            num_partitions,
        )


def _count_terms(texts: SaltedBusinessTexts) -> DataFrame:
    """Count the ``occurrences`` of each term per business, in partitions of bounded size.

    Non-skewed businesses need no further shuffle. Partial counts for hot keys are merged by
    business and term, which keeps their terms distributed across all partitions.
    """
    exploded_term = explode(array_append(terms("text"), _EVERY_TEXT))
    counts = materialize(
        texts.rows.select("business_id", SALT_COLUMN, exploded_term.alias("term"))
        .groupBy("business_id", SALT_COLUMN, "term")
        .agg(count("*").alias("occurrences"))
        .drop(SALT_COLUMN)
    )
    if not texts.hot.pieces:
        return counts
    hot_key_counts = materialize(
        counts.filter(texts.hot.is_hot())
        .repartition(texts.tasks, "business_id", "term")
        .groupBy("business_id", "term")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return counts.filter(~texts.hot.is_hot()).unionByName(hot_key_counts)


def extract_business_keywords(reviews: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each business's top terms by TF-IDF, treating its reviews as a single document."""
    counts = _count_terms(SaltedBusinessTexts.deal(reviews))
    is_term = col("term") != _EVERY_TEXT
    num_businesses = counts.filter(~is_term).count()
    term_counts = counts.filter(is_term)
    score = col("occurrences") * ln((1 + num_businesses) / (1 + col("businesses")))
    with_doc_freq = with_aggregates(
        term_counts, ["term"], keep_tasks=True, businesses=count("*")
    )
    scored = with_doc_freq.withColumn("score", score)
    top_terms = top_n_per_group(
        scored, [ranking_key("score").desc(), "term"], top_n, ["business_id"]
    )
    return top_terms.select(
        "business_id", "rank", "term", "occurrences", "businesses", "score"
    )
