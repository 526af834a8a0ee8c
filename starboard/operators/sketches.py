"""Estimates with bounded error from mergeable sketches, where exact answers shuffle too much."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lpad,
    spark_partition_id,
    xxhash64,
    year,
)

from starboard.functions.numbers import double_array_sql
from starboard.functions.text import terms
from starboard.operators.categories import join_categories
from starboard.workspace import materialize

# 2**14 registers give a standard error of 0.8%.
_AUDIENCE_SKETCH_BITS = 14

# Sketches of the input partitions are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_category_audience(
    listings: DataFrame, dated_reviews: DataFrame
) -> DataFrame:
    """Estimate distinct reviewers for each category, per year and over ``all`` years.

    One HyperLogLog sketch per business and year is rolled up, so user ids are never exploded
    across categories or periods.
    """
    # Hash first, because the sketch would ignore an empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("user_id"), _AUDIENCE_SKETCH_BITS)
    business_sketches = dated_reviews.groupBy(
        "business_id", year("date").alias("year")
    ).agg(count("*").alias("reviews"), sketch.alias("users"))
    merge_exprs = (
        F.sum("reviews").alias("reviews"),
        hll_union_agg("users").alias("users"),
    )
    periods = array(lpad(col("year").cast("string"), 4, "0"), lit("all"))
    return (
        join_categories(business_sketches, listings)
        .groupBy("category", "year")
        .agg(*merge_exprs)
        .withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(*merge_exprs)
        .select(
            "category",
            "period",
            "reviews",
            hll_sketch_estimate("users").alias("reviewers"),
        )
    )


def estimate_frequent_terms(
    texts: DataFrame, inverse_support: int = 10_000
) -> DataFrame:
    """Find every term that makes up at least ``1 / inverse_support`` of all occurrences.

    Counts come from a fixed-size frequent-items sketch. It never undercounts, and overcounts by
    less than half the threshold, so no term under half the threshold is returned.
    """
    # The error of a sketch that tracks m items is below 3.5 / m of all occurrences.
    max_items_tracked = 7 * inverse_support
    occurrences = texts.select(
        (spark_partition_id() % _MERGE_GROUPS).alias("part"), "text"
    ).select("part", explode(terms("text")).alias("term"))
    partial_sketches = occurrences.groupBy("part").agg(
        count("*").alias("total"),
        expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_terms = merged_sketch.select(
        "total", inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})"))
    )
    return top_terms.filter(col("count") >= col("total") / inverse_support).select(
        col("item").alias("term"),
        col("count").alias("occurrences"),
        col("total").alias("total_occurrences"),
    )


def with_percentile(
    df: DataFrame, value_col: str, num_quantiles: int = 1_000
) -> DataFrame:
    """Add ``percentile``: the approximate percentage of rows at or below each ``value_col``.

    Rows are bucketed by ``num_quantiles`` approximate quantiles to avoid a global sort.
    """
    df = materialize(df)
    quantiles = df.approxQuantile(
        value_col,
        [(i + 1) / num_quantiles for i in range(num_quantiles)],
        1 / num_quantiles,
    )
    rank_by_quantile = {quantile: rank for rank, quantile in enumerate(quantiles, 1)}
    if not rank_by_quantile:
        return df.withColumn("percentile", lit(None).cast("double"))
    edges = sorted(rank_by_quantile)
    bucketizer = Bucketizer(
        splits=[-float("inf"), *edges, float("inf")],
        inputCol=value_col,
        outputCol="_bucket",
    )
    percentiles_sql = double_array_sql(
        [0, *(100 * rank_by_quantile[edge] / num_quantiles for edge in edges)]
    )
    percentile = expr(f"{percentiles_sql}[CAST(_bucket AS INT)]")
    return bucketizer.transform(df).withColumn("percentile", percentile).drop("_bucket")
