"""Data quality checks for assumptions that the jobs do not otherwise validate."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from starboard.operators import ratings
from starboard.operators.cleaning import missing_review_fields
from starboard.operators.skew import scalar

# Maps each ID column to the primary key it references; primary keys map to themselves.
ID_COLUMNS = {
    "businesses.business_id": "businesses.business_id",
    "reviewers.user_id": "reviewers.user_id",
    "reviews.review_id": "reviews.review_id",
    "reviews.business_id": "businesses.business_id",
    "reviews.user_id": "reviewers.user_id",
    "tips.business_id": "businesses.business_id",
    "checkins.business_id": "businesses.business_id",
}


def count_reviews_by_missing_fields(raw_reviews: DataFrame) -> DataFrame:
    """Count reviews by their missing fields; ``none`` marks the reviews that pass cleaning."""
    counts = raw_reviews.groupBy(missing_review_fields().alias("missing")).count()
    return counts.select(
        coalesce(nullif("missing", lit("")), lit("none")).alias("missing_fields"),
        col("count").alias("reviews"),
        (col("count") / scalar(counts, F.sum("count"))).alias("share"),
    )


def check_key_integrity(
    tables: Mapping[str, DataFrame], id_columns: Mapping[str, str] = ID_COLUMNS
) -> DataFrame:
    """Count the null, duplicate and orphaned IDs in each ID column.

    Columns that reference the same primary key are counted together per ID, which takes one
    shuffle and no joins.
    """
    col_index = {name: index for index, name in enumerate(id_columns)}
    id_dfs, count_exprs, report_exprs = [], [], []
    for name, primary_key in id_columns.items():
        table, column = name.split(".")
        id_dfs.append(
            tables[table].select(
                lit(col_index[primary_key]).alias("listing"),
                col(column).alias("id"),
                lit(col_index[name]).alias("source"),
            )
        )
        count_exprs.append(
            count_if(col("source") == col_index[name]).alias(f"rows_{col_index[name]}")
        )

        row_count = col(f"rows_{col_index[name]}")
        has_id = col("id").isNotNull()
        orphans = F.sum(
            when(has_id & (col(f"rows_{col_index[primary_key]}") == 0), row_count)
        )
        report_exprs.append(
            struct(
                lit(name).alias("id_column"),
                zeroifnull(F.sum(row_count)).alias("total_rows"),
                zeroifnull(F.sum(when(~has_id, row_count))).alias("null_rows"),
                count_if(has_id & (row_count > 0)).alias("distinct_ids"),
                count_if(has_id & (row_count > 1)).alias("repeated_ids"),
                when(lit(name != primary_key), zeroifnull(orphans)).alias(
                    "unlisted_rows"
                ),
            )
        )
    per_id = reduce(DataFrame.union, id_dfs).groupBy("listing", "id").agg(*count_exprs)
    return per_id.agg(array(*report_exprs).alias("reports")).select(inline("reports"))


def reconcile_business_stats(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile each business's reported review count and stars with the review records."""
    reported = listings.withColumn("listed", lit(True))
    actual_count = zeroifnull("reviews")
    return reported.join(
        ratings.aggregate_business_totals(reviews), "business_id", "full"
    ).select(
        "business_id",
        col("listed").isNotNull().alias("listed"),
        col("review_count").alias("stated_count"),
        actual_count.alias("held_count"),
        (col("review_count") - actual_count).alias("count_gap"),
        col("stars").alias("stated_stars"),
        ratings.avg_stars().alias("held_stars"),
        (col("stars") - ratings.avg_stars()).alias("stars_gap"),
    )
