"""Data quality queries on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.operators import history, quality
from starboard.operators.cleaning import with_valid_date
from starboard.sources.warehouse import Warehouse


def dropped_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by their missing fields to show what cleaning drops."""
    return quality.count_reviews_by_missing_fields(
        Warehouse(spark, data_dir).table("reviews")
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphaned IDs in the join key columns."""
    warehouse = Warehouse(spark, data_dir)
    table_names = {id_column.partition(".")[0] for id_column in quality.ID_COLUMNS}
    return quality.check_key_integrity(
        {name: warehouse.table(name) for name in table_names}
    )


def business_figures_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each business's reported review count and stars with its stored reviews."""
    warehouse = Warehouse(spark, data_dir)
    return quality.reconcile_business_stats(warehouse.listings(), warehouse.reviews())


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review lateness to show how long yearly and streaming aggregates must stay open."""
    return history.lateness_bands(
        with_valid_date(Warehouse(spark, data_dir).table("reviews"))
    )
