"""Queries that merge the stored tables with the newer archived export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.jobs.merging import BusinessStore, RatingStore, ReviewStore
from starboard.operators.ranking import lookup_names
from starboard.sources.warehouse import Warehouse
from starboard.workspace import new_scratch_path


def lookup_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest exported name for each business row by ID."""
    warehouse = Warehouse(spark, data_dir)
    ids = warehouse.businesses().select("line_no", "business_id")
    with_names = lookup_names(ids, warehouse.export_records("business"))
    return with_names.select("line_no", "business_id", "found", "name")


def upsert_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exported businesses and return the table with the merge outcome for each ID."""
    warehouse = Warehouse(spark, data_dir)
    store = BusinessStore(spark, new_scratch_path(spark, "businesses"))
    store.start(warehouse.businesses())
    outcomes = store.merge(warehouse.export_records("business"))
    return (
        store.table.read()
        .join(outcomes, "business_id", "left")
        .fillna({"outcome": "unchanged"})
    )


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and edited reviews from the export and return the latest version of each."""
    warehouse = Warehouse(spark, data_dir)
    store = ReviewStore(spark, new_scratch_path(spark, "reviews"))
    store.start(warehouse.reviews())
    store.merge(warehouse.export_records("review"))
    return store.table.read()


def incremental_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored per-business statistics with the exported reviews."""
    warehouse = Warehouse(spark, data_dir)
    store = RatingStore(spark, new_scratch_path(spark, "ratings"))
    store.start(warehouse.reviews())
    store.add(warehouse.export_records("review"), "export")
    return store.statistics()
