"""Queries on user statistics and engagement clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starboard.models import clusters
from starboard.models.persistence import save_model
from starboard.operators import raters
from starboard.sources.warehouse import Warehouse


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's reported statistics alongside those recomputed from their reviews."""
    warehouse = Warehouse(spark, data_dir)
    return raters.build_rater_profiles(warehouse.profiles(), warehouse.reviews())


def user_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save three engagement clusters, and assign each user row a cluster and centroid."""
    users = Warehouse(spark, data_dir).users()
    model = clusters.fit_user_model(users)
    save_model(spark, model, model_path)
    return model.transform(users).select(
        "line_no", "user_id", "cluster", *clusters.CENTRE_COLUMNS
    )


def user_kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize three user clusters that are reproducible across runs and Spark cluster sizes."""
    return clusters.summarize_deterministic_clusters(Warehouse(spark, data_dir).users())


def ratings_by_user_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and review lengths for each deterministic user cluster."""
    warehouse = Warehouse(spark, data_dir)
    model = clusters.fit_deterministic_clusters(warehouse.users())
    return raters.count_ratings_by_cluster(
        model.transform(warehouse.profiles()), warehouse.reviews()
    )


def user_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with k from 2 to 8 to evaluate the choice of k=3."""
    return clusters.cluster_count_sweep(Warehouse(spark, data_dir).users())
