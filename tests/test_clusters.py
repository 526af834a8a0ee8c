"""Tests for user clustering, verified by recomputing distances and means over all points."""

from __future__ import annotations

import numpy as np
import pytest

from starboard.models import clusters
from starboard.models.persistence import load_model
from starboard.plans import users
from starboard.sources.warehouse import Warehouse
from tests.support import assert_rows, query_duckdb

FIGURES = list(clusters.ENGAGEMENT_FEATURES)
CENTRE = list(clusters.CENTRE_COLUMNS)
USERS_SCHEMA = "review_count bigint, average_stars double, fans bigint"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_converged(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assert that centres are the sorted cluster means; return labels and squared distances."""
    assert centres.tolist() == sorted(centres.tolist())
    squared_distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    for cluster, centre in enumerate(centres):
        assert np.allclose(points[labels == cluster].mean(axis=0), centre)
    return labels, squared_distances.min(axis=1)


def test_assigns_users_to_nearest_of_three_converged_centres(spark, data_dir, tmp_path):
    assignments = users.user_clusters(
        spark, data_dir, str(tmp_path / "model")
    ).toPandas()
    reviewers = query_duckdb(data_dir, "FROM reviewers").df()
    rows = reviewers.merge(assignments, on="line_no", validate="one_to_one")
    has_features = rows[FIGURES].notna().all(axis=1)
    assert len(rows) == len(reviewers) and rows[~has_features][
        ["cluster", *CENTRE]
    ].isna().all(axis=None)

    centres = rows.groupby("cluster")[CENTRE].first().to_numpy()
    labels, _ = _assert_converged(rows[has_features][FIGURES].to_numpy(float), centres)
    assert len(centres) == 3 and list(labels) == list(rows.cluster[has_features])

    new_user_df = spark.createDataFrame([(10**6, 4.0, 0)], USERS_SCHEMA)
    assert (
        load_model(spark, str(tmp_path / "model"))
        .transform(new_user_df)
        .first()
        .cluster
        == 2
    )


def test_sweep_converges_for_every_k(spark, data_dir):
    sweep = (
        users.user_cluster_count_sweep(spark, data_dir)
        .orderBy("k", "cluster")
        .toPandas()
    )
    points = (
        query_duckdb(data_dir, "FROM reviewers").df()[FIGURES].dropna().to_numpy(float)
    )
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 9)}
    assert set(sweep.points) == {len(points)}
    for _, fit in sweep.groupby("k"):
        labels, costs = _assert_converged(points, fit[CENTRE].to_numpy())
        assert list(fit.members) == list(np.bincount(labels))
        assert np.allclose(fit.cost, np.bincount(labels, costs))
        assert fit.cost.sum() < ((points - points.mean(axis=0)) ** 2).sum()


def test_no_empty_clusters_with_few_points_at_very_different_scales(spark):
    rows = [(100**power, 3.0, 0) for power in range(6)] + [(1, 3.0, 0)] * 50
    sweep = clusters.cluster_count_sweep(
        spark.createDataFrame(rows, USERS_SCHEMA)
    ).toPandas()
    assert sweep[sweep.members > 0].groupby("k").size().to_dict() == {
        k: k for k in range(2, 7)
    }


def test_two_distinct_points_yield_two_model_clusters_and_no_deterministic_clusters(
    spark,
):
    df = spark.createDataFrame([(1, 3.0, 0), (1, 3.0, 0), (9, 4.0, 2)], USERS_SCHEMA)
    assert_rows(
        clusters.fit_user_model(df).transform(df).select("cluster"), [(0,), (0,), (1,)]
    )
    assert clusters.summarize_deterministic_clusters(df).isEmpty()


def test_deterministic_kmeans_is_independent_of_partitioning(
    spark, small_dir, monkeypatch
):
    users_df = Warehouse(spark, small_dir).users()
    expected = clusters.UserPoints(users_df).kmeans_from_fixed_start()
    monkeypatch.setattr(clusters, "_POINTS_PER_TASK", 10)
    assert (
        clusters.UserPoints(users_df.repartition(5)).kmeans_from_fixed_start()
        == expected
    )


@pytest.mark.parametrize("query", [users.user_clusters, users.user_cluster_count_sweep])
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_missing_centres_are_initialized_from_furthest_points(spark):
    features = [(count, 3.0, 0) for count in (0, 2, 100, 102, 1_000)]
    points = clusters.UserPoints(
        spark.createDataFrame(features, list(clusters.ENGAGEMENT_FEATURES))
    )
    assert points.fill_up([(0.0, 3.0, 0.0)], 3) == [
        (count, 3.0, 0.0) for count in (1, 101, 1_000)
    ]
