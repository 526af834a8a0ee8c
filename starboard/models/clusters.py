"""K-means clustering of users by their unscaled engagement features.

There are few distinct feature combinations, so all iterations run on deduplicated points, each
weighted by its user count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, try_sum, when

from starboard.functions.numbers import double_sql, double_array_sql
from starboard.models.layout import repartition_evenly
from starboard.operators.ordering import number_rows
from starboard.workspace import run_in_parallel, create_small_df

ENGAGEMENT_FEATURES = ("review_count", "average_stars", "fans")
CENTRE_COLUMNS = tuple(f"centre_{name}" for name in ENGAGEMENT_FEATURES)
CLUSTERS = 3
MAX_ITERATIONS = 300

Point = tuple[float, ...]

_POINTS_PER_TASK = 250_000
_CONVERGENCE_TOLERANCE = 1e-9
_SUMMARY_SCHEMA = f"cluster int, members bigint, {' double, '.join(CENTRE_COLUMNS)} double, cost double"


def _distances_sql(centres: Sequence[Point]) -> str:
    """Build SQL for an array of the row's squared distances to the centres."""
    distances = [
        " + ".join(
            f"pow({name} - {double_sql(coord)}, 2)"
            for name, coord in zip(ENGAGEMENT_FEATURES, centre)
        )
        for centre in centres
    ]
    return f"array({', '.join(distances)})"


def _nearest_sql(centres: Sequence[Point]) -> str:
    """Build SQL for the index of the nearest centre, breaking ties by lowest index."""
    distances = _distances_sql(centres)
    return f"CAST(array_position({distances}, array_min({distances})) - 1 AS INT)"


def cluster_model(centres: Sequence[Point]) -> PipelineModel:
    """Build a model that adds ``cluster`` and its centre, or nulls if any feature is missing."""
    has_features = " AND ".join(
        f"NOT isnan(coalesce({name}, double('NaN')))" for name in ENGAGEMENT_FEATURES
    )
    cluster_sql = (
        f"IF({has_features}, {_nearest_sql(centres)}, NULL)"
        if centres
        else "CAST(NULL AS INT)"
    )
    coordinates_sql = ", ".join(
        f"get({double_array_sql(centre[axis] for centre in centres)}, cluster) AS {name}"
        for axis, name in enumerate(CENTRE_COLUMNS)
    )
    statement = f"SELECT *, {coordinates_sql} FROM (SELECT *, {cluster_sql} AS cluster FROM __THIS__)"
    return PipelineModel([SQLTransformer(statement=statement)])


def _weighted_mean(name: str) -> Column:
    """Return the count-weighted mean, summing as decimals so it is independent of row order."""
    weighted_value = col(name) * col("count")
    decimal_value = weighted_value.try_cast("decimal(38, 16)")
    exact_sum = when(
        count(decimal_value) == count("*"), try_sum(decimal_value).cast("double")
    )
    return coalesce(exact_sum, F.sum(weighted_value)) / F.sum("count")


class UserPoints:
    """Distinct user feature vectors with no missing values, materialized for reuse across fits."""

    def __init__(self, users: DataFrame):
        features_df = users.select(
            *(col(name).cast("double") for name in ENGAGEMENT_FEATURES)
        ).dropna()
        weighted_df = features_df.groupBy(*ENGAGEMENT_FEATURES).count()
        self._points, self.distinct = repartition_evenly(
            weighted_df, ENGAGEMENT_FEATURES, _POINTS_PER_TASK
        )

    def kmeans(self, k: int, seed: int = 42) -> list[Point]:
        """Return the centres of up to ``k`` non-empty clusters, in ascending order."""
        if self.distinct <= k:
            return sorted(
                map(tuple, self._points.select(*ENGAGEMENT_FEATURES).collect())
            )
        assembler = VectorAssembler(
            inputCols=list(ENGAGEMENT_FEATURES), outputCol="features"
        )
        vectors = assembler.transform(self._points)
        estimator = KMeans(
            k=k,
            weightCol="count",
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        )
        model = estimator.fit(vectors)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
        return self.fill_up(
            [tuple(centre.tolist()) for centre, size in clusters if size], k
        )

    def fill_up(self, centres: Sequence[Point], k: int) -> list[Point]:
        """Add furthest-point centres until ``k`` clusters are non-empty. Each lowers the cost."""
        while len(centres) < k:
            distance = expr(f"array_min({_distances_sql(centres)})")
            furthest = self._points.orderBy(
                distance.desc(), *ENGAGEMENT_FEATURES
            ).first()
            centres = self._settle([*centres, furthest[: len(ENGAGEMENT_FEATURES)]])
            centres = [
                centres[cluster_id]
                for cluster_id in self._per_cluster(centres, count("*"))
            ]
        return sorted(centres)

    def kmeans_from_fixed_start(self) -> list[Point]:
        """Fit three centres, initialized at the first, middle and last sorted distinct points."""
        if self.distinct < CLUSTERS:
            return []
        is_initial_centre = col("place").isin(1, self.distinct // 2 + 1, self.distinct)
        initial_centres = number_rows(
            self._points, ENGAGEMENT_FEATURES, "place"
        ).filter(is_initial_centre)
        return self._settle(
            sorted(map(tuple, initial_centres.select(*ENGAGEMENT_FEATURES).collect()))
        )

    def _settle(self, centres: list[Point]) -> list[Point]:
        """Run Lloyd's algorithm, one aggregation per iteration, as Spark ML takes no initial centres."""
        means = [_weighted_mean(name) for name in ENGAGEMENT_FEATURES]
        for _ in range(MAX_ITERATIONS):
            cluster_means = self._per_cluster(centres, *means)
            new_centres = [
                cluster_means.get(cluster_id, centre)
                for cluster_id, centre in enumerate(centres)
            ]
            if new_centres == centres:
                break
            centres = new_centres
        return centres

    def summarize(self, centres: Sequence[Point]) -> list[tuple]:
        """Return each cluster's ID, size, centre coordinates and sum of squared distances."""
        if not centres:
            return []
        cost = expr(f"array_min({_distances_sql(centres)})") * col("count")
        stats_by_cluster = self._per_cluster(centres, F.sum("count"), F.sum(cost))
        stats = [
            stats_by_cluster.get(cluster_id, (0, 0.0))
            for cluster_id in range(len(centres))
        ]
        return [
            (i, size, *centres[i], total_cost)
            for i, (size, total_cost) in enumerate(stats)
        ]

    def _per_cluster(
        self, centres: Sequence[Point], *aggregates: Column
    ) -> dict[int, tuple]:
        grouped = self._points.groupBy(expr(_nearest_sql(centres)))
        return {row[0]: row[1:] for row in grouped.agg(*aggregates).collect()}


def fit_user_model(
    users: DataFrame, k: int = CLUSTERS, seed: int = 42
) -> PipelineModel:
    """Cluster users, assigning cluster IDs in ascending order of their centres."""
    return cluster_model(UserPoints(users).kmeans(k, seed))


def fit_deterministic_clusters(users: DataFrame) -> PipelineModel:
    """Fit three clusters that are reproducible across runs and Spark cluster sizes."""
    return cluster_model(UserPoints(users).kmeans_from_fixed_start())


def summarize_deterministic_clusters(users: DataFrame) -> DataFrame:
    """Return the size, centre and cost of each cluster from ``fit_deterministic_clusters``."""
    points = UserPoints(users)
    clusters = points.summarize(points.kmeans_from_fixed_start())
    return create_small_df(users.sparkSession, clusters, _SUMMARY_SCHEMA)


def cluster_count_sweep(
    users: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return the size, centre and cost of every cluster for each candidate ``k``."""
    spark = users.sparkSession
    points = UserPoints(users)

    def fit_and_summarize(k: int) -> list[tuple]:
        clusters = points.summarize(points.kmeans(k))
        total_users = sum(cluster[1] for cluster in clusters)
        return [(k, total_users, *cluster) for cluster in clusters]

    summaries = run_in_parallel(
        spark, fit_and_summarize, [k for k in k_values if k <= points.distinct]
    )
    rows = [row for clusters in summaries for row in clusters]
    sweep_df = create_small_df(spark, rows, f"k int, points bigint, {_SUMMARY_SCHEMA}")
    return sweep_df.select("k", "cluster", "points", "members", *CENTRE_COLUMNS, "cost")
