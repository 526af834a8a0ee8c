"""Tests for dual-tree search, using brute-force scoring as the reference."""

from __future__ import annotations

import itertools
import tracemalloc
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starboard.llm import cover_tree, queries
from starboard.llm.cover_tree import CoverTree, DualTreeSearch, quantize, top_k
from starboard.llm.queries_sql import HIGHEST_INNER_PRODUCTS
from starboard.workspace import create_small_df
from tests.llm.support import LARGE_SCALE_SETTINGS, fetch_duckdb_rows, get_physical_plan
from tests.support import assert_rows, settings

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(query_rows, candidate_rows, k):
    for query_id, query_vector in query_rows:
        scored = [
            (-sum(map(int.__mul__, query_vector, vector)), n)
            for n, vector in candidate_rows
            if n != query_id
        ]
        for rank, (score, neighbor_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, neighbor_id, -score


def make_clustered_vectors(rng, count):
    centers = rng.integers(-300, 300, (25, 12))
    return centers[rng.integers(25, size=count)] + rng.integers(-8, 8, (count, 12))


DISTRIBUTIONS = {
    "uniform": lambda rng: rng.integers(-50, 50, (400, 32)),
    "clustered": lambda rng: make_clustered_vectors(rng, 400),
    "mostly ties": lambda rng: rng.integers(-1, 2, (400, 3)),
    "all equal": lambda rng: np.full((60, 4), 7),
    "all negative": lambda rng: np.array([[-5, -5], *rng.integers(1, 90, (6, 2))]),
    "many scales": lambda rng: rng.integers(-9, 9, (300, 2))
    << rng.integers(0, 20, (300, 1)),
    "just within singles": lambda rng: 1_445 + rng.integers(-2, 3, (200, 4)),
    "beyond singles": lambda rng: 2_050 + rng.integers(-2, 3, (200, 4)),
    "beyond doubles": lambda rng: 2**30 + rng.integers(-2, 3, (200, 4)),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
@pytest.mark.parametrize("k", [1, 5])
def test_single_block_pair_matches_brute_force(shape, k):
    points = DISTRIBUTIONS[shape](np.random.default_rng(k))
    ids = np.random.default_rng(0).permutation(len(points))
    search = DualTreeSearch(ids[::7], points[::7], ids, points, k)
    rows = list(zip(ids.tolist(), points.tolist()))
    expected = [row[2:] for row in brute_force_knn(rows[::7], rows, k)]
    assert (
        list(zip(search.ids.ravel().tolist(), search.scores.ravel().tolist()))
        == expected
    )


def test_tree_satisfies_covering_nesting_and_separation_invariants():
    points = make_clustered_vectors(np.random.default_rng(1), 600)
    tree = CoverTree(points)
    for node in np.flatnonzero(~tree.is_leaf):
        members, children = tree.members[node], tree.children(np.array([node]))[0]
        distances = np.linalg.norm(points[members] - tree.position[node], axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        assert tree.center[children[0]] == tree.center[node]
        assert sorted(n for child in children for n in tree.members[child]) == sorted(
            members
        )
        for left, right in itertools.combinations(tree.position[children], 2):
            assert np.linalg.norm(left - right) >= tree.radius[children].max()


@pytest.mark.parametrize("shape", ["uniform", "clustered", "mostly ties", "all equal"])
@pytest.mark.parametrize("radius", [1, 25, 200])
def test_assigns_each_point_to_first_covering_center(shape, radius):
    points = DISTRIBUTIONS[shape](np.random.default_rng(7))
    expected = []
    remaining = members = np.arange(len(points))
    while len(remaining):
        is_covered = ((points[remaining] - points[remaining[0]]) ** 2).sum(
            axis=1
        ) <= radius**2
        expected.append(remaining[is_covered].tolist())
        remaining = remaining[~is_covered]
    groups = cover_tree._build_cover(members, points.astype(float), radius)
    assert [group.tolist() for group in groups] == expected


def test_indexing_scattered_points_batches_distance_computations():
    points = np.random.default_rng(8).choice([-1, 1], (2_000, 256))
    with mock.patch.object(cover_tree, "_near", wraps=cover_tree._near) as near_spy:
        CoverTree(points)
    assert near_spy.call_count < len(points) / 10


def test_prunes_most_pairs_on_clustered_data():
    points = make_clustered_vectors(np.random.default_rng(2), 5_000)
    ids = np.arange(5_000)
    search = DualTreeSearch(ids[::10], points[::10], ids, points, 5)
    assert search.scored_pairs < 0.1 * 500 * 5_000


def test_batches_queries_with_same_candidates():
    points = np.random.default_rng(4).integers(-50, 50, (2_000, 48))
    ids = np.arange(2_000)
    offer_spy = mock.create_autospec(
        DualTreeSearch._offer, side_effect=DualTreeSearch._offer
    )
    with mock.patch.object(DualTreeSearch, "_offer", offer_spy):
        DualTreeSearch(ids[:500], points[:500], ids, points, 5)
    assert offer_spy.call_count < 50


def test_bound_computation_limits_peak_memory():
    points = make_clustered_vectors(np.random.default_rng(9), 300)
    ids = np.arange(300)
    search = DualTreeSearch(ids, points, ids, points, 5)
    expected = np.tile(search._promising(ids[:100], ids), 100)
    tracemalloc.start()
    actual = search._promising(ids[:100], np.tile(ids, 100))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(actual, expected)
    assert peak_bytes < 8 * actual.size


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
@pytest.mark.parametrize("k", [3, 500])
def test_self_search_handles_duplicate_ids_and_fewer_than_k_neighbors(shape, k):
    points = DISTRIBUTIONS[shape](np.random.default_rng(5))
    ids = np.random.default_rng(6).integers(-20, 20, len(points))
    search = DualTreeSearch(ids, points, ids, points, k)
    rows = list(zip(ids.tolist(), points.tolist()))
    for row, neighbor_ids, scores in zip(
        rows, search.ids.tolist(), search.scores.tolist()
    ):
        actual = [
            pair
            for pair in zip(neighbor_ids, scores)
            if pair[1] != cover_tree._NO_SCORE
        ]
        assert actual == [match[2:] for match in brute_force_knn([row], rows, k)]


def test_multi_block_search_handles_skew_and_duplicate_rows(spark):
    points = make_clustered_vectors(np.random.default_rng(3), 300).tolist()
    rows = [*enumerate(points + [points[0]] * 150), *[(9, points[9])] * 40]
    df = create_small_df(spark, rows, VECTORS_SCHEMA).withColumn("score", lit("other"))
    with settings(spark, LARGE_SCALE_SETTINGS):
        query_df = df.filter("vec_id % 9 = 0")
        result_df = top_k(query_df, df, 5, queries_per_block=20, points_per_block=64)
        assert_rows(result_df, brute_force_knn(rows[:450:9], rows, 5))


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30],
        [2e7, 0.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (None, [1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    df = create_small_df(spark, rows, "vec_id long, embedding array<float>")
    df = df.withColumn("embedding", quantize(col("embedding")))
    quantized_rows = [(0, [256, -1]), (1, [128]), (2, [])]
    assert_rows(top_k(df, df, 5), brute_force_knn(quantized_rows, quantized_rows, 5))


def test_duplicate_query_id_uses_smallest_valid_vector(spark):
    invalid_rows = [(1, None), (1, [None, 1]), (1, [-3 * 10**9, 0]), (None, [9, 9])]
    valid_rows = [
        (1, [5, 1]),
        (1, [2, 1]),
        (2, [3 * 10**9 - 1, 0]),
        (3, [1, 1]),
        (3, [1, 1]),
    ]
    df = create_small_df(spark, invalid_rows + valid_rows, VECTORS_SCHEMA)
    assert_rows(
        top_k(df, df, 5, points_per_block=2),
        brute_force_knn(valid_rows[1:4], valid_rows, 5),
    )


def test_accepts_large_components_and_skips_vectors_with_nulls(spark):
    values = [sign * (2**15 + delta) for sign in (-1, 1) for delta in (-1, 0, 1)]
    valid_rows = [(n, [value, 1]) for n, value in enumerate(values)]
    invalid_rows = [
        (n, [value, None]) for n, value in enumerate([*values, 0, None], 10)
    ]
    df = create_small_df(
        spark,
        [*valid_rows, *invalid_rows, (20, [-(2**63)]), (21, [2**63 - 1])],
        VECTORS_SCHEMA,
    )
    assert_rows(top_k(df, df, 20), brute_force_knn(valid_rows, valid_rows, 20))


def test_computes_vectors_once_per_side(spark, large_dir):
    assert (
        get_physical_plan(queries.nearest_embeddings(spark, large_dir)).count(
            "transform("
        )
        == 2
    )


def test_empty_or_single_row_input_returns_no_neighbors(spark):
    single_row_df = create_small_df(spark, [(1, [2])], VECTORS_SCHEMA)
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)
    for inputs in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert top_k(*inputs, 5).collect() == []


def test_nearest_embeddings_matches_sql_without_joins(spark, large_dir):
    result_df = queries.nearest_embeddings(spark, large_dir)
    assert "Join" not in get_physical_plan(result_df)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(
        result_df, fetch_duckdb_rows(large_dir, HIGHEST_INNER_PRODUCTS, ["embeddings"])
    )
