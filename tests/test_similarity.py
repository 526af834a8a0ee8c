"""Tests that business similarity search limits shuffle replication and covers every tile."""

from __future__ import annotations

import numpy as np
import pytest

from starboard.operators import similarity
from starboard.operators.similarity import SearchConfig, find_nearest_neighbours
from starboard.workspace import create_small_df
from tests.support import assert_rows

VECTORS_SCHEMA = (
    "business_id string, mass double, terms array<short>, weights array<double>"
)


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the number of vectors shuffled into each tiled search."""
    counts = []
    original_search = similarity._nearest_in_tiles

    def search_spy(assignments_df, *args):
        counts.append(assignments_df.count())
        return original_search(assignments_df, *args)

    monkeypatch.setattr(similarity, "_nearest_in_tiles", search_spy)
    return counts


def _find_neighbours(spark, matrix: np.ndarray, config: SearchConfig):
    rows = [
        (
            f"{n:05}",
            np.linalg.norm(row),
            np.flatnonzero(row).tolist(),
            row[row > 0].tolist(),
        )
        for n, row in enumerate(matrix)
    ]
    return find_nearest_neighbours(
        create_small_df(spark, rows, VECTORS_SCHEMA), matrix.shape[1], 5, config
    )


def _cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    return similarities


def _recall(neighbours_df, matrix: np.ndarray) -> float:
    pairs = neighbours_df.toPandas()
    top_ten_thresholds = np.partition(_cosine_similarities(matrix), -10, axis=1)[:, -10]
    assert len(pairs) == 5 * len(matrix)
    return (
        pairs.similarity >= top_ten_thresholds[pairs.business_id.astype(int)] - 1e-9
    ).mean()


def test_unclustered_vectors_are_shuffled_once(spark, shuffled):
    matrix = np.random.default_rng(1).random((1_500, 30)) ** 3
    config = SearchConfig(tile_size=32, hubs=4)
    assert (
        _recall(_find_neighbours(spark, matrix, config), matrix) >= config.wanted_recall
    )
    assert len(shuffled) == 1 and shuffled[0] <= config.cells * len(matrix)


def test_replication_stays_bounded_with_hot_centroid(spark, shuffled, monkeypatch):
    # Each vector has shared terms plus a few rare ones, so it is closer to the mean than to most others.
    rng = np.random.default_rng(2)
    matrix = rng.random((4_000, 600)) * (rng.random((4_000, 600)) < 0.03)
    matrix[:, :10] = rng.lognormal(0.7, 0.5, (4_000, 1))
    config = SearchConfig(tile_size=32, hubs=32)
    monkeypatch.setattr(similarity, "_BLOCK_RESIDENTS", 450)
    assert (
        _recall(_find_neighbours(spark, matrix, config), matrix) >= config.wanted_recall
    )
    assert sum(shuffled) <= config.cells * len(matrix)


def test_splitting_cell_into_candidate_and_query_blocks_preserves_neighbours(
    spark, monkeypatch
):
    matrix = np.random.default_rng(3).random((300, 12))
    matrix[100:140] = matrix[100]
    monkeypatch.setattr(similarity, "_BLOCK_RESIDENTS", 25)
    monkeypatch.setattr(similarity, "_TILE_VISITORS", 50)
    similarities = _cosine_similarities(matrix)
    nearest = np.argsort(-similarities.round(9), axis=1, kind="stable")[:, :5]
    assert_rows(
        _find_neighbours(spark, matrix, SearchConfig(hubs=0)),
        [
            (
                f"{query_id:05}",
                rank,
                f"{neighbour_id:05}",
                float(similarities[query_id, neighbour_id]),
            )
            for query_id, neighbour_ids in enumerate(nearest)
            for rank, neighbour_id in enumerate(neighbour_ids, 1)
        ],
    )


def test_empty_cells_fall_back_to_hubs_as_neighbours(spark):
    matrix = np.random.default_rng(4).random((100, 12))
    assert (
        _recall(_find_neighbours(spark, matrix, SearchConfig(tile_size=32)), matrix)
        == 1
    )
