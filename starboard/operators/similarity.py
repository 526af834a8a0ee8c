"""Approximate nearest neighbour search over businesses, by cosine similarity of review text.

As in an inverted file (IVF) index, businesses are partitioned into cells around centroids fitted
on a bounded sample. Each business is a candidate (``resident``) in one primary cell and a query
(``visitor``) in its nearest few. Oversized cells get a balance penalty, which reassigns borderline
businesses to another centroid. Businesses with the most reviews are close to many others, so every
query is also compared with these hubs.

An exact search on a few probe queries estimates the recall of a partitioning before any vector is
shuffled. While recall is below target the cells are made larger, falling back to a single cell,
where the search is exact. Hard input therefore costs more comparisons, but the vectors are shuffled
only once: one copy per cell searched, or per block of a cell too large for one task.

Functions that run on executors are closures, so executors do not need this library installed.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starboard.functions.numbers import RANKING_DECIMALS, ranking_key
from starboard.operators.ordering import top_n_per_group
from starboard.operators.skew import SALT_COLUMN, broadcast_if_small, skew_lookup_join
from starboard.operators.terms import (
    SaltedBusinessTexts,
    Vocabulary,
    compute_term_weights,
)
from starboard.workspace import num_bounded_partitions, materialize, create_small_df

logger = logging.getLogger(__name__)

# Centroids are fitted on at most about 32,768 businesses. All businesses are then assigned cells.
_MAX_CENTROIDS = 2_048
_SAMPLES_PER_CENTROID = 16
_KMEANS_ITERATIONS = 6

# Balance penalties are fitted on a second sample of the same size. They target cells of at most
# this multiple of the mean size, and are raised for cells that exceed it beyond the tolerance.
_MAX_CELL_RATIO = 8
_BALANCE_TOLERANCE = 1.25
_BALANCE_ITERATIONS = 32

# A task holds one block of a cell's candidates in memory and processes queries in batches.
_BLOCK_RESIDENTS = 32_768
_BATCH_ROWS = 256
# Splitting a cell's queries across tasks replicates its candidates, so each task gets enough
# queries to keep the replicas below a quarter of the query count.
_TILE_VISITORS = 16_384
_QUERIES_PER_CANDIDATE = 4
# A vector is about the size of this many narrow rows.
_ROWS_PER_VECTOR = 25

_FLOAT32_EPS = float(np.finfo(np.float32).eps)
_VECTOR_COLUMNS = ("business_id", "mass", "terms", "weights")
_NEIGHBOURS_SCHEMA = "business_id string, neighbour_id string, similarity double"

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SearchConfig:
    """Search tuning parameters. Larger values improve recall at the cost of runtime."""

    # The number of cells that each business searches.
    cells: int = 8
    # Target mean number of queries per cell, which limits the number of cells.
    tile_size: int = 1_024
    hubs: int = 512
    probes: int = 256
    # The fraction of the k returned neighbours that must be among the true 2k nearest.
    wanted_recall: float = 0.9


DEFAULT_SEARCH_CONFIG = SearchConfig()


def build_business_vectors(reviews: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Sum review term weights into a sparse vector (``terms``, ``weights``) per business.

    ``mass`` is the vector's L2 norm, which grows with the number of reviews.
    """
    texts = SaltedBusinessTexts.deal(reviews)
    term_index = col("term_index").cast(
        "short" if len(vocabulary.terms) <= 2**15 else "int"
    )
    entry = struct(term_index.alias("term_index"), "weight")
    return (
        compute_term_weights(texts.rows, vocabulary, "business_id", SALT_COLUMN)
        .groupBy("business_id", SALT_COLUMN, "term_index")
        .agg(F.sum("weight").alias("weight"))
        .repartition(texts.tasks, "business_id")
        .groupBy("business_id", "term_index")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("business_id")
        .agg(
            sqrt(F.sum(F.pow("weight", 2))).alias("mass"),
            sort_array(collect_list(entry)).alias("entries"),
        )
        .withColumns(
            {"terms": col("entries.term_index"), "weights": col("entries.weight")}
        )
        .drop("entries")
    )


def _make_densifier(dimensions: int) -> Callable[..., np.ndarray]:
    """Return an executor function that converts sparse vectors to a dense, L2-normalized matrix."""

    def densify(vectors: pa.RecordBatch, dtype: type = np.float64) -> np.ndarray:
        matrix = np.zeros((len(vectors), dimensions), dtype)
        for start in range(0, len(vectors), _BATCH_ROWS):
            batch = vectors.slice(start, _BATCH_ROWS)
            row_idx = np.repeat(
                np.arange(len(batch)), batch["terms"].value_lengths().to_numpy()
            )
            weights = (
                batch["weights"].flatten().to_numpy()
                / batch["mass"].to_numpy()[row_idx]
            )
            matrix[start + row_idx, batch["terms"].flatten().to_numpy()] = weights
        return matrix

    return densify


def _make_knn_search(
    dimensions: int, count: int
) -> Callable[[pa.RecordBatch, _Batches], _Batches]:
    """Return an executor function that finds the ``count`` nearest candidates for each query.

    A single-precision pass prunes only candidates too far below the cutoff for rounding error to
    matter. The rest are reranked in double precision.
    """
    densify = _make_densifier(dimensions)
    tolerance = (dimensions + 2) * _FLOAT32_EPS

    def knn_search(candidates: pa.RecordBatch, query_batches: _Batches) -> _Batches:
        id_order = pc.sort_indices(candidates["business_id"]).to_numpy()
        candidates_f32 = densify(candidates, np.float32)
        k = min(count + 1, len(candidates))
        for queries in query_batches:
            for start in range(0, len(queries), _BATCH_ROWS):
                batch = queries.slice(start, _BATCH_ROWS)
                query_matrix = densify(batch)
                cosines_f32 = query_matrix.astype(np.float32) @ candidates_f32.T
                thresholds = np.partition(cosines_f32, -k, axis=1)[:, [-k]] - tolerance
                shortlist = candidates.take(
                    id_order[(cosines_f32 >= thresholds).any(axis=0)[id_order]]
                )

                cosines = query_matrix @ densify(shortlist).T
                order = np.argsort(
                    -cosines.round(RANKING_DECIMALS), axis=1, kind="stable"
                )
                query_idx = np.repeat(np.arange(len(batch)), k)
                neighbour_idx = order[:, :k].ravel()
                query_ids = batch["business_id"].take(query_idx)
                neighbour_ids = shortlist["business_id"].take(neighbour_idx)
                is_not_self = np.array(pc.not_equal(query_ids, neighbour_ids)).reshape(
                    -1, k
                )
                pairs = [
                    query_ids,
                    neighbour_ids,
                    pa.array(cosines[query_idx, neighbour_idx]),
                ]
                pairs = pa.record_batch(
                    pairs, ["business_id", "neighbour_id", "similarity"]
                )
                yield pairs.filter(
                    (is_not_self & (is_not_self.cumsum(axis=1) <= count)).ravel()
                )

    return knn_search


def _collect_top_vectors(
    vectors: DataFrame, order_by: Column, count: int
) -> pa.RecordBatch:
    """Collect the first ``count`` vectors by ``order_by``, without shuffling the rest."""
    top_ids = (
        vectors.select("business_id", "mass")
        .orderBy(order_by, "business_id")
        .limit(count)
    )
    top_vectors = vectors.join(broadcast(top_ids), "business_id", "left_semi").select(
        *_VECTOR_COLUMNS
    )
    (batch,) = (
        top_vectors.toArrow().sort_by("business_id").combine_chunks().to_batches()
    )
    return batch


def _assign_roles(vectors: DataFrame, hubs: pa.RecordBatch, count: int) -> DataFrame:
    """Flag hubs as ``hub`` and all other neighbour candidates as ``resident``.

    Ties are broken by lowest id, so only the first ``count + 1`` of a set of duplicate vectors can
    be neighbours. The rest are queries only, which avoids quadratic comparisons among duplicates.
    """
    quantized_weights = transform(
        "weights", lambda w: floor(w / col("mass") * 1e11 + 0.5)
    )
    fingerprinted = vectors.withColumn("wording", xxhash64("terms", quantized_weights))
    ids = fingerprinted.select("wording", col("business_id").alias("cut"))
    ranked_ids = top_n_per_group(ids, ["cut"], count + 2, ["wording"])
    duplicate_cutoffs = materialize(
        ranked_ids.filter(col("rank") == count + 2).drop("rank")
    )
    is_hub = col("business_id").isin(hubs["business_id"].to_pylist())
    is_candidate = ~is_hub
    if not duplicate_cutoffs.isEmpty():
        vectors = skew_lookup_join(
            fingerprinted, broadcast_if_small(duplicate_cutoffs), "wording"
        )
        is_candidate &= col("cut").isNull() | (col("business_id") < col("cut"))
    return vectors.select(
        *_VECTOR_COLUMNS, is_hub.alias("hub"), is_candidate.alias("resident")
    )


def _sample_unit_vectors(
    vectors: DataFrame, dimensions: int, businesses: int, size: int, seed: int
) -> np.ndarray:
    """Sample unit vectors at a rate of about ``size / businesses``, deterministically by id."""
    bucketed = vectors.withColumn(
        "lot", pmod(xxhash64("business_id", lit(seed)), businesses)
    )
    sample = bucketed.filter(col("lot") < size).toArrow()
    sorted_sample = sample.sort_by([("lot", "ascending"), ("business_id", "ascending")])
    chunks = [
        _make_densifier(dimensions)(batch, np.float32)
        for batch in sorted_sample.to_batches()
    ]
    return np.vstack([np.empty((0, dimensions), np.float32), *chunks])


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit up to ``num_centroids`` by spherical k-means, initialized from the first points."""
    centroids = points[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        chunks = np.array_split(points, _SAMPLES_PER_CENTROID)
        assignments = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.stack(
            [points[assignments == cell].sum(axis=0) for cell in np.unique(assignments)]
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _fit_balance_penalties(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Fit a penalty per centroid, subtracted from its cosine similarity to limit cell size.

    A centroid near the global mean is assigned a fixed fraction of all businesses. As the data
    grows, its cell would be split into ever more blocks, with each query replicated to every block.
    """
    cosines = points @ centroids.T
    penalties = np.zeros(len(centroids), np.float32)
    capacity = math.ceil(_MAX_CELL_RATIO * len(points) / len(centroids))
    assignments = cosines.argmax(axis=1)
    for _ in range(_BALANCE_ITERATIONS):
        for cell in np.flatnonzero(
            np.bincount(assignments) > _BALANCE_TOLERANCE * capacity
        ):
            members = np.flatnonzero(assignments == cell)
            second_best, best = np.partition(cosines[members] - penalties, -2, axis=1)[
                :, -2:
            ].T
            penalties[cell] += np.sort(best - second_best)[-capacity]
            assignments[members] = (cosines[members] - penalties).argmax(axis=1)
    return penalties


def _make_cell_assigner(
    centroids: np.ndarray, penalties: np.ndarray, cells_per_query: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor function mapping unit vectors to their primary and next nearest cells."""

    def assign_cells(matrix: np.ndarray) -> np.ndarray:
        cosines = matrix.astype(np.float32, copy=False) @ centroids.T
        assignments = [(cosines - penalties).argmax(axis=1)]
        for _ in range(min(cells_per_query, len(centroids)) - 1):
            cosines[np.arange(len(matrix)), assignments[-1]] = -np.inf
            assignments.append(cosines.argmax(axis=1))
        return np.stack(assignments, axis=1)

    return assign_cells


def _compute_exact_kth_similarity(
    vectors: DataFrame, probes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each probe unit vector's cosine similarity to its exact ``depth``-th neighbour."""
    densify = _make_densifier(probes.shape[1])
    k_with_self = depth + 1

    def select_top_cosines(batches: _Batches) -> _Batches:
        top_k = np.empty((0, len(probes)))
        for batch in batches:
            top_k = np.sort(np.vstack([top_k, densify(batch) @ probes.T]), axis=0)[
                -k_with_self:
            ]
        probe_idx = np.tile(np.arange(len(probes)), len(top_k))
        yield pa.record_batch({"probe": probe_idx, "cosine": top_k.ravel()})

    cosines = vectors.mapInArrow(select_top_cosines, "probe long, cosine double")
    nearest = top_n_per_group(cosines, [desc("cosine")], k_with_self, ["probe"])
    return np.array(
        [
            threshold
            for _, threshold in sorted(nearest.groupBy("probe").min("cosine").collect())
        ]
    )


def _count_recalled_neighbours(
    flagged_vectors: DataFrame,
    dimensions: int,
    probes: pa.RecordBatch,
    thresholds: np.ndarray,
    assign_cells: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Count each probe's neighbours that meet its threshold and are hubs or in a searched cell."""
    densify = _make_densifier(dimensions)
    probe_ids = np.array(probes["business_id"])
    probe_matrix = densify(probes)
    searched_cells = assign_cells(probe_matrix)

    def count_hits(batches: _Batches) -> _Batches:
        hits = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            matrix = densify(batch)
            meets_threshold = matrix @ probe_matrix.T >= thresholds - 1e-9
            has_match = meets_threshold.any(axis=1)
            matches = batch.filter(has_match)
            primary_cells = assign_cells(matrix[has_match])[:, 0]
            is_reachable = (primary_cells[:, None, None] == searched_cells).any(axis=2)
            is_reachable &= np.array(matches["resident"])[:, None]
            is_reachable |= np.array(matches["hub"])[:, None]
            is_not_self = np.array(matches["business_id"])[:, None] != probe_ids
            hits += (meets_threshold[has_match] & is_reachable & is_not_self).sum(
                axis=0
            )
        yield pa.record_batch({"probe": np.arange(len(probe_ids)), "hits": hits})

    hits_per_probe = (
        flagged_vectors.mapInArrow(count_hits, "probe long, hits long")
        .groupBy("probe")
        .sum("hits")
    )
    return np.array([hits for _, hits in sorted(hits_per_probe.collect())])


def _tune_cell_assigner(
    flagged_vectors: DataFrame,
    dimensions: int,
    businesses: int,
    count: int,
    config: SearchConfig,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return the first cell assigner, from fine to coarse, that reaches the target recall."""
    # Beyond about sqrt(n) centroids, cell assignment costs more than smaller cells save.
    max_centroids = min(2 * math.isqrt(businesses), _MAX_CENTROIDS)
    num_centroids = min(
        math.ceil(config.cells * businesses / config.tile_size), max_centroids
    )
    vectors = flagged_vectors.select(*_VECTOR_COLUMNS)
    candidates = flagged_vectors.filter("resident").select(*_VECTOR_COLUMNS)
    if num_centroids > config.cells:
        probes = _collect_top_vectors(vectors, xxhash64("business_id"), config.probes)
        thresholds = _compute_exact_kth_similarity(
            vectors, _make_densifier(dimensions)(probes), 2 * count
        )
    while num_centroids > config.cells:
        size = num_centroids * _SAMPLES_PER_CENTROID
        centroids = _fit_centroids(
            _sample_unit_vectors(vectors, dimensions, businesses, size, seed=1),
            num_centroids,
        )
        penalties = _fit_balance_penalties(
            _sample_unit_vectors(candidates, dimensions, businesses, size, seed=4),
            centroids,
        )
        assign_cells = _make_cell_assigner(centroids, penalties, config.cells)
        hits = _count_recalled_neighbours(
            flagged_vectors, dimensions, probes, thresholds, assign_cells
        )
        probe_recalls = np.minimum(hits / min(count, businesses - 1), 1)
        recall = probe_recalls.mean()
        std_error = probe_recalls.std() / math.sqrt(len(probe_recalls))
        logger.info(
            "%d cells give close neighbours in %.0f%% of cases",
            len(centroids),
            100 * recall,
        )
        # Use a lower confidence bound so sampling noise does not pass an overly fine partitioning.
        if recall - 2 * std_error >= config.wanted_recall:
            return assign_cells
        num_centroids //= 2
    return _make_cell_assigner(
        np.zeros((1, dimensions), np.float32), np.zeros(1, np.float32), 1
    )


def _partition_into_tiles(
    flagged_vectors: DataFrame,
    dimensions: int,
    assign_cells: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Replicate each vector to the tiles of its cells, sorted by tile with candidates first.

    A typical cell is one tile. A large cell is split into a grid, with one tile for each
    combination of candidate block and query shard.
    """
    densify = _make_densifier(dimensions)

    def append_cells(batches: _Batches) -> _Batches:
        for batch in batches:
            cells = assign_cells(densify(batch, np.float32))
            offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    output_schema = flagged_vectors.withColumn(
        "cells", lit(None).cast("array<long>")
    ).schema
    assignments = (
        flagged_vectors.mapInArrow(append_cells, output_schema)
        .select(
            *_VECTOR_COLUMNS, "resident", posexplode("cells").alias("choice", "cell")
        )
        .withColumn("resident", col("resident") & (col("choice") == 0))
    )
    cell_sizes = assignments.groupBy("cell").agg(
        count_if("resident").alias("residents"), F.count("*")
    )
    grids, num_tiles, num_copies = [], 0, 0
    for cell, num_candidates, num_queries in sorted(
        cell_sizes.filter(col("residents") > 0).collect()
    ):
        num_blocks = math.ceil(num_candidates / _BLOCK_RESIDENTS)
        shard = max(
            _TILE_VISITORS, _QUERIES_PER_CANDIDATE * num_candidates / num_blocks
        )
        num_shards = math.ceil(num_queries / shard)
        grids.append((cell, num_tiles, num_blocks, num_shards))
        num_tiles += num_blocks * num_shards
        num_copies += num_queries * num_blocks + num_candidates * (num_shards - 1)
    logger.info("%d copies of vectors go to %d tiles", num_copies, num_tiles)

    spark = flagged_vectors.sparkSession
    grids = create_small_df(
        spark, grids, "cell long, first long, blocks long, parties long"
    )
    first_tile = col("first")
    num_blocks = col("blocks")
    num_shards = col("parties")
    block = pmod(xxhash64("business_id", lit(2)), num_blocks)
    shard = pmod(xxhash64("business_id", lit(3)), num_shards)
    query_tiles = sequence(
        first_tile + shard * num_blocks, first_tile + (shard + 1) * num_blocks - 1
    )
    candidate_tiles = sequence(
        first_tile + block,
        first_tile + block + (num_shards - 1) * num_blocks,
        num_blocks,
    )
    tiled_vectors = assignments.join(broadcast(grids), "cell").withColumn(
        "tile",
        explode(
            when(col("resident"), array_union(query_tiles, candidate_tiles)).otherwise(
                query_tiles
            )
        ),
    )
    return (
        tiled_vectors.select(
            *_VECTOR_COLUMNS,
            "tile",
            (col("resident") & array_contains(candidate_tiles, col("tile"))).alias(
                "resident"
            ),
            array_contains(query_tiles, col("tile")).alias("visitor"),
        )
        .repartition(
            num_bounded_partitions(spark, num_copies * _ROWS_PER_VECTOR), "tile"
        )
        .sortWithinPartitions("tile", desc("resident"))
    )


def _nearest_in_tiles(seats: DataFrame, dimensions: int, count: int) -> DataFrame:
    """Find each query's ``count`` nearest candidates in every tile that it searches."""
    knn_search = _make_knn_search(dimensions, count)

    def split_by_tile_and_role(
        batches: _Batches,
    ) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            is_candidate = np.array(batch["resident"])
            offsets = np.flatnonzero(np.diff(2 * tiles + is_candidate, prepend=-1))
            for start, end in itertools.pairwise([*offsets, len(batch)]):
                yield (tiles[start], is_candidate[start]), batch.slice(
                    start, end - start
                )

    def search_tiles(batches: _Batches) -> _Batches:
        for _, tile_runs in itertools.groupby(
            split_by_tile_and_role(batches), lambda run: run[0][0]
        ):
            candidates = None
            for is_candidate, role_runs in itertools.groupby(
                tile_runs, lambda run: run[0][1]
            ):
                query_batches = (batch for _, batch in role_runs)
                if is_candidate:
                    candidates = pa.concat_batches(list(query_batches))
                    query_batches = [candidates.filter(candidates["visitor"])]
                if candidates is not None:
                    yield from knn_search(candidates, query_batches)

    return seats.mapInArrow(search_tiles, _NEIGHBOURS_SCHEMA)


def find_nearest_neighbours(
    vectors: DataFrame,
    dimensions: int,
    count: int,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per vector, with exact cosine similarities.

    ``vectors`` is the output of ``build_business_vectors``. The partitioning is coarsened until
    estimated recall reaches ``wanted_recall``, so vectors with no cluster structure fall back to
    a blockwise exact search.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors)
    output_cols = ("business_id", "rank", "neighbour_id", "similarity")
    num_businesses = vectors.count()
    if num_businesses < 2:
        return create_small_df(spark, [], f"{_NEIGHBOURS_SCHEMA}, rank int").select(
            *output_cols
        )
    # The hubs alone provide enough neighbours for a business whose cells are nearly empty.
    hubs = _collect_top_vectors(vectors, desc("mass"), max(config.hubs, count + 1))
    flagged_vectors = _assign_roles(vectors, hubs, count)
    tiled_vectors = _partition_into_tiles(
        flagged_vectors,
        dimensions,
        _tune_cell_assigner(flagged_vectors, dimensions, num_businesses, count, config),
    )

    # No deduplication is needed: hubs are not tile candidates, and each candidate is in one cell.
    knn_search = _make_knn_search(dimensions, count)
    pairs = vectors.mapInArrow(
        lambda batches: knn_search(hubs, batches), _NEIGHBOURS_SCHEMA
    )
    pairs = pairs.union(_nearest_in_tiles(tiled_vectors, dimensions, count))
    num_partitions = num_bounded_partitions(
        spark, num_businesses * (config.cells + 1) * count
    )
    order_by = [ranking_key("similarity").desc(), "neighbour_id"]
    neighbours = top_n_per_group(
        pairs.repartition(num_partitions, "business_id"),
        order_by,
        count,
        ["business_id"],
    )
    return materialize(neighbours.select(*output_cols))


def find_similar_businesses(
    reviews: DataFrame,
    vocabulary: Vocabulary,
    count: int = 5,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Find the most similar businesses by review text, skipping any with no vocabulary terms."""
    vectors = build_business_vectors(reviews, vocabulary)
    return find_nearest_neighbours(vectors, len(vocabulary.terms), count, config)
