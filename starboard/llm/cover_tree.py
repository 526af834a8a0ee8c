"""Exact top-k maximum inner product search using dual cover trees.

Queries and data are partitioned into blocks of bounded size. For each pair of blocks, a task
indexes both and runs a dual-tree traversal. For a query within ``r`` of ``q`` and a point within
``s`` of ``p``, the score is at most ``dot(q, p) + r|p| + s|q| + rs``. A node pair is pruned when
this bound is below the lowest k-th score among its queries. Spark then merges the per-block results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from starboard.llm import batches
from starboard.llm.tasks import salted_key, ensure_library_shipped
from starboard.operators.ordering import top_n_per_group
from starboard.workspace import num_partitions_for_rows

QUERIES_PER_BLOCK = 8_192
POINTS_PER_BLOCK = 8_192

# The covering radius shrinks by this factor at each level.
_BASE = 1.3
_LEAF_POINTS = 16
# These limits keep each step's matrices to a few megabytes.
_CENTERS_PER_STEP = 64
_NODES_PER_STEP = 128
_PAIRS_PER_STEP = 1 << 18
# The fixed overhead of a traversal step is roughly the cost of scoring this many pairs.
_STEP_COST = 1 << 14
# Sentinel below every possible score that is also exactly representable as float32.
_NO_SCORE = -(2**63 - 2**40)
_MAX_SQUARED_NORM = 9e18
# No array is long enough to reach _MAX_SQUARED_NORM with components smaller than this.
_SMALL_COMPONENT = 2**15
# Tolerance for floating-point bounds, so that rounding errors do not prune ties.
_SLACK = 1e-9

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def _near(
    points: np.ndarray, squares: np.ndarray, centers: np.ndarray | slice, radius: float
) -> np.ndarray:
    """Return a mask of the points within ``radius`` of each center, given their squared norms."""
    distances = -2 * points[centers] @ points.T
    distances += squares
    return distances <= radius**2 - squares[centers, None]


def _select_centers(adjacency: np.ndarray) -> np.ndarray:
    """Greedily select the candidates that are not adjacent to an already selected center."""
    covers = np.triu(adjacency, 1)
    is_center = np.ones(len(adjacency), bool)
    for candidate in np.flatnonzero(covers.any(axis=1)).tolist():
        if is_center[candidate]:
            is_center[covers[candidate]] = False
    return np.flatnonzero(is_center)


def _build_cover(
    members: np.ndarray, points: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Group members within ``radius`` of centers (listed first) that are over ``radius`` apart.

    Each step picks centers from the first uncovered points and computes distances in one matmul.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    remaining = np.arange(len(points))
    candidates = slice(_CENTERS_PER_STEP)
    assignments = np.empty_like(remaining)
    while len(remaining):
        centers = _select_centers(
            _near(points[candidates], sq_norms[candidates], candidates, radius)
        )
        in_radius = _near(points, sq_norms, centers, radius)
        in_radius[:, centers] = np.eye(len(centers), dtype=bool)
        uncovered = ~in_radius.any(axis=0)
        assignments[remaining[~uncovered]] = remaining[
            centers[in_radius[:, ~uncovered].argmax(axis=0)]
        ]
        remaining = remaining[uncovered]
        points = points[uncovered]
        sq_norms = sq_norms[uncovered]
    sort_idx = np.argsort(assignments, kind="stable")
    members, offsets = (
        members[sort_idx],
        batches.find_run_offsets(assignments[sort_idx]).tolist(),
    )
    return [members[start:end] for start, end in zip(offsets, offsets[1:])]


class CoverTree:
    """A cover tree stored as node-indexed arrays, with the root first and siblings contiguous.

    A node's first child shares its center. Small groups and groups of identical points are not
    split recursively: each of their points becomes a leaf.
    """

    def __init__(self, points: np.ndarray) -> None:
        points = points.astype(np.float64)
        self.members = [np.arange(len(points))]
        radii, child_counts = [], []
        for members in self.members:
            radius, groups = 0.0, []
            if len(members) > 1:
                centered = points[members]
                centered -= points[members[0]]
                radius = math.sqrt(np.einsum("ij,ij->i", centered, centered).max())
                groups = members[:, None]
            if radius and len(members) > _LEAF_POINTS:
                level = math.ceil(math.log(radius, _BASE) - _SLACK) - 1
                groups = _build_cover(members, centered, _BASE**level)
            self.members.extend(groups)
            radii.append(radius)
            child_counts.append(len(groups))
        self.radius = np.array(radii)
        self.is_leaf = np.array(child_counts) == 0
        self.size = np.array([len(members) for members in self.members])
        self.center = np.array([members[0] for members in self.members])
        self.position = points[self.center]
        self.norm = np.sqrt(np.einsum("ij,ij->i", self.position, self.position))
        self._first_child = 1 + batches.sizes_to_offsets(child_counts)

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and a mask of those not sharing their parent's center."""
        first_child = self._first_child[nodes]
        offsets = batches.sizes_to_offsets(self._first_child[nodes + 1] - first_child)
        sibling_idx = batches.segment_positions(offsets)
        return first_child[batches.segment_ids(offsets)] + sibling_idx, sibling_idx > 0

    def points_under(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices under ``nodes``, concatenated in node order."""
        return np.concatenate([self.members[node] for node in nodes.tolist()])


def _chunk_rows(rows: np.ndarray, num_columns: int) -> Iterator[np.ndarray]:
    """Split ``rows`` into chunks that bound the size of a matrix with ``num_columns`` columns."""
    chunk_size = max(_PAIRS_PER_STEP // num_columns, 1)
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[:, [-k]]
    selected = scores >= threshold
    if np.count_nonzero(selected) > k * len(scores):
        excess = np.count_nonzero(selected, axis=1) - k
        for row in np.flatnonzero(excess):
            selected[
                row, np.flatnonzero(scores[row] == threshold[row])[-excess[row] :]
            ] = False
    return np.flatnonzero(selected).reshape(-1, k) % scores.shape[1]


class DualTreeSearch:
    """Top-k search over one pair of blocks, with per-query results in ``scores`` and ``ids``."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ) -> None:
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored_pairs = 0
        self._query_ids, self._data_ids = query_ids, ids
        self._query_tree = CoverTree(queries)
        self._data_tree = CoverTree(data)
        # Floats multiply faster and are exact for sums below 2**24 (float32) or 2**53 (float64).
        max_score = self._query_tree.norm.max() * self._data_tree.norm.max()
        dtype = (
            np.float32
            if max_score < 2.0**23
            else np.float64 if max_score < 2.0**52 else np.int64
        )
        self._queries = queries.astype(dtype)
        self._data = data.astype(dtype)
        root = np.zeros(1, np.int64)
        self._offer(self._query_tree.members[0], self._data_tree.center[root])
        self._descend(root, root)

    def _offer(self, query_idx: np.ndarray, points: np.ndarray) -> None:
        """Score ``points`` exactly and merge them into the queries' top k, excluding self-matches."""
        if not len(points):
            return
        k = min(self.scores.shape[1], len(points))
        points = points[np.argsort(self._data_ids[points])]
        ids = self._data_ids[points]
        vectors = self._data[points]
        for chunk in _chunk_rows(query_idx, len(points)):
            scores = self._queries[chunk] @ vectors.T
            self.scored_pairs += scores.size
            query_ids = self._query_ids[chunk]
            starts = ids.searchsorted(query_ids)
            ends = ids.searchsorted(query_ids, "right")
            for row in np.flatnonzero(starts < ends):
                scores[row, starts[row] : ends[row]] = _NO_SCORE
            top_idx = _top_k_indices(scores, k)
            self._merge(
                chunk,
                np.take_along_axis(scores, top_idx, axis=1).astype(np.int64),
                ids[top_idx],
            )

    def _merge(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge new candidates into each query's results, keeping the top k."""
        scores = np.hstack([self.scores[query_idx], scores])
        ids = np.hstack([self.ids[query_idx], ids])
        top_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_idx, axis=1)

    def _promising(self, nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the data nodes that could improve each query node's top-k results."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        position = query_tree.position[nodes]
        norm = query_tree.norm[nodes]
        max_norm = (norm + query_tree.radius[nodes]) * (1 + _SLACK)
        kth_scores = self.scores[query_tree.points_under(nodes), -1]
        thresholds = np.minimum.reduceat(
            kth_scores, batches.sizes_to_offsets(query_tree.size[nodes])[:-1]
        )
        masks = [np.zeros((len(nodes), 0), bool)]
        for chunk in _chunk_rows(data_nodes, len(nodes)):
            upper_bound = position @ data_tree.position[chunk].T
            upper_bound += np.outer(
                max_norm, data_tree.norm[chunk] + data_tree.radius[chunk]
            )
            upper_bound -= np.outer(norm, data_tree.norm[chunk])
            masks.append(upper_bound >= thresholds[:, None])
        return np.hstack(masks)

    def _descend(self, nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Traverse query nodes against data nodes whose centers are already scored or pruned.

        Query nodes are batched into matrix products until their candidates mostly differ. They
        are expanded when their largest radius exceeds every data node's by more than one level.
        """
        query_tree = self._query_tree
        data_tree = self._data_tree
        while (
            len(data_nodes) and (pair_mask := self._promising(nodes, data_nodes)).any()
        ):
            query_mask = pair_mask.any(axis=1)
            data_mask = pair_mask.any(axis=0)
            nodes = nodes[query_mask]
            data_nodes = data_nodes[data_mask]
            pair_mask = pair_mask[query_mask][:, data_mask]
            if self._diverge(nodes, data_nodes, pair_mask):
                by_first_candidate = np.argsort(pair_mask.argmax(axis=1), kind="stable")
                for half in np.array_split(nodes[by_first_candidate], 2):
                    self._descend(half, data_nodes)
                return
            expand_mask = (
                _BASE * data_tree.radius[data_nodes] >= query_tree.radius[nodes].max()
            )
            if not expand_mask.any():
                nodes = np.concatenate(
                    [nodes[query_tree.is_leaf[nodes]], query_tree.children(nodes)[0]]
                )
                for chunk in np.array_split(
                    nodes, math.ceil(len(nodes) / _NODES_PER_STEP)
                ):
                    self._descend(chunk, data_nodes)
                return
            children = self._open(
                nodes[pair_mask[:, expand_mask].any(axis=1)], data_nodes[expand_mask]
            )
            data_nodes = np.concatenate([data_nodes[~expand_mask], children])

    def _diverge(
        self, nodes: np.ndarray, data_nodes: np.ndarray, pair_mask: np.ndarray
    ) -> bool:
        """Return whether most query-point pairs are pruned, and enough to justify an extra step."""
        query_sizes = self._query_tree.size[nodes]
        data_sizes = self._data_tree.size[data_nodes]
        num_candidates = query_sizes @ np.einsum("ij,j->i", pair_mask, data_sizes)
        return query_sizes.sum() * data_sizes.sum() - num_candidates > max(
            num_candidates, _STEP_COST
        )

    def _open(self, nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Expand ``data_nodes``, score their new child centers and return children left to expand."""
        data_tree = self._data_tree
        children, has_new_center = data_tree.children(data_nodes)
        # Skip pruning for leaves: computing the bound costs as much as computing the score.
        is_internal = ~data_tree.is_leaf[children]
        is_candidate = ~is_internal
        is_candidate[is_internal] = self._promising(nodes, children[is_internal]).any(
            axis=0
        )
        self._offer(
            self._query_tree.points_under(nodes),
            data_tree.center[children[is_candidate & has_new_center]],
        )
        return children[is_candidate & is_internal]


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    is_query = tile["asks"].to_numpy()
    if is_query.all() or not is_query.any():
        return _MATCH_SCHEMA.empty_table()
    ids = tile["id"].to_numpy()
    vectors = _to_padded_matrix(tile["vector"].combine_chunks())
    search = DualTreeSearch(
        ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query], k
    )
    is_match = search.scores != _NO_SCORE
    columns = [
        np.repeat(ids[is_query], is_match.sum(axis=1)),
        search.ids[is_match],
        search.scores[is_match],
    ]
    return pa.table(columns, schema=_MATCH_SCHEMA)


def _sanitize_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows with a null id and replace vectors that cannot be scored with null."""
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    # Spark evaluates this aggregate without codegen, so skip it when all components are small. If
    # a component is null, ``array_contains`` returns null and the norm check decides.
    is_small = (
        (array_min("vector") > -_SMALL_COMPONENT)
        & (array_max("vector") <= _SMALL_COMPONENT)
        & ~array_contains("vector", _SMALL_COMPONENT)
    )
    vector = when(is_small | (sq_norm < _MAX_SQUARED_NORM), col("vector"))
    return rows.filter(col("id").isNotNull()).withColumn("vector", vector)


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id: str = "vec_id",
    vector_col: str = "embedding",
    queries_per_block: int = QUERIES_PER_BLOCK,
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors hold integers (see ``quantize``), so scores are exact. Ties go to the smaller id, and
    rows with the query's own id are excluded. A row is skipped if its id, vector or any component
    is null, or if its squared norm would overflow a score. Shorter vectors are zero-padded.
    Duplicate data rows are separate candidates; queries are deduplicated by id, keeping the
    minimum vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    columns = col(id).cast("long").alias("id"), col(vector_col).cast(
        "array<long>"
    ).alias("vector")
    queries = queries.select(*columns)
    data = data.select(*columns)
    num_query_blocks = math.ceil(queries.count() / queries_per_block) or 1
    num_data_blocks = math.ceil(data.count() / points_per_block) or 1

    def explode_block_ids(num_blocks: int) -> Column:
        # Null vectors explode to no rows. A filter would be pushed down and recompute the vectors.
        block_ids = sequence(lit(0), lit(num_blocks - 1).cast("long"))
        return explode(when(col("vector").isNotNull(), block_ids))

    queries_df = (
        _sanitize_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    queries_df = queries_df.withColumns(
        {"asks": lit(True), "row": pmod(xxhash64("id"), lit(num_query_blocks))}
    )
    data_block_id = pmod(salted_key(data, "id"), lit(num_data_blocks))
    candidates_df = _sanitize_vectors(data).withColumns(
        {"asks": lit(False), "column": data_block_id}
    )
    tiles_df = queries_df.withColumn(
        "column", explode_block_ids(num_data_blocks)
    ).unionByName(candidates_df.withColumn("row", explode_block_ids(num_query_blocks)))
    matches_df = (
        ensure_library_shipped(tiles_df)
        .repartition(
            num_partitions_for_rows(
                data.sparkSession, 4 * num_query_blocks * num_data_blocks, 1
            ),
            "row",
            "column",
        )
        .groupBy("row", "column")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    top_k_df = top_n_per_group(
        matches_df, [desc("score"), "vec_id"], k, by=["query_id"]
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
