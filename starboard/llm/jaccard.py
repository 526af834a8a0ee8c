"""Exact Jaccard self-join on word shingles, and clustering of the matching documents.

1. Documents with identical shingle sets are deduplicated into one node.
2. The nodes are indexed by token-combination prefixes (``shingles``, ``prefix_index``).
3. Nodes that share a signature become candidate pairs, which are verified on their full sets.

A large near-duplicate cluster has quadratically many edges, but only a few are needed to connect
it. For a hot signature, only the most central node is compared with the others at first. After
that, only pairs that are still in different components are checked, and none of those is skipped.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from starboard.llm import batches
from starboard.llm.components import compose, connected_components, relabel
from starboard.llm.prefix_index import build_index
from starboard.llm.shingles import Similarity, shingle_sets
from starboard.llm.tasks import annotate, temp_column_name
from starboard.operators.ordering import top_n_per_group
from starboard.operators.skew import HotKeys, broadcast_if_small, skew_lookup_join
from starboard.workspace import stage_as_parquet

# Pivot rounds run while pending pairs per index entry exceed this and each round halves the pairs.
_PAIRS_PER_ENTRY = 16
_TILE_SIDE = 512
_SKETCH_WORDS = 8
_SIDES = ("left", "right")


def _row_key(id: str, text: str) -> Column:
    """Build a row key that tolerates duplicate or null ids. The array makes joins null-safe."""
    return array(col(id).cast("long"), xxhash64(text))


def _active_signatures(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the signatures that could still connect two components.

    Each row has the entry ``count``, the ``largest`` component, the number of entries ``outside``
    it, and a ``pivot``: the node with the fewest rare tokens among the smallest components.
    """
    rarity = struct(1 - col("reach") / col("size"), "node")
    can_be_smaller_set = similarity.links(col("reach"), col("size"), col("size"))
    component_stats = entries.groupBy("signature", "component").agg(
        count("*").alias("members"),
        F.min(rarity).alias("central"),
        F.max(can_be_smaller_set).alias("usable"),
    )
    signatures = component_stats.groupBy("signature").agg(
        F.sum("members").alias("count"),
        (F.sum("members") - F.max("members")).alias("outside"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min(struct("members", "central"))["central"]["node"].alias("pivot"),
        F.max("usable").alias("usable"),
    )
    return signatures.filter(col("usable") & (col("outside") > 0)).drop("usable")


def _join_signatures(entries: DataFrame, signatures: DataFrame) -> DataFrame:
    """Inner-join index entries to their signature statistics, handling hot keys."""
    hot_keys = HotKeys.among(
        signatures.select(xxhash64("signature"), "count"), ["signature"]
    )
    return stage_as_parquet(hot_keys.join(entries, signatures, "inner"), "entries")


def _ordered_pair_columns(node: Column | str, other_node: Column | str) -> list[Column]:
    return [
        least(node, other_node).alias("left"),
        greatest(node, other_node).alias("right"),
    ]


def _join_node_attribute(pairs: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Join column ``name`` of the left and right nodes onto staged pairs."""
    joined = pairs
    for side in _SIDES:
        lookup = nodes.select("node", name).toDF(side, f"{side}_{name}")
        joined = HotKeys.find(pairs, [side]).join(joined, lookup, "inner")
    return joined


class JaccardJoin:
    """Cluster ``documents`` into connected components of the pairs that satisfy ``similarity``.

    A row without words, such as one with null text, has an empty shingle set and matches
    nothing. Every row is compared on its own text, even if its id is null or duplicated. Other
    columns are ignored. Shingles are compared as 64-bit hashes, so two given sets of a million
    shingles have a one in ten million chance that a collision overcounts their overlap by one.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: Similarity = Similarity(),
        id: str = "doc_id",
        text: str = "text",
    ) -> None:
        self._documents = documents
        self._similarity = similarity
        self._key = _row_key(id, text)
        self._text = col(text).alias("text")
        self._rows = stage_as_parquet(self._fingerprints(), "fingerprints")
        self._sets = stage_as_parquet(self._distinct_sets(), "sets")
        non_empty_sets = self._sets.filter(col("size") > 0)
        texts = self._fetch(non_empty_sets.select("first", "node"), self._text)
        index = stage_as_parquet(
            build_index(texts, non_empty_sets, similarity), "index"
        )
        self._index = index.withColumn("component", col("node"))

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's min id)."""
        return self._per_row(self._classes, col("first.key")[0].alias("component_id"))

    def representatives(self) -> DataFrame:
        """Return one row per cluster, the one with the smallest id, with all its columns."""
        representative_keys = self._classes.filter(
            col("first") == col("own_first")
        ).select("first")
        return self._fetch(representative_keys, col("*"))

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (min id with the same set)."""
        return self._per_row(self._sets, col("first.key")[0].alias("set_id"))

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``set_id``, ``other_id``, ``jaccard``.

        Unlike ``classes``, the output is quadratic in the size of a near-duplicate cluster.
        """
        ids = [col(f"{side}_first.key")[0] for side in _SIDES]
        pairs = _join_node_attribute(self._all_links, self._sets, "first")
        return pairs.select(*_ordered_pair_columns(*ids), "jaccard").toDF(
            "set_id", "other_id", "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``n_links`` (other rows it matches)."""
        pairs = _join_node_attribute(self._all_links, self._sets, "count")
        duplicate_count = (
            when(col("size") > 0, col("count") - 1).otherwise(0).alias("rows")
        )
        match_counts = self._sets.select("node", duplicate_count).union(
            pairs.select("left", "right_count")
        )
        totals = (
            match_counts.union(pairs.select("right", "left_count"))
            .groupBy("node")
            .sum("rows")
        )
        return self._per_row(
            self._sets.join(totals, "node"), col("sum(rows)").alias("n_links")
        )

    def _per_row(self, sets: DataFrame, value_col: Column) -> DataFrame:
        hot_keys = HotKeys.among(
            self._sets.select(xxhash64("fingerprint"), "count"), ["fingerprint"]
        )
        output_cols = col("key")[0].alias("doc_id"), col("size").alias("n_shingles")
        rows = self._rows.select("fingerprint", *output_cols)
        return hot_keys.join(rows, sets.select("fingerprint", value_col)).drop(
            "fingerprint"
        )

    def _fingerprints(self) -> DataFrame:
        """Compute each row's ``key``, unique ``number``, and set ``size`` and ``fingerprint``."""
        words_per_shingle = self._similarity.words

        def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
            shingles, offsets = shingle_sets(texts, words_per_shingle)
            digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            return batches.to_struct_array(
                size=np.diff(offsets), fingerprint=pa.array(digests, pa.binary())
            )

        rows = self._documents.select(self._key.alias("key"), self._text)
        fingerprinted = annotate(
            rows, "text", compute_fingerprints, "size long, fingerprint binary"
        )
        # Empty sets must not match each other, so use the row key as their fingerprint.
        key_bytes = col("key").cast("string").cast("binary")
        fingerprint = when(col("size") > 0, col("fingerprint")).otherwise(key_bytes)
        row_id = monotonically_increasing_id().alias("number")
        return fingerprinted.select(
            "key", "size", fingerprint.alias("fingerprint"), row_id
        )

    def _distinct_sets(self) -> DataFrame:
        """Return each distinct set's ``node``, ``size``, row ``count`` and ``first`` row."""
        rows = self._rows.groupBy("fingerprint", "size", "key").agg(
            count("*").alias("copies"), F.min("number").alias("number")
        )
        sort_key = struct(col("key")[0].isNull().alias("unnamed"), "key", "copies")
        return rows.groupBy("fingerprint", "size").agg(
            F.min("number").alias("node"),
            F.sum("copies").alias("count"),
            F.min(sort_key).alias("first"),
        )

    def _fetch(self, lookup: DataFrame, columns: Column) -> DataFrame:
        """Fetch ``columns`` of one document per ``first`` key, plus the other ``lookup`` columns."""
        key_col = temp_column_name()
        rank_col = temp_column_name()
        has_duplicates = col("first.copies") > 1
        documents = self._documents.select(columns, self._key.alias(key_col))

        def join_documents(lookup_rows: DataFrame) -> DataFrame:
            keys = lookup_rows.withColumn(key_col, col("first.key")).drop("first")
            return documents.join(broadcast_if_small(keys), key_col)

        rows = join_documents(lookup.filter(~has_duplicates))
        if not lookup.filter(has_duplicates).isEmpty():
            duplicates = join_documents(lookup.filter(has_duplicates))
            tiebreaker = to_json(struct("*"))
            rows = rows.union(
                top_n_per_group(duplicates, [tiebreaker], 1, [key_col], rank_col).drop(
                    rank_col
                )
            )
        return rows.drop(key_col)

    def _components(self) -> DataFrame | None:
        """Map each matched ``node`` to its ``component``, omitting each component's smallest node.

        Returns None if there are no candidates.
        """
        entries = self._index
        components = None
        node_shingles = None
        prev_num_pairs = math.inf
        while True:
            signatures = stage_as_parquet(
                _active_signatures(entries, self._similarity), "signatures"
            )
            pending_pairs = F.sum(col("count").cast("double") * col("outside"))
            num_entries, num_pairs = signatures.agg(
                F.sum("count"), pending_pairs
            ).first()
            if not num_entries:
                return components
            entries = _join_signatures(entries, signatures)
            if node_shingles is None:
                node_shingles = self._contents(entries)

            is_last_round = (
                not _PAIRS_PER_ENTRY * num_entries < num_pairs < prev_num_pairs / 2
            )
            non_pivots = entries.filter(col("node") != col("pivot"))
            if is_last_round:
                candidates = self._remaining_pairs(entries, node_shingles)
            else:
                candidates = non_pivots.select(*_ordered_pair_columns("node", "pivot"))
            edges = self._verify(candidates, node_shingles).select(*_SIDES)
            if components is not None:
                relabeled_edges = relabel(
                    relabel(edges, "left", components), "right", components
                )
                edges = stage_as_parquet(relabeled_edges, "links")
            merges = connected_components(edges)
            components = compose(components, merges)
            if is_last_round:
                return components
            entries = non_pivots.select(
                "signature", "node", "size", "reach", "component"
            )
            entries = stage_as_parquet(relabel(entries, "component", merges), "index")
            prev_num_pairs = num_pairs

    @cached_property
    def _all_links(self) -> DataFrame:
        signatures = stage_as_parquet(
            _active_signatures(self._index, self._similarity), "signatures"
        )
        entries = _join_signatures(self._index, signatures)
        node_shingles = self._contents(entries)
        return self._verify(
            self._remaining_pairs(entries, node_shingles), node_shingles
        )

    def _contents(self, entries: DataFrame) -> DataFrame:
        """Compute each node's ``shingles`` and a parity ``sketch`` (each shingle flips one bit)."""
        words_per_shingle = self._similarity.words

        def compute_shingles_and_sketches(texts: pa.Array) -> pa.StructArray:
            shingles, offsets = shingle_sets(texts, words_per_shingle)
            num_bits = 64 * _SKETCH_WORDS
            bit_indices = batches.segment_ids(offsets) * num_bits + (
                shingles % num_bits
            ).astype(np.int64)
            parity = np.bincount(bit_indices, minlength=len(texts) * num_bits) % 2 == 1
            sketch_offsets = np.arange(len(offsets)) * _SKETCH_WORDS
            sketches = batches.to_list_array(
                np.packbits(parity).view(np.int64), sketch_offsets
            )
            return batches.to_struct_array(
                shingles=batches.from_byte_buffer(shingles, 8 * offsets),
                sketch=sketches,
            )

        nodes = entries.select("node").distinct()
        lookup = stage_as_parquet(
            self._sets.join(nodes, "node").select("first", "node"), "wanted"
        )
        texts = self._fetch(lookup, self._text)
        schema = "shingles binary, sketch array<long>"
        return stage_as_parquet(
            annotate(
                texts, "text", compute_shingles_and_sketches, schema, 1 << 20
            ).drop("text"),
            "shingles",
        )

    def _remaining_pairs(
        self, entries: DataFrame, node_shingles: DataFrame
    ) -> DataFrame:
        """Generate cross-component pairs that share a signature and pass the exact overlap bounds.

        Each pair has a node outside the signature's largest component. Hot signatures are split
        into tiles of bounded size. The Hamming distance of two sketches is a lower bound on the
        sets' symmetric difference, and the smaller ``reach`` is an upper bound on their overlap.
        """
        entries = entries.join(node_shingles.select("node", "sketch"), "node")
        is_outside_largest = col("component") != col("largest")

        def assign_tile(count_col: str) -> Column:
            return pmod(xxhash64("node"), ceil(col(count_col) / _TILE_SIDE))

        def explode_tiles(count_col: str) -> Column:
            return explode(sequence(lit(0), ceil(col(count_col) / _TILE_SIDE) - 1))

        def build_join_columns(
            name: str, tile_row: Column, tile_column: Column
        ) -> list[Column]:
            order = (
                when(is_outside_largest, col("component")).otherwise(-1).alias("order")
            )
            entry = struct("node", "size", "reach", "sketch", order).alias(name)
            return [
                col("signature"),
                entry,
                tile_row.alias("row"),
                tile_column.alias("column"),
            ]

        left = entries.filter(is_outside_largest).select(
            *build_join_columns("a", assign_tile("outside"), explode_tiles("count"))
        )
        right = entries.select(
            *build_join_columns("b", explode_tiles("outside"), assign_tile("count"))
        )
        a, b = col("a"), col("b")
        hamming_distance = sum(
            bit_count(a["sketch"][word].bitwiseXOR(b["sketch"][word]))
            for word in range(_SKETCH_WORDS)
        )
        max_overlap = least(
            a["reach"],
            b["reach"],
            shiftright(a["size"] + b["size"] - hamming_distance, 1),
        )
        is_candidate = (a["order"] > b["order"]) & self._similarity.links(
            max_overlap, a["size"], b["size"]
        )
        pairs = left.join(right, ["signature", "row", "column"]).filter(is_candidate)
        return pairs.select(*_ordered_pair_columns("a.node", "b.node"))

    def _verify(self, candidates: DataFrame, node_shingles: DataFrame) -> DataFrame:
        """Return the distinct candidates that meet the threshold, with their exact ``jaccard``."""
        similarity = self._similarity

        @arrow_udf("double")
        def jaccard_if_match(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
            counts = np.empty((len(left_sets), 3), np.int64)
            for i, pair in enumerate(zip(left_sets, right_sets)):
                left, right = (
                    np.frombuffer(side.as_buffer(), np.uint64) for side in pair
                )
                intersection = np.intersect1d(left, right, assume_unique=True)
                counts[i] = len(intersection), len(left), len(right)
            overlap, left_size, right_size = counts.T
            below_threshold = ~similarity.links(overlap, left_size, right_size)
            return pa.array(
                overlap / (left_size + right_size - overlap), mask=below_threshold
            )

        pairs = _join_node_attribute(
            stage_as_parquet(candidates.distinct(), "candidates"),
            node_shingles,
            "shingles",
        )
        jaccard = jaccard_if_match("left_shingles", "right_shingles").alias("jaccard")
        return stage_as_parquet(pairs.select(*_SIDES, jaccard), "verified").dropna()

    @cached_property
    def _classes(self) -> DataFrame:
        """Each set's ``fingerprint``, its first row (``own_first``) and its cluster's (``first``)."""
        sets = self._sets.select("fingerprint", col("first").alias("own_first"), "node")
        if (components := self._components()) is not None:
            sets = stage_as_parquet(relabel(sets, "node", components), "labelled")
        representatives = sets.groupBy("node").agg(F.min("own_first").alias("first"))
        return stage_as_parquet(
            skew_lookup_join(sets, representatives, "node", how="inner").drop("node"),
            "classes",
        )
