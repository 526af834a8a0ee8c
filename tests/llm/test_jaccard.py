"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starboard.llm import batches, jaccard, queries
from starboard.llm.components import connected_components
from starboard.llm.jaccard import JaccardJoin
from starboard.llm.queries_sql import SIMILARITY_CLASSES
from starboard.llm.shingles import Similarity, shingle_sets
from starboard.workspace import create_small_df
from tests.llm.support import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    fetch_duckdb_rows,
    random_text,
    words_of,
)
from tests.support import assert_rows, settings


def get_shingles(text, width):
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = labels if low == high else [low if n == high else n for n in labels]
    return labels


def brute_force_clusters(texts, similarity):
    sets = [get_shingles(text, similarity.words) for text in texts]
    pairs = itertools.combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], similarity.threshold)
    ]
    return list(
        zip(
            itertools.count(),
            map(len, sets),
            label_connected_components(len(sets), edges),
        )
    )


def apply_random_edits(rng, text, num_edits, vocabulary):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_near_duplicate_chains(seed):
    """Generate groups of texts that form similarity chains, each text a small edit of an earlier one."""
    rng, texts = random.Random(seed), []
    for length in (3, 9, 17, 33, 66, 130, 260):
        variants = [random_text(rng, length, "ab")]
        for _ in range(25):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), 1 + length // 40, ["x", "y", "Z", "z"]
                )
            )
        texts += variants
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_sizes_match_reference(width):
    sizes = np.diff(shingle_sets(pa.array(EDGE_CASE_TEXTS), width)[1])
    assert sizes.tolist() == [
        len(get_shingles(text, width)) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("limits", [(), (3, 8), (1, 1), (2, 4, 6)])
def test_similar_sets_share_signature_within_overlap_bound(threshold, limits):
    rng, sets = random.Random(7), []
    for size in (1, 2, 4, 8, 15, 16, 31, 33, 64, 70):
        base = set(rng.sample(range(150), size))
        sets += [
            base ^ set(rng.sample(range(150), rng.randint(0, 4))) or base
            for _ in range(8)
        ]
        sets += [set(rng.sample(sorted(base), size - n)) for n in range(min(size, 8))]
    token_counts = Counter(token for tokens in sets for token in tokens)
    shared_tokens = [
        sorted((token_counts[t], t) for t in tokens if token_counts[t] > 1)
        for tokens in sets
    ]
    frequencies, tokens = np.array(list(itertools.chain(*shared_tokens))).T
    sizes = np.array(list(map(len, sets)))
    offsets = batches.sizes_to_offsets(list(map(len, shared_tokens)))
    similarity = Similarity(1, threshold, limits)
    result = similarity.signatures(sizes, offsets, np.uint64(tokens), frequencies)
    assert len(result[0]) < 10 * sizes.sum()

    overlap_bounds = defaultdict(dict)
    for set_id, signature, max_overlap in zip(*result):
        overlap_bounds[set_id][signature] = max_overlap
    for a, b in itertools.combinations(range(len(sets)), 2):
        if meets_jaccard_threshold(sets[a], sets[b], threshold):
            common = overlap_bounds[a].keys() & overlap_bounds[b].keys()
            assert max(
                min(overlap_bounds[a][s], overlap_bounds[b][s]) for s in common
            ) >= len(sets[a] & sets[b])


def test_combining_frequent_tokens_reduces_candidate_pairs():
    rng = np.random.default_rng(0)
    tokens = np.concatenate(
        [np.sort(rng.choice(400, 60, replace=False)) for _ in range(300)]
    )
    sets = (
        np.full(300, 60),
        np.arange(301) * 60,
        np.uint64(tokens),
        np.full(len(tokens), 45),
    )

    def count_candidate_pairs(limits):
        signatures = Similarity(1, 0.9, limits).signatures(*sets)[1]
        return sum(n * (n - 1) for n in Counter(signatures.tolist()).values())

    assert (
        count_candidate_pairs((4, 8)) * 2
        < count_candidate_pairs((4, 100))
        < count_candidate_pairs(())
    )


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(3, 0.9), Similarity(2, 0.7, class_limits=(2, 8))],
)
def test_clusters_match_brute_force(spark, similarity):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_chains(similarity.words),
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
    ]
    clusters_df = JaccardJoin(create_documents_df(spark, texts), similarity).classes()
    assert_rows(clusters_df, brute_force_clusters(texts, similarity))


def test_links_members_and_link_counts_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, *make_near_duplicate_chains(4)]
    join = JaccardJoin(
        create_documents_df(spark, texts), Similarity(2, 0.8, class_limits=(2, 8))
    )
    sets = [get_shingles(text, 2) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert_rows(join.members().drop("n_shingles"), enumerate(canonical_ids))

    pairs = itertools.combinations(sorted(set(canonical_ids)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], 0.8)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in similar_pairs
    ]
    assert_rows(join.links(), expected)
    counts = [
        sum(meets_jaccard_threshold(shingles, other, 0.8) for other in sets)
        - bool(shingles)
        for shingles in sets
    ]
    assert_rows(join.link_counts().drop("n_shingles"), enumerate(counts))


def test_matches_at_exact_threshold_and_on_long_texts(spark):
    words = [f"w{n}" for n in range(100)]
    long_text = random_text(random.Random(2), 150_000)
    texts = [
        " ".join(words),
        " ".join(words[:90]),
        " ".join(words[11:]),
        long_text,
        f"{long_text} more",
    ]
    clusters_df = JaccardJoin(
        create_documents_df(spark, texts), Similarity(1, 0.9)
    ).classes()
    assert_rows(clusters_df.drop("n_shingles"), enumerate([0, 0, 2, 3, 3]))


def test_clusters_many_near_duplicates_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base_text = random_text(rng, 120)
    vocabulary = random_text(rng, 3_000).split()
    texts = [base_text] * 50 + [
        apply_random_edits(rng, base_text, rng.randint(1, 5), vocabulary)
        for _ in range(400)
    ]
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates, contents):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates, contents)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 16)
    with settings(spark, LARGE_SCALE_SETTINGS):
        clusters_df = JaccardJoin(
            create_documents_df(spark, texts), Similarity(3, 0.9)
        ).classes()
        assert_rows(clusters_df, brute_force_clusters(texts, Similarity(3, 0.9)))
    assert sum(candidate_counts) < 10 * len(texts)


def test_handles_null_ids_duplicate_ids_and_column_conflicts(spark):
    rows = [
        (None, "same words", "a"),
        (4, "SAME  words", "c"),
        (4, "SAME  words", "b"),
        (4, "other words", "d"),
        (None, "nameless", "e"),
        (5, None, "f"),
        (5, None, "f"),
        (6, None, "g"),
    ]
    df = create_small_df(spark, rows, "doc_id long, text string, first string")
    join = JaccardJoin(
        df.withColumns({name: lit(0) for name in ("key", "node", "size")})
    )
    expected_clusters = [
        (None, 1, 4),
        *[(4, 1, 4)] * 3,
        (None, 1, None),
        (5, 0, 5),
        (5, 0, 5),
        (6, 0, 6),
    ]
    assert_rows(join.classes(), expected_clusters)
    assert_rows(join.representatives(), [(*rows[n], 0, 0, 0) for n in (2, 3, 4, 5, 7)])


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.classes().collect() == join.representatives().collect() == []
    assert join.links().collect() == join.link_counts().collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((299, n) for n in range(200, 299)), (400, 400)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components_df = connected_components(
        create_small_df(spark, edges * 2, "one long, other long")
    )
    labels = enumerate(label_connected_components(401, edges))
    assert_rows(
        components_df,
        [(node, component_id) for node, component_id in labels if component_id < node],
    )


def test_similar_documents_matches_sql(spark, medium_dir):
    expected = fetch_duckdb_rows(medium_dir, SIMILARITY_CLASSES, ["documents"])
    assert_rows(queries.similar_documents(spark, medium_dir), expected)
