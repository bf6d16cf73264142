import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from convoqa.llm.cover_tree import BASE, SCORE_LIMIT, CoverTree, RangeQueries
from convoqa.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm import brute_force
from tests.llm.vector_sets import (
    INVALID_VECTORS,
    generate_clustered_vectors,
    embeddings,
    make_embedding_rows,
)


def brute_force_search(tree, range_queries, k):
    hits = []
    for query_index, (vector, tag, low, high) in enumerate(
        zip(*range_queries, strict=True)
    ):
        scores = (tree.vectors @ vector).tolist()
        matches = [
            row
            for row, score in enumerate(scores)
            if low <= score <= high and tree.tags[row] != tag
        ]
        hits += [
            (query_index, row, scores[row])
            for row in sorted(matches, key=lambda row: (-scores[row], row))[:k]
        ]
    return hits


def search_tree(tree, range_queries, k):
    return list(
        zip(*(column.tolist() for column in tree.search(range_queries, k)), strict=True)
    )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 200),
    st.integers(1, 5),
    st.sampled_from([1, 4, 300, 2**29]),
)
def test_tree_search_matches_brute_force(seed, count, dim, max_value):
    rng = np.random.default_rng(seed)
    vectors, query_vectors = (
        rng.integers(-max_value, max_value + 1, (num_rows, dim))
        for num_rows in (count, 20)
    )
    tree = CoverTree(vectors, rng.integers(3, size=count), leaf_size=4)
    # Use actual scores as the range endpoints to expose pruning bounds that are slightly too tight.
    endpoints = np.sort(
        np.take_along_axis(
            query_vectors @ vectors.T, rng.integers(count, size=(20, 2)), axis=1
        )
    )
    range_queries = RangeQueries(
        query_vectors, rng.integers(3, size=20), endpoints[:, 0], endpoints[:, 1]
    )
    assert search_tree(tree, range_queries, 3) == brute_force_search(
        tree, range_queries, 3
    )


def test_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(
        np.floor(256 * generate_clustered_vectors(3, 600, width=4)).astype(np.int64),
        np.zeros(600),
        leaf_size=4,
    )

    def validate_subtree(node):
        point_ids = np.concatenate(
            [
                node.leaves,
                *(validate_subtree(tree.nodes[child]) for child in node.children),
            ]
        )
        max_distance = np.linalg.norm(
            tree.points[point_ids] - tree.points[node.centre], axis=1
        ).max()
        assert 2 * math.asin(min(max_distance / 2, 1)) <= node.radius
        centres = tree.points[[tree.nodes[child].centre for child in node.children]]
        pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert (pairwise_distances > 0.99 * max_distance / BASE).all()
        return point_ids

    assert (
        sorted(validate_subtree(tree.nodes[-1])) == list(range(600))
        and len(tree.nodes) > 100
    )


@pytest.mark.parametrize(
    "window", [(-SCORE_LIMIT, SCORE_LIMIT), (-SCORE_LIMIT, -30_000), (20_000, 30_000)]
)
def test_prunes_clusters_outside_score_range(window):
    vectors = np.floor(256 * generate_clustered_vectors(4, 8000, clusters=60)).astype(
        np.int64
    )
    tree = CoverTree(vectors, np.arange(8000))
    range_queries = RangeQueries(
        vectors[:40], np.arange(40), *(np.full(40, bound) for bound in window)
    )
    assert search_tree(tree, range_queries, 3) == brute_force_search(
        tree, range_queries, 3
    )
    assert tree.verified < 0.25 * 40 * 8000


def test_mining_matches_brute_force_across_many_tiles(spark):
    vectors = generate_clustered_vectors(5, 900, width=6, clusters=8, noise=0.8)
    vectors[::3] = vectors[0]
    rows = [
        (vec_id, vector, 0 if vec_id % 5 < 2 else label)
        for vec_id, vector, label in make_embedding_rows(vectors)
    ]
    df = embeddings(spark, rows)
    triplets_df = mine_hard_negatives(
        df, df.filter("vec_id % 10 = 0"), MiningConfig(tile=(300, 100))
    )
    assert (
        sorted(triplets_df.collect())
        == brute_force.hard_negatives(rows, every=10)
        != []
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [(1, [1, 0], 0), (1, [1, 0], 0), (2, [100], 0), (3, [], 0), (4, [-5, 0], 0)]
    rows += [
        (5, [96, 0], 1),
        (6, [95.9, 0, 7], 1),
        (7, [50, 0], 2),
        (7, [50, 1], 1),
        (8, [49, 0], 1),
        (9, [0, 3], 1),
    ]
    rows += [(None, [70], 1), (10, [70], None), (11, [70, 3e38], 1)]
    rows += [(20 + i, vector, 1) for i, vector in enumerate(INVALID_VECTORS)]
    extra_columns = [
        lit("theirs").alias(name)
        for name in ("id", "search", "score", "rank", "vector", "low", "a.b")
    ]
    df = embeddings(spark, rows).select("*", *extra_columns)
    assert sorted(
        mine_hard_negatives(
            df, df.filter("vec_id = 1"), MiningConfig(scale=1)
        ).collect()
    ) == [
        (1, 2, 1, 6, 100, 95),
        (1, 2, 2, 7, 100, 50),
        (1, 2, 3, 7, 100, 50),
        (1, 3, 1, 9, 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0] * 5000, 0), (2, [0.5] * 5000, 0)]])
def test_returns_no_triplets_for_empty_or_single_label_input(spark, rows):
    assert (
        mine_hard_negatives(embeddings(spark, rows), embeddings(spark, rows)).collect()
        == []
    )
