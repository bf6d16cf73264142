import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from convoqa.llm import queries
from convoqa.llm.curve_search import SearchConfig, find_nearest_neighbours
from convoqa.llm.hilbert_curves import hilbert_keys
from tests.llm.vector_sets import (
    INVALID_VECTORS,
    generate_clustered_vectors,
    embeddings,
    make_embedding_rows,
    read_embedding_rows,
)


def find_exact_neighbours(rows, every, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    neighbours = {}
    for query_id, vector in zip(
        ids[ids % every == 0].tolist(), vectors[ids % every == 0], strict=True
    ):
        scores = np.cumsum(vectors * vector, axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        neighbours[query_id] = list(
            zip(ids[top_k].tolist(), scores[top_k].tolist(), strict=True)
        )
    return neighbours


def ranked(hits_df):
    hits_by_query = defaultdict(list)
    for hit in sorted(hits_df.collect()):
        hits_by_query[hit.query_id].append((hit.vec_id, hit.score))
        assert hit.rank == len(hits_by_query[hit.query_id])
    assert all(
        pairs == sorted(pairs, key=lambda pair: (-pair[1], pair[0]))
        for pairs in hits_by_query.values()
    )
    return hits_by_query


def recall(actual, expected):
    """Compute recall, counting a hit only if both its id and its score match the exact search."""
    assert {query: len(pairs) for query, pairs in actual.items()} == {
        query: len(expected[query]) for query in expected
    }
    return sum(len({*actual[query]} & {*expected[query]}) for query in expected) / sum(
        map(len, expected.values())
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_query_meets_recall_target_on_uniform_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hits_df = queries.curve_neighbours(spark, data_dir)
    assert hits_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual_recall = recall(
        ranked(hits_df), find_exact_neighbours(read_embedding_rows(data_dir), 20, 20)
    )
    assert actual_recall >= 0.9 and hits_df.first().measured_recall == pytest.approx(
        actual_recall
    )


def test_block_size_is_small_for_clustered_data_and_large_for_noisy_data(spark):
    config = SearchConfig(curves=8, sample_queries=100, smallest_block=8)
    block_sizes = []
    for noise in (0.1, 10):
        vectors = generate_clustered_vectors(1, 4000, clusters=100, noise=noise)
        rows = make_embedding_rows(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        df = embeddings(spark, rows)
        result = find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 5, config)
        actual_recall = recall(ranked(result.hits), find_exact_neighbours(rows, 10, 5))
        assert actual_recall >= 0.9 and result.recall == pytest.approx(
            actual_recall, abs=0.04
        )
        block_sizes.append(result.block_size)
    assert (
        2 * block_sizes[0] * config.curves < 4000 / 10
        and block_sizes[1] > 4 * block_sizes[0]
    )


def test_skips_curves_not_needed_for_recall_target(spark):
    vectors = generate_clustered_vectors(3, 4000, clusters=100)
    rows = make_embedding_rows(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    df = embeddings(spark, rows)
    result = find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"))
    assert (
        result.curves == 8
        and recall(ranked(result.hits), find_exact_neighbours(rows, 10, 20)) >= 0.95
    )


def test_maintains_recall_with_varying_norms_and_many_duplicates(spark, as_if_large):
    rng = np.random.default_rng(2)
    vectors = generate_clustered_vectors(2, 1500) * rng.lognormal(
        0, 0.3, (1500, 1)
    ).astype(np.float32)
    vectors[::3] = 4 * vectors[0]
    vectors[1::6] = 3 * vectors[1] + rng.normal(0, 1e-3, (250, 16))
    df = embeddings(spark, make_embedding_rows(vectors))
    expected = find_exact_neighbours(make_embedding_rows(vectors), 5, 10)
    actual = ranked(
        find_nearest_neighbours(
            df, df.filter("vec_id % 5 = 0"), 10, SearchConfig(5, smallest_block=8)
        ).hits
    )
    assert recall(actual, expected) >= 0.9
    assert [vec_id for vec_id, _ in actual[15]] == [0, 3, 6, 9, 12, 18, 21, 24, 27, 30]


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (2, [2], None),
        (3, [2, 0, 5], 0),
        (4, [-1, 0], 0),
        (4, [0.5, 1], 0),
    ]
    rows += [
        (None, [9, 9], 0),
        *(
            (10 + n, vector, 0)
            for n, vector in enumerate([[], [0, -0.0], *INVALID_VECTORS])
        ),
    ]
    extra_columns = [
        lit("theirs").alias(name)
        for name in ("id", "point", "score", "rank", "places", "a.b")
    ]
    df = embeddings(spark, rows).select("*", *extra_columns)
    assert ranked(
        find_nearest_neighbours(df, df, tuning=SearchConfig(curves=2)).hits
    ) == {
        1: [(2, 2), (3, 2), (4, 0.5)],
        2: [(3, 4), (1, 2), (4, 1)],
        3: [(2, 4), (1, 2), (4, 1)],
        4: [(2, 1), (3, 1), (1, 0.5)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0] * 5000, 0)]])
def test_returns_no_hits_for_empty_or_single_row_input(spark, rows):
    df = embeddings(spark, rows)
    assert (
        find_nearest_neighbours(df, df, tuning=SearchConfig(curves=1)).hits.collect()
        == []
    )
