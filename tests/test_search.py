"""Tests for the embedding index, exact vector search and similar-call search. All transcripts built here are synthetic."""

import numpy as np
import pytest
from convoqa.operators import search
from convoqa.plans import indexing
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import EMBEDDINGS, GOLD, REQUESTS, SILVER
from tests.building import at, make_df, values
from tests.vectors import unit_vectors


def make_gold_df(spark, **texts):
    rows = [
        {"file_path": path, "call_id": path, "transcription": text}
        for path, text in texts.items()
    ]
    return make_df(spark, GOLD, rows)


def transcripts(spark, texts):
    return make_df(spark, SILVER, [{"transcription": text} for text in texts]).select(
        "file_path", "transcription"
    )


def test_embeddings_have_unit_norm_and_depend_only_on_words(spark, namespace):
    gold_df = make_gold_df(
        spark, a="Late fee, late!", b="LATE late fee", c="番号", d="?!", e=None
    )
    embeddings = dict(
        values(indexing.build_index(namespace, gold_df), "file_path", "embedding")
    )
    assert embeddings["a"] == embeddings["b"] != embeddings["c"]
    assert [np.linalg.norm(embeddings[path]) for path in "ac"] == pytest.approx([1, 1])
    assert embeddings["d"] is None and embeddings["e"] is None
    assert indexing.build_index(namespace, gold_df.limit(1)).count() == 5


def brute_force_nearest(entries, queries, k):
    hits = []
    for query_id, query in queries:
        similarities = {
            entry_id: round(
                float(
                    np.dot(query, entry) / np.linalg.norm(query) / np.linalg.norm(entry)
                ),
                9,
            )
            for entry_id, entry in entries
            if np.any(query) and np.any(entry)
        }
        top_ids = sorted(
            similarities, key=lambda entry_id: (-similarities[entry_id], entry_id)
        )[:k]
        hits += [
            (query_id, rank, entry_id, similarities[entry_id])
            for rank, entry_id in enumerate(top_ids, 1)
        ]
    return hits


def test_empty_index_persists_across_sessions(spark, namespace):
    indexing.build_index(namespace, make_gold_df(spark))
    reopened = Namespace(spark, namespace.location, f"{namespace.name}_reopened")
    assert values(indexing.sync_index(reopened, make_gold_df(spark, first="text"))) == [
        ("first", "insert")
    ]


def check_hits_and_get_similarity_ratio(texts_df, hits_df):
    """Validate ranks and similarities, and return the hits' total similarity divided by that of the exact top five."""
    paths, matrix = unit_vectors(dict(values(texts_df)))
    similarities = matrix @ matrix.T
    path_index = {path: i for i, path in enumerate(paths)}
    np.fill_diagonal(similarities, -1)
    rows = values(hits_df)
    hits_per_file = min(5, len(paths) - 1)

    assert [row[:2] for row in rows] == [
        (path, rank) for path in paths for rank in range(1, hits_per_file + 1)
    ]
    assert len({(path, neighbor) for path, _, neighbor, _ in rows}) == len(rows)
    assert all(
        abs(similarities[path_index[path], path_index[neighbor]] - similarity) < 1e-8
        for path, _, neighbor, similarity in rows
    )
    assert (
        np.diff(np.reshape([row[3] for row in rows], (-1, hits_per_file))) <= 0
    ).all()
    return sum(row[3] for row in rows) / np.sort(similarities)[:, -hits_per_file:].sum()


def recall_at_five(texts_df, hits_df):
    paths, matrix = unit_vectors(dict(values(texts_df)))
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -1)
    fifth_best = dict(zip(paths, np.sort(similarities)[:, -5], strict=True))
    return np.mean(
        [
            similarity >= fifth_best[path] - 1e-8
            for path, _, _, similarity in values(hits_df)
        ]
    )
