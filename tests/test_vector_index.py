"""Tests for the inverted-file (IVF) index, with brute-force search as the baseline."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from convoqa.plans import indexing
from convoqa.sources.tables import EMBEDDINGS, GOLD, REQUESTS
from tests.building import make_df, values


def make_clustered_df(spark, count, first_id=0):
    """Generate vectors around 40 fixed centroids, labelled with their cluster ID capped at 4."""
    rng = np.random.default_rng(first_id + 1)
    cluster_ids = rng.integers(40, size=count)
    vectors = np.random.default_rng(0).normal(size=(40, 16))[cluster_ids] + rng.normal(
        0, 0.3, (count, 16)
    )
    rows = zip(
        range(first_id, first_id + count),
        vectors.tolist(),
        np.minimum(cluster_ids, 4).tolist(),
        strict=True,
    )
    return make_df(
        spark,
        EMBEDDINGS,
        [dict(zip(EMBEDDINGS.columns, row, strict=True)) for row in rows],
    )


def recall(approx_hits, exact_hits):
    """Return the fraction of hits at least as similar as their query's last exact hit. Hit counts must match per query."""
    approx_hits, exact_hits = (
        values(df, df.columns[0], "hit_rank", "similarity")
        for df in (approx_hits, exact_hits)
    )
    assert [row[:2] for row in approx_hits] == [row[:2] for row in exact_hits]
    min_similarity = {query_id: similarity for query_id, _, similarity in exact_hits}
    return np.mean(
        [
            similarity >= min_similarity[query_id]
            for query_id, _, similarity in approx_hits
        ]
    )


@pytest.fixture(scope="module")
def entries(spark):
    return make_clustered_df(spark, 3000)


@pytest.fixture(scope="module")
def asked(spark):
    return make_clustered_df(spark, 150, first_id=10_000).withColumnRenamed(
        "vec_id", "query_id"
    )


def test_sync_updates_index_incrementally_and_rebuilds_after_many_changes(
    spark, namespace
):
    def sync_and_load(**transcripts):
        # The transcripts are synthetic.
        rows = [
            {
                "file_path": path,
                "call_id": path,
                "transcription": text,
                "queue_type": "Sales",
            }
            for path, text in (
                {f"call{n}": f"about order{n}" for n in range(20)} | transcripts
            ).items()
        ]
        indexing.sync_index(namespace, make_df(spark, GOLD, rows))
        return indexing.load_vector_index(namespace)

    def get_top_hit():
        return values(
            indexing.search_stored_index(namespace, queries_df, k=1), "file_path"
        )

    queries_df = make_df(
        spark, REQUESTS, [{"request_text": "broken router", "queue_type": "Sales"}]
    )
    assert (
        sync_and_load(purged="broken router", edited="late parcel", silent=None) is None
    )
    initial_index = indexing.build_vector_index(namespace, queries_df)
    assert get_top_hit() == ["purged"]

    for _ in range(2):
        updated_index = sync_and_load(edited="Broken router!", silent=None)
        assert (updated_index.folder, updated_index.segments) == (
            initial_index.folder,
            (0, 1),
        )
    assert get_top_hit() == ["edited"] and updated_index.entries.count() == 21

    rebuilt_index = sync_and_load(**{f"new{n}": "broken" for n in range(10)})
    assert (
        rebuilt_index.folder != initial_index.folder
        and rebuilt_index.segments == (0,)
        and rebuilt_index.entries.count() == 30
    )
