import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from convoqa.llm import jaccard_join, queries
from convoqa.llm.components import connected_components
from convoqa.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from convoqa.llm.parity_sketches import ShingleSets, SimilarityConfig
from tests.building import values
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_near_duplicate_groups,
    generate_text,
    read_texts,
)


def get_groups_by_doc_id(df) -> dict[int, tuple[int, int]]:
    return {doc_id: row[1:] for doc_id, row in index_by_doc_id(df).items()}


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(5, 80, 128), (5, 80, 2), (2, 55, 4), (1, 100, 4)]
)
def test_groups_match_brute_force_for_any_tile_size(spark, width, percent, tile):
    texts = generate_near_duplicate_groups(tile + percent)
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(width, percent), tile
    )
    assert get_groups_by_doc_id(groups_df) == brute_force.jaccard_groups(
        texts, width, percent
    )


@pytest.mark.parametrize("seed", range(5))
def test_prefix_and_sketch_filters_have_no_false_negatives(seed):
    texts = list(generate_near_duplicate_groups(seed).values())
    config = SimilarityConfig()
    shingle_sets = ShingleSets(pa.array(texts), 5)
    exact_sets = [brute_force.shingles(text, 5) for text in texts]
    sketches = shingle_sets.bit_sketches(np.arange(len(texts)))
    prefixes = {
        (row, band.number): (set(keys[: slack + band.witnesses]), band.witnesses)
        for band in config.bands(shingle_sets)
        for row, keys, slack in zip(band.rows, band.keys, band.slack, strict=True)
    }
    for left, right in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[left] ^ sketches[right]).sum() <= len(
            exact_sets[left] ^ exact_sets[right]
        )
        if exact_sets[left] and 5 * len(
            exact_sets[left] & exact_sets[right]
        ) >= 4 * len(exact_sets[left] | exact_sets[right]):
            band = min(len(exact_sets[left]), len(exact_sets[right])).bit_length()
            assert (
                len(prefixes[left, band][0] & prefixes[right, band][0])
                >= prefixes[left, band][1]
            )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = {
        1: "a b c d e f g h",
        2: "A B c d e f g h i",
        3: "a b c d e f g h x y",
        4: "é",
        5: "É",
        6: "",
        7: "",
    }
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert values(groups_df) == [
        (1, 4, 1),
        (2, 5, 1),
        (3, 6, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 0, 6),
        (7, 0, 7),
    ]


def test_large_near_duplicate_group_is_connected_without_cross_tile_comparisons(
    spark, monkeypatch
):
    sizes_per_call = []

    def spy_links(tiles_df, *args, original=jaccard_join._links):
        sizes_per_call.append(values(tiles_df.groupBy("key").count(), "count"))
        return original(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_links)
    base_text = generate_text(random.Random(1), 150)
    docs_df = documents(
        spark, {doc_id: f"{base_text} {doc_id % 2000}" for doc_id in range(3000)}
    )
    assert values(drop_near_duplicates(docs_df), "doc_id") == [0]
    (tile_sizes,) = sizes_per_call
    assert (
        max(tile_sizes) < 2 * jaccard_join.TILE_DOCUMENTS and sum(tile_sizes) < 3 * 2000
    )


def test_long_texts_are_not_truncated(spark):
    prefix, *suffixes = (
        " ".join(f"{part}{n}" for n in range(60_000)) for part in "abc"
    )
    texts = {
        1: f"{prefix} {suffixes[0]}",
        2: f"{prefix} {suffixes[1]}",
        3: f"so {prefix} {suffixes[1]}",
    }
    assert values(near_duplicate_groups(documents(spark, texts)), "component_id") == [
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("last_links", [0, 100, 1000])
def test_connected_components_handles_chain_and_star_graphs(spark, last_links):
    chain_df = spark.range(300).selectExpr("id AS node", "id + 1 AS other")
    star_df = spark.range(1000, 1100).selectExpr("id AS node", "1050L AS other")
    sizes_df = (
        connected_components(chain_df.union(star_df), last_links)
        .groupBy("component")
        .count()
    )
    assert values(sizes_df, "count") == [100, 301]


def test_query_matches_brute_force(spark, corpus_dir):
    assert get_groups_by_doc_id(
        queries.jaccard_join(spark, corpus_dir)
    ) == brute_force.jaccard_groups(read_texts(corpus_dir))
