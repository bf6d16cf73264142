import random
from collections import Counter

import pytest

from convoqa.llm import jaccard_links
from convoqa.llm.jaccard_links import count_links, find_near_duplicate_links
from convoqa.llm.parity_sketches import SimilarityConfig
from tests.building import values
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_near_duplicate_groups, generate_text

PARAMETRIZE_SETTINGS = pytest.mark.parametrize(
    ("width", "percent", "tile"), [(5, 80, 128), (5, 80, 2), (2, 55, 4), (1, 100, 4)]
)


@PARAMETRIZE_SETTINGS
def test_lists_each_link_between_distinct_texts_once(spark, width, percent, tile):
    texts = generate_near_duplicate_groups(tile + percent)
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
        if brute_force.split_words(text)
    }
    members_df, pairs_df = find_near_duplicate_links(
        documents(spark, texts), SimilarityConfig(width, percent), tile
    )
    assert values(members_df) == sorted(
        (doc_id, min_id_by_text.get(text, doc_id)) for doc_id, text in texts.items()
    )
    distinct_texts = {doc_id: text for text, doc_id in min_id_by_text.items()}
    assert sorted(map(tuple, pairs_df.collect())) == brute_force.jaccard_links(
        distinct_texts, width, percent
    )


@PARAMETRIZE_SETTINGS
def test_link_counts_match_brute_force_including_exact_duplicates(
    spark, width, percent, tile
):
    texts = generate_near_duplicate_groups(tile + percent)
    texts |= {doc_id + 1000: text for doc_id, text in texts.items() if doc_id % 3 == 0}
    expected = Counter(
        doc_id
        for link in brute_force.jaccard_links(texts, width, percent)
        for doc_id in link[:2]
    )
    counts_df = count_links(
        documents(spark, texts), SimilarityConfig(width, percent), tile
    )
    assert values(counts_df, "doc_id", "n_links") == [
        (doc_id, expected[doc_id]) for doc_id in sorted(texts)
    ]


def test_bucket_size_is_bounded_for_large_near_duplicate_group(spark, monkeypatch):
    bucket_sizes = []

    def spy_map_buckets(buckets_df, *args, original=jaccard_links.map_buckets):
        bucket_sizes.extend(values(buckets_df.groupBy("key").count(), "count"))
        return original(buckets_df, *args)

    monkeypatch.setattr(jaccard_links, "map_buckets", spy_map_buckets)
    base_text = generate_text(random.Random(1), 150)
    docs_df = documents(
        spark, {doc_id: f"{base_text} {doc_id % 1000}" for doc_id in range(1500)}
    )
    assert values(count_links(docs_df), "n_links") == [1499] * 1500
    assert max(bucket_sizes) < 3 * jaccard_links.TILE_DOCUMENTS


def test_handles_duplicate_ids_null_ids_and_long_texts(spark):
    long_text = " ".join(f"word{n}" for n in range(60_004))
    rows = [
        (1, "a b c d e f g h"),
        (1, "a b c d e f g h i"),
        (None, long_text),
        (2, f"{long_text} end"),
        (2, f"{long_text} end"),
    ]
    pairs_df = find_near_duplicate_links(documents(spark, rows)).pairs
    assert values(pairs_df, "doc_id", "other_id", "n_common") == [
        (1, 1, 4),
        (2, None, 60_000),
    ]


def test_returns_no_pairs_for_empty_input(spark):
    assert find_near_duplicate_links(documents(spark, [])).pairs.collect() == []
