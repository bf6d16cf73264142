import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from convoqa.llm import queries
from convoqa.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.building import values
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    read_texts,
    generate_overlapping_texts,
)


@settings(deadline=None)
@given(
    st.lists(st.binary(min_size=1, max_size=60), min_size=1, max_size=4),
    st.randoms(use_true_random=False),
)
def test_suffix_array_from_dictionary_and_parse_matches_naive_sort(fragments, rng):
    text = b"".join(rng.choices(fragments, k=rng.randint(1, 30)))
    suffix_array = sort_suffixes(np.frombuffer(text, np.uint8), np.arange(len(text)))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def assert_matches_brute_force(spark, texts, width, **options):
    rows_by_id = index_by_doc_id(
        remove_repeated_bytes(documents(spark, texts), width, **options)
    )
    for doc_id, removed in brute_force.repeated_bytes(texts, width).items():
        text_bytes = (texts[doc_id] or "").encode()
        expected_bytes = bytes(brute_force.without(text_bytes, removed))
        assert rows_by_id[doc_id][1:] == (
            expected_bytes,
            len(text_bytes),
            len(removed),
            brute_force.spans(removed),
        )


@pytest.mark.parametrize(
    ("width", "bucket_limit"), [(200, 256), (200, 2), (30, 5), (30, 1), (1, 50)]
)
def test_removed_bytes_match_brute_force_across_bucket_limits(
    spark, width, bucket_limit
):
    assert_matches_brute_force(
        spark,
        generate_overlapping_texts(width + bucket_limit),
        width,
        bucket_limit=bucket_limit,
    )


def test_repeat_must_reach_min_length_within_one_document(spark):
    block = random.Random(1).randbytes(100).hex()
    texts = {1: f"<{block}>", 2: f"({block})", 3: block[:199], 4: block[199:] + "!"}
    removed_counts = {
        doc_id: row.n_removed
        for doc_id, row in index_by_doc_id(
            remove_repeated_bytes(documents(spark, texts))
        ).items()
    }
    assert removed_counts == {1: 200, 2: 200, 3: 0, 4: 0}


def test_texts_longer_than_one_chunk_are_fully_processed(spark):
    random_text = random.Random(2).randbytes(150_000).hex()
    assert_matches_brute_force(
        spark,
        {
            1: random_text,
            2: random_text[262_000:262_400] + random_text[-200:],
            3: "ab" * 140_000 + "!",
        },
        200,
    )


def test_query_reports_removed_counts_and_digest_of_remaining_bytes(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows_by_id = index_by_doc_id(queries.suffix_array_dedup(spark, corpus_dir))
    for doc_id, removed in brute_force.repeated_bytes(texts, 200).items():
        digest = hashlib.sha256(
            bytes(brute_force.without(texts[doc_id].encode(), removed))
        ).hexdigest()
        assert rows_by_id[doc_id][2:] == (
            len(removed),
            len(brute_force.spans(removed)),
            digest,
        )


@pytest.mark.parametrize("bucket_limit", [0, 256])
def test_distinguishes_long_strings_with_colliding_polynomial_hashes(
    spark, bucket_limit
):
    thue_morse, complement = (
        "".join(alphabet[n.bit_count() % 2] for n in range(2048))
        for alphabet in ("ab", "ba")
    )
    docs = documents(
        spark, {1: f"{thue_morse}!", 2: f"{complement}!", 3: f"so {complement}!"}
    )
    removed_counts = values(
        remove_repeated_bytes(docs, 2049, bucket_limit), "doc_id", "n_removed"
    )
    assert removed_counts == [(1, 0), (2, 2049), (3, 2049)]
