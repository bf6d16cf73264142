import hashlib
import random

import pyarrow as pa
import pytest

from convoqa.llm import queries
from convoqa.llm.documents import read_documents
from convoqa.llm.substring_dedup import find_long_factors, remove_repeated_passages
from convoqa.llm.texts import WordBatch
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    read_texts,
    generate_overlapping_texts,
)


def assert_matches_brute_force(spark, texts, width, **options):
    rows_by_id = index_by_doc_id(
        remove_repeated_passages(documents(spark, texts), width, **options)
    )
    for doc_id, removed in brute_force.repeated_words(texts, width).items():
        row = rows_by_id[doc_id]
        words = brute_force.split_words(texts[doc_id])
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            len(removed),
            brute_force.spans(removed),
        )
        assert brute_force.split_words(row.text) == brute_force.without(words, removed)
        assert removed or row.text == texts[doc_id]


@pytest.mark.parametrize(
    ("width", "bucket_limit"), [(20, 256), (20, 2), (4, 5), (4, 1), (1, 50)]
)
def test_removed_words_match_brute_force_across_bucket_limits(
    spark, width, bucket_limit
):
    assert_matches_brute_force(
        spark,
        generate_overlapping_texts(width + bucket_limit),
        width,
        bucket_limit=bucket_limit,
    )


def test_text_longer_than_one_chunk_is_fully_processed(spark):
    long_text = generate_text(random.Random(1), 270_000)
    assert_matches_brute_force(
        spark,
        {
            1: " ".join(long_text.split()[262_130:262_160]),
            2: long_text,
            3: long_text[-400:],
        },
        20,
    )


def test_finds_repeat_spanning_greedy_factor_boundary():
    batch = WordBatch(pa.array(["a b c d", "c d e", "a b c d e"]))
    assert find_long_factors(batch, 3).T.tolist() == [[7, 0, 4], [9, 4, 3]]


def test_removal_preserves_surrounding_whitespace(spark):
    texts = {1: "a b c", 2: " x\n\na\tb  c y\n", 3: "z\na b c\n", 4: "a b c"}
    rows_by_id = index_by_doc_id(remove_repeated_passages(documents(spark, texts), 3))
    assert [rows_by_id[doc_id].text for doc_id in texts] == [
        "a b c",
        " x\n\ny\n",
        "z\n",
        "",
    ]


def test_texts_are_shuffled_once(spark, corpus_dir, plan):
    deduped_df = remove_repeated_passages(read_documents(spark, corpus_dir))
    deduped_df.collect()
    assert plan(deduped_df).count("FileScan") == 1


def test_query_reports_removed_count_and_digest_of_remaining_text(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows_by_id = index_by_doc_id(queries.substring_dedup(spark, corpus_dir))
    for doc_id, removed in brute_force.repeated_words(texts, 20).items():
        expected_text = " ".join(
            brute_force.without(brute_force.split_words(texts[doc_id]), removed)
        )
        assert rows_by_id[doc_id][2:] == (
            len(removed),
            hashlib.sha256(expected_text.encode()).hexdigest(),
        )
