import random
import re

import pytest

from convoqa.llm import queries
from convoqa.llm.line_dedup import remove_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    read_texts,
    generate_overlapping_texts,
)


def assert_matches_brute_force(actual, texts, width):
    for doc_id, removed in brute_force.repeated_lines(texts, width).items():
        expected_text = texts[doc_id] and "\n".join(
            brute_force.without(texts[doc_id].split("\n"), removed)
        )
        assert (actual[doc_id].text, actual[doc_id].n_removed) == (
            expected_text,
            len(removed),
        )


@pytest.mark.parametrize("width", [3, 1, 5])
def test_removed_lines_match_brute_force(spark, width):
    texts = generate_overlapping_texts(width)
    assert_matches_brute_force(
        index_by_doc_id(remove_repeated_lines(documents(spark, texts), width)),
        texts,
        width,
    )


def test_merges_overlapping_windows_and_removes_enclosed_blank_lines(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "x\n\n a\r\nb\n\nc\nd\n\ny\na\nb",
        3: "b\nc\nd\nz\nb\nc\nd",
    }
    actual = index_by_doc_id(remove_repeated_lines(documents(spark, texts)))
    assert [actual[doc_id][1:] for doc_id in texts] == [
        ("a\nb\nc\nd", 4, 0, []),
        ("x\n\n\ny\na\nb", 11, 5, [(2, 7)]),
        ("z", 7, 6, [(0, 3), (4, 7)]),
    ]


def test_text_with_many_lines_is_not_truncated(spark):
    texts = {1: generate_text(random.Random(1), 100_000, ("\n",))}
    assert_matches_brute_force(
        index_by_doc_id(remove_repeated_lines(documents(spark, texts))), texts, 3
    )


def test_query_matches_brute_force_without_python_udfs(spark, corpus_dir, plan):
    deduped_df = queries.line_dedup(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas", plan(deduped_df))
    assert_matches_brute_force(index_by_doc_id(deduped_df), read_texts(corpus_dir), 3)
