"""Thousands of near copies still go through the suffix arrays and the Lempel-Ziv parse."""

import random

import numpy as np
import pytest

from convoqa.llm import substring_dedup, suffix_dedup
from tests.building import values
from tests.llm import brute_force
from tests.llm.corpora import documents

PARAMETRIZE_METHODS = pytest.mark.parametrize(
    ("module", "operator", "definition", "width"),
    [
        (
            suffix_dedup,
            suffix_dedup.remove_repeated_bytes,
            brute_force.repeated_bytes,
            200,
        ),
        (
            substring_dedup,
            substring_dedup.remove_repeated_passages,
            brute_force.repeated_words,
            20,
        ),
    ],
    ids=["suffix arrays", "Lempel-Ziv"],
)


def generate_near_duplicates(count: int) -> dict[int, str]:
    """Generate copies of a synthetic text, each with one word replaced by a word from a small shared pool."""
    rng = random.Random(0)
    words = [rng.randbytes(3).hex() for _ in range(45)]
    positions = (rng.randrange(len(words)) for _ in range(count))
    return {
        n: " ".join([*words[:pos], f"x{rng.randrange(60)}", *words[pos + 1 :]])
        for n, pos in enumerate(positions)
    }


@PARAMETRIZE_METHODS
def test_removed_spans_match_brute_force_for_near_duplicates(
    spark, module, operator, definition, width
):
    texts = generate_near_duplicates(2500)
    expected = {
        doc_id: brute_force.spans(positions)
        for doc_id, positions in definition(texts, width).items()
    }
    assert (
        dict(values(operator(documents(spark, texts)), "doc_id", "removed_spans"))
        == expected
    )


@PARAMETRIZE_METHODS
def test_removed_spans_match_brute_force_for_periodic_text_with_edits(
    spark, module, operator, definition, width
):
    rng = random.Random(1)
    texts = {
        n: " ".join(
            f"{'la ' * rng.randrange(5, 90)}x{rng.randrange(4)}" for _ in range(3)
        )
        for n in range(150)
    }
    expected = {
        doc_id: brute_force.spans(positions)
        for doc_id, positions in definition(texts, width).items()
    }
    assert (
        dict(
            values(
                operator(documents(spark, texts), bucket_limit=16),
                "doc_id",
                "removed_spans",
            )
        )
        == expected
    )


@PARAMETRIZE_METHODS
def test_oversized_bucket_requires_repeat_detection_algorithm(
    spark, monkeypatch, module, operator, definition, width
):
    monkeypatch.setattr(
        module,
        "_repeats",
        lambda segments, window: (np.zeros(0, int), np.zeros(0, int)),
    )
    texts = dict.fromkeys(range(300), generate_near_duplicates(1)[0])
    assert definition(texts, width)[299]
    assert values(
        operator(documents(spark, texts)).filter("n_removed = 0"), "doc_id"
    ) == [0, 299]
