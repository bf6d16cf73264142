"""Brute-force reference implementations of tokenization, phrase matching and bag-of-words vectors."""

from collections import Counter
from functools import cache

import numpy as np
import regex


def words(text: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", text or "")]


def unit_vectors(texts: dict[str, str | None]) -> tuple[list[str], np.ndarray]:
    """Return the sorted keys and an L2-normalized word-count row for each, skipping texts with no words."""
    word_counts = {
        key: Counter(words(text)) for key, text in sorted(texts.items()) if words(text)
    }
    vocabulary = {
        word: index for index, word in enumerate(set().union(*word_counts.values()))
    }
    matrix = np.zeros((len(word_counts), len(vocabulary)))
    for row, counts in zip(matrix, word_counts.values(), strict=True):
        row[[vocabulary[word] for word in counts]] = list(counts.values())
    return list(word_counts), matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def has_phrase(text: str | None, phrase: str) -> bool:
    return _normalize_and_pad(phrase) in _normalize_and_pad(text)


@cache
def _normalize_and_pad(text: str | None) -> str:
    return f" {' '.join(words(text))} "
