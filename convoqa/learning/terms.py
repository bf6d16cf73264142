"""Extract topical terms and their collocations from calls, without a stop word list.

Most of a call is boilerplate, whose words co-occur only within the same sentence. A topical word
also predicts words elsewhere in the call. A term's salience therefore measures its above-chance,
long-range co-occurrence with its most strongly associated terms.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, substring_index

from convoqa.functions.expressions import aliased_columns

MAX_TERMS = 2000

# Min and max fraction of documents containing a term. Terms must also have no digits and occur in at least three.
DOC_FREQUENCY_RANGE = (0.005, 0.3)

# Words within this distance are likely to be in the same sentence.
COOCCURRENCE_WINDOW = 8

MAX_PHRASE_WORDS = 4

# A phrase represents a term if it occurs in at least this fraction of the documents containing the term.
MIN_PHRASE_FRACTION = 0.6

_NUM_ASSOCIATED_TERMS = 5
_MIN_TERMS = 20
_MIN_SALIENCE = 0.01
_TEXT_BATCH_SIZE = 1024


class TermVocabulary(NamedTuple):
    """Terms (``words``) with their document frequency (``texts``), salience and above-chance co-occurrence (``excess``)."""

    words: pa.Array
    texts: np.ndarray
    salience: np.ndarray
    excess: np.ndarray


def build_vocabulary(docs_df: DataFrame, max_terms: int = MAX_TERMS) -> TermVocabulary:
    """Build a vocabulary of the most frequent terms in the ``words`` array column, unfiltered if too few qualify."""
    num_docs = docs_df.count()
    min_doc_freq = max(3, DOC_FREQUENCY_RANGE[0] * num_docs)
    max_doc_freq = DOC_FREQUENCY_RANGE[1] * num_docs
    doc_freq_df = (
        docs_df.selectExpr("explode(array_distinct(words)) AS word")
        .groupBy("word")
        .count()
    )
    flagged_df = doc_freq_df.selectExpr(
        "*",
        f"count BETWEEN {min_doc_freq} AND {max_doc_freq} AND word NOT RLIKE '[0-9]' AS qualifies",
    )
    top_terms = (
        flagged_df.orderBy(desc("qualifies"), desc("count"), "word")
        .limit(max_terms)
        .toArrow()
    )
    if len(qualified := top_terms.filter(top_terms["qualifies"])) >= _MIN_TERMS:
        top_terms = qualified
    terms = top_terms["word"].combine_chunks()
    doc_freqs = top_terms["count"].to_numpy().astype(float)
    num_terms = len(top_terms)

    def count_cooccurrences(docs: pa.Array) -> np.ndarray:
        doc_idx, term_idx = get_term_indices(docs, terms)
        presence = build_presence_matrix(docs, terms)
        pair_keys = []
        for gap in range(1, COOCCURRENCE_WINDOW + 1):
            low = np.minimum(term_idx[gap:], term_idx[:-gap])
            high = np.maximum(term_idx[gap:], term_idx[:-gap])
            pair_keys.append(
                ((doc_idx[gap:] * num_terms + low) * num_terms + high)[
                    (low >= 0) & (doc_idx[gap:] == doc_idx[:-gap])
                ]
            )
        window_counts = np.bincount(
            np.unique(np.concatenate(pair_keys)) % num_terms**2, minlength=num_terms**2
        ).reshape(num_terms, num_terms)
        return np.triu(presence.T @ presence, 1) + np.triu(window_counts, 1).T

    cooccurrences = sum_count_matrices(
        docs_df, count_cooccurrences, (num_terms, num_terms)
    )
    doc_counts, window_counts = (
        triangle + triangle.T
        for triangle in (np.triu(cooccurrences), np.tril(cooccurrences))
    )
    expected = np.outer(doc_freqs, doc_freqs) / max(num_docs, 1)
    significant_excess = np.maximum(
        doc_counts - window_counts - expected - 2 * np.sqrt(expected + 1), 0
    )
    association = significant_excess / np.sqrt(np.outer(doc_freqs, doc_freqs))
    strength = np.sort(association)[:, -_NUM_ASSOCIATED_TERMS:].sum(axis=1)
    salience = (
        np.maximum(strength / strength.max(), _MIN_SALIENCE)
        if strength.any()
        else np.ones(num_terms)
    )
    return TermVocabulary(
        terms,
        doc_freqs,
        salience,
        np.maximum(doc_counts + np.diag(doc_freqs) - expected, 0),
    )


def find_collocations(docs_df: DataFrame, vocabulary: TermVocabulary) -> dict[str, str]:
    """Map each term to the longest n-gram it usually occurs in, or to itself. N-grams must start and end with a term."""
    terms_df = broadcast(
        docs_df.sparkSession.createDataFrame(
            pa.table({"term": vocabulary.words, "texts": vocabulary.texts})
        )
    )
    ngrams_expr = (
        "transform(words, (word, at) -> array_join(slice(words, at + 1, n), ' '))"
    )
    all_ngrams_expr = (
        f"flatten(transform(sequence(2, {MAX_PHRASE_WORDS}), n -> {ngrams_expr}))"
    )
    phrases_df = docs_df.selectExpr(
        f"explode(array_distinct({all_ngrams_expr})) AS phrase"
    )
    for word_position in (1, -1):
        phrases_df = phrases_df.join(
            terms_df,
            substring_index("phrase", " ", word_position) == col("term"),
            "left_semi",
        )
    phrase_counts_df = (
        phrases_df.groupBy("phrase")
        .count()
        .selectExpr("*", "explode(split(phrase, ' ')) AS term")
    )
    frequent_df = phrase_counts_df.join(terms_df, "term").filter(
        f"count >= {MIN_PHRASE_FRACTION} * texts"
    )
    longest_df = frequent_df.groupBy("term").agg(
        *aliased_columns(
            phrase="max(struct(size(split(phrase, ' ')), count, phrase)).phrase"
        )
    )
    return {word: word for word in vocabulary.words.to_pylist()} | dict(
        longest_df.collect()
    )


def get_term_indices(docs: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term index of each word. Out-of-vocabulary words have term index -1."""
    term_idx = pc.index_in(docs.flatten(), terms).fill_null(-1).to_numpy()
    return pc.list_parent_indices(docs).to_numpy(), term_idx


def build_presence_matrix(docs: pa.Array, terms: pa.Array) -> np.ndarray:
    """Build a binary document-term matrix."""
    doc_idx, term_idx = get_term_indices(docs, terms)
    presence = np.zeros((len(docs), len(terms)))
    presence[doc_idx[term_idx >= 0], term_idx[term_idx >= 0]] = 1
    return presence


def sum_count_matrices(
    docs_df: DataFrame,
    count_fn: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to the ``words`` column in batches and sum the resulting matrices."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                total += count_fn(batch["words"].slice(start, _TEXT_BATCH_SIZE))
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    cells_df = docs_df.select("words").mapInArrow(
        count_partition, "cell long, value double"
    )
    sums = cells_df.groupBy("cell").sum("value").toArrow()
    return np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)
