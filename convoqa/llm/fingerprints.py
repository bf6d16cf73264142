"""I-Match fingerprints: hashes of a document's distinct mid-IDF terms.

Changing a single term changes a plain I-Match signature, so random subsets of the lexicon are hashed
as well, leaving some signatures intact. The subsets range from dense to very sparse, so the number
of matching signatures indicates how much has changed for a text of any length. See Chowdhury et al.,
"Collection statistics for fast duplicate document detection" (2002), and Kolcz et al., "Improved
robustness of signature-based near-replica detection via lexicon randomization" (2004).
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    equal_null,
    exp,
    explode,
    lit,
    log,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from convoqa.llm import arrays
from convoqa.llm.batches import make_chunked_udf, map_texts
from convoqa.llm.documents import unwrap_documents, checkpoint_and_free_shuffles
from convoqa.llm.texts import WordBatch
from convoqa.operators.relational import MAX_BROADCAST_KEYS, skew_join

# Keep terms with a document frequency between 0.01% and 10%.
IDF_BAND = (math.log(10), math.log(10_000))

# The fraction of the lexicon sampled into each random subset.
SUBSET_SAMPLING_RATES = np.geomspace(1 / 2, 1 / 4096, 96)

_SIGNATURE_DIGITS = 40
_SUBSET_DIGITS = 4
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class Lexicon:
    """The term hashes used for fingerprinting. ``local`` holds a broadcast copy if the lexicon is small enough."""

    terms: DataFrame
    local: Broadcast | None


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    max_broadcast_terms: int = MAX_BROADCAST_KEYS,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF over ``docs``, ln(rows / rows with the term), is within ``idf_band``.

    A term is a run of letters and digits, with A-Z lowercased; non-ASCII characters count as letters.
    Every row is counted, including duplicates and rows with null or empty text. Empty input gives an
    empty lexicon. Columns other than ``text`` are ignored.
    """

    def count_document_frequencies(batch: pa.RecordBatch) -> dict:
        terms, _ = _distinct_term_hashes(batch["text"])
        terms, _, counts = arrays.value_counts_per_list(
            terms, np.array([0, len(terms)])
        )
        return {"term": terms, "documents": counts}

    counts = map_texts(
        docs.select("text"),
        count_document_frequencies,
        "term long, documents long",
        4 * _CHUNK_SIZE,
    )
    idf = counts.groupBy("term").agg(
        log(lit(docs.count()) / F.sum("documents")).alias("idf")
    )
    terms = checkpoint_and_free_shuffles(
        idf.where(col("idf").between(*idf_band)).select("term")
    )
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    return Lexicon(
        terms,
        docs.sparkSession.sparkContext.broadcast(terms.toArrow()["term"].to_numpy()),
    )


def with_fingerprints(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text", into: str = "fingerprint"
) -> DataFrame:
    """Add the hexadecimal fingerprint of ``text_col`` to ``docs`` as the column ``into``.

    The first 40 digits are the I-Match signature: the SHA-1 of the text's sorted lexicon terms. Four
    digits follow for each subset, or 0000 if the text has no term in it. A text with no lexicon terms
    falls back to all of its terms, so that such texts do not all get the same fingerprint.

    A fingerprint depends only on the full text and the lexicon, so ties, duplicate rows and nulls in
    other columns have no effect. Null text is treated as empty. Empty input gives empty output. Other
    columns are preserved, except that an existing ``into`` column is replaced.
    """
    broadcast_terms = lexicon.local
    if broadcast_terms is None:
        return _with_joined_fingerprints(docs, lexicon.terms, text_col, into)
    index_cache = []

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        if not index_cache:
            index_cache.append(pd.Index(broadcast_terms.value))
        terms, offsets = _distinct_term_hashes(texts)
        return _compute_fingerprints(
            terms, offsets, index_cache[0].get_indexer(terms) >= 0
        )

    return docs.withColumn(
        into, make_chunked_udf(fingerprint_batch, "string", _CHUNK_SIZE)(text_col)
    )


def _with_joined_fingerprints(
    docs: DataFrame, lexicon: DataFrame, text_col: str, into: str
) -> DataFrame:
    """Compute the same fingerprints with a distributed join, for lexicons too large to broadcast."""

    def fingerprint_batch(term_lists: pa.ListArray) -> pa.Array:
        terms, in_lexicon = (
            field.to_numpy(zero_copy_only=False)
            for field in term_lists.flatten().flatten()
        )
        return _compute_fingerprints(
            terms,
            arrays.lengths_to_offsets(
                term_lists.value_lengths().fill_null(0).to_numpy()
            ),
            in_lexicon,
        )

    terms_udf = make_chunked_udf(
        lambda texts: arrays.to_list_array(*_distinct_term_hashes(texts)),
        "array<long>",
        _CHUNK_SIZE,
    )
    digest = sha2(coalesce(text_col, lit("")), 256).alias("digest")
    terms = (
        docs.select(text_col)
        .distinct()
        .select(digest, explode(terms_udf(text_col)).alias("term"))
    )
    flagged_terms = skew_join(
        terms, lexicon.withColumn("listed", lit(True)), "term", "left"
    ).fillna(False, "listed")
    term_lists = flagged_terms.groupBy("digest").agg(
        sort_array(collect_list(struct("term", "listed"))).alias("terms")
    )
    joined = skew_join(
        docs.select(struct("*").alias("row"), digest), term_lists, "digest", "left"
    )
    return unwrap_documents(
        joined.select(
            "row", make_chunked_udf(fingerprint_batch, "string")("terms").alias(into)
        ),
        docs.columns,
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two term sets from their fingerprints. Equal fingerprints give 1.

    Sampling rates decay geometrically, so sets with similarity J match on about -ln(1 - J) non-empty
    subsets each time the rate falls by a factor of e.
    """
    subsets_per_e_fold = 1 / math.log(
        SUBSET_SAMPLING_RATES[0] / SUBSET_SAMPLING_RATES[1]
    )
    positions = lit(
        [
            _SIGNATURE_DIGITS + 1 + _SUBSET_DIGITS * subset
            for subset in range(len(SUBSET_SAMPLING_RATES))
        ]
    )

    def digests_match(position: Column) -> Column:
        left_digest, right_digest = (
            substring(fingerprint, position, _SUBSET_DIGITS)
            for fingerprint in (left, right)
        )
        return (left_digest == right_digest) & (left_digest != "0" * _SUBSET_DIGITS)

    estimate = 1 - exp(-size(F.filter(positions, digests_match)) / subsets_per_e_fold)
    return when(equal_null(left, right), 1.0).otherwise(estimate)


def _distinct_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(texts, _NORMALIZATION_TABLE)
    return arrays.value_counts_per_list(words.codes().view(np.int64), words.offsets)[:2]


def _compute_fingerprints(
    terms: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
) -> pa.Array:
    num_texts = len(offsets) - 1
    num_subsets = len(SUBSET_SAMPLING_RATES)
    row_idx = arrays.parent_indices(np.diff(offsets))
    keep_mask = (
        in_lexicon
        | (np.bincount(row_idx[in_lexicon], minlength=num_texts) == 0)[row_idx]
    )
    terms, row_idx = terms[keep_mask].view(np.uint64), row_idx[keep_mask]
    offsets = np.searchsorted(row_idx, np.arange(num_texts + 1))

    term_idx, unique_terms = pd.factorize(terms)
    salts = arrays.mix64(np.arange(1, num_subsets + 1, dtype=np.uint64)) | 1
    in_subset = unique_terms[:, None] * salts < (
        SUBSET_SAMPLING_RATES * 2.0**64
    ).astype(np.uint64)
    counts = in_subset.sum(axis=1)
    subset_idx = np.nonzero(in_subset)[1][
        arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[term_idx], counts[term_idx]
        )
    ]
    hash_sums = np.zeros(num_texts * num_subsets, np.uint64)
    np.add.at(
        hash_sums,
        np.repeat(row_idx * num_subsets, counts[term_idx]) + subset_idx,
        np.repeat(arrays.mix64(terms), counts[term_idx]),
    )
    digests = (
        np.where(hash_sums == 0, 0, hash_sums % 0xFFFF + 1)
        .astype(">u2")
        .reshape(num_texts, num_subsets)
    )

    return pa.array(
        [
            hashlib.sha1(
                terms[start:end].astype("<u8"), usedforsecurity=False
            ).hexdigest()
            + digest.tobytes().hex()
            for start, end, digest in zip(
                offsets[:-1], offsets[1:], digests, strict=True
            )
        ],
        pa.string(),
    )
