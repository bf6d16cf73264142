"""Byte-exact deduplication with suffix arrays, built by prefix-free parsing.

The corpus's suffixes are sharded so that those which agree in their first bytes meet, and those
which cannot agree with any other are left out (see ``stretches``). What a task gets is therefore
highly repetitive, which is the case that prefix-free parsing is made for: it sorts the suffixes of
a small dictionary and a short parse instead of those of the text. See Boucher et al., "Prefix-free
parsing for building big BWTs" (2019).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame

from convoqa.llm import arrays
from convoqa.llm.documents import wrap_documents, unwrap_documents
from convoqa.llm.stretches import (
    BUCKET_LIMIT,
    DuplicateSpanSearch,
    remove_duplicate_spans,
    remove_byte_spans,
)
from convoqa.llm.texts import ByteBatch

# A trigger is a string of TRIGGER_BYTES bytes whose hash is in the lowest 1 / TRIGGER_RARITY of the hash range.
TRIGGER_BYTES = 4
TRIGGER_RARITY = 20


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in the same document.
    Duplicates are detected on the original input and never span documents. A removal may split a
    multi-byte character, so ``text`` is replaced by the binary column ``kept_bytes``. Also adds
    ``n_bytes``, ``n_removed`` and the maximal ``removed_spans``, as end-exclusive UTF-8 offsets.
    ``bucket_limit`` bounds how much a task sorts at once and does not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows count as one
    document, do not match each other, and get the same result. Different texts with the same
    ``doc_id``, including null, are separate documents. Empty input gives empty output. Other columns
    pass through, including nulls, unless an output column has the same name.
    """
    search = DuplicateSpanSearch(
        ByteBatch,
        min_bytes,
        anchor=-(-min_bytes // 4),
        find=_repeats,
        bucket_limit=bucket_limit,
    )
    result = remove_duplicate_spans(
        wrap_documents(docs),
        search,
        _build_deduplicated_columns,
        "kept_bytes binary, n_bytes long",
    )
    return unwrap_documents(result, [name for name in docs.columns if name != "text"])


def _build_deduplicated_columns(
    texts: ByteBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    return {
        "kept_bytes": remove_byte_spans(texts, starts, ends),
        "n_bytes": np.diff(texts.offsets),
    }


def _repeats(stretches: ByteBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of suffixes that share their first ``length`` bytes with a neighbour in the suffix array."""
    data, offsets = stretches.data, stretches.offsets
    suffix_array = sort_suffixes(
        data, arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    )
    prefixes = as_strided(
        data[:length].view(f"V{length}"), (len(data) - length + 1,), (1,)
    )[suffix_array]
    prefixes = pa.Array.from_buffers(
        pa.binary(length),
        len(suffix_array),
        [None, pa.py_buffer(prefixes.view(np.uint8))],
    )
    equals_next = pc.equal(prefixes[:-1], prefixes[1:]).to_numpy(zero_copy_only=False)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array[:-1][equals_next]] = is_duplicate[
        suffix_array[1:][equals_next]
    ] = True
    return arrays.find_true_runs(is_duplicate, offsets)


def sort_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort ``starts`` lexicographically by the suffix of ``data`` at each position.

    A phrase runs from one trigger to the end of the next, so a phrase suffix is never a proper prefix
    of another. Text suffixes are therefore ordered by the dictionary rank of their phrase suffix, with
    ties broken by the parse rank of the phrases that follow.
    """
    triggers = (
        np.flatnonzero(
            arrays.rolling_hashes(data[1:], TRIGGER_BYTES) < 2**64 // TRIGGER_RARITY
        )
        + 1
    )
    phrase_starts = np.append(0, triggers)
    lengths = np.append(triggers + TRIGGER_BYTES, len(data)) - phrase_starts
    phrases = arrays.to_binary_array(
        data[arrays.concat_ranges(phrase_starts, lengths)],
        arrays.lengths_to_offsets(lengths),
    ).dictionary_encode()

    dictionary = ByteBatch(phrases.dictionary)
    dictionary_ranks = suffix_ranks(dictionary.data, dictionary.offsets)
    entry_offsets = dictionary.offsets[phrases.indices.to_numpy()]
    parse = dictionary_ranks[entry_offsets]
    following_ranks = np.append(
        suffix_ranks(parse, np.array([0, len(parse)]))[1:] + 1, 0
    )

    phrase_idx = arrays.parent_indices(np.diff(phrase_starts, append=len(data)))[starts]
    phrase_suffix_ranks = dictionary_ranks[
        entry_offsets[phrase_idx] + starts - phrase_starts[phrase_idx]
    ]
    return starts[
        np.argsort(phrase_suffix_ranks * (len(parse) + 1) + following_ranks[phrase_idx])
    ]


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array of several strings: for each suffix, the number of smaller suffixes.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in an int64, and each later
    pass doubles that depth for the suffixes that are still tied.
    """
    size = len(symbols)
    bits = (int(symbols.max()) + 1).bit_length()
    depth = 63 // bits
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(depth):
        keys <<= bits
        keys |= padded[step : step + size]
    keys &= -1 << bits * np.maximum(depth - suffix_lengths, 0)

    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = arrays.run_start_mask(keys[order])
        prev_ranks = ranks[tied]
        ranks[tied] = (
            prev_ranks
            + _group_starts(is_group_start)
            - _group_starts(arrays.run_start_mask(prev_ranks))
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = tied[suffix_lengths[tied] >= depth]
        keys = ranks[tied] * (size + 1) + (ranks[tied + depth] + 1) * (
            suffix_lengths[tied] > depth
        )
        depth *= 2
    return ranks[:size]


def _group_starts(is_group_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)
