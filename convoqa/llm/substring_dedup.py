"""Word-level passage deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference and is partitioned into blocks by anchor (see ``stretches``).
A document segment can only have a long factor in the block for its own anchor, so parsing it against
that block is equivalent to parsing it against every block. See Kuruppu et al., "Relative Lempel-Ziv
compression of genomes for large-scale storage and retrieval" (2010).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from convoqa.llm import arrays
from convoqa.llm.documents import wrap_documents, unwrap_documents
from convoqa.llm.stretches import (
    BUCKET_LIMIT,
    DuplicateSpanSearch,
    remove_duplicate_spans,
    remove_byte_spans,
)
from convoqa.llm.texts import WordBatch


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Corpus order is by ``doc_id``, then by position in the text. Words are split on ASCII whitespace
    and compared without normalization, and duplicates are detected on the original input. A passage
    is removed with its trailing whitespace, or its leading whitespace at the end of a text; all other
    whitespace is preserved. Adds ``n_words``, ``n_removed`` and the maximal ``removed_spans``, as
    zero-based, end-exclusive word indices. ``bucket_limit`` bounds the size of a reference block and
    does not affect the result.

    Null and empty texts are unchanged, and long texts are not truncated. Duplicate rows count as one
    document and get the same result. Ties on ``doc_id`` are broken by text hash, and null ids sort
    last. Empty input gives empty output. Other columns pass through, including nulls, unless an
    output column has the same name.
    """
    search = DuplicateSpanSearch(
        WordBatch,
        min_words,
        anchor=-(-min_words // 3),
        find=_repeats,
        bucket_limit=bucket_limit,
    )
    return unwrap_documents(
        remove_duplicate_spans(
            wrap_documents(docs),
            search,
            _build_deduplicated_columns,
            "text string, n_words long",
        ),
        docs.columns,
    )


def _build_deduplicated_columns(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    at_text_start = np.isin(starts, words.offsets)
    at_text_end = np.isin(ends, words.offsets)
    byte_starts = np.where(
        at_text_end & ~at_text_start, words.ends[starts - 1], words.starts[starts]
    )
    byte_ends = np.where(
        at_text_end, words.ends[ends - 1], words.starts[ends - at_text_end]
    )
    text = remove_byte_spans(words.bytes, byte_starts, byte_ends).view(pa.string())
    return {
        "text": pc.if_else(words.bytes.present, text, None),
        "n_words": np.diff(words.offsets),
    }


def _repeats(stretches: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    starts, _, lengths = find_long_factors(stretches, window)
    return starts, starts + lengths - window + 1


def find_long_factors(block: WordBatch, min_length: int) -> np.ndarray:
    """Greedily parse each text against all preceding text in the block, returning factor starts, sources and lengths.

    Words with no match in the index are literals. Each factor is extended for as long as it matches its
    source. A duplicate that crosses the end of a factor could look like two short factors, so parsing
    resumes at the first window spanning that boundary. All texts advance by one factor per iteration.
    """
    word_ids = (
        block.cut(np.arange(block.offsets[-1]), 1)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text_ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    seeds, sources = _find_seed_matches(word_ids, block.offsets, min_length)
    seeds = np.append(seeds, len(word_ids))

    factors = []
    cursors = block.offsets[:-1]
    limits = block.offsets[1:]
    while len(cursors):
        seed_idx = np.searchsorted(seeds, cursors)
        active = seeds[seed_idx] < limits
        start = seeds[seed_idx[active]]
        source = sources[seed_idx[active]]
        limits = limits[active]
        length = _match_lengths(
            word_ids,
            start,
            source,
            np.minimum(limits - start, text_ends[source] - source),
        )
        factors.append(np.stack([start, source, length]))
        cursors = start + length - min_length + 1
    return np.concatenate(factors, axis=1)


def _find_seed_matches(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index n-grams of ``length`` words and return the positions of repeated ones and of their first occurrences."""
    positions = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    ngrams = np.ascontiguousarray(sliding_window_view(words, length)[positions])
    keys = pa.Array.from_buffers(
        pa.binary(length * words.itemsize), len(positions), [None, pa.py_buffer(ngrams)]
    )
    ngram_ids = keys.dictionary_encode().indices.to_numpy()
    first_seen = np.full(len(positions), len(words))
    np.minimum.at(first_seen, ngram_ids, positions)
    is_duplicate = first_seen[ngram_ids] < positions
    return positions[is_duplicate], first_seen[ngram_ids[is_duplicate]]


def _match_lengths(
    words: np.ndarray, starts: np.ndarray, sources: np.ndarray, most: np.ndarray
) -> np.ndarray:
    factor = arrays.parent_indices(most)
    step = arrays.concat_ranges(0, most)
    differs = words[starts[factor] + step] != words[sources[factor] + step]
    lengths = most.copy()
    np.minimum.at(lengths, factor[differs], step[differs])
    return lengths
