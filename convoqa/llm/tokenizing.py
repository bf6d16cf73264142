"""Tokenization with the ``tokenizers`` library, using a word-level cache to avoid re-encoding repeated words."""

import json
import os
import zlib
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import AddedToken, Tokenizer

from convoqa.llm import arrays
from convoqa.llm.batches import make_chunked_udf
from convoqa.llm.texts import ByteBatch

END_OF_DOCUMENT_ID = 1
TOKENIZE_BATCH_SIZE = 2**21

_CACHED_WORDS = 600_000
_MAX_CACHED_IDS = 2**22

# The separator contains a word boundary, so it can never occur inside a word.
_SEPARATOR = "~ ~"
_PUNCTUATION = '.,;:!?")]#*$%&@+=/'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_PROBE_TEXT = (
    "It's one, two... 3.5 e.g.\nNew\n\n  line, \r\n\tCafé é 語   x́ ́y (z). end "
)

# Normalizers that process each word independently, and pre-tokenizers that split at every word boundary used here.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Produces the same ids as the tokenizer with the given JSON ``definition``, without adding special tokens.

    Most tokenizers never merge across whitespace, so texts are split into words and each word's ids
    are stored in a bounded cache. Caching is enabled only if every tokenizer step is known to respect
    word boundaries and a probe text gives the same ids when split. Otherwise, whole texts are encoded.
    If the tokenizer ignores case and whitespace, a word has one cache entry regardless of its position
    in a line.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_tokenizer(definition)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                " ".join(
                    [
                        *added_tokens,
                        *(f"So{mark} né{mark * 2}" for mark in _PUNCTUATION),
                        _PROBE_TEXT,
                    ]
                )
            ]
        )
        expected = self._encode_whole(probe)[0]
        normalized_probe = arrays.to_binary_array(
            _normalize_bytes(ByteBatch(probe).data), ByteBatch(probe).offsets
        )
        preserves_added_tokens = all(
            token.split() == [token] and not token[0].isalpha()
            for token in added_tokens
        )
        self.folds = preserves_added_tokens and np.array_equal(
            self._encode_whole(normalized_probe)[0], expected
        )
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._words = pa.array([], pa.binary())
        self._cached = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
        self.by_word = _respects_word_boundaries(self._tokenizer) and np.array_equal(
            self._encode_by_word(probe)[0], expected
        )
        if not self.by_word:
            self._tokenizer = _load_tokenizer(definition)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given. Nulls count as empty."""
        ids, offsets = (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._ids(text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return np.concatenate(ids_per_text), arrays.lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._trim()
        batch = ByteBatch(texts)
        data = _normalize_bytes(batch.data) if self.folds else batch.data
        boundaries = _find_word_boundaries(data, batch.offsets)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        counts = self._offsets[cache_indices + 1] - starts
        offsets = arrays.lengths_to_offsets(counts)[
            np.searchsorted(boundaries, batch.offsets)
        ]
        return self._cached[arrays.concat_ranges(starts, counts)], offsets

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding cache misses in separator-delimited batches."""
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        # Sorting improves locality, since adjacent words mostly use the same merges.
        misses = np.flatnonzero(cache_indices < 0)[
            pc.sort_indices(words.filter(cache_indices < 0)).to_numpy()
        ]
        new_words, separator = words.take(misses), _SEPARATOR.encode()
        cache_indices[misses] = len(self._words) + np.arange(len(new_words))
        if len(new_words):
            self._words, new_words = pa.concat_arrays(
                [self._words, new_words]
            ), new_words.to_numpy(zero_copy_only=False)
            batches = (
                separator.join(new_words[start : start + 256]) + separator
                for start in range(0, len(new_words), 256)
            )
            ids = np.concatenate([self._ids(text) for text in batches])
            is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
            ends = np.flatnonzero(is_separator) - np.arange(len(new_words))
            self._offsets = np.append(self._offsets, len(self._cached) + ends)
            self._cached = np.append(self._cached, ids[~is_separator])
        return cache_indices

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _trim(self) -> None:
        """Evict the newest entries from an overfull cache, since the most frequent words tend to be seen first."""
        n_retained = min(
            _CACHED_WORDS, np.searchsorted(self._offsets, _MAX_CACHED_IDS, "right") - 1
        )
        self._words = self._words[:n_retained]
        self._cached, self._offsets = (
            self._cached[: self._offsets[n_retained]],
            self._offsets[: n_retained + 1],
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return a getter for a lazily created per-worker encoder, cached for as long as the worker keeps the broadcast."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    def get_steps(component: object, sequence_key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__())
            if component is not None
            else {sequence_key: []}
        )
        return config.get(sequence_key, [config])

    def all_supported(steps: list[dict], supported: Iterable[dict]) -> bool:
        return all(
            any(spec.items() <= step.items() for spec in supported) for step in steps
        )

    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _WORD_SPLITTERS)
        and all_supported(pre_tokenizers[1:], [{"type": "ByteLevel"}])
        and all_supported(
            get_steps(tokenizer.normalizer, "normalizers"), _WORD_NORMALIZERS
        )
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _normalize_bytes(data: np.ndarray) -> np.ndarray:
    """Replace newlines with spaces and lowercase each word's first letter, unless a combining accent may follow it."""
    data = data.copy()
    data[data == 0x0A] = 0x20
    inner = data[1:-1]
    inner[
        (data[:-2] == 0x20)
        & (inner >= ord("A"))
        & (inner <= ord("Z"))
        & (data[2:] < 0x80)
    ] |= 0x20
    return data


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits before a space next to a letter or visible ASCII character, before a newline that follows
    such a character, and before punctuation that follows a letter.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_visible = is_letter | (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == 0x0A))[1:]
    after_letter = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_space)[1:]) + 1
    is_boundary[after_letter[_IS_PUNCTUATION[data[after_letter]]]] = True
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def ids_crc32(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a list of token ids, serialized as little-endian 32-bit integers."""

    def compute_checksums(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return make_chunked_udf(compute_checksums, "long")(token_ids)
