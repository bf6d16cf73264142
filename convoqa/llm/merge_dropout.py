"""SentencePiece encoding with seeded merge dropout, and its lossless decoding.

Encoding starts from characters and keeps an agenda of the merges that neighbours allow. The best
is taken off next, the leftmost among equals, and a keyed hash decides whether it is skipped. Unlike
a random generator, the hash gives the same answer in whichever task, batch or attempt a document
is encoded. See Provilkov et al., "BPE-Dropout: simple and effective subword regularization" (2020).
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from convoqa.llm import arrays
from convoqa.llm.batches import make_chunked_udf

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# A queue entry packs a merge's rank (high bits) and its offset in the word (low bits). Words are bucketed by these widths.
_BUCKET_WIDTHS = (1, 4, 8, 16, 64)
_MAX_WIDTH = _BUCKET_WIDTHS[-1]
_NO_MERGE = 2**30


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each text into a ``piece_ids`` column, skipping merges with probability ``dropout``.

    Requires a BPE model with byte fallback. Without dropout, the ids match SentencePiece except
    where it would be lossy: texts are not normalised, and a literal U+2581 is encoded as bytes.
    Change ``seed`` (for example, to the epoch number) to sample different segmentations.
    The model file is needed only on the driver.

    The result depends only on the seed, ``doc_id`` (which may be null) and the full text, so duplicate
    rows get the same ids, while copies with different ``doc_id`` values vary. A null or empty text
    produces no ids. Empty input returns an empty DataFrame. Other columns are preserved, except that
    an existing ``piece_ids`` column is overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a share from 0 to 1.")
    vocabulary = Vocabulary.read(model_path)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return Segmentation(vocabulary, texts, keys.to_numpy(), dropout).ids()

    dropout_key = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"), "text")
    return docs.withColumn(
        "piece_ids", make_chunked_udf(encode, "array<int>")("text", dropout_key)
    )


def decode_pieces(df: DataFrame, model_path: str, into: str = "text") -> DataFrame:
    """Decode ``piece_ids`` into the text column ``into``, overwriting it if it exists.

    Each row is decoded independently and in full. A null or empty list decodes to an empty string.
    Null, unknown and control ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_chunked_udf(Vocabulary.read(model_path).spell, "binary")
    return df.withColumn(into, make_valid_utf8(decode_udf("piece_ids").cast("string")))


@dataclass
class Vocabulary:
    """A SentencePiece model as lookup arrays. ``none``, one past the last id, is the sentinel for "no piece".

    ``pairs`` indexes the mergeable pairs of pieces, plus the character pairs that are adjacent in any piece.
    """

    none: int
    characters: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray
    spellings: np.ndarray
    spelling_offsets: np.ndarray

    @classmethod
    def read(cls, model_path: str) -> "Vocabulary":
        model = SentencePieceProcessor(model_file=str(model_path))
        sentinel_id = model.get_piece_size()
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                "Only a model with byte fallback can encode every text without loss."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(sentinel_id)
            if not any(check(piece_id) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

        code_point_ids = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        characters = np.full(max(code_point_ids) + 2, sentinel_id)
        characters[list(code_point_ids)] = list(code_point_ids.values())
        adjacent_pairs = {pair for text in ids for pair in pairwise(text)}
        adjacent_pairs |= {
            (text[:split], text[split:])
            for text in ids
            for split in range(1, len(text))
        }
        merged = {
            ids[a] * (sentinel_id + 1) + ids[b]: ids.get(a + b, sentinel_id)
            for a, b in adjacent_pairs
            if a in ids and b in ids
        }
        ranks = (
            np.unique(
                -np.array(model.get_score(list(range(sentinel_id)))),
                return_inverse=True,
            )[1]
            * _MAX_WIDTH
        )

        bytes_by_id = {piece_id: text.encode() for text, piece_id in ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        piece_bytes = [
            bytes_by_id.get(piece_id, b"") for piece_id in range(sentinel_id + 1)
        ]
        return cls(
            none=sentinel_id,
            characters=characters,
            byte_ids=np.array(byte_ids),
            pairs=pd.Index(list(merged)),
            merged=np.array([*merged.values(), sentinel_id]),
            ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            spellings=np.frombuffer(b"".join(piece_bytes), np.uint8),
            spelling_offsets=arrays.lengths_to_offsets(
                [len(piece) for piece in piece_bytes]
            ),
        )

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable pair of piece ids to the rank and id of the merged piece."""
        results = zip(
            self.ranks[self.merged[:-1]].tolist(),
            self.merged[:-1].tolist(),
            strict=True,
        )
        by_pair = zip(self.pairs.tolist(), results, strict=True)
        return {
            divmod(pair, self.none + 1): result
            for pair, result in by_pair
            if result[1] != self.none
        }

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each (left, right) pair in ``pairs``, or -1 if it is absent."""
        return self.pairs.get_indexer(left * (self.none + 1) + right)

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self.none).to_numpy()
        ids = np.where((ids < 0) | (ids > self.none), self.none, ids)
        starts = self.spelling_offsets[ids]
        lengths = self.spelling_offsets[ids + 1] - starts
        data = self.spellings[arrays.concat_ranges(starts, lengths)].tobytes()
        offsets = arrays.lengths_to_offsets(lengths)[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [data[start:end].removeprefix(b" ") for start, end in pairwise(offsets)],
            pa.binary(),
        )


class Segmentation:
    """BPE state for a batch of texts: one doubly linked list of symbols, and their candidate merges.

    No merge can cross two characters that are never adjacent in a piece. The words between such
    boundaries are independent, so their merge queues can be processed together.
    """

    def __init__(
        self, vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
    ):
        # Prefix each text with a separator that holds no symbol, then a leading space as in SentencePiece.
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        prefixed_texts = [
            *(
                f"\0 {text.decode(errors='replace')}" if text else "\0"
                for text in raw_texts
            ),
            "\0",
        ]
        lengths = np.array([len(text) for text in prefixed_texts])
        self.vocabulary = vocabulary
        self.offsets = arrays.lengths_to_offsets(lengths)
        self.code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), "<u4"
        )
        self.symbols = vocabulary.characters.take(self.code_points, mode="clip")
        self.symbols[self.offsets[:-1]] = vocabulary.none
        self.standing = np.ones(len(self.symbols), bool)
        self.standing[self.offsets[:-1]] = False
        self.following, self.preceding = np.arange(1, len(self.symbols) + 1), np.arange(
            -1, len(self.symbols) - 1
        )
        positions = arrays.concat_ranges(0, lengths).view(np.uint64)
        self.keys = arrays.mix64(
            np.repeat(np.append(keys, 0).view(np.uint64), lengths)
            + positions * arrays.GOLDEN_GAMMA
        )
        self.skip_below = round(dropout * 2**32)

        pair_indices = vocabulary.find(self.symbols[:-1], self.symbols[1:])
        self.offers = np.append(
            vocabulary.merged[pair_indices], np.full(_MAX_WIDTH, vocabulary.none)
        )
        self.word_starts = np.flatnonzero(pair_indices < 0) + 1

    def ids(self) -> pa.ListArray:
        """Process all merge queues and return each text's piece ids, using byte fallback for unknown characters."""
        starts = self.word_starts[:-1]
        widths = np.diff(self.word_starts)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            in_bucket = (widths > prev_width) & (widths <= width)
            self._merge_words(starts[in_bucket], widths[in_bucket], width)
        for start, width in zip(
            starts[widths > _MAX_WIDTH], widths[widths > _MAX_WIDTH], strict=True
        ):
            self._merge_long_word(start, width)

        positions = np.flatnonzero(self.standing)
        symbols = self.symbols[positions]
        counts = np.ones(len(positions), np.int64)
        is_unknown = symbols == self.vocabulary.none
        code_points = self.code_points[positions[is_unknown]]
        counts[is_unknown] = (
            np.searchsorted([0x80, 0x800, 0x10000], code_points, "right") + 1
        )
        fallback_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols.astype(np.int32), counts)
        ids[ids == self.vocabulary.none] = self.vocabulary.byte_ids[fallback_bytes]
        return arrays.to_list_array(
            ids,
            arrays.lengths_to_offsets(counts)[
                np.searchsorted(positions, self.offsets[:-1])
            ],
        )

    def _merge_words(
        self, starts: np.ndarray, widths: np.ndarray, bucket_width: int
    ) -> None:
        """Merge a bucket of words, storing their queues as matrix columns and popping from all of them at once."""
        slots = np.arange(bucket_width, dtype=np.int32)[:, None]
        queues = np.where(
            slots < widths, self._ranks(starts + slots) + slots, _NO_MERGE
        )
        while len(
            active_words := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)
        ):
            slot = best[active_words] % _MAX_WIDTH
            if 2 * len(active_words) < len(starts):
                queues = queues.take(active_words, axis=1)
                starts = starts[active_words]
                active_words = np.arange(len(active_words))
            queues[slot, active_words] = _NO_MERGE
            positions = starts[active_words] + slot
            accepted = np.flatnonzero(
                self._is_taken(
                    self.keys[positions], self.offers[positions].view(np.uint64)
                )
            )
            active_words = active_words[accepted]
            slot = slot[accepted]
            word_starts = starts[active_words]
            prev_positions, right_positions = self._merge(word_starts + slot)
            # Clamping to slot 0 is safe: the symbol before a word has no candidate merge, and the word's own entry is written last.
            prev_slot = np.maximum(prev_positions - word_starts, 0)
            queues[right_positions - word_starts, active_words] = _NO_MERGE
            queues[prev_slot, active_words] = self._ranks(prev_positions) + prev_slot
            queues[slot, active_words] = self._ranks(word_starts + slot) + slot

    def _merge_long_word(self, start: int, width: int) -> None:
        """Merge one long word using a heap, skipping stale entries as they are popped."""
        word_slice = slice(start, start + width)
        merges = self.vocabulary.merges
        sentinel_id = self.vocabulary.none
        symbols = [*self.symbols[word_slice].tolist(), sentinel_id]
        keys = self.keys[word_slice].tolist()
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))
        heap = []

        def push_candidate(pos: int) -> None:
            if merge := merges.get((symbols[pos], symbols[next_pos[pos]])):
                heapq.heappush(heap, (merge[0], pos, merge[1]))

        for pos in range(width):
            push_candidate(pos)
        while heap:
            rank, pos, piece_id = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((symbols[pos], symbols[right_pos])) == (
                rank,
                piece_id,
            ) and self._is_taken(keys[pos], piece_id):
                symbols[pos], symbols[right_pos] = piece_id, sentinel_id
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        self.symbols[word_slice] = symbols[:-1]
        self.standing[word_slice] = self.symbols[word_slice] != sentinel_id

    def _ranks(self, positions: np.ndarray) -> np.ndarray:
        return self.vocabulary.ranks[self.offers[positions]]

    def _is_taken(self, key, piece_id):
        """Return whether a merge survives dropout, by hashing its position key and piece id. Accepts scalars or arrays."""
        return (key ^ piece_id) * arrays.MIX_MULTIPLIERS[
            0
        ] >> 32 & 0xFFFFFFFF >= self.skip_below

    def _merge(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges at ``positions``; return the positions of the preceding and the consumed right-hand symbols."""
        prev_positions = self.preceding[positions]
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        piece_ids = self.offers[positions]
        self.symbols[positions], self.standing[right_positions] = piece_ids, False
        self.following[positions], self.preceding[next_positions] = (
            next_positions,
            positions,
        )
        self.offers[prev_positions] = self.vocabulary.merged[
            self.vocabulary.find(self.symbols[prev_positions], piece_ids)
        ]
        self.offers[positions] = self.vocabulary.merged[
            self.vocabulary.find(piece_ids, self.symbols[next_positions])
        ]
        return prev_positions, right_positions
