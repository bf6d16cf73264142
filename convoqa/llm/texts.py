"""Byte-level and word-level views of a batch of texts that avoid a Python object per element."""

import numpy as np
import pyarrow as pa

from convoqa.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class ByteBatch:
    """A batch of texts as UTF-8 bytes, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

    Null texts are stored as empty and are false in ``present``. ``table`` is an optional translation
    table, as in ``bytes.translate``.
    """

    def __init__(self, texts: pa.Array, table: bytes | None = None):
        self.present = texts.is_valid()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = memoryview(data or b"")[offsets[0] : offsets[-1]]
        self.data = np.frombuffer(
            bytes(data).translate(table) if table else data, np.uint8
        )
        self.offsets = offsets - offsets[0]

    def codes(self) -> np.ndarray:
        """Return the numeric value of each byte."""
        return self.data

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return the slices of ``lengths`` bytes beginning at ``starts``."""
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


class WordBatch:
    """A batch of texts split on ASCII whitespace, where text ``i`` has the words ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` hold each word's offsets into ``bytes``.
    """

    def __init__(self, texts: pa.Array, table: bytes | None = None):
        self.bytes = ByteBatch(texts, table)
        data = self.bytes.data
        self.starts, self.ends = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), self.bytes.offsets
        )
        self.offsets = np.searchsorted(self.starts, self.bytes.offsets)

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.append(self.bytes.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunks = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + 8 * concat_ranges(1, extra_chunks),
                self.ends[word_idx],
            ),
        )
        return hashes

    def cut(self, starts: np.ndarray, lengths: np.ndarray | int) -> pa.BinaryArray:
        """Return the slices of ``lengths`` words beginning at word indices ``starts``, including inner whitespace."""
        return self.bytes.cut(
            self.starts[starts], self.ends[starts + lengths - 1] - self.starts[starts]
        )
