"""Word shingle sets, and parity sketches that give a lower bound on their symmetric difference.

A sketch assigns each shingle hash to one bucket and XORs the hashes in each bucket. Shared shingles
cancel out, so the number of buckets in which two sketches differ is at most the size of the sets'
symmetric difference. With 1-bit buckets, this Hamming distance is a cheap filter for candidate pairs.
With 64-bit buckets, called blocks, similar sets must match on entire blocks by the pigeonhole
principle, so a block can be used as a join key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from convoqa.llm import arrays
from convoqa.llm.texts import WordBatch

_ASCII_LOWER = bytes(range(256)).lower()
_BITS_PER_SHINGLE = 8


class ShingleSets:
    """The distinct shingles of ``width`` lowercased words in each text, stored as sorted 64-bit ``hashes``.

    A text shorter than ``width`` words has a single shingle of all its words. A text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = WordBatch(texts, _ASCII_LOWER)
        counts = np.diff(words.offsets)
        starts = arrays.lengths_to_offsets(counts + width)
        padded_codes = np.zeros(starts[-1], np.uint64)
        padded_codes[arrays.concat_ranges(starts[:-1], counts)] = words.codes()
        counts = np.maximum(counts - width + 1, counts > 0)
        hashes = arrays.mix64(
            arrays.rolling_hashes(padded_codes, width)[
                arrays.concat_ranges(starts[:-1], counts)
            ]
        )
        self.hashes, self.offsets, _ = arrays.value_counts_per_list(
            hashes, arrays.lengths_to_offsets(counts)
        )
        self.sizes = np.diff(self.offsets)

    def common(self, left: int, right: int) -> int:
        """Return the intersection size of the sets at rows ``left`` and ``right``."""
        hash_sets = (
            self.hashes[self.offsets[row] : self.offsets[row + 1]]
            for row in (left, right)
        )
        return len(np.intersect1d(*hash_sets, assume_unique=True))

    def block_sketches(
        self, rows: np.ndarray, n_blocks: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sketches of ``n_blocks`` 64-bit blocks for the sets at ``rows``, and the shingle count per block."""
        hashes, buckets = self._placed(rows, n_blocks)
        sketches = np.zeros(len(rows) * n_blocks, np.uint64)
        np.bitwise_xor.at(sketches, buckets, hashes)
        return sketches.reshape(-1, n_blocks), np.bincount(
            buckets, minlength=len(sketches)
        ).reshape(-1, n_blocks)

    def bit_sketches(self, rows: np.ndarray) -> np.ndarray:
        """Return equal-length sketches of 1-bit buckets for the sets at ``rows``, packed into 64-bit integers."""
        n_ints = int(self.sizes[rows].max()) * _BITS_PER_SHINGLE // 64 + 1
        hashes, int_indices = self._placed(rows, n_ints)
        sketches = np.zeros(len(rows) * n_ints, np.uint64)
        np.bitwise_xor.at(sketches, int_indices, 1 << (hashes & 63))
        return sketches.reshape(-1, n_ints)

    def _placed(
        self, rows: np.ndarray, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = self.hashes[arrays.concat_ranges(self.offsets[rows], self.sizes[rows])]
        return hashes, arrays.parent_indices(self.sizes[rows]) * n_buckets + (
            (hashes >> 32) * n_buckets >> 32
        ).view(np.int64)


class SketchBand(NamedTuple):
    """Join keys for finding the pairs whose smaller set has a size with bit length ``number``.

    ``keys`` has one row per entry of ``rows``, holding that set's blocks in descending order of
    shingle count, each hashed with its position. A set differs from any matching set in at most
    ``slack`` blocks. This allows prefix filtering: under any global key order, two matching sets
    share at least ``n`` keys among their first ``slack + n``, for every ``n`` up to ``witnesses``.
    """

    number: int
    rows: np.ndarray
    keys: np.ndarray
    slack: np.ndarray
    witnesses: int


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle holds at least one word, and the threshold is 1 to 100 percent."
            )

    def allows(self, diff_size, total_size):
        """Return whether two sets match, given the size of their symmetric difference and the sum of their sizes."""
        return diff_size * (100 + self.percent) <= total_size * (100 - self.percent)

    def bands(self, sets: ShingleSets) -> Iterator[SketchBand]:
        """Yield the size bands, assigning each set to its own band and to those of smaller sets it could match."""
        min_match_sizes = -(-sets.sizes * self.percent // 100)
        for band in range(1, int(sets.sizes.max(initial=0)).bit_length() + 1):
            max_size = 2**band - 1
            rows = np.flatnonzero(
                (sets.sizes > max_size // 2) & (min_match_sizes <= max_size)
            )
            if not len(rows):
                continue
            # Use a third more blocks than can differ, so that each set can skip its least selective ones.
            n_blocks = self._most_differing(max_size) * 4 // 3 + 1
            sketches, shingle_counts = sets.block_sketches(rows, n_blocks)
            keys = sketches ^ arrays.mix64(
                np.arange(n_blocks, dtype=np.uint64) + (band << 32)
            )
            keys = np.take_along_axis(
                keys, np.argsort(-shingle_counts, axis=1, kind="stable"), axis=1
            )
            slack = self._most_differing(np.minimum(sets.sizes[rows], max_size))
            yield SketchBand(
                band,
                rows,
                keys.view(np.int64),
                slack,
                self._most_differing(max_size) // 12 + 1,
            )

    def _most_differing(self, smaller_size):
        return smaller_size * (100 - self.percent) // self.percent

    def merge(
        self, sets: ShingleSets, rows: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Merge the clusters of matching sets and return the new ``labels``, keeping the smaller label in each merge.

        Sets that already share a label are not compared, and the exact intersection is only computed
        for pairs that pass the sketch filter.
        """
        labels = labels.copy()
        sizes = sets.sizes[rows]
        sketches = sets.bit_sketches(rows)
        for i in range(len(rows) - 1):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            for j in self._close_to(i, candidates, sketches, sizes):
                min_label, max_label = sorted((labels[i], labels[j]))
                total_size = sizes[i] + sizes[j]
                if min_label != max_label and self.allows(
                    total_size - 2 * sets.common(rows[i], rows[j]), total_size
                ):
                    labels[labels == max_label] = min_label
        return labels

    def close_pairs(
        self, sets: ShingleSets, rows: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Return the pairs of ``rows`` whose ``sides`` sum to 0 and that pass the sketch filter, one pair per column."""
        sizes = sets.sizes[rows]
        sketches = sets.bit_sketches(rows)
        candidates = [
            self._close_to(
                i, i + 1 + np.flatnonzero(sides[i + 1 :] == -side), sketches, sizes
            )
            for i, side in enumerate(sides)
        ]
        return rows[
            np.stack(
                [
                    arrays.parent_indices([len(indices) for indices in candidates]),
                    np.concatenate(candidates),
                ]
            )
        ]

    def _close_to(
        self,
        index: int,
        candidates: np.ndarray,
        sketches: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        distances = np.bitwise_count(sketches[candidates] ^ sketches[index]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[self.allows(distances, sizes[index] + sizes[candidates])]


NEAR_DUPLICATE_CONFIG = SimilarityConfig()
