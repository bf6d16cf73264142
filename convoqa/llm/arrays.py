"""Vectorized NumPy and Arrow helpers for processing batches of text within a task."""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash with full avalanche, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each window of ``width`` values. The high bits are best mixed."""
    num_windows = len(values) - width + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        pow(base, -1, 2**64), num_windows, first=1
    )


def _powers(base: int, count: int, first: int | None = None) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = first or base
    return np.cumprod(factors, out=factors)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_equal_runs(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each run of equal ``values``."""
    return np.split(np.arange(len(values)), np.flatnonzero(run_start_mask(values)))[1:]


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true ``flags``, split at ``offsets``."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of ``size`` that is true inside spans. Spans may overlap, but starts and ends must be sorted."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(
        np.arange(len(boundaries) - 1) % 2 == 1,
        np.diff(np.maximum.accumulate(boundaries)),
    )


def value_counts_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each list, their list offsets, and their counts."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.searchsorted(run_starts, offsets),
        np.diff(run_starts),
    )


def intersection_sizes(
    values: np.ndarray,
    offsets: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each pair of deduplicated lists. Faster when sorted by ``left_indices``."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    lengths = np.diff(offsets)
    in_left = np.zeros(len(values), bool)
    counts = np.zeros(len(left_indices), np.int64)
    for pair_indices in find_equal_runs(left_indices):
        left = left_indices[pair_indices[0]]
        rights = right_indices[pair_indices]
        left_codes = codes[offsets[left] : offsets[left + 1]]
        in_left[left_codes] = True
        matches = np.flatnonzero(
            in_left[codes[concat_ranges(offsets[rights], lengths[rights])]]
        )
        counts[pair_indices] = np.diff(
            np.searchsorted(matches, lengths_to_offsets(lengths[rights]))
        )
        in_left[left_codes] = False
    return counts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from concatenated bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
