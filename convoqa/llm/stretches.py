"""Group identical byte or word windows into small buckets without creating a row per window.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash. Identical
windows therefore have identical anchors. Adjacent windows usually share an anchor and are merged
into a segment (``stretches`` in column and parameter names). Most anchors occur only once in the
corpus, so their segments are dropped before any segment text is shuffled. The remaining segments
are bucketed by anchor, and an operator-specific function finds the duplicates in each bucket.

In an oversized bucket, identical segments are deduplicated to their first and last occurrences.
Buckets that are still oversized are partitioned around a pivot, as in string quicksort: windows are
routed by their first mismatch with the bucket's most frequent segment, scanning outward from the
anchor. The resulting buckets are searched with the same function as all others.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, lit, struct
from pyspark.sql.types import StructType

from convoqa.functions.expressions import aliased_columns
from convoqa.llm import arrays
from convoqa.llm.batches import DEFAULT_CHUNK_SIZE, map_buckets, map_texts
from convoqa.llm.documents import IDENTITY_COLUMNS, checkpoint_and_free_shuffles
from convoqa.llm.texts import ByteBatch, WordBatch
from convoqa.operators.relational import size_aware_join, skew_join, union_all
from convoqa.session import materialize

BUCKET_LIMIT = 256
SPANS_SCHEMA = "removed_spans array<struct<start: int, end: int>>"

# Periodic text can keep the same anchor indefinitely, so segments are split after this many windows.
_MAX_SEGMENT_LENGTH = 2048
_COMPARISON_BATCH_SIZE = 2**22
_POSITION_SCHEMA = "id long, variant long, start int"
_EXCERPT_SCHEMA = f"{_POSITION_SCHEMA}, windows int, key long, text binary"

TextUnits = ByteBatch | WordBatch


@dataclass(frozen=True)
class DuplicateSpanSearch:
    """Configuration that defines a duplicate window and how to find duplicates within a bucket.

    ``find`` takes segments, in corpus order within each anchor, and returns the runs of duplicate
    windows as start and end offsets. Each window is identified by the position of its first unit.
    """

    units: type[TextUnits]
    window: int
    anchor: int
    find: Callable[[TextUnits, int], tuple[np.ndarray, np.ndarray]]
    bucket_limit: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "A window holds at least one unit, and its anchor lies within it."
            )


def remove_duplicate_spans(
    docs: DataFrame, search: DuplicateSpanSearch, cut: Callable[..., dict], schema: str
) -> DataFrame:
    """Return ``row``, the output of ``cut``, ``n_removed`` (in units) and ``removed_spans`` for each wrapped document.

    ``cut`` takes the units of a batch of texts and the start and end offsets of their duplicate spans.
    """
    candidates = checkpoint_and_free_shuffles(_find_candidate_segments(docs, search))
    within_limit = _attach_segment_text(candidates.filter("NOT crowded"), docs, search)
    oversized = candidates.filter("crowded")
    rebucketed = union_all(
        [within_limit.limit(0), *_split_oversized_buckets(oversized, docs, search)]
    )
    buckets = within_limit.union(rebucketed).drop("windows")
    duplicates = map_buckets(
        buckets,
        [*IDENTITY_COLUMNS, "start"],
        partial(_find_duplicates_in_buckets, search),
        f"{_POSITION_SCHEMA}, windows int",
    )
    # Subtracting the searched windows from the oversized buckets leaves the deduplicated ones, which have an earlier copy.
    runs = (
        duplicates.union(
            oversized.selectExpr(*IDENTITY_COLUMNS, "inline(stretches)").drop("key")
        )
        .withColumn("sign", lit(1))
        .union(rebucketed.selectExpr(*duplicates.columns, "-1 AS sign"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_list(struct("start", "windows", "sign")).alias("runs"))
    )
    output_schema = StructType(
        [
            docs.schema["row"],
            *StructType.fromDDL(f"{schema}, n_removed long, {SPANS_SCHEMA}"),
        ]
    )
    return map_texts(
        skew_join(docs, runs, IDENTITY_COLUMNS, "left"),
        partial(_remove_batch_spans, search, cut),
        output_schema,
    )


def _find_candidate_segments(docs: DataFrame, search: DuplicateSpanSearch) -> DataFrame:
    """Collect each document's segments whose anchor is not unique, with those in oversized buckets in a separate row."""
    segments = map_texts(
        docs.drop("row"),
        partial(_extract_segments, search),
        f"{_POSITION_SCHEMA}, windows int, key long, anchors int",
    )
    bucket_sizes = (
        segments.groupBy("key").agg(F.sum("anchors").alias("size")).filter("size > 1")
    )
    return (
        skew_join(
            segments,
            bucket_sizes.selectExpr("key", f"size > {search.bucket_limit} AS crowded"),
            "key",
        )
        .groupBy(*IDENTITY_COLUMNS, "crowded")
        .agg(collect_set(struct("start", "windows", "key")).alias("stretches"))
    )


def _extract_segments(search: DuplicateSpanSearch, batch: pa.RecordBatch) -> dict:
    row, start, windows, key, _ = _find_anchor_runs(search.units(batch["text"]), search)
    segment_starts = np.flatnonzero(
        arrays.run_start_mask(row, key, start // _MAX_SEGMENT_LENGTH)
    )
    return _take_identity_columns(batch, row[segment_starts]) | {
        "start": start[segment_starts].astype(np.int32),
        "windows": np.add.reduceat(windows, segment_starts).astype(np.int32),
        "key": key[segment_starts].view(np.int64),
        # A segment that contains its anchor twice may have internal duplicates, so it needs a bucket even on its own.
        "anchors": np.minimum(np.diff(segment_starts, append=len(row)), 2).astype(
            np.int32
        ),
    }


def _find_anchor_runs(
    units: TextUnits, search: DuplicateSpanSearch
) -> tuple[np.ndarray, ...]:
    """Return the row, start, length, anchor hash and anchor position of each run of windows sharing an anchor position."""
    codes = units.codes()
    offsets = units.offsets
    chunk_runs = []
    past_last_window = np.maximum(offsets[1:] - search.window + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, past_last_window])
    position_mask = np.uint64(
        2 ** (DEFAULT_CHUNK_SIZE + search.window).bit_length() - 1
    )
    for base in range(0, len(codes) + 1, DEFAULT_CHUNK_SIZE):
        hashes = arrays.rolling_hashes(
            codes[base : base + DEFAULT_CHUNK_SIZE + search.window - 1], search.anchor
        )
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = arrays.sliding_min(packed, search.window - search.anchor + 1)
        is_run_start = arrays.run_start_mask(minimizers)
        is_run_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(minimizers))]
            - base
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        row = np.searchsorted(offsets, run_starts + base, "right") - 1
        shift = base - offsets[row]
        anchor_pos = (minimizers[run_starts] & position_mask).astype(np.int64)
        run_columns = (
            row,
            run_starts + shift,
            np.diff(run_starts, append=len(minimizers)),
            hashes[anchor_pos],
            anchor_pos + shift,
        )
        within_text = run_starts + base < past_last_window[row]
        chunk_runs.append([column[within_text] for column in run_columns])
    row, start, windows, key, anchor_pos = map(
        np.concatenate, zip(*chunk_runs, strict=True)
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(row, anchor_pos))
    return (
        row[run_starts],
        start[run_starts],
        np.add.reduceat(windows, run_starts),
        key[run_starts],
        anchor_pos[run_starts],
    )


def _attach_segment_text(
    stretches: DataFrame, docs: DataFrame, search: DuplicateSpanSearch
) -> DataFrame:
    """Return one row per segment with its text. Given the same ``docs``, the span removal join reuses this shuffle."""

    def extract_excerpts(batch: pa.RecordBatch) -> dict:
        units = search.units(batch["text"])
        row, (start, windows, key) = _flatten_struct_lists(batch["stretches"])
        text = units.cut(units.offsets[row] + start, windows + search.window - 1)
        return _take_identity_columns(batch, row) | {
            "start": start,
            "windows": windows,
            "key": key,
            "text": text,
        }

    return map_texts(
        skew_join(docs, stretches.hint("merge"), IDENTITY_COLUMNS),
        extract_excerpts,
        _EXCERPT_SCHEMA,
    )


def _find_duplicates_in_buckets(
    search: DuplicateSpanSearch, buckets: pa.RecordBatch
) -> dict:
    # Deduplicate first, because a document with duplicate input rows emits each segment more than once.
    buckets = buckets.filter(
        arrays.run_start_mask(
            *(buckets[name].to_numpy() for name in [*IDENTITY_COLUMNS, "start"])
        )
    )
    units = search.units(buckets["text"])
    starts, ends = search.find(units, search.window)
    row = np.searchsorted(units.offsets, starts, "right") - 1
    start = buckets["start"].to_numpy()[row] + starts - units.offsets[row]
    return _take_identity_columns(buckets, row) | {
        "start": start.astype(np.int32),
        "windows": (ends - starts).astype(np.int32),
    }


def _split_oversized_buckets(
    oversized: DataFrame, docs: DataFrame, search: DuplicateSpanSearch
) -> Iterator[DataFrame]:
    """Deduplicate and split ``oversized`` buckets, yielding the segments left to search in buckets of bounded size."""
    if oversized.isEmpty():
        return
    excerpts = _attach_segment_text(
        oversized,
        size_aware_join(docs.drop("row"), oversized.select("id"), "id", "left_semi"),
        search,
    )
    segments = excerpts.withColumn("as_pivot", lit(False))
    position = f"struct({', '.join(IDENTITY_COLUMNS)}, start)"
    dedup_aggs = aliased_columns(
        places=f"array_distinct(array(min({position}), max({position})))",
        copies="count(*)",
    )
    pivot_aggs = aliased_columns(
        pivot="max(struct(copies, xxhash64(text), text)).text", size="count(*)"
    )
    while True:
        deduplicated = segments.groupBy("windows", "key", "text", "as_pivot").agg(
            *dedup_aggs
        )
        segments = checkpoint_and_free_shuffles(
            deduplicated.selectExpr("inline(places)", "* EXCEPT (places)")
        )
        buckets = segments.filter("NOT as_pivot").groupBy("key").agg(*pivot_aggs)
        pivots = materialize(
            buckets.filter(f"size > {max(search.bucket_limit, 2)}").drop("size")
        )
        if pivots.isEmpty():
            yield segments.select(*excerpts.columns)
            return
        yield skew_join(segments, pivots.select("key"), "key", "left_anti").select(
            *excerpts.columns
        )
        with_pivots = skew_join(segments, pivots, "key")
        chunk_size = _COMPARISON_BATCH_SIZE // search.window
        segments = map_texts(
            with_pivots,
            partial(_partition_by_pivot, search),
            f"{_EXCERPT_SCHEMA}, as_pivot boolean",
            chunk_size,
        )


def _partition_by_pivot(search: DuplicateSpanSearch, stretches: pa.RecordBatch) -> dict:
    """Partition each segment's windows by whether they differ from its ``pivot`` on the left, on the right or not at all.

    The mismatch position depends only on a window's content, so identical windows stay together. Windows that match the
    pivot (``as_pivot``) share one bucket, whose size is bounded by the number of distinct substrings of the pivot.
    """
    units = search.units(stretches["text"])
    pivots = search.units(stretches["pivot"])
    row, start, windows, _, anchor = _find_anchor_runs(units, search)
    pivot_rows, *_, pivot_anchors = _find_anchor_runs(pivots, search)
    pivot_anchor = pivot_anchors[np.searchsorted(pivot_rows, row)]
    end = start + windows
    codes, pivot_codes = units.codes(), pivots.codes()
    anchor_pos = units.offsets[row] + anchor
    pivot_pos = pivots.offsets[row] + pivot_anchor

    def find_mismatch(step: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan one way from the anchor and return the first position that differs or is beyond ``limit``, and its hash."""
        run = arrays.parent_indices(limit)
        distance = arrays.concat_ranges(0, limit)
        match_length = limit.copy()
        differs = (
            codes[anchor_pos[run] + step * distance]
            != pivot_codes[pivot_pos[run] + step * distance]
        )
        np.minimum.at(match_length, run[differs], distance[differs])
        mismatch_hash = arrays.mix64(
            (step * (match_length + 1)).view(np.uint64)
        ) + codes.take(anchor_pos + step * match_length, mode="clip")
        return anchor + step * match_length, mismatch_hash

    left, left_hash = find_mismatch(-1, np.minimum(anchor - start, pivot_anchor) + 1)
    right, right_hash = find_mismatch(
        1,
        np.minimum(
            end + search.window - 1 - anchor, pivots.offsets[row + 1] - pivot_pos
        ),
    )
    match_end = np.clip(right - search.window + 1, start, end)
    match_start = np.clip(left + 1, start, match_end)

    def build_partition(
        lo: np.ndarray,
        hi: np.ndarray,
        salt: np.ndarray,
        source: TextUnits,
        source_anchor: np.ndarray,
    ) -> pa.Table:
        keys = arrays.mix64(
            stretches["key"].to_numpy().view(np.uint64)[row] + salt
        ).view(np.int64)
        non_empty = np.flatnonzero(lo < hi)
        columns = {
            "start": (stretches["start"].to_numpy()[row] + lo)[non_empty].astype(
                np.int32
            ),
            "windows": (hi - lo)[non_empty].astype(np.int32),
            "key": keys[non_empty],
            "text": source.cut(
                (source_anchor - anchor + lo)[non_empty],
                (hi - lo)[non_empty] + search.window - 1,
            ),
            "as_pivot": np.full(len(non_empty), source is pivots),
        }
        return pa.table(_take_identity_columns(stretches, row[non_empty]) | columns)

    partitions = [
        build_partition(start, match_start, left_hash, units, anchor_pos),
        build_partition(
            match_start, match_end, np.zeros_like(left_hash), pivots, pivot_pos
        ),
        build_partition(match_end, end, right_hash, units, anchor_pos),
    ]
    return _keep_first_and_last(pa.concat_tables(partitions))


def _keep_first_and_last(segments: pa.Table) -> dict:
    """Keep the first and last of the segments that differ only in ``start``. Periodic text produces one per period."""
    group_keys = [name for name in segments.column_names if name != "start"]
    groups = segments.group_by(group_keys, use_threads=False).aggregate(
        [("start", "min"), ("start", "max")]
    )
    last_rows = groups.filter(
        pc.field("start_max") > pc.field("start_min")
    ).rename_columns({"start_max": "start"})
    first_and_last = (
        table.select(segments.column_names)
        for table in (groups.rename_columns({"start_min": "start"}), last_rows)
    )
    result = pa.concat_tables(first_and_last)
    return {name: result[name].combine_chunks() for name in result.column_names}


def _remove_batch_spans(
    search: DuplicateSpanSearch, cut: Callable[..., dict], batch: pa.RecordBatch
) -> dict:
    units = search.units(batch["text"])
    offsets = units.offsets
    row, (start, windows, sign) = _flatten_struct_lists(batch["runs"])
    run_starts = offsets[row] + start
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    np.add.at(
        deltas,
        np.concatenate([run_starts, run_starts + windows]),
        np.concatenate([sign, -sign]).astype(np.int8),
    )
    starts, ends = arrays.find_true_runs(
        np.cumsum(deltas[:-1], dtype=np.int8) > 0, offsets
    )
    starts, ends = arrays.find_true_runs(
        arrays.spans_to_mask(offsets[-1], starts, ends + search.window - 1), offsets
    )

    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [(bound - text_starts).astype(np.int32) for bound in (starts, ends)],
        ["start", "end"],
    )
    return {
        "row": batch["row"],
        **cut(units, starts, ends),
        "n_removed": np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets]),
        "removed_spans": arrays.to_list_array(spans, span_offsets),
    }


def remove_byte_spans(
    texts: ByteBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Return each text with the given byte spans removed. The spans must be sorted and disjoint."""
    removed_before = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return arrays.to_binary_array(
        texts.data[~arrays.spans_to_mask(len(texts.data), starts, ends)],
        texts.offsets - removed_before,
    )


def _take_identity_columns(batch: pa.RecordBatch, indices: np.ndarray) -> dict:
    return {name: batch[name].take(indices) for name in IDENTITY_COLUMNS}


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into each struct's parent row index and one array per field."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    return arrays.parent_indices(lists.value_lengths().fill_null(0).to_numpy()), fields
