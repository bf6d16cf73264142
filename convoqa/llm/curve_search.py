"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Entries and queries are range-partitioned by Hilbert key, which gives each a position on every curve.
Each curve is split into blocks with equal numbers of entries, and a query's window is the two blocks
around its position. The top entries of each window, by exact score, are merged across all curves.

The required window size depends on the data: small for clustered vectors, large for uniformly
distributed ones. The block size is therefore calibrated on a sample of the queries against an exact
search of all entries. Each curve costs one shuffle of the vectors, so if a subset of the curves
reaches the target recall at that block size, only that subset is searched.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    monotonically_increasing_id,
    xxhash64,
)

from convoqa.functions.expressions import aliased_columns
from convoqa.llm import arrays
from convoqa.llm.documents import checkpoint_and_free_shuffles
from convoqa.llm.hilbert_curves import Curves
from convoqa.llm.vectors import (
    filter_finite_vectors,
    limit_duplicates,
    augment_to_unit_norm,
)
from convoqa.operators.relational import skew_join, top_k_per_key
from convoqa.operators.tiling import (
    as_matrix,
    top_k_indices_per_group,
    top_k_candidates,
    map_tiles,
)
from convoqa.session import is_large, store

log = logging.getLogger(__name__)

HITS_SCHEMA = "query_id long, rank int, vec_id long, score double"

_TILE_SHAPE = (4096, 512)
_FIT_SAMPLE_SIZE = 2048
_MAX_BATCH_ROWS = 2048

# Each curve shuffles every vector once, so large tables are searched a few curves at a time.
_CURVES_PER_PASS = 2

# With fewer curves, a query near a cell boundary could miss most of its neighbours even when mean recall is high.
_MIN_CURVES = 8


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. More ``curves`` means more shuffling but fewer comparisons.

    The block size grows from ``smallest_block`` until a sample of ``sample_queries`` queries reaches
    the target ``recall``.
    """

    curves: int = 32
    recall: float = 0.95
    sample_queries: int = 256
    smallest_block: int = 128
    seed: int = 0


class NeighbourSearchResult(NamedTuple):
    """The ``hits``, the calibrated number of ``curves`` and ``block_size``, and the ``recall`` against exact search.

    Recall is measured on a held-out sample of queries, or on all queries if calibration used them all.
    """

    hits: DataFrame
    curves: int
    block_size: int
    recall: float


DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_nearest_neighbours(
    entries: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tuning: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> NeighbourSearchResult:
    """Find the approximate top ``k`` entries by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The hits have ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id, and a query never
    matches its own id. If there are at most ``k`` other entries, all of them are returned.

    Rows are dropped if the id or vector is null, or the vector is empty, all zeros, or has a null or
    non-finite component. Short vectors are zero-padded, and long ones are not truncated. Duplicate
    rows count once, and an id with several vectors gets its highest score. If either input is empty,
    there are no hits. Other columns are ignored.
    """
    if min(k, tuning.curves, tuning.sample_queries) < 1 or not 0 <= tuning.recall <= 1:
        raise ValueError(
            "Ask for at least one neighbour, curve and sampled query, and a recall from 0 to 1."
        )
    entries, queries = (
        filter_finite_vectors(df).filter("exists(embedding, x -> x != 0)")
        for df in (entries, queries)
    )
    curves_per_pass = _CURVES_PER_PASS if is_large(entries) else tuning.curves
    # Identical query vectors share one search, so fetch k + 1 results: each query later excludes its own id.
    points = _build_points(entries, queries, k + 1)
    num_entries, num_queries, dim, max_norm = points.selectExpr(
        "count(id)",
        "count_if(id IS NULL)",
        "max(size(embedding))",
        "sqrt(max(aggregate(embedding, 0D, (total, x) -> total + pow(x, 2))) FILTER (WHERE id IS NOT NULL))",
    ).first()
    if not num_entries or not num_queries:
        return NeighbourSearchResult(
            entries.sparkSession.createDataFrame([], HITS_SCHEMA), 0, 0, 1.0
        )

    positioned = store(
        points.join(
            _compute_curve_positions(
                _compute_curve_keys(points, dim, max_norm, tuning), num_entries
            ),
            "point",
        ),
        "curves",
    )
    indexed = positioned.filter("id IS NOT NULL")
    probes = positioned.filter("id IS NULL").drop("id")
    cast_embedding = col("embedding").cast(positioned.schema["embedding"].dataType)
    query_points = skew_join(queries.select("id", cast_embedding), probes, "embedding")
    num_curves, block_size, recall = _calibrate(
        indexed, query_points, num_entries, dim, k, tuning
    )
    log.info(
        "On %d curves, blocks of %d of the %d entries give a recall of %.3f.",
        num_curves,
        block_size,
        num_entries,
        recall,
    )

    top_k = entries.sparkSession.createDataFrame(
        [], "point long, vec_id long, score double"
    ).limit(0)
    for start in range(0, num_curves, curves_per_pass):
        curve_range = (start, min(curves_per_pass, num_curves - start))
        candidates = _search_windows(
            indexed, probes, curve_range, num_entries, block_size, dim, k + 1
        )
        top_k = checkpoint_and_free_shuffles(
            _merge_top_k(top_k.union(candidates), "point", k + 1).drop("rank")
        )
    neighbours = skew_join(
        query_points.selectExpr("id AS query_id", "point"), top_k, "point"
    ).filter("vec_id != query_id")
    hits = _merge_top_k(neighbours, "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )
    return NeighbourSearchResult(hits, num_curves, block_size, recall)


def _build_points(
    entries: DataFrame, queries: DataFrame, max_duplicates: int
) -> DataFrame:
    """Union the entries with the distinct query vectors (null ``id``), and give each row a unique ``point`` id."""
    probes = queries.selectExpr("bigint(NULL) AS id", "embedding").distinct()
    combined = limit_duplicates(entries, ["embedding"], max_duplicates).union(probes)
    return store(combined.withColumn("point", monotonically_increasing_id()), "points")


def _compute_curve_keys(
    points: DataFrame, dim: int, max_norm: float, tuning: SearchConfig
) -> DataFrame:
    """Compute each point's Hilbert ``key`` on each ``curve``, with ``draw`` as a deterministic tie-breaker."""

    def to_unit_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        vectors = as_matrix(batch["embedding"], dim)
        is_entry = batch["is_entry"].to_numpy(zero_copy_only=False)
        return augment_to_unit_norm(
            vectors, np.where(is_entry, max_norm, np.linalg.norm(vectors, axis=1))
        )

    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            keys = curves.keys(to_unit_vectors(batch))
            flat_keys = arrays.to_binary_array(
                keys.ravel(), np.arange(0, keys.size + 1, keys.shape[2])
            )
            key_lists = arrays.to_list_array(
                flat_keys, np.arange(0, len(flat_keys) + 1, tuning.curves)
            )
            yield batch.drop_columns("embedding").append_column("keys", key_lists)

    hashed = points.selectExpr(
        "point",
        "id IS NOT NULL AS is_entry",
        "xxhash64(id, embedding) AS draw",
        "embedding",
    )
    sample = hashed.filter("is_entry").orderBy("draw").limit(_FIT_SAMPLE_SIZE).toArrow()
    curves = Curves.fit(to_unit_vectors(sample), tuning.curves, tuning.seed)
    keyed = hashed.mapInArrow(
        add_keys, "point long, is_entry boolean, draw long, keys array<binary>"
    )
    return keyed.selectExpr(
        "point", "is_entry", "draw", "posexplode(keys) AS (curve, key)"
    )


def _compute_curve_positions(keys: DataFrame, num_entries: int) -> DataFrame:
    """Compute each point's ``places`` array: the number of entries that precede it on each curve."""

    def count_preceding_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in batches:
            counts = running_count + arrays.lengths_to_offsets(
                batch["is_entry"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("before", pa.array(counts[:-1]))
            running_count = counts[-1]

    sort_cols = ("curve", "key", "draw")
    sorted_keys = keys.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_keys = sorted_keys.selectExpr(
        "point", "is_entry", "curve", "spark_partition_id() AS part"
    )
    local_counts = checkpoint_and_free_shuffles(
        sorted_keys.mapInArrow(
            count_preceding_entries,
            "point long, is_entry boolean, curve int, part int, before long",
        )
    )
    partition_sizes = local_counts.groupBy("part").agg(
        *aliased_columns(size="count_if(is_entry)")
    )
    partition_offsets = partition_sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS earlier"
    )
    positions_expr = f"sort_array(collect_list(struct(curve, earlier + before - curve * {num_entries}L AS place))).place"
    return (
        local_counts.join(broadcast(partition_offsets), "part")
        .groupBy("point")
        .agg(*aliased_columns(places=positions_expr))
    )


def _calibrate(
    indexed: DataFrame,
    query_points: DataFrame,
    num_entries: int,
    dim: int,
    k: int,
    tuning: SearchConfig,
) -> tuple[int, int, float]:
    """Return the curve count and block size that reach the target recall on a sample, and their held-out recall."""
    sample = (
        query_points.orderBy(xxhash64("id", "embedding"))
        .limit(2 * tuning.sample_queries)
        .toArrow()
    )

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            query_idx, entry_idx, scores = _top_k_pairs(batch, sample, dim, k + 1)
            columns = [
                query_idx,
                sample["id"].to_numpy()[query_idx],
                batch["id"].take(entry_idx),
                scores,
                batch["places"].take(entry_idx),
            ]
            yield pa.record_batch(columns, ["query", "own_id", "id", "score", "places"])

    candidates = indexed.mapInArrow(
        brute_force_search,
        "query long, own_id long, id long, score double, places array<long>",
    )
    ground_truth = top_k_per_key(
        candidates.filter("id != own_id"), ["query"], [desc("score"), "id"], k, "rank"
    ).toArrow()
    query_idx = ground_truth["query"].to_numpy()
    query_positions = as_matrix(sample["places"], tuning.curves, np.int64)[query_idx]
    neighbour_positions = as_matrix(ground_truth["places"], tuning.curves, np.int64)
    train_mask = query_idx < tuning.sample_queries

    def compute_recall(mask: np.ndarray, num_curves: int, block_size: int) -> float:
        first_block = np.clip(
            (query_positions[mask, :num_curves] - block_size // 2) // block_size,
            0,
            _last_window_start(num_entries, block_size),
        )
        in_window = np.isin(
            neighbour_positions[mask, :num_curves] // block_size - first_block, (0, 1)
        )
        return float(in_window.any(axis=1).mean()) if mask.any() else 1.0

    num_curves, block_size = tuning.curves, max(tuning.smallest_block, k + 1)
    while compute_recall(train_mask, num_curves, block_size) < tuning.recall:
        block_size = math.ceil(block_size * 1.1)
    while (
        num_curves > _MIN_CURVES
        and compute_recall(train_mask, num_curves - 1, block_size) >= tuning.recall
    ):
        num_curves -= 1
    return (
        num_curves,
        block_size,
        compute_recall(
            train_mask if train_mask.all() else ~train_mask, num_curves, block_size
        ),
    )


def _last_window_start(num_entries: int, block_size: int) -> int:
    """Return the first block of a curve's last window, chosen so every window holds a full block or all entries."""
    return max(math.ceil(num_entries / block_size) - 2, 0)


def _search_windows(
    indexed: DataFrame,
    probes: DataFrame,
    curve_range: tuple[int, int],
    num_entries: int,
    block_size: int,
    dim: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` entries per block in each query's windows. ``curve_range`` is (first curve, count)."""

    def search_block(block: pa.Table, queries: pa.Table) -> list:
        query_idx, entry_idx, scores = _top_k_pairs(block, queries, dim, k)
        return [queries["point"].take(query_idx), block["id"].take(entry_idx), scores]

    explode_expr = f"posexplode(slice(places, {curve_range[0] + 1}, {curve_range[1]})) AS (curve, place)"
    first_block = f"least(greatest(place - {block_size // 2}, 0) DIV {block_size}, {_last_window_start(num_entries, block_size)})"
    blocks = indexed.selectExpr("point", "id", "embedding", explode_expr)
    blocks = blocks.selectExpr(
        "point", "id", "embedding", "curve", f"place DIV {block_size} AS block"
    )
    windows = probes.selectExpr("point", "embedding", explode_expr)
    windows = windows.selectExpr(
        "point",
        "embedding",
        "curve",
        f"explode(array({first_block}, {first_block} + 1)) AS block",
    )
    join_key = f"block * {curve_range[1]} + curve"
    return map_tiles(
        blocks,
        windows,
        join_key,
        search_block,
        "point long, vec_id long, score double",
        _TILE_SHAPE,
    )


def _top_k_pairs(
    entries: pa.Table | pa.RecordBatch, queries: pa.Table, dim: int, k: int
) -> list[np.ndarray]:
    """Return the query indices, entry indices and scores of each query's top ``k`` entries.

    Rounding in a matrix product depends on the matrix shapes, so the product is only used to select
    candidates. Their scores are then summed left to right, which gives the same result in any block.
    """
    entry_matrix = as_matrix(entries["embedding"], dim)
    query_matrix = as_matrix(queries["embedding"], dim)
    error_bound = (
        2
        * dim
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(entry_matrix).max()
    )
    query_idx, entry_idx = top_k_candidates(
        query_matrix @ entry_matrix.T, k, error_bound
    )
    scores = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), _MAX_BATCH_ROWS):
        chunk = slice(start, start + _MAX_BATCH_ROWS)
        scores[chunk] = np.cumsum(
            query_matrix[query_idx[chunk]] * entry_matrix[entry_idx[chunk]], axis=1
        )[:, -1]
    top_idx = top_k_indices_per_group(
        query_idx, scores, entries["id"].to_numpy()[entry_idx], k
    )
    return [query_idx[top_idx], entry_idx[top_idx], scores[top_idx]]


def _merge_top_k(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    deduplicated = candidates.groupBy(query_col, "vec_id").agg(
        *aliased_columns(score="max(score)")
    )
    return top_k_per_key(
        deduplicated, [query_col], [desc("score"), "vec_id"], k, "rank"
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(
            partial(batch.slice, length=_MAX_BATCH_ROWS),
            range(0, len(batch), _MAX_BATCH_ROWS),
        )
