"""Tiled comparison of many queries against many entries, with bounded tile sizes.

Row pairs are never materialized. Both sides are split into chunks, each task receives one chunk
per side as Arrow tables, and only the kernel's results are emitted.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from convoqa.functions.expressions import aliased_columns
from convoqa.operators.relational import MAX_BROADCAST_KEYS, skew_join
from convoqa.session import materialize

TileKernel = Callable[
    [pa.Table, pa.Table], Sequence[np.ndarray | pa.Array | pa.ChunkedArray]
]
BlockKernel = Callable[[Iterable[pa.Table], pa.Table], Iterator[pa.RecordBatch]]

_MIN_STRIPES = 4
_ROWS_PER_TASK = 2**18
_TILE_COLUMNS = ("tile_key", "entry_piece", "query_piece")


def map_tiles(
    entries: DataFrame,
    queries: DataFrame,
    key: str,
    kernel: TileKernel,
    schema: str,
    tile_size: tuple[int, int],
) -> DataFrame:
    """Apply ``kernel`` to each tile, comparing every query exactly once with each entry that shares its ``key``.

    ``key`` is an integer expression on both sides. ``tile_size`` is the approximate maximum number of
    entries and queries per tile, regardless of key skew. Rows are hash-partitioned by their first
    column, which should be unique. Both sides are scanned twice, the first time to count rows.
    """
    keyed = [
        side.selectExpr("*", f"bigint({key}) AS tile_key")
        for side in (entries, queries)
    ]
    tagged = [
        side.selectExpr("tile_key", f"{side_index} AS side")
        for side_index, side in enumerate(keyed)
    ]
    key_counts = (
        tagged[0]
        .union(tagged[1])
        .groupBy("tile_key")
        .agg(*aliased_columns(held="sum(1 - side)", asked="sum(side)"))
    )
    chunk_counts = aliased_columns(
        entry_pieces=f"int(ceil(held / {tile_size[0]}))",
        query_pieces=f"int(ceil(asked / {tile_size[1]}))",
    )
    grids = materialize(
        key_counts.where("held > 0 AND asked > 0").select("*", *chunk_counts)
    )
    num_keys, num_tiles, num_rows, last_grid = grids.selectExpr(
        "count(*)",
        "sum(1L * entry_pieces * query_pieces)",
        "sum(held * query_pieces + asked * entry_pieces)",
        "max(struct(tile_key, entry_pieces, query_pieces))",
    ).first()
    # Adaptive query execution would size these tasks by bytes, which is a poor proxy for their compute cost.
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    num_tasks = (
        min(num_tiles, max(2 * num_cores, num_rows // _ROWS_PER_TASK))
        if num_keys
        else 1
    )

    def with_grid(side: DataFrame) -> DataFrame:
        if num_keys == 1:
            counts = {
                name: lit(last_grid[name]) for name in ("entry_pieces", "query_pieces")
            }
            return side.where(f"tile_key = {last_grid.tile_key}").withColumns(counts)
        grid = grids.drop("held", "asked")
        if num_keys <= MAX_BROADCAST_KEYS:
            return side.join(broadcast(grid), "tile_key")
        return skew_join(side, grid, "tile_key")

    def group_by_tile(side: DataFrame, prefix: str, other_prefix: str):
        replicated = with_grid(side).selectExpr(
            *(f"{name} AS {name}" for name in side.columns),
            f"int(pmod(xxhash64({side.columns[0]}), {prefix}_pieces)) AS {prefix}_piece",
            f"explode(sequence(0, {other_prefix}_pieces - 1)) AS {other_prefix}_piece",
        )
        return replicated.repartition(num_tasks, *_TILE_COLUMNS).groupBy(*_TILE_COLUMNS)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(entry_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(entry_table) or not len(query_table):
            return arrow_schema.empty_table()
        return pa.table(
            list(kernel(entry_table, query_table)), arrow_schema.names
        ).cast(arrow_schema)

    return (
        group_by_tile(keyed[0], "entry", "query")
        .cogroup(group_by_tile(keyed[1], "query", "entry"))
        .applyInArrow(apply_kernel, schema)
    )


def map_blocks(
    entries: DataFrame,
    queries: DataFrame,
    kernel: BlockKernel,
    schema: str,
    tile_size: tuple[int, int],
) -> DataFrame:
    """Apply ``kernel`` to each query block and stripe of entry blocks, comparing every query-entry pair once.

    Unlike ``map_tiles``, this does not replicate rows per tile. Both sides are materialized once, in
    blocks of roughly ``tile_size`` rows, and each task holds one query block while streaming a stripe
    of entry blocks. Queries are counted first, then hash-partitioned by their first column.
    """
    num_query_blocks = max(math.ceil(queries.count() / tile_size[1]), 1)
    num_stripes = max(
        _MIN_STRIPES,
        2 * entries.sparkSession.sparkContext.defaultParallelism // num_query_blocks,
    )
    entry_blocks = (
        _serialize_blocks(entries, tile_size[0]).coalesce(num_stripes).toDF("held")
    )
    query_blocks = _serialize_blocks(
        queries.repartition(num_query_blocks, queries.columns[0]), 2 * tile_size[1]
    ).toDF("asked")

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            [side.as_buffer() for side in pair]
            for batch in batches
            for pair in zip(*batch.columns, strict=True)
        )
        for query_block, group in groupby(pairs, itemgetter(1)):
            yield from kernel(
                (_deserialize_block(entry_block) for entry_block, _ in group),
                _deserialize_block(query_block),
            )

    return entry_blocks.crossJoin(query_blocks.hint("shuffle_replicate_nl")).mapInArrow(
        apply_kernel, schema
    )


def _serialize_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Serialize each partition into compressed Arrow blocks of up to ``block_size`` rows."""

    def serialize_block(table: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table.combine_chunks())
        return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = None
        for table in map(pa.table, batches):
            buffered = pa.concat_tables([buffered, table]) if buffered else table
            while len(buffered) >= block_size:
                yield serialize_block(buffered.slice(0, block_size))
                buffered = buffered.slice(block_size)
        if buffered:
            yield serialize_block(buffered)

    return materialize(df.mapInArrow(serialize_partition, "block binary"))


def _deserialize_block(block: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        block, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def as_matrix(
    lists: pa.Array | pa.ChunkedArray,
    width: int | None = None,
    dtype: type = np.float64,
) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to ``width`` or to the longest list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if len(values) == len(lengths) * width:
        return values.astype(dtype).reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def top_k_candidates(
    scores: np.ndarray, k: int, margin: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores within ``margin`` of their row's top ``k``, excluding ``-inf``."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k] - margin
    return np.nonzero(
        scores >= np.fmax(threshold, -np.finfo(scores.dtype).max)[:, None]
    )


def top_k_indices_per_group(
    group_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores in rank order, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores, group_ids))
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) < k
    ]
