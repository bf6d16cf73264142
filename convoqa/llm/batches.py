"""Process rows in Python in bounded-size chunks, independent of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from convoqa.llm.arrays import run_start_mask, lengths_to_offsets

# Small enough for a chunk's working arrays to fit in the CPU cache.
DEFAULT_CHUNK_SIZE = 2**18

Kernel = Callable[[pa.RecordBatch], dict]


def iter_chunk_slices(
    column: pa.Array,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    boundaries: np.ndarray | None = None,
) -> Iterator[slice]:
    """Yield consecutive row slices, each with at most ``chunk_size`` bytes or list elements of ``column``.

    Slices end only at ``boundaries`` (by default, any row) and exceed the limit only if they cannot be split.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    boundaries = np.arange(len(column) + 1) if boundaries is None else boundaries
    cumulative_sizes = lengths_to_offsets(
        length_fn(column).fill_null(0).to_numpy() + 1
    )[boundaries]
    start = 0
    while start < len(boundaries) - 1:
        end = max(
            start + 1,
            np.searchsorted(
                cumulative_sizes, cumulative_sizes[start] + chunk_size, "right"
            )
            - 1,
        )
        yield slice(int(boundaries[start]), int(boundaries[end]))
        start = end


def map_texts(
    rows: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to ``rows`` in chunks sized by the ``text`` column and return its output columns."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_size):
                yield pa.record_batch(kernel(batch[chunk]))

    return rows.mapInArrow(map_partition, schema)


def map_buckets(
    rows: DataFrame, order: list[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Like ``map_texts``, but each chunk contains complete buckets: all rows for a ``key``, sorted by ``order``.

    Small buckets are batched into one kernel call. The caller must ensure that no bucket is large.
    """

    def iter_bucket_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            boundaries = np.flatnonzero(
                np.append(run_start_mask(batch["key"].to_numpy()), True)
            )
            *complete_chunks, last_chunk = iter_chunk_slices(
                batch["text"], DEFAULT_CHUNK_SIZE, boundaries
            )
            yield from (batch[chunk] for chunk in complete_chunks)
            pending = [batch[last_chunk]]
        yield from pending

    partitioned_df = rows.repartition("key").sortWithinPartitions("key", *order)
    return partitioned_df.mapInArrow(
        lambda batches: (
            pa.record_batch(kernel(b)) for b in iter_bucket_chunks(batches)
        ),
        schema,
    )


def make_chunked_udf(
    kernel: Callable[..., pa.Array],
    return_type: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that processes its input in chunks sized by the first column."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0], chunk_size)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)
