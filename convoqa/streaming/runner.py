"""Shared helpers for streaming jobs: starting queries, writing to tables and deduplicating rows."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from convoqa.functions.expressions import aliased_columns
from convoqa.session import is_local
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_MERGE_LOCAL_SESSIONS_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


def _start(
    stream: DataFrame,
    checkpoint: str,
    start_query: Callable[[DataStreamWriter], StreamingQuery],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with the given trigger ``interval``, or with ``availableNow`` if it is None.

    State is kept off-heap in RocksDB unless the session configures a state store provider. There is one
    store per shuffle partition and these are never coalesced, so in local mode the partition count is
    capped at the number of cores. Each task merges its rows into session windows before the shuffle.
    The session's configuration is restored once the query has started.
    """
    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK:
        original_conf = {
            name: spark.conf.get(name, None)
            for name in (
                _SHUFFLE_PARTITIONS_KEY,
                _STATE_STORE_PROVIDER_KEY,
                _MERGE_LOCAL_SESSIONS_KEY,
            )
        }
        try:
            spark.conf.set(
                _STATE_STORE_PROVIDER_KEY,
                original_conf[_STATE_STORE_PROVIDER_KEY] or _ROCKSDB_PROVIDER,
            )
            spark.conf.set(
                _MERGE_LOCAL_SESSIONS_KEY,
                original_conf[_MERGE_LOCAL_SESSIONS_KEY] or "true",
            )
            if is_local(spark):
                cores = spark.sparkContext.defaultParallelism
                spark.conf.set(
                    _SHUFFLE_PARTITIONS_KEY,
                    min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), cores),
                )
            return start_query(
                stream.writeStream.option("checkpointLocation", checkpoint).trigger(
                    **trigger
                )
            )
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name)
                if value is not None:
                    spark.conf.set(name, value)


def append_available_rows(
    stream: DataFrame, namespace: Namespace, table: Table
) -> DataFrame:
    """Append the stream's rows to ``table`` through Spark's exactly-once file sink, and return the table."""
    namespace.create(table, like=stream)
    checkpoint = namespace.stream_checkpoint(table)
    query = _start(
        stream,
        checkpoint,
        lambda writer: writer.format("parquet").toTable(namespace.sql_name(table)),
    )
    query.awaitTermination()
    return namespace.read(table)


def start_foreach_batch(
    stream: DataFrame,
    namespace: Namespace,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. The last batch is replayed after a failure."""
    checkpoint = namespace.stream_checkpoint(table)
    return _start(
        stream,
        checkpoint,
        lambda writer: writer.outputMode(output_mode)
        .foreachBatch(process_batch)
        .start(),
        interval,
    )


def process_available_batches(
    stream: DataFrame,
    namespace: Namespace,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Like ``start_foreach_batch``, but block until all available data has been processed."""
    start_foreach_batch(stream, namespace, table, process_batch).awaitTermination()


def append_batches(
    stream: DataFrame,
    namespace: Namespace,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, write the result to ``table``, and return the table.

    Each batch overwrites its own partition, so replays are idempotent.
    """

    def transform_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return transform(batch).selectExpr("*", f"{batch_id}L AS batch_id")

    process_available_batches(
        stream,
        namespace,
        table,
        lambda *args: namespace.overwrite_partitions(table, transform_batch(*args)),
    )
    if namespace.find(table) is None:
        namespace.create(
            table,
            like=transform_batch(namespace.spark.createDataFrame([], stream.schema), 0),
        )
    return namespace.read(table).drop("batch_id")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    This implements ``dropDuplicates`` as an aggregation: duplicates are combined before the shuffle,
    so a heavily duplicated row does not cause skew. It relies on ``current_timestamp`` being fixed per
    batch, even on replay. There is no watermark, so the state store keeps one small entry on disk for
    every emitted row.
    """
    grouped = stream.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
        *stream.columns
    )
    return (
        grouped.agg(*aliased_columns(is_new="min(batch_time) = max(batch_time)"))
        .filter("is_new")
        .drop("is_new")
    )
