"""Join the line and call metadata streams, and use event time to detect when a call has ended.

Both streams are persisted on arrival, so either side can wait indefinitely for the other. Spark's
state store holds only call IDs and timestamps, as session windows that are evicted once the watermark
passes them. A watermark alone would drop late rows and miss rows without a timestamp. Here it only
determines when to process a call: a row for a call that is not open makes that call due immediately.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, session_window
from pyspark.sql.streaming import StreamingQuery

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.times import parse_plausible_time
from convoqa.operators.relational import filter_wide_rows_by_keys, sieve, union_all
from convoqa.operators.stitching import CALL_KEY, METADATA_COLUMNS
from convoqa.session import store
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import TEXT_COMPRESSION, Table
from convoqa.streaming.runner import start_foreach_batch

_LINE_COLUMNS = (
    *CALL_KEY,
    "line_num",
    "participant_type",
    "transcribed_text",
    "date_time",
)


@dataclass(frozen=True)
class Closing:
    """Close a call once the max event time minus ``delay_seconds`` is more than ``silence_seconds`` past its end."""

    silence_seconds: int = 120
    delay_seconds: int = 600


DEFAULT_CLOSING_POLICY = Closing()


class CallTracker:
    """Track open calls and invoke ``process_calls`` with all lines and metadata rows so far of those that are due.

    The callback may receive the same calls again after a failure. Both streams are persisted in
    ``events_table``, which has the same layout as ``tables.CALL_EVENTS``.
    """

    def __init__(
        self,
        namespace: Namespace,
        events_table: Table,
        process_calls: Callable[[DataFrame, DataFrame], object],
        closing: Closing,
    ):
        self._namespace = namespace
        self._events = events_table
        self._settle = process_calls
        self._closing = closing
        self._latest_second, self._batches_seen = 0, 0

    def start(
        self, lines: DataFrame, interactions: DataFrame | None, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "10 seconds"); if None, stop after the available input."""
        events = self._as_events(lines, interactions)
        return start_foreach_batch(
            events, self._namespace, self._events, self._take, "append", every
        )

    def finish(self) -> None:
        """Flush the calls that are still open at the end of the input. The stream must be stopped."""
        events = self._namespace.read(self._events)
        last_batch_id = events.selectExpr("coalesce(max(batch_id), 0)").first()[0]
        self._settle_calls(self._is_open("spoken_second", last_batch_id), "true")

    def compact(self) -> None:
        """Compact the stored batches, sorted by call ID, so that lookups for late rows scan little data.

        The stream must be stopped. The last batch keeps its own partition because it may be replayed.
        """
        events = self._namespace.read(self._events)
        last_batch_id = events.selectExpr("coalesce(max(batch_id), 0)").first()[0]
        merged_df = events.withColumn(
            "batch_id", expr(f"greatest(batch_id, {last_batch_id - 1})")
        )
        sort_columns = ("batch_id", "interaction_id")
        self._namespace.overwrite(
            self._events,
            merged_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            ),
        )

    def _as_events(self, lines: DataFrame, interactions: DataFrame | None) -> DataFrame:
        event_time_expr = parse_plausible_time("date_time")
        timestamped_lines = lines.filter("interaction_id IS NOT NULL").selectExpr(
            *_LINE_COLUMNS, f"{event_time_expr} AS spoken_at"
        )
        sessions = (
            timestamped_lines.select("interaction_id", "spoken_at")
            .dropna()
            .withWatermark("spoken_at", f"{self._closing.delay_seconds} seconds")
            .groupBy(
                "interaction_id",
                session_window(
                    "spoken_at", f"{self._closing.silence_seconds + 1} seconds"
                ),
            )
            .count()
        )
        streams = [
            timestamped_lines.selectExpr(
                "'line' AS kind",
                *_LINE_COLUMNS,
                "unix_seconds(spoken_at) AS spoken_second",
            ),
            sessions.selectExpr("'silence' AS kind", "interaction_id"),
        ]
        if interactions is not None:
            metadata_df = interactions.filter("conversation_id IS NOT NULL")
            streams.append(
                metadata_df.selectExpr(
                    "'metadata' AS kind",
                    "conversation_id AS interaction_id",
                    *METADATA_COLUMNS,
                )
            )
        events = union_all(streams)
        column_types = self._events.column_types
        return events.withColumns(
            {
                name: lit(None).cast(column_types[name])
                for name in column_types.keys() - set(events.columns)
            }
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._namespace.overwrite_partitions(
            self._events, batch_df.withColumn("batch_id", lit(batch_id))
        )
        self._settle_calls(
            f"batch_id = {batch_id}",
            f"({self._is_open('last_second', batch_id)}) IS NOT TRUE",
        )

    def _is_open(self, last_second: str, batch_id: int) -> str:
        """Return a SQL predicate for calls still in state after this batch, whose watermark comes from earlier batches."""
        if batch_id != self._batches_seen:
            events = self._namespace.read(self._events)
            new_events = events.filter(
                f"batch_id >= {self._batches_seen} AND batch_id < {batch_id}"
            )
            self._latest_second = new_events.selectExpr(
                f"greatest(max(spoken_second), {self._latest_second})"
            ).first()[0]
            self._batches_seen = batch_id
        watermark = self._latest_second - self._closing.delay_seconds
        return f"{last_second} >= {watermark - self._closing.silence_seconds}"

    def _settle_calls(self, event_filter: str, due_filter: str) -> None:
        """Find the due calls from IDs and timestamps, then process them, reading text only from their batch partitions."""
        events = self._namespace.read(self._events)
        has_content = "kind != 'silence'"
        aggregations = aliased_columns(
            touched=f"bool_or({event_filter})",
            last_second="max(spoken_second)",
            batches=f"collect_set(batch_id) FILTER (WHERE {has_content})",
        )
        calls = (
            sieve(events, events.filter(event_filter).select("interaction_id"))
            .groupBy("interaction_id")
            .agg(*aggregations)
        )
        due_calls = store(
            calls.filter("touched")
            .filter(due_filter)
            .select("interaction_id", "batches"),
            "due",
            TEXT_COMPRESSION,
        )
        due_batches = due_calls.selectExpr("explode(batches) AS batch")
        batch_ids = due_batches.selectExpr(
            "array_join(collect_set(batch), ',')"
        ).first()[0]
        if batch_ids:
            call_ids = due_calls.select("interaction_id")
            candidates = sieve(
                events.filter(f"{has_content} AND batch_id IN ({batch_ids})"), call_ids
            )
            due_events = store(
                filter_wide_rows_by_keys(candidates, call_ids),
                "events",
                TEXT_COMPRESSION,
            )
            metadata_df = due_events.filter("kind = 'metadata'").selectExpr(
                "interaction_id AS conversation_id", *METADATA_COLUMNS
            )
            self._settle(
                due_events.filter("kind = 'line'").select(*_LINE_COLUMNS), metadata_df
            )
