"""Detect calls that appear in only one of the two exports and therefore cannot be scored.

Lines and metadata are matched on id and event time in a watermarked stream-stream outer join. The
join emits calls that are still unmatched when the watermark passes, then evicts their state. It
drops late rows and never receives rows without a timestamp, so every observation is also persisted.
That table covers what the join misses: it is used to confirm each alert, raise alerts for late
rows, and resolve an alert when the missing side arrives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.times import parse_plausible_time
from convoqa.operators.relational import filter_by_keys, skew_join, union_all
from convoqa.session import materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import EXPORT_GAPS, EXPORT_OBSERVATIONS
from convoqa.streaming.runner import start_foreach_batch

SIDES = ("lines", "metadata")


@dataclass(frozen=True)
class LatenessPolicy:
    """Thresholds for reporting an unmatched call as overdue.

    A call is overdue once the watermark (the slower export's latest event time minus
    ``delay_seconds``) is ``apart_seconds`` past the call's event time.
    """

    apart_seconds: int = 3600
    delay_seconds: int = 600


DEFAULT_LATENESS_POLICY = LatenessPolicy()


class ExportReconciler:
    """Maintains one alert in ``export_gaps`` for each call whose lines or metadata are overdue, across restarts.

    Rows with a null id are ignored, and duplicates count once. A row that is late or has no valid
    timestamp cannot be buffered in the join, so its call is reported immediately if it is missing
    from the other export.
    """

    def __init__(
        self,
        namespace: Namespace,
        lateness_policy: LatenessPolicy = DEFAULT_LATENESS_POLICY,
    ):
        self._namespace = namespace
        self._patience = lateness_policy
        self._latest_seconds = dict.fromkeys(SIDES, 0)
        self._batches_seen = 0

    def start(
        self, lines: DataFrame, interactions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. "10 seconds", or with ``availableNow`` if it is None."""
        observations_by_side = {
            "lines": _aggregate_latest_call_times(lines, "interaction_id", "date_time"),
            "metadata": _aggregate_latest_call_times(
                interactions, "conversation_id", "end_date"
            ),
        }
        tagged_streams = (
            df.withColumn("side", lit(side))
            for side, df in observations_by_side.items()
        )
        events = union_all([*tagged_streams, self._left_alone(observations_by_side)])
        return start_foreach_batch(
            events, self._namespace, EXPORT_OBSERVATIONS, self._take, "append", every
        )

    def finish(self) -> None:
        """Report the calls that are still unmatched at the end of the input. The stream must be stopped."""
        observations = self._namespace.read(EXPORT_OBSERVATIONS)
        watermark = self._watermark(
            observations.selectExpr("coalesce(max(batch_id), 0)").first()[0]
        )
        self._report(
            observations.filter(
                f"seen_second >= {watermark - self._patience.apart_seconds}"
            )
        )

    def gaps(self) -> DataFrame:
        """Return all alerts so far: the call, which export was ``missing``, and whether it has been ``resolved``."""
        alerts = self._namespace.read(EXPORT_GAPS)
        observations = self._namespace.read(EXPORT_OBSERVATIONS).selectExpr(
            "interaction_id", "side AS missing"
        )
        resolved = (
            filter_by_keys(observations, alerts)
            .distinct()
            .withColumn("resolved", lit(True))
        )
        return skew_join(alerts, resolved, alerts.columns, "left").fillna(
            False, "resolved"
        )

    def _left_alone(self, observations_by_side: dict[str, DataFrame]) -> DataFrame:
        lines, metadata = (
            df.dropna()
            .selectExpr(
                f"interaction_id AS {side}_id",
                f"timestamp_seconds(seen_second) AS {side}_at",
            )
            .withWatermark(f"{side}_at", f"{self._patience.delay_seconds} seconds")
            .dropDuplicatesWithinWatermark([f"{side}_id"])
            for side, df in observations_by_side.items()
        )
        max_gap = f"INTERVAL {self._patience.apart_seconds} SECONDS"
        time_condition = f"metadata_at >= lines_at - {max_gap} AND metadata_at <= lines_at + {max_gap}"
        joined = lines.join(
            metadata, expr(f"lines_id = metadata_id AND {time_condition}"), "full"
        )
        unmatched = joined.filter("lines_id IS NULL OR metadata_id IS NULL")
        return unmatched.selectExpr("coalesce(lines_id, metadata_id) AS interaction_id")

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        latest_times = batch.groupBy("interaction_id", "side").agg(
            *aliased_columns(seen_second="max(seen_second)")
        )
        self._namespace.overwrite_partitions(
            EXPORT_OBSERVATIONS, latest_times.withColumn("batch_id", lit(batch_id))
        )
        observations = self._namespace.read(EXPORT_OBSERVATIONS).filter(
            f"batch_id = {batch_id}"
        )
        # Unmatched rows emitted by the join also have a null seen_second, so this filter includes them.
        self._report(
            observations.filter(
                f"seen_second IS NULL OR seen_second <= {self._watermark(batch_id)}"
            )
        )

    def _watermark(self, batch_id: int) -> int:
        """Return this batch's watermark in epoch seconds, based on the slower export's earlier batches."""
        unread_filter = f"batch_id >= {self._batches_seen} AND batch_id < {batch_id}"
        max_time_exprs = {
            side: f"greatest(max(seen_second) FILTER (WHERE side = '{side}'), {latest_second})"
            for side, latest_second in self._latest_seconds.items()
        }
        if batch_id > self._batches_seen:
            unread = self._namespace.read(EXPORT_OBSERVATIONS).filter(unread_filter)
            self._latest_seconds, self._batches_seen = (
                unread.agg(*aliased_columns(**max_time_exprs)).first().asDict(),
                batch_id,
            )
        return max(min(self._latest_seconds.values()) - self._patience.delay_seconds, 0)

    def _report(self, overdue: DataFrame) -> None:
        call_ids = overdue.select("interaction_id")
        if call_ids.isEmpty():
            return
        observations = filter_by_keys(
            self._namespace.read(EXPORT_OBSERVATIONS).select("interaction_id", "side"),
            call_ids,
        )
        unmatched = (
            observations.groupBy("interaction_id")
            .agg(*aliased_columns(sides="collect_set(side)"))
            .filter("size(sides) = 1")
        )
        alerts = unmatched.selectExpr(
            "interaction_id", "IF(sides[0] = 'lines', 'metadata', 'lines') AS missing"
        )
        reported_ids = filter_by_keys(
            self._namespace.read(EXPORT_GAPS).select("interaction_id"), call_ids
        )
        self._namespace.append(
            EXPORT_GAPS, materialize(filter_by_keys(alerts, reported_ids, "left_anti"))
        )


def _aggregate_latest_call_times(
    df: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Pre-aggregate each call's latest event time map-side, so that a very long call does not cause skew."""

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest = (
                pa.table(batch)
                .group_by("interaction_id", use_threads=False)
                .aggregate([("seen_second", "max")])
            )
            yield from latest.rename_columns(batch.schema.names).to_batches()

    columns = aliased_columns(
        interaction_id=id_column,
        seen_second=f"unix_seconds({parse_plausible_time(time_column)})",
    )
    observations = df.filter(f"{id_column} IS NOT NULL").select(*columns)
    return observations.mapInArrow(
        aggregate_batches, "interaction_id string, seen_second long"
    )
