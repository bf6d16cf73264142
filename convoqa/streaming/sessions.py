"""Sessionize streamed calls by splitting them at gaps of silence.

Lines can arrive days late, so a watermark cannot finalize a session. Instead, line timestamps are
persisted, and a call's sessions are recomputed and replaced whenever more of its lines arrive.
"""

from pyspark.sql import DataFrame

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.times import parse_time
from convoqa.operators.relational import filter_by_keys
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import CALL_SESSIONS, LINE_TIMES
from convoqa.streaming.runner import process_available_batches


def detect_sessions(
    namespace: Namespace, lines: DataFrame, silence_seconds: int = 120
) -> DataFrame:
    """Process all available lines, including late ones, and return the sessions so far, one row each.

    A line that follows more than ``silence_seconds`` of silence starts a new session. Lines without
    a valid timestamp are ignored, and duplicate lines count once.
    """

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        namespace.overwrite_partitions(
            LINE_TIMES, batch.selectExpr("*", f"{batch_id}L AS batch_id")
        )
        line_times = namespace.read(LINE_TIMES)
        sessions = namespace.read(CALL_SESSIONS)
        affected_ids = line_times.filter(f"batch_id = {batch_id}").select(
            "interaction_id"
        )
        partitions = {
            batch_id,
            *filter_by_keys(sessions, affected_ids)
            .selectExpr("collect_set(first_batch)")
            .first()[0],
        }
        recomputed = _sessionize(
            filter_by_keys(
                line_times.filter(f"batch_id >= {min(partitions)}"), affected_ids
            ),
            silence_seconds,
        )
        unchanged = filter_by_keys(
            sessions.filter(sessions.first_batch.isin(partitions)),
            affected_ids,
            "left_anti",
        )
        namespace.replace_partitions(CALL_SESSIONS, unchanged.unionByName(recomputed))

    parsed_lines = lines.selectExpr(
        "interaction_id",
        "line_num",
        f"unix_seconds({parse_time('date_time')}) AS spoken_second",
    )
    process_available_batches(
        parsed_lines.filter("spoken_second IS NOT NULL"),
        namespace,
        CALL_SESSIONS,
        upsert_sessions,
    )
    return namespace.read(CALL_SESSIONS).drop("first_batch")


def _sessionize(line_times: DataFrame, silence_seconds: int) -> DataFrame:
    """Group each call's lines into sessions.

    Lines are pre-aggregated into time slots too short to contain a session gap, so that a very large
    call does not cause skew.
    """
    slots = (
        line_times.groupBy("interaction_id", "line_num", "spoken_second")
        .agg(*aliased_columns(batch_id="min(batch_id)"))
        .groupBy(
            "interaction_id",
            *aliased_columns(slot=f"floor(spoken_second / {silence_seconds + 1})"),
        )
        .agg(
            *aliased_columns(
                opening="min(spoken_second)",
                closing="max(spoken_second)",
                line_count="count(*)",
                first_line="min(line_num)",
                last_line="max(line_num)",
                batch_id="min(batch_id)",
            )
        )
    )
    slot_window = "OVER (PARTITION BY interaction_id ORDER BY slot)"
    session_slots = slots.selectExpr(
        "*", f"opening - lag(closing) {slot_window} AS pause"
    ).selectExpr(
        "*",
        f"count_if(pause > {silence_seconds}) {slot_window} AS session",
        "min(batch_id) OVER (PARTITION BY interaction_id) AS first_batch",
    )
    session_aggs = aliased_columns(
        session_start="timestamp_seconds(min(opening))",
        session_end="timestamp_seconds(max(closing))",
        line_count="sum(line_count)",
        first_line="min(first_line)",
        last_line="max(last_line)",
    )
    return (
        session_slots.groupBy("interaction_id", "first_batch", "session")
        .agg(*session_aggs)
        .select(*CALL_SESSIONS.columns)
    )
