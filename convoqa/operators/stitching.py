"""Stitch utterance lines into one transcript per call."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.numbers import mean
from convoqa.functions.transcript import format_transcript_line
from convoqa.operators.relational import (
    filter_by_keys,
    add_global_row_number,
    skew_join,
    top_k,
    top_k_per_key,
)
from convoqa.session import materialize, repartition_for_compute

# Composite key of a call: lines that differ in any of these columns belong to different conversations.
CALL_KEY = (
    "interaction_id",
    "direction",
    "transcript_duration",
    "transcript_start_time",
    "transcript_end_time",
)

# Columns joined onto each conversation from the phone system's call export.
METADATA_COLUMNS = (
    "users",
    "queue",
    "duration",
    "skills",
    "languages",
    "wrap_up",
    "division",
)

SEGMENT_LINES = 10_000

_ORDERED_TRANSCRIPT = (
    r"array_join(sort_array(collect_list(struct(line_num, text))).text, '\n')"
)


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition a small export across all cores, keeping typical calls in one partition and splitting long ones."""
    return repartition_for_compute(
        lines, "interaction_id", "transcript_start_time", "line_num DIV 64"
    )


def stitch_transcripts(
    lines: DataFrame, segment_lines: int = SEGMENT_LINES
) -> DataFrame:
    """Return one row per call, with its ``full_transcript`` in line order and its ``num_utterances``.

    Lines with no speaker or text are counted but omitted from the transcript. Sorting happens within each
    call, so a typical call needs one shuffle. To handle skew, rows are first counted per ID: calls with more
    than ``segment_lines`` rows are sorted and pre-aggregated into text segments across many tasks.
    """
    pieces = _format_lines(lines).selectExpr("*", "1L AS line_count")
    long_calls_df = (
        lines.groupBy("interaction_id")
        .count()
        .filter(f"count > {segment_lines}")
        .select("interaction_id")
    )
    if not long_calls_df.isEmpty():
        long_calls_df = materialize(long_calls_df)
        segments_df = stitch_segments(
            filter_by_keys(pieces, long_calls_df), segment_lines
        )
        pieces = filter_by_keys(pieces, long_calls_df, "left_anti").unionByName(
            segments_df
        )
    return pieces.groupBy(*CALL_KEY).agg(
        *aliased_columns(
            full_transcript=_ORDERED_TRANSCRIPT, num_utterances="sum(line_count)"
        )
    )


def stitch_segments(pieces: DataFrame, segment_lines: int) -> DataFrame:
    """Concatenate consecutive formatted lines into segments of at most ``segment_lines``, even if line numbers repeat."""
    return (
        add_global_row_number(pieces, [*CALL_KEY, "line_num", "text"])
        .groupBy(*CALL_KEY, *aliased_columns(segment=f"place DIV {segment_lines}"))
        .agg(*aliased_columns(segment_text=_ORDERED_TRANSCRIPT, line_count="count(*)"))
        .selectExpr(
            *CALL_KEY,
            "segment AS line_num",
            "nullif(segment_text, '') AS text",
            "line_count",
        )
    )


def _format_lines(lines: DataFrame) -> DataFrame:
    text_expr = format_transcript_line(
        "date_time", "participant_type", "transcribed_text"
    )
    return lines.selectExpr(*CALL_KEY, "line_num", f"{text_expr} AS text")


def attach_metadata(
    calls: DataFrame, interactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner join ``calls`` to the phone system's export, producing one row per match and dropping unmatched calls.

    ``extra_columns`` lists additional export columns to keep.
    """
    metadata_df = interactions.selectExpr(
        "conversation_id AS interaction_id",
        "users AS agent_name",
        "queue",
        "duration AS call_duration_seconds",
        "skills",
        "languages AS language",
        "wrap_up",
        "division",
        "conversation_id",
        *extra_columns,
    )
    return skew_join(calls, metadata_df, "interaction_id")


def build_conversations(lines: DataFrame, interactions: DataFrame) -> DataFrame:
    """Build the silver table rows by joining stitched transcripts to their metadata."""
    return attach_metadata(stitch_transcripts(lines), interactions)


def conversation_sizes(lines: DataFrame, interactions: DataFrame) -> DataFrame:
    """Like ``build_conversations`` but without the transcripts, so that no text is read."""
    return attach_metadata(
        lines.groupBy(*CALL_KEY).agg(*aliased_columns(num_utterances="count(*)")),
        interactions,
    )


STITCH_SUMMARY_METRICS = {
    "total_conversations": "count(*)",
    "total_utterances": "coalesce(sum(num_utterances), 0)",
    "avg_duration_seconds": mean("call_duration_seconds", 0),
}


def length_stats(
    conversations: DataFrame, short_max_lines: int = 5, extended_min_lines: int = 12
) -> DataFrame:
    """Return one row of conversation length statistics, including counts of short and extended calls."""
    return conversations.agg(
        *aliased_columns(
            total_conversations=STITCH_SUMMARY_METRICS["total_conversations"],
            total_utterances=STITCH_SUMMARY_METRICS["total_utterances"],
            min_lines="min(num_utterances)",
            max_lines="max(num_utterances)",
            avg_lines=mean("num_utterances", 1),
            avg_duration_seconds=STITCH_SUMMARY_METRICS["avg_duration_seconds"],
            short_calls=f"count_if(num_utterances <= {short_max_lines})",
            extended_calls=f"count_if(num_utterances >= {extended_min_lines})",
        )
    )


def longest_conversations(
    lines: DataFrame, interactions: DataFrame, k: int = 5, preview_chars: int = 300
) -> DataFrame:
    """Return the ``k`` conversations with the most lines, each with a transcript preview.

    Calls are ranked on line counts alone; text is read only for the opening lines of the top ``k``.
    """
    detail_columns = [
        "interaction_id",
        "agent_name",
        "queue",
        "transcript_start_time",
        "transcript_end_time",
        "transcript_duration",
    ]
    order_by = [desc("num_utterances"), *detail_columns]
    top_calls = (
        conversation_sizes(lines, interactions)
        .orderBy(*order_by)
        .limit(k)
        .select("interaction_id")
        .collect()
    )
    top_call_lines_df = lines.filter(
        lines.interaction_id.isin([row.interaction_id for row in top_calls])
    )

    formatted_df = _format_lines(top_call_lines_df).filter("text IS NOT NULL")
    opening_lines_df = top_k_per_key(
        formatted_df, CALL_KEY, ["line_num", "text"], preview_chars, "line_rank"
    )
    line_counts_df = top_call_lines_df.selectExpr(*CALL_KEY, "1L AS line_count")
    previews_df = (
        opening_lines_df.groupBy(*CALL_KEY)
        .agg(*aliased_columns(opening=f"left({_ORDERED_TRANSCRIPT}, {preview_chars})"))
        .unionByName(line_counts_df, allowMissingColumns=True)
        .groupBy(*CALL_KEY)
        .agg(
            *aliased_columns(
                num_utterances="sum(line_count)",
                transcript_preview="coalesce(max(opening), '')",
            )
        )
    )
    longest_df = attach_metadata(previews_df, interactions).selectExpr(
        "num_utterances", *detail_columns, "transcript_preview"
    )
    return top_k(longest_df, [*order_by, "transcript_preview"], k)


def find_call_with_most_lines(lines: DataFrame) -> str | None:
    """Return the ID of the call with the most lines, or None if there are no lines."""
    longest_call = (
        lines.groupBy("interaction_id")
        .count()
        .orderBy(desc("count"), "interaction_id")
        .first()
    )
    return longest_call and longest_call.interaction_id


def conversation_lines(lines: DataFrame, interaction_id: str | None) -> DataFrame:
    """Return one call's raw lines, numbered in spoken order."""
    order_by = [
        "line_num",
        "date_time",
        "participant",
        "participant_type",
        "transcribed_text",
    ]
    call_lines_df = lines.filter(lines.interaction_id == interaction_id).selectExpr(
        "interaction_id", *order_by
    )
    numbered_df = add_global_row_number(call_lines_df, order_by).selectExpr(
        "cast(place AS int) AS place", "interaction_id", *order_by
    )
    return numbered_df.orderBy("place")
