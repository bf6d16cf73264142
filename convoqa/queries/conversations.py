"""Queries on the raw transcript lines and the conversations built from them."""

from pyspark.sql import DataFrame, SparkSession

from convoqa.operators import profiles, stitching
from convoqa.plans import raw_tables, transcript_flow
from convoqa.queries.inputs import QueryInputs
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import GOLD, INTERACTIONS, LINES


def build_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table: one ordered transcript per call, with the call's metadata."""
    data = QueryInputs(spark, data_dir)
    return transcript_flow.rebuild_conversations(
        Namespace.scratch(spark), data.read(LINES), data.read(INTERACTIONS)
    )


def validate_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that fail row-level validation, with the rejection reason."""
    data = QueryInputs(spark, data_dir)
    _, rejected = raw_tables.validate_utterances(
        Namespace.scratch(spark), data.read(LINES), data.read(INTERACTIONS)
    )
    return rejected.select(
        "interaction_id",
        "line_num",
        "participant_type",
        "transcribed_text",
        "date_time",
        "reason",
    )


def conversation_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation length statistics, including counts of short and extended calls."""
    data = QueryInputs(spark, data_dir)
    return stitching.length_stats(
        stitching.conversation_sizes(data.read(LINES), data.read(INTERACTIONS))
    )


def longest_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five conversations with the most lines."""
    data = QueryInputs(spark, data_dir)
    return stitching.longest_conversations(data.read(LINES), data.read(INTERACTIONS))


def conversation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines of the call with the most lines, in spoken order."""
    lines = QueryInputs(spark, data_dir).read(LINES)
    return stitching.conversation_lines(
        lines, stitching.find_call_with_most_lines(lines)
    )


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, calls, agents and queues in the two raw tables."""
    data = QueryInputs(spark, data_dir)
    return profiles.profile_raw_tables(data.read(LINES), data.read(INTERACTIONS))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and approximate distinct counts of calls, agents and callers, per day and in total."""
    return profiles.approx_profile_raw_lines(QueryInputs(spark, data_dir).read(LINES))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate call duration percentiles for each queue."""
    return profiles.duration_percentiles(
        QueryInputs(spark, data_dir).read(INTERACTIONS)
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by queue, sentiment and category, including unexpected labels."""
    data = QueryInputs(spark, data_dir)
    return profiles.value_distribution(
        profiles.value_counts(data.read(INTERACTIONS), "queue"),
        profiles.value_counts(data.read(GOLD), "sentiment", "call_category"),
    )
