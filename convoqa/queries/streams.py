"""Streaming queries that process all available input from a table and return the sink's contents."""

from pyspark.sql import DataFrame, SparkSession

from convoqa.queries.inputs import QueryInputs
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import LINES, RECORDINGS, REPLY_LOG, SCORECARD
from convoqa.streaming import monitoring, recordings, sessions


def stream_ingest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each audio file exactly once and return the file catalog."""
    return recordings.ingest_recordings(
        Namespace.scratch(spark), QueryInputs(spark, data_dir).stream(RECORDINGS)
    )


def stream_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize transcript lines, starting a new session after a gap of more than two minutes."""
    return sessions.detect_sessions(
        Namespace.scratch(spark), QueryInputs(spark, data_dir).stream(LINES)
    )


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every judge output for an extreme score and sample half of the outputs for review."""
    return monitoring.monitor_judge(
        Namespace.scratch(spark), QueryInputs(spark, data_dir).stream(REPLY_LOG)
    )


def stream_agreement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each judge model's daily agreement with the stored scores, alerting below 80 percent."""
    inputs = QueryInputs(spark, data_dir)
    return monitoring.monitor_agreement(
        Namespace.scratch(spark), inputs.stream(REPLY_LOG), inputs.read(SCORECARD)
    )
