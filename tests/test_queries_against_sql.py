"""Tests that queries expressible in SQL return the same rows as their reference SQL in DuckDB."""

import pytest

from convoqa.queries import (
    audio,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

DESCRIPTIVE_COLUMNS = (
    "sentiment",
    "call_category",
    "disposition",
    "protocol_adherence",
    "greeting_adherence",
    "closing_adherence",
    "call_summary",
    "redacted_transcript",
    "evaluated_at",
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reports.daily_trend, reports_sql.DAILY_TREND),
        (reports.score_by_period, reports_sql.SCORE_BY_PERIOD),
        (reports.compliance_flag_trend, reports_sql.COMPLIANCE_FLAG_TREND),
        (streams.stream_call_sessions, streams_sql.STREAM_CALL_SESSIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_dates_use_utc_regardless_of_session_time_zone(
    spark, configure, odd_dir, query, sql
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
