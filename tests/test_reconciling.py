"""Tests for alerts on calls missing from either the lines or the metadata export. All calls are synthetic."""

import time

import pytest

from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import INTERACTIONS, LINES
from convoqa.streaming.reconciling import ExportReconciler, LatenessPolicy
from tests.building import append_file, line, values

LATENESS_POLICY = LatenessPolicy(apart_seconds=600, delay_seconds=60)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends one file per export from {call ID: time of day} dicts and returns both streams."""

    def append_batch(line_times, metadata_times):
        def to_timestamp(hhmm):
            return hhmm and f"2025-12-01 {hhmm}:00"

        lines = [
            line(call_id, 1, "internal", "Hi", date_time=to_timestamp(hhmm))
            for call_id, hhmm in line_times.items()
        ]
        append_file(tmp_path, LINES, lines * 2)
        metadata = [
            {"conversation_id": call_id, "end_date": to_timestamp(hhmm)}
            for call_id, hhmm in metadata_times.items()
        ]
        append_file(tmp_path, INTERACTIONS, metadata)
        time.sleep(0.02)
        return [
            DataFolder(spark, str(tmp_path)).stream(table, files_per_batch=1)
            for table in (LINES, INTERACTIONS)
        ]

    return append_batch


def test_unmatched_calls_alert_once_and_late_rows_update_alerts_after_restart(
    namespace, feed
):
    line_times = {
        "whole": "10:00",
        "unlisted": "10:00",
        "far apart": "10:00",
        "recent": "12:00",
        None: "10:00",
    }
    query = ExportReconciler(namespace, LATENESS_POLICY).start(
        *feed(line_times, {"whole": "10:05", "silent": "10:00", "far apart": "12:00"})
    )
    query.awaitTermination()
    (join_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "symmetricHashJoin"
    )
    assert join_state.numRowsTotal == 2

    restarted = ExportReconciler(namespace, LATENESS_POLICY)
    assert values(restarted.gaps()) == [
        ("silent", "lines", False),
        ("unlisted", "metadata", False),
    ]

    late_line_times = {"silent": "10:00", "unlisted": "10:01", "stray": "09:00"}
    restarted.start(*feed(late_line_times, {"untimed": None})).awaitTermination()
    expected = [
        ("silent", "lines", True),
        ("stray", "metadata", False),
        ("unlisted", "metadata", False),
        ("untimed", "lines", False),
    ]
    assert values(restarted.gaps()) == expected
    restarted.finish()
    assert values(restarted.gaps()) == [("recent", "metadata", False), *expected]
