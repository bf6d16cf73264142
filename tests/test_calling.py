"""Tests for rate limits, timeouts and retries, using fake models that throttle, hang and fail."""

import time
from pathlib import Path

import numpy as np
import pytest

from convoqa.models import prompts
from convoqa.models.backends import HostedBackend
from convoqa.models.calling import Caller, CallPolicy, ModelError
from convoqa.plans.inference import CachingBackend
from convoqa.sources.tables import GOLD
from tests.building import values


def with_request_logging(log_path: Path, client):
    """Wrap ``client`` so that each request's timestamp is appended to ``log_path``."""

    def logging_client(request):
        now = time.time()
        with log_path.open("a") as log_file:
            log_file.write(f"{now}\n")
        return client(request)

    return logging_client


def max_requests_in_window(log_path: Path, seconds: float) -> int:
    timestamps = np.sort(np.loadtxt(log_path))
    return (
        np.searchsorted(timestamps, timestamps + seconds) - np.arange(len(timestamps))
    ).max()


def test_all_rows_complete_within_quota_when_model_throttles_and_hangs(spark, tmp_path):
    def connect():
        seen = set()

        def flaky_client(request):
            is_first_attempt = request not in seen
            row_id = int(request.content)
            seen.add(request)
            if is_first_attempt and row_id % 5 == 0:
                raise ModelError("throttled", retry_after=0.1)
            time.sleep(600 if is_first_attempt and row_id % 7 == 0 else 0)
            return request.content

        return with_request_logging(tmp_path / "journal", flaky_client)

    policy = CallPolicy(
        quota=40,
        quota_seconds=1,
        slots=4,
        deadline_seconds=1,
        attempts=3,
        backoff_seconds=0.01,
    )
    input_df = spark.range(0, 60, 1, 4).selectExpr("string(id) AS id")
    replies_df = HostedBackend(spark, connect, policy=policy).ask(
        input_df, "id", "id", [prompts.JUDGE, prompts.SUMMARY]
    )

    assert values(replies_df) == sorted((str(row_id),) * 3 for row_id in range(60))
    assert 8 < max_requests_in_window(tmp_path / "journal", 1) <= 40


def test_hanging_request_returns_deadline_exceeded():
    caller = Caller(
        time.sleep, CallPolicy(deadline_seconds=0.05, attempts=2, backoff_seconds=0), 0
    )
    assert caller(600) == (None, "deadline_exceeded")


def test_backoff_is_exponential_and_retry_after_delays_next_request():
    timestamps = []

    def failing_client(error):
        timestamps.append(time.monotonic())
        raise error

    caller = Caller(failing_client, CallPolicy(attempts=4, backoff_seconds=0.02), 0)
    assert caller(OSError()) == (None, "OSError")
    assert caller(ModelError("throttled", retry_after=0.2), attempts=1) == (
        None,
        "throttled",
    )
    caller(OSError(), attempts=1)
    assert (np.diff(timestamps) >= [0.01, 0.02, 0.04, 0, 0.2]).all()


def test_circuit_breaker_stays_open_until_trial_request_succeeds():
    caller = Caller(
        lambda divisor: 6 // divisor, CallPolicy(outage_after=2, outage_seconds=0.5), 0
    )
    failed = (None, "ZeroDivisionError")
    rejected = (None, "model_unavailable")
    assert [caller(divisor) for divisor in (0, 1, 0, 0, 1)] == [
        failed,
        (6, None),
        failed,
        failed,
        rejected,
    ]
    time.sleep(0.5)
    assert [caller(0), caller(1)] == [failed, rejected]
    time.sleep(0.5)
    assert [caller(2), caller(3)] == [(3, None), (2, None)]


def test_throttling_does_not_trip_circuit_breaker():
    def throttled_client(_):
        raise ModelError("throttled", retry_after=0.001)

    caller = Caller(throttled_client, CallPolicy(outage_after=1), 0)
    assert {caller(request).error_code for request in range(5)} == {"throttled"}


def test_outage_fails_fast_and_next_run_recovers_all_rows(spark, namespace, tmp_path):
    def get_replies(client):
        backend = HostedBackend(
            spark, lambda: client, concurrency=1, policy=CallPolicy(outage_after=3)
        )
        input_df = spark.range(0, 200, 1, 2).selectExpr("string(id) AS id")
        replies_df = CachingBackend(backend, namespace, max_attempts=1).ask(
            input_df, "id", "id", [prompts.JUDGE]
        )
        return values(replies_df, prompts.JUDGE.reply_column)

    assert (
        get_replies(with_request_logging(tmp_path / "journal", lambda request: 1 // 0))
        == [None] * 200
    )
    assert len(np.loadtxt(tmp_path / "journal")) <= 6
    assert get_replies(lambda request: "4") == ["4"] * 200


def test_rejects_quota_too_small_for_concurrent_callers():
    with pytest.raises(ValueError, match="cannot be shared by 12"):
        CallPolicy(quota=10, slots=4).interval(callers_per_task=3)
