"""Rate limiting, timeouts and retries with backoff for calling a remote model from many Spark tasks.

Tasks share no state. The quota is divided among the concurrent task slots, and each task enforces
its share with a token bucket. A bucket starts empty and has a capacity of one token, so neither an
idle period nor a series of short tasks can cause a burst.
"""

import random
import threading
import time
from collections.abc import Callable
from concurrent.futures import Future, wait
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

# Requests reach the model with some jitter, so the interval the quota requires is widened by this factor.
_SAFETY_FACTOR = 1.1
_MAX_BACKOFF_SECONDS = 300


class ModelError(Exception):
    """Raised by a client to report an ``error_code`` or to request a delay of ``retry_after`` seconds."""

    def __init__(self, error_code: str, retry_after: float = 0):
        super().__init__(error_code)
        self.error_code = error_code
        self.retry_after = retry_after


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, timeout, retry and circuit breaker settings for a job's model calls.

    Across all tasks, at most ``quota`` requests, including retries, start in any ``quota_seconds``
    window. ``slots`` is the maximum number of concurrent tasks. It defaults to the cluster's core
    count at job start, so set it explicitly if the cluster can scale up. A request times out after
    ``deadline_seconds`` and is tried up to ``attempts`` times, with jittered exponential backoff
    starting at about ``backoff_seconds``.

    After ``outage_after`` consecutive failed attempts, a task's circuit breaker opens. Its requests
    then fail fast with ``model_unavailable``, except for one probe every ``outage_seconds``, until
    one succeeds. This avoids a timeout and a hung thread for every row during an outage. Throttling
    does not count as an outage.
    """

    quota: int | None = None
    quota_seconds: float = 60
    slots: int | None = None
    deadline_seconds: float | None = None
    attempts: int = 1
    backoff_seconds: float = 1
    outage_after: int | None = None
    outage_seconds: float = 30

    def on(self, spark: SparkSession) -> "CallPolicy":
        """Return a copy of this policy with ``slots`` set to Spark's default parallelism if it is unset."""
        return replace(self, slots=self.slots or spark.sparkContext.defaultParallelism)

    def interval(self, callers_per_task: int = 1) -> float:
        """Return the minimum number of seconds between consecutive requests from one caller."""
        if self.quota is None:
            return 0.0
        num_callers = self.slots * callers_per_task
        if self.quota < num_callers:
            raise ValueError(
                f"A quota of {self.quota} cannot be shared by {num_callers} callers; run on fewer cores."
            )
        return _SAFETY_FACTOR * self.quota_seconds / (self.quota // num_callers)


class CallResult(NamedTuple):
    """The client's return value, or an error code if the call failed."""

    value: object
    error_code: str | None


class _CircuitBreaker:
    """Rejects a task's requests while the model is unavailable, allowing periodic probes."""

    def __init__(self, policy: CallPolicy):
        self._policy = policy
        self._lock = threading.Lock()
        self._failures, self._next_trial = 0, 0.0

    def lets_through(self) -> bool:
        with self._lock:
            if (
                self._policy.outage_after is None
                or self._failures < self._policy.outage_after
            ):
                return True
            if time.monotonic() < self._next_trial:
                return False
            self._next_trial = time.monotonic() + self._policy.outage_seconds
            return True

    def note(self, is_up: bool) -> None:
        with self._lock:
            self._failures = 0 if is_up else self._failures + 1
            self._next_trial = time.monotonic() + self._policy.outage_seconds


class Caller:
    """Thread-safe client wrapper that applies a ``CallPolicy`` to one task's calls."""

    def __init__(self, client: Callable, policy: CallPolicy, interval: float):
        self._client = client
        self._policy = policy
        self._interval = interval
        self._turn = threading.Lock()
        self._next_token = time.monotonic() + interval
        self._paused_until = 0.0
        self._breaker = _CircuitBreaker(policy)

    def __call__(self, request: object, attempts: int | None = None) -> CallResult:
        error_code = "model_unavailable"
        for attempt in range(attempts or self._policy.attempts):
            if not self._breaker.lets_through():
                break
            if attempt:
                backoff = (
                    self._policy.backoff_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
                time.sleep(min(backoff, _MAX_BACKOFF_SECONDS))
            self._take_token()
            try:
                response = self._within_deadline(request)
            except Exception as error:
                error_code = str(
                    getattr(error, "error_code", None) or type(error).__name__
                )
                retry_after = error.retry_after if isinstance(error, ModelError) else 0
                resume_at = time.monotonic() + min(retry_after, _MAX_BACKOFF_SECONDS)
                self._paused_until = max(self._paused_until, resume_at)
                self._breaker.note(is_up=retry_after > 0)
            else:
                self._breaker.note(is_up=True)
                return CallResult(response, None)
        return CallResult(None, error_code)

    def _take_token(self) -> None:
        with self._turn:
            while (
                wait_seconds := max(self._next_token, self._paused_until)
                - time.monotonic()
            ) > 0:
                time.sleep(wait_seconds)
            self._next_token = time.monotonic() + self._interval

    def _within_deadline(self, request: object) -> object:
        """Call the client with the policy's timeout, if it has one.

        Threads cannot be killed, so a hung call is abandoned on a daemon thread that does not block worker exit.
        """
        if self._policy.deadline_seconds is None:
            return self._client(request)
        future = Future()

        def call_client() -> None:
            try:
                future.set_result(self._client(request))
            except Exception as error:
                future.set_exception(error)

        threading.Thread(target=call_client, daemon=True).start()
        if not wait([future], self._policy.deadline_seconds).done:
            raise ModelError("deadline_exceeded")
        return future.result()


NO_RETRY_POLICY = CallPolicy()
RETRY_POLICY = CallPolicy(attempts=3)
