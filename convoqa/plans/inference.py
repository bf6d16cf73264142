"""Batch model inference with retries and a reply cache that avoids paying for the same request twice."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, monotonically_increasing_id

from convoqa.functions.expressions import literal, aliased_columns
from convoqa.models.backends import Backend, RetryableBackend
from convoqa.models.prompts import Prompt
from convoqa.operators.relational import (
    size_aware_join,
    iter_key_batches,
    latest_per_key,
    filter_by_keys,
    unpivot_expr,
    skew_join,
    push_down_key_filters,
)
from convoqa.session import store
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import REPLY_CACHE

# Up to this many requests, and their cached replies, are looked up without a shuffle. Larger sets use a shuffle join.
FEW_REQUESTS = 50_000

_REQUEST_KEY_COLUMNS = ["subject_id", "task", "request_hash"]


def run_inference(
    namespace: Namespace,
    requests: DataFrame,
    backend: RetryableBackend,
    max_attempts: int = 3,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Run inference, and return each distinct request with its ``attempts`` and its ``reply`` or last ``error_code``.

    ``max_attempts`` caps the attempts per request across all runs, so a rerun makes no model calls;
    increase it to retry the failed requests.
    """
    caching_backend = CachingBackend(
        backend, namespace, max_attempts, retry_delay_seconds, retry_each_run=False
    )
    indexed, audio = _materialize_requests(requests, "content")
    return caching_backend.outcomes(
        caching_backend.with_request_hash(indexed),
        audio and caching_backend.with_request_hash(audio),
    )


def _materialize_requests(
    rows: DataFrame, content: str
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``rows`` once, with a content hash and a ``row_id`` that allows lookups without a shuffle.

    Audio is too large to copy, so it is nulled out in the first result, and the second reads it from the source.
    """
    hashed = rows.select("*", *aliased_columns(content_hash=f"xxhash64({content})"))
    indexed = hashed.withColumn("row_id", monotonically_increasing_id())
    if dict(rows.dtypes).get(content) == "binary":
        return (
            store(indexed.withColumn(content, lit(None).cast("binary")), "requests"),
            hashed,
        )
    return store(indexed, "requests"), None


@dataclass(frozen=True)
class CachingBackend(Backend):
    """Backend wrapper that retries failed requests and caches replies.

    Requests are sent in rounds, and each round is persisted before the next one retries its failures.
    Changing a request's model, instructions or content causes a cache miss. An unanswered request
    gets ``max_attempts`` more attempts in every run, unless ``retry_each_run`` is false.
    Pending requests are identified from hashes only, and text is shuffled only for large rounds, once
    each. Audio is never shuffled or stored, and ``ask`` returns it as null.
    """

    backend: RetryableBackend
    namespace: Namespace
    max_attempts: int = 3
    pause_seconds: float = 0
    retry_each_run: bool = True

    @property
    def name(self) -> str:
        return self.backend.name

    def ask(
        self, rows: DataFrame, subject: str, content: str, prompts: Sequence[Prompt]
    ) -> DataFrame:
        indexed, audio = _materialize_requests(rows, content)
        tasks = unpivot_expr(
            "task",
            {prompt.task: {"instructions": prompt.wording} for prompt in prompts},
        )
        request_exprs = (
            f"{subject} AS subject_id",
            tasks,
            f"{content} AS content",
            "content_hash",
        )
        requests = self.with_request_hash(indexed.selectExpr(*request_exprs, "row_id"))
        outcomes = self.outcomes(
            requests, audio and self.with_request_hash(audio.selectExpr(*request_exprs))
        )
        reply_exprs = {
            prompt.reply_column: f"max(IF(task = {literal(prompt.task)}, reply, NULL))"
            for prompt in prompts
        }
        row_outcomes = skew_join(
            requests.select("row_id", *_REQUEST_KEY_COLUMNS),
            outcomes,
            _REQUEST_KEY_COLUMNS,
        )
        pivoted = row_outcomes.groupBy("row_id").agg(*aliased_columns(**reply_exprs))
        return size_aware_join(indexed, pivoted, "row_id", "left").selectExpr(
            *rows.columns, *reply_exprs
        )

    def reply(self, prompt: Prompt, subject: str, content: str) -> str:
        """Delegate to the wrapped backend, bypassing the cache because a SQL expression cannot write to a table."""
        return self.backend.reply(prompt, subject, content)

    def with_request_hash(self, requests: DataFrame) -> DataFrame:
        """Add the ``request_hash`` column used to look up this model's replies in the cache."""
        return requests.selectExpr(
            "*",
            f"xxhash64({literal(self.name)}, instructions, content_hash) AS request_hash",
        )

    def outcomes(
        self, requests: DataFrame, audio: DataFrame | None = None
    ) -> DataFrame:
        """Send the pending requests, and return the latest attempt for each distinct request.

        ``requests`` must have ``request_hash`` and ``row_id`` columns. If its content was nulled out,
        ``audio`` holds the same requests with their content.
        """
        pending = distinct_requests = store(
            requests.groupBy(*_REQUEST_KEY_COLUMNS).agg(
                *aliased_columns(row_id="min(row_id)")
            ),
            "distinct",
        )
        for round_index in range(self.max_attempts):
            last_attempts = self._last_attempts(
                pending, "reply IS NOT NULL AS is_answered"
            )
            unanswered = pending.join(
                last_attempts.hint("merge"), _REQUEST_KEY_COLUMNS, "left"
            ).filter("is_answered IS NOT TRUE")
            pending = unanswered.selectExpr(
                "row_id", *_REQUEST_KEY_COLUMNS, "coalesce(attempts, 0) + 1 AS attempt"
            )
            pending = store(
                (
                    pending
                    if self.retry_each_run
                    else pending.filter(f"attempt <= {self.max_attempts}")
                ),
                "due",
            )
            if pending.isEmpty():
                break
            time.sleep(self.pause_seconds if round_index else 0)
            for batch in _iter_request_batches(pending, requests, audio):
                self._send(batch)
        return self._last_attempts(distinct_requests, "reply", "error_code").join(
            distinct_requests.hint("merge"), _REQUEST_KEY_COLUMNS, "left_semi"
        )

    def _send(self, due: DataFrame) -> None:
        responses = self.backend.send(due)
        outcome_columns = aliased_columns(
            reply="nullif(reply, '')",
            error_code="IF(reply != '', NULL, coalesce(error_code, 'empty_reply'))",
        )
        self.namespace.append(
            REPLY_CACHE,
            responses.select(*_REQUEST_KEY_COLUMNS, *outcome_columns, "attempt"),
        )

    def _last_attempts(self, requests: DataFrame, *outcome: str) -> DataFrame:
        """Return ``attempts`` and the latest ``outcome`` for ``requests``, or for the whole cache if there are many."""
        cached = self.namespace.read(REPLY_CACHE)
        if requests.count() <= FEW_REQUESTS:
            cached = filter_by_keys(cached, requests.select(*_REQUEST_KEY_COLUMNS))
        return latest_per_key(
            cached.selectExpr(*_REQUEST_KEY_COLUMNS, "attempt AS attempts", *outcome),
            _REQUEST_KEY_COLUMNS,
            ["attempts"],
        )


def _iter_request_batches(
    due: DataFrame, requests: DataFrame, audio: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield the full requests for the ``due`` keys. Only audio is split, as a backend may incur a cost per batch."""
    pending_keys = due.select("row_id", "task", "attempt")
    if audio is not None:
        for key_batch in iter_key_batches(due, ["row_id", "task"]):
            yield push_down_key_filters(audio, key_batch.select("subject_id")).join(
                broadcast(key_batch), _REQUEST_KEY_COLUMNS
            )
    elif due.count() <= FEW_REQUESTS:
        requests_in_range = requests.filter(
            col("row_id").between(*due.selectExpr("min(row_id)", "max(row_id)").first())
        )
        yield requests_in_range.join(broadcast(pending_keys), ["row_id", "task"])
    else:
        yield requests.join(pending_keys.hint("merge"), ["row_id", "task"])
