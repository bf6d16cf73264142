"""Streaming transcript pipeline: stitch, score, judge and route calls for review as they close."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from convoqa.learning.judge_calibration import apply_calibration
from convoqa.models.backends import Backend, HostedBackend
from convoqa.models.rubric import Rubric
from convoqa.operators import agreement, scoring, stitching
from convoqa.operators.relational import filter_by_keys, avoid_large_broadcast
from convoqa.plans.inference import CachingBackend
from convoqa.plans.judge_tuning import get_current_prompt
from convoqa.plans.text_learning import load_line_models
from convoqa.sources import tables
from convoqa.sources.namespace import Namespace
from convoqa.sources.revisions import UpsertTableChain
from convoqa.streaming.closing import DEFAULT_CLOSING_POLICY, CallTracker, Closing

log = logging.getLogger(__name__)


class LiveTranscriptFlow:
    """Incrementally updates ``live_conversations``, ``live_scorecard`` and ``live_review_queue`` from two streams.

    A call is scored once it has closed and has metadata, in either order. Late lines or metadata
    update its rows in all three tables together. The final tables match the batch flow's output,
    regardless of arrival order, batch boundaries and restarts. Hosted model replies are cached, so
    the same transcript is never sent twice.
    """

    def __init__(
        self,
        namespace: Namespace,
        rubric: Rubric,
        cues: DataFrame,
        scorer: Backend,
        judge: Backend,
        closing: Closing = DEFAULT_CLOSING_POLICY,
    ):
        self._namespace = namespace
        self._rubric = rubric
        self._cues = cues
        self._learned = load_line_models(namespace)
        self._scorer, self._judge = (
            (
                CachingBackend(model, namespace)
                if isinstance(model, HostedBackend)
                else model
            )
            for model in (scorer, judge)
        )
        derived_tables = {
            tables.LIVE_SCORECARD: self._grade,
            tables.LIVE_REVIEW_QUEUE: agreement.triage_queue,
        }
        self.tables = UpsertTableChain(
            namespace, tables.LIVE_CONVERSATIONS, "interaction_id", derived_tables
        )
        self._calls = CallTracker(namespace, tables.CALL_EVENTS, self._revise, closing)

    def run(self, lines: DataFrame, interactions: DataFrame) -> DataFrame:
        """Process all available data in both streams, close any open calls, and return the scorecard."""
        self._calls.start(lines, interactions).awaitTermination()
        self._calls.finish()
        return self.scorecard()

    def start(
        self, lines: DataFrame, interactions: DataFrame, every: str = "10 seconds"
    ) -> StreamingQuery:
        """Process both streams at trigger interval ``every`` until the returned query is stopped."""
        return self._calls.start(lines, interactions, every)

    def scorecard(self) -> DataFrame:
        """Return the calls scored so far, each with its ``judge_score`` and ``review_priority``."""
        return self.tables.read(tables.LIVE_SCORECARD)

    def retry_unanswered(self) -> int:
        """Retry calls that got no model response, e.g. after an outage, and return how many were retried.

        The stream must not be running.
        """
        conversations = self.tables.read(tables.LIVE_CONVERSATIONS)
        judged_ids = (
            self.scorecard().filter("judge_score IS NOT NULL").select("interaction_id")
        )
        unanswered_ids = conversations.select("interaction_id").exceptAll(judged_ids)
        return self.tables.upsert(
            filter_by_keys(conversations, unanswered_ids), force=True
        )

    def compact(self) -> None:
        """Compact the small files written by each micro-batch. Run periodically, while the stream is stopped."""
        self._calls.compact()
        self.tables.compact()

    def _revise(self, lines: DataFrame, interactions: DataFrame) -> None:
        conversations = stitching.build_conversations(
            lines, avoid_large_broadcast(interactions)
        )
        conversations = conversations.select(*tables.LIVE_CONVERSATIONS.columns)
        log.info("Wrote %d new or changed calls.", self.tables.upsert(conversations))

    def _grade(self, conversations: DataFrame) -> DataFrame:
        ids = conversations.select("interaction_id")
        scorer = self._scorer.about(ids)
        prompt = get_current_prompt(self._namespace)
        scorecard = scoring.build_scorecard(
            conversations, self._rubric, self._cues, scorer, None, *self._learned
        )
        judged = agreement.judge_calls(
            scorecard, self._judge.about(ids), prompt, keep=scorecard.columns
        )
        calibration = self._namespace.find(tables.JUDGE_CALIBRATION)
        if calibration is not None:
            judged = agreement.apply_calibrated_scores(
                apply_calibration(judged, calibration)
            )
        return judged.selectExpr(
            "*", f"coalesce({agreement.REVIEW_PRIORITY}, 'NONE') AS review_priority"
        )
