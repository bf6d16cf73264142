"""Streaming jobs that stitch and score calls as they arrive."""

from pyspark.sql import DataFrame

from convoqa.models.backends import Backend
from convoqa.models.rubric import Rubric
from convoqa.operators.relational import (
    filter_by_key_hashes,
    avoid_large_broadcast,
    skew_join,
)
from convoqa.operators.scoring import score_conversations
from convoqa.operators.stitching import attach_metadata, stitch_transcripts
from convoqa.plans.restitching import apply_delivery, stitched_calls
from convoqa.session import materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.revisions import UpsertTableChain
from convoqa.sources.tables import (
    CLOSED_CALLS,
    LINE_EVENTS,
    STITCHED_CALLS,
    STREAMED_SCORES,
    PENDING_CALLS,
)
from convoqa.streaming.closing import DEFAULT_CLOSING_POLICY, CallTracker, Closing
from convoqa.streaming.runner import process_available_batches
from convoqa.vocabulary import TRANSCRIPT_CRITERIA, score_columns

STREAMED_SCORE_COLUMNS = (
    "interaction_id",
    "agent_name",
    "queue",
    "num_utterances",
    *score_columns(TRANSCRIPT_CRITERIA),
    "overall_qa_score",
    "requires_human_review",
)


def stitch_lines(namespace: Namespace, lines: DataFrame) -> DataFrame:
    """Re-stitch a call whenever more of its lines arrive, however late, and return the stitched calls."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_delivery(namespace, batch_df, f"batch-{batch_id}")

    process_available_batches(lines, namespace, STITCHED_CALLS, upsert_batch)
    return stitched_calls(namespace)


def stitch_closed_calls(
    namespace: Namespace,
    lines: DataFrame,
    closing_policy: Closing = DEFAULT_CLOSING_POLICY,
) -> DataFrame:
    """Like ``stitch_lines``, but stitch each call once when it closes, and again only if late lines arrive."""
    table_chain = UpsertTableChain(namespace, CLOSED_CALLS, "interaction_id")
    tracker = CallTracker(
        namespace,
        LINE_EVENTS,
        lambda due_lines, _: table_chain.upsert(stitch_transcripts(due_lines)),
        closing_policy,
    )
    tracker.start(lines, None).awaitTermination()
    tracker.finish()
    return table_chain.read(CLOSED_CALLS)


def score_finished_calls(
    namespace: Namespace,
    interactions: DataFrame,
    lines: DataFrame,
    rubric: Rubric,
    scorer: Backend,
) -> DataFrame:
    """Stitch and score each call when its metadata row arrives, and return all scores so far.

    ``interactions`` is the stream and ``lines`` is a static table to which complete calls are appended.
    A metadata row with no matching lines or no model reply is stored in ``waiting_calls`` and retried on
    each later run, so it is scored once regardless of which side arrives first. If a call's lines arrive
    incrementally, use ``live_flow.LiveTranscriptFlow``, which also updates existing scores.
    """

    def score_calls(metadata_df: DataFrame) -> DataFrame:
        call_ids = metadata_df.selectExpr("conversation_id AS interaction_id")
        calls = stitch_transcripts(filter_by_key_hashes(lines, call_ids))
        conversations = attach_metadata(
            calls, avoid_large_broadcast(metadata_df), "batch_id"
        )
        scored_df = score_conversations(conversations, rubric, scorer.about(call_ids))
        return scored_df.selectExpr(*STREAMED_SCORE_COLUMNS, "batch_id")

    def filter_unscored(
        metadata_df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        scored_keys = namespace.read(STREAMED_SCORES).selectExpr(
            "interaction_id AS conversation_id", "batch_id"
        )
        if batch_id is None:
            scored_keys = filter_by_key_hashes(
                scored_keys, metadata_df.select("conversation_id")
            )
        else:
            scored_keys = scored_keys.filter(f"batch_id = {batch_id}")
        unscored_df = skew_join(
            metadata_df,
            scored_keys.distinct().hint("merge"),
            scored_keys.columns,
            "left_anti",
        )
        return unscored_df.select(*metadata_df.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_df = batch_df.filter("conversation_id IS NOT NULL").selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        namespace.overwrite_partitions(STREAMED_SCORES, score_calls(metadata_df))
        namespace.overwrite_partitions(
            PENDING_CALLS, filter_unscored(metadata_df, batch_id)
        )

    # A late score goes to its metadata row's batch partition, so replaying that batch overwrites it too.
    pending_df = namespace.read(PENDING_CALLS)
    if not pending_df.isEmpty():
        pending_df = materialize(filter_unscored(pending_df))
        namespace.append(STREAMED_SCORES, score_calls(pending_df))
        namespace.overwrite(PENDING_CALLS, filter_unscored(pending_df))
    process_available_batches(interactions, namespace, STREAMED_SCORES, process_batch)
    if namespace.find(STREAMED_SCORES) is None:
        namespace.create(STREAMED_SCORES, like=score_calls(pending_df))
    return namespace.read(STREAMED_SCORES).drop("batch_id")
