"""Tests for scoring streamed calls with late-arriving lines or model replies. All calls are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from convoqa.models.rubric import Rubric
from convoqa.operators.scoring import score_conversations
from convoqa.operators.stitching import build_conversations
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import INTERACTIONS, LINES, PENDING_CALLS
from convoqa.streaming.calls import STREAMED_SCORE_COLUMNS, score_finished_calls
from tests.building import append_file, line, values
from tests.fakes import make_fixed_reply_backend, read_logged_requests

REPLIES = {"scorecard": '{"overall_score": 4}'}


@pytest.fixture
def run(spark, namespace, tmp_path):
    """Return a function that appends metadata and lines for the given call IDs, then runs the scoring job."""
    data = DataFolder(spark, str(tmp_path))

    def run_once(finished_ids=(), ids_with_lines=(), replies=REPLIES):
        append_file(
            tmp_path,
            INTERACTIONS,
            [{"conversation_id": call_id} for call_id in finished_ids],
        )
        append_file(
            tmp_path,
            LINES,
            [line(call_id, 1, "internal", "Hello") for call_id in ids_with_lines],
        )
        scorer = make_fixed_reply_backend(spark, replies, tmp_path / "journal")
        return score_finished_calls(
            namespace, data.stream(INTERACTIONS), data.read(LINES), Rubric(()), scorer
        )

    return run_once


def fail_after(write_method):
    def write_then_fail(self, table, df):
        write_method(self, table, df)
        assert table != PENDING_CALLS, "crashed on purpose"

    return write_then_fail


def test_streaming_scores_match_batch_regardless_of_arrival_order(
    spark, namespace, run, tmp_path
):
    scores = run(["punctual", "early", "early", "no lines", None], ["punctual", "late"])
    assert values(scores, "interaction_id") == ["punctual"]
    assert values(namespace.read(PENDING_CALLS), "conversation_id") == [
        "early",
        "early",
        "no lines",
    ]

    run(["early", "late"], ["early"])
    requests_before = read_logged_requests(tmp_path / "journal")
    scores = values(run())
    assert read_logged_requests(tmp_path / "journal") == requests_before
    assert values(namespace.read(PENDING_CALLS), "conversation_id") == ["no lines"]

    data = DataFolder(spark, str(tmp_path))
    conversations_df = build_conversations(data.read(LINES), data.read(INTERACTIONS))
    batch_scores_df = score_conversations(
        conversations_df,
        Rubric(()),
        make_fixed_reply_backend(spark, REPLIES, tmp_path / "other"),
    )
    assert len(scores) == 5 and scores == values(
        batch_scores_df, *STREAMED_SCORE_COLUMNS
    )


def test_call_is_scored_on_next_run_after_model_outage(run):
    assert run(["call"], ["call"], {"scorecard": None}).isEmpty()
    assert values(run(), "interaction_id", "overall_qa_score") == [("call", 4)]


def test_replayed_batch_does_not_duplicate_late_score(run, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(
            Namespace,
            "overwrite_partitions",
            fail_after(Namespace.overwrite_partitions),
        )
        run(["call"])
    assert values(run(ids_with_lines=["call"]), "interaction_id") == ["call"]


def test_scored_call_still_in_pending_table_is_not_rescored(
    namespace, run, tmp_path, monkeypatch
):
    def crash(*_):
        raise RuntimeError("crashed on purpose")

    run(["call"])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Namespace, "overwrite", crash)
        run(ids_with_lines=["call"])
    assert values(run(), "interaction_id") == ["call"]
    assert (
        read_logged_requests(tmp_path / "journal") == [("call", "scorecard")]
        and namespace.read(PENDING_CALLS).isEmpty()
    )
