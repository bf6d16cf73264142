"""Tests for the hosted, caching, replay and offline model backends. All dialogue and replies are synthetic."""

import pytest
from pyspark.sql.functions import count, expr, struct, to_json

from convoqa.models import prompts
from convoqa.models.backends import HostedBackend, ReplayBackend
from convoqa.models.offline import CueBackend
from convoqa.models.rubric import Rubric
from convoqa.operators import call_cues, reports, scorers, scoring, stitching
from convoqa.plans.inference import CachingBackend, run_inference
from convoqa.queries import offline as offline_queries
from convoqa.queries import scoring as scoring_queries
from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import (
    BRONZE,
    CUES,
    INTERACTIONS,
    LINES,
    REPLY_LOG,
    RUBRIC,
    SCORECARD,
    SILVER,
)
from convoqa.vocabulary import AUDIO_CATEGORIES, SENTIMENTS
from tests import odd_tables
from tests.building import at, make_df, line, reply, values
from tests.fakes import make_fixed_reply_backend, read_logged_requests


def requests(spark, *subject_ids, content="text"):
    rows_sql = ", ".join(
        f"('{subject_id}', 'judge', 'Rate it.', '{content}')"
        for subject_id in subject_ids
    )
    return spark.sql(f"VALUES {rows_sql} AS t(subject_id, task, instructions, content)")


@pytest.fixture
def conversation(spark):
    lines = [
        line(
            "call",
            1,
            "internal",
            "Good morning, how can I help? This call is recorded.",
        ),
        line(
            "call", 2, "external", "I am Zoë, fed up with this awful invoice. All done?"
        ),
        line("call", 3, "internal", "So sorry.\nGoodbye."),
    ]
    return stitching.build_conversations(
        make_df(spark, LINES, lines), make_df(spark, INTERACTIONS, [{}])
    )


def test_retries_failures_and_deduplicates_requests(spark, namespace, tmp_path):
    request_log = tmp_path / "journal"
    backend = make_fixed_reply_backend(
        spark, {"judge": "4"}, request_log, failures={"flaky": 2, "down": 9}
    )
    for _ in range(2):
        outcomes_df = run_inference(
            namespace, requests(spark, "fine", "fine", "flaky", "down"), backend
        )

    assert values(outcomes_df, "subject_id", "attempts", "reply", "error_code") == [
        ("down", 3, None, "TimeoutError"),
        ("fine", 1, "4", None),
        ("flaky", 3, "4", None),
    ]
    assert len(read_logged_requests(request_log)) == 7


def test_changed_content_causes_cache_miss(spark, namespace):
    run_inference(
        namespace,
        requests(spark, "call"),
        make_fixed_reply_backend(spark, {"judge": "4"}),
    )
    outcomes_df = run_inference(
        namespace,
        requests(spark, "call", content="other"),
        make_fixed_reply_backend(spark, {"judge": "2"}),
    )
    assert values(outcomes_df, "reply") == ["2"]


def test_cached_replies_are_not_shared_between_models(spark, namespace):
    run_inference(
        namespace,
        requests(spark, "call"),
        make_fixed_reply_backend(spark, {"judge": "4"}),
    )
    newer_backend = HostedBackend(spark, lambda: lambda request: "2", name="newer")
    assert values(
        run_inference(namespace, requests(spark, "call"), newer_backend), "reply"
    ) == ["2"]


def test_increasing_max_attempts_retries_only_failed_requests(
    spark, namespace, tmp_path
):
    backend = make_fixed_reply_backend(
        spark, {"judge": "4"}, tmp_path / "journal", failures={"flaky": 1}
    )
    run_inference(namespace, requests(spark, "fine", "flaky"), backend, max_attempts=1)
    outcomes_df = run_inference(
        namespace, requests(spark, "fine", "flaky"), backend, max_attempts=2
    )
    assert values(outcomes_df, "subject_id", "attempts", "reply") == [
        ("fine", 1, "4"),
        ("flaky", 2, "4"),
    ]


def test_replay_backend_replays_logged_attempts_in_order(spark, namespace):
    log_rows = [
        reply("retried", "judge", None, error_code="busy"),
        reply("retried", "judge", None, error_code="busy", reply_id=1),
        reply("retried", "judge", "5", replied_at=at("2025-10-03")),
        reply("retried", "judge", "3", replied_at=at("2025-10-02")),
        reply("abandoned", "judge", ""),
    ]
    backend = ReplayBackend(make_df(spark, REPLY_LOG, log_rows))
    outcomes_df = run_inference(
        namespace, requests(spark, "retried", "abandoned"), backend
    )

    assert values(outcomes_df, "subject_id", "attempts", "reply", "error_code") == [
        ("abandoned", 1, None, "empty_reply"),
        ("retried", 2, "3", None),
    ]
    assert values(backend.latest_replies(["judge"])) == [
        ("abandoned", None),
        ("retried", "5"),
    ]


def test_caching_backend_deduplicates_requests_across_jobs_and_rows(
    spark, namespace, tmp_path
):
    request_log = tmp_path / "journal"
    backend = CachingBackend(
        make_fixed_reply_backend(
            spark, {"judge": "4", "summary": "Fine."}, request_log
        ),
        namespace,
    )
    calls_df = make_df(spark, SCORECARD, [{}, {}])
    for _ in range(2):
        replies_df = backend.ask(
            calls_df,
            "interaction_id",
            "full_transcript",
            [prompts.JUDGE, prompts.SUMMARY],
        )
        assert (
            values(replies_df, "judge_reply", "summary_reply") == [("4", "Fine.")] * 2
        )
    assert read_logged_requests(request_log) == [("call", "judge"), ("call", "summary")]


def test_scorer_is_called_once_per_conversation(
    spark, conversation, rubrics, cues, tmp_path
):
    request_log = tmp_path / "journal"
    scorer = make_fixed_reply_backend(
        spark, {"scorecard": '{"greeting_score": 5, "overall_score": 4}'}, request_log
    )
    (row,) = scoring.build_scorecard(
        conversation, Rubric.load(rubrics, "transcript"), cues, scorer
    ).collect()

    assert read_logged_requests(request_log) == [("call", "scorecard")]
    assert (row.greeting_score, row.overall_qa_score, row.greeting_adherence) == (
        5,
        4.0,
        0.775,
    )
    assert (row.sentiment, row.protocol_adherence) == ("Negative", "compliant")
    assert (
        row.call_summary
        == "Billing Dispute, routine; caller negative. Mentions invoice."
    )
    assert row.redacted_transcript == row.full_transcript.replace("Zoë", "[MASKED]")


def test_scorer_receives_rubric_and_full_transcript(spark, conversation, rubrics):
    rubric = Rubric.load(rubrics, "transcript")
    echo_backend = HostedBackend(
        spark, lambda: lambda request: request.instructions + request.content
    )
    row = echo_backend.ask(
        conversation, "interaction_id", "full_transcript", [prompts.scorecard(rubric)]
    ).first()
    assert rubric.brief_text() in row.scorecard_reply
    assert row.scorecard_reply.endswith(row.full_transcript)


def test_annotator_overrides_only_columns_with_valid_replies(spark, conversation, cues):
    replies = {
        "sentiment_label": " mixed\n",
        "call_category_label": "Weather",
        "summary": "la " * 30,
    }
    annotator = make_fixed_reply_backend(
        spark, replies | {"greeting_adherence": " .8756", "closing_adherence": "1"}
    )
    row = scoring.enrich_conversations(conversation, cues, annotator).first()
    assert (row.sentiment, row.call_category) == ("Mixed", "Billing Dispute")
    assert (row.greeting_adherence, row.closing_adherence) == (0.876, 0)
    assert row.call_summary.split() == ["la"] * 20
    assert "Zoë" not in row.redacted_transcript


def test_scorecard_enrichment_columns_are_always_populated(spark, odd_dir, cues):
    labels = set(values(cues, "cue_label"))
    for call in scoring_queries.build_scorecard(spark, odd_dir).collect():
        assert call.sentiment in SENTIMENTS
        assert {call.call_category, call.disposition, call.protocol_adherence} <= labels
        assert 0 <= call.greeting_adherence <= 1 and call.closing_adherence == 0
        assert 1 <= len(call.call_summary.split()) <= 20
        assert "010-0199" not in call.redacted_transcript and call.evaluated_at


def test_scoring_requests_contain_rubric_followed_by_full_transcript(spark, odd_dir):
    transcripts_by_id = {
        row["interaction_id"]: row.get("full_transcript", "")
        for row in odd_tables.SCORECARD[2:14]
    }
    for request in scoring_queries.scoring_requests(spark, odd_dir).collect():
        assert request.request_text.partition(request.rubric_text)[2].endswith(
            transcripts_by_id.get(request.subject_id, "")
        )
        assert request.rubric_text in request.request_text


def test_cue_backend_scores_and_judges_transcript_from_agent_turns(
    conversation, rubrics, cues
):
    backend = CueBackend(cues, rubrics)
    scorecard_df = scoring.build_scorecard(
        conversation, Rubric.load(rubrics, "transcript"), cues, backend
    )
    scores = values(
        scorecard_df,
        "greeting_score",
        "empathy_score",
        "resolution_score",
        "overall_qa_score",
    )
    assert scores == [(5, 3, 1, 1.75)]

    # Empathy and protocol each score 3; outcome scores 1.
    rescored_df = scorers.rescore(
        scorers.build_eval_dataset(scorecard_df), backend, prompts.CONDUCT_GUIDELINES
    )
    assert values(
        rescored_df, "score", "safety_reply", "frustration_handling_reply"
    ) == [(2, "yes", "yes")]


def test_offline_agent_ranking_matches_direct_line_scoring(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    conversation_id = to_json(struct(*stitching.CALL_KEY))
    keyed_lines_df = data.read(LINES).withColumn("interaction_id", conversation_id)
    scores_df = call_cues.score_rubric(
        keyed_lines_df, Rubric.load(data.read(RUBRIC), "transcript"), data.read(CUES)
    )
    conversations_df = stitching.conversation_sizes(
        data.read(LINES), data.read(INTERACTIONS)
    )
    scored_df = conversations_df.withColumn("interaction_id", conversation_id).join(
        scores_df, "interaction_id"
    )
    expected_df = scored_df.groupBy("agent_name").agg(
        count("*"), expr(reports.AVG_SCORE), expr(reports.FLAGGED_COUNT)
    )

    ranking_df = offline_queries.grade_offline(spark, sample_dir)
    assert values(
        ranking_df, "agent_name", "calls_evaluated", "avg_score", "flagged_calls"
    ) == values(expected_df)


def test_cue_backend_rejects_transcription_requests(rubrics, cues):
    with pytest.raises(ValueError, match="needs a model"):
        CueBackend(cues, rubrics).reply(prompts.SPEECH, "file_path", "file_content")


def test_caching_backend_retries_after_outage(spark, namespace, tmp_path):
    backend = CachingBackend(
        make_fixed_reply_backend(
            spark, {"judge": "4"}, tmp_path / "journal", {"call": 3}
        ),
        namespace,
        2,
    )
    calls_df = make_df(spark, SCORECARD, [{}])
    runs = (
        backend.ask(calls_df, "interaction_id", "full_transcript", [prompts.JUDGE])
        for _ in range(3)
    )
    assert [values(replies_df, "judge_reply") for replies_df in runs] == [
        [None],
        ["4"],
        ["4"],
    ]
    assert len(read_logged_requests(tmp_path / "journal")) == 4


def test_cue_backend_returns_only_valid_audio_categories(odd, rubrics, cues):
    replies_df = CueBackend(cues, rubrics).ask(
        odd.read(SILVER), "file_path", "transcription", [prompts.CATEGORY]
    )
    assert (
        {"Billing", "Other"}
        <= set(values(replies_df, "category_reply"))
        <= set(AUDIO_CATEGORIES)
    )


def test_redaction_warns_when_person_cues_are_missing(conversation, cues, caplog):
    scoring.enrich_conversations(conversation, cues.filter("task != 'person'"))
    assert "names stay" in caplog.text
