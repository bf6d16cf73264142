"""Tests for the quality gate, metrics history and golden set. All calls, verdicts and reviews are synthetic."""

import re
from datetime import date

import pytest

from convoqa.models.backends import HostedBackend, ReplayBackend
from convoqa.operators import agreement, scorers
from convoqa.plans import calibration, dashboards, judge_tuning, settling
from convoqa.plans.golden_set import merge_corrections
from convoqa.plans.transcript_flow import run_transcript_flow
from convoqa.sources import tables
from convoqa.sources.tables import (
    METRICS,
    REPLY_LOG,
    REVIEW_AUDIT_TRAIL,
    REVIEWS,
    SCORECARD,
    VERDICTS,
)
from tests.building import at, make_df, reply, make_review, values
from tests.fakes import make_fixed_reply_backend


def judged(spark, *pairs):
    calls = [
        {"interaction_id": str(n), "overall_qa_score": score}
        for n, (score, _) in enumerate(pairs)
    ]
    reply_log = [
        reply(str(n), "judge", verdict) for n, (_, verdict) in enumerate(pairs)
    ]
    return agreement.judge_calls(
        make_df(spark, SCORECARD, calls),
        ReplayBackend(make_df(spark, REPLY_LOG, reply_log)),
    )


@pytest.mark.parametrize(
    ("pairs", "min_percent", "verdict"),
    [
        ([(3, "2"), (3, "2"), (4, "3")], 0, "PASS"),
        ([(3, "2"), (3, "2"), (4.5, "3")], 0, "FAIL"),
        ([(1, "5"), (5, "1")], 0, "PASS"),
        ([(1, "5"), (5, "1")], 80, "FAIL"),
        ([(None, "3")], 0, "FAIL"),
        ([(3, "three")], 0, "FAIL"),
    ],
)
def test_quality_gate_verdict(spark, pairs, min_percent, verdict):
    assert (
        agreement.quality_gate(judged(spark, *pairs), min_percent=min_percent)
        .first()
        .quality_gate
        == verdict
    )


def test_review_queue_sorts_large_gaps_first_and_unscored_calls_last(spark, namespace):
    queue_df = calibration.route_reviews(
        namespace, judged(spark, (None, "3"), (2.5, "3"), (2.4, "3"), (1, "4"))
    )
    assert [row.review_priority for row in queue_df.collect()] == [
        "HIGH",
        "LOW",
        "UNSCORED",
    ]


def test_publishing_requires_latest_quality_gate_to_pass(spark, odd, namespace):
    def get_publish_state():
        view_exists = spark.catalog.tableExists(
            dashboards.published_scorecard_view(namespace)
        )
        return view_exists, len(spark.catalog.listTables(namespace.name, "report_*"))

    with pytest.raises(calibration.QualityGateError, match="No calibration"):
        dashboards.publish_transcript_dashboard(namespace, odd.read(SCORECARD))
    calibration.record_quality_gate(namespace, judged(spark, (3, "3")))
    calibration.record_quality_gate(namespace, judged(spark, (5, "1")))
    with pytest.raises(calibration.QualityGateError, match="failed"):
        dashboards.publish_transcript_dashboard(namespace, odd.read(SCORECARD))
    assert get_publish_state() == (False, 0)

    calibration.record_quality_gate(namespace, judged(spark, (3, "3")))
    dashboards.publish_transcript_dashboard(namespace, odd.read(SCORECARD))
    assert get_publish_state() == (True, 6)
    assert namespace.read(METRICS).count() == 3


def test_pass_rates_update_only_latest_run(spark, odd, namespace):
    judge = make_fixed_reply_backend(
        spark, {"safety": "yes", "empathy_check": "no", "rescore": '{"score": 3}'}
    )
    calibration.record_quality_gate(namespace, judged(spark, (3, "3")))
    calibration.update_latest_metrics(namespace, {"safety_mean": 0.5})
    calibration.record_quality_gate(namespace, judged(spark, (3, "3"), (3, "4")))
    calibration.evaluate_scorers(namespace, odd.read(SCORECARD), judge)

    panel_df = scorers.validation_panel(namespace.read(METRICS))
    assert values(panel_df, "total_evaluated", "safety_pct", "empathy_check_pct") == [
        (1, 50, None),
        (2, 100, 0),
    ]
    assert set(values(namespace.read(VERDICTS), "safety_rationale")) == {
        "The judge answered yes"
    }


def test_rerunning_quality_gate_preserves_pass_rates(spark, namespace):
    calibration.record_quality_gate(namespace, judged(spark, (3, "3")))
    calibration.update_latest_metrics(namespace, {"safety_mean": 0.5})
    calibration.record_quality_gate(namespace, judged(spark, (3, "3")))
    assert values(namespace.read(METRICS), "safety_mean") == [0.5]


@pytest.mark.parametrize(
    ("context", "seen"), [((), (4, False)), ((scorers.JUDGE_CONTEXT_LIMIT,), (2, True))]
)
def test_transcripts_are_truncated_only_with_judge_context_limit(
    spark, namespace, context, seen
):
    length_judge = HostedBackend(
        spark, lambda: lambda request: str(len(request.content) // 10_000)
    )
    calls_df = make_df(spark, SCORECARD, [{"full_transcript": "🙂" * 40_000}])
    calibration.evaluate_scorers(namespace, calls_df, length_judge, *context)
    assert values(namespace.read(VERDICTS), "judge_score", "was_cut") == [seen]


def test_transcript_flow_uses_annotator_and_publishes_all_pass_rates(
    spark, odd, namespace
):
    replies = {
        "scorecard": '{"overall_score": 4}',
        "judge": "4",
        "rescore": "4",
        "summary": "All went well.",
    }
    model = make_fixed_reply_backend(
        spark,
        replies
        | dict.fromkeys(("safety", "empathy_check", "frustration_handling"), "yes"),
    )
    run_transcript_flow(odd, namespace, model, model, annotator=model, validator=model)

    assert set(values(namespace.read(SCORECARD), "call_summary")) == {"All went well."}
    report = namespace.read(dashboards.report_table("transcript_validation")).first()
    assert report[2:] == ("PASS", 100, 100, 100, 100, 100, 0, 100)


def test_judge_uses_latest_prompt_version(spark, namespace):
    versions = [
        {"version": 0, "instructions": "Answer 2"},
        {"version": 1, "instructions": "Answer 5"},
    ]
    namespace.overwrite(tables.JUDGE_PROMPTS, spark.createDataFrame(versions))
    echo_judge = HostedBackend(
        spark, lambda: lambda request: request.instructions[-1], name="obedient"
    )
    verdicts_df = calibration.judge_scorecard(
        namespace, make_df(spark, SCORECARD, [{}]), echo_judge
    )
    assert values(verdicts_df, "model_name", "prompt_version", "judge_score") == [
        ("obedient", 1, 5)
    ]


def test_applying_reviews_is_idempotent_and_order_independent(spark, namespace):
    calls_df = judged(spark, (2.4, "5"), (2.5, "5"), (1, "5"), (3, "3"))
    newer = [
        make_review("0", 2.0, review_id=5),
        make_review("1", 4.5, review_id=6, reviewer_id=7),
        make_review("2", 1.0, "pending"),
    ]
    older = [
        make_review("0", 5.0, reviewed_at=at("2025-09-01")),
        make_review("unknown", 3.0),
    ]
    for reviews in (newer, older, older):
        final_df = settling.settle_reviews(
            namespace, calls_df, make_df(spark, REVIEWS, reviews)
        )

    assert values(final_df, "interaction_id", "review_state", "final_score") == [
        ("0", "confirmed", 2.0),
        ("1", "corrected", 4.5),
        ("2", "open", 1.0),
        ("3", "not_needed", 3.0),
    ]
    assert values(namespace.read(tables.REVIEW_QUEUE), "interaction_id") == ["2"]
    assert namespace.read(tables.REVIEW_DECISIONS).count() == 3
    corrections_df = spark.table(f"{namespace.name}.{settling.CORRECTIONS_VIEW}")
    assert values(corrections_df, "overall_qa_score", "final_score", "reviewer_id") == [
        (2.5, 4.5, 7)
    ]


def test_transcript_flow_is_idempotent(odd, namespace):
    backend = ReplayBackend(odd.read(REPLY_LOG))

    def run_flow():
        ranking = values(run_transcript_flow(odd, namespace, backend, backend))
        output_tables = (tables.CONVERSATIONS, SCORECARD, METRICS, tables.REVIEW_QUEUE)
        return ranking, [namespace.read(table).count() for table in output_tables]

    first_run = run_flow()
    assert first_run[0] and first_run == run_flow()


def test_failed_quality_gate_skips_ranking_but_routes_reviews(spark, odd, namespace):
    disagreeing_backend = make_fixed_reply_backend(
        spark, {"scorecard": '{"overall_score": 5}', "judge": "1"}
    )
    assert run_transcript_flow(
        odd, namespace, disagreeing_backend, disagreeing_backend
    ).isEmpty()
    assert set(values(namespace.read(tables.REVIEW_QUEUE), "review_priority")) == {
        "HIGH"
    }


def test_golden_set_keeps_latest_approved_review_regardless_of_upload_order(
    namespace, tmp_path
):
    uploads = {
        "newer": [
            "2,a,7,approved,4.5,,,,,2025-10-02T00:00:00Z",
            "3,a,7,rejected,1,,,,,2025-10-03T00:00:00Z",
        ],
        "older": [
            "1,a,7,approved,2,,,,,2025-10-01T00:00:00Z",
            '4,"b, ""c""",,approved,,,,,,2025-10-01T00:00:00',
        ],
    }
    for name in ("newer", "older", "older"):
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join(REVIEWS.columns), *uploads[name]])
        )
        golden_df = merge_corrections(namespace, str(tmp_path / f"{name}.csv"), name)

    assert values(golden_df, "interaction_id", "human_overall_score") == [
        ("a", 4.5),
        ('b, "c"', None),
    ]
    assert namespace.read(REVIEW_AUDIT_TRAIL).count() == 4


def test_prompt_revision_corrects_previous_errors_without_leaking_future_reviews(
    spark, namespace
):
    def apply_revisions(request):
        verdict = request.content
        for revision in request.instructions.split("Revision"):
            verdict = dict(re.findall(r"would answer (.), answer (.)", revision)).get(
                verdict, verdict
            )
        return verdict

    # The fake judge echoes the transcript as its verdict unless a prompt revision overrides it.
    scores_by_time = {"2025-10-31 23:59:59": ("2", 4.0), "2025-11-01": ("1", 2.5)}
    calls = [
        (f"{verdict}-{n}", verdict, human_score, time)
        for time, (verdict, human_score) in scores_by_time.items()
        for n in range(6)
    ]
    scorecard_df = make_df(
        spark,
        SCORECARD,
        [{"interaction_id": call[0], "full_transcript": call[1]} for call in calls],
    )
    reviews_df = make_df(
        spark,
        REVIEWS,
        [
            make_review(call_id, human_score, reviewed_at=at(time))
            for call_id, _, human_score, time in calls
        ],
    )
    judge = HostedBackend(spark, lambda: apply_revisions)
    schedule = judge_tuning.monthly_schedule(reviews_df)
    assert schedule == [date(2025, 11, 1), date(2025, 12, 1)]
    for revision_dates in (schedule[:1], [*schedule, date(2026, 1, 1)], schedule):
        versions_df = judge_tuning.revise_judge_prompt(
            namespace, scorecard_df, reviews_df, judge, revision_dates
        )

    assert values(
        versions_df,
        "version",
        "golden_calls",
        "corrections",
        "previous_accuracy",
        "accuracy",
    ) == [
        (1, 6, 6, 0, 1),
        (2, 12, 6, 0.5, 1),
        (3, 12, 0, 1, 1),
    ]
    prompt_v1, prompt_v2, prompt_v3 = (
        row.instructions for row in versions_df.collect()
    )
    assert "Call 2-5" in prompt_v1 and "answer 1" not in prompt_v1
    assert (
        prompt_v2.startswith(prompt_v1)
        and "Call 1-5" in prompt_v2
        and prompt_v3 == prompt_v2
    )
    assert namespace.read(tables.JUDGE_PROMPT_VERDICTS).count() == 30


def test_recalibration_changes_review_priorities(spark, namespace):
    reply_log_df = make_df(
        spark,
        REPLY_LOG,
        [reply(call_id, "judge", "2") for call_id in ("reviewed", "good", "poor")],
    )
    calls = [
        {"interaction_id": "good", "overall_qa_score": 4.0},
        {"interaction_id": "poor", "overall_qa_score": 2.0},
    ]

    def get_priorities():
        verdicts_df = calibration.judge_scorecard(
            namespace, make_df(spark, SCORECARD, calls), ReplayBackend(reply_log_df)
        )
        return values(
            agreement.route_by_calibrated_score(verdicts_df),
            "interaction_id",
            "calibrated_score",
            "review_priority",
        )

    assert get_priorities() == [("good", 2, "HIGH"), ("poor", 2, "NONE")]
    judge_tuning.recalibrate_judge(
        namespace, reply_log_df, make_df(spark, REVIEWS, [make_review("reviewed", 3.5)])
    )
    assert get_priorities() == [("good", 3.5, "NONE"), ("poor", 3.5, "HIGH")]
