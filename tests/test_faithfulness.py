"""Tests for checking that summaries are faithful to their call transcripts. All dialogue is synthetic."""

import pytest
from pyspark.sql.functions import expr

from convoqa import sql_functions
from convoqa.models.backends import HostedBackend
from convoqa.models.rubric import Criterion, Rubric
from convoqa.operators import faithfulness
from convoqa.queries import evaluation
from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import SCORECARD, SUMMARY_DRAFTS, SUMMARY_PHRASES
from tests.building import make_df, values

RUBRIC = Rubric(
    (
        Criterion("greeting", 0.75, "Opens warmly"),
        Criterion("empathy", 0.25, "Notices feelings"),
    )
)

CALL = """[2025-12-01 10:45:00] EXTERNAL: I want a full refund of $20.00 for
the broken lamp.
[2025-12-01 10:45:07] INTERNAL: The refund was not approved. We didn't really send the parcel.
EXTERNAL: Did you say Tuesday the 13th or Wednesday the 15th? I waited 45 minutes.
[2025-12-01 10:46:30] INTERNAL: No, the courier comes in four days, at 9:30. It is not settled."""


@pytest.fixture(scope="module")
def phrases(spark):
    allowed_phrases = [
        ("caller raised", None),
        ("all is well", "settled"),
        ("delivery", "courier"),
        ("delivery", "van"),
    ]
    return make_df(
        spark,
        SUMMARY_PHRASES,
        [
            {"phrase": phrase, "evidence": evidence}
            for phrase, evidence in allowed_phrases
        ],
    )


def scored(spark, summaries, **scores):
    calls = [
        {"interaction_id": f"{n:02}", "call_summary": text}
        for n, text in enumerate(summaries)
    ]
    return make_df(
        spark, SCORECARD, [call | {"full_transcript": CALL} | scores for call in calls]
    )


def test_draft_claims_report_supporting_turn_or_unsupported_span(spark, phrases):
    expected = {
        "The refund of 45 dollars was approved": (None, "45 dollars approved"),
        "The refund was approved": (None, "approved"),
        "The refund was not approved": (2, None),
        "The refund wasn't approved": (2, None),
        "Caller raised a refund of 20 dollars for the lamp": (1, None),
        "A refund of $200": (None, "200 dollars"),
        "Waited 45 dollars": (None, "45 dollars"),
        "Caller raised 46": (None, "46"),
        "Courier comes at 30": (None, "at 30"),
        "We send the parcel": (None, "send parcel"),
        "The courier comes in 4 days": (4, None),
        "The courier never comes": (None, "courier never comes"),
        "Wednesday the 15th": (3, None),
        "Tuesday the 15th": (None, "15th"),
        "Caller raised delivery": (4, None),
        "All is well": (None, "all well"),
        "Caller raised": (None, None),
    }
    drafts_df = make_df(
        spark,
        SUMMARY_DRAFTS,
        [{"interaction_id": "00", "draft_text": text} for text in expected],
    )
    claims = faithfulness.explode_findings(
        faithfulness.check_draft_summaries(drafts_df, scored(spark, [None]), phrases)
    ).collect()
    assert {
        row.claim: (row.turn_number, row.unsupported_words) for row in claims
    } == expected
    assert {row.supporting_turn for row in claims if row.turn_number == 1} == {
        "I want a full refund of $20.00 for\nthe broken lamp."
    }


def test_unsupported_sentence_fails_draft_and_missing_input_yields_null(spark, phrases):
    drafts = [
        ("00", "Broken lamp. Refund not approved."),
        ("00", "Broken lamp. A lawsuit; 30 dollars"),
        ("00", " ?; "),
    ]
    rows = [
        {"interaction_id": call_id, "draft_text": text}
        for call_id, text in [*drafts, ("00", None), ("other", "Lamp")]
    ]
    checked_df = faithfulness.check_draft_summaries(
        make_df(spark, SUMMARY_DRAFTS, rows), scored(spark, [None]), phrases
    )
    assert values(checked_df, "draft_id", "unsupported_words", "summary_faithful") == [
        (1, "", True),
        (2, "lawsuit; 30 dollars", False),
        *((draft_id, None, None) for draft_id in (3, 4, 5)),
    ]


def test_stored_summaries_require_verbatim_match(spark, phrases):
    expected = {
        "Caller raised the broken LAMP; delivery; 20.00": 0,
        "The refund of 45 dollars was approved": 1,
        "approved; not approved; all is well": 2,
        "20; 30; 9:30; 10; internal": 4,
        "lamp the refund": 1,
        "full refund delivery broken lamp": 0,
        ";": None,
        None: None,
    }
    judged_df = faithfulness.judge_faithfulness(
        scored(spark, expected), phrases, RUBRIC
    )
    verdicts = {row.call_summary: row for row in judged_df.collect()}
    assert {
        summary: row.invented_claims for summary, row in verdicts.items()
    } == expected
    assert judged_df.filter(
        "length(rationale) > 0 AND summary_faithful <=> (invented_claims = 0)"
    ).count() == len(expected)
    partly_supported = verdicts["approved; not approved; all is well"]
    assert (
        partly_supported.rationale
        == 'The call does not support "approved"; "all is well"'
    )
    assert [finding.turn_number for finding in partly_supported.findings] == [
        None,
        2,
        None,
    ]


def test_sql_function_matches_dataframe_findings(spark, phrases):
    calls_df = scored(
        spark, ["Caller raised the broken lamp; the refund was approved; 46", "", None]
    )
    sql_functions.register(spark, [sql_functions.build_claim_check_function(phrases)])
    sql_findings = values(
        calls_df, "interaction_id", "check_claims(call_summary, full_transcript)"
    )
    checked_df = faithfulness.with_verbatim_findings(calls_df, "call_summary", phrases)
    assert sql_findings == values(checked_df, "interaction_id", "findings")
    assert [finding.turn_number for finding in sql_findings[0][1]] == [1, None, None]


def test_overall_score_is_consistent_within_half_point_of_weighted_score(
    spark, phrases
):
    calls = [
        {"overall_qa_score": score, "greeting_score": 2, "empathy_score": 4}
        for score in (None, 1.99, 2, 3, 3.01)
    ]
    verdicts_df = faithfulness.judge_faithfulness(
        make_df(spark, SCORECARD, calls), phrases, RUBRIC
    )
    assert [row.score_consistent for row in verdicts_df.collect()] == [
        None,
        False,
        True,
        True,
        False,
    ]


def test_judge_model_receives_full_context_and_overrides_rule_based_verdicts(
    spark, phrases
):
    def client(request):
        expected_parts = (
            CALL,
            "Broken lamp",
            '"greeting_score":3',
            '"overall_qa_score":3.0',
        )
        return "No" if all(part in request.content for part in expected_parts) else None

    calls_df = scored(
        spark, ["Broken lamp", "Lamp"], greeting_score=3, overall_qa_score=3.0
    )
    verdicts_df = faithfulness.judge_faithfulness(
        calls_df, phrases, RUBRIC, HostedBackend(spark, lambda: client)
    )
    assert values(
        verdicts_df, "invented_claims", "summary_faithful", "score_consistent"
    ) == [
        (0, False, False),
        (0, True, True),
    ]


@pytest.mark.parametrize(
    "check", [faithfulness.with_verbatim_findings, faithfulness.with_aligned_findings]
)
def test_hallucinated_claim_fails_even_when_repeated_across_summaries(
    spark, sample_dir, check
):
    data = DataFolder(spark, sample_dir)
    is_injected = "crc32(interaction_id) % 20 = 0"
    summary_col = expr(
        f"IF({is_injected}, concat_ws(' ', call_summary, 'A lawsuit is pending.'), call_summary)"
    )
    calls_df = data.read(SCORECARD).withColumn("call_summary", summary_col)
    verdicts_df = faithfulness.judge_faithfulness(
        calls_df, data.read(SUMMARY_PHRASES), RUBRIC, check=check
    )

    assert set(values(verdicts_df.filter(is_injected), "summary_faithful")) == {False}
    assert (
        values(verdicts_df.filter(f"NOT {is_injected}"), "avg(int(summary_faithful))")[
            0
        ]
        > 0.8
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_draft_is_unfaithful_iff_any_claim_is_unsupported(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    drafts_df = evaluation.check_summary_drafts(spark, data_dir)
    claims_df = evaluation.align_draft_claims(spark, data_dir)
    unfaithful_ids = values(drafts_df.filter("NOT summary_faithful"), "draft_id")
    assert unfaithful_ids == sorted(
        set(values(claims_df.filter("unsupported_words IS NOT NULL"), "draft_id"))
    )
    assert drafts_df.count() == DataFolder(spark, data_dir).read(SUMMARY_DRAFTS).count()
