"""Tests for the user-facing SQL functions. All text and personal data are synthetic."""

import base64

import pytest

from convoqa import sql_functions
from convoqa.models.backends import HostedBackend
from convoqa.models.offline import CueBackend
from convoqa.models.rubric import Rubric
from convoqa.plans.audio_flow import register_functions, set_up
from convoqa.queries.offline import annotate_in_sql
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import RECORDINGS, SILVER
from tests.building import evaluate_expression, make_df, make_recording, values
from tests.fakes import (
    make_fixed_reply_backend,
    make_echo_backend,
    read_logged_requests,
)


def test_text_functions(spark, cues, rubrics):
    sql_functions.register(
        spark, sql_functions.build_text_functions(cues, Rubric.load(rubrics, "audio"))
    )
    expected = {
        "ai_analyze_sentiment('Awful!')": "Negative",
        "ai_skill_sentiment_analysis('Awful!').summary": "Negative, awful",
        "ai_classify('A late fee, rude invoice', array('Complaint', 'Billing Dispute'))": "Billing Dispute",
        "ai_classify('Hello', array('Complaint'))": None,
        "ai_similarity('a b', 'B, c')": 0.5,
        "ai_summarize('Hi. Another invoice arrived today. Bye.', 3)": "Another invoice arrived",
        "ai_summarize('The record shows changes on Wednesday. My parcel is lost.')": "My parcel is lost.",
        "ai_mask('Ann: 555-010-0199, 000-00-0000', array('person', 'ssn'))": "[MASKED]: 555-010-0199, [MASKED]",
        "ai_skill_qa_scorer(ai_mask('Welcome, Ann', array('person'))).greeting_score": 3,
    }
    assert (
        dict(
            zip(
                expected,
                spark.sql(f"SELECT {', '.join(expected)}").first(),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_words", "expected"),
    [
        (
            20,
            "The broken router keeps blinking. Please replace that router. And where is my parcel?",
        ),
        (10, "The broken router keeps blinking. And where is my parcel?"),
        (9, "Please replace that router. And where is my parcel?"),
        (2, "And where"),
    ],
)
def test_summary_selects_topic_then_non_redundant_central_sentences(
    spark, cues, max_words, expected
):
    sql_functions.register(spark, sql_functions.build_text_functions(cues, Rubric(())))
    transcript = """Wonderful weather everywhere this morning, [MASKED]. The broken router keeps blinking.
        The broken router keeps blinking red! Please replace that router. Hi, [MASKED]. And where is my parcel?"""
    assert evaluate_expression(
        spark, f"ai_summarize(x, {max_words})", [transcript, "", None]
    ) == [expected, "", None]


def test_function_can_be_listed_dropped_and_reregistered(spark, cues):
    skill = sql_functions.build_sentiment_skill(cues)
    sql_functions.register(spark, [skill, skill])
    assert sql_functions.list_registered_functions(spark, "ai_skill_sent*") == [
        skill.name
    ]
    sql_functions.drop(spark, skill.name)
    assert sql_functions.list_registered_functions(spark, "ai_skill_sent*") == []
    sql_functions.register(spark, [skill])
    assert spark.sql(f"SELECT {skill.name}(NULL).sentiment").first()[0] == "Unknown"


def test_audio_functions_compose_across_hosted_and_offline_backends(
    spark, cues, rubrics
):
    recordings_df = make_df(
        spark,
        RECORDINGS,
        [
            make_recording("Speaker_07_1.wav", b"An awful refund"),
            make_recording("other.wav"),
        ],
    )
    backend = CueBackend(cues, rubrics)
    rubric = Rubric.load(rubrics, "audio")
    sql_functions.register(
        spark,
        sql_functions.build_audio_functions(
            recordings_df, make_echo_backend(spark), backend, rubric
        ),
    )

    result = spark.sql("""
        SELECT transcribe_with_metadata(path) AS heard, read_audio_base64(path) AS audio,
            enrich_single_call(transcribe_audio(path)) AS call, classify_call_category('An invoice') AS category
        FROM (SELECT find_audio_file('speaker 7').file_path AS path)""").first()
    assert (result.heard.speaker_id, result.heard.word_count, result.heard.status) == (
        "7",
        3,
        "success",
    )
    assert (result.call.sentiment, result.call.intent, result.category) == (
        "Negative",
        "refund",
        "Billing",
    )
    assert base64.b64decode(result.audio) == b"An awful refund"
    assert values(spark.sql("SELECT * FROM find_all_audio_files()"), "total_files") == [
        2,
        2,
    ]


def test_hosted_backend_receives_only_requested_recording_exactly_once(spark, tmp_path):
    request_log_path = tmp_path / "journal"
    recordings_df = make_df(
        spark,
        RECORDINGS,
        [make_recording("Speaker_1.wav"), make_recording("Speaker_2.wav")],
    )
    backend = make_fixed_reply_backend(
        spark,
        {"speech": "Hello there", "category": "Sales", "query": "Yes"},
        request_log_path,
    )
    sql_functions.register(
        spark,
        sql_functions.build_audio_functions(
            recordings_df, backend, backend, Rubric(())
        ),
    )

    chained_expr = "enrich_single_call(transcribe_audio(find_audio_file('speaker 2').file_path), 'call')"
    assert spark.sql(f"SELECT {chained_expr}").collect()[0][0].call_category == "Sales"
    assert [subject for subject, _ in read_logged_requests(request_log_path)] == [
        "/audio/Speaker_2.wav",
        *["call"] * 4,
    ]


def test_ai_query_sends_arbitrary_text_to_hosted_backend(spark):
    sql_functions.register(
        spark, [sql_functions.build_query_function(make_echo_backend(spark))]
    )
    assert values(
        spark.sql("SELECT ai_query(text) FROM VALUES ('Hi'), (NULL) AS t(text)")
    ) == [(None,), ("Hi",)]


def test_status_functions_reflect_current_table_state(spark, namespace, rubrics):
    set_up(namespace, rubrics)
    recordings_df = make_df(
        spark, RECORDINGS, [make_recording("a.wav"), make_recording("b.wav")]
    )
    sql_functions.register(
        spark, sql_functions.build_flow_functions(namespace, recordings_df)
    )
    assert values(spark.sql("SELECT * FROM enrichment_status()"), "message") == [
        "Nothing has been transcribed yet."
    ]

    namespace.append(
        SILVER,
        make_df(
            spark,
            SILVER,
            [{"file_path": "/audio/a.wav", "transcription": "Long enough text"}],
        ),
    )
    assert values(spark.sql("SELECT * FROM transcription_status()")) == [
        (2, 1, "/audio/b.wav")
    ]
    assert values(
        spark.sql("SELECT * FROM enrichment_status()"), "enrichment_status"
    ) == ["pending_enrichment"]


def test_all_functions_are_registered_by_setup_and_restorable_in_new_session(
    spark, namespace, rubrics
):
    set_up(namespace, rubrics)
    new_session = spark.newSession()
    assert (
        sql_functions.list_missing_functions(spark) == []
        and len(sql_functions.list_missing_functions(new_session)) == 12
    )

    replies = {
        "speech": "Two words",
        "category": "Sales",
        "sentiment": '{"sentiment": "Mixed", "confidence": 0.5}',
    }
    backend = make_fixed_reply_backend(
        new_session,
        replies | {"topics": '{"intent": "buy"}', "rubric": '{"overall_score": 4}'},
    )
    recordings_df = make_df(
        new_session, RECORDINGS, [make_recording("Speaker_1.wav", b"abc")]
    )
    register_functions(
        Namespace(new_session, namespace.location), recordings_df, backend, backend
    )
    expected = {
        "find_audio_file('speaker 1').filename": "Speaker_1.wav",
        "(SELECT total_files FROM find_all_audio_files())": 1,
        "read_audio_base64('/audio/Speaker_1.wav')": "YWJj",
        "transcribe_audio('/audio/Speaker_1.wav')": "Two words",
        "classify_call_category('Hi')": "Sales",
        "analyze_call_sentiment('Hi')": ("Mixed", 0.5),
        "extract_topics_and_intent('Hi')": ("[]", "buy", "[]"),
        "assess_rubric_rag('Hi')": (4, "N/A", "[]", "[]", "", False),
        "transcribe_and_save_to_silver('/audio/Speaker_1.wav').word_count": 2,
        "(SELECT pending_transcription FROM process_all_audio_to_silver())": 1,
        "(SELECT silver_total FROM enrich_silver_to_gold())": 0,
        "enrich_single_call('Hi').intent": "buy",
    }
    assert {
        expr: new_session.sql(f"SELECT {expr}").collect()[0][0] for expr in expected
    } == expected


def test_model_backed_text_functions_support_arbitrary_labels(spark, rubrics):
    def fake_client(request):
        last_label = request.instructions.rpartition("; ")[2]
        return {
            "category": f" {last_label.upper()}\n",
            "redaction": request.content.replace(last_label, "#"),
            "summary": request.content,
            "similarity": "0.25",
            "sentiment": '{"sentiment": "mixed", "confidence": 7, "emotional_indicators": ["ugh", 1]}',
            "rubric": (
                '{"overall_score": "4"}'
                if "Shows empathy" in request.instructions
                else ""
            ),
        }[request.task]

    functions = sql_functions.build_model_text_functions(
        HostedBackend(spark, lambda: fake_client), Rubric.load(rubrics, "audio")
    )
    sql_functions.register(spark, functions)
    expected = {
        "ai_classify('Rain', array('Sport', 'Weather'))": "Weather",
        "ai_mask('My pet', array('car', 'pet'))": "My #",
        "ai_summarize('One two three', 2)": "One two",
        "ai_similarity('a', 'b')": 0.25,
        "ai_analyze_sentiment('Hm')": "Mixed",
        "ai_skill_sentiment_analysis('Hm')": ("Mixed", None, ["ugh"], None),
        "ai_skill_qa_scorer('Hm').overall_score": 4.0,
        "ai_skill_qa_scorer(NULL).overall_score": None,
    }
    assert {
        expr: spark.sql(f"SELECT {expr}").collect()[0][0] for expr in expected
    } == expected


def test_annotated_summary_is_masked_and_within_word_limit(spark, odd_dir):
    summaries = values(
        annotate_in_sql(spark, odd_dir).dropna(subset="summary"), "summary"
    )
    assert "I can’t stand it: awful, rude, a late-fee invoice." in summaries
    assert "[MASKED] [MASKED], [MASKED], [MASKED] 🙂 番号" in summaries
    assert all(len(summary.split()) <= 20 for summary in summaries)
