"""Tests for persistent catalog functions, called from a new session that registers none. All texts are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from convoqa import sql_functions
from convoqa.cli import main
from convoqa.plans.publishing import list_published_functions
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import SILVER
from tests.building import make_df, values
from tests.fakes import make_echo_backend


@pytest.fixture(scope="module")
def audio(tmp_path_factory):
    audio_dir = tmp_path_factory.mktemp("audio")
    for name, content in {
        "Speaker_1_a b.wav": b"abc",
        "Speaker_2.WAV": b"other",
        "notes.txt": b"text",
    }.items():
        (audio_dir / name).write_bytes(content)
    return audio_dir


@pytest.fixture(scope="module")
def published(spark, odd_dir, audio, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    main(
        [
            "publish",
            "--data",
            odd_dir,
            "--output",
            output_dir,
            "--namespace",
            "qa",
            "--wav-folder",
            str(audio),
        ]
    )
    return Namespace(spark, output_dir, "qa")


def test_published_functions_are_callable_from_new_session(spark, published, audio):
    path = f"{audio}/Speaker_1_a b.wav"
    published.append(
        SILVER,
        make_df(
            spark, SILVER, [{"file_path": path, "transcription": "An awful refund"}]
        ),
    )
    expected = {
        "qa.find_audio_file('speaker 1').file_path": path,
        f"qa.read_audio_base64('{path}')": "YWJj",
        f"qa.transcribe_audio('{path}')": "An awful refund",
        f"qa.transcribe_and_save_to_silver('{path}').word_count": 3,
        "qa.classify_call_category('An invoice')": "Billing",
        "qa.analyze_call_sentiment('Awful').sentiment": "Negative",
        "qa.extract_topics_and_intent('My parcel').intent": "parcel",
        "qa.assess_rubric_rag('I promise').requires_human_review": True,
        f"qa.enrich_single_call(qa.transcribe_audio('{path}')).intent": "refund",
        "qa.ai_analyze_sentiment('Very kind')": "Positive",
        "qa.ai_mask('I am Ann', array('person'))": "I am [MASKED]",
        "qa.check_claims('a refund; a lawsuit', 'EXTERNAL: I want a refund').unsupported_words": [
            None,
            "a lawsuit",
        ],
    }
    session = spark.newSession()
    assert {
        expr: session.sql(f"SELECT {expr}").collect()[0][0] for expr in expected
    } == expected
    session.sql("USE qa")
    assert session.sql("FROM find_all_audio_files()").count() == 2
    assert (
        session.sql("FROM process_all_audio_to_silver()").first().pending_transcription
        == 1
    )
    assert session.sql("FROM enrich_silver_to_gold()").first().pending_enrichment == 1
    names = {
        name.rpartition(".")[2]
        for name in values(list_published_functions(published), "function")
    }
    assert names > set(sql_functions.AUDIO_FLOW_FUNCTIONS) and not any(
        name.startswith("finish_") for name in names
    )


def test_audio_path_filter_is_pushed_below_shuffle(spark, published, capsys):
    spark.newSession().sql("SELECT qa.read_audio_base64('/calls/wanted.wav')").explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        "= /calls/wanted.wav" in pre_shuffle_plan and "binaryFile" in pre_shuffle_plan
    )


def test_publish_rejects_function_that_depends_on_python_udf(spark, namespace):
    with pytest.raises(AnalysisException, match="temporary"):
        sql_functions.publish(
            namespace, [sql_functions.build_query_function(make_echo_backend(spark))]
        )
