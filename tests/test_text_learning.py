"""Tests for trained text models as used by the flows and SQL functions. All names and dialogue here are synthetic."""

import pytest

from convoqa import sql_functions
from convoqa.cli import main
from convoqa.models.rubric import Rubric
from convoqa.plans import text_learning, transcript_flow
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    CALL_TOPICS,
    CUES,
    INTERACTIONS,
    LINES,
    SILVER,
    TOPICS,
)
from convoqa.streaming.live_flow import LiveTranscriptFlow
from tests.building import append_file, evaluate_expression, make_df, line, values
from tests.fakes import ScriptedModel
from tests.vectors import words

MODEL = ScriptedModel(scorecard="'{}'", judge="'3'")

# A phrase that agents use in the sample data, with a name that never appears there.
INTRODUCTION = "You are through to Ingrid. Please call 555-010-0199."


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="module")
def learned(spark, sample, tmp_path_factory):
    """Return a namespace with models trained on the sample lines, without a list of known names."""
    output_dir = str(tmp_path_factory.mktemp("learned"))
    main(["learn", "wordings", "--data", sample.location, "--output", output_dir])
    text_learning.train_name_tagger(
        Namespace(spark, output_dir), sample.read(LINES), make_df(spark, CUES)
    )
    return Namespace(spark, output_dir)


def test_scorecard_masks_unlisted_names_and_preserves_timestamps_and_speakers(
    sample, learned, rubrics
):
    cues_df = sample.read(CUES)
    rubric = Rubric.load(rubrics, "transcript")
    names = set(map(str.lower, values(cues_df.filter("task = 'person'"), "phrase")))
    calls_df = transcript_flow.rebuild_conversations(
        learned, sample.read(LINES), sample.read(INTERACTIONS)
    )
    scorecard_df = transcript_flow.rebuild_scorecard(
        learned, calls_df, rubric, cues_df.filter("task != 'person'"), MODEL
    )

    original, redacted = (
        " ".join(values(scorecard_df, column))
        for column in ("full_transcript", "redacted_transcript")
    )
    assert sum(word in names for word in words(redacted)) < 0.05 * sum(
        word in names for word in words(original)
    )
    assert all(
        redacted.count(markup) == original.count(markup)
        for markup in ("] INTERNAL: ", "] EXTERNAL: ", "[2025-")
    )
    assert "[[" not in redacted


def test_transcript_redaction_matches_per_line_masking(sample, learned):
    tagger = text_learning.load_line_models(learned).tagger
    lines_df = (
        sample.read(LINES)
        .filter(r"transcribed_text NOT RLIKE '[0-9\n:]'")
        .select("transcribed_text")
        .distinct()
    )
    two_turn_expr = r"concat('[10:00] INTERNAL: ', {0}, '\nEXTERNAL: ', {0})".format
    transcripts_df = tagger.mask(lines_df, "transcribed_text").selectExpr(
        two_turn_expr("transcribed_text"), two_turn_expr("masked_text")
    )
    redacted_rows = values(
        tagger.redact(
            transcripts_df.toDF("transcript", "expected"), "transcript", into="found"
        )
    )
    assert [actual for _, _, actual in redacted_rows] == [
        expected for _, expected, _ in redacted_rows
    ]


def test_live_flow_uses_stored_models(spark, sample, learned, rubrics, tmp_path):
    append_file(tmp_path, LINES, [line("call", 1, "internal", INTRODUCTION)])
    append_file(tmp_path, INTERACTIONS, [{}])
    flow = LiveTranscriptFlow(
        learned, Rubric.load(rubrics, "transcript"), sample.read(CUES), MODEL, MODEL
    )
    scorecard_df = flow.run(
        *map(DataFolder(spark, str(tmp_path)).stream, (LINES, INTERACTIONS))
    )
    assert values(scorecard_df, "redacted_transcript") == [
        "INTERNAL: You are through to [MASKED]. Please call [MASKED]."
    ]


def test_sql_functions_mask_by_entity_type_using_tagger(spark, learned, cues, rubrics):
    models = text_learning.load_line_models(learned)
    sql_functions.register(
        spark,
        sql_functions.build_text_functions(
            cues, Rubric.load(rubrics, "audio"), *models
        ),
    )
    assert evaluate_expression(
        spark, "ai_mask(x, array('person'))", [INTRODUCTION, "", "?\n", None]
    ) == [
        INTRODUCTION.replace("Ingrid", "[MASKED]"),
        "",
        "?\n",
        None,
    ]
    phone_masked = INTRODUCTION.replace("555-010-0199", "[MASKED]")
    assert evaluate_expression(spark, "ai_mask(x, array('phone'))", [INTRODUCTION]) == [
        phone_masked
    ]
    assert evaluate_expression(
        spark, "ai_similarity(x, 'good morning')", ["Good morning!"]
    ) == [1]


def test_incremental_topic_assignment_is_idempotent_and_matches_sql_function(
    spark, sample, namespace
):
    silver_df = sample.read(SILVER)
    text_learning.assign_new_topics(namespace, silver_df)
    assert namespace.find(CALL_TOPICS) is None
    initial_rows = values(text_learning.train_topic_model(namespace, silver_df))

    text = "I was charged twice on my invoice and would like a refund."
    updated_silver_df = silver_df.union(
        make_df(spark, SILVER, [{"file_path": "~new.wav", "transcription": text}])
    )
    for _ in range(2):
        text_learning.assign_new_topics(namespace, updated_silver_df)
    sql_functions.register(
        spark,
        [
            sql_functions.build_topic_function(
                spark, text_learning.load_topic_model(namespace)
            )
        ],
    )
    ranked_topics, null_input_topics = evaluate_expression(
        spark, "learned_topics(x)", [text, None]
    )

    new_rows = [
        ("~new.wav", rank, *topic, rank == 1)
        for rank, topic in enumerate(ranked_topics, 1)
    ]
    assert (
        values(namespace.read(CALL_TOPICS)) == initial_rows + new_rows
        and len(new_rows) >= 2
        and null_input_topics == []
    )
    assert sum(values(namespace.read(TOPICS), "files")) == len(initial_rows + new_rows)
