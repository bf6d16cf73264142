"""Expose the library's operations as composable SQL functions.

Catalyst inlines SQL functions into the calling query: lookups become joins, and execution stays in
the JVM unless a hosted model is called. A function built from a DataFrame only sees the files that
the DataFrame was read from; re-register it to pick up new ones. Functions that depend on neither
Python nor a DataFrame can also be published to the catalog for SQL-only clients.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from convoqa.functions import judgements, masking, paths, replies, text, wav
from convoqa.functions.definitions import SqlFunction
from convoqa.functions.expressions import let, literal, record
from convoqa.functions.key_sentences import extract_key_sentences
from convoqa.functions.strict_json import parse_json_object
from convoqa.learning.name_tagger import (
    LINE_FEATURES_SCHEMA,
    NameTagger,
    extract_line_features,
)
from convoqa.learning.topics import TopicModel
from convoqa.models import prompts
from convoqa.models.backends import Backend, HostedBackend, content_id
from convoqa.models.lexicon import Lexicon
from convoqa.models.offline import TOPICAL_TASKS, assessment_record
from convoqa.models.rubric import Rubric
from convoqa.operators import backlog, enrichment, faithfulness, transcription
from convoqa.operators import recordings as files
from convoqa.operators.call_cues import CALL_LABELS
from convoqa.session import create_temp_view
from convoqa.sources.audio_files import file_reader, row_reader
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import GOLD, SILVER
from convoqa.vocabulary import AUDIO_CRITERIA, SUMMARY_WORDS

# Backends that replay logged replies use the path as the lookup key for the text.
_TEXT_AND_PATH_PARAMS = "body string, path string DEFAULT NULL"

# Functions guaranteed to be available to SQL users once the audio pipeline is set up.
AUDIO_FLOW_FUNCTIONS = (
    "find_audio_file",
    "find_all_audio_files",
    "read_audio_base64",
    "transcribe_audio",
    "classify_call_category",
    "analyze_call_sentiment",
    "extract_topics_and_intent",
    "assess_rubric_rag",
    "transcribe_and_save_to_silver",
    "process_all_audio_to_silver",
    "enrich_silver_to_gold",
    "enrich_single_call",
)

# Aliases used by existing queries. Despite their names, none of these functions writes any data.
ALIASES = {
    "assess_rubric": "assess_rubric_rag",
    "transcribe_with_metadata": "transcribe_and_save_to_silver",
    "transcription_status": "process_all_audio_to_silver",
    "enrichment_status": "enrich_silver_to_gold",
}

_SENTIMENT_LABEL_FUNCTION = SqlFunction(
    "ai_analyze_sentiment",
    "body string",
    "ai_skill_sentiment_analysis(body).sentiment",
    "Positive, Negative, Neutral or Mixed",
)


class RecordingViews(NamedTuple):
    """Catalog views or tables that hold the results of the same-named functions in ``operators.recordings``."""

    all_files: str
    wav_files: str
    manifest: str
    latest_recording_per_speaker: str


Recordings = DataFrame | RecordingViews


def register(spark: SparkSession, functions: Iterable[SqlFunction]) -> None:
    """Register ``functions`` in this session, replacing existing functions with the same names."""
    for function in _with_aliases(functions):
        function.create(spark)


def publish(namespace: Namespace, functions: Sequence[SqlFunction]) -> None:
    """Persist ``functions`` in the catalog, so that any session can call them as ``<namespace>.<name>``.

    Spark resolves table functions only after ``USE <namespace>``. It rejects functions that call a
    hosted or trained model, or that were built from a DataFrame.
    """
    names = [function.name for function in functions]
    for function in _with_aliases(functions):
        function.calling(namespace.name, names).create(namespace.spark, namespace.name)


def _with_aliases(functions: Iterable[SqlFunction]) -> list[SqlFunction]:
    return [
        func._replace(name=name)
        for func in functions
        for name in (func.name, ALIASES.get(func.name))
        if name
    ]


def _create_recordings_view(recordings: Recordings, name: str) -> str:
    if isinstance(recordings, RecordingViews):
        return getattr(recordings, name)
    return create_temp_view(getattr(files, name)(recordings))


def drop(spark: SparkSession, name: str) -> None:
    """Drop a registered function if it exists."""
    spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")


def list_registered_functions(spark: SparkSession, pattern: str = "*") -> list[str]:
    """Return the names of the registered functions that match a pattern such as ``ai_skill_*``."""
    return [
        row.function
        for row in spark.sql(f"SHOW USER FUNCTIONS LIKE {literal(pattern)}").collect()
    ]


def list_missing_functions(spark: SparkSession) -> list[str]:
    """Return the ``AUDIO_FLOW_FUNCTIONS`` that are not registered in this session."""
    return sorted(set(AUDIO_FLOW_FUNCTIONS) - set(list_registered_functions(spark)))


def _build_table_function(name: str, query: str, comment: str) -> SqlFunction:
    return SqlFunction(name, "", query, comment, returns_table=True)


def build_sentiment_skill(cues: DataFrame) -> SqlFunction:
    """Build the offline sentiment analysis function for any text column."""
    lexicon = Lexicon(cues, "sentiment")
    sentiment_expr = judgements.sentiment_record("body", lexicon.hits("body"))
    result_expr = record(
        **{
            name: f"mood.{name}"
            for name in ("sentiment", "confidence", "emotional_indicators")
        },
        summary="concat_ws(', ', mood.sentiment, mood.emotional_indicators)",
    )
    return lexicon.function(
        "ai_skill_sentiment_analysis",
        "body string",
        let("mood", sentiment_expr, result_expr),
        "Sentiment, confidence, the emotional phrases found, and a one-line summary of these",
    )


def build_scoring_skill(cues: DataFrame, rubric: Rubric) -> SqlFunction:
    """Build the offline rubric scoring function for any transcript, chat or email."""
    lexicon = Lexicon(cues, "rubric", "violation")
    return lexicon.function(
        "ai_skill_qa_scorer",
        "body string",
        assessment_record(lexicon.hits("body"), rubric),
        "Criterion scores, overall score and compliance flags",
    )


def build_text_functions(
    cues: DataFrame,
    rubric: Rubric,
    similarity: text.Similarity = text.word_overlap,
    tagger: NameTagger | None = None,
) -> list[SqlFunction]:
    """Build all offline text functions: both skills, sentiment, classification, similarity, summary and masking.

    With a ``tagger``, masking also detects names that are not in the lexicon.
    """
    lexicon = Lexicon(cues, "topic", *(task for task, _ in CALL_LABELS.values()))
    label_hits = lexicon.hits("body")
    topic_phrases = f"{lexicon.hits('body', *TOPICAL_TASKS)}.phrase"
    return [
        build_sentiment_skill(cues),
        build_scoring_skill(cues, rubric),
        _SENTIMENT_LABEL_FUNCTION,
        lexicon.function(
            "ai_classify",
            "body string, labels array<string>",
            judgements.most_frequent_label_among(label_hits, "labels"),
            "The label whose cues are heard most; null if none is heard",
        ),
        SqlFunction(
            "ai_similarity",
            "one string, other string",
            similarity("one", "other"),
            "How alike two texts are, from 0 to 1",
        ),
        lexicon.function(
            "ai_summarize",
            f"body string, max_words int DEFAULT {SUMMARY_WORDS}",
            extract_key_sentences("body", topic_phrases, "max_words"),
            "The sentences that name a topic or have most in common with the rest",
        ),
        *_build_masking_functions(cues, tagger),
    ]


def _build_masking_functions(
    cues: DataFrame, tagger: NameTagger | None
) -> list[SqlFunction]:
    name_lexicon = Lexicon(tagger.names if tagger else cues, "person")
    parameters = "body string, kinds array<string>"
    comment = f"The text without these kinds of data: person, {', '.join(masking.IDENTIFIER_PATTERNS)}"
    if tagger is None:
        masked = masking.mask_pii_by_kind(
            "body", "kinds", name_lexicon.name_pattern("body")
        )
        return [name_lexicon.function("ai_mask", parameters, masked, comment)]
    features = extract_line_features("body", name_lexicon.hits("body"))
    bindings = {f"lines {LINE_FEATURES_SCHEMA}": "name_clues(body)"}
    names_masked = tagger.without_names("body", "lines")
    masked = "IF(array_contains(kinds, 'person'), mask_names(plain), plain)"
    return [
        name_lexicon.function(
            "name_clues", "body string", features, "What the tagger tells names by"
        ),
        SqlFunction(
            "mask_names",
            "body string",
            names_masked,
            "The text without people's names",
            bindings,
        ),
        SqlFunction(
            "ai_mask",
            parameters,
            masked,
            comment,
            {"plain string": masking.mask_pii_by_kind("body", "kinds")},
        ),
    ]


def build_claim_check_function(phrases: DataFrame) -> SqlFunction:
    """Build ``check_claims``, which checks a summary against its transcript like ``with_verbatim_findings``."""
    paraphrase_lexicon = faithfulness.build_paraphrase_lexicon(phrases)
    return paraphrase_lexicon.function(
        "check_claims",
        "summary string, transcript string",
        faithfulness.verbatim_findings(
            "summary", "transcript", paraphrase_lexicon.hits("summary")
        ),
        "Each claim of a summary, with the turn that supports it or else its unsupported words",
    )


def build_topic_function(spark: SparkSession, model: TopicModel) -> SqlFunction:
    """Build ``learned_topics``, which ranks a text's topics without a predefined topic list."""
    spark.udf.register("rank_learned_topics", model.ranking())
    ranked = f"rank_learned_topics({text.words('body')})"
    return SqlFunction(
        "learned_topics",
        "body string",
        ranked,
        "A text's topics with their shares, its intent first",
    )


def build_model_text_functions(model: Backend, rubric: Rubric) -> list[SqlFunction]:
    """Build model-backed equivalents of ``build_text_functions``. A failed or invalid reply yields nulls."""

    def build_function(
        name: str,
        parameters: str,
        prompt: prompts.Prompt,
        result_expr: str,
        comment: str,
        content: str = "body",
    ):
        reply = model.reply(prompt, content_id(content), content)
        return SqlFunction(
            name, parameters, result_expr, comment, {"reply string": reply}
        )

    def parse_reply(fields: dict[str, str]) -> str:
        return let("document", parse_json_object("reply"), record(**fields))

    return [
        build_function(
            "ai_skill_sentiment_analysis",
            "body string",
            prompts.DETAILED_SENTIMENT,
            parse_reply(replies.parse_sentiment_skill_fields("document")),
            "Sentiment, confidence, the emotional phrases found, and a one-line summary of these",
        ),
        build_function(
            "ai_skill_qa_scorer",
            "body string",
            prompts.assessment(rubric),
            parse_reply(replies.parse_scoring_skill_fields("document", AUDIO_CRITERIA)),
            "Criterion scores, overall score, compliance flags and notes",
        ),
        _SENTIMENT_LABEL_FUNCTION,
        build_function(
            "ai_classify",
            "body string, labels array<string>",
            prompts.classification_prompt("labels"),
            replies.parse_label_among("reply", "labels"),
            "The label that fits best",
        ),
        build_function(
            "ai_similarity",
            "one string, other string",
            prompts.SIMILARITY,
            replies.parse_fraction("reply"),
            "How alike two texts are in meaning, from 0 to 1",
            content=r"concat('First: ', one, '\n\nSecond: ', other)",
        ),
        build_function(
            "ai_summarize",
            f"body string, max_words int DEFAULT {SUMMARY_WORDS}",
            prompts.summary("max_words"),
            text.truncate_words("reply", "max_words"),
            "A summary",
        ),
        build_function(
            "ai_mask",
            "body string, kinds array<string>",
            prompts.redaction("kinds"),
            "reply",
            "The text without these kinds of data",
        ),
    ]


def build_lookup_function(recordings: Recordings) -> SqlFunction:
    """Build ``find_audio_file``, which resolves a request such as "speaker 12" to that speaker's latest recording."""
    file_columns = ("file_path", "filename", "file_size_bytes")
    latest_file_query = f"""(SELECT max(struct({", ".join(file_columns)}))
        FROM {_create_recordings_view(recordings, "latest_recording_per_speaker")}
        WHERE speaker_id = {paths.parse_requested_speaker("request")})"""
    outcome = files.lookup_outcome("number", "found.file_path")
    return SqlFunction(
        "find_audio_file",
        "request string",
        record(
            **outcome,
            speaker_id="number",
            **{name: f"found.{name}" for name in file_columns},
        ),
        "The newest recording of the speaker that a request names",
        {
            "number string": paths.parse_requested_speaker("request"),
            "found struct<file_path: string, filename: string, file_size_bytes: bigint>": latest_file_query,
        },
    )


def build_speech_functions(
    recordings: Recordings, speech_model: Backend
) -> list[SqlFunction]:
    """Build ``read_audio`` and ``transcribe_audio``, which take the path of a recording.

    For recordings from ``read_audio_folder`` or ``read_audio_table``, only the audio's URI is looked
    up, and the task then reads that file or row group directly. Other sources are filtered when the
    path is a constant, and sort-merge joined when it is a column.
    """
    files_view = _create_recordings_view(recordings, "all_files")
    content = f"(SELECT /*+ MERGE */ max(file_content) FROM {files_view} WHERE file_path = path)"
    for uri_column, reader in {"file_uri": file_reader, "row_uri": row_reader}.items():
        if isinstance(recordings, DataFrame) and uri_column in recordings.columns:
            recordings.sparkSession.udf.register(f"{files_view}_content", reader())
            content = f"{files_view}_content((SELECT max({uri_column}) FROM {files_view} WHERE file_path = path))"
    return [
        SqlFunction(
            "read_audio",
            "path string",
            content,
            "A recording's bytes; null if there is no such file",
        ),
        SqlFunction(
            "transcribe_audio",
            "path string",
            speech_model.reply(prompts.SPEECH, "path", "read_audio(path)"),
            "What is said in a recording; null if transcription fails",
        ),
    ]


def build_call_enrichment_function(model: Backend, rubric: Rubric) -> SqlFunction:
    """Build ``enrich_single_call``, which combines four model replies about a transcript."""
    task_prompts = enrichment.enrichment_prompts(rubric)
    documents = ", ".join(
        parse_json_object(f"answers.{task}_reply")
        for task in ("sentiment", "topics", "rubric")
    )
    fields = replies.parse_call_record_fields(
        "documents[0]", "documents[1]", "answers.category_reply", "documents[2]"
    )
    answers_ddl = f"answers struct<{', '.join(f'{prompt.reply_column}: string' for prompt in task_prompts)}>"
    return SqlFunction(
        "enrich_single_call",
        _TEXT_AND_PATH_PARAMS,
        let("documents", f"array({documents})", record(**fields)),
        "Sentiment, topics, category and rubric assessment of a transcript",
        {answers_ddl: model.replies(task_prompts, "path", "body")},
    )


def build_question_functions(model: Backend, rubric: Rubric) -> list[SqlFunction]:
    """Build one function per enrichment prompt, with the same fields and defaults as the stored assessments."""
    parser_args = ("document", "document", "NULL", "document")
    fields = replies.parse_assessment_fields(
        *parser_args
    ) | replies.parse_call_record_fields(*parser_args)
    assessment_fields = (
        "rubric_score",
        "rubric_assessment",
        "criterion_scores",
        "compliance_flags",
        "coaching_notes",
    )
    function_specs = {
        "analyze_call_sentiment": (
            prompts.SENTIMENT,
            ("sentiment", "sentiment_confidence"),
        ),
        "extract_topics_and_intent": (
            prompts.TOPICS,
            ("topics", "intent", "improvement_areas"),
        ),
        "assess_rubric": (
            prompts.assessment(rubric),
            (*assessment_fields, "requires_human_review"),
        ),
    }
    category = f"coalesce({model.reply(prompts.CATEGORY, 'path', 'body')}, 'Other')"
    functions = [
        SqlFunction(
            "classify_call_category",
            _TEXT_AND_PATH_PARAMS,
            category,
            "What a call is about",
        )
    ]
    for name, (prompt, output_fields) in function_specs.items():
        result_expr = let(
            "document",
            parse_json_object("reply"),
            record(**{field: fields[field] for field in output_fields}),
        )
        bindings = {"reply string": model.reply(prompt, "path", "body")}
        functions.append(
            SqlFunction(
                name,
                _TEXT_AND_PATH_PARAMS,
                result_expr,
                f"A transcript's {', '.join(output_fields)}",
                bindings,
            )
        )
    return functions


def build_audio_functions(
    recordings: Recordings, speech_model: Backend, model: Backend, rubric: Rubric
) -> list[SqlFunction]:
    """Build all functions that find, read, transcribe and assess recordings.

    ``read_all_audio_base64`` and ``transcribe_all_audio`` process the audio as it is scanned,
    which is faster than per-path lookups when there are many files.
    """
    wav_view = _create_recordings_view(recordings, "wav_files")
    base64_query = f"SELECT file_path, {wav.encode_base64('file_content')} AS audio_base64 FROM {wav_view}"
    transcription_expr = speech_model.reply(prompts.SPEECH, "file_path", "file_content")
    transcription_query = (
        f"SELECT file_path, {transcription_expr} AS transcription FROM {wav_view}"
    )
    return [
        build_lookup_function(recordings),
        *build_speech_functions(recordings, speech_model),
        build_call_enrichment_function(model, rubric),
        *build_question_functions(model, rubric),
        _build_table_function(
            "find_all_audio_files",
            f"TABLE {_create_recordings_view(recordings, 'manifest')}",
            "All WAV files",
        ),
        _build_table_function(
            "read_all_audio_base64", base64_query, "Every WAV file as base64"
        ),
        _build_table_function(
            "transcribe_all_audio",
            transcription_query,
            "What is said in every WAV file",
        ),
        SqlFunction(
            "read_audio_base64",
            "path string",
            wav.encode_base64("read_audio(path)"),
            "A recording as base64",
        ),
        SqlFunction(
            "transcribe_with_metadata",
            "path string",
            record(**transcription.transcript_metadata("path", "body")),
            "A recording's transcript with its speaker, word count and length class",
            {"body string": "transcribe_audio(path)"},
        ),
    ]


def build_flow_functions(
    namespace: Namespace, recordings: Recordings
) -> list[SqlFunction]:
    """Build the table functions that report the audio pipeline's current backlog, and helpers that need no model."""
    silver = namespace.sql_name(SILVER)
    gold = namespace.sql_name(GOLD)
    wav_view = _create_recordings_view(recordings, "wav_files")
    transcription_status_query = backlog.TRANSCRIPTION_STATUS_SQL.format(
        files=wav_view, silver=silver
    )
    enrichment_status_query = backlog.ENRICHMENT_STATUS_SQL.format(
        silver=silver, gold=gold
    )
    return [
        _build_table_function(
            "transcription_status",
            transcription_status_query,
            "What awaits transcription",
        ),
        _build_table_function(
            "enrichment_status", enrichment_status_query, "What awaits assessment"
        ),
        SqlFunction(
            "agent_from_filename",
            "name string",
            paths.agent_id("name"),
            "The agent a file is named after",
        ),
        SqlFunction(
            "wav_duration",
            "content binary",
            wav.duration_seconds("content"),
            "The seconds a header declares",
        ),
    ]


def build_query_function(model: HostedBackend) -> SqlFunction:
    """Build ``ai_query``, which sends arbitrary text to a hosted model."""
    body = model.reply(prompts.Prompt("query", ""), "''", "request")
    return SqlFunction(
        "ai_query",
        "request string",
        body,
        "The model's reply; null if the request fails",
    )
