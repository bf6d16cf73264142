"""Queries that catalogue, transcribe and enrich recordings."""

import math

from pyspark.sql import DataFrame, SparkSession

from convoqa import sql_functions
from convoqa.functions.expressions import string_literals, aliased_columns
from convoqa.functions.text import word_count
from convoqa.models import sign_speech
from convoqa.models.backends import Backend, HostedBackend
from convoqa.operators import backlog, enrichment, profiles, recordings, transcription
from convoqa.operators.relational import unpivot_expr, union_all
from convoqa.plans import audio_flow, publishing
from convoqa.queries.inputs import QueryInputs
from convoqa.session import new_scratch_path, is_large
from convoqa.sources.audio_files import read_audio_table
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    BRONZE,
    GOLD,
    RECORDINGS,
    REPLY_LOG,
    RUBRIC,
    SILVER,
    COMPLETE_RECORDINGS,
)
from convoqa.vocabulary import AUDIO_CATEGORIES


def audio_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental audio flow from file ingestion to search indexing, and return a one-row summary."""
    inputs = QueryInputs(spark, data_dir)
    backend = inputs.logged_models()
    namespace = inputs.working_copy(*audio_flow.FLOW_TABLES)
    return audio_flow.run_audio_flow(
        namespace, inputs.read(RECORDINGS), speech=backend, model=backend
    )


def ingest_call_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest metadata for new audio files and return the rows appended to bronze."""
    inputs = QueryInputs(spark, data_dir)
    return audio_flow.ingest_call_metadata(
        inputs.working_copy(BRONZE), inputs.read(RECORDINGS)
    )


def backfill_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze with missing durations backfilled from the audio headers."""
    inputs = QueryInputs(spark, data_dir)
    merged = audio_flow.backfill_durations(
        inputs.working_copy(BRONZE), inputs.read(RECORDINGS)
    )
    return merged.select(
        "call_id",
        "file_path",
        "agent_id",
        "queue_type",
        "call_duration_seconds",
        "outcome",
    )


def transcribe_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe the bronze files that have no transcript and return the rows appended to silver."""
    inputs = QueryInputs(spark, data_dir)
    return audio_flow.transcribe_pending(
        inputs.working_copy(BRONZE, SILVER), inputs.logged_models()
    )


def transcribe_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the transcription backlog in three batches and return each file's run number and outcome."""
    inputs = QueryInputs(spark, data_dir)
    pending = (
        recordings.filter_unprocessed(inputs.read(BRONZE), inputs.read(SILVER))
        .select("file_path")
        .distinct()
    )
    batch_size = math.ceil(pending.count() / 3)
    attempts = audio_flow.transcribe_backlog(
        inputs.working_copy(BRONZE, SILVER), inputs.logged_models(), batch_size
    )
    return attempts.select("file_path", "filename", "run_number", "outcome")


def enrich_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the pending transcripts and return the rows appended to gold."""
    inputs = QueryInputs(spark, data_dir)
    return audio_flow.enrich_pending(
        inputs.working_copy(*audio_flow.FLOW_TABLES), inputs.logged_models()
    )


def enrich_single_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine-field enrichment record for every transcript in the reply log."""
    replies = (
        QueryInputs(spark, data_dir)
        .logged_models()
        .latest_replies(enrichment.ENRICHMENT_TASKS)
    )
    return enrichment.call_records(replies.withColumnRenamed("subject_id", "file_path"))


def layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files pending transcription and the transcripts pending enrichment."""
    inputs = QueryInputs(spark, data_dir)
    return backlog.layer_status(
        inputs.read(RECORDINGS), inputs.read(SILVER), inputs.read(GOLD)
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of bronze, silver and gold."""
    inputs = QueryInputs(spark, data_dir)
    return profiles.layer_counts(
        {table.layer: inputs.read(table) for table in (BRONZE, SILVER, GOLD)}
    )


def find_all_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of all WAV files, with the total file count."""
    return recordings.manifest(QueryInputs(spark, data_dir).read(RECORDINGS))


def wav_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's duration in seconds, computed from its header only."""
    return recordings.with_duration(
        QueryInputs(spark, data_dir)
        .read(RECORDINGS)
        .select("source_path", "file_content")
    )


def read_audio_base64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base64-encoded audio of every catalogued file."""
    inputs = QueryInputs(spark, data_dir)
    return recordings.audio_base64(inputs.read(BRONZE), inputs.read(RECORDINGS))


def find_audio_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each saved speaker request to that speaker's latest recording."""
    inputs = QueryInputs(spark, data_dir)
    return recordings.find_audio_files(
        inputs.requests("speaker"), inputs.read(RECORDINGS)
    )


def transcribe_audio(
    spark: SparkSession, data_dir: str, speech: Backend | None = None
) -> DataFrame:
    """Return each recording's transcript or failure reason, using the stub speech model by default."""
    speech = speech or HostedBackend(
        spark, sign_speech.connect, "sign speech", concurrency=1
    )
    return transcription.transcribe_audio(
        QueryInputs(spark, data_dir).read(COMPLETE_RECORDINGS), speech
    )


def transcribe_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each WAV file's transcript with its speaker, word count and length category. Nothing is persisted."""
    inputs = QueryInputs(spark, data_dir)
    return transcription.transcribe_with_metadata(
        inputs.read(RECORDINGS), inputs.logged_models()
    )


def analyze_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, transcribe and enrich each requested speaker's recording by chaining SQL functions."""
    inputs = QueryInputs(spark, data_dir)
    backend = inputs.logged_models()
    audio_files = read_audio_table(inputs)
    sql_functions.register(spark, [sql_functions.build_lookup_function(audio_files)])
    sql_functions.register(
        spark, sql_functions.build_speech_functions(audio_files, backend)
    )
    sql_functions.register(
        spark,
        [sql_functions.build_call_enrichment_function(backend, inputs.rubric("audio"))],
    )
    return _analyze_requested_speakers(inputs)


def analyze_speaker_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``analyze_speaker``, but from a new session that uses catalog functions instead of registering its own."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    output_path = new_scratch_path(spark, "answers")
    backend = publishing.create_replay_backend(namespace, inputs.query(REPLY_LOG))
    publishing.publish_audio_functions(
        namespace,
        inputs.query(RECORDINGS),
        backend,
        inputs.rubric("audio"),
        speech=backend,
    )

    client_session = spark.newSession()
    client_session.sql(f"USE {namespace.name}")
    _analyze_requested_speakers(QueryInputs(client_session, data_dir)).write.parquet(
        output_path
    )
    return spark.read.parquet(output_path)


def _analyze_requested_speakers(inputs: QueryInputs) -> DataFrame:
    analyzed = inputs.spark.sql(
        """WITH found AS (SELECT request_id, find_audio_file(request_text) AS file FROM {requests}),
            heard AS (SELECT *, transcribe_audio(file.file_path) AS transcription FROM found)
        SELECT *, enrich_single_call(transcription, file.file_path) AS call FROM heard""",
        requests=inputs.requests("speaker"),
    )
    enrichment_fields = ("sentiment", "intent", "call_category", "rubric_score")
    return analyzed.selectExpr(
        "request_id",
        """CASE WHEN file.status != 'found' THEN file.status
            WHEN transcription IS NULL THEN 'transcription_failed' ELSE 'success' END AS status""",
        "file.file_path",
        "transcription",
        f"{word_count('transcription')} AS word_count",
        *(
            f"IF(transcription IS NULL, NULL, call.{name}) AS {name}"
            for name in enrichment_fields
        ),
    )


def sql_function_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the audio flow, then call each of its twelve SQL functions on the stored data from a new session."""
    inputs = QueryInputs(spark, data_dir)
    output_path = new_scratch_path(spark, "answers")
    namespace = inputs.working_copy(SILVER, GOLD)
    backend = inputs.logged_models()
    audio_flow.set_up(
        namespace, inputs.read(RUBRIC), read_audio_table(inputs), backend, backend
    )

    client_inputs = QueryInputs(spark.newSession(), data_dir)
    client_namespace = Namespace(client_inputs.spark, namespace.location)
    backend = client_inputs.logged_models()
    audio_flow.register_functions(
        client_namespace, read_audio_table(client_inputs), backend, backend
    )
    _evaluate_sql_functions(client_inputs).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _evaluate_sql_functions(inputs: QueryInputs) -> DataFrame:
    """Return one field of each function's result for every request, file or transcript that it applies to."""

    def evaluate(df: DataFrame, subject_expr: str, **function_exprs: str) -> DataFrame:
        results = df.select(
            *aliased_columns(subject=f"string({subject_expr})", **function_exprs)
        )
        unpivot = unpivot_expr(
            "function_name",
            {name: {"answer": f"string({name})"} for name in function_exprs},
        )
        return results.selectExpr("subject", unpivot).select(
            "function_name", "subject", "answer"
        )

    sql = inputs.spark.sql
    transcripts = sql(
        "SELECT file_path AS wav, transcribe_audio(file_path) AS words FROM find_all_audio_files()"
    )
    encoded_audio = sql(
        "SELECT file_path, read_audio_base64(file_path) AS audio_base64 FROM find_all_audio_files()"
    )
    if is_large(inputs.read(RECORDINGS)):
        encoded_audio = sql("FROM read_all_audio_base64()")
    file_count_df = sql(
        "SELECT coalesce(max(total_files), 0) AS total_files FROM find_all_audio_files()"
    )
    transcription_backlog = sql("FROM process_all_audio_to_silver()")
    enrichment_backlog = sql("FROM enrich_silver_to_gold()")
    return union_all(
        [
            evaluate(
                inputs.requests("speaker"),
                "request_id",
                find_audio_file="find_audio_file(request_text).file_path",
            ),
            evaluate(
                transcripts,
                "wav",
                transcribe_audio="words",
                transcribe_and_save_to_silver="transcribe_and_save_to_silver(wav).word_count",
            ),
            evaluate(encoded_audio, "file_path", read_audio_base64="audio_base64"),
            evaluate(
                transcripts.filter("words IS NOT NULL"),
                "wav",
                classify_call_category="classify_call_category(words, wav)",
                analyze_call_sentiment="analyze_call_sentiment(words, wav).sentiment",
                extract_topics_and_intent="extract_topics_and_intent(words, wav).intent",
                assess_rubric_rag="assess_rubric_rag(words, wav).rubric_score",
                enrich_single_call="enrich_single_call(words, wav).rubric_assessment",
            ),
            evaluate(file_count_df, "'all'", find_all_audio_files="total_files"),
            evaluate(
                transcription_backlog,
                "'all'",
                process_all_audio_to_silver="pending_transcription",
            ),
            evaluate(
                enrichment_backlog, "'all'", enrich_silver_to_gold="pending_enrichment"
            ),
        ]
    )


def model_text_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transcript's sentiment, score and category, computed by model-backed SQL functions."""
    inputs = QueryInputs(spark, data_dir)
    backend = inputs.logged_models().by_content(
        inputs.read(SILVER), "file_path", "transcription"
    )
    sql_functions.register(
        spark, sql_functions.build_model_text_functions(backend, inputs.rubric("audio"))
    )
    return spark.sql(
        f"""SELECT call_id, file_path, mood.sentiment, mood.confidence, grade.overall_score,
            grade.requires_human_review, call_category
        FROM (SELECT *, ai_skill_sentiment_analysis(transcription) AS mood, ai_skill_qa_scorer(transcription) AS grade,
            ai_classify(transcription, array({string_literals(AUDIO_CATEGORIES)})) AS call_category FROM {{texts}})""",
        texts=inputs.read(SILVER),
    )
