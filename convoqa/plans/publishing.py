"""Publish the SQL functions to the catalog, for analysts and tools that do not run Python.

A published function is plain SQL over tables and views. It cannot call a hosted model, so its results
come from cue phrases or a reply log, and its transcripts are those that the flow has already stored.
"""

from pyspark.sql import DataFrame

from convoqa import sql_functions
from convoqa.functions import paths
from convoqa.models import prompts
from convoqa.models.backends import Backend, ReplayBackend
from convoqa.models.rubric import Rubric
from convoqa.operators import recordings as files
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import GOLD, RECORDING_MANIFEST, SILVER, SPEAKER_RECORDINGS


def publish_audio_functions(
    namespace: Namespace,
    recordings_query: str,
    model: Backend,
    rubric: Rubric,
    speech: Backend | None = None,
) -> None:
    """Publish all of the audio flow's SQL functions over the result of ``recordings_query``.

    Audio, transcripts and backlogs are always current. The file manifest and each speaker's latest recording
    are materialized here to avoid recomputing them on every call; republish to pick up new files.
    """
    for table in (SILVER, GOLD):
        namespace.create(table)
    namespace.overwrite(
        RECORDING_MANIFEST, files.manifest(namespace.spark.sql(recordings_query))
    )
    namespace.overwrite(
        SPEAKER_RECORDINGS,
        files.latest_recording_per_speaker(namespace.spark.sql(recordings_query)),
    )
    all_files = namespace.create_view(
        "recorded_files",
        f"SELECT {', '.join(files.FILE_COLUMNS)} FROM ({recordings_query})",
    )
    wav_files = namespace.create_view(
        "wav_files", f"SELECT * FROM {all_files} WHERE {paths.is_wav('file_path')}"
    )
    table_names = map(namespace.sql_name, (RECORDING_MANIFEST, SPEAKER_RECORDINGS))
    views = sql_functions.RecordingViews(all_files, wav_files, *table_names)
    functions = sql_functions.build_audio_functions(
        views, speech or _create_transcript_backend(namespace), model, rubric
    )
    sql_functions.publish(
        namespace, [*functions, *sql_functions.build_flow_functions(namespace, views)]
    )


def create_replay_backend(namespace: Namespace, log_query: str) -> ReplayBackend:
    """Create a replay backend for published functions from ``log_query``, which must have the ``model_replies`` schema."""
    return ReplayBackend.of_view(
        namespace.spark, namespace.create_view("logged_replies", log_query)
    )


def list_published_functions(namespace: Namespace) -> DataFrame:
    """List the fully qualified name of each published ``function``, excluding the internal ``finish_*`` helpers."""
    user_functions = namespace.spark.sql(f"SHOW USER FUNCTIONS IN {namespace.name}")
    return user_functions.filter(
        f"function RLIKE '(?i)[.]{namespace.name}[.](?!finish_)'"
    )


def _create_transcript_backend(namespace: Namespace) -> ReplayBackend:
    log_query = f"""SELECT xxhash64(transcription) AS reply_id, file_path AS subject_id, '{prompts.SPEECH.task}' AS task,
            transcribed_at AS replied_at, transcription AS reply
        FROM {namespace.sql_name(SILVER)}"""
    return ReplayBackend.of_view(
        namespace.spark, namespace.create_view("stored_transcripts", log_query)
    )
