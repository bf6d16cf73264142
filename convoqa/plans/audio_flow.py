"""Audio pipeline: from files to bronze metadata, silver transcripts, gold assessments and a search index.

Every stage is incremental and finds its pending work by comparing stored tables. Pass ``only``,
a DataFrame with a ``file_path`` column, to restrict a stage to those files.
"""

import logging

from pyspark.sql import DataFrame

from convoqa import sql_functions
from convoqa.functions.expressions import aliased_columns
from convoqa.models.backends import Backend, NullBackend
from convoqa.models.defaults import default_rubrics
from convoqa.models.embedding import Embedder, hashed_embedding
from convoqa.models.rubric import Rubric
from convoqa.operators import enrichment, reports, transcription
from convoqa.operators import recordings as files
from convoqa.operators.relational import filter_by_keys, combine_single_rows, skew_join
from convoqa.plans.indexing import sync_index
from convoqa.plans.text_learning import assign_new_topics
from convoqa.session import materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    BRONZE,
    GOLD,
    RECORDINGS,
    RUBRIC,
    SEARCH_INDEX,
    SILVER,
    TRANSCRIPTION_LOG,
    UNREADABLE_FILES,
)

log = logging.getLogger(__name__)

FLOW_TABLES = (RUBRIC, BRONZE, SILVER, GOLD)


def set_up(
    namespace: Namespace,
    rubrics: DataFrame | None = None,
    recordings: DataFrame | None = None,
    speech: Backend | None = None,
    model: Backend | None = None,
) -> None:
    """Create any missing pipeline tables, seed the rubric if it is empty, and register the SQL functions."""
    for table in FLOW_TABLES:
        namespace.create(table)
    seed_rubric(namespace, rubrics)
    register_functions(namespace, recordings, speech, model)


def register_functions(
    namespace: Namespace,
    recordings: DataFrame | None = None,
    speech: Backend | None = None,
    model: Backend | None = None,
) -> None:
    """Register all ``sql_functions.AUDIO_FLOW_FUNCTIONS`` in the namespace's Spark session.

    The functions are session-scoped, so call this again in each new session. Without ``recordings``
    they find no files, and without a model they return nulls and defaults.
    """
    spark = namespace.spark
    recordings = (
        spark.createDataFrame([], RECORDINGS.schema)
        if recordings is None
        else recordings
    )
    rubric = Rubric.load(namespace.read(RUBRIC), "audio")
    functions = sql_functions.build_audio_functions(
        recordings, speech or NullBackend(), model or NullBackend(), rubric
    )
    for table in (SILVER, GOLD):
        namespace.create(table)
    sql_functions.register(
        spark, [*functions, *sql_functions.build_flow_functions(namespace, recordings)]
    )
    if missing := sql_functions.list_missing_functions(spark):
        log.warning("These SQL functions are not registered: %s.", ", ".join(missing))


def seed_rubric(namespace: Namespace, rubrics: DataFrame | None = None) -> None:
    """Seed the rubric table, if it is empty, with the audio criteria from ``rubrics`` or the defaults."""
    if namespace.read(RUBRIC).isEmpty():
        source_rubrics = (
            default_rubrics(namespace.spark) if rubrics is None else rubrics
        )
        namespace.append(RUBRIC, source_rubrics.filter("rubric_set = 'audio'"))


def ingest_call_metadata(
    namespace: Namespace, recordings: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Append metadata for WAV files that are not yet in bronze, and return the new rows."""
    new_rows = materialize(
        files.build_new_call_metadata(recordings, namespace.read(BRONZE), only)
    )
    namespace.append(BRONZE, new_rows)
    return new_rows


def backfill_durations(namespace: Namespace, recordings: DataFrame) -> DataFrame:
    """Backfill null durations in bronze from the audio headers, and return all bronze rows with an ``outcome``.

    Only month partitions with a resolved row are rewritten. An unreadable file is retried only after it changes.
    """
    missing_durations = namespace.read(BRONZE).filter("call_duration_seconds IS NULL")
    file_listing = files.all_files(recordings).select(*UNREADABLE_FILES.columns)
    known_unreadable = file_listing.join(
        namespace.read(UNREADABLE_FILES), UNREADABLE_FILES.columns
    )
    measured = materialize(
        files.measure(
            files.filter_unprocessed(missing_durations, known_unreadable), recordings
        )
    )
    backfilled = materialize(files.backfill_durations(missing_durations, measured))
    namespace.append(UNREADABLE_FILES, measured.filter("call_duration_seconds IS NULL"))
    resolved = backfilled.filter("outcome = 'resolved'")
    namespace.amend(
        BRONZE,
        resolved,
        lambda df: files.backfill_durations(df, measured).drop("outcome"),
    )
    outcome_counts = backfilled.selectExpr(
        "count_if(outcome = 'resolved')", "count_if(outcome = 'unresolved')"
    )
    log.info(
        "Resolved %d missing durations; %d remain unresolved.", *outcome_counts.first()
    )
    merged = skew_join(
        namespace.read(BRONZE),
        backfilled.select("call_id", "outcome"),
        "call_id",
        "left",
    )
    return merged.fillna({"outcome": "kept"})


def transcribe_pending(
    namespace: Namespace,
    speech: Backend,
    recordings: DataFrame | None = None,
    limit: int | None = None,
    max_attempts: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Transcribe up to ``limit`` bronze files that are not yet in silver, and return the new silver rows.

    Every attempt is logged. A failed file stays pending but is queued behind files with fewer attempts,
    so it cannot block the backlog. Set ``max_attempts`` to cap the attempts per file.
    """
    return _transcribe_batch(namespace, speech, recordings, limit, max_attempts, only)[
        0
    ]


def transcribe_backlog(
    namespace: Namespace,
    speech: Backend,
    limit: int,
    recordings: DataFrame | None = None,
    max_attempts: int = 1,
) -> DataFrame:
    """Transcribe in batches until only files that have reached ``max_attempts`` remain, and return the attempt log."""
    while _transcribe_batch(namespace, speech, recordings, limit, max_attempts, None)[
        1
    ]:
        pass
    return namespace.read(TRANSCRIPTION_LOG)


def _transcribe_batch(
    namespace: Namespace,
    speech: Backend,
    recordings: DataFrame | None,
    limit: int | None,
    max_attempts: int | None,
    only: DataFrame | None,
) -> tuple[DataFrame, int]:
    """Transcribe one batch, and return the new silver rows and the number of files attempted."""
    bronze, silver = (
        _filter_to_files(namespace.read(table), only) for table in (BRONZE, SILVER)
    )
    attempts = namespace.read(TRANSCRIPTION_LOG)
    failures = _filter_to_files(attempts.filter("outcome != 'transcribed'"), only)
    failure_counts = failures.groupBy("file_path").agg(
        *aliased_columns(rejections="count(*)")
    )
    pending = skew_join(
        files.filter_unprocessed(bronze, silver), failure_counts, "file_path", "left"
    ).fillna({"rejections": 0})
    if max_attempts is not None:
        pending = pending.filter(f"rejections < {max_attempts}")
    batch = materialize(transcription.next_batch(pending, limit, setbacks="rejections"))
    batch_size = batch.count()
    if not batch_size:
        return silver.limit(0), 0

    results = transcription.transcribe_files(batch, recordings, speech)
    new_rows = transcription.silver_rows(bronze, results)
    namespace.append(SILVER, new_rows)
    run_number = (
        attempts.selectExpr("coalesce(max(run_number), 0) + 1")
        .scalar()
        .alias("run_number")
    )
    log_entries = results.join(batch, "file_path").select(
        "*", run_number, *aliased_columns(attempt="int(setbacks + 1)")
    )
    namespace.append(TRANSCRIPTION_LOG, log_entries)
    log.info("Sent %d files to be transcribed.", batch_size)
    return new_rows, batch_size


def _filter_to_files(rows: DataFrame, only: DataFrame | None) -> DataFrame:
    return rows if only is None else filter_by_keys(rows, only.select("file_path"))


def enrich_pending(
    namespace: Namespace,
    model: Backend,
    limit: int | None = None,
    keep_unreadable: bool = True,
    only: DataFrame | None = None,
) -> DataFrame:
    """Assess the transcripts of up to ``limit`` files that are not yet in gold, and return the new rows.

    A transcript whose rubric reply is missing or unparseable is stored with scores of 0, which lowers
    every average. If ``keep_unreadable`` is false, it stays pending for the next run instead.
    """
    pending = enrichment.pending_enrichment(
        *(_filter_to_files(namespace.read(table), only) for table in (SILVER, GOLD))
    )
    if limit is not None:
        pending = filter_by_keys(
            pending, transcription.next_batch(pending, limit).select("file_path")
        )
    rubric = Rubric.load(namespace.read(RUBRIC), "audio")
    new_rows = materialize(
        enrichment.assess_transcripts(
            materialize(pending), namespace.read(BRONZE), rubric, model
        )
    )
    if not keep_unreadable:
        new_rows = new_rows.filter("parse_ok")
    namespace.append(GOLD, new_rows)
    return new_rows


def run_audio_flow(
    namespace: Namespace,
    recordings: DataFrame,
    speech: Backend,
    model: Backend,
    embed: Embedder = hashed_embedding,
    limit: int | None = None,
    max_attempts: int | None = None,
) -> DataFrame:
    """Incrementally update every layer of a namespace initialized by ``set_up``, and return its ``flow_summary``.

    The pipeline treats gold as append-only. Call ``sync_index`` after modifying gold rows outside the pipeline.
    """
    ingest_call_metadata(namespace, recordings)
    backfill_durations(namespace, recordings)
    transcribe_pending(namespace, speech, recordings, limit, max_attempts)
    enrich_pending(namespace, model, limit)
    assign_new_topics(namespace, namespace.read(SILVER))
    sync_index(namespace, namespace.read(GOLD), embed, find_edits=False)
    return flow_summary(namespace)


def flow_summary(namespace: Namespace) -> DataFrame:
    """Return a single row with each layer's row count and a spot check of the assessments."""
    bronze = namespace.read(BRONZE)
    gold = namespace.read(GOLD)
    return combine_single_rows(
        bronze.agg(
            *aliased_columns(
                bronze_rows="count(*)",
                null_durations="count_if(call_duration_seconds IS NULL)",
            )
        ),
        namespace.read(SILVER).agg(*aliased_columns(silver_rows="count(*)")),
        gold.agg(*aliased_columns(gold_rows="count(*)")),
        namespace.read_if_any(SEARCH_INDEX).agg(
            *aliased_columns(indexed_rows="count(*)")
        ),
        reports.spot_check(gold),
    )
