"""Catalogue incoming audio files and process them through the bronze, silver and gold layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from convoqa.functions.expressions import aliased_columns
from convoqa.models.backends import Backend
from convoqa.operators.recordings import filter_unprocessed, wav_files
from convoqa.operators.relational import union_all
from convoqa.plans import audio_flow
from convoqa.session import materialize
from convoqa.sources.folder import UNLIMITED_FILE_AGE, DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import AUDIO_FILES, BRONZE, GOLD, SILVER
from convoqa.streaming.runner import process_available_batches, append_available_rows

# Columns shown in the progress report for the rows that the stream added to each layer.
_PROGRESS_COLUMNS = {
    BRONZE: ("call_duration_seconds",),
    SILVER: (),
    GOLD: ("overall_qa_score", "sentiment", "call_category", "requires_human_review"),
}


def ingest_recordings(namespace: Namespace, recordings: DataFrame) -> DataFrame:
    """Add each non-empty WAV file of a stream to the catalogue once, without loading its audio."""
    new_files = (
        wav_files(recordings)
        .filter("file_size_bytes > 0")
        .selectExpr("*", "current_timestamp() AS ingested_at")
    )
    return append_available_rows(
        new_files.selectExpr(*AUDIO_FILES.columns), namespace, AUDIO_FILES
    )


def process_recordings_to_gold(
    namespace: Namespace,
    recordings_stream: DataFrame,
    read_recordings: Callable[[], DataFrame],
    speech_model: Backend,
    model: Backend,
    catalogue_files_per_batch: int = 100,
) -> DataFrame:
    """Catalogue the files in ``recordings_stream``, register, transcribe and assess them, and return the catalogue.

    The catalogue table is the streaming source for the later stages. It contains no audio, so that
    comes from ``read_recordings``, a batch read of the same table or folder. Each stage is
    idempotent and adds only the rows missing from its layer, so replaying a batch after a failure
    creates no duplicates.
    """
    catalogue = ingest_recordings(namespace, recordings_stream)
    recordings = read_recordings()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        file_paths = materialize(batch.select("file_path"))
        audio_flow.ingest_call_metadata(namespace, recordings, only=file_paths)
        audio_flow.transcribe_pending(
            namespace, speech_model.about(file_paths), recordings, only=file_paths
        )
        audio_flow.enrich_pending(namespace, model.about(file_paths), only=file_paths)

    reader = namespace.spark.readStream.options(
        maxFilesPerTrigger=catalogue_files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    process_available_batches(
        reader.table(namespace.sql_name(AUDIO_FILES)), namespace, GOLD, process_batch
    )
    return catalogue


def get_progress_since(namespace: Namespace, snapshot: DataFolder) -> DataFrame:
    """Return each catalogued file's ``layer_reached`` and what was added to each layer since ``snapshot``."""
    progress_dfs = [
        namespace.read(AUDIO_FILES).selectExpr("file_path", "true AS catalogued")
    ]
    agg_exprs = {"layer_reached": "max_by(layer, depth)"}
    for depth, (table, columns) in enumerate(_PROGRESS_COLUMNS.items()):
        layer_df = namespace.read(table)
        progress_dfs.append(
            layer_df.selectExpr(
                "file_path", f"'{table.layer}' AS layer", f"{depth} AS depth"
            )
        )
        progress_dfs.append(
            snapshot.read(table).selectExpr("file_path", f"{depth} AS earlier_depth")
        )
        progress_dfs.append(
            filter_unprocessed(layer_df, snapshot.read(table)).select(
                "file_path", *columns
            )
        )
        agg_exprs[f"{table.layer}_added"] = (
            f"count_if(depth = {depth}) - count_if(earlier_depth = {depth})"
        )
    agg_exprs |= {
        name: f"max({name})"
        for columns in _PROGRESS_COLUMNS.values()
        for name in columns
    }
    per_file = (
        union_all(progress_dfs)
        .groupBy("file_path")
        .agg(*aliased_columns(**agg_exprs, catalogued="any(catalogued)"))
    )
    return per_file.filter("catalogued").drop("catalogued")
