"""Operators for listing, looking up, registering and reading audio files.

Audio is large, so ``file_content`` is selected only when needed and processed in the stage that reads it.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, substring

from convoqa.functions import paths, wav
from convoqa.functions.expressions import string_literals, aliased_columns
from convoqa.operators.relational import (
    collect_at_most,
    first_per_key,
    iter_key_batches,
    filter_by_keys,
    skew_join,
    union_all,
)
from convoqa.session import is_large
from convoqa.sources.audio_files import file_reader
from convoqa.sources.tables import BRONZE

# Maximum number of file paths to push down to a scan as an IN predicate.
MAX_LISTED_FILES = 5000

FILE_COLUMNS = (
    f"{paths.filename('source_path')} AS filename",
    f"{paths.strip_file_scheme('source_path')} AS file_path",
    "file_size_bytes",
    "modified_time",
    "* EXCEPT (source_path, file_size_bytes, modified_time)",
)


def all_files(recordings: DataFrame) -> DataFrame:
    """Replace ``source_path`` with the ``filename`` and ``file_path`` keys used by all other tables."""
    return recordings.selectExpr(*FILE_COLUMNS)


def wav_files(recordings: DataFrame) -> DataFrame:
    """Return the rows of ``all_files`` that have a WAV file extension."""
    return all_files(recordings.filter(paths.is_wav("source_path")))


def manifest(recordings: DataFrame) -> DataFrame:
    """List the WAV files without their audio content, adding a ``total_files`` count to each row."""
    files = wav_files(recordings).drop("file_content", "file_uri", "row_uri")
    return files.withColumn("total_files", files.selectExpr("count(*)").scalar())


def with_duration(files: DataFrame) -> DataFrame:
    """Replace ``file_content`` with ``call_duration_seconds``, parsed from the WAV header."""
    duration_expr = f"{wav.duration_seconds('file_content')} AS call_duration_seconds"
    return files.selectExpr("* EXCEPT (file_content)", duration_expr)


def audio_base64(requested_files: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return each distinct requested ``file_path`` with its base64-encoded audio, or null if the file is missing."""
    encoded = all_files(select_recordings(requested_files, recordings)).selectExpr(
        "file_path", f"{wav.encode_base64('file_content')} AS audio_base64"
    )
    return union_all(
        [
            encoded,
            filter_unprocessed(
                requested_files.select("file_path").distinct(), all_files(recordings)
            ),
        ]
    )


def latest_recording_per_speaker(recordings: DataFrame) -> DataFrame:
    """Return the latest WAV file for each ``speaker_id`` extracted from the file names."""
    speaker_files = wav_files(recordings).selectExpr(
        f"explode({paths.extract_speaker_numbers('filename')}) AS speaker_id",
        "file_path",
        "filename",
        "file_size_bytes",
        "modified_time",
    )
    return first_per_key(
        speaker_files, ["speaker_id"], ["-unix_micros(modified_time)", "file_path"]
    ).drop("modified_time")


def lookup_outcome(speaker_id: str, file_path: str) -> dict[str, str]:
    """Build the ``status`` and ``message`` expressions for a recording lookup. The message is null on success."""
    return {
        "status": f"""CASE WHEN {speaker_id} IS NULL THEN 'error'
            WHEN {file_path} IS NULL THEN 'not_found' ELSE 'found' END""",
        "message": f"""CASE WHEN {speaker_id} IS NULL THEN 'The request names no speaker number.'
            WHEN {file_path} IS NULL THEN concat('There is no recording of speaker ', {speaker_id}, '.') END""",
    }


def find_audio_files(requests: DataFrame, recordings: DataFrame) -> DataFrame:
    """Resolve each free-text request, such as "speaker 12", to that speaker's latest recording."""
    parsed_requests = requests.selectExpr(
        "request_id", f"{paths.parse_requested_speaker('request_text')} AS speaker_id"
    )
    joined = skew_join(
        parsed_requests, latest_recording_per_speaker(recordings), "speaker_id", "left"
    )
    return joined.select(
        "*", *aliased_columns(**lookup_outcome("speaker_id", "file_path"))
    ).selectExpr(
        "request_id",
        "status",
        "speaker_id",
        "file_path",
        "filename",
        "file_size_bytes",
        "message",
    )


def filter_unprocessed(rows: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``file_path`` is not in ``processed``."""
    return skew_join(
        rows, processed.select("file_path").distinct(), "file_path", "left_anti"
    )


def select_recordings(rows: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the ``recordings`` matching a ``file_path`` in ``rows``, without shuffling audio content."""
    return union_all([recordings.limit(0), *iter_recording_batches(rows, recordings)])


def iter_recording_batches(
    rows: DataFrame, recordings: DataFrame
) -> Iterator[DataFrame]:
    """Yield the result of ``select_recordings`` in batches whose paths are small enough to broadcast.

    A join alone would load the audio of non-matching files before discarding them. Filtering on each
    batch's modification time range, and on its paths if there are few, lets the scan skip files and row groups.
    """
    listing = recordings.selectExpr(
        f"{paths.strip_file_scheme('source_path')} AS file_path", "*"
    )
    matched = skew_join(
        listing, rows.select("file_path").distinct(), "file_path", "left_semi"
    )
    for batch_keys in iter_key_batches(
        matched.selectExpr("unix_micros(modified_time) AS micros", "source_path"),
        ["micros"],
    ):
        collected_files = collect_at_most(batch_keys, MAX_LISTED_FILES)
        if collected_files is None:
            mtimes = batch_keys.selectExpr("min(micros)", "max(micros)").first()
            batch = recordings.join(broadcast(batch_keys), "source_path", "left_semi")
        else:
            mtimes = [file.micros for file in collected_files]
            batch = recordings.filter(
                f"source_path IN ({string_literals(file.source_path for file in collected_files)})"
            )
        yield batch.filter(
            f"modified_time BETWEEN timestamp_micros({min(mtimes)}) AND timestamp_micros({max(mtimes)})"
        )


def measure(rows: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the files listed in ``rows`` with ``call_duration_seconds``. For directory sources, only headers are read."""
    if is_large(recordings) and "file_uri" not in recordings.columns:
        return with_duration(all_files(select_recordings(rows, recordings)))
    headers = all_files(recordings).withColumn(
        "file_content", substring("file_content", 1, wav.HEADER_BYTES)
    )
    matched = skew_join(headers, rows.select("file_path").distinct(), "file_path")
    if "file_uri" in matched.columns:
        matched = matched.withColumn(
            "file_content", file_reader(wav.HEADER_BYTES)("file_uri")
        ).drop("file_uri")
    return with_duration(matched)


def build_new_call_metadata(
    recordings: DataFrame, bronze: DataFrame, incoming_files: DataFrame | None = None
) -> DataFrame:
    """Build bronze rows for the WAV files not yet in ``bronze``, considering only ``incoming_files`` if given.

    The call ID is a hash of the path, so it is deterministic across reruns.
    """
    metadata_cols = aliased_columns(
        call_id="left(sha2(file_path, 256), 32)",
        agent_id=paths.agent_id("filename"),
        queue_type="'Unknown'",
        call_timestamp="modified_time",
        ingested_at="current_timestamp()",
    )
    if incoming_files is None:
        new_files = filter_unprocessed(wav_files(recordings), bronze)
    else:
        new_files = filter_unprocessed(
            incoming_files,
            filter_by_keys(
                bronze.select("file_path"), incoming_files.select("file_path")
            ),
        )
    return (
        measure(new_files, recordings)
        .select("*", *metadata_cols)
        .selectExpr(*BRONZE.columns)
    )


def backfill_durations(bronze: DataFrame, measured_files: DataFrame) -> DataFrame:
    """Fill null durations in ``bronze`` from ``measured_files``, and record each row's ``outcome``."""
    output_exprs = {name: name for name in bronze.columns} | {
        "call_duration_seconds": "coalesce(call_duration_seconds, measured)",
        "outcome": """CASE WHEN call_duration_seconds IS NOT NULL THEN 'kept'
            WHEN measured IS NOT NULL THEN 'resolved' ELSE 'unresolved' END""",
    }
    durations = measured_files.selectExpr(
        "file_path", "call_duration_seconds AS measured"
    )
    return skew_join(bronze, durations, "file_path", "left").select(
        *aliased_columns(**output_exprs)
    )
