"""Backlog reports for the audio pipeline.

Both reports are SQL templates, so they can run on DataFrames and also be registered as
table functions that always read the current table contents.
"""

from pyspark.sql import DataFrame

from convoqa.functions.text import is_longer_than
from convoqa.operators.enrichment import MIN_ASSESSED_CHARACTERS
from convoqa.operators.recordings import wav_files
from convoqa.operators.relational import combine_single_rows

# Returns one row: the counts of total and pending WAV files, and the first five pending paths.
TRANSCRIPTION_STATUS_SQL = r"""
    WITH pending AS (
        SELECT file_path FROM {files} ANTI JOIN (SELECT DISTINCT file_path FROM {silver}) USING (file_path))
    SELECT (SELECT count(*) FROM {files}) AS total_files,
        (SELECT count(*) FROM pending) AS pending_transcription,
        (SELECT array_join(sort_array(collect_list(file_path)), '\n')
            FROM (SELECT file_path FROM pending ORDER BY file_path LIMIT 5)) AS sample_pending"""

# Returns one row: the counts of total, assessed and pending transcripts.
ENRICHMENT_STATUS_SQL = f"""
    WITH layers AS (
        SELECT file_path, 'silver' AS layer, {is_longer_than("transcription", MIN_ASSESSED_CHARACTERS)} AS usable
        FROM {{silver}} UNION ALL SELECT file_path, 'gold', false FROM {{gold}}),
    per_file AS (
        SELECT count_if(layer = 'silver') AS transcripts, count_if(usable) AS usable,
            count_if(layer = 'gold') AS assessed
        FROM layers GROUP BY file_path),
    totals AS (
        SELECT coalesce(sum(transcripts), 0) AS silver_total, coalesce(sum(assessed), 0) AS gold_total,
            coalesce(sum(IF(assessed = 0, usable, 0)), 0) AS pending_enrichment
        FROM per_file)
    SELECT *, IF(pending_enrichment = 0, 'up_to_date', 'pending_enrichment') AS enrichment_status,
        CASE WHEN pending_enrichment > 0 THEN concat('Transcripts awaiting assessment: ', pending_enrichment, '.')
            WHEN silver_total = 0 THEN 'Nothing has been transcribed yet.'
            ELSE 'Every usable transcript has been assessed.' END AS message
    FROM totals"""


def transcription_status(recordings: DataFrame, silver: DataFrame) -> DataFrame:
    """Run ``TRANSCRIPTION_STATUS_SQL`` on the given DataFrames."""
    return silver.sparkSession.sql(
        TRANSCRIPTION_STATUS_SQL, files=wav_files(recordings), silver=silver
    )


def enrichment_status(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Run ``ENRICHMENT_STATUS_SQL`` on the given DataFrames."""
    return silver.sparkSession.sql(ENRICHMENT_STATUS_SQL, silver=silver, gold=gold)


def layer_status(
    recordings: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Combine the transcription and enrichment reports into one row."""
    return combine_single_rows(
        transcription_status(recordings, silver), enrichment_status(silver, gold)
    )
