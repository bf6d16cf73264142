"""DuckDB SQL equivalents of the queries in ``streams``."""

from convoqa.queries.scoring_sql import JUDGE_VERDICT, parse_rescore_replies
from convoqa.queries.shared_sql import WAV_FILES, parse_export_time, count_if, utc_date

# Output of stream_ingest_recordings, excluding the processing timestamp.
CATALOGUED_FILES = f"""
SELECT filename, file_path, file_size_bytes, modified_time FROM {WAV_FILES} WHERE file_size_bytes > 0"""

STREAM_CALL_SESSIONS = f"""
WITH lines AS (SELECT DISTINCT interaction_id, line_num, epoch({parse_export_time("date_time")}) AS at_second
    FROM transcripts_raw WHERE at_second IS NOT NULL),
pauses AS (
    SELECT *, at_second - lag(at_second) OVER (PARTITION BY interaction_id ORDER BY at_second) AS pause FROM lines),
numbered AS (
    SELECT *, count(*) FILTER (pause > 120) OVER (PARTITION BY interaction_id ORDER BY at_second) AS n FROM pauses)
SELECT interaction_id, to_timestamp(min(at_second)) AS session_start, to_timestamp(max(at_second)) AS session_end,
    count(*) AS line_count, min(line_num) AS first_line, max(line_num) AS last_line
FROM numbered GROUP BY interaction_id, n"""

# Output of stream_monitor, excluding the sampling flag.
MONITORED_SCORES = f"""
SELECT reply_id, subject_id, replied_at, score, coalesce(score BETWEEN 2 AND 4, true) AS score_not_extreme
FROM {parse_rescore_replies("(SELECT DISTINCT * FROM model_replies WHERE task = 'rescore')")}"""

STREAM_AGREEMENT_ALERTS = f"""
SELECT {utc_date("replied_at")} AS reply_date, model_name, count(*) AS total_evaluated,
    {count_if("abs(verdict - round(overall_qa_score)) <= 1")} AS within_1_point,
    5 * within_1_point < 4 * total_evaluated AS alert
FROM (SELECT DISTINCT *, {JUDGE_VERDICT} AS verdict FROM model_replies WHERE task = 'judge')
JOIN gold_scorecard ON interaction_id = subject_id WHERE verdict IS NOT NULL GROUP BY 1, 2"""
