"""DuckDB reference SQL for the ``conversations`` queries."""

from convoqa.queries.shared_sql import (
    WHITESPACE_CHARS,
    CALL_KEY_COLUMNS,
    STITCHED_TRANSCRIPTS,
    ascending,
    parse_export_time,
    mean,
    count_if,
)

BUILD_CONVERSATIONS = f"""
SELECT calls.*, users AS agent_name, queue, duration AS call_duration_seconds, skills, languages AS language,
    wrap_up, division, conversation_id
FROM {STITCHED_TRANSCRIPTS} calls JOIN interactions_raw ON conversation_id = interaction_id"""

VALIDATE_UTTERANCES = f"""
SELECT interaction_id, line_num, participant_type, transcribed_text, date_time, CASE
    WHEN regexp_full_match(coalesce(transcribed_text, ''), '[{WHITESPACE_CHARS}]*') THEN 'missing_text'
    WHEN lower(coalesce(participant_type, '')) NOT IN ('internal', 'external', 'system') THEN 'unknown_speaker'
    WHEN date_time IS NOT NULL AND {parse_export_time("date_time")} IS NULL THEN 'bad_time'
    WHEN count(*) OVER (PARTITION BY interaction_id, line_num) > 1 THEN 'repeated_line'
    WHEN count(*) OVER (PARTITION BY interaction_id) > count(*) OVER (PARTITION BY {CALL_KEY_COLUMNS}) THEN 'split_call'
    WHEN NOT EXISTS (FROM interactions_raw meta WHERE meta.conversation_id = interaction_id) THEN 'no_metadata'
    END AS reason
FROM transcripts_raw QUALIFY reason IS NOT NULL"""

CONVERSATION_LENGTH_STATS = f"""
SELECT count(*) AS total_conversations, coalesce(sum(n), 0)::BIGINT AS total_utterances, min(n) AS min_lines,
    max(n) AS max_lines, {mean("n", 1)} AS avg_lines, {mean("seconds", 0)} AS avg_duration_seconds,
    {count_if("n <= 5")} AS short_calls, {count_if("n >= 12")} AS extended_calls
FROM (SELECT num_utterances AS n, call_duration_seconds AS seconds FROM ({BUILD_CONVERSATIONS}))"""

_LONGEST_CONVERSATION_COLUMNS = "interaction_id agent_name queue transcript_start_time transcript_end_time transcript_duration".split()

LONGEST_CONVERSATIONS = f"""
SELECT (row_number() OVER (ORDER BY num_utterances DESC, {ascending(_LONGEST_CONVERSATION_COLUMNS)}, full_transcript))::INT AS place,
    num_utterances, {", ".join(_LONGEST_CONVERSATION_COLUMNS)}, full_transcript[:300] AS transcript_preview
FROM ({BUILD_CONVERSATIONS}) QUALIFY place <= 5"""

_LINE_COLUMNS = (
    "line_num date_time participant participant_type transcribed_text".split()
)

CONVERSATION_LINES = f"""
SELECT (row_number() OVER (ORDER BY {ascending(_LINE_COLUMNS)}))::INT AS place, interaction_id, {", ".join(_LINE_COLUMNS)}
FROM transcripts_raw
WHERE interaction_id = (SELECT interaction_id FROM transcripts_raw GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _table_profile(
    table: str, call_id_col: str, agent_col: str, queue_count_expr: str
) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
        (SELECT count(*) FROM (DESCRIBE {table}))::INT AS total_columns, count(*) - count({call_id_col}) AS null_ids,
        count(DISTINCT {call_id_col}) AS calls, count(DISTINCT {agent_col}) AS agents, {queue_count_expr} AS queues,
        total_rows / nullif(calls, 0) AS rows_per_call FROM {table}"""


RAW_PROFILE = f"""
{_table_profile("transcripts_raw", "interaction_id", "internal_participants", "NULL::BIGINT")}
UNION ALL {_table_profile("interactions_raw", "conversation_id", "users", "count(DISTINCT queue)")}"""

VALUE_DISTRIBUTION = """
SELECT column_name, column_value, count(*) AS row_count FROM (
    SELECT 'queue' AS column_name, queue AS column_value FROM interactions_raw
    UNION ALL SELECT 'sentiment', sentiment FROM gold_enriched_calls
    UNION ALL SELECT 'call_category', call_category FROM gold_enriched_calls)
GROUP BY ALL"""

# The exact counts that approx_raw_profile estimates.
EXACT_DAILY_PROFILE = r"""
SELECT call_day, count(*) AS line_count, count(DISTINCT interaction_id) AS calls,
    count(DISTINCT internal_participants) AS agents, count(DISTINCT external_participants) AS callers
FROM (SELECT *, unnest([CASE WHEN regexp_matches(transcript_start_time, '^\d{4}-\d\d-\d\d')
    THEN transcript_start_time[:10] ELSE 'unknown' END, 'all']) AS call_day FROM transcripts_raw)
GROUP BY ALL"""
