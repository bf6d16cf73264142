"""DuckDB reference SQL for the ``audio`` queries."""

from convoqa.queries import shared_sql as sql
from convoqa.queries.shared_sql import FILES, WAV_FILES
from convoqa.vocabulary import AUDIO_CATEGORIES, AUDIO_CRITERIA, SENTIMENTS

_LAYERS = ("bronze", "silver", "gold")


def _unsigned_int(offset: str, width: int) -> str:
    byte_terms = (
        f"try_cast('0x' || substr(head, 2 * ({offset} + {n}) + 1, 2) AS BIGINT) * {256**n}"
        for n in range(width)
    )
    return f"({' + '.join(byte_terms)})"


WAV_DURATION = f"""
WITH RECURSIVE chunks AS (
    SELECT source_path, hex(file_content)[:8192] AS head, 12::BIGINT AS chunk, NULL::BIGINT AS fmt FROM recordings
    WHERE head[:8] = hex('RIFF') AND head[17:24] = hex('WAVE')
    UNION ALL
    SELECT source_path, head, chunk + 8 + size + size % 2, if(tag = hex('fmt '), chunk, fmt)
    FROM (SELECT *, substr(head, 2 * chunk + 1, 8) AS tag, {_unsigned_int("chunk + 4", 4)} AS size FROM chunks)
    WHERE tag <> hex('data') AND chunk + size < 4096),
measured AS (
    SELECT source_path, {_unsigned_int("chunk + 4", 4)}
        // nullif({_unsigned_int("fmt + 10", 2)} * (({_unsigned_int("fmt + 22", 2)} + 7) // 8), 0)
        // nullif({_unsigned_int("fmt + 12", 4)}, 0) AS seconds
    FROM chunks WHERE substr(head, 2 * chunk + 1, 8) = hex('data')
        AND {_unsigned_int("fmt + 4", 4)} >= 16 AND {_unsigned_int("fmt + 8", 2)} = 1)
SELECT source_path, try_cast(seconds AS INT) AS call_duration_seconds
FROM recordings LEFT JOIN measured USING (source_path)"""

_SPEAKER_PATTERN = rf"[_{sql.WHITESPACE_CHARS}]*0*(\d+)"

# Expected output of ingest_call_metadata, excluding its ID and timestamp columns.
NEW_CALL_METADATA = f"""
SELECT filename, file_path,
    if(number = '', 'unknown', 'agent_' || repeat('0', 3 - length(number)) || number) AS agent_id,
    'Unknown' AS queue_type, call_duration_seconds, file_size_bytes
FROM (SELECT *, regexp_extract(filename, '(?i)speaker{_SPEAKER_PATTERN}', 1) AS number FROM {WAV_FILES})
JOIN ({WAV_DURATION}) USING (source_path) ANTI JOIN bronze_call_metadata USING (file_path)"""

BACKFILL_DURATIONS = f"""
SELECT call_id, file_path, agent_id, queue_type, coalesce(stored, measured) AS call_duration_seconds,
    CASE WHEN stored IS NOT NULL THEN 'kept' WHEN measured IS NULL THEN 'unresolved' ELSE 'resolved' END AS outcome
FROM (SELECT *, call_duration_seconds AS stored FROM bronze_call_metadata) LEFT JOIN (
    SELECT file_path, call_duration_seconds AS measured FROM {FILES} JOIN ({WAV_DURATION}) USING (source_path)
) USING (file_path)"""

_SPEECH_REPLIES = f"(SELECT subject_id AS file_path, reply AS transcription FROM {sql.latest_reply('speech')})"


def _new_transcriptions(bronze_table: str) -> str:
    return f"""(FROM {bronze_table} ANTI JOIN (SELECT file_path FROM silver_transcriptions) USING (file_path)
        JOIN {_SPEECH_REPLIES} USING (file_path) WHERE length(trim(transcription, ' ')) > 5)"""


# Expected output of transcribe_pending, excluding the run timestamp.
NEW_TRANSCRIPTIONS = f"""
SELECT call_id, filename, file_path, agent_id, transcription, {sql.word_count("transcription")} AS word_count,
    call_duration_seconds
FROM {_new_transcriptions("bronze_call_metadata")}"""

TRANSCRIBE_IN_BATCHES = f"""
SELECT file_path, filename,
    ((row_number() OVER (ORDER BY filename, file_path) - 1) // ((count(*) OVER () + 2) // 3) + 1)::INT AS run_number,
    CASE WHEN transcription IS NULL THEN 'failed' WHEN length(trim(transcription, ' ')) <= 5 THEN 'too_short'
        ELSE 'transcribed' END AS outcome
FROM (SELECT file_path, min(filename) AS filename FROM bronze_call_metadata
    WHERE file_path NOT IN (SELECT file_path FROM silver_transcriptions) GROUP BY file_path)
LEFT JOIN {_SPEECH_REPLIES} USING (file_path)"""

TRANSCRIBE_WITH_METADATA = f"""
SELECT file_path, if(transcription IS NULL, 'failed', 'success') AS status, filename,
    coalesce(nullif(regexp_extract(file_path, 'Speaker{_SPEAKER_PATTERN}', 1), ''), 'unknown') AS speaker_id, transcription,
    {sql.word_count("transcription")} AS word_count,
    ['short', 'medium', 'long'][1 + (word_count >= 100)::INT + (word_count >= 500)::INT] AS duration_hint
FROM {WAV_FILES} LEFT JOIN {_SPEECH_REPLIES} USING (file_path)"""

_LATEST_REPLY_TEMPLATE = "arg_max(reply, (replied_at, reply_id)) FILTER (task = '@' AND reply <> '') AS @_reply"
_MODEL_REPLIES = f"""(
SELECT file_path, category_reply,
    {sql.each(f"{sql.json_object('@_reply')} AS @_doc", ("sentiment", "topics", "rubric"))}
FROM (SELECT subject_id AS file_path, {sql.each(_LATEST_REPLY_TEMPLATE, ("sentiment", "topics", "category", "rubric"))}
    FROM model_replies WHERE task IN ('sentiment', 'topics', 'category', 'rubric') GROUP BY subject_id))"""

_CALLER_FIELDS = f"""coalesce({sql.json_typed("sentiment_doc", "sentiment", "VARCHAR")}, 'Unknown') AS sentiment,
    coalesce({sql.json_number("sentiment_doc", "confidence")}, 0) AS sentiment_confidence,
    coalesce({sql.json_typed("topics_doc", "topics", "ARRAY")}, '[]') AS topics"""

ENRICH_SINGLE_CALL = f"""
SELECT file_path, {_CALLER_FIELDS}, coalesce({sql.json_typed("topics_doc", "intent", "VARCHAR")}, 'Unknown') AS intent,
    coalesce(category_reply, 'Other') AS call_category,
    coalesce(try_cast(trunc({sql.json_number("rubric_doc", "overall_score")}) AS INT), 0) AS rubric_score,
    coalesce({sql.json_typed("rubric_doc", "assessment", "VARCHAR")}, 'N/A') AS rubric_assessment,
    coalesce(to_json(map_from_entries(list_sort(map_entries(
        ({sql.json_typed("rubric_doc", "criterion_scores", "OBJECT")})::JSON::MAP(VARCHAR, JSON)))))::VARCHAR, '[]')
        AS criterion_scores,
    coalesce({sql.json_typed("topics_doc", "improvement_areas", "ARRAY")}, '[]') AS improvement_areas
FROM {_MODEL_REPLIES}"""

_IN_RUBRIC_TEMPLATE = (
    "EXISTS (FROM qa_rubric WHERE rubric_set = 'audio' AND category = '@')"
)
_CRITERION_SCORE_TEMPLATE = f"if({_IN_RUBRIC_TEMPLATE}, {sql.json_number('rubric_doc', 'criterion_scores.@')}, 0)"
_IS_PENDING_ASSESSMENT = """length(trim(transcription, ' ')) > 10
    AND file_path NOT IN (SELECT file_path FROM gold_enriched_calls)"""
_ASSESSMENT_FIELDS = f"""coalesce({sql.json_number("rubric_doc", "overall_score")}, 0) AS overall_qa_score,
    {sql.each(f"coalesce(if({_CRITERION_SCORE_TEMPLATE} % 1 = 0, try_cast({_CRITERION_SCORE_TEMPLATE} AS INT), 0), 0) AS @_score", AUDIO_CRITERIA)},
    {_CALLER_FIELDS}, coalesce(trim(category_reply, ' '), 'Other') AS call_category,
    coalesce({sql.json_typed("rubric_doc", "compliance_flags", "ARRAY")}, '[]') AS compliance_flags,
    coalesce({sql.json_typed("rubric_doc", "coaching_notes", "VARCHAR")}, '') AS coaching_notes,
    coalesce({sql.json_boolean("rubric_doc", "requires_human_review")}, false) AS requires_human_review,
    rubric_doc IS NOT NULL AS parse_ok"""

# Expected output of enrich_pending, excluding the run timestamp.
NEW_ASSESSMENTS = f"""
SELECT filename, file_path, call_id, agent_id, coalesce(queue, 'Unknown') AS queue_type, transcription,
    {_ASSESSMENT_FIELDS}
FROM silver_transcriptions LEFT JOIN {_MODEL_REPLIES} USING (file_path) LEFT JOIN (
    SELECT file_path, first(queue_type ORDER BY ingested_at, call_id) AS queue FROM bronze_call_metadata GROUP BY ALL
) USING (file_path)
WHERE {_IS_PENDING_ASSESSMENT}"""

AUDIO_BATCH_RUN = f"""
WITH bronze AS (
    SELECT file_path, call_duration_seconds FROM ({BACKFILL_DURATIONS})
    UNION ALL SELECT file_path, call_duration_seconds FROM ({NEW_CALL_METADATA})),
silver AS (
    SELECT file_path, transcription FROM silver_transcriptions
    UNION ALL SELECT file_path, transcription FROM {_new_transcriptions("bronze")}),
gold AS (
    FROM gold_enriched_calls UNION ALL BY NAME
    SELECT file_path, {_ASSESSMENT_FIELDS} FROM silver LEFT JOIN {_MODEL_REPLIES} USING (file_path) WHERE {_IS_PENDING_ASSESSMENT})
SELECT (SELECT count(*) FROM bronze) AS bronze_rows,
    (SELECT count(*) FROM bronze WHERE call_duration_seconds IS NULL) AS null_durations,
    (SELECT count(*) FROM silver) AS silver_rows, count(*) AS gold_rows, count(DISTINCT file_path) AS indexed_rows,
    {sql.SPOT_CHECK_METRICS}
FROM gold"""

# Expected output of layer_status, excluding the message text.
BACKLOG = f"""
WITH pending AS (SELECT file_path FROM {WAV_FILES} EXCEPT SELECT file_path FROM silver_transcriptions)
SELECT (SELECT count(*) FROM {WAV_FILES}) AS total_files, (SELECT count(*) FROM pending) AS pending_transcription,
    (SELECT coalesce(array_to_string(min(file_path, 5), chr(10)), '') FROM pending) AS sample_pending,
    count(*) AS silver_total, (SELECT count(*) FROM gold_enriched_calls) AS gold_total,
    {sql.count_if("waiting")} AS pending_enrichment,
    if(pending_enrichment = 0, 'up_to_date', 'pending_enrichment') AS enrichment_status
FROM (SELECT {_IS_PENDING_ASSESSMENT} AS waiting FROM silver_transcriptions)"""

LAYER_COUNTS = """
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_call_metadata
UNION ALL SELECT 'silver', count(*) FROM silver_transcriptions
UNION ALL SELECT 'gold', count(*) FROM gold_enriched_calls"""

FIND_ALL_AUDIO_FILES = f"""
SELECT filename, file_path, file_size_bytes, modified_time, count(*) OVER () AS total_files FROM {WAV_FILES}"""

READ_AUDIO_BASE64 = f"""
SELECT file_path, to_base64(file_content) AS audio_base64
FROM (SELECT DISTINCT file_path FROM bronze_call_metadata) LEFT JOIN {FILES} USING (file_path)"""

# Expected output of find_audio_file, excluding the message text.
SPEAKER_RECORDINGS = rf"""
WITH asked AS (
    SELECT request_id, regexp_extract(coalesce(
        nullif(regexp_extract(request_text, '(?i)speaker{_SPEAKER_PATTERN}', 1), ''),
        list_filter(regexp_extract_all(request_text, '[\pL\d_]+'), lambda run: run SIMILAR TO '\d+')[1]
    ), '0*(\d+)', 1) AS speaker_id
    FROM analyst_requests WHERE kind = 'speaker')
SELECT request_id, CASE WHEN speaker_id IS NULL THEN 'error' WHEN file_path IS NULL THEN 'not_found' ELSE 'found' END
    AS status, speaker_id, file_path, filename, file_size_bytes
FROM asked LEFT JOIN {WAV_FILES} ON contains(filename, speaker_id)
    AND regexp_matches(lower(filename), 'speaker[_{sql.WHITESPACE_CHARS}]*0*' || speaker_id || '[_.]')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY modified_time DESC, file_path) = 1"""

ANALYZE_SPEAKER = f"""
SELECT request_id, if(status = 'found', if(heard, 'success', 'transcription_failed'), status) AS status, file_path,
    transcription, {sql.word_count("transcription")} AS word_count,
    if(heard, coalesce(sentiment, 'Unknown'), NULL) AS sentiment,
    if(heard, coalesce(intent, 'Unknown'), NULL) AS intent,
    if(heard, coalesce(call_category, 'Other'), NULL) AS call_category,
    if(heard, coalesce(rubric_score, 0), NULL) AS rubric_score
FROM ({SPEAKER_RECORDINGS}) LEFT JOIN (SELECT *, true AS heard FROM {_SPEECH_REPLIES}) USING (file_path)
LEFT JOIN ({ENRICH_SINGLE_CALL}) USING (file_path)"""

SQL_FUNCTION_SUITE = f"""
WITH heard AS (SELECT *, file_path AS subject FROM ({TRANSCRIBE_WITH_METADATA})),
files AS (
    SELECT subject, transcription AS transcribe_audio, word_count::VARCHAR AS transcribe_and_save_to_silver,
        to_base64(file_content) AS read_audio_base64
    FROM heard JOIN {FILES} USING (file_path)),
calls AS (
    SELECT subject, coalesce(call_category, 'Other') AS classify_call_category,
        coalesce(sentiment, 'Unknown') AS analyze_call_sentiment,
        coalesce(intent, 'Unknown') AS extract_topics_and_intent,
        coalesce(rubric_score, 0)::VARCHAR AS assess_rubric_rag,
        coalesce(rubric_assessment, 'N/A') AS enrich_single_call
    FROM heard LEFT JOIN ({ENRICH_SINGLE_CALL}) USING (file_path) WHERE status = 'success'),
totals AS (
    SELECT 'all' AS subject, total_files::VARCHAR AS find_all_audio_files,
        pending_transcription::VARCHAR AS process_all_audio_to_silver,
        pending_enrichment::VARCHAR AS enrich_silver_to_gold
    FROM ({BACKLOG})),
found AS (SELECT request_id::VARCHAR AS subject, file_path AS find_audio_file FROM ({SPEAKER_RECORDINGS}))
""" + " UNION ALL ".join(
    f"""SELECT function_name, subject, answer
    FROM {cte_name} UNPIVOT INCLUDE NULLS (answer FOR function_name IN (COLUMNS(* EXCLUDE subject)))"""
    for cte_name in ("files", "calls", "totals", "found")
)


def _normalize_label(label_expr: str, labels: tuple[str, ...]) -> str:
    normalized = f"lower(regexp_replace({label_expr}, '^[{sql.WHITESPACE_CHARS}]+|[{sql.WHITESPACE_CHARS}]+$', '', 'g'))"
    return f"CASE {normalized} {' '.join(f"WHEN '{label.lower()}' THEN '{label}'" for label in labels)} END"


MODEL_TEXT_SKILLS = f"""
WITH answers AS (
    SELECT transcription, {sql.each(_LATEST_REPLY_TEMPLATE, ("sentiment", "category", "rubric"))}
    FROM model_replies JOIN silver_transcriptions ON subject_id = file_path GROUP BY transcription),
parsed AS (
    SELECT *, {sql.each(f"{sql.json_object('@_reply')} AS @_doc", ("sentiment", "rubric"))},
        {sql.json_number("sentiment_doc", "confidence")} AS share,
        {sql.json_number("rubric_doc", "overall_score")} AS mark
    FROM answers)
SELECT call_id, file_path, {_normalize_label(sql.json_typed("sentiment_doc", "sentiment", "VARCHAR"), SENTIMENTS)} AS sentiment,
    if(share BETWEEN 0 AND 1, share, NULL) AS confidence, if(mark BETWEEN 1 AND 5, mark, NULL) AS overall_score,
    {sql.json_boolean("rubric_doc", "requires_human_review")} AS requires_human_review,
    {_normalize_label("category_reply", AUDIO_CATEGORIES)} AS call_category
FROM silver_transcriptions LEFT JOIN parsed USING (transcription)"""

# Rows added to each stored layer when every non-empty WAV file is processed through to gold.
PROGRESS_OF_ARRIVALS = f"""
WITH catalogue AS (SELECT file_path FROM {WAV_FILES} WHERE file_size_bytes > 0),
new_bronze AS (FROM ({NEW_CALL_METADATA}) SEMI JOIN catalogue USING (file_path)),
bronze AS (SELECT file_path FROM bronze_call_metadata UNION ALL SELECT file_path FROM new_bronze),
new_silver AS (SELECT file_path, transcription FROM {_new_transcriptions("bronze")}),
silver AS (SELECT file_path, transcription FROM silver_transcriptions UNION ALL FROM new_silver),
new_gold AS (
    SELECT file_path, {_ASSESSMENT_FIELDS} FROM silver LEFT JOIN {_MODEL_REPLIES} USING (file_path) WHERE {_IS_PENDING_ASSESSMENT})
SELECT DISTINCT file_path,
    CASE WHEN parse_ok IS NOT NULL OR file_path IN (SELECT file_path FROM gold_enriched_calls) THEN 'gold'
        WHEN file_path IN (SELECT file_path FROM silver) THEN 'silver' ELSE 'bronze' END AS layer_reached,
    {sql.each("(SELECT count(*) FROM new_@ added WHERE added.file_path = catalogue.file_path) AS @_added", _LAYERS)},
    call_duration_seconds, overall_qa_score, sentiment, call_category, requires_human_review
FROM catalogue LEFT JOIN new_bronze USING (file_path) LEFT JOIN new_gold USING (file_path)"""
