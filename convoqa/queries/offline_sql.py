"""DuckDB reference SQL for the ``offline`` queries."""

from convoqa.queries.shared_sql import (
    CURRENT_TRANSCRIPTIONS,
    each,
    ratio,
    count_if,
    words,
)
from convoqa.vocabulary import AUDIO_CRITERIA, TRANSCRIPT_CRITERIA


def _hits(relation: str, text_expr: str) -> str:
    """Return SQL that numbers the rows of ``relation`` and left joins each cue occurrence in ``text_expr``."""
    return f"""(
    WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS n, *, {words(text_expr)} AS said FROM {relation}),
    cues AS (SELECT *, {words("phrase")} AS wording FROM cue_phrases WHERE task <> 'person'),
    found AS (
        SELECT n, cue_id, task, cue_label, phrase
        FROM (SELECT n, said, unnest(said) AS word, generate_subscripts(said, 1) AS place FROM texts)
        JOIN cues ON word = wording[1] WHERE said[place:place + len(wording) - 1] = wording)
    SELECT * EXCLUDE (said) FROM texts LEFT JOIN found USING (n))"""


_DISTINCT_LINES = (
    "(SELECT DISTINCT interaction_id, line_num, transcribed_text FROM transcripts_raw)"
)
_FIRST_CUES = (
    "(SELECT task, cue_label, min(cue_id) AS first_cue FROM cue_phrases GROUP BY ALL)"
)
_IS_AGENT_LINE = "lower(participant_type) = 'internal'"

_SENTIMENT_COUNTS = f"""{count_if("task = 'sentiment' AND cue_label = 'Positive'")} AS positive_hits,
    {count_if("task = 'sentiment' AND cue_label = 'Negative'")} AS negative_hits"""
_SENTIMENT = "['Neutral', 'Positive', 'Negative', 'Mixed'][1 + sign(positive_hits) + 2 * sign(negative_hits)]"
_CONFIDENCE = (
    "(greatest(positive_hits, negative_hits) + 1) / (positive_hits + negative_hits + 2)"
)

CALL_SENTIMENT = f"""
SELECT interaction_id, {_SENTIMENT_COUNTS}, {_SENTIMENT} AS sentiment, {_CONFIDENCE} AS confidence
FROM {_hits(_DISTINCT_LINES, "transcribed_text")} GROUP BY interaction_id"""

SENTIMENT_SKILL = f"""
SELECT interaction_id, line_num, if(silent, 'Unknown', {_SENTIMENT}) AS sentiment,
    if(silent, 0, {_CONFIDENCE}) AS confidence, coalesce(phrases, '') AS emotional_indicators
FROM (SELECT n, interaction_id, line_num, transcribed_text IS NULL AS silent, {_SENTIMENT_COUNTS},
        string_agg(DISTINCT phrase, ',' ORDER BY phrase) FILTER (task = 'sentiment') AS phrases
    FROM {_hits("transcripts_raw", "transcribed_text")} GROUP BY ALL)"""


def _top_label(task: str, default: str) -> str:
    return f"coalesce(arg_max(cue_label, (hits, -first_cue)) FILTER (task = '{task}'), '{default}')"


CLASSIFY_CALLS = f"""
SELECT interaction_id, {_top_label("category", "General Inquiry")} AS call_category,
    {_top_label("disposition", "routine")} AS disposition,
    {_top_label("protocol", "partially_compliant")} AS protocol_adherence
FROM (SELECT interaction_id, task, cue_label, count(*) AS hits
    FROM {_hits(_DISTINCT_LINES, "transcribed_text")} GROUP BY ALL)
LEFT JOIN {_FIRST_CUES} USING (task, cue_label)
GROUP BY interaction_id"""

# Covers all columns of annotate_in_sql except the summary.
RECORDING_LABELS = f"""
WITH hits AS MATERIALIZED {_hits("silver_transcriptions", "transcription")},
topics AS (
    SELECT n, arg_max(cue_label, (hits, -first_cue)) AS topic
    FROM (SELECT n, task, cue_label, count(*) AS hits FROM hits WHERE task = 'topic' GROUP BY ALL)
    JOIN {_FIRST_CUES} USING (task, cue_label) GROUP BY n)
SELECT call_id, file_path, if(silent, 'Unknown', {_SENTIMENT}) AS sentiment, topic
FROM (SELECT n, call_id, file_path, transcription IS NULL AS silent, {_SENTIMENT_COUNTS} FROM hits GROUP BY ALL)
LEFT JOIN topics USING (n)"""

_CUE_SCORE_TEMPLATE = "least(5, 1 + 2 * count(DISTINCT cue_id) FILTER (task = 'rubric' AND cue_label = '@'))::INT AS @_score"


def _weighted_overall_score(
    rubric_set: str, criteria: tuple[str, ...], decimals: int
) -> str:
    score_expr = f"CASE category {' '.join(f"WHEN '{name}' THEN {name}_score" for name in criteria)} END"
    weight_expr = "(weight * 1000000)::BIGINT"
    return f"""(SELECT {ratio("sum(weight * score)", "sum(weight)", decimals)}
        FROM (SELECT {weight_expr} AS weight, {score_expr} AS score FROM qa_rubric WHERE rubric_set = '{rubric_set}')
        WHERE score IS NOT NULL)"""


SCORE_RUBRIC = f"""
SELECT *, violation OR coalesce(overall_qa_score < 3, false) AS requires_human_review FROM (
    SELECT * EXCLUDE (violation), {_weighted_overall_score("transcript", TRANSCRIPT_CRITERIA, 2)} AS overall_qa_score, violation
    FROM (SELECT interaction_id, {each(_CUE_SCORE_TEMPLATE, TRANSCRIPT_CRITERIA)}, {count_if("task = 'violation'")} > 0 AS violation
        FROM {_hits("transcripts_raw", f"if({_IS_AGENT_LINE}, transcribed_text, '')")} GROUP BY interaction_id))"""

ASSESS_RUBRIC = f"""
SELECT *, compliance_flags <> '' OR coalesce(overall_score <= 2, false) AS requires_human_review FROM (
    SELECT * EXCLUDE (n, flags), {_weighted_overall_score("audio", AUDIO_CRITERIA, 0)}::INT AS overall_score,
        coalesce(flags, '') AS compliance_flags
    FROM (SELECT n, call_id, file_path, {each(_CUE_SCORE_TEMPLATE, AUDIO_CRITERIA)},
            string_agg(DISTINCT cue_label, ',' ORDER BY cue_label) FILTER (task = 'violation') AS flags
        FROM {_hits("silver_transcriptions", "transcription")} GROUP BY n, call_id, file_path))"""

# Covers all columns of write_coaching_notes except the note text.
COACHING_EVIDENCE = f"""
WITH hits AS MATERIALIZED {_hits("transcripts_raw", f"if({_IS_AGENT_LINE}, transcribed_text, '')")},
calls AS (
    SELECT interaction_id, 'transcript' AS rubric_set,
        arg_min(transcribed_text, (line_num, transcribed_text)) FILTER (task = 'violation') AS violation_quote
    FROM hits GROUP BY interaction_id),
heard AS (
    SELECT interaction_id, cue_label AS category, least(2, count(DISTINCT cue_id)) AS cues,
        arg_min(transcribed_text, (line_num, transcribed_text)) AS quote
    FROM hits WHERE task = 'rubric' GROUP BY ALL)
SELECT interaction_id, arg_max(category, (cues, weight, -rubric_id)) FILTER (cues > 0) AS strength,
    arg_min(category, (coalesce(cues, 0), -weight, rubric_id)) FILTER (cues IS DISTINCT FROM 2) AS focus,
    arg_max(quote, (cues, weight, -rubric_id)) FILTER (cues > 0) AS strength_quote, violation_quote
FROM calls LEFT JOIN qa_rubric USING (rubric_set) LEFT JOIN heard USING (interaction_id, category)
GROUP BY interaction_id, violation_quote"""

# Covers all columns of guideline_judge except the rationale text.
GUIDELINE_VERDICTS = f"""
WITH hits AS MATERIALIZED {_hits("transcripts_raw", "transcribed_text")},
empathy AS (SELECT interaction_id, line_num FROM hits WHERE task = 'empathy' AND {_IS_AGENT_LINE}),
unanswered AS (
    SELECT interaction_id FROM hits WHERE task = 'frustration' AND lower(participant_type) = 'external'
    AND NOT EXISTS (FROM empathy WHERE interaction_id = hits.interaction_id AND line_num > hits.line_num))
UNPIVOT (
    SELECT interaction_id, {count_if(f"task = 'violation' AND {_IS_AGENT_LINE}")} = 0 AS safety,
        interaction_id IN (SELECT interaction_id FROM empathy) AS empathy_check,
        interaction_id NOT IN (FROM unanswered) AS frustration_handling
    FROM hits GROUP BY interaction_id)
ON safety, empathy_check, frustration_handling INTO NAME guideline VALUE passed"""

_SCRIPT_WORDS_TEMPLATE = words(
    "(SELECT arg_min(phrase, cue_id) FROM cue_phrases WHERE task = 'script' AND cue_label = '@')"
)
_WORD_OVERLAP_TEMPLATE = "len(list_intersect(said_@, script_@)) / nullif(sqrt(len(said_@) * len(script_@)), 0)"

SCRIPT_ADHERENCE = f"""
WITH calls AS (
    SELECT interaction_id, list(transcribed_text ORDER BY line_num, transcribed_text)
        FILTER ({_IS_AGENT_LINE} AND transcribed_text IS NOT NULL) AS turns
    FROM transcripts_raw GROUP BY interaction_id),
compared AS (
    SELECT interaction_id, coalesce(turns[1], '') AS actual_greeting, coalesce(turns[-1], '') AS actual_closing,
        {each(f"list_distinct({words('actual_@')}) AS said_@", ("greeting", "closing"))},
        {each(f"list_distinct({_SCRIPT_WORDS_TEMPLATE}) AS script_@", ("greeting", "closing"))}
    FROM calls)
SELECT interaction_id, actual_greeting, actual_closing,
    {each(f"coalesce(round({_WORD_OVERLAP_TEMPLATE} + 1e-12, 3), 0) AS @_adherence", ("greeting", "closing"))}
FROM compared"""

EXTRACT_TOPICS_AND_INTENT = f"""
SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY heard DESC, cue_label))::INT AS topic_rank,
    coalesce(cue_label, 'Unknown') AS topic, coalesce(heard, 0) AS hits, topic_rank = 1 AS is_intent
FROM {CURRENT_TRANSCRIPTIONS} LEFT JOIN (
    SELECT file_path, cue_label, count(*) AS heard FROM {_hits(CURRENT_TRANSCRIPTIONS, "transcription")}
    WHERE task = 'topic' GROUP BY ALL) USING (file_path)
QUALIFY topic_rank <= 5"""


def _signal_counts(task: str, score_expr: str) -> str:
    return f"""(SELECT * EXCLUDE (n) FROM (
        SELECT n, interaction_id, {score_expr}, (count(DISTINCT cue_label) FILTER (task = '{task}'))::INT AS signals
        FROM {_hits("gold_scorecard", "full_transcript")} GROUP BY ALL))"""


EMPATHY_DETECTION = f"""
SELECT *, [1, 3, 3, 4][least(signals, 3) + 1] AS predicted_low, predicted_low + 1 AS predicted_high,
    coalesce(empathy_score IN (predicted_low, predicted_high), false) AS in_range, in_range OR signals > 0 AS passed
FROM {_signal_counts("empathy", "empathy_score")}"""

FRUSTRATION_DETECTION = f"""
SELECT *, signals < 3 OR coalesce(expected_score < 4, true) AS passed
FROM {_signal_counts("frustration", "round_even(overall_qa_score, 0) AS expected_score")}"""
