"""DuckDB reference SQL for the ``scoring`` queries."""

from convoqa.queries import shared_sql as sql
from convoqa.queries.conversations_sql import BUILD_CONVERSATIONS
from convoqa.vocabulary import TRANSCRIPT_CRITERIA, score_columns

_SCORE_COLUMNS = score_columns(TRANSCRIPT_CRITERIA)


def _with_json_document(replies: str) -> str:
    return f"(SELECT *, {sql.json_span('reply')} AS span, {sql.json_object('span')} AS doc FROM {replies})"


def _logged_replies(task: str) -> str:
    return f"(SELECT DISTINCT reply_id, subject_id, reply FROM model_replies WHERE task = '{task}')"


_CRITERION_SCORE_TEMPLATE = sql.json_number("doc", "@")
_OVERALL_SCORE = sql.json_number("doc", "overall_score")
_PARSED_FIELDS = f"""
    {sql.each(f"CASE WHEN {_CRITERION_SCORE_TEMPLATE} IN (1, 2, 3, 4, 5) THEN ({_CRITERION_SCORE_TEMPLATE})::INT END AS @", _SCORE_COLUMNS)},
    CASE WHEN {_OVERALL_SCORE} BETWEEN 1 AND 5 THEN {_OVERALL_SCORE} END AS overall_qa_score,
    {sql.json_typed("doc", "coaching_notes", "VARCHAR")} AS coaching_notes,
    {sql.json_boolean("doc", "requires_human_review")} AS requires_human_review"""

PARSE_SCORECARD_REPLIES = f"""
SELECT reply_id, subject_id, CASE WHEN coalesce(reply, '') = '' THEN 'empty' WHEN span IS NULL THEN 'no_json'
    WHEN doc IS NULL THEN 'invalid_json' ELSE 'parsed' END AS parse_status, {_PARSED_FIELDS}
FROM {_with_json_document(_logged_replies("scorecard"))}"""

# Covers the copied and parsed columns of build_scorecard, but not those derived from cue phrases.
SCORED_CONVERSATIONS = rf"""
SELECT interaction_id, agent_name, queue, direction, division,
    CASE WHEN regexp_full_match(transcript_duration, '\d{{1,9}}') THEN try_cast(transcript_duration AS INT) END
        AS call_duration_seconds,
    num_utterances, {_PARSED_FIELDS}, full_transcript
FROM ({BUILD_CONVERSATIONS}) JOIN {_with_json_document(sql.latest_reply("scorecard"))} ON subject_id = interaction_id"""


def _first_present(*keys: str) -> str:
    branches = " ".join(
        f"WHEN json_exists(doc, '$.{key}') THEN {sql.json_text('doc', key)}"
        for key in keys
    )
    return f"CASE {branches} ELSE '' END"


def parse_rescore_replies(replies: str) -> str:
    """Return SQL that adds the judge's parsed score and summary to the non-empty ``replies``."""
    return rf"""(SELECT *, try_cast(CASE WHEN doc IS NOT NULL
            THEN regexp_extract({_first_present("score", "Score", "overall_score")}, '[1-5]')
            ELSE coalesce(nullif(regexp_extract(reply, '"score"[:{sql.WHITESPACE_CHARS}]+([1-5])', 1), ''),
                list_filter(regexp_extract_all(reply, '[\pL\pN_]+'), lambda run: run SIMILAR TO '[1-5]')[1])
            END AS INT) AS score,
        CASE WHEN doc IS NOT NULL THEN {_first_present("summary", "Summary")}
            ELSE coalesce(nullif(regexp_extract(reply, '"summary"[:{sql.WHITESPACE_CHARS}]+"([^"]+)"', 1), ''), 'Score assessment')
            END AS summary
    FROM {_with_json_document(replies)} WHERE reply <> '')"""


PARSE_JUDGE_REPLIES = f"SELECT reply_id, subject_id, score, summary FROM {parse_rescore_replies(_logged_replies('rescore'))}"

JUDGE_VERDICT = f"try_cast(regexp_extract(reply, '^[{sql.WHITESPACE_CHARS}]*([1-5])[{sql.WHITESPACE_CHARS}]*$', 1) AS INT)"

# Passes if the two mean scores differ by at most 1. Cross-multiplied to keep the arithmetic in whole numbers.
QUALITY_GATE_STATUS = """CASE WHEN abs(sum(qa_score) * count(*) - sum(judge_score) * count(qa_score)) <= count(*) * count(qa_score)
    THEN 'PASS' ELSE 'FAIL' END"""


def judged(scorecard: str) -> str:
    """Return SQL that adds each call's rounded QA score and judge score to ``scorecard``."""
    return f"""(SELECT calls.*, round(overall_qa_score) AS qa_score, {JUDGE_VERDICT} AS judge_score
        FROM {scorecard} calls LEFT JOIN {sql.latest_reply("judge")} ON subject_id = interaction_id)"""


TRANSCRIPTS_TO_LEADERBOARD = f"""
WITH judged AS {judged(f"({SCORED_CONVERSATIONS})")}
SELECT agent_name, count(*) AS calls_evaluated, count(overall_qa_score) AS calls_parsed,
    {sql.mean("overall_qa_score")} AS avg_score, {sql.count_if("requires_human_review")} AS flagged_calls,
    {sql.count_if("abs(qa_score - judge_score) >= 2")} AS high_priority_reviews
FROM judged WHERE (SELECT {QUALITY_GATE_STATUS} FROM judged WHERE judge_score IS NOT NULL) = 'PASS' GROUP BY agent_name"""

_WEIGHT = "weight::DECIMAL(24, 9)::DECIMAL(17, 2)"

# Covers all columns of scoring_requests except the request text.
RUBRIC_TEXTS = f"""
WITH texts AS (
    SELECT 'transcript' AS rubric_set,
        string_agg(concat('- ', category, ' (weight ', {_WEIGHT}, '): ', criterion), chr(10) ORDER BY rubric_id) AS text
    FROM qa_rubric WHERE rubric_set = 'transcript'
    UNION ALL
    SELECT 'audio', string_agg(concat('Criterion: ', criterion, ' (Weight: ', {_WEIGHT}, ')',
        {sql.each("chr(10), 'Score @: ', score_@_desc", "135")}), chr(10) || chr(10) ORDER BY rubric_id)
    FROM qa_rubric WHERE rubric_set = 'audio')
SELECT rubric_set, subject_id, coalesce(text, '') AS rubric_text FROM (
    SELECT 'transcript' AS rubric_set, interaction_id AS subject_id FROM gold_scorecard
    UNION ALL SELECT 'audio', file_path FROM silver_transcriptions WHERE transcription IS NOT NULL)
JOIN texts USING (rubric_set)"""

_WEIGHTED_SCORE = sql.ratio(
    "sum(weight::DECIMAL(12, 6) * score * 1000000)",
    "sum(weight::DECIMAL(12, 6) * 1000000)",
    6,
)

RECOMPUTE_WEIGHTED_SCORES = f"""
WITH calls AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM gold_scorecard),
weighted AS (
    SELECT n, {_WEIGHTED_SCORE} AS weighted_score, count(*) AS used
    FROM (UNPIVOT calls ON {", ".join(_SCORE_COLUMNS)} INTO NAME name VALUE score)
    JOIN qa_rubric ON name = category || '_score'
    WHERE rubric_set = 'transcript' AND score BETWEEN 1 AND 5 GROUP BY n)
SELECT interaction_id, overall_qa_score, weighted_score, coalesce(used, 0)::INT AS criteria_used,
    coalesce(weighted_score < 3, true) AS needs_review,
    needs_review AND NOT coalesce(requires_human_review, false) AS review_missed
FROM calls LEFT JOIN weighted USING (n)"""
