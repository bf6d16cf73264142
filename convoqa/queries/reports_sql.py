"""DuckDB reference SQL for the ``reports`` queries."""

from convoqa.queries import shared_sql as sql
from convoqa.vocabulary import (
    AUDIO_CRITERIA,
    REPORTED_CRITERIA,
    TRANSCRIPT_CRITERIA,
    score_columns,
)

_AVG_SCORE = f"{sql.mean('overall_qa_score')} AS avg_score"
_FLAGGED_COUNT = f"{sql.count_if('requires_human_review')} AS flagged_calls"
_EXTREME_SCORE_COUNTS = f"""{sql.count_if("overall_qa_score >= 4")} AS excellent_calls,
    {sql.count_if("overall_qa_score < 3")} AS poor_calls"""
_EVAL_DATE = sql.utc_date("evaluated_at")

SCORING_SUMMARY = f"""
SELECT count(*) AS total_scored, count(greeting_score) AS scores_parsed_ok, {_FLAGGED_COUNT}, {_AVG_SCORE},
    {sql.each("@(overall_qa_score) AS @_score", ("stddev", "min", "max"))},
    {sql.mean("greeting_adherence", 3)} AS avg_greeting_adherence
FROM gold_scorecard"""


def _leaderboard(table: str, agent_col: str, criteria: tuple[str, ...]) -> str:
    return f"""SELECT {agent_col}, count(*) AS calls_evaluated, {_AVG_SCORE},
        {sql.each("@(overall_qa_score) AS @_score", ("min", "max"))}, {sql.criterion_means(criteria)}, {_FLAGGED_COUNT}
    FROM {table} GROUP BY {agent_col}"""


AGENT_LEADERBOARD = _leaderboard("gold_scorecard", "agent_name", REPORTED_CRITERIA)
AUDIO_AGENT_LEADERBOARD = _leaderboard(
    "gold_enriched_calls", "agent_id", AUDIO_CRITERIA
)


def _queue_performance(table: str, queue_col: str, criteria: tuple[str, ...]) -> str:
    return f"""SELECT {queue_col}, count(*) AS total_calls, {_AVG_SCORE}, {sql.criterion_means(criteria)}, {_EXTREME_SCORE_COUNTS},
        {sql.percent("overall_qa_score >= 4")} AS pct_excellent, {_FLAGGED_COUNT}
    FROM {table} GROUP BY {queue_col}"""


QUEUE_PERFORMANCE = _queue_performance("gold_scorecard", "queue", ("empathy",))
AUDIO_QUEUE_PERFORMANCE = _queue_performance(
    "gold_enriched_calls", "queue_type", AUDIO_CRITERIA
)


def _unpivot_scores(table: str, criteria: tuple[str, ...]) -> str:
    return f"""(SELECT *, unnest([{sql.each("'@'", criteria)}]) AS criterion,
        unnest([{sql.each("@_score", criteria)}]) AS score FROM {table})"""


COACHING_OPPORTUNITIES = f"""
SELECT agent_name, criterion, {sql.mean("score")} AS avg_criterion_score,
    if(avg(score) < 2.5, 'URGENT', 'COACH') AS action_needed
FROM {_unpivot_scores("gold_scorecard", REPORTED_CRITERIA)} GROUP BY 1, 2 HAVING avg(score) < 3.5"""

COACHING_PRIORITIES = f"""
SELECT agent_id, criterion, {sql.mean("score")} AS avg_criterion_score,
    if(avg(score) < 2, 'URGENT', if(avg(score) < 3, 'WARNING', 'MONITOR')) AS coaching_priority
FROM {_unpivot_scores("gold_enriched_calls", AUDIO_CRITERIA)} GROUP BY 1, 2 HAVING avg(score) < 3.5"""

CRITERION_AVERAGES = f"""
SELECT agent_name, criterion, count(score) AS scored_calls, avg(score) AS avg_score,
    coalesce(avg_score < 3, false) AS below_threshold
FROM {_unpivot_scores("gold_scorecard", TRANSCRIPT_CRITERIA)} GROUP BY 1, 2"""

AGENTS_BELOW = f"""
SELECT * EXCLUDE (below_threshold) FROM ({CRITERION_AVERAGES}) WHERE criterion = 'compliance' AND below_threshold"""

FLAGGED_TRANSCRIPTS = f"""
SELECT interaction_id, agent_name, queue, overall_qa_score, {sql.each("@_score", REPORTED_CRITERIA)},
    call_summary, coaching_notes, evaluated_at
FROM gold_scorecard WHERE requires_human_review"""

OUTLIER_CALLS = f"""
SELECT call_id, agent_id, queue_type, overall_qa_score, {sql.each("@_score", AUDIO_CRITERIA)},
    compliance_flags, coaching_notes, evaluated_at
FROM gold_enriched_calls WHERE requires_human_review"""


def _top_k(k: int, relation: str, order_by: str, columns: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY {order_by}, {sql.ascending(columns.split())}))::INT AS place,
        {", ".join(columns.split())} FROM {relation} QUALIFY place <= {k}"""


LOWEST_SCORING_CALLS = _top_k(
    20,
    "gold_scorecard",
    "overall_qa_score NULLS FIRST",
    """overall_qa_score interaction_id agent_name queue sentiment call_category disposition protocol_adherence
    requires_human_review call_summary coaching_notes""",
)
RECENT_EVALUATIONS = _top_k(
    10,
    "(SELECT *, coaching_notes[:100] AS coaching_preview FROM gold_enriched_calls)",
    "evaluated_at DESC",
    """evaluated_at filename agent_id queue_type overall_qa_score sentiment call_category requires_human_review
    coaching_preview""",
)
RECENT_TRANSCRIPTIONS = _top_k(
    10,
    "(SELECT *, transcription[:120] AS transcription_preview FROM silver_transcriptions)",
    "transcribed_at DESC",
    "transcribed_at filename agent_id word_count transcription_preview",
)
LONGEST_RECORDINGS = _top_k(
    15,
    "bronze_call_metadata",
    "call_duration_seconds DESC NULLS LAST",
    "call_id filename agent_id call_duration_seconds",
)

TOP_AGENTS = f"""
WITH scored AS (FROM gold_scorecard WHERE agent_name IS NOT NULL AND overall_qa_score IS NOT NULL)
SELECT *, (dense_rank() OVER (PARTITION BY scope, queue ORDER BY avg_score DESC))::INT AS agent_rank FROM (
    SELECT scope, queue, agent_name, count(*) AS scored_calls, {sql.mean("overall_qa_score", 6)} AS avg_score
    FROM (SELECT 'queue' AS scope, * FROM scored UNION ALL SELECT 'overall', * REPLACE (NULL AS queue) FROM scored)
    GROUP BY 1, 2, 3)
QUALIFY agent_rank <= 3"""

DIVISION_ROLLUP = f"""
SELECT ['queue', 'division', NULL, 'total'][grouping(division, queue) + 1] AS rollup_level, division, queue,
    count(*) AS calls, count(DISTINCT agent_name) AS agents, {_FLAGGED_COUNT}, avg(overall_qa_score) AS avg_score
FROM gold_scorecard GROUP BY ROLLUP (division, queue)"""

PUBLISH_AUDIO_DASHBOARD = (
    f"SELECT {sql.headline_metrics(AUDIO_CRITERIA)} FROM gold_enriched_calls"
)

GOLD_SPOT_CHECK = f"SELECT {sql.SPOT_CHECK_METRICS} FROM gold_enriched_calls"

DAILY_TREND = f"""
SELECT {_EVAL_DATE} AS eval_date, count(*) AS calls_evaluated, {_AVG_SCORE}, {_EXTREME_SCORE_COUNTS}, {_FLAGGED_COUNT}
FROM gold_enriched_calls GROUP BY 1"""

SENTIMENT_BY_CATEGORY = f"""
SELECT call_category, upper(sentiment[:1]) || lower(sentiment[2:]) AS sentiment, count(*) AS call_count,
    {sql.mean("overall_qa_score")} AS avg_qa_score
FROM gold_enriched_calls GROUP BY 1, 2"""

_METRICS = ("overall_qa_score", *score_columns(AUDIO_CRITERIA))

SCORE_BY_PERIOD = f"""
SELECT dimension, dimension_value, date_trunc('month', {_EVAL_DATE})::DATE AS month_start, metric, count(*) AS calls,
    count(score) AS scored_calls, avg(score) AS avg_score
FROM gold_enriched_calls
    UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (queue_type, call_category))
    UNPIVOT INCLUDE NULLS (score FOR metric IN ({", ".join(_METRICS)}))
GROUP BY ALL"""

FILTER_CALLS = f"""
SELECT request_id, call_id, agent_id, calls.queue_type, calls.sentiment, overall_qa_score,
    calls.requires_human_review, evaluated_at
FROM analyst_requests asked JOIN gold_enriched_calls calls ON kind = 'filter' AND {sql.MATCHES_FILTERS}"""

COMPLIANCE_FLAG_TREND = f"""
WITH days AS (SELECT {_EVAL_DATE} AS eval_date, count(*) AS calls FROM gold_enriched_calls GROUP BY 1)
SELECT eval_date, flag, count(*) AS flagged_calls, count(DISTINCT agent_id) AS agents,
    count(*) / any_value(calls) AS share_of_calls
FROM {sql.EXPLODED_COMPLIANCE_FLAGS} JOIN days ON eval_date = {_EVAL_DATE}
WHERE eval_date > (SELECT max(eval_date) - 30 FROM days) GROUP BY 1, 2"""
