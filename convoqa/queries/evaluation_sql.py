"""DuckDB reference SQL for the ``evaluation`` queries."""

from convoqa.queries import shared_sql as sql
from convoqa.queries.learning_sql import RECALIBRATE_JUDGE
from convoqa.queries.offline_sql import GUIDELINE_VERDICTS
from convoqa.queries.scoring_sql import (
    QUALITY_GATE_STATUS,
    SCORED_CONVERSATIONS,
    judged,
    parse_rescore_replies,
)
from convoqa.vocabulary import (
    CALIBRATED_CRITERIA,
    REPORTED_CRITERIA,
    TRANSCRIPT_CRITERIA,
    score_columns,
)

_JUDGED_CALLS = judged("gold_scorecard")
_SCORE_PAIRS = f"(FROM {_JUDGED_CALLS} WHERE judge_score IS NOT NULL)"
_GUIDELINE_SCORERS = ("safety", "empathy_check", "frustration_handling")
_RULE_SCORERS = (
    "score_accuracy",
    "score_inflation_check",
    "rubric_completeness",
    "summary_quality",
)
_SCORERS = (*_GUIDELINE_SCORERS, *_RULE_SCORERS)
_WEEK = f"date_trunc('week', {sql.utc_date('evaluated_at')})"


def _agreement_metrics(reference_col: str) -> str:
    return f"""count(*) AS total_evaluated, {sql.mean(f"abs(qa_score - {reference_col})")} AS mean_absolute_error,
        {sql.percent(f"abs(qa_score - {reference_col}) <= 1")} AS pct_within_1_point,
        {sql.percent(f"qa_score = {reference_col}")} AS pct_exact_match,
        {sql.mean("qa_score")} AS avg_qa_score, {sql.mean(reference_col)} AS avg_{reference_col}"""


JUDGE_SCORES = f"SELECT interaction_id, agent_name, queue, qa_score, judge_score FROM {_JUDGED_CALLS}"

# Expected output of judge_quality_gate, excluding the run timestamp.
GATE_FIGURES = f"SELECT {_agreement_metrics('judge_score')}, {QUALITY_GATE_STATUS} AS quality_gate FROM {_SCORE_PAIRS}"

TRIAGE_QUEUE = f"""
SELECT interaction_id, qa_score, judge_score, abs(qa_score - judge_score) AS disagreement,
    CASE WHEN disagreement IS NULL THEN 'UNSCORED' WHEN disagreement = 1 THEN 'LOW' ELSE 'HIGH' END AS review_priority,
    full_transcript[:150] AS transcript_preview
FROM {_JUDGED_CALLS} WHERE disagreement IS DISTINCT FROM 0"""

AGREEMENT_ALERTS = f"""
SELECT {sql.utc_date("evaluated_at")} AS eval_date, count(*) AS total_evaluated,
    {sql.count_if("gap <= 1")} AS within_1_point, {sql.percent("gap <= 1")} AS pct_within_1_point,
    {sql.mean("gap")} AS mean_absolute_error, 5 * within_1_point < 4 * total_evaluated AS alert
FROM (SELECT *, abs(qa_score - judge_score) AS gap FROM {_SCORE_PAIRS}) GROUP BY eval_date"""

PUBLISH_GATED_DASHBOARD = f"""
SELECT 'PASS' AS quality_gate, {sql.headline_metrics(REPORTED_CRITERIA)},
    {sql.mean("greeting_adherence", 3)} AS avg_script_adherence
FROM gold_scorecard HAVING (SELECT {QUALITY_GATE_STATUS} FROM {_SCORE_PAIRS}) = 'PASS'"""

EVAL_DATASET = f"""
SELECT interaction_id, full_transcript AS transcript, length(full_transcript) > 20000 AS exceeds_judge_context,
    round_even(overall_qa_score, 0) AS expected_score, {sql.each("@_score AS expected_@", CALIBRATED_CRITERIA)},
    call_summary AS expected_summary
FROM gold_scorecard"""

_YES_NO_ANSWER = f"regexp_extract(lower(reply), '^[{sql.WHITESPACE_CHARS}]*(yes|no)[{sql.WHITESPACE_CHARS}]*$', 1)"
_GUIDELINE_VERDICT_TEMPLATE = f"""(SELECT nullif({_YES_NO_ANSWER}, '') = 'yes' FROM {sql.latest_reply("@")}
    WHERE subject_id = interaction_id) AS @"""
_RULE_VERDICTS = rf"""round_even(overall_qa_score, 0) AS expected_score, score AS judge_score,
    coalesce(score - expected_score BETWEEN -1 AND 1, false) AS score_accuracy,
    coalesce(score <= expected_score + 1, true) AS score_inflation_check,
    list_count([{", ".join(score_columns(CALIBRATED_CRITERIA))}]) = 4 AS rubric_completeness,
    coalesce(length(summary) > 9 AND NOT regexp_full_match(summary, '\d+'), false) AS summary_quality"""
_VERDICTS = f"""(
SELECT interaction_id, evaluated_at, {_RULE_VERDICTS},
    coalesce(score BETWEEN 2 AND 4, true) AS score_not_extreme, {sql.each(_GUIDELINE_VERDICT_TEMPLATE, _GUIDELINE_SCORERS)}
FROM gold_scorecard LEFT JOIN {parse_rescore_replies(sql.latest_reply("rescore"))} ON subject_id = interaction_id)"""

SCORER_VERDICTS = (
    f"SELECT * EXCLUDE (evaluated_at, {', '.join(_GUIDELINE_SCORERS)}) FROM {_VERDICTS}"
)


def _pass_rates(verdicts: str) -> str:
    return f"""SELECT *, {sql.ratio("passed", "judged", 4)} AS pass_rate FROM (
        SELECT unnest([{sql.each("{scorer: '@', judged: count(@), passed: count(*) FILTER (@)}", _SCORERS)}],
            recursive := true)
        FROM {verdicts})"""


EVALUATE_SCORERS = _pass_rates(_VERDICTS)

TRANSCRIPTS_TO_VALIDATION = f"""
WITH scored AS MATERIALIZED ({SCORED_CONVERSATIONS}),
gradings AS (
    SELECT subject_id, arg_max(reply, (task = 'rescore', replied_at, reply_id)) AS reply
    FROM model_replies WHERE task IN ('rescore', 'judge') AND reply <> '' GROUP BY subject_id),
conduct AS (
    SELECT interaction_id, {sql.each("bool_and(passed) FILTER (guideline = '@') AS @", _GUIDELINE_SCORERS)}
    FROM ({GUIDELINE_VERDICTS}) GROUP BY interaction_id),
verdicts AS (
    SELECT {_RULE_VERDICTS}, {", ".join(_GUIDELINE_SCORERS)} FROM scored JOIN conduct USING (interaction_id)
    LEFT JOIN {parse_rescore_replies("gradings")} ON subject_id = interaction_id),
gate AS (
    SELECT count(*) AS total_evaluated, {QUALITY_GATE_STATUS} AS quality_gate FROM {judged("scored")} WHERE judge_score IS NOT NULL)
SELECT *, {sql.each("(SELECT @ FROM gate) AS @", ("total_evaluated", "quality_gate"))}
FROM ({_pass_rates("verdicts")})"""

CALIBRATED_JUDGING_RUN = f"""
SELECT *, abs(qa_score - round(calibrated_score)) AS disagreement,
    coalesce(['NONE', 'LOW', 'HIGH'][1 + sign(disagreement) + (disagreement >= 2)::INT], 'UNSCORED') AS review_priority
FROM (
    SELECT interaction_id, qa_score, model_name, judge_score, pairs IS NOT NULL AS was_calibrated,
        coalesce(round(calibrated_score + 1e-12, 6), judge_score) AS calibrated_score
    FROM {judged(f"({SCORED_CONVERSATIONS})")} LEFT JOIN (
        SELECT subject_id AS interaction_id, arg_max(model_name, (replied_at, reply_id)) AS model_name
        FROM model_replies WHERE task = 'judge' AND reply <> '' GROUP BY subject_id) USING (interaction_id)
    LEFT JOIN ({RECALIBRATE_JUDGE}) USING (model_name, judge_score))"""

SETTLE_REVIEW_QUEUE = f"""
SELECT interaction_id, overall_qa_score,
    CASE WHEN gap >= 2 THEN 'HIGH' WHEN gap = 1 THEN 'LOW' WHEN gap = 0 THEN 'NONE' ELSE 'UNSCORED' END
        AS review_priority,
    if(review_id IS NULL, if(gap = 0, 'not_needed', 'open'),
        if(round(human_overall_score) = qa_score, 'confirmed', 'corrected')) AS review_state,
    review_id, coalesce(human_overall_score, overall_qa_score) AS final_score
FROM (SELECT *, abs(qa_score - judge_score) AS gap FROM {_JUDGED_CALLS}) LEFT JOIN (
    FROM human_reviews WHERE reviewer_status = 'approved' AND human_overall_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
) USING (interaction_id)"""


def _tokenize_claim(text: str) -> str:
    """Build a SQL expression that splits ``text`` into lowercase tokens.

    Punctuation between digits is replaced with placeholder letters so that numbers stay single tokens.
    Each replacement runs twice because matches cannot overlap: one pass skips every other separator in "1.2.3".
    """
    text = f"lower(coalesce({text}, ''))"
    for separator, placeholder in 2 * [(".", "P"), (",", "C"), (":", "T")]:
        text = rf"regexp_replace({text}, '([0-9])[{separator}]([0-9])', '\1{placeholder}\2', 'g')"
    return rf"regexp_extract_all({text}, '[\pL\pN]+')"


def _occurs_in_transcript(tokens: str) -> str:
    return f"""EXISTS (FROM openings WHERE openings.n = claims.n AND said[start:start + len({tokens}) - 1] = {tokens})"""


# Expected output of judge_summary_faithfulness, excluding the rationale.
SUMMARY_VERDICTS = rf"""
WITH calls AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM gold_scorecard),
turns AS (
    SELECT n, {_tokenize_claim("turn")} AS said FROM (
        SELECT n, unnest(regexp_split_to_array(full_transcript, '(^|\n)(\[[^\]\n]*\] )?\p{{Lu}}+: ')) AS turn
        FROM calls)),
openings AS MATERIALIZED (
    FROM (SELECT *, unnest(range(1, len(said) + 1)) AS start FROM turns)
    WHERE start = 1 OR said[start - 1] NOT IN ('no', 'not', 'never')),
pieces AS MATERIALIZED (
    SELECT n, row_number() OVER () AS claim, {_tokenize_claim("piece")} AS stated
    FROM (SELECT n, unnest(string_split(call_summary, ';')) AS piece FROM calls)),
places AS (SELECT *, unnest(range(1, len(stated) + 1)) AS place FROM pieces),
phrases AS (
    SELECT evidence, {_tokenize_claim("phrase")} AS wording, {_tokenize_claim("evidence")} AS proof FROM summary_phrases),
struck AS (
    SELECT claim, unnest(range(place, place + len(wording))) AS place
    FROM (FROM places JOIN phrases ON stated[place:place + len(wording) - 1] = wording) claims
    WHERE evidence IS NULL OR {_occurs_in_transcript("proof")}),
runs AS (
    SELECT n, claim, list(stated[place] ORDER BY place) AS run FROM (
        SELECT *, place - row_number() OVER (PARTITION BY claim ORDER BY place) AS island
        FROM places ANTI JOIN struck USING (claim, place))
    GROUP BY n, claim, island),
invented AS (SELECT n, count(DISTINCT claim) AS found FROM runs claims WHERE NOT {_occurs_in_transcript("run")} GROUP BY n),
weighted AS (
    SELECT n, round(sum(weight * score) / nullif(sum(weight), 0), 6) AS weighted_score
    FROM (UNPIVOT calls ON {", ".join(score_columns(TRANSCRIPT_CRITERIA))} INTO NAME scored VALUE score)
    JOIN qa_rubric ON rubric_set = 'transcript' AND scored = category || '_score'
    WHERE score BETWEEN 1 AND 5 GROUP BY n)
SELECT interaction_id, call_summary,
    CASE WHEN len({sql.words("call_summary")}) > 0 THEN coalesce(found, 0)::INT END AS invented_claims,
    invented_claims = 0 AS summary_faithful,
    round(abs(overall_qa_score - weighted_score), 6) <= 0.5 AS score_consistent
FROM calls LEFT JOIN invented USING (n) LEFT JOIN weighted USING (n)"""

_PASS_RATE_TEMPLATE = sql.ratio("count(*) FILTER (@)", "count(@)", 4)

VALIDATION_PANEL = f"""
SELECT evaluated_at, coalesce(pairs, 0) AS total_evaluated, coalesce(gate, 'FAIL') AS quality_gate,
    {sql.each("@_pct", _SCORERS)}
FROM (SELECT {_WEEK} AS week, max(evaluated_at) AS evaluated_at FROM gold_scorecard GROUP BY week)
LEFT JOIN (SELECT {_WEEK} AS week, count(*) AS pairs, {QUALITY_GATE_STATUS} AS gate FROM {_SCORE_PAIRS} GROUP BY week) USING (week)
LEFT JOIN (
    SELECT {_WEEK} AS week, {sql.each(f"(((10000 * {_PASS_RATE_TEMPLATE})::INT + 50) // 100) AS @_pct", _SCORERS)}
    FROM {_VERDICTS} GROUP BY week ORDER BY week DESC LIMIT 1) USING (week)"""

_SAMPLE_COLUMNS = (
    "overall_qa_score",
    "agent_name",
    "queue",
    *score_columns(CALIBRATED_CRITERIA),
)

CALIBRATION_SAMPLE = f"""
SELECT round(overall_qa_score)::INT AS score_band,
    (row_number() OVER (PARTITION BY round(overall_qa_score) ORDER BY md5(interaction_id)))::INT AS place,
    interaction_id, {", ".join(_SAMPLE_COLUMNS)}
FROM (FROM gold_scorecard WHERE overall_qa_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY evaluated_at DESC, {sql.ascending(_SAMPLE_COLUMNS)}) = 1)
QUALIFY place <= 10"""

HUMAN_AGREEMENT = f"""
SELECT {_agreement_metrics("human_score")},
    if(5 * {sql.count_if("abs(qa_score - human_score) <= 1")} >= 4 * nullif(count(*), 0), 'PASS', 'FAIL') AS quality_gate
FROM (SELECT round(overall_qa_score) AS qa_score, round(human_score) AS human_score
    FROM gold_scorecard JOIN {sql.HUMAN_SCORES} USING (interaction_id))"""
