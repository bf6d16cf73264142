"""DuckDB reference SQL for the ``learning`` queries."""

from convoqa.queries.scoring_sql import JUDGE_VERDICT
from convoqa.queries.shared_sql import HUMAN_SCORES

RECALIBRATE_JUDGE = f"""
WITH points AS (
    SELECT model_name, {JUDGE_VERDICT} AS judge_score, count(*) AS pairs, sum(human_score) AS total
    FROM (SELECT subject_id, model_name, arg_max(reply, (replied_at, reply_id)) AS reply
        FROM model_replies WHERE task = 'judge' AND reply <> '' GROUP BY 1, 2)
    JOIN {HUMAN_SCORES} ON interaction_id = subject_id WHERE judge_score IS NOT NULL GROUP BY 1, 2),
runs AS (
    SELECT model_name, low, high, sum(total) / sum(pairs) AS pooled
    FROM points JOIN range(1, 6) lows(low) ON low <= judge_score JOIN range(1, 6) highs(high) ON high >= judge_score
    GROUP BY 1, 2, 3)
SELECT model_name, judge_score, pairs, total / pairs AS mean_human_score, min(largest) AS calibrated_score FROM (
    SELECT points.*, high, max(pooled) AS largest
    FROM points JOIN runs ON runs.model_name = points.model_name AND judge_score BETWEEN low AND high GROUP BY ALL)
GROUP BY ALL"""

# Covers all columns of revise_judge_prompt except the prompt text.
VERSION_ACCURACIES = f"""
WITH versions AS (
    SELECT n::INT AS prompt_version, (TIMESTAMP '2025-09-01' + to_months(n::INT)) AT TIME ZONE 'UTC' AS revised_at
    FROM range(1, 5) numbers(n)),
verdicts AS (
    SELECT interaction_id, prompt_version, {JUDGE_VERDICT} AS verdict
    FROM (SELECT interaction_id, prompt_version, arg_max(reply, (replied_at, trial_id)) AS reply
        FROM judge_trials WHERE reply <> '' GROUP BY 1, 2)),
golden AS (
    SELECT prompt_version, interaction_id, round(arg_max(human_overall_score, (reviewed_at, review_id))) AS human
    FROM versions JOIN human_reviews ON reviewed_at < revised_at SEMI JOIN gold_scorecard USING (interaction_id)
    WHERE reviewer_status = 'approved' AND human_overall_score BETWEEN 1 AND 5 GROUP BY 1, 2),
graded AS (
    FROM golden LEFT JOIN verdicts USING (interaction_id, prompt_version)
    LEFT JOIN (SELECT interaction_id, prompt_version + 1 AS prompt_version, verdict AS earlier FROM verdicts)
    USING (interaction_id, prompt_version))
SELECT prompt_version, revised_at, count(human) AS golden_calls, count(*) FILTER (earlier <> human) AS corrections,
    count(earlier * verdict) AS compared,
    avg((abs(verdict - human) <= 1)::INT) FILTER (earlier IS NOT NULL) AS accuracy,
    avg((abs(earlier - human) <= 1)::INT) FILTER (verdict IS NOT NULL) AS previous_accuracy,
    CASE WHEN accuracy >= 0.8 THEN 'PASS' ELSE 'FAIL' END AS quality_gate
FROM versions LEFT JOIN graded USING (prompt_version) GROUP BY 1, 2"""
