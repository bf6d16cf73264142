"""Measure how well QA scores agree with a judge model and with supervisor reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.numbers import round_half_up, mean, percent, settled
from convoqa.functions.replies import parse_verdict_score
from convoqa.functions.times import utc_date, utc_week
from convoqa.models import prompts
from convoqa.models.backends import Backend
from convoqa.operators.relational import (
    first_per_key,
    latest_per_key,
    skew_join,
    top_k_per_key,
)
from convoqa.operators.reports import AVG_SCORE, FLAGGED_COUNT
from convoqa.sources.tables import GOLDEN_SET
from convoqa.vocabulary import CALIBRATED_CRITERIA, score_columns

MAX_MEAN_GAP = 1.0
MIN_AGREEMENT_PERCENT = 80

REVIEW_RECENCY_ORDER = ("reviewed_at", "review_id")

_JUDGE_PASSTHROUGH_COLUMNS = (
    "interaction_id",
    "agent_name",
    "queue",
    "overall_qa_score",
    "requires_human_review",
)
_ABS_SCORE_DIFF = "abs(qa_score - judge_score)"
REVIEW_PRIORITY = f"""CASE WHEN {_ABS_SCORE_DIFF} IS NULL THEN 'UNSCORED'
    WHEN {_ABS_SCORE_DIFF} >= 2 THEN 'HIGH' WHEN {_ABS_SCORE_DIFF} = 1 THEN 'LOW' END"""


def judge_calls(
    scorecard: DataFrame,
    judge: Backend,
    prompt: prompts.Prompt = prompts.JUDGE,
    keep: Sequence[str] = _JUDGE_PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Return each call's ``keep`` columns, rounded ``qa_score`` and ``judge_score`` (null if unparseable)."""
    return judge.ask_signed(
        scorecard, "interaction_id", "full_transcript", prompt
    ).selectExpr(
        *keep,
        "round(overall_qa_score) AS qa_score",
        f"{parse_verdict_score(prompt.reply_column)} AS judge_score",
        "model_name",
        f"{prompt.version} AS prompt_version",
        "left(full_transcript, 150) AS transcript_preview",
        "evaluated_at",
    )


def apply_calibrated_scores(judged: DataFrame) -> DataFrame:
    """Replace ``judge_score`` with ``calibrated_score`` rounded to an integer."""
    return judged.withColumn(
        "judge_score", expr(f"int({round_half_up('calibrated_score', 0)})")
    )


def route_by_calibrated_score(judged: DataFrame) -> DataFrame:
    """Return each call's raw and calibrated judge scores, with a review priority based on the calibrated score."""
    return apply_calibrated_scores(
        judged.withColumn("verdict", col("judge_score"))
    ).selectExpr(
        "interaction_id",
        "qa_score",
        "model_name",
        "verdict AS judge_score",
        "was_calibrated",
        "calibrated_score",
        f"{_ABS_SCORE_DIFF} AS disagreement",
        f"coalesce({REVIEW_PRIORITY}, 'NONE') AS review_priority",
    )


def count_within_one_point(reference_col: str) -> str:
    """Build an aggregate that counts the calls whose ``qa_score`` is within one point of ``reference_col``."""
    return f"count_if(abs(qa_score - {reference_col}) <= 1)"


def meets_agreement_threshold(
    agreement_count: str, total: str, min_percent: float
) -> str:
    """Build a predicate that ``total`` is positive and ``agreement_count`` is at least ``min_percent`` of it."""
    return f"({total} > 0 AND 100 * {agreement_count} >= {min_percent} * {total})"


def agreement_metrics(reference_col: str) -> dict[str, str]:
    """Build aggregates comparing ``qa_score`` with ``reference_col``, over the calls where the latter is not null.

    A null ``qa_score`` counts as a disagreement.
    """
    pair_count = f"count({reference_col})"
    return {
        "total_evaluated": pair_count,
        "mean_absolute_error": mean(f"abs(qa_score - {reference_col})"),
        "pct_within_1_point": percent(
            count_within_one_point(reference_col), pair_count
        ),
        "pct_exact_match": percent(f"count_if(qa_score = {reference_col})", pair_count),
        "avg_qa_score": mean(_paired_score(reference_col)),
        f"avg_{reference_col}": mean(reference_col),
    }


def _paired_score(reference_col: str) -> str:
    return f"IF({reference_col} IS NULL, NULL, qa_score)"


def _quality_gate_metrics(
    max_mean_gap: float, min_percent: float = 0
) -> dict[str, str]:
    mean_gap = settled(f"abs(avg({_paired_score('judge_score')}) - avg(judge_score))")
    meets_threshold = meets_agreement_threshold(
        count_within_one_point("judge_score"), "count(judge_score)", min_percent
    )
    gate_status = (
        f"IF({mean_gap} <= {max_mean_gap} AND {meets_threshold}, 'PASS', 'FAIL')"
    )
    return agreement_metrics("judge_score") | {"quality_gate": gate_status}


def quality_gate(
    judged: DataFrame, max_mean_gap: float = MAX_MEAN_GAP, min_percent: float = 0
) -> DataFrame:
    """Return one row of agreement metrics with the run timestamp.

    The gate passes if the two mean scores differ by at most ``max_mean_gap`` and at least
    ``min_percent`` of the calls agree within one point. It fails on empty input.
    """
    return judged.agg(
        *aliased_columns(
            evaluated_at="current_timestamp()",
            **_quality_gate_metrics(max_mean_gap, min_percent),
        )
    )


def weekly_quality_gates(
    judged: DataFrame, max_mean_gap: float = MAX_MEAN_GAP
) -> DataFrame:
    """Compute ``quality_gate`` per UTC week, using the week's latest evaluation time as the timestamp."""
    agg_cols = aliased_columns(
        evaluated_at="max(evaluated_at)", **_quality_gate_metrics(max_mean_gap)
    )
    return (
        judged.groupBy(*aliased_columns(week=utc_week("evaluated_at")))
        .agg(*agg_cols)
        .drop("week")
    )


def agreement_alerts(
    judged: DataFrame, min_percent: float = MIN_AGREEMENT_PERCENT
) -> DataFrame:
    """Compute agreement per UTC day, setting ``alert`` on days when it drops below ``min_percent``."""
    metrics = agreement_metrics("judge_score")
    agreement_count = count_within_one_point("judge_score")
    agg_cols = aliased_columns(
        total_evaluated=metrics["total_evaluated"],
        within_1_point=agreement_count,
        pct_within_1_point=metrics["pct_within_1_point"],
        mean_absolute_error=metrics["mean_absolute_error"],
        alert=f"NOT {meets_agreement_threshold(agreement_count, 'count(*)', min_percent)}",
    )
    return (
        judged.filter("judge_score IS NOT NULL")
        .groupBy(*aliased_columns(eval_date=utc_date("evaluated_at")))
        .agg(*agg_cols)
    )


def triage_queue(judged: DataFrame) -> DataFrame:
    """Return the calls that need supervisor review because the two scores differ or one is missing."""
    return judged.selectExpr(
        "interaction_id",
        "qa_score",
        "judge_score",
        f"{_ABS_SCORE_DIFF} AS disagreement",
        f"{REVIEW_PRIORITY} AS review_priority",
        "transcript_preview",
    ).filter("review_priority IS NOT NULL")


def judged_leaderboard(judged: DataFrame) -> DataFrame:
    """Rank agents by mean score, highest first, and count each agent's high-priority judge disagreements."""
    agg_cols = aliased_columns(
        calls_evaluated="count(*)",
        calls_parsed="count(overall_qa_score)",
        avg_score=AVG_SCORE,
        flagged_calls=FLAGGED_COUNT,
        high_priority_reviews=f"count_if({REVIEW_PRIORITY} = 'HIGH')",
    )
    return (
        judged.groupBy("agent_name")
        .agg(*agg_cols)
        .orderBy(desc("avg_score"), "agent_name")
    )


def approved_reviews(reviews: DataFrame) -> DataFrame:
    """Return the approved reviews in the golden set schema."""
    return reviews.filter("reviewer_status = 'approved'").selectExpr(
        *GOLDEN_SET.columns
    )


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the approved reviews with an overall score between 1 and 5."""
    return approved_reviews(reviews).filter("human_overall_score BETWEEN 1 AND 5")


def latest_human_scores(reviews: DataFrame) -> DataFrame:
    """Return each reviewed call's ``human_score`` from its latest approved review with an in-range score."""
    valid_df = valid_reviews(reviews)
    scores_df = valid_df.selectExpr(
        "interaction_id", "human_overall_score AS human_score", *REVIEW_RECENCY_ORDER
    )
    return latest_per_key(scores_df, ["interaction_id"], REVIEW_RECENCY_ORDER).drop(
        "review_id"
    )


def final_scores(judged: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each call's ``final_score`` from the latest supervisor decision, falling back to the model's score.

    ``review_state`` indicates whether the decision confirmed or corrected the rounded score or,
    if there is no decision, whether a review is open or not needed.
    """
    review_state = f"""CASE WHEN round(human_overall_score) = qa_score THEN 'confirmed'
        WHEN review_id IS NOT NULL THEN 'corrected'
        WHEN {REVIEW_PRIORITY} IS NULL THEN 'not_needed' ELSE 'open' END"""
    latest_df = latest_per_key(decisions, ["interaction_id"], REVIEW_RECENCY_ORDER)
    return skew_join(judged, latest_df, "interaction_id", "left").selectExpr(
        "interaction_id",
        "overall_qa_score",
        f"coalesce({REVIEW_PRIORITY}, 'NONE') AS review_priority",
        f"{review_state} AS review_state",
        "review_id",
        "coalesce(human_overall_score, overall_qa_score) AS final_score",
    )


def human_agreement(
    scorecard: DataFrame, reviews: DataFrame, min_percent: float = MIN_AGREEMENT_PERCENT
) -> DataFrame:
    """Summarise agreement with supervisors in one row. The gate passes if at least ``min_percent`` agree within one point."""
    pairs_df = skew_join(
        scorecard, latest_human_scores(reviews), "interaction_id"
    ).selectExpr(
        "round(overall_qa_score) AS qa_score", "round(human_score) AS human_score"
    )
    gate_status = f"IF({meets_agreement_threshold(count_within_one_point('human_score'), 'count(*)', min_percent)}, 'PASS', 'FAIL')"
    return pairs_df.agg(
        *aliased_columns(**agreement_metrics("human_score"), quality_gate=gate_status)
    )


def calibration_sample(scorecard: DataFrame, per_band: int = 10) -> DataFrame:
    """Return a deterministic stratified sample of ``per_band`` calls per rounded score, for supervisors to grade."""
    output_cols = [
        "overall_qa_score",
        "agent_name",
        "queue",
        *score_columns(CALIBRATED_CRITERIA),
    ]
    eligible_df = scorecard.filter("overall_qa_score BETWEEN 1 AND 5").selectExpr(
        "interaction_id", "evaluated_at", *output_cols
    )
    calls_df = first_per_key(
        eligible_df, ["interaction_id"], ["-unix_micros(evaluated_at)"]
    ).selectExpr(
        "*",
        "cast(round(overall_qa_score) AS int) AS score_band",
        "md5(interaction_id) AS draw",
    )
    sample_df = top_k_per_key(
        calls_df, ["score_band"], ["draw", "interaction_id"], per_band, "place"
    )
    return sample_df.selectExpr("score_band", "place", "interaction_id", *output_cols)
