"""Supervisor reports on scored calls.

Rows are not deduplicated, and scores are used as stored. A ``ReportLayout`` specifies the column names
of a gold table, so the same report works for both the transcript and audio pipelines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from convoqa.functions.expressions import literal, aliased_columns
from convoqa.functions.numbers import round_half_up, mean, percent
from convoqa.functions.text import capitalize
from convoqa.functions.times import utc_date
from convoqa.operators.relational import unpivot_expr, top_k
from convoqa.vocabulary import AUDIO_CRITERIA, REPORTED_CRITERIA, score_columns


@dataclass(frozen=True)
class ReportLayout:
    call: str
    agent: str
    queue: str
    criteria: tuple[str, ...]
    remarks: tuple[str, ...]


TRANSCRIPT_LAYOUT = ReportLayout(
    "interaction_id",
    "agent_name",
    "queue",
    REPORTED_CRITERIA,
    ("call_summary", "coaching_notes"),
)
AUDIO_LAYOUT = ReportLayout(
    "call_id",
    "agent_id",
    "queue_type",
    AUDIO_CRITERIA,
    ("compliance_flags", "coaching_notes"),
)

AVG_SCORE = mean("overall_qa_score")
FLAGGED_COUNT = "count_if(requires_human_review)"
EXCELLENT_COUNT = "count_if(overall_qa_score >= 4)"
POOR_COUNT = "count_if(overall_qa_score < 3)"

# Coaching tiers, most urgent first, mapped to their exclusive upper bound on the mean score.
COACHING_ACTIONS = {"URGENT": 2.5, "COACH": 3.5}
COACHING_PRIORITIES = {"URGENT": 2.0, "WARNING": 3.0, "MONITOR": 3.5}

SCORING_COUNTS = {
    "total_scored": "count(*)",
    "scores_parsed_ok": "count(greeting_score)",
    "flagged_calls": FLAGGED_COUNT,
}


def _criterion_means(criteria: Sequence[str]) -> dict[str, str]:
    return {f"avg_{criterion}": mean(f"{criterion}_score") for criterion in criteria}


def kpi_summary(gold: DataFrame, layout: ReportLayout) -> DataFrame:
    """Compute the overall KPIs, including script adherence if the table has ``greeting_adherence``."""
    agg_exprs = {
        "total_calls": "count(*)",
        "flagged_calls": FLAGGED_COUNT,
        "pct_flagged": percent(FLAGGED_COUNT),
        "avg_score": AVG_SCORE,
        **_criterion_means(layout.criteria),
    }
    if "greeting_adherence" in gold.columns:
        agg_exprs["avg_script_adherence"] = mean("greeting_adherence", 3)
    return gold.agg(*aliased_columns(**agg_exprs))


def scoring_summary(scorecard: DataFrame) -> DataFrame:
    """Return a run's scored, parsed and flagged call counts, with summary statistics for its scores."""
    return scorecard.agg(
        *aliased_columns(
            **SCORING_COUNTS,
            avg_score=AVG_SCORE,
            stddev_score="stddev_samp(overall_qa_score)",
            min_score="min(overall_qa_score)",
            max_score="max(overall_qa_score)",
            avg_greeting_adherence=mean("greeting_adherence", 3),
        )
    )


def spot_check(gold: DataFrame) -> DataFrame:
    """Compute four summary metrics for sanity-checking the evaluations."""
    return gold.agg(
        *aliased_columns(
            avg_qa_score=AVG_SCORE,
            positive_calls="count_if(sentiment = 'Positive')",
            flagged_calls=FLAGGED_COUNT,
            unique_categories="count(DISTINCT call_category)",
        )
    )


def agent_leaderboard(gold: DataFrame, layout: ReportLayout) -> DataFrame:
    """List agents by descending mean score, with their score range, criterion means and flagged call count."""
    agg_cols = aliased_columns(
        calls_evaluated="count(*)",
        avg_score=AVG_SCORE,
        min_score="min(overall_qa_score)",
        max_score="max(overall_qa_score)",
        **_criterion_means(layout.criteria),
        flagged_calls=FLAGGED_COUNT,
    )
    return (
        gold.groupBy(layout.agent)
        .agg(*agg_cols)
        .orderBy(desc("avg_score"), layout.agent)
    )


def queue_performance(
    gold: DataFrame, layout: ReportLayout, criteria: Sequence[str] = ("empathy",)
) -> DataFrame:
    """List queues by descending mean score, with their excellent, poor and flagged call counts."""
    agg_cols = aliased_columns(
        total_calls="count(*)",
        avg_score=AVG_SCORE,
        **_criterion_means(criteria),
        excellent_calls=EXCELLENT_COUNT,
        poor_calls=POOR_COUNT,
        pct_excellent=percent(EXCELLENT_COUNT),
        flagged_calls=FLAGGED_COUNT,
    )
    return (
        gold.groupBy(layout.queue)
        .agg(*agg_cols)
        .orderBy(desc("avg_score"), layout.queue)
    )


def criterion_averages(
    gold: DataFrame, agent_col: str, criteria: Sequence[str]
) -> DataFrame:
    """Return one row per agent and criterion, with ``scored_calls`` and the unrounded ``avg_score``."""
    agg_exprs = {
        name: {
            "scored_calls": f"count({name}_score)",
            "avg_score": f"avg({name}_score)",
        }
        for name in criteria
    }
    return gold.groupBy(agent_col).agg(expr(unpivot_expr("criterion", agg_exprs)))


def coaching_needs(
    gold: DataFrame, layout: ReportLayout, tiers: Mapping[str, float], tier_col: str
) -> DataFrame:
    """Return the agent and criterion pairs whose mean score falls into one of ``tiers``, lowest first."""
    when_clauses = " ".join(
        f"WHEN avg_score < {threshold} THEN {literal(name)}"
        for name, threshold in tiers.items()
    )
    return (
        criterion_averages(gold, layout.agent, layout.criteria)
        .filter(f"avg_score < {max(tiers.values())}")
        .selectExpr(
            layout.agent,
            "criterion",
            f"{round_half_up('avg_score', 2)} AS avg_criterion_score",
            f"CASE {when_clauses} END AS {tier_col}",
        )
        .orderBy("avg_criterion_score", layout.agent, "criterion")
    )


def coaching_opportunities(scorecard: DataFrame) -> DataFrame:
    """Return the transcript pipeline's coaching needs by agent and criterion, with the action needed."""
    return coaching_needs(
        scorecard, TRANSCRIPT_LAYOUT, COACHING_ACTIONS, "action_needed"
    )


def coaching_priorities(gold: DataFrame) -> DataFrame:
    """Return the audio pipeline's coaching needs by agent and criterion, in urgent, warning and monitor tiers."""
    return coaching_needs(gold, AUDIO_LAYOUT, COACHING_PRIORITIES, "coaching_priority")


def daily_trend(gold: DataFrame, timestamp_col: str = "evaluated_at") -> DataFrame:
    """Aggregate call volume and quality metrics per UTC day, newest first."""
    agg_cols = aliased_columns(
        calls_evaluated="count(*)",
        avg_score=AVG_SCORE,
        excellent_calls=EXCELLENT_COUNT,
        poor_calls=POOR_COUNT,
        flagged_calls=FLAGGED_COUNT,
    )
    return (
        gold.groupBy(*aliased_columns(eval_date=utc_date(timestamp_col)))
        .agg(*agg_cols)
        .orderBy(desc("eval_date"))
    )


def sentiment_by_category(gold: DataFrame) -> DataFrame:
    """Return the call count and mean score per category and case-normalized sentiment."""
    return (
        gold.selectExpr(
            "call_category",
            f"{capitalize('sentiment')} AS sentiment",
            "overall_qa_score",
        )
        .groupBy("call_category", "sentiment")
        .agg(*aliased_columns(call_count="count(*)", avg_qa_score=AVG_SCORE))
        .orderBy("call_category", "sentiment")
    )


def outlier_calls(gold: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return all calls flagged for human review, sorted by lowest score and then newest first."""
    score_cols = ["overall_qa_score", *score_columns(layout.criteria)]
    return (
        gold.filter("requires_human_review")
        .selectExpr(
            layout.call,
            layout.agent,
            layout.queue,
            *score_cols,
            *layout.remarks,
            "evaluated_at",
        )
        .orderBy("overall_qa_score", desc("evaluated_at"), layout.call)
    )


def lowest_scoring_calls(scorecard: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` lowest-scoring calls. Null scores sort first."""
    output_cols = [
        "overall_qa_score",
        "interaction_id",
        "agent_name",
        "queue",
        "sentiment",
        "call_category",
        "disposition",
        "protocol_adherence",
        "requires_human_review",
        "call_summary",
        "coaching_notes",
    ]
    return top_k(scorecard.selectExpr(*output_cols), output_cols, k)


def top_rows_by_column(df: DataFrame, sort_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``sort_col``, breaking ties on the remaining columns."""
    return top_k(
        df, [desc(sort_col), *(name for name in df.columns if name != sort_col)], k
    )


def recent_evaluations(gold: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recent evaluations, each with a preview of its coaching notes."""
    projected = gold.selectExpr(
        "evaluated_at",
        "filename",
        "agent_id",
        "queue_type",
        "overall_qa_score",
        "sentiment",
        "call_category",
        "requires_human_review",
        "left(coaching_notes, 100) AS coaching_preview",
    )
    return top_rows_by_column(projected, "evaluated_at", k)


def recent_transcriptions(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most recent transcriptions, each with a preview of its text."""
    preview_expr = "left(transcription, 120) AS transcription_preview"
    projected = silver.selectExpr(
        "transcribed_at", "filename", "agent_id", "word_count", preview_expr
    )
    return top_rows_by_column(projected, "transcribed_at", k)


def longest_recordings(bronze: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` longest recordings in the bronze table."""
    projected = bronze.selectExpr(
        "call_id", "filename", "agent_id", "call_duration_seconds"
    )
    return top_rows_by_column(projected, "call_duration_seconds", k)
