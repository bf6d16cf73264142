"""Supervisor reports and ad hoc analyst queries."""

from pyspark.sql import DataFrame, SparkSession

from convoqa.operators import questions, reports
from convoqa.operators.reports import AUDIO_LAYOUT, TRANSCRIPT_LAYOUT
from convoqa.plans import dashboards
from convoqa.queries.inputs import QueryInputs
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import BRONZE, GOLD, SCORECARD, SILVER
from convoqa.vocabulary import AUDIO_CRITERIA, TRANSCRIPT_CRITERIA, score_columns


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of scored, parsed and flagged transcripts, with summary statistics for their scores."""
    return reports.scoring_summary(QueryInputs(spark, data_dir).read(SCORECARD))


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transcript flow's agents by mean score."""
    return reports.agent_leaderboard(
        QueryInputs(spark, data_dir).read(SCORECARD), TRANSCRIPT_LAYOUT
    )


def queue_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transcript flow's queues by mean score."""
    return reports.queue_performance(
        QueryInputs(spark, data_dir).read(SCORECARD), TRANSCRIPT_LAYOUT
    )


def coaching_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the criteria on which each agent in the transcript flow needs coaching."""
    return reports.coaching_opportunities(QueryInputs(spark, data_dir).read(SCORECARD))


def flagged_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored transcripts flagged for human review, lowest score first."""
    return reports.outlier_calls(
        QueryInputs(spark, data_dir).read(SCORECARD), TRANSCRIPT_LAYOUT
    )


def lowest_scoring_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty lowest-scoring transcripts."""
    return reports.lowest_scoring_calls(QueryInputs(spark, data_dir).read(SCORECARD))


def criterion_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's mean score on each of the ten criteria, flagging means below 3."""
    averages_df = reports.criterion_averages(
        QueryInputs(spark, data_dir).read(SCORECARD), "agent_name", TRANSCRIPT_CRITERIA
    )
    return averages_df.selectExpr(
        "*", "coalesce(avg_score < 3, false) AS below_threshold"
    )


def agents_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agents who need coaching because their mean compliance score is below 3."""
    return questions.agents_below_threshold(
        QueryInputs(spark, data_dir).read(SCORECARD), TRANSCRIPT_LAYOUT, "compliance"
    )


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three agents overall and per queue."""
    return questions.top_agents(
        QueryInputs(spark, data_dir).read(SCORECARD), TRANSCRIPT_LAYOUT
    )


def division_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up call quality metrics by queue, division and grand total."""
    return questions.division_rollup(QueryInputs(spark, data_dir).read(SCORECARD))


def publish_audio_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven reports on assessed recordings and return the headline metrics row."""
    return dashboards.publish_audio_dashboard(
        Namespace.scratch(spark), QueryInputs(spark, data_dir).read(GOLD)
    )


def audio_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the audio flow's agents by mean score."""
    return reports.agent_leaderboard(
        QueryInputs(spark, data_dir).read(GOLD), AUDIO_LAYOUT
    )


def audio_queue_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the audio flow's queues by mean score, including the means of all five criteria."""
    return reports.queue_performance(
        QueryInputs(spark, data_dir).read(GOLD), AUDIO_LAYOUT, AUDIO_CRITERIA
    )


def coaching_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coaching priorities (urgent, warning or monitor) by agent and criterion for the audio flow."""
    return reports.coaching_priorities(QueryInputs(spark, data_dir).read(GOLD))


def outlier_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessed recordings flagged for human review, lowest score first."""
    return reports.outlier_calls(QueryInputs(spark, data_dir).read(GOLD), AUDIO_LAYOUT)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and quality metrics for assessed recordings."""
    return reports.daily_trend(QueryInputs(spark, data_dir).read(GOLD))


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean score of assessed recordings by category and sentiment."""
    return reports.sentiment_by_category(QueryInputs(spark, data_dir).read(GOLD))


def gold_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and counts of positive calls, flagged calls and categories for assessed recordings."""
    return reports.spot_check(QueryInputs(spark, data_dir).read(GOLD))


def recent_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent assessments."""
    return reports.recent_evaluations(QueryInputs(spark, data_dir).read(GOLD))


def recent_transcriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent transcriptions."""
    return reports.recent_transcriptions(QueryInputs(spark, data_dir).read(SILVER))


def longest_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen longest recordings in the bronze table."""
    return reports.longest_recordings(QueryInputs(spark, data_dir).read(BRONZE))


def score_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean of each score, by queue and by category."""
    metrics = ["overall_qa_score", *score_columns(AUDIO_CRITERIA)]
    return questions.score_by_period(
        QueryInputs(spark, data_dir).read(GOLD),
        ["queue_type", "call_category"],
        metrics,
    )


def filter_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessed recordings that match each saved filter."""
    inputs = QueryInputs(spark, data_dir)
    return questions.filter_calls(inputs.read(GOLD), inputs.requests("filter")).select(
        "request_id",
        "call_id",
        "agent_id",
        "queue_type",
        "sentiment",
        "overall_qa_score",
        "requires_human_review",
        "evaluated_at",
    )


def compliance_flag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of each compliance flag over the last thirty days of assessments."""
    return questions.compliance_flag_trend(QueryInputs(spark, data_dir).read(GOLD))
