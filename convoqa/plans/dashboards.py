"""Publish supervisor reports as tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from convoqa.operators import reports, scorers
from convoqa.operators.reports import AUDIO_LAYOUT, TRANSCRIPT_LAYOUT
from convoqa.plans.calibration import enforce_gate
from convoqa.session import run_concurrently
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import Table


def report_table(name: str) -> Table:
    """Return the output table definition for the report ``name``."""
    return Table(f"report_{name}", f"Supervisors' report: {name.replace('_', ' ')}")


def published_scorecard_view(namespace: Namespace) -> str:
    """Return the name of the SQL view that exposes the scorecard once it has passed the quality gate."""
    return f"{namespace.name}_published_scorecard"


def gated_headline(scorecard: DataFrame) -> DataFrame:
    """Return the KPI summary of a scorecard that has already passed the quality gate."""
    return reports.kpi_summary(scorecard, TRANSCRIPT_LAYOUT).selectExpr(
        "'PASS' AS quality_gate", "*"
    )


def publish_transcript_dashboard(
    namespace: Namespace, scorecard: DataFrame
) -> DataFrame:
    """Publish the six transcript reports and the scorecard view, and return the KPI summary.

    Raises ``QualityGateError`` before publishing anything unless the latest calibration run passed.
    """
    calibration_run = enforce_gate(namespace)
    _publish(
        namespace,
        {
            "transcript_headline": gated_headline(scorecard),
            "transcript_validation": scorers.validation_panel(calibration_run),
            "transcript_agents": reports.agent_leaderboard(
                scorecard, TRANSCRIPT_LAYOUT
            ),
            "transcript_outliers": reports.outlier_calls(scorecard, TRANSCRIPT_LAYOUT),
            "transcript_queues": reports.queue_performance(
                scorecard, TRANSCRIPT_LAYOUT
            ),
            "transcript_coaching": reports.coaching_opportunities(scorecard),
        },
    )
    scorecard.createOrReplaceTempView(published_scorecard_view(namespace))
    return namespace.read(report_table("transcript_headline"))


def publish_audio_dashboard(namespace: Namespace, gold: DataFrame) -> DataFrame:
    """Publish the seven reports on assessed recordings, and return the KPI summary."""
    _publish(
        namespace,
        {
            "audio_headline": reports.kpi_summary(gold, AUDIO_LAYOUT),
            "audio_agents": reports.agent_leaderboard(gold, AUDIO_LAYOUT),
            "audio_outliers": reports.outlier_calls(gold, AUDIO_LAYOUT),
            "audio_queues": reports.queue_performance(
                gold, AUDIO_LAYOUT, AUDIO_LAYOUT.criteria
            ),
            "audio_coaching": reports.coaching_priorities(gold),
            "audio_daily_trend": reports.daily_trend(gold),
            "audio_sentiment": reports.sentiment_by_category(gold),
        },
    )
    return namespace.read(report_table("audio_headline"))


def _publish(namespace: Namespace, reports_by_name: Mapping[str, DataFrame]) -> None:
    writes = [
        partial(namespace.overwrite, report_table(name), df)
        for name, df in reports_by_name.items()
    ]
    run_concurrently(namespace.spark, writes)
