"""The transcript flow: stitch, score and judge exported lines, then publish reports if the quality gate passes."""

import logging

from pyspark.sql import DataFrame

from convoqa.models.backends import Backend
from convoqa.models.rubric import Rubric
from convoqa.operators import agreement, reports, scoring, stitching
from convoqa.plans import calibration, dashboards
from convoqa.plans.text_learning import load_line_models
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    CONVERSATIONS,
    CUES,
    INTERACTIONS,
    LINES,
    RUBRIC,
    SCORECARD,
)

log = logging.getLogger(__name__)


def rebuild_conversations(
    namespace: Namespace, lines: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Overwrite the silver table of stitched conversations and return it."""
    conversations = stitching.build_conversations(lines, interactions)
    summary = namespace.overwrite(
        CONVERSATIONS, conversations, **stitching.STITCH_SUMMARY_METRICS
    )
    log.info(
        "Stitched %(total_utterances)d lines into %(total_conversations)d conversations "
        "of %(avg_duration_seconds)s seconds on average.",
        summary,
    )
    return namespace.read(CONVERSATIONS)


def rebuild_scorecard(
    namespace: Namespace,
    conversations: DataFrame,
    rubric: Rubric,
    cues: DataFrame,
    scorer: Backend,
    annotator: Backend | None = None,
) -> DataFrame:
    """Overwrite and return the gold scorecard, using the namespace's name tagger and word vectors if trained."""
    scorecard = scoring.build_scorecard(
        conversations, rubric, cues, scorer, annotator, *load_line_models(namespace)
    )
    counts = namespace.overwrite(SCORECARD, scorecard, **reports.SCORING_COUNTS)
    log.info(
        "Scored %(total_scored)d calls: %(scores_parsed_ok)d parsed, %(flagged_calls)d flagged.",
        counts,
    )
    return namespace.read(SCORECARD)


def run_transcript_flow(
    source: DataFolder,
    namespace: Namespace,
    scorer: Backend,
    judge: Backend,
    annotator: Backend | None = None,
    validator: Backend | None = None,
) -> DataFrame:
    """Run the flow end to end and return the agent leaderboard, which is empty if the quality gate fails.

    If given, ``annotator`` replaces the cue phrases for labelling, summarisation and redaction, and ``validator``
    regrades every call for the seven scorers, whose pass rates then appear in the validation report.
    Every stage fully overwrites its table, so an interrupted run can safely be rerun.
    """
    conversations = rebuild_conversations(
        namespace, source.read(LINES), source.read(INTERACTIONS)
    )
    rubric = Rubric.load(source.read(RUBRIC), "transcript")
    scorecard = rebuild_scorecard(
        namespace, conversations, rubric, source.read(CUES), scorer, annotator
    )
    judged_calls = agreement.apply_calibrated_scores(
        calibration.judge_scorecard(namespace, scorecard, judge)
    )
    calibration.record_quality_gate(namespace, judged_calls)
    if validator is not None:
        calibration.evaluate_scorers(namespace, scorecard, validator)
    calibration.route_reviews(namespace, judged_calls)
    leaderboard = agreement.judged_leaderboard(judged_calls)
    try:
        dashboards.publish_transcript_dashboard(namespace, scorecard)
    except calibration.QualityGateError as error:
        log.warning("Nothing was published. %s", error)
        return leaderboard.limit(0)
    return leaderboard
