"""Validate scores against a judge model and maintain the calibration history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from convoqa.learning.judge_calibration import apply_calibration
from convoqa.models import prompts
from convoqa.models.backends import Backend
from convoqa.models.rubric import Rubric
from convoqa.operators import agreement, faithfulness, scorers
from convoqa.operators.relational import filter_by_keys, union_all
from convoqa.plans.judge_tuning import get_current_prompt
from convoqa.session import materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    JUDGE_CALIBRATION,
    JUDGED_CALLS,
    METRICS,
    REVIEW_DECISIONS,
    REVIEW_QUEUE,
    SUMMARY_VERDICTS,
    VERDICTS,
)

log = logging.getLogger(__name__)


class QualityGateError(Exception):
    """Raised when scores cannot be published because the latest calibration run is missing or failed."""


def judge_scorecard(
    namespace: Namespace, scorecard: DataFrame, judge: Backend
) -> DataFrame:
    """Score every call once with the judge, and store the raw and calibrated scores.

    Uses the latest judge prompt stored in the namespace and applies the stored calibration to the verdicts.
    """
    judged = agreement.judge_calls(scorecard, judge, get_current_prompt(namespace))
    namespace.overwrite(
        JUDGED_CALLS,
        apply_calibration(judged, namespace.read_if_any(JUDGE_CALIBRATION)),
    )
    return namespace.read(JUDGED_CALLS)


def record_quality_gate(
    namespace: Namespace, judged: DataFrame, min_percent: float = 0
) -> DataFrame:
    """Add a calibration run to the metrics history and return its row.

    A run with the same metrics as the latest one is a rerun: it replaces that row and keeps its pass rates.
    """
    runs = agreement.quality_gate(judged, min_percent=min_percent)
    history = namespace.find(METRICS)
    if history is not None:
        run = materialize(runs)
        metrics = run.drop("evaluated_at")
        if _latest_run(history).selectExpr(*metrics.columns).first() == metrics.first():
            run = _latest_run(history).withColumn(
                "evaluated_at", run.select("evaluated_at").scalar()
            )
            history = history.exceptAll(_latest_run(history))
        runs = union_all([history, run])
    namespace.overwrite(METRICS, runs)
    return _latest_run(namespace.read(METRICS))


def record_weekly_history(namespace: Namespace, judged: DataFrame) -> DataFrame:
    """Overwrite the metrics history with one run per week of scored calls, and return it."""
    namespace.overwrite(METRICS, agreement.weekly_quality_gates(judged))
    return namespace.read(METRICS)


def enforce_gate(namespace: Namespace) -> DataFrame:
    """Return the latest calibration run, or raise ``QualityGateError`` if it is missing or did not pass."""
    history = namespace.find(METRICS)
    run = None if history is None else _latest_run(history).first()
    if run is None:
        raise QualityGateError("No calibration run is on record.")
    if run.avg_qa_score is not None:
        log.info(
            "Calibration gap, scorer minus judge: %+.2f.",
            run.avg_qa_score - run.avg_judge_score,
        )
    if run.quality_gate != "PASS":
        raise QualityGateError(
            f"Calibration failed, with mean scores of {run.avg_qa_score} and {run.avg_judge_score}."
        )
    return _latest_run(history)


def route_reviews(namespace: Namespace, judged: DataFrame) -> DataFrame:
    """Rebuild the review queue, excluding calls with a review decision, and return it by descending disagreement."""
    queue = agreement.triage_queue(judged)
    decisions = namespace.find(REVIEW_DECISIONS)
    if decisions is not None:
        queue = filter_by_keys(queue, decisions.select("interaction_id"), "left_anti")
    counts = namespace.overwrite(
        REVIEW_QUEUE,
        queue,
        queued="count(*)",
        high="count_if(review_priority = 'HIGH')",
    )
    log.info(
        "Queued %(queued)d calls for review, %(high)d of them with high priority.",
        counts,
    )
    return namespace.read(REVIEW_QUEUE).orderBy(desc("disagreement"), "interaction_id")


def evaluate_scorers(
    namespace: Namespace,
    scorecard: DataFrame,
    judge: Backend,
    context: int | None = None,
) -> DataFrame:
    """Rescore every call with the judge, apply the seven evaluation scorers, and return their pass rates.

    Per-call verdicts are stored, and the pass rates are added to the latest calibration run.
    """
    rescored = scorers.rescore(
        scorers.build_eval_dataset(scorecard),
        judge,
        prompts.CONDUCT_GUIDELINES,
        context,
    )
    namespace.overwrite(
        VERDICTS, scorers.apply_scorers(rescored, scorers.EVALUATION_SCORERS)
    )
    rates = materialize(
        scorers.pass_rates(namespace.read(VERDICTS), scorers.EVALUATION_SCORERS)
    )
    update_latest_metrics(
        namespace, {f"{rate.scorer}_mean": rate.pass_rate for rate in rates.collect()}
    )
    return rates


def judge_summaries(
    namespace: Namespace,
    scorecard: DataFrame,
    phrases: DataFrame,
    rubric: Rubric,
    judge: Backend | None = None,
) -> DataFrame:
    """Check the faithfulness of every summary and overall score, and store the verdicts with per-claim evidence."""
    verdicts = faithfulness.judge_faithfulness(scorecard, phrases, rubric, judge)
    count_exprs = {"checked": "count(*)", "failed": "count_if(NOT summary_faithful)"}
    counts = namespace.overwrite(SUMMARY_VERDICTS, verdicts, **count_exprs)
    log.info(
        "%(failed)d of %(checked)d summaries state something that their call does not.",
        counts,
    )
    return namespace.read(SUMMARY_VERDICTS)


def update_latest_metrics(
    namespace: Namespace, metrics: dict[str, float | None]
) -> None:
    """Set ``metrics`` on the latest calibration run only, adding any missing columns."""
    history = namespace.find(METRICS)
    if history is None:
        log.warning(
            "No calibration run is on record, so %s were not stored.",
            ", ".join(metrics),
        )
        return
    is_latest = col("evaluated_at") == history.selectExpr("max(evaluated_at)").scalar()
    updates = {
        name: when(is_latest, value)
        .otherwise(col(name) if name in history.columns else None)
        .cast("double")
        for name, value in metrics.items()
    }
    namespace.overwrite(METRICS, history.withColumns(updates))


def _latest_run(history: DataFrame) -> DataFrame:
    return history.orderBy(desc("evaluated_at")).limit(1)
