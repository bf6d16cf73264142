"""Queries that validate QA scores against a judge model and supervisor reviews."""

from pyspark.sql import DataFrame, SparkSession

from convoqa.functions.times import utc_week
from convoqa.models.backends import Backend, ReplayBackend
from convoqa.operators import agreement, call_cues, faithfulness, scorers, stitching
from convoqa.plans import (
    calibration,
    dashboards,
    judge_tuning,
    settling,
    transcript_flow,
)
from convoqa.queries.inputs import QueryInputs
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    CUES,
    INTERACTIONS,
    LINES,
    METRICS,
    REPLY_LOG,
    REVIEWS,
    SCORECARD,
    SUMMARY_DRAFTS,
    SUMMARY_PHRASES,
    VERDICTS,
)


def _judge_stored_calls(data: QueryInputs) -> DataFrame:
    return agreement.judge_calls(data.read(SCORECARD), data.logged_models())


def judge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded QA score and the judge score for each scored call."""
    judged = _judge_stored_calls(QueryInputs(spark, data_dir))
    return judged.select(
        "interaction_id", "agent_name", "queue", "qa_score", "judge_score"
    )


def judge_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scorer-judge agreement metrics and the status of the quality gate for publishing scores."""
    return calibration.record_quality_gate(
        Namespace.scratch(spark), _judge_stored_calls(QueryInputs(spark, data_dir))
    )


def triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that need human review because the scorer and judge disagree or a score is missing."""
    return calibration.route_reviews(
        Namespace.scratch(spark), _judge_stored_calls(QueryInputs(spark, data_dir))
    )


def agreement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily scorer-judge agreement, flagging days below 80 percent."""
    return agreement.agreement_alerts(_judge_stored_calls(QueryInputs(spark, data_dir)))


def publish_gated_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate, then publish the transcript reports. Return the headline row, or no rows if the quality gate fails."""
    data = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    calibration.record_quality_gate(namespace, _judge_stored_calls(data))
    try:
        return dashboards.publish_transcript_dashboard(namespace, data.read(SCORECARD))
    except calibration.QualityGateError:
        return dashboards.gated_headline(data.read(SCORECARD)).limit(0)


def eval_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full transcript with its expected scores."""
    return scorers.build_eval_dataset(QueryInputs(spark, data_dir).read(SCORECARD))


def scorer_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each call with the judge and return the verdict of each rule-based scorer."""
    data = QueryInputs(spark, data_dir)
    rules = (*scorers.RULE_SCORERS, scorers.NOT_EXTREME_SCORER)
    rescored = scorers.rescore(
        scorers.build_eval_dataset(data.read(SCORECARD)), data.logged_models()
    )
    verdicts = scorers.apply_scorers(rescored, rules)
    return verdicts.select(
        "interaction_id",
        "expected_score",
        "judge_score",
        *(rule.name for rule in rules),
    )


def evaluate_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate of each of the seven scorers, recorded on a new calibration run."""
    data = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    calibration.record_quality_gate(namespace, _judge_stored_calls(data))
    return calibration.evaluate_scorers(
        namespace,
        data.read(SCORECARD),
        data.logged_models(),
        scorers.JUDGE_CONTEXT_LIMIT,
    )


def validation_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one calibration run per week. The latest run includes scorer pass rates for that week's calls."""
    data = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    history = calibration.record_weekly_history(namespace, _judge_stored_calls(data))
    scorecard = data.read(SCORECARD).selectExpr(
        "*", f"{utc_week('evaluated_at')} AS week"
    )
    latest_week_calls = scorecard.filter(
        scorecard.week == history.selectExpr(utc_week("max(evaluated_at)")).scalar()
    )
    calibration.evaluate_scorers(
        namespace, latest_week_calls, data.logged_models(), scorers.JUDGE_CONTEXT_LIMIT
    )
    return scorers.validation_panel(namespace.read(METRICS))


def calibration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of up to ten calls per rounded score for supervisors to grade."""
    return agreement.calibration_sample(QueryInputs(spark, data_dir).read(SCORECARD))


def human_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between QA scores and approved supervisor reviews."""
    data = QueryInputs(spark, data_dir)
    return agreement.human_agreement(data.read(SCORECARD), data.read(REVIEWS))


def judge_summary_faithfulness(
    spark: SparkSession, data_dir: str, judge: Backend | None = None
) -> DataFrame:
    """Check each stored summary against its transcript, and each overall score against its criterion scores."""
    data = QueryInputs(spark, data_dir)
    calls = data.read_spread(SCORECARD)
    phrases = data.read(SUMMARY_PHRASES)
    rubric = data.rubric("transcript")
    return calibration.judge_summaries(
        Namespace.scratch(spark), calls, phrases, rubric, judge
    ).drop("findings")


def check_summary_drafts(
    spark: SparkSession, data_dir: str, judge: Backend | None = None
) -> DataFrame:
    """Flag model-generated draft summaries that make claims the transcript does not support."""
    return _check_stored_drafts(QueryInputs(spark, data_dir), judge).drop("findings")


def align_draft_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim in each draft summary, with its supporting turn or its unsupported words."""
    return faithfulness.explode_findings(
        _check_stored_drafts(QueryInputs(spark, data_dir)), "draft_id", "interaction_id"
    )


def _check_stored_drafts(data: QueryInputs, judge: Backend | None = None) -> DataFrame:
    return faithfulness.check_draft_summaries(
        data.read(SUMMARY_DRAFTS),
        data.read(SCORECARD),
        data.read(SUMMARY_PHRASES),
        judge,
    )


def transcripts_to_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full transcript pipeline with validation. Return each scorer's pass rate and the quality gate status."""
    data = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    models = data.logged_models()
    transcript_flow.run_transcript_flow(
        data, namespace, models, models, validator=_build_replay_validator(data)
    )
    judged = agreement.judge_calls(namespace.read(SCORECARD), models)
    gate_metrics = calibration.record_quality_gate(namespace, judged)
    return scorers.pass_rates(
        namespace.read(VERDICTS), scorers.EVALUATION_SCORERS
    ).withColumns(
        {
            name: gate_metrics.select(name).scalar()
            for name in ("total_evaluated", "quality_gate")
        }
    )


def _build_replay_validator(data: QueryInputs) -> Backend:
    """Build a backend that replays logged rescore replies, falling back to judge replies.

    Guideline verdicts are derived from cue phrases.
    """
    latest_replies = data.logged_models().latest_replies(["rescore", "judge"])
    rescore_replies = latest_replies.selectExpr(
        "subject_id",
        "'rescore' AS task",
        "coalesce(rescore_reply, judge_reply) AS reply",
    )
    guideline_verdicts = call_cues.judge_guidelines(
        data.read_spread(LINES), data.read(CUES)
    )
    guideline_replies = guideline_verdicts.selectExpr(
        "interaction_id", "guideline", "IF(passed, 'yes', 'no')"
    )
    return ReplayBackend.of_answers(rescore_replies.union(guideline_replies))


def calibrated_judging_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the judge calibration, then use it to judge and route newly scored calls."""
    data = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    judge_tuning.recalibrate_judge(namespace, data.read(REPLY_LOG), data.read(REVIEWS))

    models = data.logged_models()
    rubric = data.rubric("transcript")
    conversations = stitching.build_conversations(
        data.read(LINES), data.read(INTERACTIONS)
    )
    scorecard = transcript_flow.rebuild_scorecard(
        namespace, conversations, rubric, data.read(CUES), models
    )
    judged = calibration.judge_scorecard(namespace, scorecard, models)
    calibration.route_reviews(namespace, agreement.apply_calibrated_scores(judged))
    return agreement.route_by_calibrated_score(judged)


def settle_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue calls that need review, apply supervisor reviews, and return each call's final score and review state."""
    data = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    judged = calibration.judge_scorecard(
        namespace, data.read(SCORECARD), data.logged_models()
    )
    calibration.route_reviews(namespace, judged)
    return settling.settle_reviews(namespace, judged, data.read(REVIEWS))
