"""Streaming monitors for judge verdicts and call assessments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from convoqa.functions.expressions import literal, aliased_columns
from convoqa.functions.replies import (
    parse_compliance_flags,
    parse_verdict_score,
    parse_yes_no,
)
from convoqa.functions.times import utc_date
from convoqa.models import prompts
from convoqa.models.backends import Backend
from convoqa.operators.agreement import MIN_AGREEMENT_PERCENT, meets_agreement_threshold
from convoqa.operators.relational import filter_by_keys, skew_join
from convoqa.operators.scorers import NOT_EXTREME_SCORER, Scorer
from convoqa.operators.scoring import parse_rescores
from convoqa.session import materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    AGREEMENT_ALERTS,
    AGREEMENT_COUNTS,
    COMPLIANCE_ALERTS,
    MONITOR_VERDICTS,
)
from convoqa.streaming.runner import append_batches, deduplicate_stream

DEFAULT_SCORER_RATES = {NOT_EXTREME_SCORER: 1.0}

_SAMPLING_BUCKETS = 1_000_000


def is_sampled(key: str, salt: str, rate: float) -> str:
    """Return a SQL predicate that samples rows at ``rate``. It is deterministic per key and varies with ``salt``."""
    return f"pmod(xxhash64({key}, {literal(salt)}), {_SAMPLING_BUCKETS}) < {rate * _SAMPLING_BUCKETS}"


def monitor_judge(
    namespace: Namespace,
    replies: DataFrame,
    scorer_rates: Mapping[Scorer, float] = DEFAULT_SCORER_RATES,
    review_rate: float = 0.5,
    guideline_judge: Backend | None = None,
) -> DataFrame:
    """Check each new judge output once, and return all verdicts so far.

    Each scorer evaluates ``score`` on its own sample of the outputs, and is null for the rest.
    ``sampled`` flags outputs for the expensive guideline review. If ``guideline_judge`` is given,
    they are reviewed immediately and the result is stored in ``well_formed``.
    """
    outputs = replies.filter("task = 'rescore' AND reply != ''").selectExpr(
        "*", "reply AS output"
    )
    sampled_expr = is_sampled("reply_id", "guideline_review", review_rate)
    verdict_exprs = {
        scorer.name: f"IF({is_sampled('reply_id', scorer.name, rate)}, {scorer.passed}, NULL)"
        for scorer, rate in scorer_rates.items()
    }
    output_expr = (
        f"IF({sampled_expr}, output, NULL)" if guideline_judge else "string(NULL)"
    )
    checked = parse_rescores(outputs, "reply").select(
        "reply_id",
        "subject_id",
        "replied_at",
        "score",
        *aliased_columns(**verdict_exprs, sampled=sampled_expr, output=output_expr),
    )

    def review_batch(batch: DataFrame) -> DataFrame:
        if guideline_judge is None:
            return batch.drop("output")
        reply_column = prompts.WELL_FORMED.reply_column
        reviewed = guideline_judge.ask(
            materialize(batch), "subject_id", "output", [prompts.WELL_FORMED]
        )
        well_formed_expr = (
            f"IF(sampled, {parse_yes_no(reply_column)}, NULL) AS well_formed"
        )
        return reviewed.selectExpr("*", well_formed_expr).drop("output", reply_column)

    return append_batches(
        deduplicate_stream(checked), namespace, MONITOR_VERDICTS, review_batch
    )


def monitor_agreement(
    namespace: Namespace,
    replies: DataFrame,
    scorecard: DataFrame,
    min_percent: float = MIN_AGREEMENT_PERCENT,
) -> DataFrame:
    """Update and return each judge model's daily agreement with the stored scores.

    Verdicts are grouped by event date, no matter how late they arrive.
    """
    verdicts = replies.filter("task = 'judge'").selectExpr(
        "reply_id",
        "subject_id AS interaction_id",
        f"{utc_date('replied_at')} AS reply_date",
        "model_name",
        f"{parse_verdict_score('reply')} AS judge_score",
    )
    rounded_scores = scorecard.selectExpr(
        "interaction_id", "round(overall_qa_score) AS qa_score"
    )

    def count_agreement(batch: DataFrame) -> DataFrame:
        new_verdicts = materialize(batch)
        matching_scores = filter_by_keys(
            rounded_scores, new_verdicts.select("interaction_id")
        )
        scores = matching_scores.groupBy("interaction_id", "qa_score").agg(
            *aliased_columns(calls="count(*)")
        )
        count_aggs = aliased_columns(
            pairs="sum(calls)",
            agreeing="sum(IF(abs(qa_score - judge_score) <= 1, calls, 0))",
        )
        return (
            skew_join(new_verdicts, scores, "interaction_id")
            .groupBy("reply_date", "model_name")
            .agg(*count_aggs)
        )

    new_verdicts = deduplicate_stream(verdicts.filter("judge_score IS NOT NULL"))
    batch_counts = append_batches(
        new_verdicts, namespace, AGREEMENT_COUNTS, count_agreement
    )
    alert_expr = (
        f"NOT {meets_agreement_threshold('sum(agreeing)', 'sum(pairs)', min_percent)}"
    )
    daily_aggs = aliased_columns(
        total_evaluated="sum(pairs)", within_1_point="sum(agreeing)", alert=alert_expr
    )
    namespace.overwrite(
        AGREEMENT_ALERTS,
        batch_counts.groupBy("reply_date", "model_name").agg(*daily_aggs),
    )
    return namespace.read(AGREEMENT_ALERTS)


def raise_compliance_alerts(namespace: Namespace, assessments: DataFrame) -> DataFrame:
    """Write exactly one alert per call and violation, and return all alerts so far."""
    flags = assessments.selectExpr(
        "call_id",
        "agent_id",
        f"explode({parse_compliance_flags('compliance_flags')}) AS flag",
    )
    return append_batches(deduplicate_stream(flags), namespace, COMPLIANCE_ALERTS)
