"""Tune the judge from supervisor corrections: calibrate its scores and revise its prompt."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from convoqa.functions.expressions import literal, aliased_columns
from convoqa.functions.replies import parse_verdict_score
from convoqa.functions.times import utc_date
from convoqa.learning.judge_calibration import fit_calibration, get_latest_verdicts
from convoqa.models.backends import Backend
from convoqa.models.prompts import JUDGE, Prompt
from convoqa.operators.agreement import (
    MIN_AGREEMENT_PERCENT,
    meets_agreement_threshold,
    latest_human_scores,
)
from convoqa.operators.relational import latest_per_key, filter_by_keys
from convoqa.session import materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    JUDGE_CALIBRATION,
    JUDGE_PROMPT_VERDICTS,
    JUDGE_PROMPTS,
)

# Minimum number of corrections to a given judge score before a rule is added to the prompt.
MIN_CORRECTIONS = 5

_CORRECTION_TEMPLATE = "Where you would answer {}, answer {}."


def recalibrate_judge(
    namespace: Namespace, reply_log: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Fit, store and return the mapping from each judge model's logged verdicts to supervisor scores."""
    return store_calibration(namespace, get_latest_verdicts(reply_log), reviews)


def store_calibration(
    namespace: Namespace, judged_calls: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Like ``recalibrate_judge``, but fit on the ``model_name`` and ``judge_score`` of already judged calls."""
    verdicts = (
        judged_calls.select("interaction_id", "model_name", "judge_score")
        .dropna()
        .distinct()
    )
    namespace.overwrite(JUDGE_CALIBRATION, fit_calibration(verdicts, reviews))
    return namespace.read(JUDGE_CALIBRATION)


def get_current_prompt(namespace: Namespace) -> Prompt:
    """Return the latest stored judge prompt, or the default prompt if none is stored."""
    versions = namespace.find(JUDGE_PROMPTS)
    latest = None if versions is None else versions.orderBy(desc("version")).first()
    return (
        JUDGE
        if latest is None
        else Prompt(JUDGE.task, latest.instructions, latest.version)
    )


def monthly_schedule(reviews: DataFrame) -> list[date]:
    """Return the first day of the following month for each month that has reviews."""
    return sorted(
        reviews.selectExpr(
            f"collect_set(last_day({utc_date('reviewed_at')}) + 1)"
        ).first()[0]
    )


def revise_judge_prompt(
    namespace: Namespace,
    scorecard: DataFrame,
    reviews: DataFrame,
    judge: Backend,
    schedule: Sequence[date],
) -> DataFrame:
    """Add a prompt version for each date in ``schedule`` after the last revision, and return all versions.

    A version's golden set is the calls reviewed before 00:00 UTC on its date. A correction is a call
    where the judge's score under the previous version differs from the supervisor's; corrections are
    used to extend the previous prompt. The two versions are then compared on the calls scored by both.
    ``graded_by`` records the backend, which distinguishes a live evaluation from a backtest on a log.
    """
    last_revised = (
        namespace.read(JUDGE_PROMPTS).selectExpr(utc_date("max(revised_at)")).first()[0]
        or date.min
    )
    if pending_days := sorted(day for day in set(schedule) if day > last_revised):
        calls = scorecard.select(
            "interaction_id", "full_transcript", "call_summary", "evaluated_at"
        )
        calls = filter_by_keys(calls, reviews.select("interaction_id"))
        reviewed_calls = latest_per_key(calls, ["interaction_id"], ["evaluated_at"])
        reviewed_calls = materialize(reviewed_calls)
        prompt = get_current_prompt(namespace)
        for day in pending_days:
            cutoff = f"TIMESTAMP '{day} 00:00:00Z'"
            golden_set = reviewed_calls.join(
                latest_human_scores(reviews.filter(f"reviewed_at < {cutoff}")),
                "interaction_id",
            )
            prompt = _add_prompt_version(namespace, golden_set, judge, prompt, cutoff)
    return namespace.read(JUDGE_PROMPTS).orderBy("version")


def _add_prompt_version(
    namespace: Namespace,
    golden_set: DataFrame,
    judge: Backend,
    previous: Prompt,
    revised_at: str,
) -> Prompt:
    golden_set = golden_set.withColumn(
        "human_score", F.round("human_score").cast("int")
    )
    baseline_df = materialize(
        _grade_calls(golden_set, judge, previous, "previous_score")
    )
    prompt = build_revised_prompt(previous, baseline_df)
    regraded_df = _grade_calls(baseline_df, judge, prompt, "judge_score").withColumn(
        "version", lit(prompt.version)
    )
    namespace.overwrite_partitions(JUDGE_PROMPT_VERDICTS, regraded_df)

    compared_count = "count(previous_score + judge_score)"
    agreement_count, previous_agreement_count = (
        f"count_if(abs({score_col} - human_score) <= 1 AND previous_score + judge_score IS NOT NULL)"
        for score_col in ("judge_score", "previous_score")
    )
    metrics = aliased_columns(
        version=str(prompt.version),
        revised_at=revised_at,
        golden_calls="count(*)",
        corrections="count_if(previous_score != human_score)",
        compared=compared_count,
        accuracy=f"try_divide({agreement_count}, {compared_count})",
        previous_accuracy=f"try_divide({previous_agreement_count}, {compared_count})",
        quality_gate=f"IF({meets_agreement_threshold(agreement_count, compared_count, MIN_AGREEMENT_PERCENT)}, 'PASS', 'FAIL')",
        instructions=literal(prompt.instructions),
        graded_by=literal(judge.name),
    )
    verdicts = (
        namespace.read(JUDGE_PROMPT_VERDICTS)
        .filter(f"version = {prompt.version}")
        .drop("version")
    )
    namespace.append(JUDGE_PROMPTS, verdicts.agg(*metrics))
    return prompt


def build_revised_prompt(previous: Prompt, graded_calls: DataFrame) -> Prompt:
    """Build the next prompt version from calls with a ``previous_score``. The text is unchanged if none was corrected.

    Appends a rule for each score that supervisors repeatedly correct, and the call with the largest error as an example.
    """
    error_struct = "struct(abs(human_score - previous_score) AS gap, interaction_id, previous_score, human_score, call_summary)"
    metrics = aliased_columns(
        corrections="count_if(previous_score != human_score)",
        due="int(round(avg(human_score)))",
    )
    by_score = graded_calls.dropna(subset="previous_score").groupBy("previous_score")
    score_stats = sorted(
        by_score.agg(*metrics, *aliased_columns(worst=f"max({error_struct})")).collect()
    )
    lines = [previous.instructions]
    if any(row.corrections for row in score_stats):
        _, call_id, judge_score, human_score, summary = max(
            (row.worst for row in score_stats), key=lambda worst: worst[:2]
        )
        lines.append(
            f"Revision {previous.version + 1}. Supervisors corrected ratings that followed the text above."
        )
        lines += (
            _CORRECTION_TEMPLATE.format(row.previous_score, row.due)
            for row in score_stats
            if row.corrections >= MIN_CORRECTIONS and row.due != row.previous_score
        )
        lines.append(
            f"Call {call_id} was rated {judge_score} and deserved {human_score}. {summary or ''}".strip()
        )
    return Prompt(JUDGE.task, "\n".join(lines), previous.version + 1)


def _grade_calls(
    calls: DataFrame, judge: Backend, prompt: Prompt, output_col: str
) -> DataFrame:
    replies = judge.ask(calls, "interaction_id", "full_transcript", [prompt])
    return replies.selectExpr(
        *calls.columns, f"{parse_verdict_score(prompt.reply_column)} AS {output_col}"
    )
