"""Rescore calls with an LLM judge and evaluate the results with rule-based and model-based scorers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.numbers import round_half_up
from convoqa.functions.replies import parse_yes_no
from convoqa.models import prompts
from convoqa.models.backends import Backend
from convoqa.operators.relational import unpivot_expr
from convoqa.operators.scoring import parse_rescores
from convoqa.session import repartition_for_compute
from convoqa.vocabulary import CALIBRATED_CRITERIA

# Maximum transcript length, in characters, that fits in the judge model's context window.
JUDGE_CONTEXT_LIMIT = 20_000


class Scorer(NamedTuple):
    """A check on a rescored call, with SQL expressions for its pass/fail result (null if not judged) and rationale."""

    name: str
    passed: str
    rationale: str


def _format_value(expr: str) -> str:
    return f"coalesce(cast({expr} AS string), 'nothing')"


def guideline_scorer(prompt: prompts.Prompt) -> Scorer:
    """Build a scorer that parses the model's yes/no reply to a ``prompts.guideline`` prompt."""
    reply_col = prompt.reply_column
    return Scorer(
        prompt.task,
        parse_yes_no(reply_col),
        f"concat('The judge answered ', {_format_value(reply_col)})",
    )


_SCORE_COMPARISON = f"concat('Judged ', {_format_value('score')}, ', expected ', {_format_value('expected_score')})"
_KNOWN_CRITERIA_COUNT = " + ".join(
    f"int(expected_{criterion} IS NOT NULL)" for criterion in CALIBRATED_CRITERIA
)

RULE_SCORERS = (
    Scorer(
        "score_accuracy",
        "coalesce(abs(score - expected_score) <= 1, false)",
        _SCORE_COMPARISON,
    ),
    Scorer(
        "score_inflation_check",
        "coalesce(score - expected_score <= 1, true)",
        _SCORE_COMPARISON,
    ),
    Scorer(
        "rubric_completeness",
        f"{_KNOWN_CRITERIA_COUNT} = {len(CALIBRATED_CRITERIA)}",
        f"concat({_KNOWN_CRITERIA_COUNT}, ' of {len(CALIBRATED_CRITERIA)} criteria are scored')",
    ),
    Scorer(
        "summary_quality",
        "coalesce(length(summary) >= 10 AND summary RLIKE '[^0-9]', false)",
        "concat('The summary has ', coalesce(length(summary), 0), ' characters')",
    ),
)
NOT_EXTREME_SCORER = Scorer(
    "score_not_extreme",
    "coalesce(score NOT IN (1, 5), true)",
    f"'Judged ' || {_format_value('score')}",
)
EVALUATION_SCORERS = (*map(guideline_scorer, prompts.CONDUCT_GUIDELINES), *RULE_SCORERS)


def build_eval_dataset(scorecard: DataFrame) -> DataFrame:
    """Return each call's full transcript, an ``exceeds_judge_context`` flag, and its expected scores and summary."""
    return scorecard.select(
        "interaction_id",
        *aliased_columns(
            transcript="full_transcript",
            exceeds_judge_context=f"length(full_transcript) > {JUDGE_CONTEXT_LIMIT}",
            expected_score="bround(overall_qa_score)",
            **{
                f"expected_{criterion}": f"{criterion}_score"
                for criterion in CALIBRATED_CRITERIA
            },
            expected_summary="call_summary",
        ),
    )


def rescore(
    dataset: DataFrame,
    judge: Backend,
    guidelines: Sequence[prompts.Prompt] = (),
    max_chars: int | None = None,
) -> DataFrame:
    """Add the judge's ``score``, ``summary`` and guideline replies to the output of ``build_eval_dataset``.

    Transcripts are sent in full unless ``max_chars`` is set, in which case ``was_cut`` flags the truncated ones.
    """
    input_expr = "transcript" if max_chars is None else f"left(transcript, {max_chars})"
    with_truncation_flag = dataset.selectExpr(
        "*",
        f"{'false' if max_chars is None else f'length(transcript) > {max_chars}'} AS was_cut",
    )
    replies = judge.ask(
        with_truncation_flag,
        "interaction_id",
        input_expr,
        [prompts.RESCORE, *guidelines],
    )
    return parse_rescores(
        repartition_for_compute(replies), prompts.RESCORE.reply_column
    )


def apply_scorers(rescored: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Return each call with a pass/fail column and a ``<scorer>_rationale`` column per scorer."""
    passed_exprs = {scorer.name: scorer.passed for scorer in scorers}
    rationale_exprs = {
        f"{scorer.name}_rationale": scorer.rationale for scorer in scorers
    }
    result_cols = aliased_columns(
        judge_score="score", **passed_exprs, **rationale_exprs
    )
    return rescored.select("interaction_id", "was_cut", "expected_score", *result_cols)


def pass_rates(scorer_results: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Return one row per scorer, with its ``judged`` and ``passed`` call counts and its ``pass_rate``."""
    count_exprs = {
        name: {"judged": f"count({name})", "passed": f"count_if({name})"}
        for name, *_ in scorers
    }
    counts = scorer_results.selectExpr(unpivot_expr("scorer", count_exprs))
    return counts.selectExpr(
        "*", f"{round_half_up('try_divide(passed, judged)', 4)} AS pass_rate"
    )


def validation_panel(
    metrics: DataFrame, scorers: Sequence[Scorer] = EVALUATION_SCORERS
) -> DataFrame:
    """List calibration runs, newest first, with their quality gate result and pass rates as integer percentages."""
    rate_cols = {scorer.name: f"{scorer.name}_mean" for scorer in scorers}
    percentages = {
        f"{name}_pct": f"cast({round_half_up(f'100 * {rate_col}', 0) if rate_col in metrics.columns else 'NULL'} AS int)"
        for name, rate_col in rate_cols.items()
    }
    panel = metrics.select(
        "evaluated_at",
        "total_evaluated",
        "quality_gate",
        *aliased_columns(**percentages),
    )
    return panel.orderBy("evaluated_at", ascending=False)
