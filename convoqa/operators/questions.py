"""Parameterized reports for common analyst queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, dense_rank, desc

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.numbers import mean
from convoqa.functions.replies import parse_compliance_flags
from convoqa.functions.times import utc_date
from convoqa.operators.relational import unpivot_expr, skew_join, union_all
from convoqa.operators.reports import FLAGGED_COUNT, ReportLayout, criterion_averages

# Expressions that normalize each saved-request filter and the column of the same name for comparison.
FILTER_EXPRESSIONS = {
    "queue_type": "lower(queue_type)",
    "sentiment": "lower(sentiment)",
    "requires_human_review": "requires_human_review",
}


def top_agents(gold: DataFrame, layout: ReportLayout, k: int = 3) -> DataFrame:
    """Return the agents with the top ``k`` mean scores, overall and per queue. Ties share a dense rank."""
    agent_col, queue_col = layout.agent, layout.queue
    scope = f"IF(grouping({queue_col}) = 1, 'overall', 'queue')"
    agent_scores = (
        gold.filter(f"{agent_col} IS NOT NULL AND overall_qa_score IS NOT NULL")
        .groupingSets([[agent_col], [agent_col, queue_col]], agent_col, queue_col)
        .agg(
            *aliased_columns(
                scope=scope,
                scored_calls="count(*)",
                avg_score=mean("overall_qa_score", 6),
            )
        )
    )
    rank = dense_rank().over(
        Window.partitionBy("scope", queue_col).orderBy(desc("avg_score"))
    )
    ranked = agent_scores.select(
        "scope",
        queue_col,
        agent_col,
        "scored_calls",
        "avg_score",
        rank.alias("agent_rank"),
    )
    return ranked.filter(f"agent_rank <= {k}")


def agents_below_threshold(
    gold: DataFrame, layout: ReportLayout, criterion: str, threshold: float = 3.0
) -> DataFrame:
    """Return the agents whose mean score for ``criterion`` is below ``threshold``, lowest first."""
    averages = criterion_averages(gold, layout.agent, [criterion])
    return averages.filter(f"avg_score < {threshold}").orderBy(
        "avg_score", layout.agent
    )


def score_by_period(
    gold: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    period: str = "month",
) -> DataFrame:
    """Average each metric by dimension value and UTC period (week, month, quarter or year)."""
    period_col = f"{period}_start"
    dimensions_expr = unpivot_expr(
        "dimension", {name: {"dimension_value": name} for name in dimensions}
    )
    agg_exprs = {
        name: {
            "calls": "count(*)",
            "scored_calls": f"count({name})",
            "avg_score": f"avg({name})",
        }
        for name in metrics
    }
    return (
        gold.selectExpr(
            dimensions_expr,
            f"trunc({utc_date('evaluated_at')}, '{period}') AS {period_col}",
            *metrics,
        )
        .groupBy("dimension", "dimension_value", period_col)
        .agg(F.expr(unpivot_expr("metric", agg_exprs)))
    )


def filter_calls(gold: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the calls matching each saved request, with its ``request_id``. A null filter matches any value."""
    request_filters = requests.selectExpr(
        "request_id", f"{request_filters_struct()} AS filters"
    )
    return skew_join(
        explode_filter_combinations(gold), request_filters, "filters"
    ).drop("filters")


def explode_filter_combinations(gold: DataFrame) -> DataFrame:
    """Explode each call into one row per ``filters`` struct that it matches.

    Each filter is either the call's own value or null, so there are at most eight combinations.
    Enumerating them allows an equi-join between calls and requests, regardless of the number of requests.
    """
    calls = gold
    for name, expr in FILTER_EXPRESSIONS.items():
        calls = calls.selectExpr(
            "*", f"explode(array_distinct(array({expr}, NULL))) AS met_{name}"
        )
    struct_fields = ", ".join(f"met_{name} AS {name}" for name in FILTER_EXPRESSIONS)
    return calls.selectExpr(*gold.columns, f"struct({struct_fields}) AS filters")


def request_filters_struct() -> str:
    """Build a SQL expression that packs a saved request's normalized filters into a struct."""
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in FILTER_EXPRESSIONS.items())})"


def compliance_flag_trend(gold: DataFrame, days: int = 30) -> DataFrame:
    """Count each compliance flag per UTC day, over the ``days`` days ending on the latest evaluation date."""
    last_day = (
        gold.selectExpr(f"unix_date({utc_date('max(evaluated_at)')})").first()[0] or 0
    )
    recent_calls = gold.filter(
        f"evaluated_at >= timestamp_seconds({(last_day - days + 1) * 86_400}L)"
    ).selectExpr(
        f"{utc_date('evaluated_at')} AS eval_date", "agent_id", "compliance_flags"
    )
    flag_counts = (
        recent_calls.selectExpr(
            "eval_date",
            "agent_id",
            f"explode({parse_compliance_flags('compliance_flags')}) AS flag",
        )
        .groupBy("eval_date", "flag")
        .agg(
            *aliased_columns(
                flagged_calls="count(*)", agents="count(DISTINCT agent_id)"
            )
        )
    )
    daily_totals = recent_calls.groupBy("eval_date").agg(
        *aliased_columns(calls="count(*)")
    )
    return flag_counts.join(broadcast(daily_totals), "eval_date").selectExpr(
        "eval_date",
        "flag",
        "flagged_calls",
        "agents",
        "flagged_calls / calls AS share_of_calls",
    )


def division_rollup(scorecard: DataFrame) -> DataFrame:
    """Roll up call quality metrics by division and queue, with division subtotals and a grand total."""
    per_agent = scorecard.groupBy("division", "queue", "agent_name").agg(
        *aliased_columns(
            calls="count(*)",
            flagged=FLAGGED_COUNT,
            score_sum="sum(overall_qa_score)",
            scored="count(overall_qa_score)",
        )
    )
    agg_exprs = {
        "calls": "coalesce(sum(calls), 0)",
        "agents": "count(DISTINCT agent_name)",
        "flagged_calls": "coalesce(sum(flagged), 0)",
        "avg_score": "try_divide(sum(score_sum), sum(scored))",
    }
    # Aggregate the grand total separately because a rollup returns no total row for empty input.
    total = per_agent.agg(*aliased_columns(rollup_level="'total'", **agg_exprs))
    subtotals = per_agent.groupingSets(
        [["division", "queue"], ["division"]], "division", "queue"
    ).agg(
        *aliased_columns(
            rollup_level="IF(grouping(queue) = 1, 'division', 'queue')", **agg_exprs
        )
    )
    return union_all([subtotals, total]).selectExpr(
        "rollup_level", "division", "queue", *agg_exprs
    )
