"""Fit rubric weights to supervisors' overall scores with constrained least squares."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from convoqa.functions.expressions import double_literal
from convoqa.models.rubric import Rubric
from convoqa.operators.agreement import latest_human_scores
from convoqa.operators.relational import unpivot_expr, skew_join
from convoqa.vocabulary import TRANSCRIPT_CRITERIA, score_columns

_OPTIMALITY_GAP = 1e-9


def fit_rubric_weights(
    scorecard_df: DataFrame, reviews_df: DataFrame, rubric: Rubric
) -> DataFrame:
    """Return each criterion's current weight and its least-squares weight, constrained to be >= 0 and sum to 1.

    Because the weights sum to 1, the error of the weighted score equals the weighted sum of the
    per-criterion errors. The fit therefore needs only one aggregation of their pairwise products.
    """
    score_cols = score_columns(TRANSCRIPT_CRITERIA)
    valid_df = scorecard_df.filter(
        " AND ".join(f"{name} BETWEEN 1 AND 5" for name in score_cols)
    )
    examples_df = skew_join(valid_df, latest_human_scores(reviews_df), "interaction_id")
    moment_exprs = (
        f"avg(({a} - human_score) * ({b} - human_score))"
        for a, b in combinations_with_replacement(score_cols, 2)
    )
    num_examples, *upper_triangle = examples_df.selectExpr(
        "count(*)", *moment_exprs
    ).first()

    weights, mse = [None] * len(score_cols), None
    if num_examples:
        moments = np.zeros((len(score_cols), len(score_cols)))
        moments[np.triu_indices(len(score_cols))] = upper_triangle
        moments += np.triu(moments, 1).T
        weights = solve_simplex_weights(moments)
        mse = max(0.0, weights @ moments @ weights)

    current_weights = {
        criterion.category: criterion.weight for criterion in rubric.criteria
    }
    results = {
        name: {
            "current_weight": double_literal(current_weights.get(name)),
            "fitted_weight": double_literal(weight),
            "examples": f"{num_examples}L",
            "mean_squared_error": double_literal(mse),
        }
        for name, weight in zip(TRANSCRIPT_CRITERIA, weights, strict=True)
    }
    return scorecard_df.sparkSession.sql(f"SELECT {unpivot_expr('criterion', results)}")


def solve_simplex_weights(moments: np.ndarray) -> np.ndarray:
    """Minimise ``w @ moments @ w`` subject to ``w >= 0`` and ``sum(w) == 1``.

    Uses pairwise coordinate descent: each step moves weight from the criterion with the largest
    gradient to the one with the smallest, until the optimality gap is within tolerance.
    """
    weights = np.full(len(moments), 1 / len(moments))
    while True:
        gradient = moments @ weights
        dst = gradient.argmin()
        src = np.where(weights > 0, gradient, -np.inf).argmax()
        gap = gradient[src] - gradient[dst]
        if gap <= _OPTIMALITY_GAP:
            return weights
        curvature = moments[src, src] + moments[dst, dst] - 2 * moments[src, dst]
        step = weights[src] if gap >= curvature * weights[src] else gap / curvature
        weights[src] -= step
        weights[dst] += step
