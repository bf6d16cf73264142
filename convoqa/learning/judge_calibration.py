"""Calibrate judge model verdicts against supervisor scores."""

from pyspark.sql import DataFrame

from convoqa.functions.expressions import aliased_columns
from convoqa.functions.numbers import round_half_up
from convoqa.functions.replies import parse_verdict_score
from convoqa.operators.agreement import latest_human_scores
from convoqa.operators.relational import latest_per_key, skew_join


def get_latest_verdicts(reply_log_df: DataFrame) -> DataFrame:
    """Return the latest ``judge_score`` per judge model and call, dropping scores that cannot be parsed."""
    replies_df = reply_log_df.filter("task = 'judge' AND reply != ''").drop(
        "task", "error_code"
    )
    latest_df = latest_per_key(
        replies_df, ["subject_id", "model_name"], ["replied_at", "reply_id"]
    )
    verdicts_df = latest_df.select(
        "model_name",
        *aliased_columns(
            interaction_id="subject_id", judge_score=parse_verdict_score("reply")
        ),
    )
    return verdicts_df.filter("judge_score IS NOT NULL")


def fit_calibration(verdicts_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Compute the mean human score and ``calibrated_score`` per model and verdict.

    Fits an isotonic regression of the human scores on the verdicts using the max-min formula (Barlow
    et al., 1972). The fitted value at a verdict is the maximum, over range starts at or before it, of
    the minimum pooled mean over range ends at or after it.
    """
    points_df = (
        skew_join(verdicts_df, latest_human_scores(reviews_df), "interaction_id")
        .groupBy("model_name", "judge_score")
        .agg(*aliased_columns(pairs="count(*)", total="sum(human_score)"))
    )
    collect_scale_points = aliased_columns(
        scale="sort_array(collect_list(struct(judge_score, pairs, total)))"
    )  # At most five.
    scales_df = points_df.groupBy("model_name").agg(*collect_scale_points)

    def sum_over_range(field: str) -> str:
        return f"aggregate(slice(scale.{field}, low, high - low + 1), 0D, (so_far, next) -> so_far + next)"

    pooled_mean = f"{sum_over_range('total')} / {sum_over_range('pairs')}"
    min_pooled_mean = (
        f"array_min(transform(sequence(place + 1, size(scale)), high -> {pooled_mean}))"
    )
    return scales_df.selectExpr("*", "posexplode(scale) AS (place, point)").selectExpr(
        "model_name",
        "point.judge_score",
        "point.pairs",
        "point.total / point.pairs AS mean_human_score",
        f"array_max(transform(sequence(1, place + 1), low -> {min_pooled_mean})) AS calibrated_score",
    )


def apply_calibration(verdicts_df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Add ``was_calibrated`` and ``calibrated_score``, falling back to the raw verdict if no calibration matches."""
    join_keys = ["model_name", "judge_score"]
    joined_df = skew_join(
        verdicts_df,
        calibration_df.select(*join_keys, "calibrated_score"),
        join_keys,
        "left",
    )
    score_expr = f"coalesce({round_half_up('calibrated_score', 6)}, judge_score) AS calibrated_score"
    return joined_df.selectExpr(
        *verdicts_df.columns,
        "calibrated_score IS NOT NULL AS was_calibrated",
        score_expr,
    )
