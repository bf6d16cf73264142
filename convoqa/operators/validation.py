"""Row-level validation rules that flag invalid rows without dropping them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.functions.times import parse_time
from convoqa.functions.transcript import SPEAKER_TYPES
from convoqa.operators.relational import skew_join
from convoqa.operators.stitching import CALL_KEY, repartition_lines

# Predicates that every transcript line must satisfy, keyed by the rejection reason reported on failure.
LINE_RULES = {
    "missing_text": r"transcribed_text RLIKE r'\S'",
    "unknown_speaker": f"lower(participant_type) IN ({string_literals(SPEAKER_TYPES)})",
    "bad_time": f"date_time IS NULL OR {parse_time('date_time')} IS NOT NULL",
    "repeated_line": "coalesce(line_copies, 1) = 1",
    "split_call": "coalesce(call_variants, 1) = 1",
    "no_metadata": "NOT coalesce(lacks_metadata, false)",
}


def apply_validation_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a ``reason`` column naming the first rule that evaluates to false or null, or null if all pass."""
    branches = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {literal(name)}"
        for name, rule in rules.items()
    )
    return df.selectExpr("*", f"CASE {branches} END AS reason")


def check_utterances(lines: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return every line with its rejection ``reason``, which is null for valid lines.

    Duplicate and call-level checks run on the key columns only, so the full lines are joined
    just once, against the violating keys.
    """
    line_key = ["interaction_id", "line_num"]
    line_counts = lines.groupBy(*line_key).agg(*aliased_columns(line_copies="count(*)"))
    key_stats = skew_join(
        line_counts, _find_invalid_calls(lines, interactions), "interaction_id", "left"
    )
    violations = key_stats.filter("line_copies > 1 OR call_variants IS NOT NULL")
    annotated = skew_join(repartition_lines(lines), violations, line_key, "left")
    return apply_validation_rules(annotated, LINE_RULES).selectExpr(
        *lines.columns, "reason"
    )


def _find_invalid_calls(lines: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return calls whose lines have conflicting call-level values, or that have no metadata record."""
    variants = (
        lines.selectExpr(*CALL_KEY)
        .distinct()
        .selectExpr("interaction_id", "true AS is_variant")
    )
    metadata = interactions.selectExpr(
        "conversation_id AS interaction_id", "false AS is_variant"
    )
    return (
        variants.unionByName(metadata)
        .groupBy("interaction_id")
        .agg(
            *aliased_columns(
                call_variants="count_if(is_variant)", lacks_metadata="every(is_variant)"
            )
        )
        .filter("call_variants > 1 OR lacks_metadata")
    )
