"""Data quality checks for the audio pipeline's tables. Each returns one row per check, with a ``status``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from convoqa.functions import strict_json as js
from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.functions.numbers import round_half_up, settled
from convoqa.functions.text import is_longer_than
from convoqa.operators.relational import unpivot_expr, union_all
from convoqa.operators.scoring import logged_replies
from convoqa.sources.tables import BRONZE, GOLD, SILVER, Table
from convoqa.vocabulary import AUDIO_CRITERIA, SENTIMENTS

_FILE_COLUMNS = ("filename", "file_path", "agent_id")

# Columns that reports and downstream layers depend on.
REQUIRED_COLUMNS = {
    BRONZE: (*_FILE_COLUMNS, "queue_type", "file_size_bytes", "ingested_at"),
    SILVER: (*_FILE_COLUMNS, "transcription", "word_count", "transcribed_at"),
    GOLD: (
        *_FILE_COLUMNS,
        "queue_type",
        "transcription",
        "overall_qa_score",
        "sentiment",
        "sentiment_confidence",
        "topics",
        "call_category",
        "compliance_flags",
        "coaching_notes",
        "requires_human_review",
        "evaluated_at",
    ),
}

MIN_CRITERIA = 5
WEIGHT_TOLERANCE = 0.01

_STATUS_FROM_COUNTS = "CASE WHEN checked = 0 THEN 'SKIPPED' WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status"


def _status(condition: str) -> str:
    return f"IF({condition}, 'PASS', 'FAIL')"


def check_schema(
    spark: SparkSession, read_table: Callable[[Table], DataFrame | None]
) -> DataFrame:
    """Check that each required column exists with its declared type. ``read_table`` returns None for a missing table."""
    value_rows = []
    for table, required_cols in REQUIRED_COLUMNS.items():
        df = read_table(table)
        actual_types = {} if df is None else dict(df.dtypes)
        for column in required_cols:
            row = (
                table.name,
                column,
                table.column_types[column],
                actual_types.get(column, "MISSING"),
            )
            value_rows.append(f"({string_literals(row)})")
    return spark.sql(
        f"""
        SELECT *, {_status("expected_type = found_type")} AS status
        FROM VALUES {", ".join(value_rows)} AS findings(table_name, column_name, expected_type, found_type)"""
    )


def check_rubric(rubrics: DataFrame) -> DataFrame:
    """Check that each rubric has enough criteria, weights that sum to 1, and no nulls in its required text columns."""
    weight_sum = round_half_up("sum(weight)", 6)
    null_text_count = (
        "count_if(criterion IS NULL OR score_1_desc IS NULL OR score_5_desc IS NULL)"
    )
    checks = {
        "has_rows": ("count(*)", f"count(*) >= {MIN_CRITERIA}"),
        "weights_sum_to_1": (
            weight_sum,
            f"{settled(f'abs({weight_sum} - 1)')} < {WEIGHT_TOLERANCE}",
        ),
        "no_null_text": (null_text_count, f"{null_text_count} = 0"),
    }
    results = {
        name: {"observed": f"double({observed})", "status": _status(condition)}
        for name, (observed, condition) in checks.items()
    }
    return rubrics.groupBy("rubric_set").agg(expr(unpivot_expr("check_name", results)))


def _has_keys(*keys: str) -> str:
    return " AND ".join(f"map_contains_key(document, {literal(key)})" for key in keys)


def _number_between(key: str, low: int, high: int) -> str:
    return f"{js.is_number(f'document.{key}')} AND {js.as_number(f'document.{key}')} BETWEEN {low} AND {high}"


# Validation rules for model replies, keyed by task.
_REPLY_RULES = {
    "sentiment": {
        "keys": _has_keys("sentiment", "confidence"),
        "label": f"{js.as_text('document.sentiment')} IN ({string_literals(SENTIMENTS)})",
        "confidence": _number_between("confidence", 0, 1),
    },
    "topics": {
        "keys": _has_keys("topics", "intent"),
        "list": "size(try_cast(document.topics AS array<variant>)) > 0",
    },
    "rubric": {
        "keys": _has_keys("overall_score", "assessment", "criterion_scores"),
        "range": _number_between("overall_score", 1, 5),
        "criteria": f"size(try_cast(document.criterion_scores AS map<string, variant>)) = {len(AUDIO_CRITERIA)}",
    },
}


def check_replies(log: DataFrame) -> DataFrame:
    """Count the model replies for recordings that violate the expected schema, labels or value ranges."""
    checks = {
        f"{task}_{name}": {
            "checked": f"count_if(task = '{task}')",
            "failures": f"count_if(task = '{task}' AND ({rule}) IS NOT TRUE)",
        }
        for task, rules in _REPLY_RULES.items()
        for name, rule in rules.items()
    }
    replies_df = logged_replies(log.filter("reply != ''"), *_REPLY_RULES)
    parsed_df = replies_df.selectExpr(
        "task", f"{js.parse_json_object('reply')} AS document"
    )
    return parsed_df.selectExpr(unpivot_expr("check_name", checks)).selectExpr(
        "*", _STATUS_FROM_COUNTS
    )


def check_lineage(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Check that each layer has no more rows than its upstream layer and contains no orphaned files."""
    layers = {"bronze": bronze, "silver": silver, "gold": gold}
    file_counts_df = (
        union_all(
            df.selectExpr("file_path", f"'{name}' AS layer")
            for name, df in layers.items()
        )
        .groupBy("file_path")
        .agg(
            *aliased_columns(**{name: f"count_if(layer = '{name}')" for name in layers})
        )
    )
    checks = {}
    for child, parent in (("silver", "bronze"), ("gold", "silver")):
        row_counts = {
            "child_rows": f"coalesce(sum({child}), 0)",
            "parent_rows": f"coalesce(sum({parent}), 0)",
        }
        checks[f"{child}_size"] = row_counts | {
            "failures": f"greatest(sum({child}) - sum({parent}), 0)"
        }
        checks[f"{child}_orphans"] = row_counts | {
            "failures": f"coalesce(sum(IF({parent} = 0, {child}, 0)), 0)"
        }
    results_df = file_counts_df.selectExpr(unpivot_expr("check_name", checks))
    return results_df.selectExpr("*", f"{_status('failures = 0')} AS status")


# Conditions that mark an assessed call as invalid.
_GOLD_FAILURE_CONDITIONS = {
    "null_sentiment": "sentiment IS NULL",
    "null_category": "call_category IS NULL",
    "missing_score": "coalesce(overall_qa_score, 0) = 0",
    "invalid_sentiment": f"(sentiment IN ({string_literals((*SENTIMENTS, 'Unknown'))})) IS NOT TRUE",
    "score_out_of_range": "overall_qa_score > 0 AND overall_qa_score NOT BETWEEN 1 AND 5",
    "short_transcript": f"NOT {is_longer_than('transcription', 9)}",
}


def check_gold(gold: DataFrame) -> DataFrame:
    """Count the assessed calls with a missing or invalid label or score, or a transcript that is too short."""
    checks = {
        name: {"checked": "count(*)", "failures": f"count_if({condition})"}
        for name, condition in _GOLD_FAILURE_CONDITIONS.items()
    }
    return gold.selectExpr(unpivot_expr("check_name", checks)).selectExpr(
        "*", _STATUS_FROM_COUNTS
    )
