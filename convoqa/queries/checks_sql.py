"""DuckDB reference SQL for the ``checks`` queries."""

from convoqa.queries import shared_sql as sql

_STATUS = "CASE WHEN checked = 0 THEN 'SKIPPED' WHEN failures > 0 THEN 'FAIL' ELSE 'PASS' END AS status"


def _schema_check(table: str, **columns_by_type: str) -> str:
    required = ", ".join(
        sql.each(f"('@', '{data_type}')", names.split())
        for data_type, names in columns_by_type.items()
    )
    return f"""SELECT '{table}' AS table_name, column_name, expected_type,
        coalesce({sql.SPARK_TYPE}, 'MISSING') AS found_type, if(found_type = expected_type, 'PASS', 'FAIL') AS status
    FROM (VALUES {sql.each("('@', 'string')", ("filename", "file_path", "agent_id"))}, {required})
        required(column_name, expected_type)
    LEFT JOIN (DESCRIBE {table}) USING (column_name)"""


CHECK_SCHEMA = " UNION ALL ".join(
    [
        _schema_check(
            "bronze_call_metadata",
            string="queue_type",
            bigint="file_size_bytes",
            timestamp="ingested_at",
        ),
        _schema_check(
            "silver_transcriptions",
            string="transcription",
            int="word_count",
            timestamp="transcribed_at",
        ),
        _schema_check(
            "gold_enriched_calls",
            string="queue_type transcription sentiment topics call_category compliance_flags coaching_notes",
            double="overall_qa_score sentiment_confidence",
            boolean="requires_human_review",
            timestamp="evaluated_at",
        ),
    ]
)

CHECK_RUBRIC = f"""
SELECT rubric_set, unnest(['has_rows', 'weights_sum_to_1', 'no_null_text']) AS check_name,
    unnest([criteria, weights, gaps])::DOUBLE AS observed,
    ['FAIL', 'PASS'][1 + unnest([criteria >= 5, abs(weights - 1) < 0.01, gaps = 0])::INT] AS status
FROM (SELECT rubric_set, count(*) AS criteria, round(sum(weight::DECIMAL(18, 9)), 6) AS weights,
        {sql.count_if("criterion || score_1_desc || score_5_desc IS NULL")} AS gaps
    FROM qa_rubric GROUP BY rubric_set)"""


def _number_between(key: str, low: int, high: int) -> str:
    return f"json_type(doc, '$.{key}') <> 'VARCHAR' AND {sql.json_number('doc', key)} BETWEEN {low} AND {high}"


_REPLY_RULES = {
    "sentiment_keys": "json_keys(doc) @> ['sentiment', 'confidence']",
    "sentiment_label": f"{sql.json_text('doc', 'sentiment')} IN ('Positive', 'Negative', 'Neutral', 'Mixed')",
    "sentiment_confidence": _number_between("confidence", 0, 1),
    "topics_keys": "json_keys(doc) @> ['topics', 'intent']",
    "topics_list": "json_array_length(doc, '$.topics') > 0",
    "rubric_keys": "json_keys(doc) @> ['overall_score', 'assessment', 'criterion_scores']",
    "rubric_range": _number_between("overall_score", 1, 5),
    "rubric_criteria": "len(json_keys(doc, '$.criterion_scores')) = 5",
}
_REPLY_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked, count(*) - {sql.count_if(rule)} AS failures, {_STATUS}
    FROM answers WHERE task = '{name.split("_")[0]}'"""
    for name, rule in _REPLY_RULES.items()
)

CHECK_REPLIES = f"""
WITH answers AS (SELECT DISTINCT reply_id, task, {sql.json_object("reply")} AS doc FROM model_replies WHERE reply <> '')
{_REPLY_CHECKS}"""


def _lineage_check(layer: str, child: str, parent: str) -> str:
    return f"""SELECT unnest(['{layer}_size', '{layer}_orphans']) AS check_name, child_rows, parent_rows,
        unnest([greatest(child_rows - parent_rows, 0), orphans]) AS failures
    FROM (SELECT (SELECT count(*) FROM {child}) AS child_rows, (SELECT count(*) FROM {parent}) AS parent_rows,
        (SELECT count(*) FROM {child} ANTI JOIN {parent} USING (file_path)) AS orphans)"""


CHECK_LINEAGE = f"""
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM (
    {_lineage_check("silver", "silver_transcriptions", "bronze_call_metadata")}
    UNION ALL {_lineage_check("gold", "gold_enriched_calls", "silver_transcriptions")})"""

_GOLD_FAILURE_CONDITIONS = {
    "null_sentiment": "sentiment IS NULL",
    "null_category": "call_category IS NULL",
    "missing_score": "nullif(overall_qa_score, 0) IS NULL",
    "invalid_sentiment": "NOT regexp_full_match(coalesce(sentiment, ''), 'Positive|Negative|Neutral|Mixed|Unknown')",
    "score_out_of_range": "overall_qa_score > 5 OR (overall_qa_score > 0 AND overall_qa_score < 1)",
    "short_transcript": "length(trim(coalesce(transcription, ''), ' ')) < 10",
}

CHECK_GOLD = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked, {sql.count_if(condition)} AS failures, {_STATUS}
    FROM gold_enriched_calls"""
    for name, condition in _GOLD_FAILURE_CONDITIONS.items()
)
