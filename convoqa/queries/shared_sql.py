"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from convoqa.sources.tables import GOLD

CALL_KEY_COLUMNS = "interaction_id, direction, transcript_duration, transcript_start_time, transcript_end_time"
WHITESPACE_CHARS = r"\t\n\v\f\r "
NUMBER_PATTERN = r"-?\d+(\.\d+)?([eE][+-]?\d+)?"
SPARK_TYPE = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    ELSE lower(split_part(column_type, ' ', 1)) END"""


def each(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL that divides two exact numerics, rounding half-up to ``scale`` decimal places."""
    n = f"({numerator})"
    d = f"nullif({denominator}, 0)"
    return f"sign({n}) * floor((2 * abs({n}) * {10**scale} + {d}) / (2 * {d})) / {10**scale}"


def mean(value: str, scale: int = 2) -> str:
    """Return SQL for the mean, rounded half-up. Values are summed as integer millionths to keep ties exact."""
    return f"round(sum(round(({value}) * 1e6)) / nullif(count({value}) * {10 ** (6 - scale)}, 0)) / {10**scale}"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def percent(condition: str) -> str:
    return ratio(f"100 * {count_if(condition)}", "count(*)", 1)


def criterion_means(criteria: Iterable[str]) -> str:
    return each(f"{mean('@_score')} AS avg_@", criteria)


def headline_metrics(criteria: Iterable[str]) -> str:
    return f"""count(*) AS total_calls, {count_if("requires_human_review")} AS flagged_calls,
        {percent("requires_human_review")} AS pct_flagged, {mean("overall_qa_score")} AS avg_score,
        {criterion_means(criteria)}"""


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\pL\pN]+')"


def word_count(text: str) -> str:
    return f"len(regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+'))::INT"


def parse_export_time(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_cast({text} AS TIMESTAMP) END"""


def latest_reply(task: str) -> str:
    return f"""(SELECT subject_id, arg_max(reply, (replied_at, reply_id)) AS reply
        FROM model_replies WHERE task = '{task}' AND reply <> '' GROUP BY subject_id)"""


def json_span(reply: str) -> str:
    return rf"nullif(regexp_extract({reply}, '(?s)\{{.*\}}'), '')"


def json_object(text: str) -> str:
    return rf"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{') THEN {text} END"


def json_typed(document: str, key: str, json_type: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{key}') = '{json_type}' THEN {json_text(document, key)} END"


def json_text(document: str, key: str) -> str:
    return f"json_extract_string({document}, '$.{key}')"


def json_number(document: str, key: str) -> str:
    text = json_text(document, key)
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN try_cast({text} AS DOUBLE) END"


def json_boolean(document: str, key: str) -> str:
    return f"CASE {json_text(document, key)} WHEN 'true' THEN true WHEN 'false' THEN false END"


def ascending(columns: Iterable[str]) -> str:
    return each("@ NULLS FIRST", columns)


STITCHED_TRANSCRIPTS = f"""(SELECT {CALL_KEY_COLUMNS},
        coalesce(string_agg(line, chr(10) ORDER BY line_num, line), '') AS full_transcript,
        count(*) AS num_utterances
    FROM (SELECT *, coalesce('[' || date_time || '] ', '') || upper(participant_type) || ': ' || transcribed_text
        AS line FROM transcripts_raw)
    GROUP BY ALL)"""

SPOT_CHECK_METRICS = f"""{mean("overall_qa_score")} AS avg_qa_score, {count_if("sentiment = 'Positive'")} AS positive_calls,
    {count_if("requires_human_review")} AS flagged_calls, count(DISTINCT call_category) AS unique_categories"""

FILES = """(SELECT *, regexp_replace(source_path, '^file:', '') AS file_path,
    string_split(source_path, '/')[-1] AS filename FROM recordings)"""

WAV_FILES = f"(FROM {FILES} WHERE lower(source_path) LIKE '%.wav')"

HUMAN_SCORES = """(SELECT interaction_id, arg_max(human_overall_score, (reviewed_at, review_id)) AS human_score
    FROM human_reviews WHERE reviewer_status = 'approved' AND human_overall_score BETWEEN 1 AND 5 GROUP BY ALL)"""

CURRENT_TRANSCRIPTIONS = """(SELECT file_path, transcription FROM silver_transcriptions
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY transcribed_at DESC, transcription NULLS LAST) = 1)"""

MATCHES_FILTERS = """(asked.queue_type IS NULL OR lower(asked.queue_type) = lower(calls.queue_type))
    AND (asked.sentiment IS NULL OR lower(asked.sentiment) = lower(calls.sentiment))
    AND (asked.requires_human_review IS NULL OR asked.requires_human_review = calls.requires_human_review)"""

EXPLODED_COMPLIANCE_FLAGS = """(FROM (SELECT *, unnest(list_distinct(list_transform(
        json_extract(CASE WHEN json_valid(compliance_flags) THEN compliance_flags END, '$[*]'),
        lambda item: CASE WHEN json_type(item) = 'VARCHAR' THEN lower(trim(json_extract_string(item, '$'), ' ')) END
    ))) AS flag FROM gold_enriched_calls) WHERE flag <> '')"""


def current_assessments(condition: str = "true") -> str:
    return f"""(FROM gold_enriched_calls WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY evaluated_at DESC, {ascending(GOLD.columns)}) = 1)"""
