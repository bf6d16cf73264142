"""Test data builders. Each row is a dict of the columns relevant to the test; the rest use defaults."""

import struct
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from convoqa.sources import tables
from convoqa.sources.tables import Table

INPUT_TABLES = (
    tables.LINES,
    tables.INTERACTIONS,
    tables.RECORDINGS,
    tables.COMPLETE_RECORDINGS,
    tables.REPLY_LOG,
    tables.REVIEWS,
    tables.SCORECARD,
    tables.BRONZE,
    tables.SILVER,
    tables.GOLD,
    tables.RUBRIC,
    tables.CUES,
    tables.REQUESTS,
    tables.EMBEDDINGS,
    tables.SUMMARY_PHRASES,
    tables.SUMMARY_DRAFTS,
    tables.JUDGE_TRIALS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _with_defaults(table: Table, row: dict, number: int) -> dict:
    path = row.get("file_path", f"/audio/file_{number}.wav")
    defaults = {
        **dict.fromkeys(
            (
                "line_num",
                "reply_id",
                "review_id",
                "cue_id",
                "rubric_id",
                "request_id",
                "vec_id",
            ),
            number,
        ),
        **dict.fromkeys(("phrase_id", "draft_id", "trial_id"), number),
        **{
            name: at("2025-10-01")
            for name, dtype in table.column_types.items()
            if dtype == "timestamp"
        },
        "interaction_id": "call",
        "conversation_id": row.get("interaction_id", "call"),
        "full_transcript": "",
        "num_utterances": 1,
        "call_id": f"call-{number}",
        "file_path": path,
        "filename": path.rpartition("/")[2],
        "agent_id": "agent_001",
        "file_size_bytes": len(row.get("file_content", b"")),
        "file_content": b"",
        "model_name": "main",
    }
    return defaults | row


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.column_types.items()}
    )
    return pa.Table.from_pylist(
        [_with_defaults(table, row, number) for number, row in enumerate(rows, 1)],
        schema,
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_data_folder(
    folder: Path, rows_by_table: Mapping[Table, Iterable[dict]]
) -> str:
    """Write every input table to ``folder`` and return its path. Tables not in ``rows_by_table`` are empty."""
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, ())),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def append_file(folder: Path, table: Table, rows: Iterable[dict]) -> None:
    """Add a Parquet file to the table's directory, simulating an upstream feed."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as sorted tuples, or as scalar values if a single column is given."""
    rows = [tuple(row) for row in df.selectExpr(*columns or "*").collect()]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def evaluate_expression(
    spark: SparkSession, expression: str, inputs: list, dtype: str = "string"
) -> list:
    """Evaluate a SQL ``expression`` for each of ``inputs``, which are exposed as column ``x``."""
    df = spark.createDataFrame(pa.table({"x": pa.array(inputs, _ARROW_TYPES[dtype])}))
    return [row[0] for row in df.selectExpr(expression).collect()]


def line(
    call: str, number: int, speaker: str | None, text: str | None, **overrides
) -> dict:
    return {
        "interaction_id": call,
        "line_num": number,
        "participant_type": speaker,
        "transcribed_text": text,
    } | overrides


def reply(subject: str, task: str, text: str | None, **overrides) -> dict:
    return {"subject_id": subject, "task": task, "reply": text} | overrides


def make_review(
    call: str, score: float | None, status: str | None = "approved", **overrides
) -> dict:
    return {
        "interaction_id": call,
        "human_overall_score": score,
        "reviewer_status": status,
    } | overrides


def make_recording(name: str, content: bytes | None = None, **overrides) -> dict:
    return {
        "source_path": f"file:/audio/{name}",
        "file_content": wav() if content is None else content,
    } | overrides


def make_cue_rows(
    phrases_by_key: Mapping[tuple[str, str], Iterable[str]],
) -> list[dict]:
    """Build cue rows from a mapping of ``(task, label)`` to phrases."""
    return [
        {"task": task, "cue_label": label, "phrase": phrase}
        for (task, label), phrases in phrases_by_key.items()
        for phrase in phrases
    ]


def chunk(tag: bytes, body: bytes, size: int | None = None) -> bytes:
    return (
        tag
        + struct.pack("<I", len(body) if size is None else size)
        + body
        + b"\0" * (len(body) % 2)
    )


def wav(
    data_size=40_000, rate=8000, channels=1, bits=16, encoding=1, extra=b""
) -> bytes:
    """Build a WAV header with no audio data. By default it declares 2.5 seconds of audio."""
    fmt_chunk = chunk(
        b"fmt ", struct.pack("<HHIIHH", encoding, channels, rate, 0, 0, bits)
    )
    return chunk(b"RIFF", b"WAVE" + fmt_chunk + extra + chunk(b"data", b"", data_size))
