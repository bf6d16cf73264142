"""Tests for event-time call closing and streaming scoring. All calls are synthetic."""

import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from convoqa.models.rubric import Rubric
from convoqa.operators.stitching import build_conversations
from convoqa.sources import tables
from convoqa.sources.folder import DataFolder
from convoqa.sources.namespace import Namespace
from convoqa.sources.revisions import UpsertTableChain
from convoqa.sources.tables import INTERACTIONS, LINES, Table
from convoqa.streaming.closing import CallTracker, Closing
from convoqa.streaming.live_flow import LiveTranscriptFlow
from tests.building import append_file, line, values
from tests.fakes import ScriptedModel, make_fixed_reply_backend, read_logged_requests

CLOSING_POLICY = Closing(silence_seconds=120, delay_seconds=60)

# The judge's score matches the scorer's only for two-line calls.
MODEL = ScriptedModel(
    scorecard="""'{"overall_score": 2}'""",
    judge=r"string(1 + regexp_count({content}, '\n'))",
)


def make_timed_line(call, line_num, time_of_day):
    return line(
        call,
        line_num,
        "internal",
        f"Line {line_num}",
        date_time=time_of_day and f"2025-12-01 {time_of_day}",
    )


def metadata(call, queue="Billing"):
    return {"conversation_id": call, "queue": queue}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends one file to each source table and returns both streams."""

    def append_batch(lines=(), interactions=()):
        append_file(tmp_path, LINES, lines)
        append_file(tmp_path, INTERACTIONS, interactions)
        time.sleep(0.02)
        return [
            DataFolder(spark, str(tmp_path)).stream(table, files_per_batch=1)
            for table in (LINES, INTERACTIONS)
        ]

    return append_batch


def make_live_flow(namespace, rubrics, cues, model=MODEL):
    return LiveTranscriptFlow(
        namespace,
        Rubric.load(rubrics, "transcript"),
        cues,
        model,
        model,
        CLOSING_POLICY,
    )


def test_closed_call_is_emitted_once_and_evicted_from_state(namespace, feed):
    emitted = []
    tracker = CallTracker(
        namespace,
        tables.CALL_EVENTS,
        lambda df, _: emitted.append(values(df, "interaction_id")),
        CLOSING_POLICY,
    )
    feed(
        [
            make_timed_line("early", 1, "10:00:00"),
            make_timed_line("edge", 1, "10:01:00"),
        ]
    )
    feed(
        [
            make_timed_line("early", 2, "10:00:59"),
            make_timed_line("last", 1, "10:04:00"),
        ]
    )
    streams = feed(
        [
            make_timed_line("untimed", 1, None),
            line("misdated", 1, None, None, date_time="2999-01-01 00:00:00"),
        ]
    )
    query = tracker.start(*streams)
    query.awaitTermination()

    assert emitted == [["early", "early", "misdated", "untimed"]]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    tracker.finish()
    assert emitted[1:] == [["edge", "last"]]


def test_joins_streams_in_any_arrival_order_and_upserts_late_rows_after_restart(
    spark, namespace, rubrics, cues, feed, tmp_path
):
    lines = [
        make_timed_line(call, 1, "10:00:00")
        for call in ("lines first", "late line", "amended", "steady", "no metadata")
    ]
    interactions = [
        metadata(call)
        for call in (
            "metadata first",
            "late line",
            "amended",
            "steady",
            "no lines",
            None,
        )
    ]
    flow = make_live_flow(namespace, rubrics, cues)
    assert values(
        flow.run(
            *feed([*lines, make_timed_line("clock", 1, "12:00:00")], interactions)
        ),
        "interaction_id",
    ) == [
        "amended",
        "late line",
        "steady",
    ]

    late_lines = [
        make_timed_line("metadata first", 1, "09:00:00"),
        make_timed_line("late line", 1, "10:00:00"),
    ]
    streams = feed(late_lines, [metadata("lines first"), metadata("amended", "Sales")])
    flow = make_live_flow(
        Namespace(spark, namespace.location, f"{namespace.name}_restarted"),
        rubrics,
        cues,
    )
    assert values(
        flow.run(*streams),
        "interaction_id",
        "queue",
        "num_utterances",
        "review_priority",
    ) == [
        ("amended", "Billing", 1, "LOW"),
        ("amended", "Sales", 1, "LOW"),
        ("late line", "Billing", 2, "NONE"),
        *(
            (call, "Billing", 1, "LOW")
            for call in ("lines first", "metadata first", "steady")
        ),
    ]
    data = DataFolder(spark, str(tmp_path))
    expected_df = build_conversations(data.read(LINES), data.read(INTERACTIONS))
    assert values(flow.tables.read(tables.LIVE_CONVERSATIONS)) == values(expected_df)
    assert "late line" not in values(
        flow.tables.read(tables.LIVE_REVIEW_QUEUE), "interaction_id"
    )
    assert values(flow.tables.generations().filter("generation > 1")) == [
        ("amended", 2),
        ("late line", 2),
    ]


def test_model_requests_are_not_repeated_after_crash_and_metadata_update(
    spark, namespace, rubrics, cues, feed, tmp_path, monkeypatch
):
    model = make_fixed_reply_backend(
        spark, {"scorecard": '{"overall_score": 4}', "judge": "4"}, tmp_path / "journal"
    )
    streams = feed([make_timed_line("call", 1, None)], [metadata("call")])
    original_append = Namespace.append

    def fail_before_commit(self, table, rows):
        assert not table.name.endswith("_journal"), "crashed on purpose"
        original_append(self, table, rows)

    flow = make_live_flow(namespace, rubrics, cues, model)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Namespace, "append", fail_before_commit)
        flow.run(*streams)
    assert flow.scorecard().isEmpty()

    scorecard = make_live_flow(namespace, rubrics, cues, model).run(
        *feed([], [metadata("call", "Sales")])
    )
    assert values(scorecard, "queue", "judge_score") == [("Billing", 4), ("Sales", 4)]
    assert Counter(read_logged_requests(tmp_path / "journal")) == {
        ("call", "scorecard"): 1,
        ("call", "judge"): 1,
    }


def test_running_stream_writes_closed_calls_and_retry_recovers_from_model_outage(
    namespace, rubrics, cues, feed
):
    streams = feed(
        [
            make_timed_line("over", 1, "10:00:00"),
            make_timed_line("open", 1, "11:00:00"),
        ],
        map(metadata, ["over", "open"]),
    )
    flow = make_live_flow(
        namespace, rubrics, cues, ScriptedModel(scorecard="'{}'", judge="string(NULL)")
    )
    query = flow.start(*streams, every="200 milliseconds")
    deadline = time.monotonic() + 180
    try:
        while (
            query.isActive
            and time.monotonic() < deadline
            and not any(p.batchId for p in query.recentProgress)
        ):
            time.sleep(0.2)
        assert values(flow.scorecard(), "interaction_id", "review_priority") == [
            ("over", "UNSCORED")
        ]
        assert query.isActive
    finally:
        query.stop()

    recovered_flow = make_live_flow(namespace, rubrics, cues)
    assert recovered_flow.retry_unanswered() == 1
    assert values(recovered_flow.scorecard(), "interaction_id", "judge_score") == [
        ("over", 1)
    ]


def test_upsert_is_append_only_and_skips_unchanged_keys_even_after_compaction(
    spark, namespace
):
    table = Table("pairs", "Made-up rows", schema="name string, a int, b int")
    chain = UpsertTableChain(namespace, table, "name")
    chain.upsert(
        spark.createDataFrame(
            [("same", 1, 1), ("moved", 1, None), ("doubled", 2, 2)], table.schema
        )
    )
    initial_files = set(chain.read(table).inputFiles())
    updated_rows = [("doubled", 2, 2)] * 3 + [("moved", None, 1), ("same", 1, 1)]

    assert chain.upsert(spark.createDataFrame(updated_rows, table.schema)) == 2
    assert values(spark.table(namespace.sql_name(table))) == updated_rows
    assert initial_files < set(chain.read(table).inputFiles())

    chain.compact()
    history_df = spark.table(f"{namespace.name}.pairs_history")
    assert (
        values(chain.read(table)) == values(history_df, *table.columns) == updated_rows
    )
    assert (
        chain.upsert(
            spark.createDataFrame([("same", 1, 1), ("moved", 3, 3)], table.schema)
        )
        == 1
    )
    assert values(chain.read(table)) == [
        *updated_rows[:3],
        ("moved", 3, 3),
        ("same", 1, 1),
    ]


def test_late_line_is_merged_with_its_call_after_compaction(namespace, feed):
    emitted = []
    tracker = CallTracker(
        namespace,
        tables.CALL_EVENTS,
        lambda df, _: emitted.append(values(df, "line_num")),
        CLOSING_POLICY,
    )
    for line_num in (1, 2, 3):
        streams = feed([make_timed_line("call", line_num, None)])
    tracker.start(*streams).awaitTermination()
    tracker.compact()
    assert values(namespace.read(tables.CALL_EVENTS), "batch_id") == [1, 1, 2]
    tracker.start(*feed([make_timed_line("call", 4, None)])).awaitTermination()
    assert emitted[-1] == [1, 2, 3, 4]
