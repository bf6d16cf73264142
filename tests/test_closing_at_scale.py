"""Tests that closing and reading calls shuffles IDs but not transcript text. All calls are synthetic."""

import re

import pytest

from convoqa.operators import relational
from convoqa.session import store
from convoqa.sources.folder import DataFolder
from convoqa.sources.revisions import UpsertTableChain
from convoqa.sources.tables import CLOSED_CALLS, LINE_EVENTS, LINES
from convoqa.streaming import closing
from tests.building import append_file, make_df, line, values


def get_shuffled_columns(plans: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def transcripts(spark, **text_by_call_id):
    rows = [
        {"interaction_id": call_id, "full_transcript": text}
        for call_id, text in text_by_call_id.items()
    ]
    return make_df(spark, CLOSED_CALLS, rows)


def run_call_tracker(namespace, input_dir, lines, on_close):
    append_file(input_dir, LINES, lines)
    tracker = closing.CallTracker(
        namespace, LINE_EVENTS, on_close, closing.DEFAULT_CLOSING_POLICY
    )
    query = tracker.start(
        DataFolder(namespace.spark, str(input_dir)).stream(LINES), None
    )
    query.awaitTermination()
    return query


def test_selecting_due_calls_above_broadcast_limit_does_not_shuffle_text(
    namespace, tmp_path, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(
        closing, "store", lambda df, *args: df.explain("formatted") or store(df, *args)
    )
    due_ids = [f"untimed {n:03}" for n in range(120)]
    closed_batches = []
    open_call_lines = [
        line(f"open {n}", 1, "internal", "Hi", date_time="2025-12-01 10:00:00")
        for n in range(40)
    ]
    lines = [
        line(call_id, 1, "internal", "Hi") for call_id in due_ids
    ] + open_call_lines
    run_call_tracker(
        namespace,
        tmp_path,
        lines,
        lambda df, _: closed_batches.append(values(df, "interaction_id")),
    )

    assert closed_batches == [due_ids]
    shuffled_columns = get_shuffled_columns(capsys.readouterr().out)
    assert (
        "interaction_id" in shuffled_columns
        and "transcribed_text" not in shuffled_columns
    )


def test_lines_are_merged_into_sessions_before_shuffle(namespace, tmp_path, capsys):
    lines = [line("call", 1, "internal", "Hi")]
    run_call_tracker(namespace, tmp_path, lines, lambda *_: None).explain()
    assert (
        "MergingSessions"
        in capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    )


def test_reading_upserted_calls_does_not_shuffle_text(
    spark, namespace, as_if_large, capsys
):
    table_chain = UpsertTableChain(namespace, CLOSED_CALLS, "interaction_id")
    table_chain.upsert(transcripts(spark, steady="Hi", revised="Hi"))
    table_chain.upsert(transcripts(spark, revised="Hi again"))
    current_df = table_chain.read(CLOSED_CALLS)
    current_df.explain("formatted")

    assert "full_transcript" not in get_shuffled_columns(capsys.readouterr().out)
    assert values(current_df, "interaction_id", "full_transcript") == [
        ("revised", "Hi again"),
        ("steady", "Hi"),
    ]
    assert values(current_df) == values(spark.table(namespace.sql_name(CLOSED_CALLS)))


def test_read_snapshot_is_isolated_from_later_upsert(spark, namespace):
    table_chain = UpsertTableChain(namespace, CLOSED_CALLS, "interaction_id")
    table_chain.upsert(transcripts(spark, revised="Hi"))
    snapshot_df = table_chain.read(CLOSED_CALLS)
    table_chain.upsert(transcripts(spark, revised="Hi again", added="Hello"))
    assert values(snapshot_df, "interaction_id", "full_transcript") == [
        ("revised", "Hi")
    ]


@pytest.mark.parametrize(("slots", "most_others"), [(1, 9000), (200, 180), (10**6, 0)])
def test_prefilter_has_no_false_negatives_and_exact_filter_drops_false_positives(
    spark, monkeypatch, slots, most_others
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", slots)
    df = spark.range(-2, 20_000).selectExpr(
        "id", "IF(id < 0, NULL, string(id DIV 2)) AS call"
    )
    keys_df = df.filter("id < 2000").select("call")
    candidates_df = relational.sieve(df, keys_df)

    assert (
        candidates_df.filter("id >= 2000").select("call").distinct().count()
        <= most_others
    )
    assert values(relational.filter_wide_rows_by_keys(candidates_df, keys_df)) == [
        (id_, str(id_ // 2)) for id_ in range(2000)
    ]
