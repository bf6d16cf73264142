"""Tests for streaming jobs that stop and restart between input batches. All test data is synthetic."""

import math
import os

import pytest
from pyspark.errors import StreamingQueryException

from convoqa.models.backends import ReplayBackend
from convoqa.models.rubric import Rubric
from convoqa.operators.scorers import NOT_EXTREME_SCORER
from convoqa.operators.stitching import stitch_transcripts
from convoqa.plans import audio_flow
from convoqa.sources.audio_files import read_audio_folder, stream_audio_folder
from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import (
    BRONZE,
    GOLD,
    INTERACTIONS,
    LINES,
    REPLY_LOG,
    SCORECARD,
)
from convoqa.streaming import calls, monitoring, sessions
from convoqa.streaming.recordings import process_recordings_to_gold, ingest_recordings
from tests import odd_tables
from tests.building import at, append_file, make_df, line, reply, values, wav
from tests.fakes import make_fixed_reply_backend, read_logged_requests


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes each batch to a file and returns a stream over all of the table's files."""

    def append_and_stream(table, *batches):
        for rows in batches:
            append_file(tmp_path / "inbox", table, rows)
        return DataFolder(spark, str(tmp_path / "inbox")).stream(
            table, files_per_batch=1
        )

    return append_and_stream


def test_ingests_each_audio_file_once_regardless_of_age(spark, namespace, tmp_path):
    audio_dir = tmp_path / "audio"
    audio_dir.mkdir()
    for filename in ("first a%20.wav", "notes.txt"):
        (audio_dir / filename).write_bytes(wav())
    ingest_recordings(namespace, stream_audio_folder(spark, str(audio_dir)))
    (audio_dir / "ancient.WAV").write_bytes(wav())
    os.utime(audio_dir / "ancient.WAV", (10**9, 10**9))

    recordings_df = ingest_recordings(
        namespace, stream_audio_folder(spark, str(audio_dir))
    )
    assert values(recordings_df, "filename") == ["ancient.WAV", "first a%20.wav"]


def test_streaming_stitching_matches_batch(odd, namespace, arrive):
    calls.stitch_lines(
        namespace, arrive(LINES, odd_tables.LINES[::3], odd_tables.LINES[1::3])
    )
    stitched_df = calls.stitch_lines(namespace, arrive(LINES, odd_tables.LINES[2::3]))
    assert values(stitched_df) == values(stitch_transcripts(odd.read(LINES)))


def test_scores_only_newly_finished_calls(
    spark, as_if_large, odd, namespace, arrive, tmp_path
):
    request_log = tmp_path / "journal"
    scorer = make_fixed_reply_backend(
        spark, {"scorecard": '{"overall_score": 4}'}, request_log
    )
    for finished_ids in (["order", None], ["silent", "no lines"], []):
        stream = arrive(
            INTERACTIONS, [{"conversation_id": call_id} for call_id in finished_ids]
        )
        scores_df = calls.score_finished_calls(
            namespace, stream, odd.read(LINES), Rubric(()), scorer
        )

    assert values(
        scores_df, "interaction_id", "num_utterances", "overall_qa_score"
    ) == [("order", 7, 4), ("silent", 1, 4)]
    assert read_logged_requests(request_log) == [
        ("order", "scorecard"),
        ("silent", "scorecard"),
    ]


def test_sessions_merge_late_lines_across_restarts_without_duplicates(
    namespace, arrive
):
    def make_line(line_number, timestamp, call_id="call"):
        return line(call_id, line_number, "internal", "Hi", date_time=timestamp)

    def run_sessionization(*batches):
        sessions_df = sessions.detect_sessions(namespace, arrive(LINES, *batches))
        return values(sessions_df, "first_line", "last_line", "line_count")

    first_line = make_line(1, "2025-12-01 10:00:00")
    future_line = make_line(9, "2099-01-01 00:00:00", "other")
    assert run_sessionization(
        [first_line, make_line(3, "2025-12-01 10:04:00"), future_line]
    ) == [(1, 1, 1), (3, 3, 1), (9, 9, 1)]

    gap_filling_batch = [first_line, make_line(2, "2025-12-01 10:02:00")]
    assert run_sessionization(
        gap_filling_batch, [make_line(4, "2025-12-01 10:06:01")]
    ) == [(1, 3, 3), (4, 4, 1), (9, 9, 1)]

    late_batch = [
        make_line(5, "2025-12-01 10:08:01"),
        make_line(7, "1999-01-01 00:00:00", "ancient"),
    ]
    assert (
        run_sessionization(late_batch)
        == run_sessionization()
        == [(1, 3, 3), (4, 5, 2), (7, 7, 1), (9, 9, 1)]
    )


def test_replay_backend_filters_reply_log_to_micro_batch(spark):
    reply_log_df = make_df(
        spark,
        REPLY_LOG,
        [reply(call_id, "scorecard", "{}") for call_id in ("finished", "other")],
    )
    filtered_backend = ReplayBackend(reply_log_df).about(
        spark.sql("SELECT 'finished' AS interaction_id")
    )
    assert values(filtered_backend.latest_replies(["scorecard"]), "subject_id") == [
        "finished"
    ]


def test_streamed_audio_reaches_gold_exactly_once_after_mid_batch_failure(
    spark, namespace, tmp_path, monkeypatch
):
    audio_dir = tmp_path / "audio"
    request_log = tmp_path / "journal"
    audio_dir.mkdir()
    model = make_fixed_reply_backend(
        spark,
        {"speech": "Long enough to assess", "rubric": '{"overall_score": 4}'},
        request_log,
    )

    def write_and_process(filename, content):
        (audio_dir / filename).write_bytes(content)
        audio_stream = stream_audio_folder(spark, str(audio_dir))
        process_recordings_to_gold(
            namespace,
            audio_stream,
            lambda: read_audio_folder(spark, str(audio_dir)),
            model,
            model,
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(audio_flow, "enrich_pending", None)
        write_and_process("first a+%20.wav", wav())
    write_and_process("corrupt.wav", b"junk")

    bronze_rows = values(namespace.read(BRONZE), "filename", "call_duration_seconds")
    assert bronze_rows == [("corrupt.wav", None), ("first a+%20.wav", 2)]
    assert values(namespace.read(GOLD), "overall_qa_score") == [4.0, 4.0]
    assert [task for _, task in read_logged_requests(request_log)].count("speech") == 2


def test_monitor_checks_each_reply_once_and_respects_sample_rates(namespace, arrive):
    replies = [reply("call", "rescore", '{"score": 5}') for _ in range(400)]
    for batch in (replies[:100], replies):
        verdicts_df = monitoring.monitor_judge(
            namespace, arrive(REPLY_LOG, batch), {NOT_EXTREME_SCORER: 0.25}
        )

    ((total, sampled, extreme),) = values(
        verdicts_df, "count(*)", "count_if(sampled)", "count_if(NOT score_not_extreme)"
    )
    assert total == 400
    assert abs(sampled - 200) < 2.5 * math.sqrt(400) and abs(
        extreme - 100
    ) < 2.5 * math.sqrt(400)


def test_guideline_judge_receives_only_sampled_outputs(
    spark, namespace, arrive, tmp_path
):
    request_log = tmp_path / "journal"
    reply_stream = arrive(
        REPLY_LOG, [reply(f"call-{n}", "rescore", "3") for n in range(20)]
    )
    judge = make_fixed_reply_backend(spark, {"well_formed": "no"}, request_log)
    verdicts_df = monitoring.monitor_judge(
        namespace, reply_stream, guideline_judge=judge
    )

    assert set(values(verdicts_df, "sampled", "well_formed")) == {
        (True, False),
        (False, None),
    }
    assert [
        subject_id for subject_id, _ in read_logged_requests(request_log)
    ] == values(verdicts_df.filter("sampled"), "subject_id")


def test_late_verdict_updates_agreement_for_its_reply_date(spark, namespace, arrive):
    scorecard_df = make_df(spark, SCORECARD, [{"overall_qa_score": 4.5}])
    on_time_replies = [
        reply("call", "judge", "4"),
        reply("call", "judge", "5", replied_at=at("2026-01-01")),
    ]
    alerts_df = monitoring.monitor_agreement(
        namespace, arrive(REPLY_LOG, on_time_replies), scorecard_df
    )
    assert values(alerts_df, "alert") == [False, False]

    duplicate_and_late_replies = [*on_time_replies, reply("call", "judge", "3")]
    alerts_df = monitoring.monitor_agreement(
        namespace, arrive(REPLY_LOG, duplicate_and_late_replies), scorecard_df
    )
    assert values(
        alerts_df, "string(reply_date)", "total_evaluated", "within_1_point", "alert"
    ) == [
        ("2025-10-01", 2, 1, True),
        ("2026-01-01", 1, 1, False),
    ]


def test_alerts_are_not_duplicated_when_batch_fails_after_write(
    namespace, arrive, monkeypatch
):
    def make_gold_rows(flags):
        return [{"call_id": "call", "compliance_flags": flags}]

    def write_then_fail(table, df, write=namespace.overwrite_partitions):
        write(table, df)
        raise OSError("lost")

    monitoring.raise_compliance_alerts(
        namespace, arrive(GOLD, make_gold_rows('["late"]'))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(namespace, "overwrite_partitions", write_then_fail)
        monitoring.raise_compliance_alerts(
            namespace, arrive(GOLD, make_gold_rows('["LATE", "rude"]') * 2)
        )

    alerts_df = monitoring.raise_compliance_alerts(
        namespace, arrive(GOLD, make_gold_rows('["rude"]'))
    )
    assert values(alerts_df, "flag") == ["late", "rude"]


def test_stream_without_files_returns_empty_table(spark, namespace, tmp_path):
    (tmp_path / f"{GOLD.name}.parquet").mkdir()
    alerts_df = monitoring.raise_compliance_alerts(
        namespace, DataFolder(spark, str(tmp_path)).stream(GOLD)
    )
    assert (alerts_df.columns, alerts_df.count()) == (
        ["call_id", "agent_id", "flag"],
        0,
    )


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=GOLD.name):
        DataFolder(spark, str(tmp_path)).stream(GOLD)
