"""Tests for the incremental audio pipeline. The fake speech model decodes each file's bytes as its transcript."""

import os

import pytest

from convoqa.models.backends import NullBackend
from convoqa.models.offline import CueBackend
from convoqa.operators import recordings as files
from convoqa.operators import relational
from convoqa.operators.profiles import profile_columns
from convoqa.plans import audio_flow, dashboards
from convoqa.sources.audio_files import read_audio_folder
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    BRONZE,
    GOLD,
    RECORDINGS,
    RUBRIC,
    SILVER,
    TRANSCRIPTION_LOG,
)
from tests.building import at, make_df, make_recording, values, wav
from tests.fakes import (
    make_fixed_reply_backend,
    make_echo_backend,
    read_logged_requests,
)


@pytest.fixture
def spoken(spark):
    contents = {
        "a.wav": b"\xff",
        "b.wav": b"tiny",
        "c.wav": b"Welcome, very kind.",
        "d.wav": b"An awful refund.",
    }
    return make_df(
        spark,
        RECORDINGS,
        [make_recording(name, content) for name, content in contents.items()],
    )


@pytest.fixture
def flow(namespace, rubrics):
    audio_flow.set_up(namespace, rubrics)
    return namespace


def test_setup_sets_table_metadata_and_preserves_edited_rubric(spark, flow, rubrics):
    flow.overwrite(RUBRIC, rubrics.limit(1))
    audio_flow.set_up(flow, rubrics)
    assert flow.read(RUBRIC).count() == 1
    assert values(
        spark.sql(f"SHOW TBLPROPERTIES {flow.sql_name(SILVER)} ('layer')"), "value"
    ) == ["silver"]
    assert spark.catalog.getTable(flow.sql_name(SILVER)).description == SILVER.comment


def test_rerunning_setup_preserves_data_and_schema(odd, flow, rubrics):
    flow.append(SILVER, odd.read(SILVER))
    audio_flow.set_up(flow, rubrics)
    profile_df = profile_columns(
        {table.name: flow.read(table) for table in audio_flow.FLOW_TABLES}
    )
    assert values(profile_df.filter("column_name IN ('transcription', 'weight')")) == [
        ("gold_enriched_calls", "transcription", 6, "string", 0, 0),
        ("qa_rubric", "weight", 8, "double", 5, 5),
        ("silver_transcriptions", "transcription", 5, "string", 16, 14),
    ]


def test_partial_run_resumes_in_new_namespace_and_rerun_is_idempotent(
    spark, flow, spoken, rubrics, cues
):
    backends = make_echo_backend(spark), CueBackend(cues, rubrics)
    audio_flow.ingest_call_metadata(flow, spoken)
    audio_flow.transcribe_pending(flow, backends[0], spoken, limit=3)
    assert values(
        spark.sql("SELECT * FROM enrichment_status()"), "pending_enrichment"
    ) == [1]

    reopened_namespace = Namespace(spark, flow.location, f"{flow.name}_reopened")
    expected = [(4, 4, 2, 2, 2, 1.0, 1, 2, 2)]
    assert (
        values(audio_flow.run_audio_flow(reopened_namespace, spoken, *backends))
        == expected
    )
    assert (
        values(audio_flow.run_audio_flow(reopened_namespace, spoken, *backends))
        == expected
    )


def test_rejected_files_do_not_block_later_runs_and_can_be_retried(spark, flow, spoken):
    audio_flow.ingest_call_metadata(flow, spoken)
    attempts_df = audio_flow.transcribe_backlog(
        flow, make_echo_backend(spark), 2, spoken
    )
    assert values(attempts_df, "filename", "run_number", "outcome") == [
        ("a.wav", 1, "failed"),
        ("b.wav", 1, "too_short"),
        ("c.wav", 2, "transcribed"),
        ("d.wav", 2, "transcribed"),
    ]

    retried_df = audio_flow.transcribe_pending(
        flow,
        make_fixed_reply_backend(spark, {"speech": "Heard at last"}),
        spoken,
        max_attempts=2,
    )
    assert values(retried_df, "filename", "word_count") == [("a.wav", 3), ("b.wav", 3)]
    assert values(flow.read(TRANSCRIPTION_LOG).filter("run_number = 3"), "attempt") == [
        2,
        2,
    ]


def test_transcribes_all_files_after_repeated_outages(spark, flow, spoken):
    audio_flow.ingest_call_metadata(flow, spoken)
    for _ in range(4):
        assert audio_flow.transcribe_pending(flow, NullBackend(), spoken).isEmpty()
    assert (
        audio_flow.transcribe_pending(
            flow, make_fixed_reply_backend(spark, {"speech": "Heard at last"}), spoken
        ).count()
        == 4
    )


def test_limit_prioritizes_unattempted_files_over_rejected_files(spark, flow, spoken):
    audio_flow.ingest_call_metadata(flow, spoken)
    filenames_by_run = [
        values(
            audio_flow.transcribe_pending(
                flow, make_echo_backend(spark), spoken, limit=2
            ),
            "filename",
        )
        for _ in range(2)
    ]
    assert filenames_by_run == [[], ["c.wav", "d.wav"]]


def test_only_pending_transcripts_are_sent_to_backend(spark, flow, tmp_path):
    request_log = tmp_path / "journal"
    texts = {
        "/a.wav": "tiny",
        "/done.wav": "Assessed already",
        "/next.wav": "Next in line",
        "/z.wav": "Over the limit",
    }
    transcripts = [
        {"file_path": path, "transcription": text} for path, text in texts.items()
    ]
    flow.append(SILVER, make_df(spark, SILVER, transcripts))
    flow.append(GOLD, make_df(spark, GOLD, [{"file_path": "/done.wav"}]))

    enriched_df = audio_flow.enrich_pending(
        flow,
        make_fixed_reply_backend(spark, {"rubric": "no JSON today"}, request_log),
        limit=1,
    )

    assert values(enriched_df, "overall_qa_score", "sentiment", "parse_ok") == [
        (0, "Unknown", False)
    ]
    assert read_logged_requests(request_log) == [
        ("/next.wav", task) for task in ("category", "rubric", "sentiment", "topics")
    ]
    assert flow.read(GOLD).count() == 2


def test_outage_can_leave_transcripts_pending(spark, flow):
    flow.append(
        SILVER, make_df(spark, SILVER, [{"transcription": "Waiting for the model"}])
    )
    assert audio_flow.enrich_pending(
        flow, make_fixed_reply_backend(spark, {}), keep_unreadable=False
    ).isEmpty()
    audio_flow.enrich_pending(
        flow,
        make_fixed_reply_backend(spark, {"rubric": '{"overall_score": 4}'}),
        keep_unreadable=False,
    )
    assert values(flow.read(GOLD), "overall_qa_score") == [4.0]


def test_backfill_updates_only_missing_durations(spark, flow):
    bronze_rows = [
        {"file_path": "/audio/a.wav"},
        {"file_path": "/audio/a.wav", "call_duration_seconds": 9},
        {},
    ]
    flow.append(BRONZE, make_df(spark, BRONZE, bronze_rows))
    recordings_df = make_df(
        spark,
        RECORDINGS,
        [make_recording("a.wav"), make_recording("never registered.wav")],
    )

    assert values(audio_flow.backfill_durations(flow, recordings_df), "outcome") == [
        "kept",
        "resolved",
        "unresolved",
    ]
    assert values(audio_flow.backfill_durations(flow, recordings_df), "outcome") == [
        "kept",
        "kept",
        "unresolved",
    ]
    bronze_rows[0]["call_duration_seconds"] = 2
    assert values(flow.read(BRONZE)) == values(make_df(spark, BRONZE, bronze_rows))


def test_backfill_rewrites_only_affected_partition_and_rereads_only_modified_files(
    spark, flow
):
    bronze_rows = [
        {"file_path": "/audio/a.wav"},
        {"file_path": "/audio/b.wav", "ingested_at": at("2025-09-01")},
    ]
    flow.append(BRONZE, make_df(spark, BRONZE, bronze_rows))
    september_files = {
        path for path in flow.read(BRONZE).inputFiles() if "2025-09" in path
    }

    def run_backfill_with_file_b(*args, **kwargs):
        recordings_df = make_df(
            spark,
            RECORDINGS,
            [make_recording("a.wav"), make_recording("b.wav", *args, **kwargs)],
        )
        return (
            audio_flow.backfill_durations(flow, recordings_df)
            .filter("filename = 'b.wav'")
            .first()
            .outcome
        )

    assert run_backfill_with_file_b(b"junk") == "unresolved"
    assert september_files and september_files < set(flow.read(BRONZE).inputFiles())
    assert run_backfill_with_file_b(wav()) == "unresolved"
    assert run_backfill_with_file_b(wav(), modified_time=at("2025-10-02")) == "resolved"


@pytest.fixture
def audio_folder(tmp_path):
    folder = tmp_path / "audio"
    (folder / "day=1").mkdir(parents=True)
    for name in (
        "Speaker 1%20+.wav",
        "LOUD.WAV",
        "notes.txt",
        "_part=1.wav",
        ".hidden.wav",
        "day=1/deeper.wav",
    ):
        (folder / name).write_bytes(wav())
    (folder / "empty.wav").touch()
    return folder


def test_manifest_lists_only_visible_top_level_wav_files(spark, audio_folder):
    manifest_df = files.manifest(read_audio_folder(spark, str(audio_folder)))
    assert values(
        manifest_df, "filename", "file_path", "file_size_bytes", "total_files"
    ) == [
        (name, str(audio_folder / name), 44, 2)
        for name in ("LOUD.WAV", "Speaker 1%20+.wav")
    ]


def test_metadata_ingestion_does_not_load_full_file_content(
    spark, configure, flow, audio_folder
):
    configure({"spark.sql.sources.binaryFile.maxLength": "1"})
    ingested_df = audio_flow.ingest_call_metadata(
        flow, read_audio_folder(spark, str(audio_folder))
    )
    assert values(ingested_df, "agent_id", "call_duration_seconds") == [
        ("agent_001", 2),
        ("unknown", 2),
    ]


def test_transcription_loads_only_requested_file(spark, configure, flow, audio_folder):
    requested_file = audio_folder / "Speaker_1_a +.wav"
    oversized_file = audio_folder / "LOUD.WAV"
    requested_file.write_bytes(b"The words of the call")
    oversized_file.write_bytes(bytes(1000))
    for file in (requested_file, oversized_file):
        os.utime(file, (0, 0))
    configure({"spark.sql.sources.binaryFile.maxLength": "100"})
    flow.append(BRONZE, make_df(spark, BRONZE, [{"file_path": str(requested_file)}]))
    recordings_df = read_audio_folder(spark, str(audio_folder))
    audio_flow.register_functions(flow, recordings_df, make_echo_backend(spark))

    on_demand_df = spark.sql(
        "SELECT transcribe_audio(find_audio_file('speaker 1').file_path) AS transcription"
    )
    for transcribed_df in (
        on_demand_df,
        audio_flow.transcribe_pending(flow, make_echo_backend(spark), recordings_df),
    ):
        assert values(transcribed_df, "transcription") == ["The words of the call"]


def test_large_file_sets_are_selected_in_batches(spark, monkeypatch):
    monkeypatch.setattr(files, "MAX_LISTED_FILES", 1)
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 2)
    recordings_df = make_df(
        spark,
        RECORDINGS,
        [
            make_recording(f"{n}.wav", modified_time=at(f"2025-10-0{n}"))
            for n in range(1, 7)
        ],
    )
    selected_df = files.select_recordings(
        files.all_files(recordings_df).filter("day(modified_time) % 2 = 0"),
        recordings_df,
    )
    assert values(selected_df, "day(modified_time)") == [2, 4, 6]


def test_grouped_report_counts_sum_to_total_calls(odd, namespace):
    total_calls = (
        dashboards.publish_audio_dashboard(namespace, odd.read(GOLD))
        .first()
        .total_calls
    )
    count_column_by_report = {
        "agents": "calls_evaluated",
        "queues": "total_calls",
        "daily_trend": "calls_evaluated",
        "sentiment": "call_count",
    }
    for report, column in count_column_by_report.items():
        assert values(
            namespace.read(dashboards.report_table(f"audio_{report}")), f"sum({column})"
        ) == [total_calls]
    assert len(odd.spark.catalog.listTables(namespace.name, "report_*")) == 7
