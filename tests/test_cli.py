"""Tests for the command-line interface."""

import re

import pytest

from convoqa.cli import main
from convoqa.sources.tables import REVIEWS
from tests.building import values, wav


def test_list_describes_every_query(capsys):
    main(["list"])
    listing = capsys.readouterr().out.splitlines()
    assert any(entry.startswith("agent_leaderboard ") for entry in listing)
    assert all(entry.endswith(".") for entry in listing)


def test_query_saves_result_as_parquet(spark, odd_dir, tmp_path):
    main(
        ["query", "layer_counts", "--data", odd_dir, "--save", str(tmp_path / "counts")]
    )
    assert values(spark.read.parquet(str(tmp_path / "counts")), "layer") == [
        "bronze",
        "gold",
        "silver",
    ]


@pytest.mark.parametrize(
    "job",
    [
        "recordings",
        "audio",
        "stitch",
        "sessions",
        "score",
        "monitor",
        "agreement",
        "compliance",
    ],
)
def test_stream_restart_without_catalog_is_idempotent(
    spark, odd_dir, tmp_path, capsys, job
):
    def run_stream(namespace_suffix):
        common_args = [
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--namespace",
            f"{job}_{namespace_suffix}",
        ]
        main(["stream", job, *common_args, "--show", "100"])
        return sorted(capsys.readouterr().out.splitlines())

    first_output = run_stream("first")
    assert len(first_output) > 6 and first_output == run_stream("second")


def test_transcript_flow_runs_without_model(spark, sample_dir, tmp_path):
    main(
        [
            "transcripts",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--namespace",
            "offline_run",
        ]
    )
    assert values(
        spark.table("offline_run.report_transcript_headline"), "quality_gate"
    ) == ["PASS"]
    assert None not in spark.table("offline_run.report_transcript_validation").first()


def test_uploaded_reviews_resolve_queued_calls_and_tune_next_run(
    spark, odd_dir, tmp_path
):
    common_args = [
        "--data",
        odd_dir,
        "--output",
        str(tmp_path / "tables"),
        "--namespace",
        "tuned_run",
    ]
    main(["transcripts", *common_args, "--skip-validation"])
    (tmp_path / "upload.csv").write_text(
        f"{','.join(REVIEWS.columns)}\n1,order,7,approved,5,,,,,2025-12-02T00:00:00Z"
    )
    main(["reviews", str(tmp_path / "upload.csv"), *common_args])
    main(["tune", *common_args])
    main(["transcripts", *common_args, "--skip-validation"])

    judged_df = spark.table("tuned_run.judge_scores").filter("interaction_id = 'order'")
    assert set(values(judged_df, "prompt_version", "calibrated_score")) == {(1, 5.0)}
    assert values(
        spark.table("tuned_run.score_corrections"), "interaction_id", "reviewer_id"
    ) == [("order", 7)]
    assert "order" not in values(
        spark.table("tuned_run.review_queue"), "interaction_id"
    )


def test_audio_flow_runs_from_wav_folder_and_passes_lineage_audit(spark, tmp_path):
    (tmp_path / "audio").mkdir()
    (tmp_path / "audio" / "Speaker_4_1.wav").write_bytes(wav())
    main(["init", "--data", str(tmp_path)])
    common_args = [
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "tables"),
        "--namespace",
        "folder_run",
    ]

    main(
        [
            "audio",
            *common_args,
            "--wav-folder",
            str(tmp_path / "audio"),
            "--speech",
            "tests.fakes:connect_to_speech",
        ]
    )
    main(["audit", *common_args, "--stored"])

    assert values(spark.table("folder_run.report_audio_agents"), "agent_id") == [
        "agent_004"
    ]
    assert values(spark.table("folder_run.gold_enriched_calls"), "call_category") == [
        "Billing"
    ]
    lineage_df = spark.table("folder_run.latest_check_results").filter(
        "suite = 'check_lineage'"
    )
    assert values(lineage_df, "status") == ["PASS"] * 4


def test_recordings_ingested_after_indexing_are_searchable_and_have_topics(
    spark, tmp_path, capsys
):
    (tmp_path / "audio").mkdir()
    main(["init", "--data", str(tmp_path)])
    common_args = [
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "tables"),
        "--namespace",
        "searched_run",
    ]
    speech_args = [
        "--speech",
        "tests.fakes:connect_to_speech",
        "--quota",
        "6000",
        "--deadline",
        "30",
    ]

    def ingest_recording(file_name):
        (tmp_path / "audio" / file_name).write_bytes(wav())
        main(
            [
                "audio",
                *common_args,
                "--wav-folder",
                str(tmp_path / "audio"),
                *speech_args,
            ]
        )

    def search_agent_ids(*filters):
        capsys.readouterr()
        main(["search", "refund invoice", *common_args, *filters])
        return re.findall(r"agent_\d+", capsys.readouterr().out)

    ingest_recording("Speaker_4_1.wav")
    main(["index", *common_args])
    main(["learn", "topics", *common_args])
    ingest_recording("Speaker_5_1.wav")

    assert (
        search_agent_ids() == ["agent_004", "agent_005"]
        and search_agent_ids("--queue", "Elsewhere") == []
    )
    assert spark.table("searched_run.call_topics").filter("is_intent").count() == 2


def test_live_flow_supports_compaction_and_restart_without_catalog(
    spark, odd_dir, tmp_path
):
    common_args = [
        "--data",
        odd_dir,
        "--output",
        str(tmp_path),
        "--scorer",
        "replay",
        "--judge",
        "replay",
    ]
    main(["live", *common_args, "--namespace", "live_first"])
    main(["live", *common_args, "--namespace", "live_second", "--compact"])
    first_rows, second_rows = (
        values(spark.table(f"{name}.live_scorecard"))
        for name in ("live_first", "live_second")
    )
    assert first_rows and first_rows == second_rows
