"""Tests for running data quality checks and logging their results."""

import logging

from convoqa.plans.audit import LATEST_FAILURES_VIEW, LATEST_RESULTS_VIEW, run_audit
from convoqa.sources.tables import CHECK_LOG, GOLD, RUBRIC
from tests.building import make_df, values


def test_missing_or_malformed_tables_do_not_abort_other_checks(
    spark, namespace, rubrics, caplog
):
    namespace.append(RUBRIC, rubrics.filter("rubric_set = 'audio'"))
    namespace.overwrite(GOLD, spark.sql("SELECT 'a.wav' AS filename, 1 AS file_path"))
    with caplog.at_level(logging.WARNING):
        summary_df = run_audit(namespace, namespace)

    assert values(summary_df, "suite", "passed", "failed", "skipped") == [
        ("all", 3, 27, 2),
        ("check_gold", 0, 1, 0),
        ("check_lineage", 0, 0, 1),
        ("check_replies", 0, 0, 1),
        ("check_rubric", 2, 1, 0),
        ("check_schema", 1, 25, 0),
    ]
    assert "check_rubric failed audio.no_null_text" in caplog.text


def test_summary_uses_latest_suite_run_and_log_retains_all_runs(spark, namespace):
    run_audit(namespace, namespace, ["check_gold"])
    valid_row = {
        "sentiment": "Mixed",
        "call_category": "Sales",
        "overall_qa_score": 3.0,
        "transcription": "Ten chars.",
    }
    namespace.append(GOLD, make_df(spark, GOLD, [valid_row]))
    summary_df = run_audit(namespace, namespace, ["check_gold"])

    assert values(summary_df.filter("suite = 'all'"), "total", "pass_rate") == [
        (6, 100.0)
    ]
    assert spark.table(f"{namespace.name}.{LATEST_RESULTS_VIEW}").count() == 6
    assert namespace.read(CHECK_LOG).count() == 7


def test_reports_all_failures_without_truncation(spark, namespace, caplog):
    namespace.append(
        RUBRIC,
        make_df(
            spark,
            RUBRIC,
            [{"rubric_set": f"draft {n}", "weight": 0.5} for n in range(60)],
        ),
    )
    failed_count = (
        run_audit(namespace, namespace, ["check_rubric"])
        .filter("suite = 'all'")
        .first()
        .failed
    )

    assert failed_count >= 180
    assert (
        spark.table(f"{namespace.name}.{LATEST_FAILURES_VIEW}").count()
        == caplog.text.count(" failed ")
        == failed_count
    )
