"""Tests for report sort order and threshold boundaries."""

import pytest

from convoqa.operators import questions, reports
from convoqa.operators.reports import AUDIO_LAYOUT, TRANSCRIPT_LAYOUT
from convoqa.queries import conversations, conversations_sql
from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import GOLD, INTERACTIONS, SCORECARD
from tests.building import at, make_df, values
from tests.comparing import run_sql


def column(df, name):
    return [row[name] for row in df.collect()]


def test_agents_are_sorted_by_score_descending_with_dense_rank(spark):
    scores = {"e": None, "b": 4.0, "a": 4.0, "d": 1.0, "c": 5.0, "f": 2.0}
    calls = make_df(
        spark,
        SCORECARD,
        [
            {"agent_name": name, "overall_qa_score": score}
            for name, score in scores.items()
        ],
    )
    assert column(
        reports.agent_leaderboard(calls, TRANSCRIPT_LAYOUT), "agent_name"
    ) == list("cabfde")

    top_agents_df = questions.top_agents(calls, TRANSCRIPT_LAYOUT).filter(
        "scope = 'overall'"
    )
    assert values(top_agents_df, "agent_rank", "agent_name") == [
        (1, "c"),
        (2, "a"),
        (2, "b"),
        (3, "f"),
    ]


def test_coaching_tier_upper_bounds_are_exclusive(spark):
    scores = {
        "1.5": (1, 2),
        "2.0": (2, 2),
        "2.5": (2, 3),
        "3.0": (3, None),
        "3.5": (3, 4),
        "none": (None,),
    }
    rows = [
        {"agent_id": name, "agent_name": name, "empathy_score": score}
        for name in scores
        for score in scores[name]
    ]

    actions = column(
        reports.coaching_opportunities(make_df(spark, SCORECARD, rows)), "action_needed"
    )
    priorities = column(
        reports.coaching_priorities(make_df(spark, GOLD, rows)), "coaching_priority"
    )
    assert actions == ["URGENT", "URGENT", "COACH", "COACH"]
    assert priorities == ["URGENT", "WARNING", "WARNING", "MONITOR"]


def test_flagged_calls_are_sorted_by_score_nulls_first_then_most_recent(spark):
    calls = [("old", 2.0, 1), ("fair", 3.0, 3), ("new", 2.0, 2), ("none", None, 1)]
    rows = [
        {
            "call_id": call_id,
            "overall_qa_score": score,
            "evaluated_at": at(f"2025-10-0{day}"),
        }
        for call_id, score, day in calls
    ]
    flagged_df = make_df(spark, GOLD, rows).fillna({"requires_human_review": True})
    assert column(reports.outlier_calls(flagged_df, AUDIO_LAYOUT), "call_id") == [
        "none",
        "new",
        "old",
        "fair",
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, conversations_sql.EXACT_DAILY_PROFILE).to_pylist()
    )
    for estimated, exact in zip(
        values(conversations.approx_raw_profile(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_profile_of_empty_export_has_total_row(spark, empty_dir):
    assert values(conversations.approx_raw_profile(spark, empty_dir)) == [
        ("all", 0, 0, 0, 0)
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    calls = values(
        DataFolder(spark, data_dir).read(INTERACTIONS).filter("duration > 0"),
        "queue",
        "duration",
    )
    estimates = conversations.approx_duration_percentiles(spark, data_dir).collect()

    assert sum(row.calls for row in estimates) == len(calls)
    for row in estimates:
        durations = [duration for queue, duration in calls if queue == row.queue]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, duration in enumerate(durations, 1)
                if duration == estimate
            ]
            assert any(
                abs(rank - quantile * row.calls) <= 0.005 * row.calls + 1
                for rank in ranks
            )


def test_rollup_counts_distinct_agents_at_each_level(spark):
    calls = [
        ("North", "Billing", "Ann", 2.0),
        ("North", "Sales", "Ann", 4.0),
        ("South", None, "Bo", None),
    ]
    rows = [
        dict(
            zip(
                ("division", "queue", "agent_name", "overall_qa_score"),
                call,
                strict=True,
            )
        )
        for call in calls
    ]
    assert values(
        questions.division_rollup(make_df(spark, SCORECARD, rows)).drop("flagged_calls")
    ) == [
        ("division", "North", None, 2, 1, 3.0),
        ("division", "South", None, 1, 1, None),
        ("queue", "North", "Billing", 1, 1, 2.0),
        ("queue", "North", "Sales", 1, 1, 4.0),
        ("queue", "South", None, 1, 1, None),
        ("total", None, None, 3, 2, 3.0),
    ]


def test_months_split_at_midnight_and_unscored_calls_are_counted_but_not_averaged(
    spark,
):
    calls = [
        ("2025-09-30 23:59:59", 1.0),
        ("2025-10-01", 2.0),
        ("2025-10-31", 5.0),
        ("2025-10-02", None),
    ]
    rows = [
        {"queue_type": "Sales", "evaluated_at": at(ts), "overall_qa_score": score}
        for ts, score in calls
    ]
    monthly_df = questions.score_by_period(
        make_df(spark, GOLD, rows), ["queue_type"], ["overall_qa_score"]
    )
    assert values(
        monthly_df, "string(month_start)", "calls", "scored_calls", "avg_score"
    ) == [
        ("2025-09-01", 1, 1, 1.0),
        ("2025-10-01", 3, 2, 3.5),
    ]


def test_flag_trend_covers_last_n_days_and_deduplicates_flags_per_call(spark):
    calls = [
        ("01", '["rude"]'),
        ("02", '["Rude", " rude", "late"]'),
        ("02", "[]"),
        ("03", "broken"),
    ]
    rows = [
        {"evaluated_at": at(f"2025-10-{day}"), "compliance_flags": flags}
        for day, flags in calls
    ]
    trend_df = questions.compliance_flag_trend(make_df(spark, GOLD, rows), days=2)
    assert values(
        trend_df, "day(eval_date)", "flag", "flagged_calls", "share_of_calls"
    ) == [
        (2, "late", 1, 0.5),
        (2, "rude", 1, 0.5),
    ]
