"""Tests for transcript stitching, incremental re-stitching and line validation. All dialogue is synthetic."""

import json
import random

import pytest

from convoqa.operators import stitching
from convoqa.operators.validation import apply_validation_rules
from convoqa.plans import raw_tables
from convoqa.plans.restitching import (
    apply_delivery,
    get_delivery_changes,
    stitched_calls,
)
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import INTERACTIONS, LINES, STITCHED_CALLS
from tests import odd_tables
from tests.building import make_arrow_table, make_df, line, values


def test_stitching_orders_by_line_number_and_counts_but_omits_blank_lines(spark):
    lines = [
        line("call", 10, "external", "Tenth", date_time="2025-12-01 09:00:00"),
        line("call", 2, "Internal", "b"),
        line("call", 2, "internal", "a"),
        line("call", 3, None, "Nobody"),
        line("call", 4, "internal", None),
        line("mute", 1, "internal", None),
    ]
    assert values(
        stitching.stitch_transcripts(make_df(spark, LINES, lines)),
        "full_transcript",
        "num_utterances",
    ) == [
        ("", 1),
        ("INTERNAL: a\nINTERNAL: b\n[2025-12-01 09:00:00] EXTERNAL: Tenth", 5),
    ]


@pytest.mark.parametrize("segment_lines", [1, 2, 5])
def test_stitching_is_independent_of_input_order_and_segment_size(
    spark, odd, segment_lines
):
    shuffled_lines = random.Random(segment_lines).sample(
        odd_tables.LINES, len(odd_tables.LINES)
    )
    segmented_df = stitching.stitch_transcripts(
        make_df(spark, LINES, shuffled_lines).repartition(3), segment_lines
    )
    assert values(segmented_df) == values(
        stitching.stitch_transcripts(odd.read(LINES), segment_lines=10**9)
    )


def test_incremental_deliveries_match_full_stitching_and_are_idempotent(
    spark, as_if_large, odd, namespace
):
    first_batch = odd_tables.LINES[::2]
    second_batch = odd_tables.LINES[1::2]
    for name, lines in (
        ("first", first_batch),
        ("nothing", []),
        ("second", second_batch),
        ("second", second_batch),
    ):
        apply_delivery(namespace, make_df(spark, LINES, lines), name)
    assert values(stitched_calls(namespace)) == values(
        stitching.stitch_transcripts(odd.read(LINES))
    )


def test_delivery_rewrites_only_affected_date_partitions(spark, namespace):
    def make_line(call_id, line_num, day):
        return line(
            call_id,
            line_num,
            "internal",
            "Hi",
            transcript_start_time=f"2025-12-0{day} 10:00:00",
        )

    def list_first_day_files():
        return {
            path
            for path in namespace.read(STITCHED_CALLS).inputFiles()
            if "2025-12-01" in path
        }

    initial_lines = [
        make_line("old", 1, 1),
        make_line("kept", 1, 2),
        make_line("grown", 2, 2),
    ]
    apply_delivery(namespace, make_df(spark, LINES, initial_lines), "a")
    files_before = list_first_day_files()
    apply_delivery(
        namespace,
        make_df(spark, LINES, [make_line("grown", 1, 2), make_line("new", 1, 2)]),
        "b",
    )

    assert files_before and list_first_day_files() == files_before
    assert values(
        get_delivery_changes(namespace, "b"),
        "interaction_id",
        "num_utterances",
        "change_kind",
    ) == [
        ("grown", 2, "updated"),
        ("kept", 1, "unchanged"),
        ("new", 1, "inserted"),
        ("old", 1, "unchanged"),
    ]


def test_union_of_valid_and_rejected_lines_equals_input(odd, namespace):
    valid_df, rejected_df = raw_tables.validate_utterances(
        namespace, odd.read(LINES), odd.read(INTERACTIONS)
    )
    assert values(valid_df.union(rejected_df.drop("reason"))) == values(odd.read(LINES))
    assert len(set(values(rejected_df, "reason"))) == 6


def test_validation_reports_first_failed_rule_and_treats_null_as_failure(spark):
    df = spark.sql("VALUES (4), (3), (-1), (NULL) AS t(n)")
    validated_df = apply_validation_rules(
        df, {"not_positive": "n > 0", "odd": "n % 2 = 0"}
    )
    assert values(validated_df) == [
        (None, "not_positive"),
        (-1, "not_positive"),
        (3, "odd"),
        (4, None),
    ]


def write_export(folder, records):
    folder.mkdir()
    (folder / "export.json").write_text("\n".join(map(json.dumps, records)))
    return str(folder)


def test_loading_exports_preserves_values_and_overwrites_on_rerun(
    odd, namespace, tmp_path
):
    folders = [
        write_export(
            tmp_path / table.name,
            make_arrow_table(table, odd_tables.ROWS_BY_TABLE[table]).to_pylist(),
        )
        for table in (LINES, INTERACTIONS)
    ]
    raw_tables.load_raw_exports(namespace, *folders)
    profile_df = raw_tables.load_raw_exports(namespace, *folders)

    for table in (LINES, INTERACTIONS):
        assert values(namespace.read(table)) == values(odd.read(table))
    assert values(profile_df, "table_name", "null_ids") == [
        ("interactions_raw", 1),
        ("transcripts_raw", 0),
    ]


@pytest.mark.parametrize(
    "record",
    [{"foo": 1}, {"interaction_id": "a", "line_num": 1, "participant_type": "system"}],
)
def test_export_schema_mismatch_raises_and_leaves_both_tables_unchanged(
    spark, odd, namespace, tmp_path, record
):
    for table in (LINES, INTERACTIONS):
        namespace.overwrite(table, odd.read(table))
    folders = write_export(tmp_path / "lines", [record]), write_export(
        tmp_path / "calls", []
    )
    with pytest.raises(
        raw_tables.ExportSchemaError, match="no values for: .*transcribed_text"
    ):
        raw_tables.load_raw_exports(namespace, *folders)

    reopened = Namespace(spark, namespace.location, f"{namespace.name}_reopened")
    for table in (LINES, INTERACTIONS):
        assert (
            values(namespace.read(table))
            == values(reopened.read(table))
            == values(odd.read(table))
        )


def test_call_with_duplicate_line_numbers_is_segmented_before_final_concatenation(
    spark, monkeypatch
):
    segment_dfs = []

    def spy_stitch_segments(*args, original=stitching.stitch_segments):
        segment_dfs.append(original(*args))
        return segment_dfs[0]

    monkeypatch.setattr(stitching, "stitch_segments", spy_stitch_segments)
    lines_df = make_df(
        spark,
        LINES,
        [line("stuck", 1, "internal", "Hi")] * 50
        + [line("short", 1, "internal", "Bye")],
    )
    stitched_df = stitching.stitch_transcripts(lines_df, segment_lines=10)

    assert values(stitched_df, "full_transcript") == [
        "INTERNAL: Bye",
        "\n".join(["INTERNAL: Hi"] * 50),
    ]
    assert values(segment_dfs[0], "max(line_count)", "sum(line_count)") == [(10, 50)]
