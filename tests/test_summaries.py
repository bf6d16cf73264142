"""Tests for call summarization. All dialogue and personal data is synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest

from convoqa.models.backends import HostedBackend
from convoqa.operators import summaries
from convoqa.operators.summaries import REQUIRED_FIELD_TASKS, SEPARATOR, summarize_calls
from convoqa.queries import offline
from convoqa.sources.folder import DataFolder
from convoqa.sources.tables import CUES, LINES
from tests.building import make_cue_rows, make_df, line, values
from tests.vectors import has_phrase, words


def read_calls(spark, data_dir):
    """Return each call's texts and its (label, matched cues) per required field. The label is None if no cue matches."""
    data = DataFolder(spark, data_dir)
    texts_by_call = defaultdict(set)
    cues_by_label = defaultdict(list)
    for call_id, text in values(data.read(LINES), "interaction_id", "transcribed_text"):
        texts_by_call[call_id].add(text or "")
    for task, label, phrase in values(data.read(CUES), "task", "cue_label", "phrase"):
        cues_by_label[task, label].append(phrase)
    required_fields = defaultdict(list)
    classified_df = offline.classify_calls(spark, data_dir)
    for call_id, *labels in values(
        classified_df, "interaction_id", "call_category", "disposition"
    ):
        for task, label in zip(REQUIRED_FIELD_TASKS.values(), labels, strict=True):
            matched_cues = [
                cue
                for cue in cues_by_label[task, label]
                if any(has_phrase(text, cue) for text in texts_by_call[call_id])
            ]
            required_fields[call_id].append(
                (label if matched_cues else None, matched_cues)
            )
    return texts_by_call, required_fields


def states(summary, cues):
    return any(
        has_phrase(passage, cue) for passage in summary.split(SEPARATOR) for cue in cues
    )


def make_single_call_df(spark, *texts):
    return make_df(
        spark,
        LINES,
        [
            line("call", line_number, "external", text)
            for line_number, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_summaries_are_extractive_and_include_issue_and_outcome(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (texts_by_call, required_fields), rows = read_calls(spark, data_dir), values(
        offline.summarize_calls(spark, data_dir)
    )
    assert [row[0] for row in rows] == sorted(texts_by_call)
    for call_id, *labels, summary in rows:
        passages = summary.split(SEPARATOR) if summary else []
        assert labels == [label for label, _ in required_fields[call_id]]
        assert all(
            states(summary, cues) for label, cues in required_fields[call_id] if label
        )
        assert len(words(summary)) <= 20 and len(set(passages)) == len(passages)
        assert bool(summary) == any(map(words, texts_by_call[call_id]))
        for passage in passages:
            source_texts = [
                text
                for text in texts_by_call[call_id]
                if passage in text and has_phrase(text, passage)
            ]
            assert any(
                len(words(passage)) >= min(4, len(words(text))) for text in source_texts
            )


@pytest.mark.parametrize(
    ("max_words", "expected"),
    [
        (
            20,
            "There is a late fee on my latest bill | Good, that is now settled for you",
        ),
        (8, "late fee on my | now settled for you"),
        (7, "There is a late fee on my"),
    ],
)
def test_lower_word_limit_trims_sentences_then_drops_outcome(
    spark, max_words, expected
):
    cues_df = make_df(
        spark,
        CUES,
        make_cue_rows(
            {
                ("category", "Billing"): ["late fee"],
                ("disposition", "done"): ["settled"],
            }
        ),
    )
    lines_df = make_single_call_df(
        spark,
        "There is a late fee on my latest bill.",
        None,
        "Good, that is now settled for you.",
    )
    assert values(summarize_calls(lines_df.union(lines_df), cues_df, max_words)) == [
        ("call", "Billing", "done", expected)
    ]


def test_selects_recurring_topic_once_and_ranks_pii_last(spark):
    lines_df = make_single_call_df(
        spark,
        "Wonderful weather everywhere this morning.",
        "The broken router keeps blinking. The broken router keeps blinking red!",
        "Broken router number 555-010-0199",
        "Please replace that router.",
    )
    assert values(summarize_calls(lines_df, None, max_words=11), "call_summary") == [
        "The broken router keeps blinking | Please replace that router"
    ]


def test_learned_word_weights_find_issue_without_cues(spark, sample_dir):
    _, required_fields = read_calls(spark, sample_dir)
    weighted_df = offline.summarize_without_cues(spark, sample_dir)
    baseline_df = summarize_calls(DataFolder(spark, sample_dir).read(LINES), None)
    hit_rates = [
        np.mean(
            [
                states(summary, required_fields[call_id][0][1])
                for call_id, *_, summary in values(df)
                if required_fields[call_id][0][0]
            ]
        )
        for df in (weighted_df, baseline_df)
    ]
    assert hit_rates[0] > max(0.6, 2 * hit_rates[1])


def test_model_receives_full_transcript_and_word_limit(spark, cues):
    model = HostedBackend(
        spark,
        lambda: lambda request: f"{request.instructions[-1]} {request.content} and so on",
    )
    lines_df = make_df(
        spark,
        LINES,
        [
            line("call", 1, "internal", "Hi"),
            line("call", 2, "external", "Bye", direction="in"),
        ],
    )
    assert values(summarize_calls(lines_df, cues, 6, model=model), "call_summary") == [
        "6 INTERNAL: Hi EXTERNAL: Bye and"
    ]


def test_only_word_weights_may_be_broadcast(spark, odd, capsys):
    weights_df = spark.createDataFrame([("router", 1.0)], "word string, weight double")
    summarize_calls(odd.read(LINES), None, weights=weights_df).explain()
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out)) <= {
        "word"
    }


@pytest.mark.parametrize("weighted", [False, True])
def test_long_calls_use_sort_merge_join_and_produce_same_summaries(
    spark, sample_dir, monkeypatch, capsys, weighted
):
    data = DataFolder(spark, sample_dir)
    weights_df = spark.createDataFrame(
        [("refund", 0.7), ("the", 0.02), ("you", None)], "word string, weight double"
    )
    args = (
        (data.read(LINES), None, 20, weights_df)
        if weighted
        else (data.read(LINES), data.read(CUES))
    )
    expected = values(summarize_calls(*args))
    monkeypatch.setattr(summaries, "LONG_CALL_BYTES", 400)
    joined_df = summarize_calls(*args)
    joined_df.explain()
    assert "SortMergeJoin [passage" in capsys.readouterr().out
    assert values(joined_df) == expected
