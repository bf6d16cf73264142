"""Tests for row-level expressions against hand-computed expected values.

All replies, names and numbers are synthetic, and many are intentionally malformed.
"""

import base64
import io
import json
import random
import re
import struct
import wave

import pytest
from hypothesis import given
from hypothesis import strategies as st

from convoqa.functions import paths, replies, strict_json, text
from convoqa.functions.expressions import literal
from convoqa.functions.numbers import round_half_up, mean
from convoqa.functions.phrases import build_phrase_regex
from convoqa.functions.times import parse_time
from convoqa.functions.transcript import AGENT, turns
from convoqa.functions.wav import encode_base64, duration_seconds
from convoqa.operators.scoring import parse_rescores, parse_scorecards
from convoqa.sources.tables import REPLY_LOG
from tests.building import chunk, evaluate_expression, make_df, reply, values, wav


def assert_cases(spark, expression, cases, input_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, list(cases), input_type),
                strict=True,
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash\\", "${spark.master}", "new\nline", "🙂 %_", "\\u0041"],
)
def test_literal_round_trips_through_sql_parser(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_mean_rounds_half_up_despite_floating_point_error(spark):
    assert evaluate_expression(spark, mean("x"), [2.01, 2.02], "double") == [2.02]
    assert_cases(
        spark,
        round_half_up("x", 2),
        {3.1249999999999996: 3.13, 3.12499: 3.12, -1.005: -1.01},
        "double",
    )


def test_words_tokenizes_and_lowercases(spark):
    cases = {
        "I'd CHECK-up_2x": ["i", "d", "check", "up", "2x"],
        "¡Qué\xa0番号!": ["qué", "番号"],
        "İzmir": ["izmir"],
    }
    assert_cases(spark, text.words("x"), cases | {"?!": [], None: []})


def test_word_count_splits_on_ascii_whitespace_only(spark):
    assert_cases(
        spark, text.word_count("x"), {"": 0, "\n a  b\vc ": 3, "a\xa0b": 1, None: None}
    )


def test_duration_hint_boundaries(spark):
    cases = {99: "short", 100: "medium", 499: "medium", 500: "long", None: None}
    assert_cases(spark, text.duration_hint("x"), cases, "int")


def test_truncate_words_limits_both_whitespace_and_token_counts(spark):
    cases = {
        "One\n two.": "One two.",
        "My check-up, today": "My check-up,",
        "a - b c": "a - b",
        None: None,
    }
    assert_cases(spark, text.truncate_words("x", 3), cases)


def test_word_count_norm(spark):
    assert_cases(
        spark, text.word_count_norm(text.words("x")), {"a b a b a b b": 5.0, "": 0.0}
    )


def test_word_overlap_ignores_case_and_duplicates(spark):
    assert_cases(
        spark,
        text.word_overlap("x", "'a b c d'"),
        {"D, c b a a": 1.0, "a": 0.5, "z": 0.0, None: 0.0},
    )


def test_parse_time_accepts_only_valid_timestamps_in_export_format(spark):
    invalid = [
        "2025-02-29 10:00:00",
        "2025-12-01 24:00:00",
        "2025-12-1 10:00:00",
        "2025-12-01T10:00:00",
    ]
    cases = {
        "1970-01-02 00:00:01": 86_401,
        "1970-01-02 00:00:01\n": None,
    } | dict.fromkeys(invalid)
    assert_cases(spark, f"unix_seconds({parse_time('x')})", cases)


def test_turns_handles_multiline_text_and_missing_timestamps(spark):
    transcript = "[t] INTERNAL: Hello,\nand welcome.\n[t] EXTERNAL: Hi.\nINTERNAL: Bye."
    assert_cases(
        spark, turns("x", AGENT), {transcript: ["Hello,\nand welcome.", "Bye."], "": []}
    )


def test_agent_id(spark):
    cases = {
        "Speaker_0005_1.wav": "agent_005",
        "SPEAKER 0.wav": "agent_000",
        "speaker01234.wav": "agent_1234",
    }
    assert_cases(spark, paths.agent_id("x"), cases | {"speakerphone_7.wav": "unknown"})


def test_speaker_id_is_case_sensitive_and_searches_full_path(spark):
    assert_cases(
        spark,
        paths.speaker_id("x"),
        {"/Speaker 008/a.wav": "8", "/a/SPEAKER_1.wav": "unknown"},
    )


def test_parse_requested_speaker(spark):
    cases = {"top 3 of speaker 05": "5", "agent 000.": "0", "9" * 30: "9" * 30}
    assert_cases(
        spark,
        paths.parse_requested_speaker("x"),
        cases | dict.fromkeys(["desk17b", "row_4", "", None]),
    )


@pytest.mark.parametrize(
    ("channels", "width", "rate", "frames"),
    [(1, 2, 8000, 20_000), (2, 3, 11_025, 33_075)],
)
def test_duration_of_files_written_by_stdlib(spark, channels, width, rate, frames):
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((channels, width, rate, frames, "NONE", ""))
        writer.writeframes(bytes(channels * width * frames))
    assert evaluate_expression(
        spark, duration_seconds("x"), [buffer.getvalue()], "binary"
    ) == [frames // rate]


def test_duration_of_edge_case_headers(spark):
    readable = [
        wav(),
        wav(extra=chunk(b"LIST", b"odd")),
        wav(extra=chunk(b"junk", bytes(4044))),
        wav(bits=12),
    ]
    unreadable = [
        wav(extra=chunk(b"junk", bytes(4046))),
        wav(extra=chunk(b"junk", b"", 2**32 - 1)),
        wav(rate=0),
        wav(channels=0),
        wav(encoding=3),
        wav(data_size=2**32 - 1, rate=1, bits=8),
        wav()[:43],
        wav().replace(b"WAVE", b"AVI "),
        b"",
    ]
    assert_cases(
        spark,
        duration_seconds("x"),
        dict.fromkeys(readable, 2) | dict.fromkeys(unreadable),
        "binary",
    )


def parse_header_duration(content):
    header = content[:4096]
    offset = 12
    fmt_chunk = b""
    while header[:4] + header[8:12] == b"RIFFWAVE" and offset + 8 <= len(header):
        chunk_id, size = struct.unpack_from("<4sI", header, offset)
        if chunk_id == b"data":
            encoding, channels, rate, bits = struct.unpack(
                "<HHI6xH", fmt_chunk[:16] if len(fmt_chunk) >= 16 else bytes(16)
            )
            bytes_per_second = channels * -(-bits // 8) * rate
            is_readable = (
                encoding == 1 and bytes_per_second and size // bytes_per_second < 2**31
            )
            return size // bytes_per_second if is_readable else None
        if chunk_id == b"fmt ":
            fmt_chunk = header[offset + 8 : offset + 8 + size]
        offset += 8 + size + size % 2
    return None


def test_duration_of_corrupted_headers_matches_python_reference(spark):
    valid_wav = wav(data_size=2**31, extra=chunk(b"LIST", b"odd"))
    corrupted = [
        valid_wav[:n] + bytes([value]) + valid_wav[n + 1 :]
        for n in range(len(valid_wav))
        for value in (0, 1, 15, 255)
    ]
    truncated = [valid_wav[:length] for length in range(len(valid_wav))]
    cases = {
        content: parse_header_duration(content) for content in corrupted + truncated
    }
    assert_cases(spark, duration_seconds("x"), cases, "binary")


def test_base64_has_no_line_breaks(spark):
    content = bytes(range(256)) * 3
    assert_cases(
        spark,
        encode_base64("x"),
        {content: base64.b64encode(content).decode(), b"": ""},
        "binary",
    )


def test_parse_json_object_requires_single_strict_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": "}"}']
    invalid = [
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a":1},{"end":0}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 1,}', '{"a": 01}', "[]", "null", "", None]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_cases(spark, f"{strict_json.parse_json_object('x')} IS NOT NULL", cases)


def test_json_validity_matches_stdlib_on_fuzzed_documents(spark):
    rng = random.Random(5)
    valid_json = (
        '{"a": [1, -2.5e3, true, null], "bc": {"def": "x\\n\\u00e9"}, "ghij": 0}'
    )

    def mutate_document():
        position = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:position]
            + rng.choice([*"{}[],:\"'\\/0.-+e \t\x0b", ""])
            + valid_json[position + rng.randrange(2) :]
        )

    def is_json_object(document):
        try:
            return isinstance(json.loads(document), dict)
        except ValueError:
            return False

    cases = {
        document: is_json_object(document)
        for document in (mutate_document() for _ in range(3000))
    }
    assert_cases(spark, f"{strict_json.parse_json_object('x')} IS NOT NULL", cases)


def test_duplicate_nested_key_does_not_affect_other_fields(spark):
    document = '{"greeting_score":4,"overall_score":3,"coaching_notes":"[1] \\"x\\"","x":{"a":1,"a":2},"n":"7"}'
    fields = replies.parse_scorecard_fields(strict_json.parse_json_object("x"))
    field_exprs = [
        fields[name]
        for name in ("greeting_score", "overall_qa_score", "coaching_notes")
    ]
    field_exprs.append(strict_json.as_string(f"{strict_json.parse_json_object('x')}.n"))
    assert [
        evaluate_expression(spark, expr, [document])[0] for expr in field_exprs
    ] == [4, 3.0, '[1] "x"', "7"]


def test_parse_verdict_score_requires_single_digit(spark):
    assert_cases(
        spark,
        replies.parse_verdict_score("x"),
        {" 3\n": 3} | dict.fromkeys(["0", "10", "3.5", "Score: 2", None]),
    )


def test_parse_yes_no(spark):
    assert_cases(
        spark,
        replies.parse_yes_no("x"),
        {" YES\n": True, "no": False, "yes.": None, None: None},
    )


def test_parse_compliance_flags(spark):
    cases = {'[" Late ", "late", null, 3, ""]': ["late"]} | dict.fromkeys(
        ['["late"', '{"a": "b"}', None]
    )
    assert_cases(spark, replies.parse_compliance_flags("x"), cases)


def test_invalid_scorecard_field_does_not_affect_other_fields(spark):
    raw_replies = [
        'Sure!\n```{"greeting_score": 4.0, "empathy_score": "3/5", "overall_score": "2.5"}```',
        '{"greeting_score": 7, "empathy_score": "4", "overall_score": 5.5}',
        '{"greeting_score": 4',
        '{"greeting_score": 4} {}',
        "",
    ]
    parsed_df = parse_scorecards(
        make_df(
            spark, REPLY_LOG, [reply("call", "scorecard", raw) for raw in raw_replies]
        ),
        "reply",
    )
    assert values(
        parsed_df,
        "reply_id",
        "parse_status",
        "greeting_score",
        "empathy_score",
        "overall_qa_score",
    ) == [
        (1, "parsed", 4, None, 2.5),
        (2, "parsed", None, 4, None),
        (3, "no_json", None, None, None),
        (4, "invalid_json", None, None, None),
        (5, "empty", None, None, None),
    ]


def test_parse_rescores_handles_malformed_replies(spark):
    cases = {
        '{"score": "2/5", "summary": "Fine"}': (2, "Fine"),
        '{"Score": 10}': (1, ""),
        '{"score": null, "overall_score": 4, "summary": null}': (None, None),
        '{"score": 4 "summary": "Cut"': (4, "Cut"),
        "After 12 turns on K4, I say 3.": (3, "Score assessment"),
        None: (None, None),
    }
    parsed_df = parse_rescores(
        make_df(spark, REPLY_LOG, [reply("call", "rescore", raw) for raw in cases]),
        "reply",
    )
    assert [
        row[1:] for row in values(parsed_df, "reply_id", "score", "summary")
    ] == list(cases.values())


@given(st.lists(st.text("ab .", min_size=1, max_size=4)), st.text("ab .", max_size=6))
def test_phrase_regex_matches_longest_prefix(phrases, subject):
    match = re.match(build_phrase_regex(phrases), subject)
    expected = max(
        (phrase for phrase in phrases if subject.startswith(phrase)),
        key=len,
        default=None,
    )
    assert (match and match[0]) == expected
