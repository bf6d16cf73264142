"""Test tables covering edge cases found in real source data: duplicates, nulls and malformed values.

All conversations, names, numbers and malformed replies are synthetic.
"""

import json
from itertools import cycle, product

from convoqa.sources import tables
from convoqa.vocabulary import AUDIO_CRITERIA, TRANSCRIPT_CRITERIA, score_columns
from tests.building import (
    at,
    chunk,
    make_cue_rows,
    line,
    make_recording,
    reply,
    make_review,
    wav,
)

RUBRIC = [
    *(
        {
            "rubric_set": "audio",
            "category": name,
            "weight": weight,
            "criterion": f"Shows {name}",
            "score_1_desc": "No",
        }
        for name, weight in zip(
            AUDIO_CRITERIA, (0.15, 0.2, 0.25, 0.2, 0.2), strict=True
        )
    ),
    *(
        {
            "rubric_set": "transcript",
            "category": name,
            "weight": weight,
            "criterion": f"It's ${{{name}}} \\ all along",
        }
        for name, weight in zip(TRANSCRIPT_CRITERIA, cycle((0.125, 0.075)))
    ),
    {"rubric_set": "draft", "category": "tone", "weight": 0.99},
]

CUES = make_cue_rows(
    {
        ("sentiment", "Positive"): [
            "very kind",
            "Qué alivio",
            "ha ha",
            "very kind indeed",
        ],
        ("sentiment", "Negative"): ["awful", "can't stand it"],
        ("category", "Complaint"): ["rude"],
        ("category", "Billing Dispute"): ["invoice", "late fee"],
        ("category", "General Inquiry"): ["opening hours"],
        ("disposition", "escalate_to_supervisor"): ["your boss"],
        ("disposition", "routine"): ["all done"],
        ("protocol", "compliant"): ["call is recorded"],
        ("protocol", "partially_compliant"): ["the usual terms"],
        **{
            ("topic", name): [name]
            for name in ("refund", "outage", "parcel", "login", "upgrade", "invoice")
        },
        ("rubric", "greeting"): ["good morning", "how can I help", "welcome"],
        ("rubric", "empathy"): ["so sorry", "I hear you"],
        ("rubric", "accuracy"): ["double-checked", "the record shows"],
        ("rubric", "resolution"): ["all done"],
        ("violation", "false_guarantee"): ["I promise"],
        ("violation", "discourtesy"): ["be quiet"],
        ("empathy", "apologises"): ["so sorry"],
        ("empathy", "listens"): ["I hear you"],
        ("empathy", "waits"): ["no rush"],
        ("frustration", "anger"): ["fed up"],
        ("frustration", "escalation"): ["your boss"],
        ("frustration", "waiting"): ["on hold"],
        ("script", "greeting"): ["Good morning, how can I help?", "A later script"],
        ("person", "given"): ["zoë", "ann", "anna", "jean-luc"],
        ("person", "family"): ["Östberg"],
    }
)

TEXTS = [
    "Good morning!  HOW can\xa0I help? Welcome, welcome.",
    "Ha ha ha, very kind indeed. ¡QUÉ ALIVIO! Que alivio.",
    "I can’t stand it: awful, rude, a late-fee invoice. Fed up, on hold, get your boss.",
    "So sorry,\nI hear you. No rush. I double checked; the record shows it's all done.",
    "I promise. Be quiet. This call is recorded.",
    "refund outage parcel login upgrade invoice refund",
    "ZOË Östberg, 12 Elm Street, (555) 010-0199 🙂 番号",
    "   ten chars!   ",
    "eleven char",
    "?!",
    " \t",
    "",
    None,
]

_START_FIELDS = {
    "transcript_start_time": "2025-12-16 11:58:00",
    "transcript_duration": "312",
    "direction": "inbound",
}

LINES = [
    line(
        "order",
        10,
        "external",
        TEXTS[1],
        date_time="2025-12-16 12:04:01",
        **_START_FIELDS,
    ),
    line(
        "order",
        2,
        "INTERNAL",
        TEXTS[0],
        date_time="2025-12-16 11:58:00",
        **_START_FIELDS,
    ),
    line(
        "order",
        2,
        "INTERNAL",
        TEXTS[0],
        date_time="2025-12-16 11:58:00",
        **_START_FIELDS,
    ),
    line(
        "order",
        3,
        "external",
        TEXTS[2],
        date_time="2025-12-16 12:00:00",
        **_START_FIELDS,
    ),
    line(
        "order",
        3,
        "Internal",
        TEXTS[3],
        date_time="2025-12-16 12:02:00",
        **_START_FIELDS,
    ),
    line("order", 11, None, TEXTS[2], date_time="1969-12-31 23:59:59", **_START_FIELDS),
    line(
        "order", 12, "robot", TEXTS[4], date_time="9999-12-31 23:59:59", **_START_FIELDS
    ),
    line(
        "split",
        1,
        "external",
        TEXTS[2],
        transcript_duration="n/a",
        external_participants="",
    ),
    line(
        "split",
        2,
        "internal",
        TEXTS[3],
        transcript_duration="312.5",
        date_time="2025-02-29 10:00:00",
    ),
    line(
        "split",
        3,
        "internal",
        TEXTS[4],
        transcript_duration="12\n",
        date_time="2025-12-01 24:00:00",
    ),
    line(
        "split",
        4,
        "system",
        TEXTS[6],
        date_time="2025-12-1 10:00:00",
        transcript_start_time="2025-13-45 soon",
    ),
    line("silent", 1, "internal", None),
    line("twins", 1, "external", "b", direction="in"),
    line("twins", 2, "external", "a", direction="out"),
    line("orphan", 1, "internal", TEXTS[0], date_time="2025-12-20 08:00:00"),
    *(
        line("texts", line_number, "internal", text, date_time="")
        for line_number, text in enumerate(TEXTS, 9_995)
    ),
]

INTERACTIONS = [
    {"conversation_id": "order", "users": "Ann", "queue": "Billing", "duration": 61},
    {"conversation_id": "order", "users": "Ann", "queue": "Sales", "duration": 62},
    {"conversation_id": "split", "users": " ann", "queue": "", "duration": -5},
    {"conversation_id": "silent"},
    {"conversation_id": "twins", "users": "Zoë"},
    {
        "conversation_id": "texts",
        "users": "Ann",
        "duration": 0,
        "wrap_up_notes": 'say "hi"\n\u2028',
    },
    {"conversation_id": "no lines", "duration": 30},
    {"conversation_id": None, "users": ""},
]

_BASE_SCORES = dict.fromkeys(score_columns(TRANSCRIPT_CRITERIA), 4) | {
    "overall_score": 3.5
}

SCORECARD_REPLIES = [
    f"```json\n{json.dumps(_BASE_SCORES | {'coaching_notes': 'See {B}.', 'requires_human_review': 'true'})}\n```",
    '{"greeting_score": 4.0, "empathy_score": "4", "closing_score": 2.5, "branding_score": 7, "overall_score": "2.5"}',
    '{"greeting_score": "3/5", "empathy_score": true, "closing_score": [4], "coaching_notes": 5, "overall_score": 0}',
    '{"Greeting_score": 4, "overall_score": 4e0, "requires_human_review": 1, "coaching_notes": null}',
    '{"overall_score": 3} {"overall_score": 4}',
    '{"overall_score": 3}, {"overall_score": 4}',
    '{"overall_score": 3}] }',
    "{'overall_score': 3}",
    '{"overall_score": 3, "coaching_notes": "cut',
    "} nothing {",
    "{}",
    "",
    None,
]

RESCORE_REPLIES = [
    '{"score": "2/5", "summary": "A long enough summary."}',
    'Here: {"Score": 2.5, "Summary": "1234567890"}',
    '{"overall_score": 10, "summary": null, "Summary": "ignored"}',
    '{"score": null, "Score": 4, "summary": 12345678901}',
    '{"score": 0.5}',
    '{"grade": 3, "summary": "  short   "}',
    '{"score": 4 "summary": "", "summary":\n"The second one."}',
    'Take 2: "score" 3',
    "K4 or 12 or é3 or _2, so 5.",
    "no grade",
    " ",
]

_CALL_IDS = [f"scored-{i}" for i in range(14)]
_SCORECARD_ROWS = [
    {
        "interaction_id": call_id,
        "overall_qa_score": overall_score,
        "agent_name": agent,
        "queue": queue,
        "division": division,
        "requires_human_review": flagged,
        "full_transcript": (text or "") * (400 if call_id == "scored-2" else 1),
        "call_summary": text,
        "sentiment": sentiment,
        "greeting_adherence": 0.0005,
        "evaluated_at": at(evaluated_at),
        **dict(zip(score_columns(TRANSCRIPT_CRITERIA), cycle(scores))),
    }
    for call_id, overall_score, agent, queue, division, flagged, text, sentiment, evaluated_at, scores in zip(
        [*_CALL_IDS, "scored-0", "scored-1"],
        cycle((2.5, 3.5, 4.5, None, 1.005, 0.0, 10.0)),
        cycle(("Ann", "ANN", None, "Zoë")),
        cycle(("Billing", None, "")),
        cycle(("North", None)),
        cycle((True, False, None)),
        cycle(TEXTS),
        cycle(("positive", "Mixed", None, "odd")),
        cycle(
            (
                "2025-10-05 23:59:59",
                "2025-10-06",
                "2025-10-06 12:00",
                "2025-10-20",
                "2025-09-01",
            )
        ),
        cycle(((2, 3), (3, 4, None), (None,), (0, 10, 5), (2,))),
    )
]
SCORECARD = [
    *_SCORECARD_ROWS,
    _SCORECARD_ROWS[0],
    {"interaction_id": "never judged", "evaluated_at": at("2025-09-15")},
]

RECORDINGS = [
    make_recording("Speaker_0001_1.wav", modified_time=at("2025-01-01")),
    make_recording("speaker 1.WAV", wav(extra=chunk(b"LIST", b"odd"))),
    make_recording("Speaker_12_a%20b+.wav", wav(bits=12, channels=2, data_size=64_000)),
    make_recording("SPEAKER000_speaker_1234.Wav", wav(rate=0)),
    make_recording("speakerphone_7.wav", wav(encoding=3)),
    make_recording("Speaker_5-redial.wav", wav(channels=0)),
    make_recording("Speaker 8/deep.wav", wav(extra=chunk(b"junk", bytes(4044)))),
    make_recording("deeper.wav", wav(extra=chunk(b"junk", bytes(4046)))),
    make_recording("many chunks.wav", wav(extra=chunk(b"junk", b"") * 500)),
    make_recording("endless.wav", wav(data_size=2**32 - 1, rate=1, bits=8)),
    make_recording("cut.wav", wav()[:42]),
    make_recording(
        "data first.wav", chunk(b"RIFF", b"WAVE" + chunk(b"data", b"")) + wav()[12:]
    ),
    make_recording("empty.wav", b""),
    make_recording("_hidden.wav"),
    make_recording("Speaker_3_1.wav.txt", b"not audio" * 20),
]

_PATHS = [recording["source_path"].removeprefix("file:") for recording in RECORDINGS]
_OLD_PATHS = [f"/old/{i}.wav" for i in range(len(TEXTS))]

BRONZE = [
    {"file_path": _PATHS[0], "queue_type": "Later", "ingested_at": at("2025-10-02")},
    {
        "file_path": _PATHS[0],
        "queue_type": "Sales",
        "call_duration_seconds": 99,
        "filename": "a.wav",
    },
    {"file_path": _PATHS[3]},
    {"file_path": _PATHS[4], "call_duration_seconds": 99},
    {"file_path": _PATHS[12]},
    {"file_path": _PATHS[14]},
    {"file_path": _OLD_PATHS[0], "queue_type": "Second"},
    {"file_path": _OLD_PATHS[0], "ingested_at": at("2025-09-01")},
    {"file_path": _OLD_PATHS[1], "queue_type": "Billing"},
]

_SILVER_ROWS = [
    {"file_path": path, "transcription": text}
    for path, text in zip(_OLD_PATHS, TEXTS, strict=True)
]
SILVER = [
    *_SILVER_ROWS,
    _SILVER_ROWS[0] | {"call_id": "call-1"},
    {"file_path": _OLD_PATHS[5], "transcription": None},
    {
        "file_path": _OLD_PATHS[4],
        "transcription": "A newer parcel.",
        "transcribed_at": at("2025-10-02"),
    },
]

_FLAG_LISTS = (
    '[" Late ", "late", null, 3, ""]',
    '["late"',
    None,
    "none",
    '{"a": "b"}',
    '["a"] ["b"]',
    '["x", ["y"]]',
)
_GOLD_ROWS = [
    {
        "file_path": path,
        "call_id": f"id of {path}",
        "agent_id": agent,
        "queue_type": queue,
        "transcription": text,
        "overall_qa_score": overall_score,
        "sentiment": sentiment,
        "call_category": category,
        "compliance_flags": flags,
        "coaching_notes": text and text * 5,
        "requires_human_review": flagged,
        "evaluated_at": at(evaluated_at),
        **dict(zip(score_columns(AUDIO_CRITERIA), cycle(scores))),
    }
    for path, agent, queue, text, overall_score, sentiment, category, flags, flagged, evaluated_at, scores in zip(
        [f"/old/{i}.wav" for i in (*range(9, 22), *range(9, 13), *range(15, 20))],
        cycle(("agent_001", "agent_002", "unknown")),
        cycle(("Billing", "BILLING", None, "Sales ")),
        cycle(TEXTS),
        cycle((4.0, 0.0, None, 0.5, 7.0, 2.995, 3.0)),
        cycle(("Positive", "negative", None, "NEGATIVE", "", "Unknown")),
        cycle(("Sales", None, "sales", "Billing", "Other")),
        cycle(_FLAG_LISTS),
        cycle((True, False, None)),
        cycle(
            (
                "2025-09-07 23:59:59",
                "2025-09-08",
                "2025-10-15",
                "2025-11-13 23:00",
                "2025-10-14 23:59:59",
            )
        ),
        cycle(((2, 3), (0,), (None, 4), (4, 1, 3))),
    )
]
GOLD = [*_GOLD_ROWS, _GOLD_ROWS[7], _GOLD_ROWS[2] | {"overall_qa_score": 1.0}]

_ENRICHMENT_REPLIES = {
    "sentiment": [
        '{"sentiment": "Positive", "confidence": "0.7"}',
        '```{"sentiment": "Mixed"}```',
        '{"sentiment": 3, "confidence": 85}',
        '{"sentiment": null, "confidence": true}',
        ' {"sentiment": "Neutral", "confidence": 1} ',
    ],
    "topics": [
        '{"topics": ["co\\u00fbt", "a \\"b\\""], "intent": "Pay", "improvement_areas": [ ]}',
        '{"topics": "one", "intent": null}',
        '["topics"]',
        '{"topics": []}',
    ],
    "category": [" Billing ", "Sales\n", "   "],
    "rubric": [
        '{"overall_score": 3.6, "assessment": "Fine", "compliance_flags": ["x", null], "coaching_notes": "Smile",'
        ' "criterion_scores": {"greeting": 5, "empathy": "4", "accuracy": 2.5, "escalation": "N/A", "Compliance": 9},'
        ' "requires_human_review": "true"}',
        '{"overall_score": "4", "assessment": null, "criterion_scores": [1, 2, 3, 4, 5], "compliance_flags": null}',
        '{"overall_score": 1e30}',
        '{"overall_score": 2} trailing',
    ],
}

_VERDICTS = (" 3\n", "4", "5", "2", "10", "three", "3", "1")
_TRANSCRIPTION_REPLIES = ("\n one\xa0two three\vfour ", "word " * 100, "sixsix")
_REPLY_LOG_ROWS = [
    *(
        reply(call_id, "scorecard", text)
        for call_id, text in zip(
            ("order", "split", "texts", "silent"), SCORECARD_REPLIES
        )
    ),
    *(reply("twins", "scorecard", text) for text in SCORECARD_REPLIES[4:]),
    *(
        reply(call_id, "judge", text)
        for call_id, text in (
            ("order", "4"),
            ("split", "1"),
            ("texts", "5"),
            ("twins", "5"),
        )
    ),
    *(
        reply(call_id, "judge", text)
        for call_id, text in zip(_CALL_IDS, cycle(_VERDICTS))
    ),
    reply(
        "scored-0",
        "judge",
        "1",
        replied_at=at("2025-09-30 23:59:59"),
        model_name="trial",
    ),
    reply("scored-1", "judge", None, replied_at=at("2025-10-09"), error_code="timeout"),
    *(
        reply(call_id, "rescore", text)
        for call_id, text in zip(_CALL_IDS, RESCORE_REPLIES)
    ),
    *(
        reply(call_id, task, text)
        for (call_id, task), text in zip(
            product(_CALL_IDS, ("safety", "empathy_check")),
            cycle(("YES\n", "no", "unsure")),
        )
    ),
    *(
        reply(path, "speech", text)
        for path, text in zip(_PATHS, _TRANSCRIPTION_REPLIES)
    ),
    reply(_PATHS[3], "speech", "  five!  "),
    reply(_PATHS[5], "speech", "word " * 500),
    *(
        reply(_PATHS[4], "speech", text, error_code="busy")
        for text in (None, "", None, None)
    ),
    *(
        reply(path, task, text)
        for task, texts in _ENRICHMENT_REPLIES.items()
        for path, text in zip((*_OLD_PATHS[:6], _PATHS[0], _PATHS[1]), cycle(texts))
    ),
    reply("/never/answered.wav", "topics", None),
]
REPLY_LOG = [
    *_REPLY_LOG_ROWS,
    *(row | {"reply_id": i} for i, row in enumerate(_REPLY_LOG_ROWS, 1) if i % 3 == 0),
]

REVIEWS = [
    make_review("scored-0", 2.5),
    make_review("scored-0", 2.5, review_id=1),
    make_review("scored-0", 4.5),
    make_review("scored-0", 9.0, reviewed_at=at("2025-10-02 00:00:00.000001")),
    make_review("scored-1", 2.0, reviewed_at=at("2025-10-04")),
    make_review("scored-1", 5.0, reviewed_at=at("2025-10-03")),
    make_review("scored-2", 1.0, "Approved"),
    make_review("scored-2", 3.0),
    make_review("scored-3", 3.0),
    make_review("scored-4", 2.0),
    make_review("scored-5", None),
    make_review("scored-6", 4.0, None),
    make_review('unknown, "call"\n', 3.0),
    make_review("", 3.0),
]

REQUESTS = [
    *(
        {"kind": "speaker", "request_text": text}
        for text in ("top 3 of SPEAKER_ 001", "0", "agent 12.", "1234")
    ),
    *(
        {"kind": "speaker", "request_text": text}
        for text in ("speaker 5", "desk7b row_4 é9", "9" * 30, "", None)
    ),
    {"kind": "search", "request_text": "REFUND the refund invoice"},
    {
        "kind": "search",
        "request_text": "I",
        "queue_type": "billing",
        "requires_human_review": True,
    },
    {"kind": "search", "request_text": "?!"},
    {"kind": "search"},
    {"kind": "filter"},
    {"kind": "filter", "queue_type": "billing", "sentiment": "Negative"},
    {"kind": "filter", "queue_type": "Sales"},
    {"kind": "filter", "requires_human_review": False},
]

EMBEDDINGS = [
    *(
        {"embedding": [float(n % period) for n in range(64)], "label": period % 2}
        for period in (2, 3, 3, 5, 8, 9) * 2
    ),
    {"embedding": [1.0] * 64, "label": 7},
    {"embedding": [-1.0] * 64, "label": 7},
    {"embedding": [0.5] * 64},
    *(
        {"embedding": [*[1.0] * 63, invalid_value], "label": 0}
        for invalid_value in (None, float("nan"), float("-inf"))
    ),
    *({"embedding": vector, "label": 0} for vector in ([0.0] * 64, [1.0], None)),
]

SUMMARY_PHRASES = [
    {"phrase": "caller raised"},
    {"phrase": "double charge", "evidence": "invoice"},
    {"phrase": "double charge", "evidence": "late fee"},
    {"phrase": "line 2"},
    {"phrase": "never backed", "evidence": "?!"},
]

_DRAFTS = [
    "Caller raised a DOUBLE-charge.",
    "Line 2, never backed: refund, refund.",
    "raised caller",
    "?!",
    "",
    None,
]
SUMMARY_DRAFTS = [
    {"interaction_id": call_id, "draft_text": text}
    for call_id in (
        *(row.get("interaction_id", "call") for row in SCORECARD),
        "unknown",
    )
    for text in _DRAFTS
]

ROWS_BY_TABLE = {
    tables.SUMMARY_PHRASES: SUMMARY_PHRASES,
    tables.SUMMARY_DRAFTS: SUMMARY_DRAFTS,
    tables.RUBRIC: RUBRIC,
    tables.CUES: CUES,
    tables.LINES: LINES,
    tables.INTERACTIONS: INTERACTIONS,
    tables.SCORECARD: SCORECARD,
    tables.RECORDINGS: RECORDINGS,
    tables.BRONZE: BRONZE,
    tables.SILVER: SILVER,
    tables.GOLD: GOLD,
    tables.REPLY_LOG: REPLY_LOG,
    tables.REVIEWS: REVIEWS,
    tables.REQUESTS: REQUESTS,
    tables.EMBEDDINGS: EMBEDDINGS,
}
