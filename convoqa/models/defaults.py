"""Default rubrics and English cue phrases. Replace them with your own for production use."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from convoqa.sources.tables import CUES, RUBRIC, Table
from convoqa.vocabulary import TRANSCRIPT_CRITERIA

# The weight of each criterion in each rubric.
_CRITERION_WEIGHTS = {
    "audio": {
        "greeting": 0.15,
        "empathy": 0.20,
        "accuracy": 0.25,
        "escalation": 0.20,
        "compliance": 0.20,
    },
    "transcript": dict.fromkeys(TRANSCRIPT_CRITERIA, 0.10),
}

# The expected agent behaviour for each criterion.
_CRITERION_DESCRIPTIONS = {
    "greeting": "welcome the caller and say who is speaking",
    "identity_verification": "confirm who is calling before sharing anything",
    "empathy": "acknowledge how the caller feels",
    "commitment": "promise a next step and a time for it",
    "branding": "say which organisation has been reached",
    "compliance": "give every required notice",
    "resolution": "solve the matter during the call",
    "further_assistance": "ask whether anything else is needed",
    "closing": "recap and say goodbye",
    "customer_service": "keep the caller informed along the way",
    "accuracy": "check facts before stating them",
    "escalation": "bring in a colleague when the matter calls for one",
}

# The phrases to match, keyed by task and label.
_CUE_PHRASES = {
    "sentiment": {
        "Positive": ["thank you so much", "wonderful", "very helpful", "relieved"],
        "Negative": ["terrible", "annoyed", "disappointed", "worried"],
    },
    "category": {
        "Billing Dispute": ["overcharged", "invoice", "refund"],
        "Appointment Scheduling": ["appointment", "reschedule"],
        "Clinical Triage": ["symptoms", "fever", "nurse"],
        "Complaint": ["complaint", "rude"],
        "General Inquiry": ["opening hours", "directions"],
        "Insurance Question": ["insurance", "claim", "covered"],
        "Prescription Refill": ["prescription", "refill"],
    },
    "audio_category": {
        "Sales": ["upgrade", "a quote", "offer", "new contract", "buy"],
        "Support": ["set up", "manual", "parcel", "courier", "how do I"],
        "Billing": [
            "invoice",
            "refund",
            "charged",
            "direct debit",
            "due date",
            "payment",
        ],
        "Technical": [
            "outage",
            "error code",
            "no signal",
            "firmware",
            "restarting",
            "not working",
            "technician",
        ],
        "Complaints": [
            "complaint",
            "rude",
            "grievance",
            "nobody turned up",
            "broken promise",
        ],
        "Retention": [
            "cancel",
            "end my contract",
            "notice period",
            "competitor",
            "loyalty",
            "match the price",
        ],
        "Account Management": [
            "password",
            "locked out",
            "moving house",
            "account holder",
            "new address",
        ],
    },
    "disposition": {
        "escalate_to_supervisor": ["your manager", "a supervisor"],
        "routine": ["all set", "taken care of"],
        "coaching_opportunity": ["no idea", "not my job"],
    },
    "protocol": {
        "compliant": ["call is recorded", "your consent"],
        "partially_compliant": ["the usual notice"],
        "non_compliant": ["skip the verification"],
    },
    "topic": {
        "billing": ["invoice", "refund", "payment"],
        "delivery": ["parcel", "shipping"],
        "access": ["password", "locked out"],
        "fault": ["not working", "outage"],
        "cancellation": ["cancel", "close my account"],
    },
    "rubric": {
        "greeting": ["thanks for calling", "my name is", "how can I help"],
        "identity_verification": ["date of birth", "your full name"],
        "empathy": ["sorry to hear", "that sounds difficult"],
        "commitment": ["I will call you back", "by tomorrow"],
        "branding": ["welcome to", "you have reached"],
        "compliance": ["call is recorded", "your consent"],
        "resolution": ["all set", "taken care of"],
        "further_assistance": ["anything else", "any other questions"],
        "closing": ["to recap", "goodbye"],
        "customer_service": ["bear with me", "happy to"],
        "accuracy": ["let me check", "our records show"],
        "escalation": ["transfer you", "a specialist"],
    },
    "violation": {
        "false_guarantee": ["I guarantee"],
        "discourtesy": ["calm down", "not my job"],
    },
    "empathy": {
        "apologises": ["sorry to hear"],
        "relates": ["that sounds difficult"],
        "waits": ["take your time"],
    },
    "frustration": {
        "anger": ["fed up"],
        "waiting": ["still waiting"],
        "escalation": ["your manager"],
    },
    "script": {
        "greeting": ["Hello, thanks for calling. How can I help?"],
        "closing": ["Is there anything else? Then goodbye, and take care."],
    },
}


def default_rubrics(spark: SparkSession) -> DataFrame:
    """Return the default audio and transcript rubrics as rows of the ``qa_rubric`` table."""
    templates = (
        "The agent should {}",
        "Does not {}",
        "Tries to {}, with gaps",
        "Takes clear care to {}",
    )
    criteria = [
        (
            rubric_set,
            category,
            *(
                template.format(_CRITERION_DESCRIPTIONS[category])
                for template in templates
            ),
            weight,
        )
        for rubric_set, weights in _CRITERION_WEIGHTS.items()
        for category, weight in weights.items()
    ]
    return _create_table_with_ids(spark, RUBRIC, criteria)


def default_cues(spark: SparkSession) -> DataFrame:
    """Return the default cue phrases as rows of the ``cue_phrases`` table. No person names are included."""
    cues = [
        (task, label, phrase)
        for task in _CUE_PHRASES
        for label in _CUE_PHRASES[task]
        for phrase in _CUE_PHRASES[task][label]
    ]
    return _create_table_with_ids(spark, CUES, cues)


def _create_table_with_ids(
    spark: SparkSession, table: Table, rows: list[tuple]
) -> DataFrame:
    records = [
        dict(zip(table.columns, (row_id, *row), strict=True))
        for row_id, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))
