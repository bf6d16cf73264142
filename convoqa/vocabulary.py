"""Criteria and labels used to grade calls."""

# Scoring criteria for stitched transcripts, each scored from 1 to 5.
TRANSCRIPT_CRITERIA = (
    "greeting",
    "identity_verification",
    "empathy",
    "commitment",
    "branding",
    "compliance",
    "resolution",
    "further_assistance",
    "closing",
    "customer_service",
)

# The transcript criteria that dashboards show.
REPORTED_CRITERIA = (
    "greeting",
    "identity_verification",
    "empathy",
    "compliance",
    "resolution",
)

# The transcript criteria that supervisors also grade by hand.
CALIBRATED_CRITERIA = ("greeting", "empathy", "resolution", "compliance")

# Scoring criteria for transcribed recordings, each scored from 1 to 5.
AUDIO_CRITERIA = ("greeting", "empathy", "accuracy", "escalation", "compliance")

# Caller sentiment labels.
SENTIMENTS = ("Positive", "Negative", "Neutral", "Mixed")

# Topic categories for recordings.
AUDIO_CATEGORIES = (
    "Sales",
    "Support",
    "Billing",
    "Technical",
    "Complaints",
    "Retention",
    "Account Management",
    "Other",
)

# Maximum summary length, in words, that fits on the dashboards.
SUMMARY_WORDS = 20


def score_columns(criteria: tuple[str, ...]) -> list[str]:
    """Return the score column names for ``criteria``."""
    return [f"{criterion}_score" for criterion in criteria]
