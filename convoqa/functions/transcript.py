"""Format and parse transcripts, which have one ``[time] SPEAKER: text`` line per utterance."""

from convoqa.functions.expressions import literal

AGENT = "internal"
CALLER = "external"
SPEAKER_TYPES = (AGENT, CALLER, "system")

_TIMESTAMP_PATTERN = r"(?:\[[^\]\n]*\] )?"


def format_transcript_line(date_time: str, speaker_type: str, text: str) -> str:
    """Format an utterance as a transcript line; null if the speaker or text is null."""
    return f"concat(coalesce(concat('[', {date_time}, '] '), ''), upper({speaker_type}), ': ', {text})"


def turns(transcript: str, speaker_type: str) -> str:
    """Extract the text of each turn by ``speaker_type`` from a transcript. A turn may span multiple lines."""
    turn_prefix = f"(?:\\A|\\n){_TIMESTAMP_PATTERN}{speaker_type.upper()}: "
    continuation = rf"\n(?!{_TIMESTAMP_PATTERN}\p{{Lu}}*: )[^\n]*+"
    return f"regexp_extract_all({transcript}, {literal(rf'{turn_prefix}([^\n]*+(?:{continuation})*+)')}, 1)"
