"""Expressions for parsing metadata from recording file paths."""

from convoqa.functions.expressions import let, literal
from convoqa.functions.text import first_match

# Captures the number after the word "speaker", without leading zeros.
_SPEAKER_NUMBER = r"[_\s]*0*(\d+)"


def strip_file_scheme(path: str) -> str:
    """Strip a leading ``file:`` to match the path format stored in tables. The path is not URL-decoded."""
    return f"IF(startswith({path}, 'file:'), substring({path}, 6), {path})"


def filename(path: str) -> str:
    """Return the last component of ``path``."""
    return f"substring_index({path}, '/', -1)"


def is_wav(path: str) -> str:
    """Check whether ``path`` ends in ``.wav`` (case-insensitive)."""
    return f"right({path}, 4) RLIKE '(?i)[.]wav'"


def agent_id(file_name: str) -> str:
    """Parse the agent ID, e.g. ``agent_005`` from ``Speaker_0005_17.wav`` (case-insensitive), or return ``unknown``."""
    padded_id = "concat('agent_', lpad(number, greatest(3, length(number)), '0'))"
    return let(
        "number",
        first_match(file_name, f"(?i)speaker{_SPEAKER_NUMBER}"),
        f"coalesce({padded_id}, 'unknown')",
    )


def speaker_id(path: str) -> str:
    """Extract the number after the first ``Speaker`` (case-sensitive) anywhere in the path, or return ``unknown``."""
    return f"coalesce({first_match(path, f'Speaker{_SPEAKER_NUMBER}')}, 'unknown')"


def extract_speaker_numbers(file_name: str) -> str:
    """Extract all complete speaker numbers from a file name, so that 12 is not mistaken for 1."""
    return f"regexp_extract_all({file_name}, {literal(f'(?i)speaker{_SPEAKER_NUMBER}[_.]')}, 1)"


def parse_requested_speaker(request: str) -> str:
    """Extract the number after "speaker" in free text, falling back to the first standalone number."""
    number_after_keyword = first_match(request, f"(?i)speaker{_SPEAKER_NUMBER}")
    standalone_number = first_match(request, r"(?:\A|[^\p{L}\d_])0*(\d+)(?![\p{L}\d_])")
    return f"coalesce({number_after_keyword}, {standalone_number})"
