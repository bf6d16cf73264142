"""Pattern-based PII masking. This does not guarantee anonymity."""

import string
from collections.abc import Iterable

from convoqa.functions.expressions import let, literal
from convoqa.functions.phrases import build_phrase_regex
from convoqa.functions.text import SEPARATOR, WORD_END, WORD_START

MASK = "[MASKED]"

_WHITESPACE_PATTERN = r"[\s\p{Zs}]+"

# Regex for each kind of identifier, in masking order.
IDENTIFIER_PATTERNS = {
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": rf"\d{{3}}-\d{{3}}-\d{{4}}|\(\d{{3}}\){_WHITESPACE_PATTERN}\d{{3}}-\d{{4}}|\+\d{{10,15}}",
    "birth_date": r"\d{2}/\d{2}/\d{4}",
    "account": r"\d{4}-\d{4}",
    "address": rf"\d{{1,5}}{_WHITESPACE_PATTERN}\p{{L}}+{_WHITESPACE_PATTERN}(?i:Street|Road|Avenue|Lane)",
}


def name_pattern(names: Iterable[str]) -> str:
    """Build a case-insensitive, whole-word regex matching any of the single-word ``names``."""
    lowercase_names = {name.lower() for name in names if name.isalnum()}
    # A cheap lookahead on the leading letters rejects most positions before the full pattern is tried.
    letters_by_position = (
        "".join(sorted(set(letters))) for letters in zip(*lowercase_names, strict=False)
    )
    lookahead = "".join(
        f"[{letters}{letters.upper()}]" for letters in letters_by_position
    )
    return f"(?={lookahead}){WORD_START}(?iu:{build_phrase_regex(lowercase_names)}){WORD_END}"


def build_name_pattern_expr(name_array: str) -> str:
    """Return an expression that builds a regex like ``name_pattern`` per row, from a small array of names."""
    one_word_names = (
        f"filter({name_array}, name -> name NOT RLIKE {literal(SEPARATOR)})"
    )
    alternatives = (
        f"concat_ws('|', {literal(build_phrase_regex([]))}, {one_word_names})"
    )
    return f"concat({literal(f'{WORD_START}(?iu:')}, {alternatives}, {literal(f'){WORD_END}')})"


def mask_pii(text: str, name_regex: str) -> str:
    """Mask all identifiers in ``text``, then all matches of the SQL expression ``name_regex``."""
    return _mask_matches(mask_identifiers(text), name_regex)


def mask_pii_by_kind(text: str, kinds: str, name_regex: str | None = None) -> str:
    """Like ``mask_pii``, but only for the PII kinds in the ``kinds`` array. ``person`` requires ``name_regex``."""
    patterns = {
        kind: _build_identifier_pattern(kind) for kind in IDENTIFIER_PATTERNS
    } | ({"person": name_regex} if name_regex else {})
    for kind, pattern in patterns.items():
        text = let(
            "rest",
            text,
            f"IF(array_contains({kinds}, '{kind}'), {_mask_matches('rest', pattern)}, rest)",
        )
    return text


def mask_identifiers(text: str) -> str:
    """Mask identifying numbers and addresses in ``text``.

    The first kind needs its own pass, because masking it can expose an adjacent phone number. The
    others share a single pass: when two of them overlap, the one listed first also starts first.
    """
    first_kind, *other_kinds = IDENTIFIER_PATTERNS
    return _mask_matches(
        _mask_matches(text, _build_identifier_pattern(first_kind)),
        _build_identifier_pattern(*other_kinds),
    )


def count_masks(text: str) -> str:
    """Count the mask tokens in ``text``."""
    return f"cast((octet_length({text}) - octet_length(replace({text}, '{MASK}', ''))) DIV {len(MASK)} AS int)"


def _build_identifier_pattern(*kinds: str) -> str:
    alternatives = "|".join(IDENTIFIER_PATTERNS[kind] for kind in kinds)
    return literal(f"(?=[{string.digits}(+]){WORD_START}(?:{alternatives}){WORD_END}")


def _mask_matches(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, {pattern}, '{MASK}')"
