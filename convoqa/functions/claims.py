"""Expressions for splitting a summary into claims and matching them against transcript turns.

A token may contain a single ``.``, ``,`` or ``:`` between digits, so 45 does not match 10:45.
"""

from convoqa.functions.expressions import let, literal, record
from convoqa.functions.text import WORD_CHARACTERS, lower_or_empty

NEGATIONS = ("no", "not", "never")

# Currency symbols and their spelled-out names.
CURRENCIES = {"$": "dollars", "€": "euros", "£": "pounds"}

_WORD = rf"[{WORD_CHARACTERS}]++(?:(?<=[0-9])[.,:](?=[0-9])[{WORD_CHARACTERS}]++)*+"
_TURN_PREFIX_PATTERN = r"(?:\A|\n)(?:\[[^\]\n]*\] \p{Lu}*|\p{Lu}+): "
_WHITESPACE = " \t\n\x0b\x0c\r"


def tokenize_claim(text: str) -> str:
    """Split ``text`` into lowercase words, in order. Null text yields an empty array."""
    return f"regexp_extract_all({lower_or_empty(text)}, {literal(_WORD)}, 0)"


def extract_turn_texts(transcript: str) -> str:
    """Split a transcript into turns, dropping the timestamp and speaker prefixes."""
    segments = f"split({transcript}, {literal(_TURN_PREFIX_PATTERN)})"
    return f"filter({segments}, (turn, place) -> place > 0 OR turn != '')"


def to_searchable_text(word_array: str) -> str:
    """Join words into a string where each is preceded by a space, or by ``~`` if it follows a negation."""
    negation_pattern = literal(f"(?<= )({'|'.join(NEGATIONS)}) ")
    return f"regexp_replace(concat_ws(' ', '', {word_array}, ''), {negation_pattern}, {literal('$1~')})"


def find_matching_turn(word_array: str, searchable_turns: str) -> str:
    """Return the 1-based index of the first turn with this word sequence not directly after a negation, or 0."""
    turn_number = f"int(array_position(transform({searchable_turns}, turn -> contains(turn, sought)), true))"
    return let("sought", to_searchable_text(word_array), turn_number)


def remove_allowed_phrases(word_array: str, phrases: str) -> str:
    """Remove all occurrences of ``phrases`` (structs of ``words`` and ``turn``) from a claim.

    Returns a struct of the remaining contiguous ``runs`` of words and the earliest ``turn`` of any removed phrase.
    """
    positions = "transform(stated, (word, at) -> at)"
    match_starts = f"filter({positions}, at -> slice(stated, at + 1, size(phrase.words)) = phrase.words)"
    span = record(first="at", past="at + size(phrase.words)", turn="phrase.turn")
    removed_spans = f"flatten(transform({phrases}, phrase -> transform({match_starts}, at -> {span})))"
    is_removed = "exists(struck, span -> at >= span.first AND at < span.past)"
    marked_words = f"transform(stated, (word, at) -> IF({is_removed}, '|', word))"
    runs = f"array_remove(transform(split(array_join({marked_words}, ' '), '[|]'), run -> trim(run)), '')"
    return let(
        "stated",
        word_array,
        let("struck", removed_spans, record(runs=runs, turn="array_min(struck.turn)")),
    )


def trimmed(text: str) -> str:
    return f"btrim({text}, {literal(_WHITESPACE)})"


def spelled_out(text: str) -> str:
    """Expand currency symbols, percent signs and contracted negations so they tokenize as words."""
    currency_rules = {
        rf"[{symbol}]\s*(\d(?:[.,]?\d)*+)": f"$1 {name}"
        for symbol, name in CURRENCIES.items()
    }
    for pattern, replacement in (
        currency_rules
        | {r"(?<=\d)\s*%": " percent", r"(?i)n['’]t\b|(?<=\bcan)not\b": " not"}
    ).items():
        text = f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"
    return text
