"""Local alignment of a claim against a call turn (Smith and Waterman, 1981).

A claim may omit words, but the remaining ones must appear in the turn's order, within one sentence.
Numbers, whether in digits or spelled out, match by value and unit and cannot be skipped, which prevents
attributing a figure to the wrong subject. A word in a negation scope matches only another negated
word, and a hypothetical in a turn ("if it is approved") does not support an assertion.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from convoqa.functions.claims import NEGATIONS
from convoqa.functions.spoken_numbers import CARDINAL, ORDINAL, parse_spoken_number

MATCH, GAP = 2.0, -0.5

# Number of words a negation applies to, excluding function words. The scope also ends at a clause boundary.
NEGATION_SCOPE = 2

# English function words, clause boundaries, negation and conditional cues, and units.
AUXILIARIES = frozenset("is are was were be been has have had".split())
FUNCTION_WORDS = AUXILIARIES | frozenset(
    "a an the do does did of to for that this it".split()
)
CLAUSE_BOUNDARIES = frozenset("and but so because , ; :".split())
NEGATION_CUES = frozenset(
    [*NEGATIONS, "without", "nothing", "nobody", "none", "neither", "nor"]
)
CONDITIONAL_CUES = frozenset("if unless whether might could maybe perhaps".split())
UNITS = "dollar euro pound cent percent second minute hour day week month year".split()

# These ordinals are often used as ordinary words, so a claim may omit them.
_AMBIGUOUS_ORDINALS = ("first", "second")

_TOKEN = re.compile(
    rf"(?P<day>{ORDINAL})(?![^\W_])|(?P<number>[0-9]+(?:[.,:][0-9]+)*|{CARDINAL})"
    rf"(?:(?<=[0-9])(?P<ordinal>st|nd|rd|th)|\s+(?P<unit>{'|'.join(UNITS)})s?)?(?![^\W_])"
    r"|[^\W_]+|[.,;:!?]"
)


class Token(NamedTuple):
    """A normalized token. ``unit`` is None for a word and empty for a unitless number.

    In a conditional clause, every token is marked ``conditional`` and the predicate is also marked ``supposed``.
    """

    text: str
    value: str
    unit: str | None
    negated: bool
    follows_negation: bool
    conditional: bool
    supposed: bool


class Support(NamedTuple):
    """The best-matching ``turn`` (1-based, or None if no word matches) and the claim's ``unsupported`` span."""

    turn: int | None
    unsupported: str | None


def tokens(text: str) -> list[Token]:
    """Tokenize ``text`` into content words, numbers and sentence terminators."""
    result = []
    remaining_scope = 0
    conditional = False
    word = ""
    for match in _TOKEN.finditer(text.lower()):
        is_predicate, word = word in AUXILIARIES, match[0]
        if word in CLAUSE_BOUNDARIES or word in ".!?":
            remaining_scope, conditional = 0, False
        if word in FUNCTION_WORDS or word in CLAUSE_BOUNDARIES:
            continue
        value = "not" if word in NEGATION_CUES else word
        unit = None
        if number := match["number"] or match["day"]:
            value = _normalize_number(number)
            unit = (
                "ordinal" if match["ordinal"] or match["day"] else match["unit"] or ""
            )
        follows_negation = bool(result) and result[-1].value == "not"
        result.append(
            Token(
                word,
                value,
                unit,
                remaining_scope > 0,
                follows_negation,
                conditional,
                conditional and is_predicate,
            )
        )
        remaining_scope = NEGATION_SCOPE if value == "not" else remaining_scope - 1
        conditional = conditional or word in CONDITIONAL_CUES
    return result


def _normalize_number(number: str) -> str:
    if number[0].isalpha():
        return str(parse_spoken_number(number))
    number = re.sub(r",(?=[0-9]{3}(?![0-9]))", "", number)
    return (
        number.rstrip("0").rstrip(".")
        if re.fullmatch(r"[0-9]+\.[0-9]+", number)
        else number
    )


def support(claim: Sequence[Token], turns: Sequence[Sequence[Token]]) -> Support:
    """Return the best-aligned turn and the claim span it leaves unsupported. Ties go to the earliest turn."""
    claim_values = {token.value for token in claim}
    alignments = {
        turn_number: _find_aligned_positions(claim, turn)
        for turn_number, turn in enumerate(turns, 1)
        if any(token.value in claim_values for token in turn)
    }
    best_turn = max(
        filter(alignments.get, alignments),
        key=lambda turn_number: len(alignments[turn_number]),
        default=None,
    )
    unmatched = [
        index
        for index in range(len(claim))
        if index not in alignments.get(best_turn, ())
    ]
    return Support(
        best_turn,
        (
            " ".join(token.text for token in claim[unmatched[0] : unmatched[-1] + 1])
            if unmatched
            else None
        ),
    )


def _find_aligned_positions(
    claim: Sequence[Token], turn: Sequence[Token]
) -> tuple[int, ...]:
    """Return the matched claim positions from the local alignment with the most matches."""
    empty_cell = (0.0, ())
    best_positions = ()
    prev_row = [empty_cell] * (len(claim) + 1)
    for turn_token in turn:
        row = [empty_cell]
        skippable = turn_token.text in _AMBIGUOUS_ORDINALS or (
            turn_token.unit is None and turn_token.text not in ".!?"
        )
        for index, claim_token in enumerate(claim):
            candidates = [(row[index][0] + GAP, row[index][1])]
            if skippable:
                candidates.append(
                    (prev_row[index + 1][0] + GAP, prev_row[index + 1][1])
                )
            if _tokens_match(claim_token, turn_token):
                candidates.append(
                    (prev_row[index][0] + MATCH, (*prev_row[index][1], index))
                )
            row.append(
                max(
                    (candidate for candidate in candidates if candidate[0] > 0),
                    default=empty_cell,
                )
            )
            best_positions = max(best_positions, row[-1][1], key=len)
        prev_row = row
    return best_positions


def _tokens_match(claim_token: Token, turn_token: Token) -> bool:
    if claim_token.value != turn_token.value or (
        claim_token.unit and claim_token.unit != turn_token.unit
    ):
        return False
    if turn_token.supposed and not claim_token.conditional:
        return False
    return (
        claim_token.negated
        if turn_token.negated
        else turn_token.follows_negation or not claim_token.follows_negation
    )
