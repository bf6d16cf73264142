"""SQL expression builders that parse model replies into typed fields.

Arguments named ``document`` are parsed replies, as returned by ``strict_json.parse_json_object``.
"""

import string
from collections.abc import Sequence

from convoqa.functions import strict_json as js
from convoqa.functions.expressions import literal, string_literals
from convoqa.functions.numbers import valid_score_or_null
from convoqa.functions.text import WORD_CHARACTERS, first_match
from convoqa.vocabulary import SENTIMENTS, TRANSCRIPT_CRITERIA, score_columns


def extract_json_span(reply: str) -> str:
    """Extract the first ``{`` through the last ``}``, dropping code fences and prose; null if not found."""
    return first_match(reply, r"(?s)\A[^{]*+(\{.*\})")


def parse_verdict_score(reply: str) -> str:
    """Parse a reply consisting of a single digit from 1 to 5 as an int, ignoring surrounding whitespace."""
    return f"cast({first_match(reply, r'\A\s*([1-5])\s*\z')} AS int)"


def parse_label(reply: str, labels: Sequence[str]) -> str:
    """Return the label equal to the reply, ignoring case and surrounding whitespace; null if none matches."""
    return parse_label_among(reply, f"array({string_literals(labels)})")


def parse_label_among(reply: str, label_array: str) -> str:
    """Like ``parse_label``, but take the labels as a SQL array expression."""
    normalized_reply, normalized_label = (
        f"lower(btrim({text}, {literal(string.whitespace)}))"
        for text in (reply, "label")
    )
    return f"get(filter({label_array}, label -> {normalized_label} = {normalized_reply}), 0)"


def parse_fraction(reply: str) -> str:
    """Parse a reply consisting of a number from 0 to 1; null for anything else."""
    return (
        f"try_cast({first_match(reply, r'\A\s*(0?\.\d+|0|1(\.0*)?)\s*\z')} AS double)"
    )


def parse_yes_no(reply: str) -> str:
    """Parse a plain yes or no as a boolean; null for anything else."""
    return f"({parse_label(reply, ('yes', 'no'))} = 'yes')"


def parse_scorecard_fields(document: str) -> dict[str, str]:
    """Parse the scorer's ten criterion scores, overall score, notes and review flag; invalid fields are null."""
    scores = {
        name: js.as_integer(f"{document}.{name}", "[1-5]")
        for name in score_columns(TRANSCRIPT_CRITERIA)
    }
    return scores | {
        "overall_qa_score": valid_score_or_null(
            js.as_number(f"{document}.overall_score")
        ),
        "coaching_notes": js.as_string(f"{document}.coaching_notes"),
        "requires_human_review": js.as_boolean(f"{document}.requires_human_review"),
    }


def parse_rescore_fields(reply: str, document: str) -> dict[str, str]:
    """Parse the judge's score and summary from its JSON, falling back to the raw text if the JSON is invalid."""
    json_score = first_match(
        _get_first_present(document, ("score", "Score", "overall_score")), "([1-5])"
    )
    labelled_digit = first_match(reply, r'"score"[:\s]+([1-5])')
    standalone_digit = first_match(
        reply, rf"(?:\A|[^{WORD_CHARACTERS}_])([1-5])(?![{WORD_CHARACTERS}_])"
    )
    labelled_summary = first_match(reply, r'"summary"[:\s]+"([^"]+)"')
    return {
        "score": f"cast(IF({document} IS NULL, coalesce({labelled_digit}, {standalone_digit}), {json_score}) AS int)",
        "summary": f"""IF({document} IS NULL, coalesce({labelled_summary}, 'Score assessment'),
            {_get_first_present(document, ("summary", "Summary"))})""",
    }


def _get_first_present(document: str, keys: tuple[str, ...]) -> str:
    """Return the value of the first of ``keys`` present in the document as text; empty if none is present."""
    branches = (
        f"WHEN map_contains_key({document}, {key}) THEN {js.as_text(f'{document}[{key}]')}"
        for key in map(literal, keys)
    )
    return f"CASE {' '.join(branches)} ELSE '' END"


def parse_call_record_fields(
    sentiment: str, topics: str, category_reply: str, rubric: str
) -> dict[str, str]:
    """Parse the nine fields of a call record, using defaults for missing or invalid values."""
    return _parse_caller_fields(sentiment, topics) | {
        "intent": f"coalesce({js.as_string(f'{topics}.intent')}, 'Unknown')",
        "call_category": f"coalesce({category_reply}, 'Other')",
        "rubric_score": f"coalesce(try_cast({js.as_number(f'{rubric}.overall_score')} AS int), 0)",
        "rubric_assessment": f"coalesce({js.as_string(f'{rubric}.assessment')}, 'N/A')",
        "criterion_scores": f"coalesce({js.as_object_json(f'{rubric}.criterion_scores')}, '[]')",
        "improvement_areas": f"coalesce({js.as_array_json(f'{topics}.improvement_areas')}, '[]')",
    }


def parse_assessment_fields(
    sentiment: str, topics: str, category_reply: str, rubric: str
) -> dict[str, str]:
    """Parse the model-generated columns of a recording assessment, excluding the criterion scores."""
    return _parse_caller_fields(sentiment, topics) | {
        "call_category": f"coalesce(trim({category_reply}), 'Other')",
        "overall_qa_score": f"coalesce({js.as_number(f'{rubric}.overall_score')}, 0D)",
        "compliance_flags": f"coalesce({js.as_array_json(f'{rubric}.compliance_flags')}, '[]')",
        "coaching_notes": f"coalesce({js.as_string(f'{rubric}.coaching_notes')}, '')",
        "requires_human_review": f"coalesce({js.as_boolean(f'{rubric}.requires_human_review')}, false)",
        "parse_ok": f"{rubric} IS NOT NULL",
    }


def _parse_caller_fields(sentiment: str, topics: str) -> dict[str, str]:
    return {
        "sentiment": f"coalesce({js.as_string(f'{sentiment}.sentiment')}, 'Unknown')",
        "sentiment_confidence": f"coalesce({js.as_number(f'{sentiment}.confidence')}, 0D)",
        "topics": f"coalesce({js.as_array_json(f'{topics}.topics')}, '[]')",
    }


def parse_sentiment_skill_fields(document: str) -> dict[str, str]:
    """Parse a sentiment analysis reply. Missing, mistyped or out-of-range fields are null."""
    confidence = js.as_number(f"{document}.confidence")
    return {
        "sentiment": parse_label(js.as_string(f"{document}.sentiment"), SENTIMENTS),
        "confidence": f"IF({confidence} BETWEEN 0 AND 1, {confidence}, NULL)",
        "emotional_indicators": _as_string_array(f"{document}.emotional_indicators"),
        "summary": js.as_string(f"{document}.summary"),
    }


def parse_scoring_skill_fields(
    document: str, categories: Sequence[str]
) -> dict[str, str]:
    """Parse a scoring reply. Missing, mistyped or out-of-range fields are null."""
    return {
        f"{name}_score": valid_score_or_null(parse_criterion_score(document, name))
        for name in categories
    } | {
        "overall_score": valid_score_or_null(js.as_number(f"{document}.overall_score")),
        "compliance_flags": _as_string_array(f"{document}.compliance_flags"),
        "requires_human_review": js.as_boolean(f"{document}.requires_human_review"),
        "assessment": js.as_string(f"{document}.assessment"),
        "coaching_notes": js.as_string(f"{document}.coaching_notes"),
    }


def _as_string_array(value: str) -> str:
    return f"array_compact(transform(try_cast({value} AS array<variant>), item -> {js.as_string('item')}))"


def parse_criterion_score(rubric: str, category: str) -> str:
    """Parse the integer score for ``category`` from the rubric reply; 0 if missing or invalid."""
    value = f"try_cast({rubric}.criterion_scores AS map<string, variant>)[{literal(category)}]"
    return f"coalesce({js.as_integer(value)}, 0)"


def parse_compliance_flags(flags_json: str) -> str:
    """Parse a stored JSON array of compliance flags into distinct, trimmed, lowercase strings."""
    flags = f"transform({js.parse_json_array(flags_json)}, flag -> lower(trim({js.as_string('flag')})))"
    return f"CASE WHEN contains({flags_json}, '\"') THEN array_distinct(filter({flags}, flag -> flag != '')) END"
