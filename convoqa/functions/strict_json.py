"""Strict JSON parsing that returns null for a malformed document or field instead of raising an error.

Documents are parsed once into variants, which preserve each value's JSON type. The ``as_*``
expression builders then convert a single variant value.
"""

from convoqa.functions.expressions import let, literal
from convoqa.functions.text import first_match

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_STRING_PATTERN = literal(r'"((?:[^"\\]++|\\.)*+")')


def parse_json_object(text: str) -> str:
    """Parse ``text`` into a map of key to variant; null unless it is exactly one JSON object.

    A variant cannot hold an object with duplicate keys. A document containing such a value is
    reparsed field by field, so that only the affected field is null.
    """
    sentinel = f"""concat('{{"end":"', xxhash64({text}), '"}}')"""
    # Parsing values as text strips the quotes from strings. To identify them, parse a copy with each prefixed by "!".
    prefixed_map = f"""from_json(regexp_replace({text}, {_STRING_PATTERN}, '"!$1'), 'map<string, string>')"""
    field_value = f"IF(startswith({prefixed_map}['!' || field], '!'), cast(plain AS variant), try_parse_json(plain))"
    fallback = f"transform_values({_parse_whole_document(text, 'map<string, string>', sentinel)}, (field, plain) -> {field_value})"
    return f"coalesce({_parse_whole_document(text, 'map<string, variant>', sentinel)}, {fallback})"


def parse_json_array(text: str) -> str:
    """Parse ``text`` into an array of variants; null unless it is exactly one JSON array."""
    return _parse_whole_document(
        text, "array<variant>", f"concat('[', xxhash64({text}), ']')"
    )


def _parse_whole_document(text: str, data_type: str, sentinel: str) -> str:
    # Spark ignores trailing content after the first JSON value. To reject it, parse "[text, sentinel]"
    # and check that the sentinel is the second element.
    parts = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<{data_type}>', {_STRICT_OPTIONS})"
    return let(
        "parts",
        parts,
        f"CASE WHEN size(parts) = 2 AND to_json(parts[1]) = {sentinel} THEN parts[0] END",
    )


def is_number(value: str) -> str:
    """Check whether ``value`` is an unquoted number."""
    return f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"


def as_text(value: str) -> str:
    """Cast any value to a string; a JSON null stays null."""
    return f"cast({value} AS string)"


def as_string(value: str) -> str:
    """Return ``value`` if it is a string, otherwise null."""
    return _as_text_if_type(value, "STRING")


def as_array_json(value: str) -> str:
    """Return ``value`` as compact JSON if it is an array, otherwise null."""
    return _as_text_if_type(value, "ARRAY")


def as_object_json(value: str) -> str:
    """Return ``value`` as compact JSON with sorted keys if it is an object, otherwise null."""
    return _as_text_if_type(value, "OBJECT")


def _as_text_if_type(value: str, type_name: str) -> str:
    return f"CASE WHEN startswith(schema_of_variant({value}), '{type_name}') THEN {as_text(value)} END"


def as_number(value: str) -> str:
    """Cast a quoted or unquoted number to a double; null for anything else."""
    return f"cast({first_match(as_text(value), r'\A(-?\d+(\.\d+)?([eE][+-]?\d+)?)\z')} AS double)"


def as_integer(value: str, digits_pattern: str = r"-?\d+") -> str:
    """Cast a quoted or unquoted whole number matching ``digits_pattern`` to an int; null for anything else."""
    return f"try_cast({first_match(as_text(value), rf'\A({digits_pattern})(\.0+)?\z')} AS int)"


def as_boolean(value: str) -> str:
    """Convert a quoted or unquoted true or false to a boolean; null for anything else."""
    return f"map('true', true, 'false', false)[{as_text(value)}]"
