"""Helpers for safely composing SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape "$" too, since Spark applies variable substitution to "${...}" even inside literals.
_LITERAL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return f"'{text.translate(_LITERAL_ESCAPES)}'"


def string_literals(texts: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, texts))


def quote_identifier(name: str) -> str:
    """Quote ``name``, which may also be a path, as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def double_literal(number: float | None) -> str:
    """Format ``number`` as a SQL double literal without losing precision."""
    return "double(NULL)" if number is None else f"{float(number)!r}D"


def record(**fields: str) -> str:
    """Build a struct with the given fields."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    # Use element_at: a subscript recomputes its data type for every value, and that cost doubles with each nested binding.
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def let_all(bindings: Mapping[str, str], body: str) -> str:
    """Like ``let``, but for multiple ``bindings``, each of which may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = let(name, value, body)
    return body


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
