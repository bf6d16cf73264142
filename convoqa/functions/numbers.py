"""Expressions for means, percentages and rounding."""

from collections.abc import Iterable

# Much finer than any reported metric, but much coarser than the floating-point error from summing doubles.
_SIGNIFICANT_PLACES = 11


def settled(value: str) -> str:
    """Round away floating-point error, e.g. 3.1249999999999996 becomes 3.125."""
    return f"round({value}, {_SIGNIFICANT_PLACES})"


def round_half_up(value: str, places: int) -> str:
    """Round a computed ratio half-up, giving the same result regardless of summation order."""
    return f"round({settled(value)}, {places})"


def mean(value: str, places: int = 2) -> str:
    """Return an aggregate expression for the rounded mean of the non-null values."""
    return round_half_up(f"avg({value})", places)


def percent(part: str, total: str = "count(*)") -> str:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or null if ``total`` is 0."""
    return round_half_up(f"try_divide(100 * ({part}), {total})", 1)


def valid_score_or_null(score: str) -> str:
    """Return ``score`` if it is between 1 and 5 inclusive, otherwise null."""
    return f"IF({score} BETWEEN 1 AND 5, {score}, NULL)"


def weighted_mean(weighted_values: Iterable[tuple[str, float]]) -> str:
    """Return the weighted mean of (expression, weight) pairs, skipping nulls, or null if the total weight is 0."""
    products, weights = ["0D"], ["0D"]
    for value, weight in weighted_values:
        products.append(f"coalesce({value} * {weight!r}D, 0D)")
        weights.append(f"IF({value} IS NULL, 0D, {weight!r}D)")
    return f"try_divide({' + '.join(products)}, {' + '.join(weights)})"
