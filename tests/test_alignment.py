"""Tests for aligning a single claim with a single conversation turn. All dialogue is synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from convoqa.functions.alignment import support, tokens
from convoqa.functions.spoken_numbers import SMALL_NUMBERS, TENS


def number_to_words(number, separator):
    for scale, scale_name in (
        (10**9, "billion"),
        (10**6, "million"),
        (1000, "thousand"),
        (100, "hundred"),
    ):
        if number >= scale:
            prefix = f"{number_to_words(number // scale, separator)} {scale_name}"
            remainder = number % scale
            return (
                f"{prefix}{separator if remainder < 100 else ' '}{number_to_words(remainder, separator)}"
                if remainder
                else prefix
            )
    return (
        SMALL_NUMBERS[number]
        if number < 20
        else f"{TENS[number // 10 - 2]}-{SMALL_NUMBERS[number % 10]}".removesuffix(
            "-zero"
        )
    )


@given(
    st.integers(0, 2000) | st.integers(0, 10**12 - 1), st.sampled_from([" ", " and "])
)
def test_spelled_out_number_parses_to_single_numeric_token(number, separator):
    (token,) = tokens(f"{number_to_words(number, separator)} dollars")
    assert (token.value, token.unit) == (str(number), "dollar")


@pytest.mark.parametrize(
    ("text", "numbers"),
    [
        ("five five five, twenty sixty", ["5", "5", "5", "20", "60"]),
        ("between one hundred and two hundred", ["100", "200"]),
        ("between ten thousand and twenty five thousand", ["10000", "25000"]),
        ("fifteen hundred or a thousand", ["1500", "1000"]),
        ("a tenant often has hundreds", []),
    ],
)
def test_consecutive_numbers_are_tokenized_separately(text, numbers):
    assert [token.value for token in tokens(text) if token.unit is not None] == numbers


@pytest.mark.parametrize(
    ("turn", "supported", "unsupported"),
    [
        (
            "We refunded twenty five dollars.",
            "refunded 25 dollars",
            "refunded five dollars",
        ),
        ("The fee is two hundred and ten dollars.", "fee of 210 dollars", "10 dollars"),
        (
            "It arrives on the twenty-first.",
            "arrives on the 21st",
            "arrives on the first",
        ),
        ("I first called the shop.", "I called the shop", "I second called the shop"),
        ("Hold for twenty seconds.", "hold for 20 seconds", "hold for the 22nd"),
        ("We moved it without a fee.", "moved no fee", "a fee"),
        ("Nothing was refunded.", "not refunded", "it was refunded"),
        (
            "If the refund is approved, we call you.",
            "if refund approved",
            "the refund was approved",
        ),
        ("I wonder whether my refill has been sent.", "my refill", "refill was sent"),
        ("The fee might be waived.", "fee might be waived", "the fee was waived"),
        (
            "If you like, the fee is waived.",
            "the fee was waived",
            "the fee was not waived",
        ),
    ],
)
def test_turn_supports_only_asserted_claims(turn, supported, unsupported):
    assert support(tokens(supported), [tokens(turn)]) == (1, None)
    assert support(tokens(unsupported), [tokens(turn)]).unsupported
