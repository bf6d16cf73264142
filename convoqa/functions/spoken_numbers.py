"""Parse English numbers as spelled out by speech-to-text, e.g. "two hundred and forty-five", "twenty-first"."""

import re

# Words for 0-19, the tens from 20 to 90, the larger scales, and day-of-month ordinals.
SMALL_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen""".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = {"thousand": 10**3, "million": 10**6, "billion": 10**9}
ORDINALS = """first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth thirteenth fourteenth
    fifteenth sixteenth seventeenth eighteenth nineteenth twentieth thirtieth""".split()

_WORD_VALUES = {
    "a": 1,
    "and": 0,
    **dict(zip(SMALL_NUMBERS, range(20), strict=True)),
    **dict(zip(TENS, range(20, 100, 10), strict=True)),
    **dict(zip(ORDINALS, [*range(1, 21), 30], strict=True)),
}

_SEPARATOR = r"[\s-]++"
_AND = f"{_SEPARATOR}(?:and{_SEPARATOR})?"
_BELOW_100 = rf"(?:(?:{'|'.join(TENS)})(?:{_SEPARATOR}(?:{'|'.join(SMALL_NUMBERS[1:10])}))?|{'|'.join(SMALL_NUMBERS)})\b"
_GROUP = rf"(?:(?:{_BELOW_100}|a){_SEPARATOR}hundred\b(?:{_AND}{_BELOW_100}(?!{_SEPARATOR}hundred))?|{_BELOW_100})"
_SCALED = rf"(?:{_GROUP}|a){_SEPARATOR}(?:{'|'.join(SCALES)})\b"
_NO_SCALE = rf"(?!{_SEPARATOR}(?:hundred|{'|'.join(SCALES)})\b)"

CARDINAL = f"{_SCALED}(?:{_SEPARATOR}{_SCALED}){{0,2}}(?:{_AND}(?>{_GROUP}){_NO_SCALE})?|{_GROUP}"
ORDINAL = f"twenty{_SEPARATOR}(?:{'|'.join(ORDINALS[:9])})|thirty{_SEPARATOR}first|{'|'.join(ORDINALS)}"


def parse_spoken_number(text: str) -> int:
    """Convert text matched by ``CARDINAL`` or ``ORDINAL`` to an integer."""
    total = group = 0
    for word in re.split(_SEPARATOR, text):
        if word in SCALES:
            total, group = total + group * SCALES[word], 0
        else:
            group = group * 100 if word == "hundred" else group + _WORD_VALUES[word]
    return total + group
