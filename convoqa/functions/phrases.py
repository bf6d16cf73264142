"""Single-pass matching of many fixed phrases against a text."""

import re
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from convoqa.functions.expressions import literal
from convoqa.functions.text import SEPARATOR, WORD_END, lower_or_empty

_NEVER_MATCH = "(?!)"


def build_phrase_regex(phrases: Iterable[str]) -> str:
    """Build a regex matching any of ``phrases``, preferring the longest match.

    Common prefixes are factored out as in a trie, so matching stays fast as the list grows.
    """
    sorted_phrases = sorted(set(phrases))
    if len(sorted_phrases) <= 1:
        return re.escape(sorted_phrases[0]) if sorted_phrases else _NEVER_MATCH
    prefix = commonprefix(sorted_phrases)
    suffixes = [phrase.removeprefix(prefix) for phrase in sorted_phrases]
    branches = [
        build_phrase_regex(group)
        for first_char, group in groupby(suffixes, key=lambda suffix: suffix[:1])
        if first_char
    ]
    return f"{re.escape(prefix)}(?:{'|'.join(branches)}){'?' if '' in suffixes else ''}"


def find_longest_phrases(text: str, phrases: Iterable[str]) -> str:
    """Return the longest match at each word of ``text`` where one of ``phrases`` starts.

    Words in a phrase must be separated by single spaces, which match any run of separators in the text.
    """
    alternatives = build_phrase_regex(phrases).replace(re.escape(" "), f"{SEPARATOR}++")
    pattern = literal(f"{SEPARATOR}(?=({alternatives}){WORD_END})")
    spans = f"regexp_extract_all(concat(' ', {lower_or_empty(text)}), {pattern}, 1)"
    return f"transform({spans}, span -> regexp_replace(span, {literal(f'{SEPARATOR}+')}, ' '))"
