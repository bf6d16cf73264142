"""SQL expression builders for tokenization, text length and text similarity.

A word is a maximal run of Unicode letters or digits, lowercased.
"""

from collections.abc import Callable

from convoqa.functions.expressions import let, literal, record

# Builds an expression for the similarity of two texts, from 0 to 1.
Similarity = Callable[[str, str], str]

WORD_CHARACTERS = r"\p{L}\p{N}"
SEPARATOR = f"[^{WORD_CHARACTERS}]"

# Java lookbehind matches whole code points only if the pattern contains a supplementary character, hence U+10400.
WORD_START = f"(?<![{WORD_CHARACTERS}\U00010400])"
WORD_END = f"(?![{WORD_CHARACTERS}])"

_NON_WHITESPACE_RUN = literal(r"\S+")
_SENTENCE_BREAK = literal(r"(?<=[.!?。])\s+|\n")


def first_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match of the regex ``pattern``; null if there is no match."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {group}), '')"


def lower_or_empty(text: str) -> str:
    """Lowercase ``text``, treating null as an empty string."""
    # Lowercasing a dotted capital I would add a combining mark, which splits the word.
    return f"lower(replace(coalesce({text}, ''), 'İ', 'I'))"


def split_words_preserving_case(text: str) -> str:
    """Split ``text`` into words, preserving order and case."""
    return f"array_remove(split({text}, {literal(f'{SEPARATOR}+')}), '')"


def word_separators(text: str) -> str:
    """Return the separators before each word of ``text`` and after the last word."""
    return f"split({text}, {literal(f'[{WORD_CHARACTERS}]+')})"


def words(text: str) -> str:
    """Split ``text`` into lowercase words in order; null text gives an empty array."""
    return split_words_preserving_case(lower_or_empty(text))


def word_count(text: str) -> str:
    """Count the tokens delimited by ASCII whitespace."""
    return f"regexp_count({text}, {_NON_WHITESPACE_RUN})"


def duration_hint(num_words: str) -> str:
    """Classify a transcript as short, medium or long by its word count."""
    return f"CASE WHEN {num_words} < 100 THEN 'short' WHEN {num_words} < 500 THEN 'medium' WHEN {num_words} >= 500 THEN 'long' END"


def is_longer_than(text: str, num_chars: int) -> str:
    """Check whether ``text`` exceeds ``num_chars`` characters after trimming spaces; false for null."""
    return f"coalesce(length(trim({text})) > {num_chars}, false)"


def capitalize(text: str) -> str:
    """Uppercase the first character of ``text`` and lowercase the rest."""
    return f"concat(upper(left({text}, 1)), lower(substring({text}, 2)))"


def truncate_words(text: str, max_words: int | str) -> str:
    """Collapse ``text`` to one line of at most ``max_words`` words, whether split on whitespace or punctuation."""
    tokens = f"regexp_extract_all({text}, {literal(r'(?U)\S+')}, 0)"
    word_pattern = literal(f"(?:{SEPARATOR}*+[{WORD_CHARACTERS}]++)")
    prefix_pattern = f"concat({word_pattern}, '{{0,', {max_words}, '}}', {literal(f'[^ {WORD_CHARACTERS}]*')})"
    return f"regexp_extract(array_join(slice({tokens}, 1, {max_words}), ' '), {prefix_pattern}, 0)"


def split_sentences(text: str) -> str:
    """Split ``text`` after sentence-ending punctuation and at line breaks."""
    return f"split({text}, {_SENTENCE_BREAK})"


def count_long_words(text: str) -> str:
    """Count the distinct words in ``text`` that are longer than four characters."""
    return f"size(filter(array_distinct({words(text)}), word -> length(word) > 4))"


def extract_key_sentence(text: str, topic_phrases: str) -> str:
    """Return the first sentence containing any of ``topic_phrases``, or else the one with the most long words."""

    def normalize_and_pad(expr: str) -> str:
        return f"concat(' ', array_join({words(expr)}, ' '), ' ')"

    has_phrase = let(
        "said",
        normalize_and_pad("sentence"),
        "exists(sought, wording -> contains(said, wording))",
    )
    score = f"IF({has_phrase}, double('inf'), {count_long_words('sentence')})"
    scored_sentences = f"transform({split_sentences(text)}, (sentence, place) -> struct({score}, -place, sentence))"
    normalized_phrases = f"transform(array_distinct({topic_phrases}), phrase -> {normalize_and_pad('phrase')})"
    return let("sought", normalized_phrases, f"array_max({scored_sentences}).sentence")


def word_overlap(left: str, right: str) -> str:
    """Compute the cosine similarity of two texts' word sets, from 0 to 1; 0 if either has no words."""
    cosine = "try_divide(size(array_intersect(sets[0], sets[1])), sqrt(size(sets[0]) * 1D * size(sets[1])))"
    word_sets = f"array(array_distinct({words(left)}), array_distinct({words(right)}))"
    return let("sets", word_sets, f"coalesce({cosine}, 0D)")


def word_counts(word_array: str) -> str:
    """Return a struct of ``word`` and its count, ``uses``, for each distinct word in an array."""
    indices = "transform(sorted, (word, place) -> place)"
    run_ends = (
        f"filter({indices}, place -> NOT sorted[place] <=> get(sorted, place + 1))"
    )
    count_struct = record(
        word="sorted[place]", uses="bigint(place - coalesce(get(ends, entry - 1), -1))"
    )
    counts = let("ends", run_ends, f"transform(ends, (place, entry) -> {count_struct})")
    return let("sorted", f"sort_array({word_array})", counts)


def word_count_norm(word_array: str) -> str:
    """Compute the L2 norm of a word array's term frequency vector."""
    # The n-th occurrence of a word adds 2n - 1, and these terms sum to its count squared.
    occurrence = "IF(word = state.previous, state.occurrence + 1, 1L)"
    next_state = record(
        previous="word",
        occurrence=occurrence,
        squares=f"state.squares + 2 * {occurrence} - 1",
    )
    initial_state = record(previous="''", occurrence="0L", squares="0L")
    return f"aggregate(sort_array({word_array}), {initial_state}, (state, word) -> {next_state}, state -> sqrt(state.squares))"
