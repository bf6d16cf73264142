"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from convoqa.functions.expressions import (
    double_literal,
    let,
    literal,
    string_literals,
    record,
)
from convoqa.llm.documents import WHITESPACE, with_struct_fields, split_on_whitespace


class QualityRule(NamedTuple):
    """A document passes if the measure lies between the bounds, both included. None is no bound."""

    measure: str
    least: float | None = None
    most: float | None = None


# What a rule can be about, as a count and the count that it is divided by.
QUALITY_METRICS = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

QUALITY_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=2, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("capital_share", most=0.3),
    QualityRule("digit_share", most=0.3),
    QualityRule("stop_word_share", least=0.04),
    QualityRule("repeat_word_share", most=0.5),
    QualityRule("dup_line_share", most=0.5),
    QualityRule("words_per_line", least=3),
)

# The commonest function words of English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this have from are
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los se del las por con no una su para es al lo
""".split()


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """``docs`` with their counts, the measures in ``failed_rules`` that are out of bounds, and ``kept`` if none is.

    Words are the runs between ASCII white space, and only lines with a word count. ``n_dup_lines``
    equal an earlier line. ``n_repeat_words`` lie in a run of three words that occurs twice or more.

    Every row is judged alone and whole, so ties, repeated rows and nulls in other columns do not
    matter. A null text counts as empty, and a ratio with nothing to divide by as 0. An empty table
    stays empty. Other columns are kept, unless a result has the same name.
    """
    verdicts = "".join(
        f", if({_rule_predicate(rule)}, NULL, {literal(rule.measure)})"
        for rule in rules
    )
    counts = _counts(stop_words)
    result = record(
        **{name: f"_counts.{name}" for name in counts},
        failed_rules="_failed",
        kept="size(_failed) = 0",
    )
    bindings = {
        "_text": "coalesce(text, '')",
        "_words": split_on_whitespace("_text"),
        "_lines": f"filter(split(_text, '\\n'), _line -> _line RLIKE {literal(r'\S')})",
        "_counts": record(
            **{name: f"bigint({count})" for name, count in counts.items()}
        ),
        "_failed": f"array_compact(array(string(NULL){verdicts}))",
    }
    for name, value in reversed(bindings.items()):
        result = let(name, value, result)
    return with_struct_fields(docs, expr(result))


def _rule_predicate(rule: QualityRule) -> str:
    if rule.measure not in QUALITY_METRICS:
        raise ValueError(
            f"Unknown measure {rule.measure!r}; choose from {', '.join(QUALITY_METRICS)}."
        )
    count, per = QUALITY_METRICS[rule.measure]
    value = (
        f"coalesce(try_divide(_counts.{count}, _counts.{per}), 0)"
        if per
        else f"_counts.{count}"
    )
    return f"coalesce({value} >= {double_literal(rule.least)} AND {value} <= {double_literal(rule.most)}, true)"


def _counts(stop_words: Collection[str]) -> dict[str, str]:
    spellings = sorted({*stop_words, *(word.capitalize() for word in stop_words), ""})
    solid = "_text"
    for blank in WHITESPACE:
        solid = f"replace({solid}, {literal(blank)})"
    return {
        "n_words": "size(_words)",
        "word_chars": f"length({solid})",
        "n_symbols": "regexp_count(_text, '[#*$%&|<>]')",
        "n_capitals": "regexp_count(_text, '[A-Z]')",
        "n_digits": "regexp_count(_text, '[0-9]')",
        "n_stop_words": f"size(filter(_words, _word -> _word IN ({string_literals(spellings)})))",
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": f"if(size(_words) < 4, 0, {_repeated_words_expr()})",
    }


def _repeated_words_expr() -> str:
    """Sorting plain numbers, each a window's hash above its start, finds the few windows that may repeat.

    Only those are then sorted by their words, so that the count does not depend on the hash.
    """
    words = "_words[_at], _words[_at + 1], _words[_at + 2]"
    numbers = f"transform(sequence(0, size(_words) - 3), _at -> shiftleft(bigint(hash({words})), 32) | _at)"
    suspects = f"transform({_filter_duplicate_prefixes(numbers, 'shiftright({}, 32)')}, _number -> int(_number & 2147483647))"
    spelled = f"transform({suspects}, _at -> {record(words=f"concat_ws(' ', {words})", at='_at')})"
    covered = f"transform({_filter_duplicate_prefixes(spelled, '{}.words')}, _run -> array(_run.at, _run.at + 1, _run.at + 2))"
    return f"size(array_distinct(flatten({covered})))"


def _filter_duplicate_prefixes(items: str, leading_part: str) -> str:
    """The ``items`` whose leading part, given as a template, equals that of another."""
    own, before, after = map(
        leading_part.format,
        ("_item", "get(_sorted, _place - 1)", "get(_sorted, _place + 1)"),
    )
    return let(
        "_sorted",
        f"sort_array({items})",
        f"filter(_sorted, (_item, _place) -> {own} IN ({before}, {after}))",
    )
