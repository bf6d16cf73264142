"""Cue phrase matching.

A cue matches wherever the words of its phrase occur consecutively, and each match is called a hit.
Matching ignores case, punctuation and whitespace, and counts overlapping occurrences.
"""

import json
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame

from convoqa.functions import masking
from convoqa.functions.definitions import SqlFunction
from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.functions.phrases import find_longest_phrases
from convoqa.functions.text import words
from convoqa.operators.relational import collect_at_most, skew_join
from convoqa.session import create_temp_view

MAX_COMPILED_CUES = 5000

# Capped because each of a task's labels is embedded in the query plan.
MAX_LABELS = 5000

_HIT_FIELDS = ("cue_id", "task", "label", "phrase")
_HITS_TYPE = (
    "array<struct<cue_id: bigint, task: string, label: string, phrase: string>>"
)


class Lexicon:
    """Matches text against the cues of the given tasks in the ``cue_phrases`` table.

    Up to ``max_compiled`` cues are compiled into a single regular expression, which avoids a shuffle.
    A larger lexicon stays distributed and is joined to the word n-grams of the texts instead.
    """

    def __init__(
        self, cues_df: DataFrame, *tasks: str, max_compiled: int = MAX_COMPILED_CUES
    ):
        self._table = cues_df.filter(f"task IN ({string_literals(tasks)})").selectExpr(
            "cue_id",
            "task",
            "cue_label AS label",
            "phrase",
            f"array_join({words('phrase')}, ' ') AS wording",
        )
        rows = collect_at_most(self._table, max_compiled)
        self._cues = None if rows is None else sorted(rows)
        self._subqueries = {}

    @property
    def is_compiled(self) -> bool:
        return self._cues is not None

    def labels(self, task: str) -> list[str]:
        """Return the labels of ``task``, ordered by their lowest cue id."""
        return list(self.first_phrases(task))

    def first_phrases(self, task: str) -> dict[str, str]:
        """Map each label of ``task`` to the phrase with the lowest cue id."""
        if self.is_compiled:
            cues = [cue for cue in self._cues if cue.task == task]
        else:
            by_label = self._table.filter(f"task = {literal(task)}").groupBy("label")
            first_cues_df = by_label.agg(
                *aliased_columns(cue_id="min(cue_id)", phrase="min_by(phrase, cue_id)")
            )
            cues = collect_at_most(first_cues_df.orderBy("cue_id"), MAX_LABELS)
            if cues is None:
                raise ValueError(
                    f"The cues of the task {task!r} have more than {MAX_LABELS} labels."
                )
        phrases = {}
        for cue in cues:
            phrases.setdefault(cue.label, cue.phrase)
        return phrases

    def name_pattern(self, text: str) -> str:
        """Return a SQL expression for a regex that matches the ``person`` cues in ``text``."""
        if self.is_compiled:
            return literal(
                masking.name_pattern(
                    cue.phrase for cue in self._cues if cue.task == "person"
                )
            )
        return masking.build_name_pattern_expr(
            f"array_distinct({self.hits(text, 'person')}.phrase)"
        )

    def with_hits(self, df: DataFrame, text: str) -> DataFrame:
        """Add a ``hits`` array column with one (cue_id, task, label, phrase) struct per cue match in ``text``."""
        if self.is_compiled:
            return df.selectExpr("*", f"{self.hits(text)} AS hits")
        return self._with_joined_hits(df, text)

    def hits(self, text: str, *tasks: str) -> str:
        """Return a SQL expression for the hits in ``text``, optionally filtered to ``tasks``.

        If the lexicon is not compiled, this is a subquery placeholder that is only valid in a ``function`` body.
        """
        return (
            self._compiled_hits(text, tasks)
            if self.is_compiled
            else self.hits_in_each(f"array({text})", *tasks)
        )

    def hits_in_each(self, texts: str, *tasks: str) -> str:
        """Like ``hits``, for an array of texts. A match never spans two elements."""
        if self.is_compiled:
            return f"flatten(transform({texts}, each -> {self._compiled_hits('each', tasks)}))"
        word_windows = "transform(said, (word, place) -> array_join(slice(said, place + 1, n), ' '))"
        ngrams_per_text = f"flatten(transform({self._lengths}, n -> slice({word_windows}, 1, greatest(size(said) - n + 1, 0))))"
        ngrams = f"flatten(transform(transform({texts}, each -> {words('each')}), said -> {ngrams_per_text}))"
        task_filter = f"AND cue.task IN ({string_literals(tasks)})" if tasks else ""
        subquery = f"""(SELECT collect_list(struct({", ".join(f"cue.{field}" for field in _HIT_FIELDS)}))
            FROM explode({ngrams}) AS heard(wording) JOIN {self._view} AS cue
            ON heard.wording = cue.wording {task_filter})"""
        return self._subqueries.setdefault(
            subquery, f"joined_{len(self._subqueries)}_hits"
        )

    def function(
        self, name: str, parameters: str, body: str, comment: str
    ) -> SqlFunction:
        """Build a SQL function whose ``body`` uses this lexicon's hits. Spark rewrites any hit subqueries as joins."""
        inputs = {
            f"{alias} {_HITS_TYPE}": subquery
            for subquery, alias in self._subqueries.items()
            if alias in body
        }
        return SqlFunction(name, parameters, body, comment, inputs)

    def _compiled_hits(self, text: str, tasks: tuple[str, ...]) -> str:
        cues_by_phrase = defaultdict(list)
        for cue in self._cues:
            if not tasks or cue.task in tasks:
                cues_by_phrase[cue.wording].append(
                    {field: cue[field] for field in _HIT_FIELDS}
                )
        # The regex only finds the longest phrase starting at each word, so also include cues that are its prefixes.
        hits_by_phrase = {
            phrase: [
                hit
                for prefix in _word_prefixes(phrase)
                for hit in cues_by_phrase.get(prefix, ())
            ]
            for phrase in cues_by_phrase
        }
        lookup = f"from_json({literal(json.dumps(hits_by_phrase))}, 'map<string, {_HITS_TYPE}>')"
        return f"flatten(transform({find_longest_phrases(text, hits_by_phrase)}, wording -> {lookup}[wording]))"

    @cached_property
    def _view(self) -> str:
        return create_temp_view(self._table)

    @cached_property
    def _lengths(self) -> str:
        """SQL array of the distinct phrase lengths, in words."""
        lengths = self._table.selectExpr(
            "array_join(collect_set(size(split(wording, ' '))), ', ')"
        ).first()[0]
        return f"array({lengths})"

    def _with_joined_hits(self, df: DataFrame, text: str) -> DataFrame:
        keyed_df = df.selectExpr("*", f"sha2(coalesce({text}, ''), 256) AS text_id")
        distinct_texts_df = keyed_df.selectExpr("text_id", f"{text} AS text").distinct()
        ngrams_df = (
            distinct_texts_df.selectExpr(
                "text_id", f"{words('text')} AS words", f"explode({self._lengths}) AS n"
            )
            .filter("size(words) >= n")
            .selectExpr(
                "text_id",
                "words",
                "n",
                "explode(sequence(1, size(words) - n + 1)) AS start",
            )
            .selectExpr("text_id", "array_join(slice(words, start, n), ' ') AS wording")
        )
        hits_df = (
            skew_join(ngrams_df, self._table, "wording")
            .groupBy("text_id")
            .agg(
                *aliased_columns(
                    found=f"collect_list(struct({', '.join(_HIT_FIELDS)}))"
                )
            )
        )
        hits_expr = f"coalesce(found, cast(array() AS {_HITS_TYPE})) AS hits"
        return skew_join(keyed_df, hits_df, "text_id", "left").selectExpr(
            *df.columns, hits_expr
        )


def _word_prefixes(phrase: str) -> list[str]:
    """Return every word-level prefix of ``phrase``, from its first word to the full phrase."""
    tokens = phrase.split(" ")
    return [" ".join(tokens[:length]) for length in range(1, len(tokens) + 1)]
