"""Extractive summarization of calls.

Passages are scored by degree centrality in the sentence similarity graph (Erkan and Radev, 2004), where
similarity is weighted word overlap. Degrees are computed from per-word totals, which avoids pairwise
sentence comparisons. The top passages of each length are then selected greedily within the word limit,
with a penalty for redundancy (maximal marginal relevance; Carbonell and Goldstein, 1998).

A typical call's lines are collected into one row, so its passages and words need no shuffle. A long call
is never collected into one row; its per-word totals are joined to its words instead.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, lit, nullif, size, struct

from convoqa.functions import claims
from convoqa.functions.expressions import let, let_all, literal, aliased_columns, record
from convoqa.functions.text import (
    lower_or_empty,
    word_separators,
    truncate_words,
    words,
    split_words_preserving_case,
)
from convoqa.learning.terms import build_vocabulary
from convoqa.models import prompts
from convoqa.models.backends import Backend
from convoqa.models.lexicon import Lexicon
from convoqa.operators.call_cues import classify_calls
from convoqa.operators.relational import (
    size_aware_join,
    skew_join,
    with_columns_evaluated_once,
)
from convoqa.operators.stitching import CALL_KEY, stitch_transcripts
from convoqa.session import materialize, repartition_for_compute, store
from convoqa.vocabulary import SUMMARY_WORDS

SEPARATOR = " | "
MIN_PASSAGE_WORDS = 4

# Maps each field that a summary must cover to the cue task that detects it.
REQUIRED_FIELD_TASKS = {"issue": "category", "outcome": "disposition"}

# Calls with more bytes of text than this are summarized with joins instead of being collected into one row.
LONG_CALL_BYTES = 2**20

# With more word weights than this, all calls use the join strategy instead of an in-memory lookup.
MAX_LOADED_WEIGHTS = 100_000

_CALL_BATCH_SIZE = 512
_SENTENCE_END = literal(r"[.!?]\s|[。\n]")
_WORD_POSITIONS = "transform(said, (word, at) -> at)"
_DEFAULT_WORD_WEIGHT = 0.01

# Passages with long numbers may contain PII, so they are used only as a last resort.
_LONG_NUMBER_PATTERN = "[0-9]{3}"


class Passage(NamedTuple):
    """A span of a line starting at word index ``first``. ``issue`` and ``outcome`` flag the fields it covers."""

    is_sentence: bool
    centrality: float
    line_num: int
    first: int
    text: str
    said: list[str]
    issue: bool
    outcome: bool


def summarize_calls(
    lines: DataFrame,
    cues: DataFrame | None,
    max_words: int = SUMMARY_WORDS,
    weights: DataFrame | None = None,
    model: Backend | None = None,
) -> DataFrame:
    """Return each call's ``issue``, ``outcome`` and ``call_summary``, which is empty only if the call has no words.

    Issue and outcome are the labels with the most hits in ``cues``, or null. The summary quotes a cue for
    each, dropping the outcome first if both don't fit in ``max_words``. Passages are verbatim spans of a
    line, either at least four words long or the whole line. By default long words get the highest weight, so
    calls are summarized independently; pass ``weights`` from ``compute_word_weights`` to use corpus weights.
    If a ``model`` is given, it receives the full transcript and any non-empty reply replaces the summary.
    """
    utterances_df = lines.select("interaction_id", "line_num", "transcribed_text")
    utterances_df = utterances_df.filter(
        "interaction_id IS NOT NULL AND transcribed_text != ''"
    )
    if cues is None:
        calls = (
            lines.select("interaction_id")
            .distinct()
            .select(
                "*",
                *aliased_columns(**dict.fromkeys(REQUIRED_FIELD_TASKS, "string(NULL)")),
            )
        )
        tagged_df = utterances_df
        phrase_exprs = dict.fromkeys(
            REQUIRED_FIELD_TASKS, "cast(array() AS array<string>)"
        )
    else:
        labels_df = classify_calls(
            lines,
            cues,
            {name: (task, "") for name, task in REQUIRED_FIELD_TASKS.items()},
        )
        calls = store(
            labels_df.withColumns(
                {name: nullif(name, lit("")) for name in REQUIRED_FIELD_TASKS}
            ),
            "labels",
        )
        tagged_df = Lexicon(cues, *REQUIRED_FIELD_TASKS.values()).with_hits(
            utterances_df, "transcribed_text"
        )
        phrase_template = "array_distinct(filter(line.hits, hit -> hit.task = '{}' AND hit.label = {}).phrase)"
        phrase_exprs = {
            name: phrase_template.format(task, name)
            for name, task in REQUIRED_FIELD_TASKS.items()
        }

    call_sizes_df = utterances_df.groupBy("interaction_id").agg(
        *aliased_columns(size="sum(octet_length(transcribed_text))")
    )
    long_calls_df = materialize(
        call_sizes_df.filter(f"size > {LONG_CALL_BYTES}").select("interaction_id")
    )
    tagged_df = tagged_df.select(
        "interaction_id", struct(*tagged_df.columns[1:]).alias("line")
    )
    builder = _SummaryBuilder(
        None if cues is None else calls,
        _passages_expr(phrase_exprs, max_words),
        max_words,
    )
    weights_table = (
        weights
        and weights.selectExpr("word", "double(weight) AS weight")
        .limit(MAX_LOADED_WEIGHTS + 1)
        .toArrow()
    )
    if weights_table and len(weights_table) > min(
        MAX_LOADED_WEIGHTS, len(pc.unique(weights_table["word"]))
    ):
        extracted_df = builder.by_joins(tagged_df, weights)
    elif long_calls_df.isEmpty():
        extracted_df = builder.gathered(tagged_df, weights_table)
    else:
        extracted_df = builder.gathered(
            size_aware_join(tagged_df, long_calls_df, "interaction_id", "left_anti"),
            weights_table,
        )
        extracted_df = extracted_df.union(
            builder.by_joins(
                size_aware_join(
                    tagged_df, long_calls_df, "interaction_id", "left_semi"
                ),
                weights,
            )
        )
    summaries_df = calls.join(
        extracted_df.hint("merge"), "interaction_id", "left"
    ).fillna({"call_summary": ""})
    if model is None:
        return summaries_df
    prompt = prompts.summary(str(max_words))
    transcripts_df = summaries_df.join(
        _stitch_by_interaction_id(lines), "interaction_id"
    )
    replies_df = model.ask(
        transcripts_df, "interaction_id", "full_transcript", [prompt]
    )
    summary_expr = f"coalesce(nullif({truncate_words(prompt.reply_column, max_words)}, ''), call_summary) AS call_summary"
    return replies_df.selectExpr("interaction_id", *REQUIRED_FIELD_TASKS, summary_expr)


def compute_word_weights(lines: DataFrame) -> DataFrame:
    """Return a salience ``weight`` for each topical ``word``, learned from all calls."""
    words_expr = words(
        f"array_join({claims.extract_turn_texts('full_transcript')}, ' ')"
    )
    vocabulary = build_vocabulary(
        store(
            _stitch_by_interaction_id(lines).selectExpr(f"{words_expr} AS words"),
            "words",
        )
    )
    return lines.sparkSession.createDataFrame(
        pa.table({"word": vocabulary.words, "weight": vocabulary.salience})
    )


def select_passages(passages: Sequence[Passage], max_words: int) -> list[Passage]:
    """Select passages that cover the required fields, then add more by marginal gain. Return them in call order."""

    def count_words(subset: Sequence[Passage]) -> int:
        return sum(len(passage.said) for passage in subset)

    def ranking_key(subset: Sequence[Passage]) -> tuple:
        coverage = [
            any(getattr(passage, field) for passage in subset)
            for field in REQUIRED_FIELD_TASKS
        ]
        return (
            *coverage,
            -sum(not passage.is_sentence for passage in subset),
            sum(passage.centrality for passage in subset),
            subset,
        )

    issues, outcomes = (
        [passage for passage in passages if getattr(passage, field)]
        for field in REQUIRED_FIELD_TASKS
    )
    pairs = (
        pair
        for pair in product(issues, outcomes)
        if not pair[0].outcome and not pair[1].issue
    )
    selected = list(
        max(
            (
                subset
                for subset in [(), *zip(issues + outcomes), *pairs]
                if count_words(subset) <= max_words
            ),
            key=ranking_key,
        )
    )
    while True:
        seen_words = {word for passage in selected for word in passage.said}
        candidates = (
            passage
            for passage in passages
            if passage.is_sentence and count_words([*selected, passage]) <= max_words
        )
        novelty_scores = (
            (len({*passage.said} - seen_words) / len({*passage.said}), passage)
            for passage in candidates
        )
        gains = [
            (novelty * passage.centrality, passage)
            for novelty, passage in novelty_scores
            if novelty > 0.5
        ]
        if not gains:
            return sorted(
                selected,
                key=lambda passage: (passage.line_num, passage.first, passage.text),
            )
        selected.append(max(gains)[1])


class _SummaryBuilder(NamedTuple):
    """Two equivalent strategies for computing ``call_summary`` from rows of ``interaction_id`` and ``line``.

    ``passages`` is a SQL expression for a line's passages. It may reference the call's columns in ``labels``.
    """

    labels: DataFrame | None
    passages: str
    max_words: int

    def gathered(self, lines: DataFrame, weights: pa.Table | None) -> DataFrame:
        max_words = self.max_words

        @arrow_udf("string")
        def summarize(calls: pa.Array) -> pa.Array:
            batches = (
                calls.slice(offset, _CALL_BATCH_SIZE)
                for offset in range(0, len(calls), _CALL_BATCH_SIZE)
            )
            shortlists = (
                shortlist
                for batch in batches
                for shortlist in _shortlist_passages(batch, weights)
            )
            return pa.array(
                [_build_summary(shortlist, max_words) for shortlist in shortlists],
                pa.string(),
            )

        calls = lines.groupBy("interaction_id").agg(
            *aliased_columns(lines="collect_list(line)")
        )
        if self.labels is not None:
            calls = calls.join(self.labels.hint("shuffle_hash"), "interaction_id")
        calls = with_columns_evaluated_once(
            calls, passages=f"flatten(transform(lines, line -> {self.passages}))"
        )
        return calls.select(
            "interaction_id", summarize("passages").alias("call_summary")
        )

    def by_joins(self, lines: DataFrame, weights: DataFrame | None) -> DataFrame:
        lines = lines.distinct()
        max_words = self.max_words

        @arrow_udf("string")
        def summarize(calls: pa.Array) -> pa.Array:
            shortlists = (
                [Passage(**fields) for fields in call.as_py()] for call in calls
            )
            return pa.array(
                [_build_summary(shortlist, max_words) for shortlist in shortlists],
                pa.string(),
            )

        if self.labels is not None:
            lines = skew_join(lines, self.labels.hint("merge"), "interaction_id")
        exploded_df = repartition_for_compute(
            lines, "interaction_id", "line.line_num"
        ).selectExpr("interaction_id", f"inline({self.passages})")
        grouped_by_text = exploded_df.groupBy(
            "interaction_id", "text", "said", *REQUIRED_FIELD_TASKS
        )
        deduplicated_df = grouped_by_text.agg(
            *aliased_columns(
                place="min(struct(line_num, first))", is_sentence="any(is_sentence)"
            )
        )
        passages = deduplicated_df.selectExpr(
            "* EXCEPT (place)", "place.*", "monotonically_increasing_id() AS passage"
        )
        grouped_by_length = _with_centrality(materialize(passages), weights).groupBy(
            "interaction_id", *REQUIRED_FIELD_TASKS, size("said")
        )
        shortlist_df = grouped_by_length.agg(
            F.max(struct(*Passage._fields)).alias("best")
        )
        return shortlist_df.groupBy("interaction_id").agg(
            summarize(collect_list("best")).alias("call_summary")
        )


def _build_summary(shortlist: Sequence[Passage], max_words: int) -> str:
    return SEPARATOR.join(
        passage.text for passage in select_passages(shortlist, max_words)
    )


def _shortlist_passages(
    calls: pa.Array, weights: pa.Table | None
) -> list[list[Passage]]:
    """For each call, return the top passage for each combination of length and required fields covered."""

    def sort_and_group(
        table: pa.Table, order_by: Sequence[str], *keys: str
    ) -> tuple[pa.Table, pa.TableGroupBy]:
        sorted_table = table.sort_by(
            [(name, "ascending") for name in order_by], null_placement="at_start"
        )
        numbered_table = sorted_table.append_column(
            "row", pa.array(np.arange(len(table)))
        )
        return sorted_table, numbered_table.group_by(
            ["call", *REQUIRED_FIELD_TASKS, *keys], use_threads=False
        )

    shortlists = [[] for _ in range(len(calls))]
    if not len(calls.flatten()):
        return shortlists
    passages = pa.Table.from_struct_array(calls.flatten()).append_column(
        "call", pc.list_parent_indices(calls)
    )
    passages, grouped_by_text = sort_and_group(passages, ["line_num", "first"], "text")
    first_occurrences = grouped_by_text.aggregate(
        [("row", "min"), ("is_sentence", "any")]
    )
    passages = passages.take(first_occurrences["row_min"]).drop_columns("is_sentence")
    passages = passages.append_column(
        "is_sentence", first_occurrences["is_sentence_any"]
    )
    passages = passages.append_column("length", pc.list_value_length(passages["said"]))
    passages = passages.append_column(
        "centrality", pa.array(_compute_centralities(passages, weights))
    )
    passages, grouped_by_length = sort_and_group(
        passages, Passage._fields[:5], "length"
    )
    top_passages = passages.take(
        grouped_by_length.aggregate([("row", "max")])["row_max"]
    )
    for call_index, *fields in zip(
        *(top_passages[name].to_pylist() for name in ("call", *Passage._fields)),
        strict=True,
    ):
        shortlists[call_index].append(Passage(*fields))
    return shortlists


def _compute_centralities(passages: pa.Table, weights: pa.Table | None) -> np.ndarray:
    """Compute the same scores as ``_with_centrality`` in memory, for all distinct passages in a batch of calls."""
    call_ids, lengths, is_sentence = (
        passages[name].to_numpy() for name in ("call", "length", "is_sentence")
    )
    tokens = passages["said"].combine_chunks().flatten().dictionary_encode()
    vocabulary = tokens.dictionary
    if weights is None:
        word_weights = np.where(
            pc.match_substring_regex(vocabulary, "^[^0-9]{5,}$"),
            1,
            _DEFAULT_WORD_WEIGHT,
        )
    else:
        word_weights = (
            weights["weight"]
            .take(pc.index_in(vocabulary, weights["word"]))
            .fill_null(_DEFAULT_WORD_WEIGHT)
            .to_numpy()
        )
    passage_word_keys = (
        np.repeat(np.arange(len(passages)), lengths) * len(vocabulary)
        + tokens.indices.to_numpy()
    )
    passage_ids, word_ids = np.divmod(
        pc.unique(passage_word_keys).to_numpy(), len(vocabulary)
    )
    term_ids = pc.dictionary_encode(
        call_ids[passage_ids] * len(vocabulary) + word_ids
    ).indices.to_numpy()
    term_weights = np.trunc(
        1000 * word_weights[word_ids] / np.sqrt(lengths[passage_ids])
    )
    degrees = np.bincount(
        passage_ids,
        term_weights
        * np.bincount(term_ids, term_weights * is_sentence[passage_ids])[term_ids],
    )
    return degrees / np.where(
        pc.match_substring_regex(passages["text"], _LONG_NUMBER_PATTERN), 1e9, 1e6
    )


def _passages_expr(phrase_exprs: Mapping[str, str], max_words: int) -> str:
    """Return a SQL expression for a ``line``'s sentences and the shortest spans around each required field's cues."""

    def find_phrase_spans(phrases: str) -> str:
        starts = f"filter({_WORD_POSITIONS}, at -> slice(said, at + 1, size(phrase)) = phrase)"
        spans = f"transform({starts}, at -> {record(first='at', past='at + size(phrase)', is_sentence='false')})"
        return f"flatten(transform(transform({phrases}, cue -> {words('cue')}), phrase -> {spans}))"

    sentence_end = (
        f"least(coalesce(get(starts, number + 1), size(said)), at + {max_words})"
    )
    sentence = record(first="at", past=sentence_end, is_sentence="true")
    starts = (
        f"filter({_WORD_POSITIONS}, at -> at = 0 OR gaps[at] RLIKE {_SENTENCE_END})"
    )
    sentences = let("starts", starts, f"transform(starts, (at, number) -> {sentence})")
    merged_span = record(
        first="least(one.first, other.first)",
        past="greatest(one.past, other.past)",
        is_sentence="false",
    )
    nearby_outcomes = (
        f"filter(outcome, other -> abs(one.first - other.first) < {max_words})"
    )
    spans = f"{sentences} || issue || outcome || flatten(transform(issue, one -> transform({nearby_outcomes}, other -> {merged_span})))"

    min_words = min(MIN_PASSAGE_WORDS, max_words)
    span_text = "array_join(transform(sequence(first, past - 1), at -> IF(at > first, gaps[at], '') || written[at]), '')"
    coverage_flags = {
        name: f"exists({name}, cue -> cue.first >= first AND cue.past <= past)"
        for name in REQUIRED_FIELD_TASKS
    }
    passage = record(
        text=span_text,
        said="slice(said, first + 1, past - first)",
        **coverage_flags,
        line_num="line.line_num",
        first="first",
        is_sentence="span.is_sentence",
    )
    passage = let(
        "first", f"greatest(least(span.first, past - {min_words}), 0)", passage
    )
    passage = let(
        "past",
        f"least(greatest(span.past, span.first + {min_words}), size(said))",
        passage,
    )
    bindings = {
        "written": split_words_preserving_case("line.transcribed_text"),
        "gaps": word_separators("line.transcribed_text"),
        "said": f"transform(written, word -> {lower_or_empty('word')})",
        **{name: find_phrase_spans(phrases) for name, phrases in phrase_exprs.items()},
    }
    spans_within_limit = (
        f"filter({spans}, span -> span.past - span.first <= {max_words})"
    )
    return let_all(bindings, f"transform({spans_within_limit}, span -> {passage})")


def _with_centrality(passages: DataFrame, weights: DataFrame | None) -> DataFrame:
    terms_df = passages.selectExpr(
        "passage",
        "interaction_id",
        "is_sentence",
        "size(said) AS length",
        "explode(array_distinct(said)) AS word",
    )
    if weights is None:
        terms_df = terms_df.selectExpr(
            "*", "IF(length(word) > 4 AND word NOT RLIKE '[0-9]', 1D, NULL) AS weight"
        )
    else:
        terms_df = size_aware_join(terms_df, weights, "word", "left")
    # Use integers so that the sums don't depend on aggregation order.
    term_weight_expr = (
        f"bigint(1000 * coalesce(weight, {_DEFAULT_WORD_WEIGHT}) / sqrt(length))"
    )
    terms_df = terms_df.selectExpr(
        "passage",
        "xxhash64(interaction_id, word) AS term",
        "is_sentence",
        f"{term_weight_expr} AS loading",
    )
    totals_df = terms_df.groupBy("term").agg(
        *aliased_columns(total="sum(IF(is_sentence, loading, 0))")
    )
    # Force a sort-merge join: Spark estimates the size of exploded rows from their compressed source and would broadcast them.
    joined_df = skew_join(terms_df, totals_df.hint("merge"), "term")
    degrees_df = joined_df.groupBy("passage").agg(
        *aliased_columns(degree="sum(loading * total)")
    )
    centrality_expr = (
        f"degree / IF(text RLIKE '{_LONG_NUMBER_PATTERN}', 1e9, 1e6) AS centrality"
    )
    return passages.join(degrees_df.hint("merge"), "passage").selectExpr(
        "*", centrality_expr
    )


def _stitch_by_interaction_id(lines: DataFrame) -> DataFrame:
    """Return one transcript per ``interaction_id``, even if its lines differ in the other ``CALL_KEY`` columns."""
    normalized_df = lines.withColumns({name: lit("") for name in CALL_KEY[1:]})
    return stitch_transcripts(normalized_df).select("interaction_id", "full_transcript")
