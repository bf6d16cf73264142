"""Offline, rule-based classification and scoring from the cue phrases matched in a text.

Arguments named ``hits`` are arrays with one ``(cue_id, task, label, phrase)`` struct per
cue occurrence, as produced by ``models.lexicon.Lexicon``.
"""

from collections.abc import Mapping

from convoqa.functions.expressions import let, literal, record

# Calls with an overall score below this threshold are flagged for supervisor review.
REVIEW_THRESHOLD = 3


def filter_hits(hits: str, task: str, label: str | None = None) -> str:
    """Filter hits by ``task`` and, optionally, ``label``."""
    label_filter = "" if label is None else f" AND hit.label = {literal(label)}"
    return f"filter({hits}, hit -> hit.task = {literal(task)}{label_filter})"


def matched_labels(hits: str, task: str) -> str:
    """Return the sorted, distinct labels matched for ``task``."""
    return f"sort_array(array_distinct({filter_hits(hits, task)}.label))"


def sentiment_label(positive_count: str, negative_count: str) -> str:
    """Classify sentiment from the positive and negative hit counts."""
    return f"""CASE WHEN {positive_count} > 0 AND {negative_count} > 0 THEN 'Mixed'
        WHEN {positive_count} > 0 THEN 'Positive' WHEN {negative_count} > 0 THEN 'Negative' ELSE 'Neutral' END"""


def sentiment_confidence(positive_count: str, negative_count: str) -> str:
    """Return the Laplace-smoothed majority share: 0.5 with no hits, approaching 1 as consistent hits accumulate."""
    return f"(greatest({positive_count}, {negative_count}) + 1) / ({positive_count} + {negative_count} + 2)"


def sentiment_record(text: str, hits: str) -> str:
    """Build a struct of sentiment, confidence and matched sentiment phrases. Null text yields ``Unknown``."""
    counts = [
        f"size({filter_hits('found', 'sentiment', label)})"
        for label in ("Positive", "Negative")
    ]
    sentiment_struct = record(
        sentiment=sentiment_label(*counts),
        confidence=sentiment_confidence(*counts),
        emotional_indicators=f"sort_array(array_distinct({filter_hits('found', 'sentiment')}.phrase))",
    )
    unknown_struct = record(
        sentiment="'Unknown'",
        confidence="0D",
        emotional_indicators="cast(array() AS array<string>)",
    )
    return (
        f"IF({text} IS NULL, {unknown_struct}, {let('found', hits, sentiment_struct)})"
    )


def most_frequent_label(counts: Mapping[str, str], default: str) -> str:
    """Return the label with the highest count, or ``default`` if there are no hits. Ties go to the first label."""
    entries = [
        record(hits=count, precedence=str(-index), label=literal(label))
        for index, (label, count) in enumerate([(default, "0"), *counts.items()])
    ]
    return f"array_max(array({', '.join(entries)})).label"


def most_frequent_label_among(hits: str, label_array: str) -> str:
    """Return the label in ``label_array`` with the most hits, or null if none has any. Ties go to the first label."""
    label_count = record(
        hits="size(filter(heard, other -> other = label))",
        precedence="-place",
        label="label",
    )
    nonzero_counts = f"filter(transform({label_array}, (label, place) -> {label_count}), tally -> tally.hits > 0)"
    return let("heard", f"{hits}.label", f"array_max({nonzero_counts}).label")


def count_distinct_cues(hits: str, task: str, label: str | None = None) -> str:
    """Count the distinct cues matched for ``task`` and, optionally, ``label``."""
    return f"size(array_distinct({filter_hits(hits, task, label)}.cue_id))"


def cue_score(cue_count: str) -> str:
    """Compute a criterion score as 1 plus 2 per distinct matched cue, capped at 5."""
    return f"least(5, 1 + 2 * {cue_count})"


def criterion_score(hits: str, category: str) -> str:
    """Score one rubric criterion from a text's hits."""
    return cue_score(count_distinct_cues(hits, "rubric", category))


def needs_review(violation: str, overall_score: str) -> str:
    """Check whether a call needs supervisor review because of a violation or a low score."""
    return f"({violation} OR coalesce({overall_score} < {REVIEW_THRESHOLD}, false))"


def rank_labels(hits: str, task: str) -> str:
    """Return a (hits, label) struct per matched label of ``task``, sorted by hits descending, then by label."""
    label_count = record(
        hits="bigint(size(filter(heard, other -> other = name)))", label="name"
    )
    entries = f"transform(array_distinct(heard), name -> {label_count})"
    ranking = f"array_sort({entries}, (a, b) -> IF((-a.hits, a.label) < (-b.hits, b.label), -1, 1))"
    return let("heard", f"{filter_hits(hits, task)}.label", ranking)
