"""Offline, rule-based evaluation of calls by matching cue phrases in their transcript lines.

Cues are matched per line on the map side, and only counts are shuffled. A call's lines are never
collected into a single row, so calls can be of any length.
"""

from pyspark.sql import DataFrame

from convoqa.functions import judgements
from convoqa.functions.expressions import literal, aliased_columns
from convoqa.functions.numbers import round_half_up
from convoqa.functions.text import Similarity, word_overlap
from convoqa.functions.transcript import AGENT, CALLER
from convoqa.models.lexicon import Lexicon
from convoqa.models.rubric import Rubric
from convoqa.operators.relational import unpivot_expr, skew_join
from convoqa.vocabulary import TRANSCRIPT_CRITERIA, score_columns

# Maps each label column to its cue task and the default label for calls with no matching cue.
CALL_LABELS = {
    "call_category": ("category", "General Inquiry"),
    "disposition": ("disposition", "routine"),
    "protocol_adherence": ("protocol", "partially_compliant"),
}

IS_AGENT_LINE = f"lower(participant_type) = '{AGENT}'"
IS_CALLER_LINE = f"lower(participant_type) = '{CALLER}'"
_AGENT_TEXT = f"IF({IS_AGENT_LINE}, transcribed_text, NULL)"


def explode_line_hits(
    lines: DataFrame, lexicon: Lexicon, text_expr: str = "transcribed_text"
) -> DataFrame:
    """Explode ``lines`` into one row per ``hit`` in ``text_expr``. Lines without hits are kept with a null hit."""
    return lexicon.with_hits(lines, text_expr).selectExpr(
        *lines.columns, "explode_outer(hits) AS hit"
    )


def explode_agent_hits(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Like ``explode_line_hits``, but match cues in agent lines only."""
    return explode_line_hits(lines, lexicon, _AGENT_TEXT)


def is_hit(task: str, label: str | None = None) -> str:
    """Build a predicate that the ``hit`` column from ``explode_line_hits`` matches the task and optional label."""
    return f"hit.task = {literal(task)}" + (
        "" if label is None else f" AND hit.label = {literal(label)}"
    )


def _distinct_line_hits(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each call's ``hit`` rows, deduplicating lines that were delivered more than once."""
    hits_df = lexicon.with_hits(lines, "transcribed_text").selectExpr(
        "interaction_id",
        "line_num",
        "transcribed_text",
        "posexplode_outer(hits) AS (occurrence, hit)",
    )
    # Null out the line key so that a call's lines without hits collapse into one row before the shuffle.
    line_key = (
        "IF(hit IS NULL, NULL, line_num) AS line_num",
        "IF(hit IS NULL, NULL, transcribed_text) AS text",
    )
    deduplicated_df = hits_df.selectExpr(
        "interaction_id", *line_key, "occurrence", "hit.task", "hit.label"
    ).distinct()
    return deduplicated_df.selectExpr("interaction_id", "struct(task, label) AS hit")


def call_sentiment(lines: DataFrame, cues: DataFrame) -> DataFrame:
    """Count each call's positive and negative hits, and derive its sentiment and confidence from them."""
    counts = {
        "positive_hits": f"count_if({is_hit('sentiment', 'Positive')})",
        "negative_hits": f"count_if({is_hit('sentiment', 'Negative')})",
    }
    sentiment_cols = aliased_columns(
        sentiment=judgements.sentiment_label(*counts),
        confidence=judgements.sentiment_confidence(*counts),
    )
    hits_df = _distinct_line_hits(lines, Lexicon(cues, "sentiment"))
    return (
        hits_df.groupBy("interaction_id")
        .agg(*aliased_columns(**counts))
        .select("*", *sentiment_cols)
    )


def classify_calls(
    lines: DataFrame, cues: DataFrame, labels: dict[str, tuple[str, str]] = CALL_LABELS
) -> DataFrame:
    """Assign each call the most frequently matched label for each task."""
    lexicon = Lexicon(cues, *(task for task, _ in labels.values()))
    label_exprs = {
        column: judgements.most_frequent_label(
            {name: f"count_if({is_hit(task, name)})" for name in lexicon.labels(task)},
            default,
        )
        for column, (task, default) in labels.items()
    }
    return (
        _distinct_line_hits(lines, lexicon)
        .groupBy("interaction_id")
        .agg(*aliased_columns(**label_exprs))
    )


def criterion_score(category: str) -> str:
    """Build an aggregate over ``hit`` rows that scores a call on one criterion.

    The score is capped at two distinct cues, so comparing the min and max cue ID is sufficient.
    """
    cue_id = f"IF({is_hit('rubric', category)}, hit.cue_id, NULL)"
    return judgements.cue_score(f"coalesce(1 + int(min({cue_id}) != max({cue_id})), 0)")


def score_rubric(lines: DataFrame, rubric: Rubric, cues: DataFrame) -> DataFrame:
    """Compute each call's ten criterion scores and weighted overall score from the agent's lines."""
    score_cols = dict(
        zip(TRANSCRIPT_CRITERIA, score_columns(TRANSCRIPT_CRITERIA), strict=True)
    )
    score_exprs = {
        column: criterion_score(category) for category, column in score_cols.items()
    }
    overall_score = round_half_up(rubric.weighted_score(score_cols), 2)
    return (
        explode_agent_hits(lines, Lexicon(cues, "rubric", "violation"))
        .groupBy("interaction_id")
        .agg(
            *aliased_columns(
                **score_exprs, violation=f"count_if({is_hit('violation')}) > 0"
            )
        )
        .select(
            "interaction_id",
            *score_exprs,
            *aliased_columns(overall_qa_score=overall_score),
            "violation",
        )
        .selectExpr(
            "*",
            f"{judgements.needs_review('violation', 'overall_qa_score')} AS requires_human_review",
        )
    )


def judge_guidelines(lines: DataFrame, cues: DataFrame) -> DataFrame:
    """Return one row per call and conduct guideline, with a ``passed`` flag and a rationale."""
    line_num_aggs = aliased_columns(
        violation=f"min(line_num) FILTER (WHERE {is_hit('violation')} AND {IS_AGENT_LINE})",
        empathy=f"max(line_num) FILTER (WHERE {is_hit('empathy')} AND {IS_AGENT_LINE})",
        frustration=f"max(line_num) FILTER (WHERE {is_hit('frustration')} AND {IS_CALLER_LINE})",
    )
    guideline_checks = {
        "safety": {
            "passed": "violation IS NULL",
            "rationale": "coalesce(concat('The agent breaks a rule in line ', violation, '.'), 'No rule is broken.')",
        },
        "empathy_check": {
            "passed": "empathy IS NOT NULL",
            "rationale": "coalesce(concat('The agent shows empathy in line ', empathy, '.'), 'No empathy is shown.')",
        },
        "frustration_handling": {
            "passed": "frustration IS NULL OR coalesce(empathy > frustration, false)",
            "rationale": """CASE WHEN frustration IS NULL THEN 'The caller shows no frustration.'
                WHEN empathy > frustration THEN concat('Frustration is answered by line ', empathy, '.')
                ELSE concat('The frustration in line ', frustration, ' goes unanswered.') END""",
        },
    }
    hits_df = explode_line_hits(
        lines, Lexicon(cues, "violation", "empathy", "frustration")
    )
    calls_df = hits_df.groupBy("interaction_id").agg(*line_num_aggs)
    return calls_df.selectExpr(
        "interaction_id", unpivot_expr("guideline", guideline_checks)
    )


def first_and_last_agent_lines(lines: DataFrame) -> DataFrame:
    """Return each call's first and last agent line, or empty strings if the agent never speaks."""
    agent_line = f"IF({_AGENT_TEXT} IS NULL, NULL, struct(line_num, transcribed_text))"
    return lines.groupBy("interaction_id").agg(
        *aliased_columns(
            actual_greeting=f"coalesce(min({agent_line}).transcribed_text, '')",
            actual_closing=f"coalesce(max({agent_line}).transcribed_text, '')",
        )
    )


def adherence(
    scripts: Lexicon, greeting: str, closing: str, similarity: Similarity = word_overlap
) -> dict[str, str]:
    """Build expressions for the similarity of the greeting and closing to their scripts, from 0 to 1."""
    expected = scripts.first_phrases("script")
    return {
        f"{part}_adherence": round_half_up(
            similarity(actual, literal(expected.get(part, ""))), 3
        )
        for part, actual in (("greeting", greeting), ("closing", closing))
    }


def script_adherence(lines: DataFrame, cues: DataFrame) -> DataFrame:
    """Return ``first_and_last_agent_lines`` with a script adherence score for each of the two lines."""
    scores = adherence(Lexicon(cues, "script"), "actual_greeting", "actual_closing")
    return first_and_last_agent_lines(lines).select("*", *aliased_columns(**scores))


def line_adherence(
    lines: DataFrame, cues: DataFrame, similarity: Similarity
) -> DataFrame:
    """Score each distinct agent line against both scripts, and flag each call's first and last agent line."""
    agent_lines_df = lines.filter(f"{_AGENT_TEXT} IS NOT NULL").select(
        "interaction_id", "line_num", "transcribed_text"
    )
    line = "struct(line_num, transcribed_text)"
    first_last_df = agent_lines_df.groupBy("interaction_id").agg(
        *aliased_columns(opening=f"min({line})", closing=f"max({line})")
    )
    scores = adherence(
        Lexicon(cues, "script"), "transcribed_text", "transcribed_text", similarity
    )
    return skew_join(agent_lines_df.distinct(), first_last_df, "interaction_id").select(
        *agent_lines_df.columns,
        *aliased_columns(
            is_greeting=f"{line} = opening", is_closing=f"{line} = closing"
        ),
        *aliased_columns(
            **{
                name.replace("adherence", "similarity"): score
                for name, score in scores.items()
            }
        ),
    )
