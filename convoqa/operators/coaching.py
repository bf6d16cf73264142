"""Generate coaching notes from the agent's transcript lines and the rubric."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from convoqa.functions.expressions import (
    double_literal,
    literal,
    aliased_columns,
    record,
)
from convoqa.functions.strict_json import as_string
from convoqa.models import prompts
from convoqa.models.backends import Backend
from convoqa.models.lexicon import Lexicon
from convoqa.models.rubric import Criterion, Rubric
from convoqa.operators.call_cues import explode_agent_hits, criterion_score, is_hit
from convoqa.operators.scoring import with_reply_document
from convoqa.operators.stitching import CALL_KEY, stitch_transcripts

_NOTE_COLUMNS = ("assessment", "coaching_notes")


def coaching_notes(
    lines: DataFrame, rubric: Rubric, cues: DataFrame, backend: Backend | None = None
) -> DataFrame:
    """Return each call's ``strength`` and ``focus`` criteria, supporting agent quotes, assessment and coaching notes.

    The strength is the highest-scoring criterion above 1, and the focus is the lowest-scoring one
    below 5; ties are broken by higher weight, then rubric order. The assessment quotes the first line
    that shows the strength. The coaching notes quote the first rule violation and state the expected
    behaviour for the focus. If given, ``backend`` receives the rubric and the full transcript, and its
    non-blank notes replace the templated ones.
    """
    findings = [
        _criterion_finding(criterion, index)
        for index, criterion in enumerate(rubric.criteria or [Criterion("", 0)])
    ]
    agg_cols = aliased_columns(
        findings=f"slice(array({', '.join(findings)}), 1, {len(rubric.criteria)})",
        violation_quote=_first_line(is_hit("violation")),
    )
    weakest = "array_max(transform(filter(findings, each -> each.score < 5), each -> struct(-each.score, each))).each"
    ranked_df = (
        explode_agent_hits(lines, Lexicon(cues, "rubric", "violation"))
        .groupBy("interaction_id")
        .agg(*agg_cols)
        .selectExpr(
            "*",
            "array_max(filter(findings, each -> each.score > 1)) AS best",
            f"{weakest} AS gap",
        )
    )
    strength_note = """coalesce(concat('Strongest on ', best.category, ': "', best.quote, '"'), 'Meets no criterion.')"""
    violation_note = """concat('This broke a rule: "', violation_quote, '"')"""
    focus_note = "coalesce(concat('Work on ', gap.category, ': ', gap.behaviour), 'Every criterion is fully met.')"
    notes_df = ranked_df.select(
        "interaction_id",
        *aliased_columns(
            strength="best.category",
            focus="gap.category",
            strength_quote="best.quote",
            violation_quote="violation_quote",
            assessment=f"concat_ws(' ', {strength_note}, concat('Weakest on ', gap.category, '.'))",
            coaching_notes=f"concat_ws(' ', {violation_note}, {focus_note})",
        ),
    )
    return (
        notes_df
        if backend is None
        else _rewrite_notes(notes_df, lines, rubric, backend)
    )


def _first_line(condition: str) -> str:
    return f"min(IF({condition}, struct(line_num, transcribed_text), NULL)).transcribed_text"


def _criterion_finding(criterion: Criterion, index: int) -> str:
    """Build an aggregate struct for one criterion of a call. It sorts by score, then weight, then reverse rubric order."""
    return record(
        score=criterion_score(criterion.category),
        weight=double_literal(criterion.weight),
        earliness=str(-index),
        category=literal(criterion.category),
        behaviour=literal(criterion.behaviour),
        quote=_first_line(is_hit("rubric", criterion.category)),
    )


def _rewrite_notes(
    notes: DataFrame, lines: DataFrame, rubric: Rubric, backend: Backend
) -> DataFrame:
    prompt = prompts.coaching(rubric)
    rekeyed_df = lines.withColumns(
        {name: lit("") for name in CALL_KEY if name != "interaction_id"}
    )
    replies_df = backend.ask(
        stitch_transcripts(rekeyed_df), "interaction_id", "full_transcript", [prompt]
    )
    generated_df = with_reply_document(replies_df, prompt.reply_column).select(
        "interaction_id",
        *aliased_columns(
            **{
                f"written_{note}": as_string(f"document.{note}")
                for note in _NOTE_COLUMNS
            }
        ),
    )
    coalesced_cols = {
        note: expr(f"coalesce(nullif(trim(written_{note}), ''), {note})")
        for note in _NOTE_COLUMNS
    }
    return (
        notes.join(generated_df, "interaction_id", "left")
        .withColumns(coalesced_cols)
        .select(*notes.columns)
    )
