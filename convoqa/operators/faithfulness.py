"""Check that each claim in a summary is supported by the call transcript.

``summary_phrases`` lists the allowed phrases: neutral framing is always allowed, and a paraphrase is
allowed if its evidence appears in the call. Any other text in a claim must be found within a single turn.
The verbatim check requires an exact word match and runs entirely in the JVM. The aligned check also accepts
claims that omit words from a turn or format numbers differently, and accounts for negation scope.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from convoqa.functions import alignment, claims
from convoqa.functions.expressions import let_all, literal, aliased_columns, record
from convoqa.functions.numbers import round_half_up
from convoqa.functions.replies import parse_yes_no
from convoqa.functions.text import words
from convoqa.models import prompts
from convoqa.models.backends import Backend, NullBackend
from convoqa.models.lexicon import Lexicon
from convoqa.models.rubric import Rubric
from convoqa.operators.relational import (
    latest_per_key,
    filter_by_keys,
    skew_join,
    with_columns_evaluated_once,
)
from convoqa.operators.scoring import weighted_score
from convoqa.session import repartition_for_compute

SCORE_TOLERANCE = 0.5

_SUPPORT_TYPE = pa.list_(
    pa.list_(pa.struct({"turn": pa.int32(), "unsupported": pa.string()}))
)
_UNSUPPORTED_FINDINGS = (
    "filter(findings, finding -> finding.unsupported_words IS NOT NULL)"
)


def with_verbatim_findings(
    calls: DataFrame, summary: str, phrases: DataFrame
) -> DataFrame:
    """Add a ``findings`` column with each claim in the ``summary`` column and its support in ``full_transcript``.

    Claims are separated by semicolons. Every span of words not covered by an allowed phrase must appear in
    a turn, and not directly after a negation. Each finding holds the ``claim`` and either its
    ``unsupported_words`` or a ``turn_number`` and ``supporting_turn``; framing-only claims have neither.
    ``findings`` is null if the summary has no words or the transcript is missing.
    """
    hits_df = build_paraphrase_lexicon(phrases).with_hits(calls, summary)
    checked_df = with_columns_evaluated_once(
        hits_df, findings=verbatim_findings(summary, "full_transcript", "hits")
    )
    return checked_df.select(*calls.columns, "findings")


def verbatim_findings(summary: str, transcript: str, hits: str) -> str:
    """Build the verbatim ``findings`` expression, given the summary's ``hits`` from ``build_paraphrase_lexicon``."""
    turn = claims.find_matching_turn("split(run, ' ')", "heard")
    support = f"""transform(stated.runs, runs -> transform(
        transform(runs, run -> {record(run="run", turn=turn)}),
        sought -> {record(turn="sought.turn", unsupported="IF(sought.turn = 0, sought.run, NULL)")}))"""
    return let_all(
        _claim_columns(summary, transcript, hits, ";") | {"support": support},
        _findings_expr(),
    )


def build_paraphrase_lexicon(phrases: DataFrame) -> Lexicon:
    """Build a lexicon from ``summary_phrases``, using each phrase's evidence as its cue label."""
    cues_df = phrases.selectExpr(
        "phrase_id AS cue_id", "'wording' AS task", "evidence AS cue_label", "phrase"
    )
    return Lexicon(cues_df.filter(f"size({words('phrase')}) > 0"), "wording")


def with_aligned_findings(
    calls: DataFrame, summary: str, phrases: DataFrame
) -> DataFrame:
    """Like ``with_verbatim_findings``, but also split claims at sentence boundaries and align their spans with the turns."""

    @arrow_udf("array<array<struct<turn: int, unsupported: string>>>")
    def align(spans: pa.Array, turns: pa.Array) -> pa.Array:
        results = []
        for row_spans, row_turns in zip(spans, turns, strict=True):
            turn_tokens = [alignment.tokens(turn) for turn in row_turns.as_py() or ()]
            tokenized_claims = (
                map(alignment.tokens, claim_spans)
                for claim_spans in row_spans.as_py() or ()
            )
            results.append(
                [
                    [alignment.support(span, turn_tokens) for span in claim_spans]
                    for claim_spans in tokenized_claims
                ]
            )
        return pa.array(results, _SUPPORT_TYPE)

    turns = f"IF(size(flatten(stated.runs)) > 0, transform(turns, turn -> {claims.spelled_out('turn')}), NULL)"
    claim_exprs = _claim_columns(
        summary, "full_transcript", "hits", r";|(?<=[.!?])\s", claims.spelled_out
    )
    claims_df = with_columns_evaluated_once(
        build_paraphrase_lexicon(phrases).with_hits(calls, summary), **claim_exprs
    )
    aligned_df = claims_df.withColumn("support", align("stated.runs", expr(turns)))
    return with_columns_evaluated_once(aligned_df, findings=_findings_expr()).select(
        *calls.columns, "findings"
    )


def _claim_columns(
    summary: str,
    transcript: str,
    hits: str,
    delimiter_pattern: str,
    normalize: Callable[[str], str] = str,
) -> dict[str, str]:
    """Build expressions for the ``turns``, their searchable form (``heard``), the ``claims`` and their spans to verify (``stated``)."""
    evidence_turn = f"IF(hit.label IS NULL, NULL, {claims.find_matching_turn(claims.tokenize_claim('hit.label'), 'heard')})"
    phrase = record(
        words=claims.tokenize_claim(normalize("hit.phrase")), turn=evidence_turn
    )
    claim_texts = f"filter(split({summary}, {literal(delimiter_pattern)}), claim -> size({words('claim')}) > 0)"
    return {
        "turns": claims.extract_turn_texts(transcript),
        "heard": f"transform(turns, turn -> {claims.to_searchable_text(claims.tokenize_claim('turn'))})",
        "allowed": f"filter(transform(array_distinct({hits}), hit -> {phrase}), phrase -> NOT phrase.turn <=> 0)",
        "claims": f"IF(turns IS NULL OR size({words(summary)}) = 0, NULL, {claim_texts})",
        "stated": f"transform(claims, claim -> {claims.remove_allowed_phrases(claims.tokenize_claim(normalize('claim')), 'allowed')})",
    }


def _findings_expr() -> str:
    """Build an expression that turns each claim from ``_claim_columns`` and its ``support`` into a finding."""
    unsupported = "nullif(array_join(support[place].unsupported, ' … '), '')"
    turn_number = f"IF({unsupported} IS NULL, coalesce(array_min(support[place].turn), stated[place].turn), NULL)"
    finding = record(
        claim=claims.trimmed("claim"),
        turn_number=turn_number,
        supporting_turn=f"get(turns, {turn_number} - 1)",
        unsupported_words=unsupported,
    )
    return f"transform(claims, (claim, place) -> {finding})"


def judge_faithfulness(
    scorecard: DataFrame,
    phrases: DataFrame,
    rubric: Rubric,
    judge: Backend | None = None,
    check: Callable[[DataFrame, str, DataFrame], DataFrame] = with_verbatim_findings,
) -> DataFrame:
    """Check each scored call's summary against its transcript, and its overall score against its criterion scores.

    The overall score is consistent if it is within ``SCORE_TOLERANCE`` of the rubric's weighted score.
    Missing inputs yield null verdicts. If given, ``judge`` receives the summary, all scores and the full
    transcript, and overrides the rule-based verdict wherever it answers.
    """
    judge_prompts = [prompts.FAITHFULNESS, prompts.SCORE_CONSISTENCY]
    faithful, consistent = (
        parse_yes_no(prompt.reply_column) for prompt in judge_prompts
    )
    scores_json = f"to_json(struct({', '.join(name for name in scorecard.columns if name.endswith('_score'))}))"
    request = rf"concat_ws('\n', 'Summary:', call_summary, 'Scores:', {scores_json}, 'Transcript:', full_transcript)"
    replies_df = (judge or NullBackend()).ask(
        scorecard, "interaction_id", request, judge_prompts
    )

    score_diff = round_half_up(
        f"abs(overall_qa_score - {weighted_score(scorecard, rubric)})", 6
    )
    quoted_claims = f"""array_join(transform({_UNSUPPORTED_FINDINGS}.claim, claim -> concat('"', claim, '"')), '; ')"""
    rule_rationale = f"""CASE WHEN findings IS NULL THEN 'There is no summary to check.'
        WHEN size({_UNSUPPORTED_FINDINGS}) = 0 THEN 'Every claim is supported by the call.'
        ELSE concat('The call does not support ', {quoted_claims}) END"""
    judge_rationale = f"concat('The judge model finds the summary ', IF({faithful}, '', 'un'), 'faithful.')"
    verdict_cols = aliased_columns(
        invented_claims=f"size({_UNSUPPORTED_FINDINGS})",
        summary_faithful=f"IF(findings IS NULL, NULL, coalesce({faithful}, size({_UNSUPPORTED_FINDINGS}) = 0))",
        score_consistent=f"IF({score_diff} IS NULL, NULL, coalesce({consistent}, {score_diff} <= {SCORE_TOLERANCE}))",
        rationale=f"concat_ws(' ', IF(findings IS NULL OR {faithful} IS NULL, NULL, {judge_rationale}), {rule_rationale})",
    )
    return check(replies_df, "call_summary", phrases).select(
        "interaction_id", "call_summary", *verdict_cols, "findings"
    )


def check_draft_summaries(
    drafts: DataFrame,
    scorecard: DataFrame,
    phrases: DataFrame,
    judge: Backend | None = None,
) -> DataFrame:
    """Check each draft summary against its call's latest transcript, returning aligned ``findings`` and a verdict.

    Drafts with no words or no matching call get a null verdict. An answer from ``judge`` overrides the rule-based verdict.
    """
    calls_df = scorecard.select("interaction_id", "full_transcript", "evaluated_at")
    calls_df = filter_by_keys(calls_df, drafts.select("interaction_id"))
    joined_df = skew_join(
        drafts,
        latest_per_key(calls_df, ["interaction_id"], ["evaluated_at"]),
        "interaction_id",
        "left",
    )
    request = r"concat('Summary:\n', draft_text, '\nTranscript:\n', full_transcript)"
    replies_df = (judge or NullBackend()).ask(
        repartition_for_compute(joined_df),
        "interaction_id",
        request,
        [prompts.FAITHFULNESS],
    )
    faithful = f"coalesce({parse_yes_no(prompts.FAITHFULNESS.reply_column)}, size({_UNSUPPORTED_FINDINGS}) = 0)"
    verdict_cols = aliased_columns(
        unsupported_words="array_join(findings.unsupported_words, '; ')",
        summary_faithful=f"IF(findings IS NULL, NULL, {faithful})",
    )
    checked_df = with_aligned_findings(replies_df, "draft_text", phrases)
    return checked_df.select(
        "draft_id", "interaction_id", "model_name", *verdict_cols, "findings"
    )


def explode_findings(df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``findings`` into one row per claim, numbered from 1 within each summary."""
    exploded_df = df.selectExpr(*keys, "posexplode(findings) AS (place, finding)")
    return exploded_df.selectExpr(*keys, "place + 1 AS claim_number", "finding.*")
