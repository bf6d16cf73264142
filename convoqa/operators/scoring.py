"""Score stitched conversations with a model and parse its replies."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from convoqa.functions import judgements, replies
from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.functions.numbers import round_half_up, valid_score_or_null
from convoqa.functions.strict_json import parse_json_object
from convoqa.functions.text import Similarity, first_match, truncate_words, word_overlap
from convoqa.functions.transcript import AGENT, turns
from convoqa.learning.name_tagger import NameTagger
from convoqa.models import prompts
from convoqa.models.backends import Backend
from convoqa.models.lexicon import Lexicon
from convoqa.models.rubric import Rubric
from convoqa.operators.call_cues import CALL_LABELS, adherence
from convoqa.operators.text_cues import with_redaction
from convoqa.session import repartition_for_compute
from convoqa.sources.tables import SCORECARD
from convoqa.vocabulary import SENTIMENTS, SUMMARY_WORDS

log = logging.getLogger(__name__)


def with_reply_document(df: DataFrame, reply_column: str) -> DataFrame:
    """Add the JSON ``span`` extracted from ``reply_column`` and its parsed ``document``."""
    spans_df = df.selectExpr("*", f"{replies.extract_json_span(reply_column)} AS span")
    return spans_df.selectExpr("*", f"{parse_json_object('span')} AS document")


def parse_scorecards(df: DataFrame, reply_column: str) -> DataFrame:
    """Replace the scorer's ``reply_column`` with a ``parse_status`` and typed score columns."""
    status_expr = f"""CASE WHEN coalesce({reply_column}, '') = '' THEN 'empty' WHEN span IS NULL THEN 'no_json'
        WHEN document IS NULL THEN 'invalid_json' ELSE 'parsed' END"""
    parsed_columns = aliased_columns(
        parse_status=status_expr, **replies.parse_scorecard_fields("document")
    )
    return (
        with_reply_document(df, reply_column)
        .select("*", *parsed_columns)
        .drop(reply_column, "span", "document")
    )


def parse_rescores(df: DataFrame, reply_column: str) -> DataFrame:
    """Replace the judge's ``reply_column`` with ``score`` and ``summary``, both null if there is no reply."""
    parsed_exprs = replies.parse_rescore_fields(reply_column, "document")
    field_exprs = {
        name: f"IF({reply_column} != '', {expr}, NULL)"
        for name, expr in parsed_exprs.items()
    }
    return (
        with_reply_document(df, reply_column)
        .select("*", *aliased_columns(**field_exprs))
        .drop(reply_column, "span", "document")
    )


def logged_replies(reply_log: DataFrame, *tasks: str) -> DataFrame:
    """Return the logged replies for ``tasks``, deduplicating repeated deliveries."""
    replies_df = reply_log.filter(f"task IN ({string_literals(tasks)})").selectExpr(
        "reply_id", "subject_id", "task", "reply"
    )
    return repartition_for_compute(replies_df.distinct())


def build_scoring_requests(
    scorecard: DataFrame, silver: DataFrame, rubrics: DataFrame
) -> DataFrame:
    """Build the scoring model's request for each transcript in the transcript and audio flows."""

    def build_requests(
        texts_df: DataFrame, rubric_set: str, rubric_text: str, prompt: prompts.Prompt
    ) -> DataFrame:
        return texts_df.select(
            *aliased_columns(
                rubric_set=literal(rubric_set),
                subject_id="subject_id",
                rubric_text=literal(rubric_text),
                request_text=prompt.request_text("text"),
            )
        )

    transcript_rubric = Rubric.load(rubrics, "transcript")
    audio_rubric = Rubric.load(rubrics, "audio")
    calls_df = scorecard.selectExpr(
        "interaction_id AS subject_id", "full_transcript AS text"
    )
    recordings_df = silver.selectExpr(
        "file_path AS subject_id", "transcription AS text"
    ).filter("text IS NOT NULL")
    return build_requests(
        calls_df,
        "transcript",
        transcript_rubric.brief_text(),
        prompts.scorecard(transcript_rubric),
    ).unionByName(
        build_requests(
            recordings_df,
            "audio",
            audio_rubric.anchored_text(),
            prompts.assessment(audio_rubric),
        )
    )


def score_conversations(
    conversations: DataFrame, rubric: Rubric, scorer: Backend
) -> DataFrame:
    """Score conversations and parse the results, dropping those with no reply from the scorer."""
    prompt = prompts.scorecard(rubric)
    replies_df = scorer.ask(
        conversations, "interaction_id", "full_transcript", [prompt]
    )
    answered_df = repartition_for_compute(
        replies_df.filter(f"{prompt.reply_column} IS NOT NULL")
    )
    return parse_scorecards(answered_df, prompt.reply_column)


def enrich_conversations(
    conversations: DataFrame,
    cues: DataFrame,
    annotator: Backend | None = None,
    similarity: Similarity = word_overlap,
    tagger: NameTagger | None = None,
) -> DataFrame:
    """Add sentiment, three call labels, script adherence, a summary and redacted text to ``conversations``.

    By default, all are derived from cue phrases. If an ``annotator`` is given, its valid replies override
    the labels, adherence, summary and redaction. Without a model, pass the ``similarity`` of ``WordVectors``
    to measure adherence semantically, and a ``tagger`` to mask names that are not listed in the cues.
    """
    lexicon = Lexicon(
        cues, "sentiment", "script", *(task for task, _ in CALL_LABELS.values())
    )

    def hit_count(task: str, label: str) -> str:
        return f"size({judgements.filter_hits('hits', task, label)})"

    label_exprs = {
        column: judgements.most_frequent_label(
            {name: hit_count(task, name) for name in lexicon.labels(task)}, default
        )
        for column, (task, default) in CALL_LABELS.items()
    }
    derived_columns = aliased_columns(
        sentiment=judgements.sentiment_label(
            hit_count("sentiment", "Positive"), hit_count("sentiment", "Negative")
        ),
        **label_exprs,
        **adherence(
            lexicon,
            "try_element_at(agent_turns, 1)",
            "try_element_at(agent_turns, -1)",
            similarity,
        ),
        matters=f"array_join(array_distinct({judgements.filter_hits('hits', 'category')}.phrase), ', ')",
    )
    summary_expr = """concat(call_category, ', ', replace(disposition, '_', ' '), '; caller ', lower(sentiment), '.',
        IF(matters = '', '', concat(' Mentions ', matters, '.')))"""
    enriched_df = (
        lexicon.with_hits(conversations, "full_transcript")
        .selectExpr("*", f"{turns('full_transcript', AGENT)} AS agent_turns")
        .select("*", *derived_columns)
        .selectExpr(
            "*", f"{truncate_words(summary_expr, SUMMARY_WORDS)} AS call_summary"
        )
        .drop("hits", "agent_turns", "matters")
    )
    person_lexicon = Lexicon(cues, "person")
    if tagger is not None:
        enriched_df = tagger.redact(enriched_df, "full_transcript", into="unnamed")
    elif annotator is None and not person_lexicon.labels("person"):
        log.warning(
            "There are no 'person' cues, no tagger and no annotator, so names stay in redacted transcripts."
        )
    enriched_df = with_redaction(
        enriched_df, "unnamed" if tagger else "full_transcript", person_lexicon
    ).drop("masks", "unnamed")
    return (
        enriched_df
        if annotator is None
        else _apply_annotations(enriched_df, lexicon, annotator)
    )


def _apply_annotations(
    enriched_df: DataFrame, lexicon: Lexicon, annotator: Backend
) -> DataFrame:
    allowed_labels = {"sentiment": SENTIMENTS} | {
        column: lexicon.labels(task) for column, (task, _) in CALL_LABELS.items()
    }
    column_prompts = {
        column: prompts.choice(
            f"{column}_label",
            f"What is the {column.replace('_', ' ')} of the call below?",
            labels,
        )
        for column, labels in allowed_labels.items()
        if labels
    }
    reply_exprs = {
        name: replies.parse_label(prompt.reply_column, allowed_labels[name])
        for name, prompt in column_prompts.items()
    }
    for part, script in lexicon.first_phrases("script").items():
        if (column := f"{part}_adherence") in enriched_df.columns:
            column_prompts[column] = prompts.script_adherence_prompt(part, script)
            reply_exprs[column] = round_half_up(
                replies.parse_fraction(column_prompts[column].reply_column), 3
            )
    reply_exprs["call_summary"] = truncate_words(
        prompts.SUMMARY.reply_column, SUMMARY_WORDS
    )
    reply_exprs["redacted_transcript"] = prompts.REDACTION.reply_column
    replies_df = annotator.ask(
        enriched_df,
        "interaction_id",
        "full_transcript",
        [*column_prompts.values(), prompts.SUMMARY, prompts.REDACTION],
    )
    overrides = {
        column: F.expr(f"coalesce({reply_expr}, {column})")
        for column, reply_expr in reply_exprs.items()
    }
    return replies_df.withColumns(overrides).selectExpr(*enriched_df.columns)


def build_scorecard(
    conversations: DataFrame,
    rubric: Rubric,
    cues: DataFrame,
    scorer: Backend,
    annotator: Backend | None = None,
    similarity: Similarity = word_overlap,
    tagger: NameTagger | None = None,
) -> DataFrame:
    """Build the gold scorecard, with a scored and enriched row for each conversation the scorer replied to."""
    scored_df = score_conversations(conversations, rubric, scorer)
    enriched_df = enrich_conversations(scored_df, cues, annotator, similarity, tagger)
    duration = F.expr(
        f"cast({first_match('transcript_duration', r'\A(\d{1,9})\z')} AS int)"
    )
    scorecard_df = enriched_df.withColumns(
        {"call_duration_seconds": duration, "evaluated_at": current_timestamp()}
    )
    return scorecard_df.selectExpr(*SCORECARD.columns)


def weighted_score(scorecard: DataFrame, rubric: Rubric) -> str:
    """Return a SQL expression for a call's rubric-weighted overall score, using only valid criterion scores."""
    return round_half_up(rubric.weighted_score(_valid_scores(scorecard, rubric)), 6)


def _valid_scores(scorecard: DataFrame, rubric: Rubric) -> dict[str, str]:
    return {
        name: valid_score_or_null(f"{name}_score")
        for name in rubric.categories
        if f"{name}_score" in scorecard.columns
    }


def recompute_weighted_scores(scorecard: DataFrame, rubric: Rubric) -> DataFrame:
    """Recompute each call's overall score from the rubric weights and flag required reviews the model missed."""
    score_exprs = _valid_scores(scorecard, rubric)
    recomputed_columns = aliased_columns(
        weighted_score=weighted_score(scorecard, rubric),
        criteria_used=" + ".join(
            ["0", *(f"int({score} IS NOT NULL)" for score in score_exprs.values())]
        ),
    )
    needs_review = f"coalesce(weighted_score < {judgements.REVIEW_THRESHOLD}, true)"
    return scorecard.select(
        "interaction_id",
        "overall_qa_score",
        "requires_human_review",
        *recomputed_columns,
    ).selectExpr(
        "* EXCEPT (requires_human_review)",
        f"{needs_review} AS needs_review",
        f"{needs_review} AND requires_human_review IS NOT TRUE AS review_missed",
    )
