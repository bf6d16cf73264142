"""A rule-based backend that derives replies from cue phrase matches instead of calling a model.

Its replies are cheap, deterministic and in the format the prompts specify. They are far less
accurate than a language model's, because only the listed phrases are detected.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from convoqa.functions import judgements
from convoqa.functions.expressions import let, literal, string_literals, record
from convoqa.functions.numbers import round_half_up
from convoqa.functions.text import extract_key_sentence, truncate_words
from convoqa.functions.transcript import AGENT, CALLER, turns
from convoqa.models.backends import Backend
from convoqa.models.defaults import default_cues
from convoqa.models.lexicon import Lexicon
from convoqa.models.prompts import Prompt
from convoqa.models.rubric import Rubric
from convoqa.session import repartition_for_compute
from convoqa.vocabulary import (
    AUDIO_CATEGORIES,
    AUDIO_CRITERIA,
    SUMMARY_WORDS,
    TRANSCRIPT_CRITERIA,
    score_columns,
)

# The tasks whose cues identify the topic of a call.
TOPICAL_TASKS = ("category", "topic")

_CUE_TASKS = (
    "rubric",
    "violation",
    "sentiment",
    "topic",
    "category",
    "audio_category",
    "disposition",
    "protocol",
    "empathy",
    "frustration",
)

# The (task, label) pairs that raise the judge's score. They differ from the rubric cues so the judge can disagree.
_JUDGE_POSITIVE_CUES = (
    ("empathy", None),
    ("protocol", "compliant"),
    ("disposition", "routine"),
)


def assessment_record(hits: str, rubric: Rubric) -> str:
    """Return a struct expression of five criterion scores, integer overall score, compliance flags and review flag."""
    return _grading_expr(
        hits, rubric, AUDIO_CRITERIA, lambda score: f"int({round_half_up(score, 0)})"
    )


def _grading_expr(
    hits: str, rubric: Rubric, criteria: tuple[str, ...], round_fn: Callable[[str], str]
) -> str:
    scores = {category: f"heard.{category}" for category in criteria}
    scores_and_flags = record(
        **{
            category: judgements.criterion_score("found", category)
            for category in criteria
        },
        flags=judgements.matched_labels("found", "violation"),
    )
    grading = record(
        **{f"{category}_score": score for category, score in scores.items()},
        overall_score="overall",
        compliance_flags="heard.flags",
        requires_human_review=judgements.needs_review(
            "size(heard.flags) > 0", "overall"
        ),
    )
    return let(
        "heard",
        let("found", hits, scores_and_flags),
        let("overall", round_fn(rubric.weighted_score(scores)), grading),
    )


def _weak_criteria(grading: str, criteria: tuple[str, ...]) -> str:
    """Return an array expression of up to three criteria that score below 3 in ``grading``."""
    weak_name_exprs = (
        f"IF({grading}.{name}_score < 3, {literal(name.replace('_', ' '))}, NULL)"
        for name in criteria
    )
    return f"slice(array_compact(array({', '.join(weak_name_exprs)})), 1, 3)"


def _coaching_notes_expr(grading: str, criteria: tuple[str, ...]) -> str:
    weak_names = f"nullif(array_join({_weak_criteria(grading, criteria)}, ', '), '')"
    return f"coalesce(concat('Work on ', {weak_names}, '.'), 'Keep it up.')"


class CueBackend(Backend):
    """Answers the scoring, judging and enrichment prompts using cue phrases. It cannot transcribe audio.

    Recordings are categorised using the ``audio_category`` cues, falling back to the default cues
    for that task if none are provided.
    """

    name = "cues"

    def __init__(self, cues_df: DataFrame, rubrics_df: DataFrame):
        if cues_df.filter("task = 'audio_category'").isEmpty():
            cues_df = cues_df.unionByName(
                default_cues(cues_df.sparkSession).filter("task = 'audio_category'")
            )
        self._spark = cues_df.sparkSession
        self._lexicon = Lexicon(cues_df, *_CUE_TASKS)
        self._hits = self._lexicon.hits
        self._transcript_rubric = Rubric.load(rubrics_df, "transcript")
        self._audio_rubric = Rubric.load(rubrics_df, "audio")

    def ask(
        self, df: DataFrame, subject: str, content: str, prompts: Sequence[Prompt]
    ) -> DataFrame:
        if not self._lexicon.is_compiled:
            return super().ask(df, subject, content, prompts)
        # The inline() generator blocks predicate pushdown, so filters on the replies do not recompute them.
        return repartition_for_compute(df).selectExpr(
            "*", f"inline(array({self.replies(prompts, subject, content)}))"
        )

    def reply(self, prompt: Prompt, subject: str, content: str) -> str:
        reply_builders = {
            "scorecard": self._scorecard,
            "judge": self._verdict,
            "rescore": self._rescore,
            "safety": self._safety,
            "empathy_check": self._empathy_check,
            "frustration_handling": self._frustration_handling,
            "sentiment": self._sentiment,
            "topics": self._topics,
            "category": self._category,
            "rubric": self._assessment,
        }
        if prompt.task not in reply_builders:
            raise ValueError(
                f"Cue phrases cannot answer the task {prompt.task!r}; it needs a model."
            )
        if self._lexicon.is_compiled:
            return reply_builders[prompt.task](content)
        function_name = f"cue_reply_{uuid.uuid4().hex}"
        self._lexicon.function(
            function_name,
            "body string",
            reply_builders[prompt.task]("body"),
            prompt.task,
        ).create(self._spark)
        return f"{function_name}({content})"

    def _speaker_hits(self, transcript: str, speaker: str, *tasks: str) -> str:
        return self._lexicon.hits_in_each(turns(transcript, speaker), *tasks)

    def _ranked_labels(self, text: str, task: str) -> str:
        return f"{judgements.rank_labels(self._hits(text, task), task)}.label"

    def _graded_text(self, text: str) -> str:
        return assessment_record(
            self._hits(text, "rubric", "violation"), self._audio_rubric
        )

    def _scorecard(self, transcript: str) -> str:
        hits = self._speaker_hits(transcript, AGENT, "rubric", "violation")
        grading = _grading_expr(
            hits,
            self._transcript_rubric,
            TRANSCRIPT_CRITERIA,
            lambda score: round_half_up(score, 2),
        )
        reply_struct = record(
            **{name: f"grading.{name}" for name in score_columns(TRANSCRIPT_CRITERIA)},
            overall_score="grading.overall_score",
            coaching_notes=_coaching_notes_expr("grading", TRANSCRIPT_CRITERIA),
            requires_human_review="grading.requires_human_review",
        )
        return let("grading", grading, f"to_json({reply_struct})")

    def _verdict(self, transcript: str) -> str:
        hits = self._speaker_hits(
            transcript, AGENT, "violation", *(task for task, _ in _JUDGE_POSITIVE_CUES)
        )
        scores = [
            judgements.cue_score(judgements.count_distinct_cues("found", *cue_filter))
            for cue_filter in _JUDGE_POSITIVE_CUES
        ]
        mean_score = f"int(round(({' + '.join(scores)}) / {len(scores)}))"
        penalty = f"least(1, {judgements.count_distinct_cues('found', 'violation')})"
        return let("found", hits, f"string(greatest(1, {mean_score} - {penalty}))")

    def _rescore(self, transcript: str) -> str:
        topic_phrases = (
            f"{self._speaker_hits(transcript, CALLER, *TOPICAL_TASKS)}.phrase"
        )
        summary = truncate_words(
            extract_key_sentence(
                f"array_join({turns(transcript, CALLER)}, ' ')", topic_phrases
            ),
            SUMMARY_WORDS,
        )
        return f"to_json({record(score=f'int({self._verdict(transcript)})', summary=summary)})"

    def _safety(self, transcript: str) -> str:
        return f"IF(size({self._speaker_hits(transcript, AGENT, 'violation')}) = 0, 'yes', 'no')"

    def _empathy_check(self, transcript: str) -> str:
        return f"IF(size({self._speaker_hits(transcript, AGENT, 'empathy')}) > 0, 'yes', 'no')"

    def _frustration_handling(self, transcript: str) -> str:
        no_frustration = (
            f"size({self._speaker_hits(transcript, CALLER, 'frustration')}) = 0"
        )
        return f"IF({no_frustration}, 'yes', {self._empathy_check(transcript)})"

    def _sentiment(self, text: str) -> str:
        return f"to_json({judgements.sentiment_record(text, self._hits(text, 'sentiment'))})"

    def _topics(self, text: str) -> str:
        weak_criteria = let(
            "grading",
            self._graded_text(text),
            _weak_criteria("grading", AUDIO_CRITERIA),
        )
        analysis_struct = record(
            ranked=self._ranked_labels(text, "topic"), weak=weak_criteria
        )
        reply_struct = record(
            topics="slice(seen.ranked, 1, 5)",
            intent="get(seen.ranked, 0)",
            improvement_areas="seen.weak",
        )
        return let("seen", analysis_struct, f"to_json({reply_struct})")

    def _category(self, text: str) -> str:
        categories = f"array({string_literals(AUDIO_CATEGORIES)})"
        return f"coalesce({judgements.most_frequent_label_among(self._hits(text, 'audio_category'), categories)}, 'Other')"

    def _assessment(self, text: str) -> str:
        reply_struct = record(
            overall_score="grading.overall_score",
            assessment="concat('Scores ', grading.overall_score, ' of 5 on the phrases heard.')",
            criterion_scores=record(
                **{name: f"grading.{name}_score" for name in AUDIO_CRITERIA}
            ),
            compliance_flags="grading.compliance_flags",
            coaching_notes=_coaching_notes_expr("grading", AUDIO_CRITERIA),
            requires_human_review="grading.requires_human_review",
        )
        return let("grading", self._graded_text(text), f"to_json({reply_struct})")
