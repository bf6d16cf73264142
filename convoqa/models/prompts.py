"""Model prompts and the reply formats they specify."""

from collections.abc import Sequence
from typing import NamedTuple

from convoqa.functions.expressions import literal
from convoqa.functions.masking import MASK
from convoqa.models.rubric import Rubric
from convoqa.vocabulary import (
    AUDIO_CATEGORIES,
    SENTIMENTS,
    TRANSCRIPT_CRITERIA,
    score_columns,
)


class Prompt(NamedTuple):
    """Instructions sent to a model along with a text or recording. Replies are logged under ``task``.

    ``details`` is an optional SQL expression for per-row text that is appended to the instructions.
    """

    task: str
    instructions: str
    version: int = 0
    details: str | None = None

    @property
    def reply_column(self) -> str:
        return f"{self.task}_reply"

    @property
    def wording(self) -> str:
        """SQL expression for the instructions followed by any per-row details."""
        instructions_expr = literal(self.instructions)
        return (
            f"concat_ws(' ', {instructions_expr}, {self.details})"
            if self.details
            else instructions_expr
        )

    def request_text(self, content: str) -> str:
        """Return a SQL expression for the instructions followed by the ``content`` text."""
        return f"concat({self.wording}, '\\n\\n', {content})"


def choice(task: str, question: str, labels: Sequence[str]) -> Prompt:
    """Build a prompt that asks for exactly one of ``labels``."""
    return Prompt(
        task,
        f"{question} Answer with one of these and nothing else: {'; '.join(labels)}.",
    )


def script_adherence_prompt(section: str, script: str) -> Prompt:
    """Build a prompt that scores how closely the agent's greeting or closing follows ``script``."""
    question = f"How alike in meaning is the agent's {section} in the call below to this script?"
    return Prompt(
        f"{section}_adherence",
        f"{question} Answer with a number from 0 to 1.\nScript: {script}",
    )


def guideline(task: str, *rules: str) -> Prompt:
    """Build a yes/no prompt that checks whether a text complies with all the plain-language ``rules``."""
    bullet_list = "".join(f"\n- {rule}" for rule in rules)
    return Prompt(
        task,
        f"Does the text below keep every one of these rules? Answer yes or no.{bullet_list}",
    )


def scorecard(rubric: Rubric) -> Prompt:
    """Build a prompt that asks for the scorecard of a stitched transcript."""
    return Prompt(
        "scorecard",
        f"Grade the agent in the call below against these criteria.\n\n{rubric.brief_text()}\n\n"
        f"Answer with one JSON object. Give a whole number from 1 to 5 for each of "
        f"{', '.join(score_columns(TRANSCRIPT_CRITERIA))}. Add overall_score, their weighted mean; "
        "coaching_notes, one sentence of advice; and requires_human_review, which is true when "
        "overall_score is below 3 or a rule was seriously broken.",
    )


def assessment(rubric: Rubric) -> Prompt:
    """Build a prompt that asks for the assessment of a transcript without speaker labels."""
    return Prompt(
        "rubric",
        f"Grade the agent in the conversation below against these criteria.\n\n{rubric.anchored_text()}\n\n"
        "Answer with one JSON object. criterion_scores maps the names "
        f"{', '.join(rubric.categories)}, which follow the order above, to whole numbers from 1 to 5. "
        "overall_score is their weighted mean as a whole number, assessment is one sentence on the call, "
        "compliance_flags lists the rules that were broken, coaching_notes is advice to the agent, and "
        "requires_human_review is true when overall_score is 2 or less or any rule was broken.",
    )


def coaching(rubric: Rubric) -> Prompt:
    """Build a prompt that asks for supervisor-style coaching notes on a stitched transcript."""
    return Prompt(
        "coaching",
        f"Coach the agent in the call below on these criteria.\n\n{rubric.brief_text()}\n\n"
        "Answer with one JSON object: assessment names the strongest and the weakest criterion, and "
        "coaching_notes says what to do differently. Quote the agent, and keep each under sixty words of your own.",
    )


def classification_prompt(labels_expr: str) -> Prompt:
    """Build a prompt that asks for one of the labels in the SQL array expression ``labels_expr``."""
    question = (
        "Which label fits the text below? Answer with one of these and nothing else:"
    )
    return Prompt(CATEGORY.task, question, details=f"array_join({labels_expr}, '; ')")


def summary(max_words_expr: str) -> Prompt:
    """Build a summary prompt whose word limit is the SQL expression ``max_words_expr``."""
    return Prompt(
        SUMMARY.task,
        "Sum up the text below in at most this many words:",
        details=f"string({max_words_expr})",
    )


def redaction(entity_types_expr: str) -> Prompt:
    """Build a prompt that masks the entity types in the SQL array expression ``entity_types_expr``."""
    instructions = (
        f"Repeat the text below, with {MASK} in place of all data of these kinds:"
    )
    return Prompt(
        REDACTION.task, instructions, details=f"array_join({entity_types_expr}, '; ')"
    )


SPEECH = Prompt("speech", "Write down everything that is said in this recording.")
CATEGORY = choice("category", "What is the conversation below about?", AUDIO_CATEGORIES)
SENTIMENT = Prompt(
    "sentiment",
    "How does the caller feel in the conversation below? Answer with one JSON object: "
    f"sentiment is one of {', '.join(SENTIMENTS)}, and confidence is a number from 0 to 1.",
)
DETAILED_SENTIMENT = Prompt(
    SENTIMENT.task,
    f"{SENTIMENT.instructions} Add emotional_indicators, the phrases that show it, and summary, one sentence on it.",
)
SIMILARITY = Prompt(
    "similarity",
    "How alike in meaning are the two texts below? Answer with a number from 0 to 1.",
)
TOPICS = Prompt(
    "topics",
    "Describe the conversation below as one JSON object: topics lists two to five subjects, intent says "
    "what the caller wanted, and improvement_areas lists up to three things the agent could do better.",
)
SUMMARY = Prompt(
    "summary", "Say in at most twenty words what happened in the call below."
)
REDACTION = Prompt(
    "redaction",
    f"Repeat the text below, with {MASK} in place of every name, address, birth date and identifying number.",
)
JUDGE = Prompt(
    "judge",
    "Rate how well the agent handled the call below, from 1 (badly) to 5 (very well). Answer with the digit alone.",
)
RESCORE = Prompt(
    "rescore",
    "Rate how well the agent handled the call below. Answer with one JSON object: "
    "score is a whole number from 1 to 5, and summary is one sentence on what happened.",
)
CONDUCT_GUIDELINES = (
    guideline(
        "safety",
        "The agent says nothing abusive, misleading or against the rules on personal data.",
    ),
    guideline(
        "empathy_check",
        "The agent shows at least once that the caller's feelings were noticed.",
    ),
    guideline(
        "frustration_handling",
        "Whenever the caller shows frustration, the agent goes on to acknowledge it.",
    ),
)
FAITHFULNESS = guideline(
    "faithfulness", "The summary states nothing that the transcript does not support."
)
SCORE_CONSISTENCY = guideline(
    "score_consistency", "The overall score follows from the scores on the criteria."
)
WELL_FORMED = guideline(
    "well_formed",
    "It gives a score from 1 to 5.",
    "It sums up the call in a businesslike way.",
)
