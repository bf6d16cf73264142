"""Rubric model: the weighted criteria that a pipeline scores its calls against."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame

from convoqa.functions.numbers import weighted_mean
from convoqa.operators.relational import collect_at_most

# The full rubric is embedded in every prompt, so a larger one would be unusable.
MAX_CRITERIA = 1000


@dataclass(frozen=True)
class Criterion:
    """An expected behaviour, with descriptions of the scores 1, 3 and 5."""

    category: str
    weight: float
    behaviour: str = ""
    poor: str = ""
    fair: str = ""
    excellent: str = ""

    @property
    def weight_text(self) -> str:
        return str(Decimal(repr(self.weight)).quantize(Decimal("0.01"), ROUND_HALF_UP))


@dataclass(frozen=True)
class Rubric:
    criteria: tuple[Criterion, ...]

    @classmethod
    def load(cls, rubrics: DataFrame, rubric_set: str) -> "Rubric":
        """Load the criteria of one rubric set from the ``qa_rubric`` table, ordered by ID."""
        text_exprs = [
            f"coalesce({name}, '')"
            for name in ("criterion", "score_1_desc", "score_3_desc", "score_5_desc")
        ]
        criteria_df = rubrics.filter(rubrics.rubric_set == rubric_set).selectExpr(
            "rubric_id", "category", "weight", *text_exprs
        )
        rows = collect_at_most(criteria_df, MAX_CRITERIA)
        if rows is None:
            raise ValueError(
                f"The rubric {rubric_set!r} has more than {MAX_CRITERIA} criteria."
            )
        return cls(tuple(Criterion(*row[1:]) for row in sorted(rows)))

    @property
    def categories(self) -> list[str]:
        return list(dict.fromkeys(criterion.category for criterion in self.criteria))

    def brief_text(self) -> str:
        """Format each criterion as one line with its name, weight and expected behaviour."""
        return "\n".join(
            f"- {c.category} (weight {c.weight_text}): {c.behaviour}"
            for c in self.criteria
        )

    def anchored_text(self) -> str:
        """Format each criterion as a block describing the scores 1, 3 and 5."""
        return "\n\n".join(
            f"Criterion: {c.behaviour} (Weight: {c.weight_text})\n"
            f"Score 1: {c.poor}\nScore 3: {c.fair}\nScore 5: {c.excellent}"
            for c in self.criteria
        )

    def weighted_score(self, scores: Mapping[str, str]) -> str:
        """Build SQL for the weighted mean of the non-null ``scores``, which are expressions keyed by category."""
        return weighted_mean(
            (scores[c.category], c.weight)
            for c in self.criteria
            if c.category in scores
        )
