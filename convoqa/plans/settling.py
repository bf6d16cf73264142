"""Apply supervisor review decisions to the scored calls and the review queue."""

from pyspark.sql import DataFrame

from convoqa.operators import agreement
from convoqa.operators.relational import filter_by_keys
from convoqa.plans.calibration import route_reviews
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import FINAL_SCORES, REVIEW_DECISIONS

CORRECTIONS_VIEW = "score_corrections"


def settle_reviews(
    namespace: Namespace, judged_calls: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Confirm or correct each reviewed score, remove its call from the review queue, and return the final scores.

    Decisions accumulate in an audit trail and the latest one per call takes precedence, so out-of-order
    and duplicate reviews are safe. Also creates a SQL view showing who corrected which score, and when.
    """
    valid_decisions = agreement.valid_reviews(reviews).select(*REVIEW_DECISIONS.columns)
    audit_trail = namespace.read(REVIEW_DECISIONS).union(
        filter_by_keys(valid_decisions, judged_calls.select("interaction_id"))
    )
    namespace.overwrite(REVIEW_DECISIONS, audit_trail.distinct())
    namespace.overwrite(
        FINAL_SCORES,
        agreement.final_scores(judged_calls, namespace.read(REVIEW_DECISIONS)),
    )
    route_reviews(namespace, judged_calls)
    namespace.create_view(
        CORRECTIONS_VIEW,
        f"""SELECT DISTINCT interaction_id, overall_qa_score, final_score, review_id, reviewer_id, reviewed_at
        FROM {namespace.sql_name(FINAL_SCORES)} JOIN {namespace.sql_name(REVIEW_DECISIONS)}
        USING (interaction_id, review_id) WHERE review_state = 'corrected'""",
    )
    return namespace.read(FINAL_SCORES)
