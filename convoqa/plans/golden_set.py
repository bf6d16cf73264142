"""Maintain the golden set: supervisor reviews used as ground truth for model evaluation."""

from pyspark.sql import DataFrame

from convoqa.functions.expressions import literal
from convoqa.operators.agreement import REVIEW_RECENCY_ORDER, approved_reviews
from convoqa.operators.relational import latest_per_key
from convoqa.sources.exports import read_review_upload
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import GOLDEN_SET, REVIEW_AUDIT_TRAIL


def merge_corrections(
    namespace: Namespace, upload_path: str, delivery: str
) -> DataFrame:
    """Add a CSV upload of reviews to the audit trail, upsert the approved ones, and return the golden set.

    The latest review per call is kept regardless of upload order. Each upload overwrites its own
    ``delivery`` partition of the audit trail, so the merge is idempotent.
    """
    reviews = read_review_upload(namespace.spark, upload_path)
    namespace.overwrite_partitions(
        REVIEW_AUDIT_TRAIL, reviews.selectExpr("*", f"{literal(delivery)} AS delivery")
    )
    approved = approved_reviews(
        namespace.read(REVIEW_AUDIT_TRAIL).filter(f"delivery = {literal(delivery)}")
    )
    candidates = namespace.read(GOLDEN_SET).unionByName(approved)
    namespace.overwrite(
        GOLDEN_SET, latest_per_key(candidates, ["interaction_id"], REVIEW_RECENCY_ORDER)
    )
    return namespace.read(GOLDEN_SET)
