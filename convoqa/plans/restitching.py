"""Incrementally update stitched transcripts as new deliveries of lines arrive."""

from pyspark.sql import DataFrame

from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.functions.times import export_day
from convoqa.operators.relational import filter_by_keys, skew_join
from convoqa.operators.stitching import repartition_lines, stitch_transcripts
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import DELIVERED_LINES, STITCHED_CALLS

# The start time is part of a call's key, so all of its lines share one date, including late-arriving ones.
_CALL_DATE = f"{export_day('transcript_start_time')} AS call_date"


def apply_delivery(namespace: Namespace, lines: DataFrame, delivery: str) -> None:
    """Store a delivery's lines, then re-stitch and upsert the affected calls.

    Only the call dates present in the delivery are read and rewritten. Lines are partitioned by month
    and ``delivery`` and sorted by date, so reapplying a delivery is idempotent.
    """
    dated_lines = repartition_lines(lines).selectExpr("*", _CALL_DATE)
    delivery_lines = dated_lines.selectExpr(
        "*", "left(call_date, 7) AS call_month", f"{literal(delivery)} AS delivery"
    )
    namespace.overwrite_partitions(
        DELIVERED_LINES,
        delivery_lines.sortWithinPartitions("call_month", "delivery", "call_date"),
    )

    stored_lines = namespace.read(DELIVERED_LINES)
    affected_keys = stored_lines.filter(f"delivery = {literal(delivery)}").select(
        "call_date", "interaction_id"
    )
    dates = affected_keys.selectExpr("collect_set(call_date)").first()[0]
    if not dates:
        return
    date_filter = f"call_date IN ({string_literals(dates)})"
    month_filter = f"call_month IN ({string_literals({date[:7] for date in dates})})"
    restitched = stitch_transcripts(
        filter_by_keys(
            stored_lines.filter(month_filter).filter(date_filter), affected_keys
        )
    )
    unchanged = filter_by_keys(
        namespace.read(STITCHED_CALLS).filter(date_filter), affected_keys, "left_anti"
    )
    upserted = unchanged.unionByName(restitched.selectExpr("*", _CALL_DATE))
    namespace.replace_partitions(
        STITCHED_CALLS, upserted.hint("rebalance", "call_date")
    )


def stitched_calls(namespace: Namespace) -> DataFrame:
    """Return the stored transcripts, equivalent to running ``stitch_transcripts`` on all lines delivered so far."""
    return namespace.read(STITCHED_CALLS).drop("call_date")


def get_delivery_changes(namespace: Namespace, delivery: str) -> DataFrame:
    """Return the stored transcripts with a ``change_kind`` showing how the latest delivery affected each."""
    in_delivery = f"delivery = {literal(delivery)}"
    kind_expr = f"CASE WHEN every({in_delivery}) THEN 'inserted' WHEN any({in_delivery}) THEN 'updated' ELSE 'unchanged' END"
    change_kinds = (
        namespace.read(DELIVERED_LINES)
        .groupBy("interaction_id")
        .agg(*aliased_columns(change_kind=kind_expr))
    )
    return skew_join(stitched_calls(namespace), change_kinds, "interaction_id")
