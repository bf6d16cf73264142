"""Load the phone system's exports and validate their transcript lines."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from convoqa.functions.expressions import literal
from convoqa.operators.profiles import profile_raw_tables
from convoqa.operators.validation import LINE_RULES, check_utterances
from convoqa.session import run_concurrently
from convoqa.sources.exports import read_export
from convoqa.sources.namespace import StagedVersion, Namespace
from convoqa.sources.tables import VALIDATED_LINES, INTERACTIONS, LINES, Table

log = logging.getLogger(__name__)

# Columns that stitching requires from each export. The first is the ID column.
_REQUIRED_COLUMNS = {
    LINES: ("interaction_id", "line_num", "participant_type", "transcribed_text"),
    INTERACTIONS: ("conversation_id", "users", "queue", "duration"),
}


class ExportSchemaError(Exception):
    """Raised when a field required for stitching is missing from every row of a non-empty export."""


def load_raw_exports(
    namespace: Namespace, lines_folder: str, interactions_folder: str
) -> DataFrame:
    """Overwrite both raw tables with the JSON Lines exports in the given folders, and return their profile.

    Raises ``ExportSchemaError``, leaving both tables unchanged, if either export lacks a required field.
    """
    exports = {LINES: lines_folder, INTERACTIONS: interactions_folder}
    for staged in run_concurrently(
        namespace.spark,
        [
            partial(_stage_validated_export, namespace, *item)
            for item in exports.items()
        ],
    ):
        namespace.publish(staged)
    return profile_raw_tables(namespace.read(LINES), namespace.read(INTERACTIONS))


def _stage_validated_export(
    namespace: Namespace, table: Table, folder: str
) -> StagedVersion:
    required_cols = _REQUIRED_COLUMNS[table]
    export = read_export(namespace.spark, folder, table)
    staged = namespace.draft(
        table,
        export,
        rows="count(*)",
        **{name: f"count({name})" for name in required_cols},
    )
    counts = staged.measures
    if all_null_cols := [
        name for name in required_cols if counts["rows"] and not counts[name]
    ]:
        presence_exprs = (
            f"any(array_contains(json_object_keys(value), '{name}')) AS {name}"
            for name in all_null_cols
        )
        is_present = (
            namespace.spark.read.text(folder).selectExpr(*presence_exprs).first()
        )
        if missing_cols := [name for name in all_null_cols if not is_present[name]]:
            raise ExportSchemaError(
                f"The export for {table.name} has no values for: {', '.join(missing_cols)}."
            )
        log.warning(
            "In the export for %s, these are null throughout: %s.",
            table.name,
            ", ".join(all_null_cols),
        )
    null_id_count = counts["rows"] - counts[required_cols[0]]
    log.info(
        "Read %d rows for %s; %d have no id.", counts["rows"], table.name, null_id_count
    )
    return staged


def validate_utterances(
    namespace: Namespace, lines: DataFrame, interactions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and rejected, store both in a single pass, and return the two DataFrames.

    Raises ``RuntimeError`` if the stored row counts do not reconcile with the input.
    """
    outcome_expr = "IF(reason IS NULL, 'valid', 'rejected') AS outcome"
    checked_df = check_utterances(lines, interactions).selectExpr("*", outcome_expr)
    rule_metrics = {rule: f"count_if(reason = {literal(rule)})" for rule in LINE_RULES}
    counts = namespace.overwrite(
        VALIDATED_LINES, checked_df, valid="count_if(reason IS NULL)", **rule_metrics
    )
    log.info("Checked lines: %s.", counts)
    input_count = lines.count()
    if sum(counts.values()) != input_count:
        raise RuntimeError(
            f"Received {input_count} lines but stored {sum(counts.values())}."
        )
    stored_df = namespace.read(VALIDATED_LINES)
    valid_df = stored_df.filter("outcome = 'valid'")
    rejected_df = stored_df.filter("outcome = 'rejected'")
    return valid_df.drop("outcome", "reason"), rejected_df.drop("outcome")
