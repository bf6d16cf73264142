"""Line deduplication by overlapping windows of consecutive lines, in built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from convoqa.functions.expressions import let, literal, record
from convoqa.llm.documents import (
    IDENTITY_COLUMNS,
    WHITESPACE,
    wrap_documents,
    unwrap_documents,
)
from convoqa.operators.relational import skew_join


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` without the lines of any ``window`` consecutive lines that already occurred in that order.

    Earlier means a smaller ``doc_id``, or further up in the same text. Windows are judged on the
    input. Lines are compared without the white space around them, by a 128-bit hash. Blank lines
    are no part of a window, and go only from between two removed lines. Adds ``n_lines``,
    ``n_removed`` and ``removed_spans``, as line numbers from 0 with the end excluded.

    Null and empty texts, and those shorter than a window, are unchanged; long ones are read whole.
    Repeated rows are one document and get the same result. Ties on ``doc_id`` are broken by the
    text's hash, and a null id comes last. An empty table stays empty. Other columns are kept, null
    or not, unless a result has the same name.
    """
    if window < 1:
        raise ValueError("A window holds at least one line.")
    rows = wrap_documents(docs)
    # Finding each window's first place is a plain aggregation, so that no join has a common window for its key.
    originals = (
        rows.selectExpr(
            *IDENTITY_COLUMNS,
            f"inline({_let_line_windows(window, _window_hashes(window))})",
        )
        .groupBy("high", "low")
        .agg(F.min(struct(*IDENTITY_COLUMNS, "start")).alias("first"))
        .select("first.*")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_list("start").alias("originals"))
    )
    cut = (
        f"inline(array({_let_line_windows(window, _remove_duplicate_windows(window))}))"
    )
    return unwrap_documents(
        skew_join(rows, originals, IDENTITY_COLUMNS, "left").selectExpr("row", cut),
        docs.columns,
    )


def _let_line_windows(window: int, body: str) -> str:
    """``body`` given all ``lines``, the numbers of the ``solid`` ones, and the windows' ``starts`` among those."""
    solid = (
        f"filter(sequence(0, size(lines) - 1), at -> lines[at] RLIKE {literal(r'\S')})"
    )
    starts = (
        f"filter(sequence(0, size(solid)), start -> start + {window} <= size(solid))"
    )
    return let(
        "lines",
        "split(coalesce(text, ''), '\\n')",
        let("solid", solid, let("starts", starts, body)),
    )


def _window_hashes(window: int) -> str:
    lines = f"slice(trimmed, start + 1, {window})"
    hashes = record(
        start="start", high=f"xxhash64(1, {lines})", low=f"xxhash64(2, {lines})"
    )
    trimmed = f"transform(solid, at -> btrim(lines[at], {literal(WHITESPACE)}))"
    return let("trimmed", trimmed, f"transform(starts, start -> {hashes})")


def _remove_duplicate_windows(window: int) -> str:
    """Merges the windows that are not ``originals`` into spans, wherever they overlap or touch, and cuts those out."""
    opening = f"filter(later, (start, k) -> coalesce(start - get(later, k - 1) > {window}, true))"
    closing = f"filter(later, (start, k) -> coalesce(get(later, k + 1) - start > {window}, true))"
    span = record(start="solid[first]", end=f"solid[last + {window - 1}] + 1")
    kept = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    result = record(
        text=f"if(size(spans) = 0, text, array_join({kept}, '\\n'))",
        n_lines="bigint(if(text <> '', size(lines), 0))",
        n_removed="bigint(size(removed))",
        removed_spans="spans",
    )
    result = let(
        "removed",
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))",
        result,
    )
    result = let(
        "spans", f"zip_with({opening}, {closing}, (first, last) -> {span})", result
    )
    return let("later", "array_except(starts, coalesce(originals, array()))", result)
