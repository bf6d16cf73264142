"""From raw documents to packed training sequences: filter, deduplicate three ways, tokenize and pack.

Each stage takes a session, the previous stage's documents and the data folder. All but the last
preserve the input columns, regardless of their names or nulls, and keep ``n_chars`` in sync with
the text. A stage that reduces a document to a fragment drops it. Long texts are not truncated, and
empty input produces empty output. Ties on id are broken by the text's hash, and null ids sort
last.
"""

import argparse
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from convoqa.llm.documents import wrap_documents, read_documents, unwrap_documents
from convoqa.llm.jaccard_join import drop_near_duplicates
from convoqa.llm.line_dedup import remove_repeated_lines
from convoqa.llm.quality_rules import STOP_WORDS, apply_quality_rules
from convoqa.llm.queries import packed_pieces
from convoqa.llm.substring_dedup import remove_repeated_passages
from convoqa.session import build_session, new_scratch_path
from convoqa.sources.storage import glob_paths

# A document left with fewer words after deduplication is a fragment, which the quality rules would have rejected.
MIN_REMAINING_WORDS = 50

# Spark config key for the whitespace-separated stop words of the corpus's languages.
STOP_WORDS_CONF_KEY = "spark.convoqa.stopWords"


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """The documents that pass all quality rules. Null and empty texts fail; repeated rows pass or fail together."""
    stop_words = spark.conf.get(STOP_WORDS_CONF_KEY, "").split() or STOP_WORDS
    flagged_docs = apply_quality_rules(_pack_extra_columns(docs), stop_words=stop_words)
    return unwrap_documents(
        flagged_docs.filter("kept").select("row", "text"), docs.columns
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line spans from the documents. Null texts and duplicate rows are kept."""
    return _rejoin_and_drop_fragments(
        remove_repeated_lines(_pack_extra_columns(docs)), docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Texts without words are kept, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 20 words or more from the documents. Null texts and duplicate rows are kept."""
    return _rejoin_and_drop_fragments(
        remove_repeated_passages(_pack_extra_columns(docs)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into pieces of 2,048-token sequences. A null or empty text yields only the end token."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("sequence_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, and return the last stage's output.

    Each stage writes to its own subfolder of ``output``, which the next stage reads. ``output`` defaults
    to a new folder in the shared scratch directory. With ``resume``, stages already completed there by an
    earlier run on the same documents are skipped.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = (
            _resolve_output_path(spark, f"{output_dir}/{name}")
            if resume
            else f"{output_dir}/{name}"
        )
        if not (resume and glob_paths(spark, stage_path)):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def _resolve_output_path(spark: SparkSession, table: str) -> str:
    """Return the first of ``table``, ``table-2``, ``table-3``, ... that has a ``_SUCCESS`` marker or does not exist."""
    path, attempt = table, 1
    while glob_paths(spark, path) and not glob_paths(spark, f"{path}/_SUCCESS"):
        attempt += 1
        path = f"{table}-{attempt}"
    return path


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest the other columns in a struct so operators cannot overwrite them."""
    return wrap_documents(docs).select("row.doc_id", "text", "row")


def _rejoin_and_drop_fragments(deduplicated: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` on the ``deduplicated`` texts, drop fragments, and update ``n_chars``."""
    is_not_fragment = (col("n_removed") == 0) | col("text").rlike(
        rf"\A(?:\s*+\S++){{{MIN_REMAINING_WORDS}}}"
    )
    remaining = unwrap_documents(
        deduplicated.filter(is_not_fragment).select("row", "text"), docs.columns
    )
    if "n_chars" not in docs.columns:
        return remaining
    return remaining.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the stages' tables")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on from the last stage finished in that folder",
    )
    parser.add_argument(
        "--stop-words",
        type=Path,
        help="text file of stop words, for other languages than the default",
    )
    args = parser.parse_args()
    spark = build_session()
    if args.stop_words:
        spark.conf.set(STOP_WORDS_CONF_KEY, args.stop_words.read_text("utf-8"))
    run(spark, args.data, args.output, args.resume)


if __name__ == "__main__":
    main()
