"""Test every operator and stage on nulls, duplicate rows and ids, empty tables, and conflicting or unusual column names."""

import random

import pytest
from pyspark.sql.functions import array, col, create_map, lit, timestamp_seconds, when

import corpus_pipeline
from convoqa.llm import queries
from convoqa.llm.fingerprints import build_lexicon, with_fingerprints
from convoqa.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from convoqa.llm.jaccard_links import count_links, find_near_duplicate_links
from convoqa.llm.line_dedup import remove_repeated_lines
from convoqa.llm.merge_dropout import encode_pieces
from convoqa.llm.quality_classifier import (
    TrainingConfig,
    train_quality_model,
    with_quality_scores,
)
from convoqa.llm.quality_rules import apply_quality_rules
from convoqa.llm.substring_dedup import remove_repeated_passages
from convoqa.llm.suffix_dedup import remove_repeated_bytes
from convoqa.llm.token_files import read_token_files, write_token_files
from convoqa.llm.tokenizing import resolve_tokenizer_path
from convoqa.session import new_scratch_path
from tests.building import values
from tests.llm.corpora import documents, generate_text

TWICE, TIED, COPIED = (
    "\n".join(generate_text(random.Random(f"{n} {line}"), 20) for line in range(4))
    for n in range(3)
)
ROWS = [
    (1, TWICE),
    (1, TWICE),
    (2, f"{TIED}\nx"),
    (2, f"{TIED}\ny"),
    (3, COPIED),
    (None, COPIED),
    (4, None),
    (5, ""),
]

_INTERNAL_NAMES = "id variant row key start node runs lines spans originals label turn shard prompt digest _text _words"
EDGE_CASE_COLUMNS = [*_INTERNAL_NAMES.split(), "a.b", "back`tick"]
RESULT_COLUMNS = [
    "n_words",
    "N_REMOVED",
    "kept",
    "score",
    "fingerprint",
    "piece_ids",
    "component_id",
    "length",
]


def scored(docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality", "'clash' AS text")
    return with_quality_scores(
        docs, train_quality_model(docs, labels, TrainingConfig(epochs=1))
    )


def stored_as_tokens(docs):
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, resolve_tokenizer_path(queries.STORAGE_TOKENIZER), output_dir
    )
    return read_token_files(docs.sparkSession, output_dir)


# Each case is (operator, SQL expression over its output, expected values ordered by doc_id with nulls first).
CASES = {
    "suffix dedup": (
        remove_repeated_bytes,
        "int(n_removed > 0)",
        [1, 0, 0, 1, 1, 1, 0, 0],
    ),
    "substring dedup": (
        remove_repeated_passages,
        "n_removed",
        [80, 0, 0, 0, 80, 0, 0, 0],
    ),
    "line dedup": (remove_repeated_lines, "n_removed", [4, 0, 0, 0, 4, 0, 0, 0]),
    "quality rules": (apply_quality_rules, "n_words", [80, 80, 80, 81, 81, 80, 0, 0]),
    "jaccard join": (near_duplicate_groups, "component_id", [3, 1, 1, 2, 2, 3, 4, 5]),
    "counting links": (count_links, "n_links", [1, 0, 0, 1, 1, 1, 0, 0]),
    "representatives": (
        lambda docs: find_near_duplicate_links(docs).members,
        "representative_id",
        [3, 1, 1, 2, 2, 3, 4, 5],
    ),
    "dropping near duplicates": (drop_near_duplicates, "doc_id", [1, 2, 3, 4, 5]),
    "fingerprints": (
        lambda docs: with_fingerprints(docs, build_lexicon(docs)),
        "min(doc_id) OVER (PARTITION BY fingerprint)",
        [3, 1, 1, 2, 2, 3, 4, 4],
    ),
    "quality classifier": (
        scored,
        "min(doc_id) OVER (PARTITION BY score)",
        [3, 1, 1, 2, 2, 3, 4, 4],
    ),
    "merge dropout": (
        lambda docs: encode_pieces(
            docs, resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)
        ),
        "count(*) OVER (PARTITION BY piece_ids)",
        [1, 2, 2, 1, 1, 1, 2, 2],
    ),
    "token files": (
        stored_as_tokens,
        "rank() OVER (ORDER BY start)",
        [8, 1, 2, 3, 4, 5, 6, 7],
    ),
    "packing": (queries.packed_pieces, "int(length > 1)", [1, 1, 1, 1, 1, 1, 0, 0]),
}


@pytest.fixture(scope="module")
def awkward(spark):
    extra_cols = [
        when(col("doc_id") > 1, "theirs").alias(name)
        for name in EDGE_CASE_COLUMNS + RESULT_COLUMNS
    ]
    nested_col = create_map(lit("seen"), array(timestamp_seconds(lit(0)))).alias(
        "nested"
    )
    return documents(spark, ROWS).select(
        *extra_cols,
        "doc_id",
        nested_col,
        "text",
        lit(None).cast("long").alias("n_chars"),
    )


@pytest.mark.parametrize(
    ("operator", "expression", "expected"), CASES.values(), ids=CASES
)
def test_operator_handles_edge_case_rows_and_extra_columns(
    awkward, operator, expression, expected
):
    result = operator(awkward).checkpoint()
    assert [value for _, value in values(result, "doc_id", expression)] == expected
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    if "nested" in result.columns:
        row = result.filter("doc_id = 3").first()
        assert {row[name] for name in EDGE_CASE_COLUMNS} == {"theirs"} and len(
            row.nested["seen"]
        ) == 1


@pytest.mark.parametrize("operator", [case[0] for case in CASES.values()], ids=CASES)
def test_empty_input_returns_empty_output(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [case[0] for case in CASES.values()], ids=CASES)
def test_rows_are_preserved_when_all_texts_are_null_or_empty(spark, operator):
    assert sorted(
        row.doc_id for row in operator(documents(spark, {1: None, 2: ""})).collect()
    ) == [1, 2]


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.filter_by_quality_rules, [None, 1, 1, 2, 2, 3]),
        (corpus_pipeline.deduplicate_lines, [1, 1, 2, 3, 4, 5]),
        (corpus_pipeline.deduplicate_documents, [1, 2, 3, 4, 5]),
        (corpus_pipeline.deduplicate_passages, [1, 1, 2, 3, 4, 5]),
    ],
)
def test_stage_preserves_input_schema(spark, awkward, stage, expected):
    result = stage(spark, awkward, "unused").checkpoint()
    assert result.dtypes == awkward.dtypes
    assert values(result, "doc_id") == expected
    assert {
        result.filter("doc_id = 2").first()[name]
        for name in EDGE_CASE_COLUMNS + RESULT_COLUMNS
    } == {"theirs"}
