"""Tests for the corpus pipeline, validating each stage's output against that stage's input."""

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from convoqa.llm.queries import PACKING_TOKENIZER
from tests.building import values
from tests.llm import brute_force
from tests.llm.corpora import index_by_doc_id, documents, read_texts
from tests.llm.token_ids import encode_token_ids


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    output_dir = packed_df.inputFiles()[0].rsplit("/", 2)[0]
    stage_outputs = [
        index_by_doc_id(spark.read.parquet(f"{output_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, line_deduped, doc_deduped, passage_deduped = (
        {doc_id: row.text for doc_id, row in rows.items()} for rows in stage_outputs
    )
    source_texts = read_texts(corpus_dir)

    assert filtered.items() < source_texts.items() and len(filtered) > 0.7 * len(
        source_texts
    )
    assert all(
        row.n_chars == len(row.text) for rows in stage_outputs for row in rows.values()
    )

    duplicate_lines = brute_force.repeated_lines(filtered, 3)
    expected_lines = {
        doc_id: brute_force.without(text.split("\n"), duplicate_lines[doc_id])
        for doc_id, text in filtered.items()
    }
    expected_texts = {
        doc_id: "\n".join(lines) for doc_id, lines in expected_lines.items()
    }
    assert line_deduped == {
        doc_id: text
        for doc_id, text in expected_texts.items()
        if len(brute_force.split_words(text)) >= 50
    }

    groups = brute_force.jaccard_groups(line_deduped)
    assert doc_deduped == {
        first_id: line_deduped[first_id] for _, first_id in groups.values()
    }

    duplicate_words = brute_force.repeated_words(doc_deduped, 20)
    expected_words = {
        doc_id: brute_force.without(
            brute_force.split_words(text), duplicate_words[doc_id]
        )
        for doc_id, text in doc_deduped.items()
    }
    actual_words = {
        doc_id: brute_force.split_words(text)
        for doc_id, text in passage_deduped.items()
    }
    assert actual_words == {
        doc_id: words for doc_id, words in expected_words.items() if len(words) >= 50
    }

    token_counts = {
        doc_id: len(encode_token_ids(text, PACKING_TOKENIZER))
        for doc_id, text in passage_deduped.items()
    }
    assert dict(values(packed_df.groupBy("doc_id").sum("length"))) == token_counts


def test_long_text_is_not_truncated_and_copy_of_its_suffix_is_removed(spark):
    long_text = "\n".join(
        f"The word{i} and the term{i} of line{i} stand alone." for i in range(20_000)
    )
    docs = documents(spark, {1: long_text, 2: long_text[-700:].replace("\n", " ")})
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused").checkpoint()
    assert values(docs.groupBy("doc_id").sum("length")) == [
        (1, len(encode_token_ids(long_text, PACKING_TOKENIZER)))
    ]


def test_non_english_text_passes_quality_filter_with_custom_stop_words(
    spark, configure
):
    docs = documents(
        spark, {1: " ".join(f"слово{number} и дело{number}." for number in range(40))}
    )
    assert corpus_pipeline.filter_by_quality_rules(spark, docs, "unused").isEmpty()
    configure({corpus_pipeline.STOP_WORDS_CONF_KEY: "и в не на"})
    assert corpus_pipeline.filter_by_quality_rules(spark, docs, "unused").count() == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resume_skips_completed_stages_and_ignores_partial_output(
    spark, tmp_path, monkeypatch
):
    def fail_if_rerun(spark, docs, stage_dir):
        pytest.fail("A finished stage ran again.")

    def uppercase_text(spark, docs, stage_dir):
        return docs.selectExpr("doc_id", "upper(text) AS text")

    data_dir = str(tmp_path)
    output_dir = tmp_path / "output"
    documents(spark, {1: "raw"}).write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, {1: "cleaned"}).write.parquet(f"{output_dir}/first")
    # Simulate a stage that failed mid-commit by writing its output without a _SUCCESS marker.
    partial_writer = documents(spark, {2: "half"}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    partial_writer.parquet(f"{output_dir}/second")

    for second_stage in (uppercase_text, fail_if_rerun):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", fail_if_rerun), ("second", second_stage)],
        )
        assert values(
            corpus_pipeline.run(spark, data_dir, str(output_dir), resume=True)
        ) == [(1, "CLEANED")]
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "first",
        "second",
        "second-2",
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", uppercase_text)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
