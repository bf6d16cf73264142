import random
import re

import pytest

from convoqa.llm import queries
from convoqa.llm.documents import read_labels
from convoqa.llm.quality_rules import QualityRule, apply_quality_rules
from tests.building import values
from tests.llm import brute_force
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    generate_overlapping_texts,
)


def test_counts_match_brute_force_despite_ngram_hash_collisions(spark):
    distinct_words = " ".join(map(str, range(300_000)))
    texts = generate_overlapping_texts(1) | {
        -10: distinct_words,
        -11: generate_text(random.Random(1), 20_000),
        -12: "a a a a",
        -13: "#*$%&|<>!",
    }
    for doc_id, row in index_by_doc_id(
        apply_quality_rules(documents(spark, texts))
    ).items():
        assert brute_force.text_counts(texts[doc_id]).items() <= row.asDict().items()


def test_bounds_are_inclusive_and_all_failed_rules_are_reported(spark):
    rules = [
        QualityRule("n_words", 2, 3),
        QualityRule("stop_word_share", least=0.5),
        QualityRule("dup_line_share", most=0.5),
    ]
    texts = {
        1: "Och hund",
        2: "och\noch",
        3: "och\noch\noch",
        4: "en två tre fyra",
        5: None,
    }
    result_df = apply_quality_rules(documents(spark, texts), rules, stop_words=["och"])
    assert values(result_df, "doc_id", "kept", "failed_rules") == [
        (1, True, []),
        (2, True, []),
        (3, False, ["dup_line_share"]),
        (4, False, ["n_words", "stop_word_share"]),
        (5, False, ["n_words", "stop_word_share"]),
    ]


def test_unknown_measure_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown measure"):
        apply_quality_rules(documents(spark, {}), [QualityRule("beauty", least=1)])


def test_default_rules_drop_low_quality_and_keep_long_enough_high_quality_documents(
    spark, sample_dir
):
    result_df = queries.quality_rules(spark, sample_dir)
    assert set(
        values(
            result_df,
            "base_failed = (n_words < 50 OR 100 * n_repeat_words > 50 * n_words)",
        )
    ) == {True}
    labelled_df = result_df.join(read_labels(spark, sample_dir), "doc_id")
    assert values(labelled_df.where("quality = 0"), "avg(int(kept))")[0] < 0.05
    assert (
        values(labelled_df.where("quality = 1 AND NOT base_failed"), "avg(int(kept))")[
            0
        ]
        > 0.99
    )


def test_plan_has_no_shuffle_or_python_udf_and_splits_text_once(
    spark, corpus_dir, plan
):
    query_plan = plan(queries.quality_rules(spark, corpus_dir))
    assert not re.search("Exchange|Python|Arrow|Pandas", query_plan)
    assert query_plan.count(r"\S+") == 1
