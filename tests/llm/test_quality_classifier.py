import math
import random
import re
from collections import Counter

import pytest

from convoqa.llm import queries
from convoqa.llm.documents import read_documents, read_labels
from convoqa.llm.quality_classifier import (
    TrainingConfig,
    train_quality_model,
    with_quality_scores,
)
from tests.building import values
from tests.llm.brute_force import (
    GOLDEN_RATIO_64,
    scrambled,
    windows,
    word_code,
    split_words,
)
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    generate_text,
    generate_overlapping_texts,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifies_held_out_documents_of_both_classes(spark, sample_dir):
    scored_df = queries.quality_classifier(spark, sample_dir)
    held_out_df = scored_df.filter("held_out").join(
        read_labels(spark, sample_dir), "doc_id"
    )
    (_, false_positive_rate), (_, true_positive_rate) = values(
        held_out_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.1 and true_positive_rate > 0.95


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    read_documents(spark, corpus_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label_expr = (
        f"IF({queries.HOLDOUT_PREDICATE}, 1 - quality, quality) AS quality"
    )
    read_labels(spark, corpus_dir).selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(str(tmp_path / "labels.parquet"))
    original_scores, flipped_scores = (
        values(queries.quality_classifier(spark, data_dir))
        for data_dir in (corpus_dir, str(tmp_path))
    )
    assert original_scores == flipped_scores


def test_sharded_training_learns_word_order_with_sparse_weights(spark):
    rng = random.Random(1)
    texts = {
        n: f"{generate_text(rng, 6)} {('bites dog', 'dog bites')[n % 2]} {generate_text(rng, 2)}"
        for n in range(700)
    }
    docs = documents(spark, texts)
    model = train_quality_model(
        docs,
        make_labels_df(spark, [(n, n % 2) for n in range(600)]),
        TrainingConfig(shard_examples=200),
    )
    held_out_df = with_quality_scores(docs.filter("doc_id >= 600"), model)
    assert values(held_out_df, "avg(int(round(score) = doc_id % 2))")[0] > 0.95
    assert 0 < (model.weights != 0).mean() < 0.01


def test_training_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [(1, "contested"), (2, "unlabelled"), (3, "off the scale"), (None, "no id")],
    )
    model = train_quality_model(
        docs,
        make_labels_df(spark, [(1, 0), (1, 1), (2, None), (3, 2), (None, 1), (9, 1)]),
    )
    assert values(with_quality_scores(docs, model), "score") == [0.5] * 4


def test_score_depends_only_on_full_document_text(spark):
    model = train_quality_model(
        documents(spark, {1: "good", 2: "bad"}), make_labels_df(spark, [(1, 1), (2, 0)])
    )
    long_text = "good " * 100_000
    rows_by_id = index_by_doc_id(
        with_quality_scores(
            documents(
                spark, {1: long_text, 2: long_text + "bad " * 100_000, 3: long_text}
            ),
            model,
        )
    )
    assert (
        rows_by_id[2].score < rows_by_id[1].score == pytest.approx(rows_by_id[3].score)
    )


def reference_features(text: str | None, num_features: int) -> dict[int, float]:
    char_classes = [
        r"[a-z]|[^\x00-\x7f]",
        "[A-Z]",
        "[0-9]",
        "[.,;:]",
        "[!?]",
        "[#*$%&|<>]",
        "[\"'()-]",
    ]
    words = tuple(split_words(text))
    counts = Counter()
    features = {0: 1.0}
    word_shapes = [
        1
        + sum(
            2**bit
            for bit, pattern in enumerate(char_classes)
            if re.search(pattern, word)
        )
        for word in words
    ]
    for n in (1, 2):
        features[n] = (len(windows(words, n)) - len(set(windows(words, n)))) / max(
            len(words), 1
        )
        for ngram in windows([word_code(word.encode()) for word in words], n) + windows(
            word_shapes, n
        ):
            ngram_hash = scrambled(
                sum(
                    code * GOLDEN_RATIO_64**power for power, code in enumerate(ngram, 1)
                )
            )
            counts[3 + ((ngram_hash >> 32) * (num_features - 3) >> 32)] += 1
    return features | {
        feature: math.sqrt(count / len(words)) for feature, count in counts.items()
    }


def test_scores_match_reference_ftrl_implementation(spark):
    config = TrainingConfig(epochs=2, feature_bits=10)
    docs = documents(spark, generate_overlapping_texts(6, 50))
    z, n = Counter(), Counter()

    def compute_weight(feature):
        denominator = (config.beta + math.sqrt(n[feature])) / config.alpha + config.l2
        return (
            0
            if abs(z[feature]) <= config.l1
            else (math.copysign(config.l1, z[feature]) - z[feature]) / denominator
        )

    def predict(features):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(feature) * value
                    for feature, value in features.items()
                )
            )
        )

    ordered_examples = [
        (doc_id, reference_features(text, 2**10))
        for _, doc_id, text in values(docs, "xxhash64(doc_id, 1)", "*")
    ]
    for doc_id, features in ordered_examples * config.epochs:
        error = predict(features) - doc_id % 2
        for feature, value in features.items():
            sigma = (
                math.sqrt(n[feature] + (error * value) ** 2) - math.sqrt(n[feature])
            ) / config.alpha
            z[feature] += error * value - sigma * compute_weight(feature)
            n[feature] += (error * value) ** 2

    model = train_quality_model(
        docs, docs.selectExpr("doc_id", "int(pmod(doc_id, 2)) AS quality"), config
    )
    expected = {doc_id: predict(features) for doc_id, features in ordered_examples}
    assert dict(
        values(with_quality_scores(docs, model), "doc_id", "score")
    ) == pytest.approx(expected, abs=1e-6)
