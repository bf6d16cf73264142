"""Lightweight local models that predict a label or a score from transcript text.

Each model is trained with MLlib on 75% of the calls, saved, and then reloaded to predict all of
them. The remaining 25% is held out for evaluation.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from convoqa.functions.expressions import literal, string_literals, aliased_columns
from convoqa.functions.text import capitalize, lower_or_empty
from convoqa.operators.agreement import latest_human_scores
from convoqa.operators.relational import skew_join
from convoqa.session import materialize
from convoqa.vocabulary import AUDIO_CATEGORIES, SENTIMENTS

log = logging.getLogger(__name__)

NUM_FEATURES = 2**14

# Labels ordered by class index. The first is the default prediction when there is no evidence.
CATEGORY_CLASSES = tuple(dict.fromkeys(("Other", *AUDIO_CATEGORIES)))
SENTIMENT_CLASSES = tuple(dict.fromkeys(("Neutral", *SENTIMENTS)))

MIDPOINT_SCORE = 3.0

# Digits beyond this precision depend on the floating-point summation order during training.
_DECIMAL_PLACES = 6


def is_held_out(key: str) -> str:
    """Return a SQL predicate that deterministically assigns 25% of keys to the holdout set."""
    return f"left(md5({key}), 1) <= '3'"


def with_features(df: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with the ``features`` column that the saved models expect.

    Features are a binary hashed bag of words. Digits are dropped, since times and amounts do not generalise.
    """
    tokens_expr = f"array_remove(split(upper({lower_or_empty(text_col)}), {literal(r'\P{L}+')}), '')"
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        df.selectExpr(f"* EXCEPT ({text_col})", f"{tokens_expr} AS words")
    ).drop("words")


def train_category_classifier(gold_df: DataFrame, model_path: str) -> DataFrame:
    """Train naive Bayes and return each assessed recording's ``known_category`` and ``predicted_category``."""
    label_expr = f"IF(call_category IN ({string_literals(AUDIO_CATEGORIES)}), call_category, NULL)"
    examples_df = gold_df.select(
        "file_path",
        *aliased_columns(held_out=is_held_out("file_path"), known=label_expr),
        "transcription",
    )
    # Most hash buckets are empty, so add-one smoothing would overwhelm the smaller categories.
    estimator = NaiveBayes(smoothing=0.1)
    predictions_df = _fit_and_classify(
        with_features(examples_df, "transcription"),
        estimator,
        CATEGORY_CLASSES,
        model_path,
    )
    return predictions_df.selectExpr(
        "file_path",
        "held_out",
        "known AS known_category",
        "predicted AS predicted_category",
    )


def train_sentiment_classifier(scorecard_df: DataFrame, model_path: str) -> DataFrame:
    """Train logistic regression and return each scored call's known and predicted sentiment, with ``confidence``."""
    label_expr = f"IF({capitalize('sentiment')} IN ({string_literals(SENTIMENTS)}), {capitalize('sentiment')}, NULL)"
    examples_df = scorecard_df.selectExpr(
        "interaction_id",
        f"{is_held_out('interaction_id')} AS held_out",
        f"{label_expr} AS known",
        "full_transcript",
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.002, standardization=False, maxIter=20
    )
    predictions_df = _fit_and_classify(
        with_features(examples_df, "full_transcript"),
        estimator,
        SENTIMENT_CLASSES,
        model_path,
    )
    return predictions_df.withColumnsRenamed(
        {"known": "known_sentiment", "predicted": "predicted_sentiment"}
    )


def train_qa_score_regressor(
    scorecard_df: DataFrame, reviews_df: DataFrame, model_path: str
) -> DataFrame:
    """Train ridge regression and return each scored call's ``human_score`` and ``predicted_score``."""
    calls_df = scorecard_df.selectExpr(
        "interaction_id",
        f"{is_held_out('interaction_id')} AS held_out",
        "full_transcript",
    )
    labels_df = latest_human_scores(reviews_df).selectExpr(
        "interaction_id", "human_score AS label"
    )
    examples_df = materialize(
        skew_join(
            with_features(calls_df, "full_transcript"),
            labels_df,
            "interaction_id",
            "left",
        )
    )
    estimator = LinearRegression(
        solver="l-bfgs", regParam=0.03, standardization=False, maxIter=20
    )
    model = _fit(examples_df, estimator, [MIDPOINT_SCORE], model_path)
    clamped_score_expr = (
        f"round(least(5D, greatest(1D, prediction)), {_DECIMAL_PLACES})"
    )
    predictions_df = model.transform(examples_df).selectExpr(
        "interaction_id",
        "held_out",
        "label AS human_score",
        f"{clamped_score_expr} AS predicted_score",
    )
    _report(
        predictions_df,
        "human_score",
        mean_absolute_error="avg(abs(predicted_score - human_score))",
    )
    return predictions_df


def _fit_and_classify(
    examples_df: DataFrame,
    estimator: Estimator,
    classes: Sequence[str],
    model_path: str,
) -> DataFrame:
    """Fit a classifier and return the examples with the ``predicted`` class and its probability as ``confidence``."""
    classes_expr = f"array({string_literals(classes)})"
    indexed_df = materialize(
        examples_df.selectExpr(
            "*", f"double(array_position({classes_expr}, known) - 1) AS label"
        )
    )
    model = _fit(indexed_df, estimator, range(len(classes)), model_path)
    confidence = F.round(
        array_max(vector_to_array(col("probability"))), _DECIMAL_PLACES
    ).alias("confidence")
    predicted_cols = aliased_columns(predicted=f"{classes_expr}[int(prediction)]")
    predictions_df = model.transform(indexed_df).select(
        *examples_df.drop("features").columns, *predicted_cols, confidence
    )
    _report(predictions_df, "known", accuracy="avg(int(predicted = known))")
    return predictions_df


def _fit(
    examples_df: DataFrame,
    estimator: Estimator,
    prior_labels: Sequence[float],
    model_path: str,
) -> Model:
    """Train on the labelled examples that are not held out, save the model, and load it back.

    One empty-text example is added for each of ``prior_labels``. This smooths the priors and
    produces a complete model even when some or all labels are missing from the training data.
    """
    values = ", ".join(f"({label}D, '')" for label in prior_labels)
    priors_df = examples_df.sparkSession.sql(
        f"VALUES {values} AS priors(label, text)"
    ).coalesce(1)
    train_df = (
        examples_df.filter("NOT held_out")
        .select("label", "features")
        .union(with_features(priors_df, "text"))
    )
    model = estimator.fit(train_df.filter("label IS NOT NULL").hint("rebalance"))
    model.save(model_path)
    return type(model).load(model_path)


def _report(predictions_df: DataFrame, label_col: str, **metric_exprs: str) -> None:
    metrics_df = predictions_df.filter(f"held_out AND {label_col} IS NOT NULL").agg(
        *aliased_columns(rows="count(*)", **metric_exprs)
    )
    log.info("Quality on the held-out calls: %s.", metrics_df.first().asDict())
