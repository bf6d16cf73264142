"""Queries that train models on call text, existing labels and supervisor reviews."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from convoqa.learning import clustering, name_tagger, rubric_weights, text_models
from convoqa.learning.word_vectors import WordVectors
from convoqa.models.backends import TrialReplay
from convoqa.operators.call_cues import line_adherence
from convoqa.operators.transcription import current_transcriptions
from convoqa.plans import judge_tuning, text_learning, transcript_flow
from convoqa.queries.inputs import QueryInputs
from convoqa.session import new_scratch_path, materialize
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    CUES,
    GOLD,
    INTERACTIONS,
    JUDGE_TRIALS,
    LINES,
    REPLY_LOG,
    REVIEWS,
    SCORECARD,
    SILVER,
)

log = logging.getLogger(__name__)

# Effective dates of the prompt versions in the judge trial log.
LOGGED_REVISIONS = (
    date(2025, 10, 1),
    date(2025, 11, 1),
    date(2025, 12, 1),
    date(2026, 1, 1),
)

# Hash-based split that holds out a quarter of the names to evaluate the tagger on unseen names.
_IS_HOLDOUT_TEMPLATE = "md5(lower({})) < '4'"


def learn_call_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on existing labels and predict the category of each assessed recording."""
    return text_models.train_category_classifier(
        QueryInputs(spark, data_dir).read_spread(GOLD), new_scratch_path(spark, "model")
    )


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on existing labels and predict the sentiment of each scored transcript."""
    return text_models.train_sentiment_classifier(
        QueryInputs(spark, data_dir).read_spread(SCORECARD),
        new_scratch_path(spark, "model"),
    )


def learn_qa_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regressor on reviews and predict the supervisor score for each scored transcript."""
    inputs = QueryInputs(spark, data_dir)
    return text_models.train_qa_score_regressor(
        inputs.read_spread(SCORECARD),
        inputs.read(REVIEWS),
        new_scratch_path(spark, "model"),
    )


def fit_rubric_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the criterion weights to supervisors' overall scores."""
    inputs = QueryInputs(spark, data_dir)
    return rubric_weights.fit_rubric_weights(
        inputs.read(SCORECARD), inputs.read(REVIEWS), inputs.rubric("transcript")
    )


def recalibrate_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each judge model's scores against supervisor scores."""
    inputs = QueryInputs(spark, data_dir)
    return judge_tuning.recalibrate_judge(
        Namespace.scratch(spark), inputs.read(REPLY_LOG), inputs.read(REVIEWS)
    )


def revise_judge_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly revisions of the judge prompt from corrections and backtest them on the logged trials."""
    inputs = QueryInputs(spark, data_dir)
    reviews_df = inputs.read(REVIEWS)
    judge = TrialReplay.of_judge(inputs.read(JUDGE_TRIALS))
    namespace = Namespace.scratch(spark)
    scorecard_df = inputs.read(SCORECARD)
    versions_df = judge_tuning.revise_judge_prompt(
        namespace, scorecard_df, reviews_df, judge, LOGGED_REVISIONS
    )
    return versions_df.withColumnRenamed("version", "prompt_version").drop("graded_by")


def cluster_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transcribed recording to one of eight clusters based on its text."""
    return clustering.cluster_calls(
        current_transcriptions(QueryInputs(spark, data_dir).read(SILVER))
    )


def learn_name_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask names in all lines with a tagger trained with a quarter of the names, and their lines, held out."""
    inputs = QueryInputs(spark, data_dir)
    text_col = "transcribed_text"
    cues_df = inputs.read(CUES)
    is_holdout = _IS_HOLDOUT_TEMPLATE.format("phrase")
    lines_df = inputs.read_spread(LINES).select("interaction_id", "line_num", text_col)
    flagged_df = name_tagger.with_listed_name_flags(
        lines_df, text_col, cues_df.filter(is_holdout)
    )
    lines_df = materialize(
        flagged_df.selectExpr(
            *lines_df.columns, "array_contains(listed, true) AS held_out"
        )
    )
    train_df = lines_df.filter("NOT held_out")
    train_cues_df = cues_df.filter(f"NOT {is_holdout}")
    tagger = name_tagger.NameTagger.train(
        train_df, text_col, train_cues_df, new_scratch_path(spark, "model")
    )

    masked_df = materialize(tagger.mask(lines_df, text_col))
    metrics_df = name_tagger.evaluate_masking(
        masked_df.filter("held_out"),
        text_col,
        cues_df,
        _IS_HOLDOUT_TEMPLATE.format("word"),
    )
    log.info(
        "On the held-out lines, recall of withheld names is %s and precision %s.",
        *metrics_df.first(),
    )
    return masked_df.selectExpr(
        "interaction_id",
        "line_num",
        "held_out",
        "masked_text",
        "size(masked_words) AS masks",
    )


def discover_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-agent names mentioned in calls, using a tagger trained on agent names."""
    lines_df = QueryInputs(spark, data_dir).read(LINES)
    text_col = "transcribed_text"
    tagger = name_tagger.NameTagger.train(
        lines_df,
        text_col,
        name_tagger.build_agent_name_cues(lines_df),
        new_scratch_path(spark, "model"),
    )
    return tagger.discover(lines_df, text_col)


def learn_script_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on all lines and score each agent line's similarity to the greeting and closing scripts."""
    inputs = QueryInputs(spark, data_dir)
    vectors = WordVectors.train(
        inputs.read(LINES), "transcribed_text", new_scratch_path(spark, "model")
    )
    return line_adherence(inputs.read(LINES), inputs.read(CUES), vectors.similarity)


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign two to five topics and an intent to each transcribed recording using an unsupervised topic model."""
    return text_learning.train_topic_model(
        Namespace.scratch(spark), QueryInputs(spark, data_dir).read(SILVER)
    )


def learned_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold scorecard with semantic script adherence and masking of both listed and unlisted names."""
    inputs = QueryInputs(spark, data_dir)
    namespace = Namespace.scratch(spark)
    lines_df = inputs.read(LINES)
    cues_df = inputs.read(CUES)
    rubric = inputs.rubric("transcript")
    text_learning.train_name_tagger(namespace, lines_df, cues_df)
    text_learning.train_word_vectors(namespace, lines_df)
    conversations_df = transcript_flow.rebuild_conversations(
        namespace, lines_df, inputs.read(INTERACTIONS)
    )
    return transcript_flow.rebuild_scorecard(
        namespace, conversations_df, rubric, cues_df, inputs.logged_models()
    )
