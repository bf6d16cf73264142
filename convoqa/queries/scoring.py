"""Queries that score conversations with a model and parse its replies."""

from pyspark.sql import DataFrame, SparkSession

from convoqa.operators import scoring, stitching
from convoqa.plans import transcript_flow
from convoqa.queries.inputs import QueryInputs
from convoqa.sources.namespace import Namespace
from convoqa.sources.tables import (
    CUES,
    INTERACTIONS,
    LINES,
    REPLY_LOG,
    RUBRIC,
    SCORECARD,
    SILVER,
)


def transcripts_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transcript flow end to end, from exported lines to the agent leaderboard."""
    inputs = QueryInputs(spark, data_dir)
    models = inputs.logged_models()
    return transcript_flow.run_transcript_flow(
        inputs, Namespace.scratch(spark), scorer=models, judge=models
    )


def build_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and enrich each stitched conversation to build the gold scorecard."""
    inputs = QueryInputs(spark, data_dir)
    conversations_df = stitching.build_conversations(
        inputs.read(LINES), inputs.read(INTERACTIONS)
    )
    return transcript_flow.rebuild_scorecard(
        Namespace.scratch(spark),
        conversations_df,
        inputs.rubric("transcript"),
        inputs.read(CUES),
        inputs.logged_models(),
    )


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring model request for each transcript, including the rubric."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.build_scoring_requests(
        inputs.read(SCORECARD), inputs.read(SILVER), inputs.read(RUBRIC)
    )


def parse_scorecard_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged scorer reply into typed scores and a parse status."""
    replies_df = scoring.logged_replies(
        QueryInputs(spark, data_dir).read(REPLY_LOG), "scorecard"
    )
    return scoring.parse_scorecards(replies_df.drop("task"), "reply")


def parse_judge_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the score and summary from each non-empty logged rescore reply, whether JSON or free text."""
    replies_df = scoring.logged_replies(
        QueryInputs(spark, data_dir).read(REPLY_LOG).filter("reply != ''"), "rescore"
    )
    return scoring.parse_rescores(replies_df.drop("task"), "reply")


def recompute_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each call's overall score from the rubric weights and flag reviews the model missed."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.recompute_weighted_scores(
        inputs.read(SCORECARD), inputs.rubric("transcript")
    )
