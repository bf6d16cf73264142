"""Data quality checks on the audio pipeline's tables."""

from pyspark.sql import DataFrame, SparkSession

from convoqa.operators import checks
from convoqa.queries.inputs import QueryInputs
from convoqa.sources.tables import BRONZE, GOLD, REPLY_LOG, RUBRIC, SILVER


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the bronze, silver and gold tables have the required columns and data types."""
    return checks.check_schema(spark, QueryInputs(spark, data_dir).find)


def check_rubric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each rubric is complete and its weights sum to 1."""
    return checks.check_rubric(QueryInputs(spark, data_dir).read(RUBRIC))


def check_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that model replies for recordings match the requested response format."""
    return checks.check_replies(QueryInputs(spark, data_dir).read(REPLY_LOG))


def check_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each layer against its upstream layer for excess rows and orphan records."""
    data = QueryInputs(spark, data_dir)
    return checks.check_lineage(data.read(BRONZE), data.read(SILVER), data.read(GOLD))


def check_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that assessed calls have labels, in-range scores and transcript text."""
    return checks.check_gold(QueryInputs(spark, data_dir).read(GOLD))
