"""Readers for upstream files: the phone system's JSON Lines exports and supervisors' CSV uploads.

Malformed records fail the load instead of being silently parsed as nulls.
"""

from pyspark.sql import DataFrame, SparkSession

from convoqa.sources.tables import REVIEWS, Table

# Review upload format: RFC 4180 CSV with a header row and ISO 8601 timestamps.
REVIEW_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a folder of JSON Lines files using the declared schema of ``table``."""
    return spark.read.schema(table.schema).json(folder, mode="FAILFAST")


def read_review_upload(spark: SparkSession, path: str) -> DataFrame:
    """Read review CSV files. The header must match the columns of the ``human_reviews`` table."""
    reader = spark.read.schema(REVIEWS.schema).options(**REVIEW_CSV_OPTIONS)
    # A custom nullValue lets the reader distinguish quoted empty strings from missing values.
    return reader.csv(path, mode="FAILFAST", enforceSchema=False, nullValue="\0")
