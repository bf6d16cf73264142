"""Shared helpers for corpus operators: table readers, document identity and pass-through columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from convoqa.functions.expressions import literal
from convoqa.session import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
IDENTITY_COLUMNS = ["id", "variant"]
MAX_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def split_on_whitespace(text_expr: str) -> str:
    """Return a SQL expression that splits text on ASCII whitespace. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text_expr}, ''), {literal(r'\S+')}, 0)"


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``id``, ``variant`` and ``text``, nesting the other columns in a ``row`` struct to avoid name collisions.

    Documents are identified and ordered by ``IDENTITY_COLUMNS``. Rows with the same ``doc_id`` and text
    are duplicates of one document. Rows that share only a ``doc_id`` are distinct documents, ordered
    by text hash. A null ``doc_id`` sorts last.
    """
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("variant"),
        "text",
        F.struct(*passthrough_cols).alias("row"),
    )


def unwrap_documents(df: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the original ``columns`` from ``row`` and append the result columns, replacing any of the same name."""
    result_cols = [name for name in df.columns if name != "row"]
    output_cols = dict.fromkeys(
        [name.lower() if name.lower() in result_cols else name for name in columns]
        + result_cols
    )
    return df.select(
        *(
            name if name in result_cols else col("row")[name].alias(name)
            for name in output_cols
        )
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name. ``struct`` is evaluated only once."""
    temp_name = "_" + max(docs.columns, key=len)
    docs = docs.withColumn(temp_name, struct)
    struct_col = docs[len(docs.columns) - 1]
    return docs.withColumns(
        {name: struct_col[name] for name in docs.schema[temp_name].dataType.names}
    ).drop(temp_name)


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    Otherwise they would stay on executor disks, alongside the next phase's, until garbage collection.
    """
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
