"""Shared helpers for embedding operators: loading the table, filtering invalid vectors and limiting duplicates."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from convoqa.operators.relational import top_k_per_key


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def filter_finite_vectors(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``id``, ``embedding`` and ``extra_columns`` for rows with a non-null id and only finite components."""
    projected = df.selectExpr("bigint(vec_id) AS id", "embedding", *extra_columns)
    return projected.filter(
        "id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )


def limit_duplicates(df: DataFrame, key_columns: Sequence[str], k: int) -> DataFrame:
    """Keep the ``k`` distinct rows with the smallest ids for each value of ``key_columns``.

    Duplicates have equal scores and ties go to the smaller id, so no other duplicate can be in a top-``k`` result.
    """
    return top_k_per_key(df.distinct(), key_columns, ["id"], k, "copy").drop("copy")


def augment_to_unit_norm(
    vectors: np.ndarray, max_norm: np.ndarray | float
) -> np.ndarray:
    """Divide ``vectors`` by ``max_norm`` and append a component that gives each one unit norm.

    A query augmented with its own norm gets zero in that component. This reduces maximum inner product
    search to nearest neighbour search (Neyshabur and Srebro, 2015).
    """
    scaled = vectors / np.reshape(np.where(max_norm > 0, max_norm, 1), (-1, 1))
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
